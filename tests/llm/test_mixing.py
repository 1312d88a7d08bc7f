import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm import queries
from tallyhouse.llm.mixing import OTHER_SOURCES, schedule_period, mix, tempered_weights
from tallyhouse.llm.schedule import schedule_slots
from tallyhouse.llm.tables import DOCUMENTS
from tests.building import make_df
from tests.llm.corpora import document


def corpus(spark, source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    rows = [document(n, f"text {n}", source=source) for n, source in enumerate(sources)]
    return make_df(spark, DOCUMENTS, rows)


def collect_mixed_rows(mixed_df):
    rows = sorted(mixed_df.collect(), key=lambda row: row.position)
    assert [row.position for row in rows] == list(range(len(rows)))
    return rows


def assert_proportional_mix(sources, weights):
    """Assert that each source is less than one block from its target share after every slot."""
    counts, period = Counter(), sum(weights.values())
    for num_slots, source in enumerate(sources, start=1):
        counts[source] += 1
        assert all(
            abs(counts[s] - Fraction(w * num_slots, period)) < 1
            for s, w in weights.items()
        )


@given(st.lists(st.integers(0, 25), min_size=1, max_size=8).filter(any))
def test_schedule_period_is_proportional_for_any_weights(weights):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(schedule_period(weights))
        for slot in slots
    }
    assert_proportional_mix(
        [source_by_slot[slot] for slot in range(sum(weights))] * 2,
        dict(enumerate(weights)),
    )


def test_mix_is_proportional_and_ends_before_any_source_repeats(
    spark, nothing_is_small
):
    weights = {"web": 5, "books": 3, "code": 2}
    rows = collect_mixed_rows(
        mix(corpus(spark, {"web": 900, "books": 200, "code": 60}), weights)
    )
    assert_proportional_mix([row.source for row in rows], weights)
    assert all(row.release <= row.position < row.deadline for row in rows)
    assert len({row.doc_id for row in rows}) == len(rows) >= 300
    assert sum(row.source == "code" for row in rows) == 60


def test_blocks_are_contiguous_and_small_sources_repeat_in_epochs(spark):
    weights = {"web": 2, "code": 1}
    docs = corpus(spark, {"web": 200, "code": 10})
    rows = collect_mixed_rows(mix(docs, weights, length=102, block_rows=4))
    blocks = [
        {row.source for row in rows[start : start + 4]} for start in range(0, 102, 4)
    ]
    assert len(rows) == 102 and all(len(block) == 1 for block in blocks)
    assert_proportional_mix([block.pop() for block in blocks], weights)
    code_rows = [row for row in rows if row.source == "code"]
    assert [row.epoch for row in code_rows] == [i // 10 for i in range(len(code_rows))]
    assert len({(row.doc_id, row.epoch) for row in code_rows}) == len(code_rows)


def test_order_depends_on_seed_not_partitioning(spark):
    docs = corpus(spark, {"a": 40, "b": 40})
    weights = {"a": 1, "b": 1}
    baseline = collect_mixed_rows(mix(docs, weights))
    assert [row.source for row in baseline[:2]] == ["a", "b"]
    assert baseline == collect_mixed_rows(mix(docs.repartition(5), weights))
    assert baseline != collect_mixed_rows(mix(docs, weights, seed=1))


def test_null_and_unlisted_sources_share_a_weight_and_missing_sources_are_ignored(
    spark,
):
    docs = corpus(spark, {"web": 6, None: 3, "blog": 3, "spam": 5})
    rows = collect_mixed_rows(
        mix(docs, {"web": 1, OTHER_SOURCES: 1, "spam": 0, "absent": 7})
    )
    assert Counter(row.source for row in rows) == {"web": 6, None: 3, "blog": 3}
    assert {row.target_share for row in rows} == {0.5}


@pytest.mark.parametrize(
    "weights",
    [[1], [700, 1, 1, 2, 3, 90, 90, 211], [1 + n * n % 97 for n in range(40)]],
)
def test_distributed_schedule_matches_sequential_schedule(spark, weights):
    slots = [slot for _, slot in sorted(schedule_slots(spark, weights).collect())]
    assert slots == [
        slot for source_slots in schedule_period(weights) for slot in source_slots
    ]


def test_tempered_weights_rebalance_sources_within_boost_limit(spark):
    docs = corpus(spark, {"web": 640, "books": 360})
    assert dict(tempered_weights(docs).collect()) == {"web": 480, "books": 360}
    docs = corpus(spark, {"web": 980, "rare": 5, None: 15})
    assert dict(tempered_weights(docs).collect()) == {"web": 647, "rare": 5, None: 15}


def test_long_tail_sources_get_individual_shares_without_truncating_mix(spark):
    site_sizes = {f"site {n}": 1 + n % 3 for n in range(1000)}
    docs = corpus(spark, {"hot": 1000, **site_sizes})
    rows = collect_mixed_rows(mix(docs, tempered_weights(docs)))
    assert len(rows) >= docs.count() / 1.5
    total_counts = Counter(row.source for row in rows)
    running_counts = Counter()
    assert total_counts == {"hot": 52, **site_sizes}
    for row in rows:
        share = Fraction(total_counts[row.source], len(rows))
        block = running_counts[row.source]
        assert (row.target_share, row.block) == (float(share), block)
        assert block // share == row.release <= row.position
        assert row.position < row.deadline == math.ceil((block + 1) / share)
        running_counts[row.source] += 1


@pytest.mark.parametrize("weights", [{"web": -1}, {"web": 10**6}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        mix(corpus(spark, {"web": 1}), weights)


def test_mix_is_proportional_on_sample_data(spark, sample_dir):
    rows = collect_mixed_rows(queries.source_mix(spark, sample_dir))
    shares = {
        row.source: Fraction(row.target_share).limit_denominator(10_000) for row in rows
    }
    assert_proportional_mix([row.source for row in rows], shares)


def test_retains_null_and_rare_sources_in_large_table(spark):
    source_expr = (
        "CASE WHEN id < 3 THEN NULL WHEN id < 5 THEN 'rare' ELSE 'web' END AS source"
    )
    docs = spark.range(100_000).selectExpr("id AS doc_id", source_expr)
    weights_df = tempered_weights(docs)
    assert dict(weights_df.collect()) == {None: 3, "rare": 2, "web": 66_662}
    rows = collect_mixed_rows(mix(docs, weights_df))
    # The mix continues into a second period and stops just before the null source would repeat.
    extra_slots = schedule_period([2, 3, 66_662])[1][0]
    assert Counter(row.source for row in rows) == {
        None: 3,
        "rare": 2,
        "web": 66_662 + extra_slots,
    }
    assert all(row.release <= row.position < row.deadline for row in rows)
