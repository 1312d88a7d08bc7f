import math
from fractions import Fraction

import duckdb
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality.measures import BASE_MEASURES_SQL, with_quality_measures
from tallyhouse.llm.quality.rules import (
    Cutoffs,
    RiskBound,
    Rule,
    assess_quality,
    binomial_cdf,
    calibrate,
    drop_rejected,
    apply_quality_rules,
)
from tallyhouse.llm.tables import DOCUMENTS, LABELS
from tallyhouse.sources.tables import read_table
from tests.building import make_df
from tests.comparing import assert_rows, assert_tables_equal
from tests.llm.corpora import (
    collect_by_doc_id,
    document,
    documents,
    generate_text,
    words,
)

NOISE_RULE = Rule("noise", "noise", lenient=1000, strict=800)
METRICS_SCHEMA = "doc_id long, lang string, noise double, base_failed boolean"


def assert_metrics_match_sql(metrics_df, docs):
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        expected = connection.sql(BASE_MEASURES_SQL).to_arrow_table()
    assert_tables_equal(metrics_df.select(expected.schema.names), expected)


def spam(seed):
    return " ".join(f"{word}###" for word in words(seed, 60))


def test_metrics_match_sql_for_edge_case_texts(spark):
    ngram = generate_text("eight", 8)
    texts = [
        *[
            None,
            "",
            " \t\r\n\v\f",
            "a b c 😀",
            "#*$%&|<>@",
            "one\n\none\n \n \none \none",
        ],
        *["la " * count for count in (7, 8, 9, 400)],
        *[
            generate_text(0, 19),
            generate_text(0, 20),
            f"{ngram} {generate_text(1, 40)}\n{ngram}",
            f"{ngram} " * 3,
        ],
        *[
            f"{generate_text(2, 15)} {generate_text(3, count)} {generate_text(2, 15)}"
            for count in (69, 70)
        ],
        f"{ngram} {generate_text('long', 50_000)} {ngram}",
    ]
    docs = documents(spark, texts)
    assert_metrics_match_sql(with_quality_measures(docs), docs)


@pytest.mark.parametrize(
    "successes, trials", [(0, 0), (0, 59), (3, 200), (40, 1000), (9, 9)]
)
def test_binomial_cdf_matches_exact_value(successes, trials):
    probability = Fraction(1, 20)
    expected = sum(
        math.comb(trials, n) * probability**n * (1 - probability) ** (trials - n)
        for n in range(successes + 1)
    )
    assert binomial_cdf(successes, trials, 0.05) == pytest.approx(float(expected))


def test_more_strata_need_more_labels():
    risk = RiskBound(false_rejection=0.05, confidence=0.95)
    assert [risk.is_met(0, num_good, strata=1) for num_good in (58, 59)] == [
        False,
        True,
    ]
    assert [risk.is_met(0, num_good, strata=10) for num_good in (103, 104)] == [
        False,
        True,
    ]


def test_calibration_selects_strictest_cutoff_within_risk_bound_per_stratum(spark):
    good_doc_noise = {
        "calm": [n / 2 for n in range(1000)],
        "noisy": list(range(1000)),
        "rare": [0] * 10,
    }
    rows = [
        (lang, noise, 1) for lang, values in good_doc_noise.items() for noise in values
    ]
    rows += [(lang, 800 + n / 4, 0) for lang in good_doc_noise for n in range(800)]
    metrics_df = make_df(
        spark, METRICS_SCHEMA, [(n, *row[:2], False) for n, row in enumerate(rows)]
    )
    labels_df = make_df(spark, LABELS, [(n, row[2], 0) for n, row in enumerate(rows)])
    cutoffs_by_stratum = calibrate(metrics_df, labels_df, rules=[NOISE_RULE]).by_stratum

    def meets_risk_bound(cutoff):
        return RiskBound().is_met(
            sum(noise > cutoff for noise in good_doc_noise["noisy"]), 1000, strata=3
        )

    strictest = min(filter(meets_risk_bound, map(NOISE_RULE.cutoff, range(24))))
    assert 950 < strictest < 980
    assert cutoffs_by_stratum == {
        "calm": {"noise": 800},
        "noisy": {"noise": strictest},
        None: {},
    }


def test_calibration_scales_to_many_well_labelled_strata(spark):
    strata = [f"lang {n}" for n in range(130)]
    rows = [(lang, noise) for lang in strata for noise in [0] * 160 + [900]]
    metrics_df = make_df(
        spark, METRICS_SCHEMA, [(n, *row, False) for n, row in enumerate(rows)]
    )
    labels_df = make_df(
        spark, LABELS, [(n, int(row[1] == 0), 0) for n, row in enumerate(rows)]
    )
    cutoffs = calibrate(metrics_df, labels_df, rules=[NOISE_RULE])
    assert cutoffs.by_stratum == dict.fromkeys(strata, {"noise": 800})
    assert collect_by_doc_id(apply_quality_rules(metrics_df, cutoffs), "kept") == [
        noise == 0 for _, noise in rows
    ]


def test_boundary_values_and_nulls_pass_and_unseen_strata_use_pooled_cutoffs(spark):
    rows = [
        ("en", 5),
        ("en", 5.1),
        ("en", None),
        ("fr", 99),
        ("de", 9),
        ("de", 9.1),
        (None, 9.1),
    ]
    metrics_df = make_df(
        spark, METRICS_SCHEMA, [(n, *row, False) for n, row in enumerate(rows)]
    )
    cutoffs = Cutoffs(
        "lang", [NOISE_RULE], {"en": {"noise": 5}, "fr": {}, None: {"noise": 9}}
    )
    assert collect_by_doc_id(apply_quality_rules(metrics_df, cutoffs), "kept") == [
        True,
        False,
        True,
        True,
        True,
        False,
        False,
    ]


def test_applies_only_base_rules_without_labels(spark):
    docs = documents(spark, [generate_text(0, 50), spam(0), "too short", None])
    assert collect_by_doc_id(
        assess_quality(docs, make_df(spark, LABELS, [])), "kept"
    ) == [True, True, False, False]


def test_drops_unlabelled_low_quality_rows_and_preserves_clean_rows(
    spark, nothing_is_small
):
    labelled_rows = [
        document(n, spam(n) if n < 10 else generate_text(n, 50)) for n in range(120)
    ]
    labels = [(n, int(n >= 10), 0) for n in range(120)] + [
        (None, 0, 0),
        (11, None, None),
    ]
    clean_rows = [document(200, generate_text(200, 50))] * 2 + [
        document(None, generate_text(201, 50), source=None)
    ]
    low_quality_rows = [
        document(200, spam(200)),
        document(None, spam(201)),
        document(202, None),
    ]
    docs = make_df(spark, DOCUMENTS, labelled_rows + clean_rows + low_quality_rows)
    filtered_df = drop_rejected(docs, make_df(spark, LABELS, labels))
    assert_rows(
        filtered_df, [tuple(row.values()) for row in labelled_rows[10:] + clean_rows]
    )


def test_metrics_match_sql_and_verdicts_match_labels_on_sample_data(spark, sample_dir):
    verdicts_df = queries.quality_verdicts(spark, sample_dir)
    assert_metrics_match_sql(verdicts_df, read_table(spark, sample_dir, DOCUMENTS))
    labelled_df = verdicts_df.filter("NOT base_failed").join(
        read_table(spark, sample_dir, LABELS), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
