import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.compute as pc
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.near_duplicates import frequencies, linking
from tallyhouse.llm.near_duplicates.classes import classify, drop_near_duplicates
from tallyhouse.llm.near_duplicates.components import connected_components
from tallyhouse.llm.near_duplicates.sampling import weighted_minhash, count_shingles
from tallyhouse.llm.near_duplicates.sketches import SimilarityConfig
from tallyhouse.llm.staging import staging_area
from tallyhouse.llm.tables import DOCUMENTS
from tests.building import make_df
from tests.comparing import assert_rows
from tests.llm.corpora import (
    collect_by_doc_id,
    document,
    documents,
    replace_random_words,
    generate_text,
    read_sorted_rows,
)


def compute_shingle_weights(texts):
    counts = {}
    for text in set(texts):
        words = text.lower().split()
        counts[text] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        )
    doc_freqs = Counter(
        shingle for doc_counts in counts.values() for shingle in doc_counts
    )
    idf = {
        s: 1 + math.log1p(math.log((1 + len(counts)) / (1 + n)))
        for s, n in doc_freqs.items()
    }
    return {text: {s: n * idf[s] for s, n in counts[text].items()} for text in counts}


def brute_force_clusters(texts):
    """Compare all pairs and return, for each text, the index of the first text in its cluster."""
    texts = [text or "" for text in texts]
    weights = compute_shingle_weights(texts)
    totals = {text: sum(doc_weights.values()) for text, doc_weights in weights.items()}
    roots = {text: texts.index(text) for text in weights}
    for left, right in combinations(weights, 2):
        shared = weights[left].keys() & weights[right].keys()
        overlap = sum(
            min(weights[left][shingle], weights[right][shingle]) for shingle in shared
        )
        if overlap / (totals[left] + totals[right] - overlap) >= 0.8 - 1e-12:
            low, high = sorted([roots[left], roots[right]])
            roots = {
                text: low if root == high else root for text, root in roots.items()
            }
    return [roots[text] for text in texts]


@pytest.mark.parametrize("seed", range(3))
def test_minhash_collision_rate_approximates_weighted_jaccard_similarity(seed):
    rng = np.random.default_rng(seed)
    shingles = np.sort(rng.integers(-(2**63), 2**63, 300))
    weights_a = rng.uniform(0.5, 6, 300)
    weights_b = weights_a * rng.uniform(0.5**seed, 2**seed, 300)
    signature_a = weighted_minhash(shingles, weights_a, 4000)
    signature_b = weighted_minhash(shingles[:270], weights_b[:270], 4000)
    weights_b[270:] = 0
    similarity = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(signature_a == signature_b) == pytest.approx(similarity, abs=0.03)


@pytest.mark.parametrize("fan_in, depth", [(64, 1), (9, 2), (5, 3)])
def test_tree_aggregation_is_exact_and_distributes_hot_shingles(
    spark, monkeypatch, fan_in, depth
):
    texts = [
        f"{generate_text('banner', 8)} {generate_text(n % 50, 9)} {generate_text(('own', n), 20)}"
        for n in range(128)
    ]
    shingles = [count_shingles(text, 5)[0] for text in texts]
    expected = Counter(np.concatenate(shingles))
    blocks_df = make_df(
        spark, "block long, text string", [(n // 2, t) for n, t in enumerate(texts)]
    )
    max_loads = []
    original_answer_all = frequencies._answer_all

    def answer_all_spy(counts_df, next_levels, staging):
        max_loads.append(
            max(count for _, count in counts_df.groupBy("counter").count().collect())
        )
        return original_answer_all(counts_df, next_levels, staging)

    monkeypatch.setattr(frequencies, "_answer_all", answer_all_spy)
    with staging_area(spark) as staging:
        # Overstate the input size so each of the 64 blocks gets a counter, as full-size blocks do.
        freq_table = frequencies.count_document_frequencies(
            blocks_df, 56 * 2**21, 5, staging, fan_in
        ).toArrow()
    for n, doc_shingles in enumerate(shingles):
        doc_freqs = frequencies.DocumentFrequencies(
            freq_table.filter(pc.field("sender") == n // 2)
        )
        assert doc_freqs.of(doc_shingles).tolist() == [
            expected[shingle] for shingle in doc_shingles
        ]
    assert len(max_loads) == depth and max(max_loads) <= 2 * fan_in


def test_connected_components_handles_long_paths_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(150, leaf) for leaf in range(100, 150)],
        (7, 7),
        (99, 99),
    ]
    with staging_area(spark) as staging:
        components_df = connected_components(
            make_df(spark, "node long, other long", edges), staging
        )
        assert_rows(
            components_df,
            [(n, n // 100 * 100) for n in [*range(1, 40), *range(101, 151)]],
        )


def test_clusters_match_brute_force(spark, nothing_is_small):
    chain = [generate_text("chain", 200)]
    for step in range(8):
        chain.append(replace_random_words(chain[-1], step, 2))
    template = generate_text("absent", 150)
    passage = generate_text("passage", 80)
    long_text = generate_text("long", 20_000)
    texts = [
        *chain,
        *[replace_random_words(template, n, 2 + n % 2) for n in range(80)],
        *[f"{passage} {generate_text(n, 2 * n)}" for n in range(3, 30)],
        *[generate_text(n, 50) for n in range(20)],
        *[
            long_text,
            replace_random_words(long_text, 0, 100),
            replace_random_words(long_text, 1, 900),
        ],
        *[None, "", " \n", "two words", "Two\twords", "other words"],
        *[chain[3], "la " * 90, "la " * 99],
    ]
    random.Random(0).shuffle(texts)
    expected = brute_force_clusters(texts)
    clustered_df = classify(documents(spark, texts))
    assert collect_by_doc_id(clustered_df, "class_id") == expected
    assert collect_by_doc_id(clustered_df, "class_size") == [
        expected.count(root) for root in expected
    ]


def test_comparisons_are_bounded_for_many_documents_near_threshold(spark, monkeypatch):
    template = generate_text("template", 150)
    texts = [
        template,
        template[:600],
        *[replace_random_words(template, n, 1 + n % 3) for n in range(600)],
    ]
    pair_counts = []
    original_similar = linking._similar

    def similar_spy(pairs_df, sketches):
        pair_counts.append(pairs_df.count())
        return original_similar(pairs_df, sketches)

    monkeypatch.setattr(linking, "_similar", similar_spy)
    assert collect_by_doc_id(
        classify(documents(spark, texts)), "class_id"
    ) == brute_force_clusters(texts)
    assert sum(pair_counts) < 15 * len(texts)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (generate_text(seed, 200) for seed in "abc")
    rows = [
        *[
            document(5, text_a),
            document(2, replace_random_words(text_a, 0, 1)),
            document(None, text_a),
        ],
        *[document(7, text_b), document(7, text_b), document(7, text_c)],
        *[document(None, "unnamed"), document(9, None), document(10, "")],
    ]
    deduplicated_df = drop_near_duplicates(make_df(spark, DOCUMENTS, rows))
    assert_rows(deduplicated_df, [tuple(rows[i].values()) for i in (1, 3, 5, 6, 7)])


@pytest.mark.parametrize("threshold", [0, 1.1])
def test_rejects_out_of_range_threshold(threshold):
    with pytest.raises(ValueError):
        SimilarityConfig(threshold)


def test_clusters_match_brute_force_on_sample_data(spark, sample_dir):
    rows = read_sorted_rows(sample_dir, DOCUMENTS)
    expected = [
        rows[i]["doc_id"] for i in brute_force_clusters([row["text"] for row in rows])
    ]
    assert (
        collect_by_doc_id(queries.near_duplicate_classes(spark, sample_dir), "class_id")
        == expected
    )
