import random
from collections import Counter

import pytest

from tallyhouse.operators.hierarchy import resolve_ancestor_chains, subtree_sums
from tests.building import make_df
from tests.comparing import assert_rows

_random = random.Random(3)
FORESTS = {
    "empty": {},
    "roots only": {"a": None, "b": None},
    "deep chain": {f"n{i}": f"n{i + 1}" for i in range(70)},
    "long cycle with a tail": {
        **{f"c{i:02}": f"c{(i + 1) % 24:02}" for i in range(24)},
        **{f"t{i}": f"t{i + 1}" if i < 4 else "c07" for i in range(5)},
        "x": "y",
        "y": "x",
    },
    "random": {
        f"n{i}": _random.choice([None, "n0", *[f"n{_random.randrange(210)}"] * 8])
        for i in range(200)
    },
}


def get_ancestor_path(parents, node):
    path = [node]
    while parents.get(path[-1]) is not None and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


@pytest.mark.parametrize("parents", FORESTS.values(), ids=FORESTS)
def test_ancestor_chains_match_reference_traversal(spark, parents):
    def get_expected_row(node):
        *preceding_nodes, last_node = get_ancestor_path(parents, node)
        if parents.get(last_node) is not None:
            return node, None, None, "cycle"
        return (
            node,
            last_node,
            len(preceding_nodes),
            "root" if last_node in parents else "unknown_parent",
        )

    edges_df = make_df(spark, "node string, parent string", parents.items())
    assert_rows(resolve_ancestor_chains(edges_df), map(get_expected_row, parents))


@pytest.mark.parametrize("parents", FORESTS.values(), ids=FORESTS)
def test_subtree_sums_match_reference_traversal(spark, parents):
    weights = {node: index % 3 * index or None for index, node in enumerate(parents)}
    subtree_sizes = Counter()
    subtree_weights = Counter()
    for node, weight in weights.items():
        subtree_sizes.update(get_ancestor_path(parents, node))
        subtree_weights.update(
            dict.fromkeys(get_ancestor_path(parents, node), weight or 0)
        )
    rows = [(node, parent, 1, weights[node]) for node, parent in parents.items()]
    edges_df = make_df(
        spark, "node string, parent string, members long, weight long", rows
    )
    expected = [
        (node, subtree_sizes[node], subtree_weights[node] or None) for node in parents
    ]
    assert_rows(subtree_sums(edges_df, ["members", "weight"]), expected)
