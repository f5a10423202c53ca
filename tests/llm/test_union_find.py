import random

import pytest

from tallyhouse.llm.union_find import merge_components, union_find
from tests.llm.support import connected_components
from tests.support import make_df, collect_sorted_tuples

EDGES_SCHEMA = "a bigint, b bigint"


def expected_forest(edges: list[tuple]) -> list[tuple]:
    components = connected_components({node for edge in edges for node in edge}, edges)
    return sorted(
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    )


@pytest.mark.parametrize("hot_keys", [False, True])
def test_root_is_min_node_for_chains_stars_cycles_and_self_loops(
    spark, request, hot_keys
):
    if hot_keys:
        request.getfixturevalue("tiny_tasks")
    cycle_nodes = random.Random(1).sample(range(1000, 1060), 60)
    edges = [
        *zip(range(-30, 30), range(-29, 31)),
        *zip(cycle_nodes, cycle_nodes[1:] + cycle_nodes[:1]),
        *((999, leaf) for leaf in range(900, 950)),
        *[(5000, 5000), (6000, 6001), (6001, 6000)],
    ]
    assert collect_sorted_tuples(
        union_find(make_df(spark, EDGES_SCHEMA, edges))
    ) == expected_forest(edges)


def test_new_edges_merge_existing_components(spark):
    initial_edges = [(1, 2), (3, 4), (8, 9)]
    new_edges = [(3, 1), (0, 8)]
    forest = merge_components(
        union_find(make_df(spark, EDGES_SCHEMA, initial_edges)),
        make_df(spark, EDGES_SCHEMA, new_edges),
    )
    assert collect_sorted_tuples(forest) == expected_forest(initial_edges + new_edges)
