"""Test connected components against a reference union-find, with and without graph contraction."""

import random

import pytest

from cinelake.llm import components
from tests.llm.corpora import find_connected_components


@pytest.mark.parametrize("links_per_task", [10_000, 60])
def test_matches_union_find_on_chains_stars_self_loops_and_duplicate_edges(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", links_per_task)
    rng = random.Random(1)
    chain_edges = [(node, node + 1) for node in range(-100, 100)]
    star_edges = [(700, node) for node in range(500, 800)]
    random_edges = [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(150)
    ]
    edges = [*chain_edges, *star_edges, *random_edges, *random_edges, (5000, 5000)]
    actual = components.connected_components(
        spark.createDataFrame(edges, "node long, other long")
    ).collect()
    assert sorted(actual) == sorted(
        find_connected_components(
            {node for edge in edges for node in edge}, edges
        ).items()
    )
