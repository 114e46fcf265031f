"""Test connected components, shortest paths and distinct counts against brute-force references."""

import random
from collections import Counter

import pytest

from coverlake.operators.distinct import count_distinct_via_groups
from coverlake.operators.graphs import (
    find_nearest_sources,
    build_star_edges,
    with_components,
)
from coverlake.sources import scratch
from tests.support import tuples

MEMBERSHIP_SCHEMA = "node string, link string"


def make_skewed_graph(chain: int) -> list[tuple[str, str]]:
    """Generate (node, link) pairs for a shuffled chain, one hot link and small random groups."""
    rng = random.Random(chain)
    path = rng.sample([f"c{n:03d}" for n in range(chain)], chain)
    memberships = {
        (node, f"step{n + offset}") for n, node in enumerate(path) for offset in (0, 1)
    }
    memberships |= {(f"h{n}", "popular") for n in range(100)}
    memberships |= {
        (f"s{rng.randrange(90)}", f"l{rng.randrange(120)}") for _ in range(110)
    }
    return sorted(memberships)


def compute_hop_distances(
    start: str, memberships: list[tuple[str, str]]
) -> dict[str, int]:
    hops, frontier = {start: 0}, {start}
    while frontier:
        links = {link for node, link in memberships if node in frontier}
        frontier = {node for node, link in memberships if link in links} - set(hops)
        hops |= dict.fromkeys(frontier, max(hops.values()) + 1)
    return hops


@pytest.mark.parametrize("edges_in_memory", [4, 10_000])
def test_components_match_bfs_regardless_of_task_edge_limit(
    spark, configure, edges_in_memory
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", str(edges_in_memory))
    memberships, expected = make_skewed_graph(chain=120), {}
    for node, _ in memberships:
        if node not in expected:
            members = compute_hop_distances(node, memberships)
            expected |= dict.fromkeys(members, (min(members), len(members)))

    df = spark.createDataFrame(memberships, MEMBERSHIP_SCHEMA)
    nodes = df.select("node").distinct()
    edges = build_star_edges(df, "node", "link")
    result = with_components(nodes, "node", edges, batches_in_memory=1)
    assert tuples(result) == sorted(
        (node, *component) for node, component in expected.items()
    )


def test_hot_link_produces_star_edges_instead_of_all_pairs(spark):
    df = spark.createDataFrame(
        [(f"n{n}", "popular") for n in range(100)], MEMBERSHIP_SCHEMA
    )
    assert build_star_edges(df, "node", "link").count() == 99


@pytest.mark.parametrize("memberships_per_task", [6, 10_000])
def test_nearest_sources_break_ties_by_smallest_id(spark, memberships_per_task):
    memberships = make_skewed_graph(chain=9)
    sources = ["c004", "h7", "h3", "s1", "s20", "s33", "unlinked"]
    expected = {}
    for source in sources:
        for node, hops in compute_hop_distances(source, memberships).items():
            expected[node] = min(expected.get(node, (hops, source)), (hops, source))

    result = find_nearest_sources(
        spark.createDataFrame(memberships, MEMBERSHIP_SCHEMA),
        spark.createDataFrame([(source,) for source in sources * 2], "node string"),
        "node",
        "link",
        memberships_per_task=memberships_per_task,
    )
    assert tuples(result) == sorted(
        (node, *nearest) for node, nearest in expected.items()
    )


def test_item_in_multiple_groups_is_counted_once_per_member(spark):
    rng = random.Random(2)
    memberships = {
        (f"m{rng.randrange(25)}", f"g{rng.randrange(12)}") for _ in range(70)
    }
    items = {(f"g{rng.randrange(15)}", f"i{rng.randrange(40)}") for _ in range(90)}
    pairs = {
        (member, item)
        for member, member_group in memberships
        for group, item in items
        if member_group == group
    }

    result = count_distinct_via_groups(
        spark.createDataFrame(sorted(memberships), MEMBERSHIP_SCHEMA),
        spark.createDataFrame(sorted(items), "link string, item string"),
        "node",
        "link",
        "item",
    )
    assert dict(result.collect()) == Counter(member for member, _ in pairs)


def test_long_chain_search_needs_few_scratch_writes(spark, monkeypatch):
    writes, original_stored = [], scratch._stored
    monkeypatch.setattr(
        scratch, "_stored", lambda *args: writes.append(1) or original_stored(*args)
    )
    chain = [
        (f"n{n:03d}", f"step{n + offset}") for n in range(301) for offset in (0, 1)
    ]
    sources_df = spark.createDataFrame([("n000",)], "node string")
    result = find_nearest_sources(
        spark.createDataFrame(chain, MEMBERSHIP_SCHEMA), sources_df, "node", "link"
    )
    assert tuples(result) == [(f"n{n:03d}", n, "n000") for n in range(301)]
    assert len(writes) < 40


def test_distinct_count_avoids_join_explosion_on_large_overlapping_groups(spark):
    df = spark.range(100_000).selectExpr("id div 2 AS number", "id % 2 AS link")
    memberships = df.toDF("node", "link")
    items = df.toDF("item", "link")
    result = count_distinct_via_groups(memberships, items, "node", "link", "item")
    assert tuples(result.groupBy("items").count()) == [(50_000, 50_000)]
