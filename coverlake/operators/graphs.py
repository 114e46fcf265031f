"""Connected components and shortest distances among nodes that share links.

A link, such as a policy or an identity number, connects all its members. Members are never joined
pairwise, so the work stays linear however many a link has. Every iteration is materialized to
shared storage, which limits recomputation after executor loss to one iteration and keeps query
plans from growing.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from coverlake.operators.joins import lookup_join
from coverlake.operators.reshape import union_all
from coverlake.session import shuffle_partitions
from coverlake.sources.scratch import materialize, materialized

# A task holds at most this many Arrow batches of edges (10,000 each by default) at a time.
BATCHES_IN_MEMORY = 100

# A component with at most this many memberships is searched to completion in a single task.
MEMBERSHIPS_PER_TASK = 200_000


def build_star_edges(
    memberships: DataFrame, node_col: str, *link_cols: str
) -> DataFrame:
    """Build edges (a, b) from each member of a link to the link's smallest member."""
    hubs = (
        memberships.groupBy(*link_cols)
        .agg(F.min(node_col).alias("b"), F.max(node_col).alias("_last"))
        .where(F.col("b") != F.col("_last"))
    )
    edges = lookup_join(memberships, hubs, *link_cols, how="inner").select(
        F.col(node_col).alias("a"), "b"
    )
    return edges.where(F.col("a") != F.col("b")).distinct()


def components(
    edges: DataFrame, batches_in_memory: int = BATCHES_IN_MEMORY
) -> DataFrame:
    """Return (node, component, component_size) for each non-isolated node in ``edges`` (a, b).

    A component's id is its smallest node.
    """
    roots = _find_component_roots(edges, batches_in_memory)
    component_stats = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return lookup_join(roots, component_stats, "leader").drop("leader")


def with_components(
    df: DataFrame,
    node_col: str,
    edges: DataFrame,
    batches_in_memory: int = BATCHES_IN_MEMORY,
) -> DataFrame:
    """Add the component id and size for each row's node. An isolated node is its own component."""
    node_components = components(edges, batches_in_memory).withColumnRenamed(
        "node", node_col
    )
    return lookup_join(df, node_components, node_col).withColumns(
        {
            "component": coalesce("component", node_col),
            "component_size": coalesce("component_size", lit(1)),
        }
    )


def _find_component_roots(edges: DataFrame, batches_in_memory: int) -> DataFrame:
    """Return (node, leader). Nodes share a root (``leader``) if and only if they are connected.

    Each iteration contracts the nodes that are connected within one partition of the edges, then
    continues on the contracted graph. Conflicts between partitions are resolved by a random node
    ranking. This shrinks any graph by a constant factor on average, so even a long chain needs a
    logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020).
    """
    edges = materialize(edges.where(F.col("a") != F.col("b")))
    find_local_roots = _make_partition_merger(batches_in_memory)
    mappings = []
    node_type = edges.schema["a"].dataType.simpleString()
    while not edges.isEmpty():
        seed = lit(len(mappings))
        local_roots = edges.select(
            "a",
            "b",
            xxhash64(seed, "a").alias("a_rank"),
            xxhash64(seed, "b").alias("b_rank"),
        ).mapInArrow(
            find_local_roots, f"node {node_type}, rank long, leader {node_type}"
        )
        min_rank_root = F.min(struct("rank", "leader"))["leader"].alias("leader")
        mapping = materialize(local_roots.groupBy("node").agg(min_rank_root))
        mappings.append(mapping)
        contracted = _relabel_with_roots(
            _relabel_with_roots(edges, "a", mapping), "b", mapping
        ).where(F.col("a") != F.col("b"))
        edges = materialize(
            contracted.select(
                least("a", "b").alias("a"), greatest("a", "b").alias("b")
            ).distinct()
        )
    if not mappings:
        return edges.toDF("node", "leader")
    roots = mappings.pop()
    for mapping in reversed(mappings):
        roots = materialize(_relabel_with_roots(mapping, "leader", roots))
    return roots


def _relabel_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    mapping = roots.select(F.col("node").alias(column), F.col("leader").alias("_new"))
    return (
        lookup_join(df, mapping, column)
        .withColumn(column, coalesce("_new", column))
        .drop("_new")
    )


def _make_partition_merger(batches_in_memory: int) -> Callable:
    """Build a self-contained task function, so executors do not need this package installed."""

    def find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, batches_in_memory)):
            endpoints = pa.concat_arrays(
                [edges[col] for col in ("a", "b") for edges in chunk]
            )
            endpoint_ranks = [
                edges[col] for col in ("a_rank", "b_rank") for edges in chunk
            ]

            # Index the nodes in rank order.
            encoded = endpoints.dictionary_encode()
            codes = encoded.indices.to_numpy()
            ranks = np.empty(len(encoded.dictionary), np.int64)
            ranks[codes] = pa.concat_arrays(endpoint_ranks).to_numpy()
            rank_order = np.argsort(ranks)
            nodes = encoded.dictionary.take(rank_order)
            ranks = ranks[rank_order]
            a, b = np.split(np.argsort(rank_order)[codes], 2)

            # Union-find: link each root to its smallest adjacent root and compress paths, until
            # both endpoints of every edge share a root.
            root = np.arange(len(nodes))
            while (root[a] != root[b]).any():
                np.minimum.at(
                    root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
                )
                while (root[root] != root).any():
                    root = root[root]
            yield pa.record_batch(
                {"node": nodes, "rank": ranks[root], "leader": nodes.take(root)}
            )

    return find_local_roots


def find_nearest_sources(
    memberships: DataFrame,
    sources: DataFrame,
    node_col: str,
    *link_cols: str,
    memberships_per_task: int = MEMBERSHIPS_PER_TASK,
) -> DataFrame:
    """Return (node, hops, nearest_source) for each node that is a source or can reach one.

    Runs a multi-source breadth-first search with no depth limit. Ties go to the smallest source.
    Each iteration drops the links it visited, so the graph shrinks and splits into components.
    After 1, 2, 4, 8 ... iterations, components that fit in one task are finished in memory.
    """
    spark = memberships.sparkSession
    memberships = memberships.select(
        F.col(node_col).alias("node"), struct(*link_cols).alias("link")
    )
    links = memberships.groupBy("link").agg(
        (F.min("node") != F.max("node")).alias("shared")
    )
    frontier = materialize(
        sources.select(node_col, node_col).toDF("node", "source").distinct()
    )
    results = []
    min_source = F.min("source").alias("source")

    with ExitStack() as stack:

        def materialize_scoped(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df, spark))

        unvisited = materialize_scoped(
            lookup_join(memberships, links.where("shared"), "link", how="left_semi")
        )
        for hops in count():
            results.append(frontier.select("node", lit(hops).alias("hops"), "source"))
            with stack.pop_all():
                if hops.bit_count() == 1:
                    reachable = materialize_scoped(
                        _get_reachable_components(unvisited, frontier)
                    )
                    fits_in_task = F.col("memberships") <= memberships_per_task
                    results.append(
                        _search_components(
                            reachable.where(fits_in_task), hops, memberships_per_task
                        )
                    )
                    unvisited = reachable.where(~fits_in_task).select("node", "link")
                    if unvisited.isEmpty():
                        break
                visited_links = lookup_join(
                    unvisited, frontier, "node", how="inner"
                ).groupBy("link")
                visited_links = materialize_scoped(visited_links.agg(min_source))
                reached = lookup_join(
                    unvisited, visited_links, "link", how="inner"
                ).groupBy("node")
                reached = reached.agg(min_source)
                # Unvisited links have no members in earlier levels, so only exclude the frontier.
                frontier = materialize(reached.join(frontier, "node", "left_anti"))
                if frontier.isEmpty():
                    break
                unvisited = materialize_scoped(
                    lookup_join(unvisited, visited_links, "link", how="left_anti")
                )
    return union_all(results).toDF(node_col, "hops", "nearest_source")


def _get_reachable_components(memberships: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the memberships of components with a frontier node, plus a count per component."""
    nodes = components(build_star_edges(memberships, "node", "link")).join(
        frontier, "node", "left"
    )
    labelled = lookup_join(memberships, nodes, "node", how="inner")
    component_stats = labelled.groupBy("component").agg(
        F.count("*").alias("memberships"), F.count("source").alias("touched")
    )
    return lookup_join(
        labelled, component_stats.where(F.col("touched") > 0), "component", how="inner"
    )


def _search_components(
    memberships: DataFrame, start_hops: int, memberships_per_task: int
) -> DataFrame:
    """Finish the breadth-first search of small components in memory, batching many per task."""
    node_type = memberships.schema["node"].dataType.simpleString()

    def run_local_bfs(table: pa.Table) -> pa.Table:
        links_by_node = defaultdict(list)
        members_by_link = defaultdict(list)
        frontier = {}
        for node, link, source in zip(
            *(table[c].to_pylist() for c in ("node", "link", "source"))
        ):
            links_by_node[node].append(link)
            members_by_link[link].append(node)
            if source is not None:
                frontier[node] = source
        # The queue stays sorted by (hops, source), so the first visit to a node is optimal.
        queue = sorted((start_hops, source, node) for node, source in frontier.items())
        visited = set(frontier)
        for hops, source, node in queue:
            for link in links_by_node[node]:
                new_nodes = set(members_by_link.pop(link, ())) - visited
                visited |= new_nodes
                queue += [(hops + 1, source, member) for member in new_nodes]
        schema = pa.schema(
            {
                "hops": pa.int32(),
                "source": table["node"].type,
                "node": table["node"].type,
            }
        )
        return pa.table(list(zip(*queue)), schema=schema)[len(frontier) :]

    n_buckets = max(
        2 * memberships.count() // memberships_per_task,
        shuffle_partitions(memberships.sparkSession),
    )
    bucket = pmod(xxhash64("component"), lit(n_buckets)).alias("share")
    grouped = memberships.select(
        bucket, "node", to_json("link").alias("link"), "source"
    ).groupBy("share")
    return materialize(
        grouped.applyInArrow(
            run_local_bfs, f"hops int, source {node_type}, node {node_type}"
        )
    )
