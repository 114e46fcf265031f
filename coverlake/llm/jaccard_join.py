"""Exact Jaccard similarity self-join on word shingles, using dual traversal of signature trees.

In a single tree over the whole corpus, the bitmaps would saturate a few levels above the leaves.
The sets are therefore distributed across a forest so that every similar pair shares a tree:

1. Count shingles across the corpus and deduplicate identical sets. Filter out sets with too few
   shared shingles to reach the similarity threshold.
2. Apply prefix filtering: two similar sets must share one of their rarest shingles. Sets containing
   such a shingle are assigned to the tree of the smallest of them, so a cluster of near-duplicates
   is compared in one tree rather than once per shingle.
3. Traverse each tree within the weight limit in a single task (``signature_tree``). Larger trees
   are sharded. Their upper levels are stored as DataFrames and traversed with joins, and only the
   shard pairs left after pruning are sent to tasks. Nothing is capped or sampled.

Shingles are compared by 64-bit hashes and whole sets by 128-bit digests.
"""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_repeat,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    floor,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.types import StructType

from coverlake.llm import arrays, tasks
from coverlake.llm.blocks import BLOCK, ROW, DocumentBlocks, lookup_hash_counts
from coverlake.llm.signature_tree import (
    TreeLevel,
    SignatureTree,
    meets_jaccard_threshold,
)
from coverlake.llm.tasks import Columns
from coverlake.llm.words import Words
from coverlake.operators.graphs import components
from coverlake.operators.joins import lookup_join
from coverlake.operators.ordered import OrderedRows
from coverlake.sources.scratch import materialize, materialized

BLOCK_BYTES = 8 * 2**20

# A set's weight is its shared shingle count plus this overhead, which bounds the sets per shard.
SET_WEIGHT = 256

# Fan-out and bitmap width of the tree levels above the shards.
UPPER_FAN_OUT = 16
UPPER_BITS = 2**16

_CELL_COLUMNS = ["tree", "a", "b", "index", "node", "component"]
_SETS_SCHEMA = (
    "block long, row long, doc_id long, size long, digest binary, shared array<long>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking texts whose shingle sets have Jaccard similarity >= ``percent``.

    A shingle is ``shingle_words`` consecutive words after ASCII lowercasing. A shorter text forms a
    single shingle. ``shard_weight`` and ``block_bytes`` bound task memory and do not affect results.
    """

    percent: int = 80
    shingle_words: int = 5
    shard_weight: int = 500_000
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "percent must be from 1 to 100, and a shingle at least one word"
            )


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, component_size) for every row of ``docs``.

    Each group is a connected component of the similarity graph, identified by its minimum
    ``doc_id``. A text that is null or has no words has no shingles and forms a singleton. Every row
    is a separate document, even with a null or duplicate id, so repeated rows count as duplicates.
    Other columns are ignored, and texts are never truncated.
    """
    blocks = DocumentBlocks.of(docs.select("doc_id", "text"), similarity.block_bytes)
    return _assign_components(blocks, similarity).drop(BLOCK, ROW, "is_first")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the lowest id in each group from :func:`find_near_duplicate_groups`.

    Null ids sort last, and ties are broken by read order.
    """
    blocks = DocumentBlocks.of(docs, similarity.block_bytes)
    duplicates = (
        _assign_components(blocks, similarity)
        .where(~col("is_first"))
        .select(BLOCK, ROW)
    )
    deduplicated = blocks.receiving(duplicates).apply(
        _drop_rows, StructType(blocks.document_fields)
    )
    return blocks.with_input_names(deduplicated)


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets and the document-to-set mapping.

    Pairs are (set_a, set_b, intersection, union), and the mapping has one (doc_id, set_id) per input
    row. Set ids are only valid within one call. A cluster of near-duplicates produces quadratically
    many pairs, which :func:`find_near_duplicate_groups` avoids enumerating. Edge cases such as null
    texts and duplicate ids are handled as in that function.
    """
    blocks = DocumentBlocks.of(docs.select("doc_id", "text"), similarity.block_bytes)
    with _build_forest(blocks, similarity) as forest:
        links = forest.all_links().withColumnsRenamed({"a": "set_a", "b": "set_b"})
        members = forest.documents.select("doc_id", col("node").alias("set_id"))
        return materialize(links), materialize(members)


def _assign_components(
    blocks: DocumentBlocks, similarity: SimilarityConfig
) -> DataFrame:
    with _build_forest(blocks, similarity) as forest:
        labeled_docs = materialize(
            _with_component(forest.documents, forest.components())
        )
        component_stats = labeled_docs.groupBy("component").agg(
            F.min("doc_id").alias("component_id"),
            count("*").alias("component_size"),
            min_by(ROW, struct(isnull("doc_id"), "doc_id", ROW)).alias("first_row"),
        )
    return lookup_join(labeled_docs, component_stats, "component").select(
        BLOCK,
        ROW,
        "doc_id",
        col("size").alias("n_shingles"),
        "component_id",
        "component_size",
        (col(ROW) == col("first_row")).alias("is_first"),
    )


@dataclass(frozen=True)
class _Forest:
    """Signature trees over a corpus. A node is a distinct set, identified by its first row.

    ``documents``: block, row, doc_id, size and node of every document.
    ``sets``: node, size and shared shingles of each candidate set.
    ``leaves``: tree, node, size and weight of each leaf, plus its tree's shard count.
    """

    similarity: SimilarityConfig
    documents: DataFrame
    sets: DataFrame
    leaves: DataFrame

    def components(self) -> DataFrame:
        """Return (node, component) for each set with at least one link.

        Large trees are first randomly sharded twice, which connects most of each near-duplicate
        cluster at linear cost. The full traversal then skips sets that are already connected.
        """
        rounds = sequence(lit(0), (col("shards") > 1).cast("int"))
        replicated_leaves = self.leaves.withColumn("deal", explode(rounds))
        shard = 2 * pmod(xxhash64("deal", "node"), col("shards")) + col("deal")
        cells = _build_self_join_cells(replicated_leaves, shard)
        labels = materialize(
            components(self._links_in(cells, spanning=True).select("a", "b"))
        )
        sharded_leaves = self.leaves.where(col("shards") > 1)
        if sharded_leaves.isEmpty():
            return labels
        cells = self._surviving_cells(_with_component(sharded_leaves, labels))
        new_links = materialize(self._links_in(cells, spanning=True).select("a", "b"))
        if new_links.isEmpty():
            return labels
        return components(new_links.union(labels.select("node", "component")))

    def all_links(self) -> DataFrame:
        singletons = self.leaves.withColumns(
            {"component": col("node"), "is_linked": lit(False)}
        )
        unsharded_cells = _build_self_join_cells(
            self.leaves.where(col("shards") == 1), lit(0)
        )
        sharded_cells = self._surviving_cells(singletons.where(col("shards") > 1))
        return self._links_in(
            sharded_cells.union(unsharded_cells), spanning=False
        ).distinct()

    def _links_in(self, cells: DataFrame, spanning: bool) -> DataFrame:
        """Find each cell's links in a task. A cell holds the leaves of shards a and b of a tree."""
        leaves = lookup_join(cells, self.sets, "node")
        find_links = partial(_find_cell_links, self.similarity.percent, spanning)
        schema = "a long, b long, intersection long, union long"
        return tasks.map_groups(leaves, ["tree", "a", "b"], find_links, schema)

    def _surviving_cells(self, leaves: DataFrame) -> DataFrame:
        """Return the leaves of each shard pair (a, b) that is not pruned by the upper levels.

        Leaves are sorted so that a shard holds mostly one component, or singletons of similar size.
        """
        cluster_key = when(col("is_linked"), col("component")).otherwise(-1)
        ordered = OrderedRows.of(
            leaves.withColumn("family", cluster_key),
            ["tree"],
            ["family", "size", "node"],
        )
        shard = floor((col("reach") - col("weight")) / self.similarity.shard_weight)
        leaves = materialize(
            ordered.with_running_sum(reach=col("weight"))
            .rows()
            .select("tree", shard.alias("index"), "node", "component")
        )
        schema = (
            "tree long, index long, bitmap array<long>, slack long, least_size long, "
            "most_tokens long, low long, high long"
        )
        shards = tasks.map_groups(
            lookup_join(leaves, self.sets, "node"),
            ["tree", "index"],
            _build_shard_node,
            schema,
        )
        pairs = _traverse_upper_levels(materialize(shards), self.similarity.percent)
        pair_shards = pairs.withColumn(
            "index", explode(array_distinct(array("a", "b")))
        )
        return lookup_join(pair_shards, leaves, "tree", "index").select(_CELL_COLUMNS)


@contextmanager
def _build_forest(
    blocks: DocumentBlocks, similarity: SimilarityConfig
) -> Iterator[_Forest]:
    """Build the forest for a corpus. Its scratch tables are released when the context exits."""
    spark = blocks.rows.sparkSession
    shingle_words = similarity.shingle_words
    with tasks.shuffles_released(spark), ExitStack() as stack:

        def materialize_scoped(df: DataFrame) -> DataFrame:
            return stack.enter_context(materialized(df, spark))

        counted_blocks = blocks.counting(
            lambda docs: _build_shingle_sets(shingle_words, docs)[1]
        )
        all_sets = materialize_scoped(
            counted_blocks.apply(partial(_summarize_sets, similarity), _SETS_SCHEMA)
        )
        sets = materialize_scoped(
            all_sets.where(F.size("shared") > 0)
            .groupBy("digest", "size")
            .agg(F.min(ROW).alias("node"), first("shared").alias("shared"))
        )
        documents = lookup_join(
            all_sets, sets.select("digest", "node"), "digest"
        ).select(BLOCK, ROW, "doc_id", "size", coalesce("node", ROW).alias("node"))
        leaves = materialize_scoped(
            _with_shard_counts(
                materialize_scoped(_build_leaves(sets, similarity.percent)), similarity
            )
        )
        yield _Forest(similarity, documents, sets.drop("digest"), leaves)


def _build_leaves(sets: DataFrame, percent: int) -> DataFrame:
    """Return (tree, node, size, weight), assigning sets so that every similar pair shares a tree."""
    size = col("size")
    n_shared = F.size("shared").cast("long")
    min_overlap = floor((size * percent + 99) / 100)
    prefix = F.slice("shared", 1, (n_shared - min_overlap + 1).cast("int"))
    postings = sets.select(
        "node", "size", n_shared.alias("n_shared"), prefix.alias("prefix")
    ).select(
        "node", "size", "n_shared", posexplode("prefix").alias("position", "shingle")
    )
    smallest_sets = (
        postings.groupBy("shingle")
        .agg(
            F.min(struct("size", "node")).alias("smallest"), count("*").alias("holders")
        )
        .where(col("holders") > 1)
    )
    # Positional filter: if this is a pair's rarest common shingle, no earlier one is in the overlap.
    max_overlap = col("n_shared") - col("position")
    return (
        lookup_join(postings, smallest_sets, "shingle", how="inner")
        .where(
            meets_jaccard_threshold(percent, max_overlap, size + col("smallest.size"))
        )
        .select(
            col("smallest.node").alias("tree"),
            "node",
            "size",
            (col("n_shared") + SET_WEIGHT).alias("weight"),
        )
        .distinct()
    )


def _with_shard_counts(leaves: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    n_shards = ceil(F.sum("weight") / similarity.shard_weight)
    trees = leaves.groupBy("tree").agg(
        n_shards.alias("shards"), count("*").alias("leaves")
    )
    return lookup_join(
        leaves, trees.where(col("leaves") > 1).drop("leaves"), "tree", how="inner"
    )


def _build_self_join_cells(leaves: DataFrame, shard: Column) -> DataFrame:
    """Build cells that pair each shard with itself, with every node in its own component."""
    columns = {"a": shard, "b": shard, "index": shard, "component": col("node")}
    return leaves.withColumns(columns).select(_CELL_COLUMNS)


def _with_component(df: DataFrame, labels: DataFrame) -> DataFrame:
    return lookup_join(df, labels.select("node", "component"), "node").withColumns(
        {
            "is_linked": isnotnull("component"),
            "component": coalesce("component", "node"),
        }
    )


def _traverse_upper_levels(shards: DataFrame, percent: int) -> DataFrame:
    """Return the candidate shard pairs (tree, a, b), a <= b, that may link two components."""
    levels = [shards]
    max_index = shards.agg(F.max("index")).first()[0]
    while max_index:
        levels.append(materialize(_build_parent_nodes(levels[-1])))
        max_index //= UPPER_FAN_OUT

    pairs = levels[-1].select("tree", col("index").alias("a"), col("index").alias("b"))
    for level in reversed(levels[:-1]):
        for side in ("a", "b"):
            nodes = level.select(
                "tree",
                _parent_index().alias(side),
                struct(*level.columns).alias(f"{side}_node"),
            )
            pairs = lookup_join(pairs, nodes, "tree", side, how="inner")
        a, b = col("a_node"), col("b_node")
        pairs = pairs.where((a["index"] <= b["index"]) & _may_link(percent, a, b))
        pairs = materialize(
            pairs.select("tree", a["index"].alias("a"), b["index"].alias("b"))
        )
    return pairs


def _parent_index() -> Column:
    return floor(col("index") / UPPER_FAN_OUT)


def _build_parent_nodes(nodes: DataFrame) -> DataFrame:
    empty_bitmap = array_repeat(lit(0).cast("long"), UPPER_BITS // 64)
    merged_bitmap = aggregate(
        collect_list("bitmap"),
        empty_bitmap,
        lambda acc, bitmap: zip_with(acc, bitmap, lambda x, y: x.bitwiseOR(y)),
    )
    return nodes.groupBy("tree", _parent_index().alias("index")).agg(
        merged_bitmap.alias("bitmap"),
        *[F.min(name).alias(name) for name in ("least_size", "low")],
        *[F.max(name).alias(name) for name in ("slack", "most_tokens", "high")],
    )


def _may_link(percent: int, a: Column, b: Column) -> Column:
    """Check that two nodes span multiple components and pass :meth:`TreeLevel.may_link`'s bound."""
    common_bits = zip_with(
        a["bitmap"], b["bitmap"], lambda x, y: bit_count(x.bitwiseAND(y))
    )
    max_overlap = aggregate(
        common_bits, least(a["slack"], b["slack"]), lambda acc, n: acc + n
    )
    max_overlap = least(max_overlap, a["most_tokens"], b["most_tokens"])
    spans_components = (a["low"] != b["high"]) | (a["high"] != b["low"])
    return spans_components & meets_jaccard_threshold(
        percent, max_overlap, a["least_size"] + b["least_size"]
    )


def _build_shingle_sets(
    shingle_words: int, docs: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and hashes of each text's distinct shingles, in ascending hash order."""
    sizes, sets = [], []
    for texts in arrays.slices(docs["text"]):
        words = Words.of(pc.ascii_lower(texts))
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        offsets = arrays.lengths_to_offsets(counts)
        widths = np.minimum(words.counts, shingle_words)
        shingles = np.empty(len(starts), np.uint64)
        for width in np.unique(widths).tolist():
            mask = np.repeat(widths == width, counts)
            shingles[mask] = words.window_hashes(starts[mask], width)
        for doc_shingles in np.split(shingles, offsets[1:-1]):
            doc_shingles.sort()
        run_starts = arrays.run_offsets(
            arrays.offsets_to_row_indices(offsets), shingles
        )[:-1]
        sizes.append(np.diff(np.searchsorted(run_starts, offsets)))
        sets.append(shingles[run_starts])
    return arrays.lengths_to_offsets(np.concatenate(sizes)), np.concatenate(sets)


def _summarize_sets(
    similarity: SimilarityConfig, docs: pa.Table, mail: pa.Table
) -> Columns:
    """Return each set's size, digest and shared shingles, rarest first.

    ``mail`` supplies the corpus-wide shingle counts. The shared list is empty if the set has too
    few shared shingles to reach the similarity threshold.
    """
    offsets, shingles = _build_shingle_sets(similarity.shingle_words, docs)
    counts = lookup_hash_counts(shingles, mail)
    sizes = np.diff(offsets)
    row_indices = arrays.offsets_to_row_indices(offsets)
    n_shared = arrays.row_sums(counts > 1, offsets)
    is_candidate = 100 * n_shared >= similarity.percent * sizes
    shared = np.flatnonzero((counts > 1) & is_candidate[row_indices])
    shared = shared[
        np.argsort(row_indices[shared] << 32 | counts[shared], kind="stable")
    ]
    hash_sums = [
        arrays.row_sums(hashes, offsets, np.uint64)
        for hashes in (shingles, arrays.mix64(shingles))
    ]
    digests = np.column_stack(hash_sums).view(np.uint8)
    return {
        BLOCK: docs[BLOCK],
        ROW: docs[ROW],
        "doc_id": docs["doc_id"],
        "size": sizes,
        "digest": arrays.as_binary(digests.shape[1] * np.arange(len(offsets)), digests),
        "shared": arrays.to_list_array(
            arrays.lengths_to_offsets(n_shared * is_candidate),
            shingles[shared].view(np.int64),
        ),
    }


def _find_cell_links(percent: int, spanning: bool, leaves: pa.Table) -> Columns:
    # Sort each shard so that adjacent leaves share a component, or else a minimum shingle hash.
    offsets, shingles = arrays.get_offsets_and_values(leaves["shared"])
    _, labels, component_sizes = np.unique(
        leaves["component"], return_inverse=True, return_counts=True
    )
    cluster_keys = np.where(component_sizes[labels] > 1, labels, -1)
    min_shingles = np.minimum.reduceat(shingles, offsets[:-1])
    shards = leaves["index"].to_numpy()
    order = np.lexsort((leaves["size"], min_shingles, cluster_keys, shards))
    shard_boundary = np.count_nonzero(shards < shards.max()) or None
    nodes = leaves["node"].to_numpy()[order]
    sizes = leaves["size"].to_numpy()[order]

    tree = SignatureTree(
        *arrays.get_offsets_and_values(leaves["shared"].take(order)), sizes
    )
    links = tree.links(percent, labels[order] if spanning else None, shard_boundary)
    a, b, overlaps = np.fromiter(links, (np.int64, 3)).T
    return {
        "a": np.minimum(nodes[a], nodes[b]),
        "b": np.maximum(nodes[a], nodes[b]),
        "intersection": overlaps,
        "union": sizes[a] + sizes[b] - overlaps,
    }


def _build_shard_node(leaves: pa.Table) -> Columns:
    sizes = leaves["size"].to_numpy()
    labels = leaves["component"].to_numpy()
    node = TreeLevel.leaves(
        *arrays.get_offsets_and_values(leaves["shared"]), sizes, UPPER_BITS
    ).parents(len(sizes))
    return node._asdict() | {
        "tree": leaves["tree"][:1],
        "index": leaves["index"][:1],
        "bitmap": list(node.bitmaps.view(np.int64)),
        "low": [labels.min()],
        "high": [labels.max()],
    }


def _drop_rows(docs: pa.Table, dropped: pa.Table) -> Columns:
    return docs.filter(pc.invert(pc.is_in(docs[ROW], dropped[ROW])))
