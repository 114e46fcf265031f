"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    sqrt,
    struct,
    xxhash64,
)

from coverlake.functions.keys import short_hash
from coverlake.operators.reshape import union_all
from coverlake.session import shuffle_partitions

# A key that produces more joined rows than this is salted across several tasks.
ROWS_PER_CELL = 20_000

# Caps the broadcast list of salted keys. Any key past the cap produces under 0.01% of the joined
# rows and is joined without salting.
MAX_SALTED_KEYS = 10_000

# Up to this many keys are pushed down as an IN filter; larger sets use a min/max range filter.
MAX_LISTED_KEYS = 1_000

# Broadcast key bitmap size, in 64-bit words. Three million keys give about 10% false positives.
BITMAP_WORDS = 2**19


def lookup_join(
    facts: DataFrame, lookup: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join a fact table with many rows per key to a lookup table with one or a few rows per key.

    Spark broadcasts the lookup table if it is small enough; otherwise AQE splits skewed fact
    partitions at run time. AQE only does so if the join has its own shuffle on both sides and
    nothing else depends on its partitioning, which is not the case next to an aggregation on the
    same key. Adding a temporary hash of the key to the join keys guarantees both conditions.
    """
    facts, lookup = (
        df.withColumn("_hash", short_hash(*keys)) for df in (facts, lookup)
    )
    return facts.join(lookup, ["_hash", *keys], how).drop("_hash")


def prune_by_keys(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` occurs in ``keys_df``, which should be cheap to read twice.

    The keys, or their min/max range, are pushed down as a filter, which enables data skipping on
    files sorted by the key.
    """
    keys = keys_df.select(key).distinct()
    key_values = [row[key] for row in keys.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) > MAX_LISTED_KEYS:
        in_range = rows.where(
            col(key).between(*keys_df.agg(F.min(key), F.max(key)).first())
        )
        candidates, _ = split_by_key_bitmap(in_range, keys, [key])
        return lookup_join(candidates, keys, key, how="left_semi").select(rows.columns)
    return rows.where(col(key).isin(key_values))


def split_by_key_bitmap(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches in ``other``. Null-safe.

    A fixed-size broadcast bitmap acts as a map-side Bloom filter, so only the possible matches need
    shuffling for an exact join. More keys cause more false positives, but never false negatives.
    """
    key_hash = xxhash64(*keys)
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = other.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    is_set = coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    return probed.where(is_set).select(rows.columns), probed.where(~is_set).select(
        rows.columns
    )


def one_to_many_join(
    parents: DataFrame,
    children: DataFrame,
    *keys: str,
    how: str = "left",
    one_parent_per_key: bool = False,
    parent_keys: DataFrame | None = None,
    child_keys: DataFrame | None = None,
    rows_per_cell: int = ROWS_PER_CELL,
) -> DataFrame:
    """Join each parent to all its children with a 'left' or 'inner' join, salting skewed keys.

    Spark cannot split the right side of a left join or predict that small inputs will produce a
    large output, so each skewed key gets a two-dimensional salt grid. Parents are hashed to grid
    rows and children to grid columns, and every pair is matched in exactly one cell.

    Grids are sized from per-key row counts. ``one_parent_per_key`` skips counting the parents.
    ``parent_keys`` may be a cheaper table with approximately the parents' keys, and ``child_keys``
    one with exactly the children's keys, such as the children before deduplication.
    """
    parents_to_count = parents if parent_keys is None else parent_keys
    parents_to_count = None if one_parent_per_key else parents_to_count
    children_to_count = children if child_keys is None else child_keys
    salt_grids = broadcast(
        _compute_salt_grids(parents_to_count, children_to_count, keys, rows_per_cell)
    )

    def add_salt(
        rows: DataFrame, salt_col: str, replica_col: str, skew_flag_col: str
    ) -> DataFrame:
        salt = pmod(F.hash(*rows.columns), col(salt_col))
        replica_ids = sequence(lit(0), coalesce(col(replica_col) - 1, lit(0)))
        return rows.join(salt_grids, list(keys), "left").select(
            *rows.columns,
            coalesce(salt, lit(0)).alias(salt_col),
            explode(replica_ids).alias(replica_col),
            isnotnull(salt_col).alias(skew_flag_col),
        )

    joined = lookup_join(
        add_salt(parents, "_line", "_column", "_crowded_parent"),
        add_salt(children, "_column", "_line", "_crowded_child"),
        *keys,
        "_line",
        "_column",
        how=how,
    ).drop("_line", "_column")
    # A salted parent always has children, so its unmatched replicas must not add output rows.
    is_unmatched_replica = col("_crowded_parent") & isnull("_crowded_child")
    return joined.where(~is_unmatched_replica).drop("_crowded_parent", "_crowded_child")


def _compute_salt_grids(
    parents: DataFrame | None,
    children: DataFrame,
    keys: Sequence[str],
    rows_per_cell: int,
) -> DataFrame:
    """Compute the salt grid dimensions that minimize row replication for each skewed key."""
    key_rows = children.select(*keys, lit(True).alias("_child"))
    if parents is not None:
        key_rows = union_all([key_rows, parents.select(*keys)])
    child_count = count("_child").cast("double")
    parent_count = lit(1) if parents is None else count("*") - child_count
    key_counts = key_rows.groupBy(*keys).agg(
        child_count.alias("_children"), (parent_count * child_count).alias("_joined")
    )

    joined_count = col("_joined")
    max_cells = 4 * shuffle_partitions(children.sparkSession)
    num_cells = least(ceil(joined_count / rows_per_cell), lit(max_cells))
    num_columns = least(
        ceil(col("_children") * sqrt(num_cells / joined_count)), num_cells
    ).cast("int")
    return (
        key_counts.where(joined_count > rows_per_cell)
        .orderBy(joined_count.desc(), *keys)
        .limit(MAX_SALTED_KEYS)
        .select(
            *keys,
            ceil(num_cells / num_columns).cast("int").alias("_line"),
            num_columns.alias("_column"),
        )
    )


def null_safe_key(keys: Sequence[str]) -> dict[str, Column]:
    """Build null-safe join key columns. The hash comes first because it sorts faster."""
    return {"_hash": short_hash(*keys), "_key": struct(*keys)}


def null_safe_semi_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``other``, treating nulls as equal."""
    return _filter_by_keys(rows, other, keys, "left_semi")


def null_safe_anti_join(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not occur in ``other``, treating nulls as equal."""
    return _filter_by_keys(rows, other, keys, "left_anti")


def _filter_by_keys(
    rows: DataFrame, other: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    join_key = null_safe_key(keys)
    joined = rows.withColumns(join_key).join(
        other.withColumns(join_key).select(*join_key), list(join_key), how
    )
    return joined.drop(*join_key)
