"""Find and apply the inserts, updates and deletes between two states of a keyed table.

A set of changes has the table's columns and a ``_change`` column. Null keys are equal.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from coverlake.operators.joins import null_safe_key, with_keys_of, without_keys_of
from coverlake.operators.latest import Grain, greatest_row
from coverlake.operators.reshape import union_all

CHANGE = "_change"
INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"


def side_by_side(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key of either table, with the whole rows as structs ``old`` and ``new``."""
    key = null_safe_key(keys)
    row = struct(*new.columns)
    old = old.withColumns({**key, "old": row})
    new = new.withColumns({**key, "new": row})
    return old.join(new, list(key), "full").select("old", "new")


def differences(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The changes that turn ``old`` into ``new``. Columns that ``new`` lacks cause no update."""
    change = (
        when(col("old").isNull(), INSERTED)
        .when(col("new").isNull(), DELETED)
        .when(col("old") != col("new"), UPDATED)
    )
    return (
        side_by_side(old, new, keys)
        .select(coalesce("new", "old").alias("row"), change.alias(CHANGE))
        .where(col(CHANGE).isNotNull())
        .select("row.*", CHANGE)
    )


def superseding(stored: DataFrame, load: DataFrame, grain: Grain) -> DataFrame:
    """``old`` and ``new`` for each key that ``load`` brings first or in a later version.

    The stored table is first narrowed to the load's keys, so a small load does not shuffle it.
    """
    incoming = grain.latest(load, *load.columns).select(load.columns)
    touched = with_keys_of(stored, incoming, grain.keys)
    before, after = (
        struct(*[f"{side}.{c}" for c in grain.order]) for side in ("old", "new")
    )
    return side_by_side(touched, incoming, grain.keys).where(
        col("old").isNull() | (after > before)
    )


def upserts(stored: DataFrame, load: DataFrame, grain: Grain) -> DataFrame:
    """The changes that bring a table of latest versions up to date with ``load``."""
    change = when(col("old").isNull(), INSERTED).otherwise(UPDATED)
    return superseding(stored, load, grain).select("new.*", change.alias(CHANGE))


def marked(rows: DataFrame, change: str) -> DataFrame:
    return rows.withColumn(CHANGE, lit(change))


def apply_changes(
    rows: DataFrame, change_sets: Sequence[DataFrame], keys: Sequence[str]
) -> DataFrame:
    """``rows`` after each set of changes in turn. An update of an absent key inserts it."""
    changes = union_all(
        change_set.withColumn("_turn", lit(turn))
        for turn, change_set in enumerate(change_sets)
    )
    untouched = without_keys_of(rows, changes, keys)
    if len(change_sets) > 1:
        values = [name for name in rows.columns if name not in keys]
        changes = greatest_row(changes, keys, ["_turn", CHANGE, *values])
    return untouched.unionByName(
        changes.where(col(CHANGE) != DELETED).select(rows.columns)
    )
