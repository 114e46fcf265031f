"""Test that running sums and lag values computed across blocks match plain window functions."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from coverlake.operators.ordered import BLOCK, OrderedRows
from tests.support import tuples


@pytest.fixture
def window(spark):
    return Window.partitionBy("key").orderBy("place")


@pytest.fixture
def rows(spark):
    data = [("hot" if n % 2 else f"k{n % 14}", n, n % 7 or None) for n in range(400)]
    return spark.createDataFrame(data, "key string, place int, value int")


@pytest.mark.parametrize("blocks", [1, 5, 40])
def test_results_do_not_depend_on_block_boundaries(rows, window, blocks):
    result = (
        OrderedRows.of(rows, ["key"], ["place"], blocks)
        .with_running_sum(so_far=col("place"))
        .with_previous(before=col("value"))
    )
    expected = rows.select("*", F.sum("place").over(window), lag("value").over(window))
    assert tuples(result.rows()) == tuples(expected)


def test_lag_handles_blocks_emptied_by_filter(rows, window):
    predicate = ~col("place").between(50, 350)
    filtered = OrderedRows.of(rows, ["key"], ["place"], 40).where(predicate)
    expected = rows.where(predicate).select("*", lag("place").over(window))
    assert tuples(filtered.with_previous(before=col("place")).rows()) == tuples(
        expected
    )


def test_hot_key_spans_multiple_blocks(rows):
    blocks = OrderedRows.of(rows, ["key"], ["place"], 10).blocks
    assert blocks.where(col("key") == "hot").select(BLOCK).distinct().count() >= 5
