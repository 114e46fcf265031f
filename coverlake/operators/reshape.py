"""Small helpers for reshaping DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct, trim


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def explode_records(records: Iterable[Mapping[str, object]]) -> Column:
    """Return a generator that explodes each row into one row per record of columns or literals."""
    structs = [
        struct(*[lit(value).alias(name) for name, value in record.items()])
        for record in records
    ]
    return inline(array(*structs))


def create_report_df(
    spark: SparkSession, records: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame of report counts, or of labels that keep empty groups in a report."""
    return spark.createDataFrame(pa.Table.from_pylist(list(records)))


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.withColumns({name: trim(name) for name in columns})
