"""Named data quality rules. A row fails a rule if the condition is false or null."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from coverlake.functions.measures import total
from coverlake.operators.reshape import create_report_df, union_all

Rules = Mapping[str, Column]


def not_null_rules(*columns: str) -> dict[str, Column]:
    """Build a not-null rule for each column. Blank strings pass."""
    return {name: col(name).isNotNull() for name in columns}


def violates_rule(rule: Column) -> Column:
    return ~coalesce(rule, lit(False))


def all_true(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def filter_valid_rows(df: DataFrame, rules: Rules) -> DataFrame:
    return df.where(all_true(rules.values()))


def count_rule_failures(
    tables: Mapping[str, DataFrame], rules: Mapping[str, Rules]
) -> DataFrame:
    """Count, per table and rule, the rows that fail the rule and those that fail only that rule.

    The result also has each table's row count before and after applying all rules. Every metric is
    derived from a single scan that counts rows per combination of failed rules.
    """

    def build_failure_mask(name: str) -> Column:
        indexed_rules = enumerate(rules[name].values())
        return sum(when(rule, 0).otherwise(1 << index) for index, rule in indexed_rules)

    failure_masks = union_all(
        df.select(
            lit(name).alias("table_name"), build_failure_mask(name).alias("failed")
        )
        for name, df in tables.items()
    )
    rule_records = (
        {"table_name": name, "rule": rule, "bit": 1 << index}
        for name in tables
        for index, rule in enumerate(rules[name])
    )
    failure_mask = col("failed")
    rule_bit = col("bit")
    row_count = col("count")
    return (
        create_report_df(failure_masks.sparkSession, rule_records)
        .join(
            failure_masks.groupBy("table_name", failure_mask).count(),
            "table_name",
            "left",
        )
        .groupBy("table_name", "rule")
        .agg(
            total(row_count).alias("rows_before"),
            total(when(failure_mask == 0, row_count)).alias("rows_after"),
            total(when(failure_mask.bitwiseAND(rule_bit) != 0, row_count)).alias(
                "failed_rows"
            ),
            total(when(failure_mask == rule_bit, row_count)).alias("only_failure_rows"),
        )
    )
