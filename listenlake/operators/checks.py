"""Constraint and data-test checks that report failures instead of raising.

Every check yields rows of (table_name, column_name, rule, failures).
Not-null and length checks of one table share one aggregate; unique checks
are one grouped count per column; foreign keys are one anti-join each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "column_name", "rule", "failures"]


def _row(table: str, column: str, rule: str, failures) -> "F.Column":
    return F.struct(
        F.lit(table).alias("table_name"),
        F.lit(column).alias("column_name"),
        F.lit(rule).alias("rule"),
        failures.cast("long").alias("failures"),
    )


def column_checks(
    df: DataFrame,
    table: str,
    not_null: tuple[str, ...] | list[str] = (),
    max_lengths: dict[str, int] | None = None,
) -> DataFrame:
    """Not-null and character-length checks of one table in a single aggregate."""
    max_lengths = max_lengths or {}
    aggs = [_row(table, c, "not_null", F.count_if(F.col(c).isNull())) for c in not_null]
    aggs += [_row(table, c, "max_length", F.count_if(F.length(F.col(c)) > n)) for c, n in max_lengths.items()]
    return df.agg(F.array(*aggs).alias("r")).select(F.inline("r"))


def unique_check(df: DataFrame, table: str, column: str, count: str = "rows") -> DataFrame:
    """Repeated non-NULL values of ``column``.

    ``count="rows"`` counts the rows carrying a repeated value; ``count="values"``
    counts the distinct repeated values.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
    measure = F.col("n") if count == "rows" else F.lit(1)
    failures = F.coalesce(F.sum(F.when(F.col("n") > 1, measure)), F.lit(0))
    return counts.agg(_row(table, column, "unique", failures).alias("r")).select("r.*")


def relationship_check(
    child: DataFrame, table: str, column: str, parent: DataFrame, parent_column: str, rule: str = "relationships"
) -> DataFrame:
    """Child rows whose non-NULL ``column`` value is absent from ``parent.parent_column``."""
    keys = parent.select(F.col(parent_column).alias("__parent_key")).where(F.col("__parent_key").isNotNull()).distinct()
    orphans = child.select(column).where(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("__parent_key"), "left_anti"
    )
    return orphans.agg(_row(table, column, rule, F.count(F.lit(1))).alias("r")).select("r.*")


def union_reports(reports: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), reports)
