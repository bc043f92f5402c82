"""Trailing-window distinct counts ("active users in the last N days").

``count(DISTINCT ...)`` over a sliding window frame is not supported by
Spark, and daily distinct counts cannot be summed.  Two exact plans:

* :func:`trailing_distinct_count` (no grouping): each entity's active days
  are turned into disjoint coverage intervals, ``[day, min(day + N - 1,
  next_day - 1)]``, and a running sum over +1/-1 boundary deltas counts the
  intervals covering each date.  Work is linear in distinct entity-days, for
  any N; the per-entity window holds at most one row per calendar day, so a
  hot entity cannot overload a task.
* :func:`trailing_distinct_count_by` (with grouping columns): the same per
  group, read at every date that has an event in any group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _coverage(events: DataFrame, keys: list[str], date_col: str, window_days: int) -> DataFrame:
    """(keys, start, end): disjoint intervals of the dates on which a key counts as active.

    A key's days are gathered into one short list before the shuffle, at most one entry
    per calendar day.
    """
    known = events.where(F.col(keys[-1]).isNotNull())
    days = known.groupBy(*keys).agg(F.array_sort(F.collect_set(date_col)).alias("days"))
    pairs = F.arrays_zip("days", F.slice("days", 2, F.greatest(F.size("days"), F.lit(1))))
    listed = days.select(*keys, F.inline(pairs).alias("start", "next"))
    end = F.least(F.date_add("start", window_days - 1), F.date_sub("next", 1))
    return listed.select(*keys, "start", end.alias("end"))


def trailing_distinct_count(
    events: DataFrame, entity: str, date_col: str = "date", window_days: int = 7, out: str = "active"
) -> DataFrame:
    """For each date with an event: distinct ``entity`` with an event in [date - N + 1, date]."""
    spans = _coverage(events, [entity], date_col, window_days).select("start", "end")
    deltas = spans.select(F.col("start").alias(date_col), F.lit(1).alias("delta"), F.lit(1).alias("starts")).unionByName(
        spans.select(F.date_add("end", 1).alias(date_col), F.lit(-1).alias("delta"), F.lit(0).alias("starts"))
    )
    # One row per calendar day from here on: the running sum runs over a
    # frame bounded by the date span of the data, not by its volume.
    per_day = deltas.groupBy(date_col).agg(F.sum("delta").alias("delta"), F.sum("starts").alias("starts"))
    running = F.sum("delta").over(
        Window.orderBy(date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = per_day.select(date_col, running.alias(out), "starts")
    return counted.where(F.col("starts") > 0).select(date_col, F.col(out).cast("long").alias(out))


def trailing_distinct_count_by(
    events: DataFrame,
    entity: str,
    by: list[str],
    date_col: str = "date",
    window_days: int = 7,
    out: str = "active",
) -> DataFrame:
    """Per (date with any event, group): distinct ``entity`` active in the trailing window.

    Groups with no active entity on a date get no row.
    """
    spans = _coverage(events, [*by, entity], date_col, window_days)
    deltas = spans.select(*by, F.col("start").alias(date_col), F.lit(1).alias("delta")).unionByName(
        spans.select(*by, F.date_add("end", 1).alias(date_col), F.lit(-1).alias("delta"))
    ).groupBy(*by, date_col).agg(F.sum("delta").alias("delta"))
    # One row per calendar day with events, and from here on one per group and day.
    observed = events.select(F.collect_set(date_col)).scalar()
    grid = events.select(*by).distinct().select(
        *by, F.explode(observed).alias(date_col), F.lit(0).alias("delta"), F.lit(1).alias("seen")
    )
    running = F.sum("delta").over(
        Window.partitionBy(*by).orderBy(date_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    per_day = deltas.withColumn("seen", F.lit(0)).unionByName(grid).groupBy(*by, date_col).agg(
        F.sum("delta").alias("delta"), F.max("seen").alias("seen")
    )
    counted = per_day.select(date_col, *by, running.alias(out), "seen").where((F.col("seen") > 0) & (F.col(out) > 0))
    return counted.select(date_col, *by, F.col(out).cast("long").alias(out))
