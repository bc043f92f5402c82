"""Distinct active listeners in any span of days, answered from a small table.

A listener active in a span is counted on their first active day in it.  That is the
one active day within the span whose previous active day lies before the span.  So it is
enough to know, for each pair of days, how many listeners were active on the later one
and before that last on the earlier one.  This table has at most one row per pair of
days, whatever the number of listeners and listens, and answers every span exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def return_days(user_days: DataFrame) -> DataFrame:
    """(previous, date, listeners) from (user_id, date) rows; ``previous`` is null for first days."""
    days = user_days.select("user_id", "date").distinct()
    previous = F.lag("date").over(Window.partitionBy("user_id").orderBy("date"))
    return days.select(previous.alias("previous"), "date").groupBy("previous", "date").agg(
        F.count("*").alias("listeners")
    )


def updated_return_days(summary: DataFrame, user_days: DataFrame, added: DataFrame) -> DataFrame:
    """The summary after a load that brought the (user_id, date) rows in ``added``.

    ``user_days`` is the table before the load.  Only the days of listeners in ``added``
    are counted again.
    """
    before = user_days.join(added.select("user_id").distinct(), "user_id", "left_semi").select("user_id", "date")
    after = return_days(before.unionByName(added.select("user_id", "date")))
    less = return_days(before).withColumn("listeners", -F.col("listeners"))
    merged = summary.unionByName(less).unionByName(after).groupBy("previous", "date")
    return merged.agg(F.sum("listeners").alias("listeners")).where("listeners > 0")


def month_spans(summary: DataFrame) -> DataFrame:
    """(first_day, last_day) from the first day of a month to the last of the same or a later one."""
    month = lambda day: F.trunc(day, "month")
    every = lambda first, last: F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))
    ends = summary.agg(month(F.min("date")).alias("lo"), month(F.max("date")).alias("hi"))
    firsts = ends.where("lo IS NOT NULL").select(every(F.col("lo"), F.col("hi")).alias("first_day"), "hi")
    return firsts.select("first_day", every(F.col("first_day"), F.col("hi")).alias("m")).select(
        "first_day", F.last_day("m").alias("last_day")
    )


def active_users_any_span(summary: DataFrame, spans: DataFrame) -> DataFrame:
    """Distinct listeners active within each span of days, both ends included."""
    spans = spans.select("first_day", "last_day").distinct()
    days = spans.where("first_day <= last_day").withColumn("date", F.explode(F.sequence("first_day", "last_day")))
    new = days.join(summary, "date").where("previous IS NULL OR previous < first_day")
    counts = new.groupBy("first_day", "last_day").agg(F.sum("listeners").alias("active_users"))
    return spans.join(counts, ["first_day", "last_day"], "left").fillna(0, ["active_users"])
