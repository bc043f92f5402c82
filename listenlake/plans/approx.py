"""Approximate listening statistics with stated error bounds.

Distinct counts use HyperLogLog sketches, which merge, so per-day sketches
combine into any trailing window without revisiting the listens, and
ignore repeats, so the rows need not be deduplicated first;
quantiles use Spark's approximate percentile with a rank error far below
the 1% these reports allow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size 2^14 registers: about 0.8% relative standard error.
HLL_LG_K = 14
QUANTILES = [0.5, 0.9, 0.99]
PERCENTILE_ACCURACY = 10000


def approx_active_users_daily(rows: DataFrame, window_days: int = 7) -> DataFrame:
    """Estimated distinct users active in the trailing window, per date with a valid listen.

    One sketch per day; each day's sketch is sent to the N dates whose
    window contains it and unioned there.  The dates set is calendar-sized,
    so it is broadcast.
    """
    daily = rows.groupBy("date").agg(F.hll_sketch_agg("user_name", HLL_LG_K).alias("sketch"))
    observed = daily.select("date")
    spread = daily.select(
        F.explode(F.sequence(F.col("date"), F.date_add(F.col("date"), window_days - 1))).alias("date"), "sketch"
    ).join(F.broadcast(observed), "date", "left_semi")
    merged = spread.groupBy("date").agg(F.hll_union_agg("sketch", True).alias("sketch"))
    return merged.select("date", F.hll_sketch_estimate("sketch").cast("double").alias("active_users_estimate"))


def approx_listeners_per_track(rows: DataFrame) -> DataFrame:
    """Estimated distinct users per track; the sketch of a track with few listeners is small."""
    sketches = rows.groupBy("track_id").agg(F.hll_sketch_agg("user_name", HLL_LG_K).alias("sketch"))
    return sketches.select("track_id", F.hll_sketch_estimate("sketch").cast("double").alias("listeners_estimate"))


def approx_listens_per_user_quantiles(valid: DataFrame) -> DataFrame:
    """Approximate quantiles of listens per user; every user counts once, however active."""
    per_user = valid.groupBy("user_name").agg(F.count(F.lit(1)).alias("listens"))
    qs = per_user.agg(F.percentile_approx("listens", QUANTILES, PERCENTILE_ACCURACY).alias("v"))
    return qs.select(
        F.posexplode("v").alias("i", "listens")
    ).select(F.element_at(F.array(*[F.lit(q) for q in QUANTILES]), F.col("i") + 1).alias("q"), "listens")


def approx_top_tracks(valid: DataFrame, share: float = 0.001) -> DataFrame:
    """Tracks holding at least ``share`` of all valid listens, with their listen counts.

    Counting per track is a partial (map-side) aggregate whose shuffle
    carries one row per track and task, so the counts are exact at the cost
    a sketch would have; exact counts meet any error bound.
    """
    counts = valid.groupBy("track_id").agg(F.count(F.lit(1)).alias("listens"))
    total = valid.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("listens") >= total * F.lit(share)).select(
        "track_id", F.col("listens").cast("double").alias("listens_estimate")
    )
