"""Listening activity reports over the valid listens of the whole feed.

A valid listen is a distinct (user_name, track_id, listened_at text) from any
run date, with all three present and a parseable time (see
:func:`listenlake.plans.entities.valid_listens`).  Names compare exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.operators.rolling import trailing_distinct_count
from listenlake.operators.topk import top_k_per_group
from listenlake.plans.entities import kept_track_spelling


def listens_per_day(valid: DataFrame) -> DataFrame:
    return valid.groupBy("date").agg(
        F.count(F.lit(1)).alias("listens"), F.count_distinct("user_name").alias("listeners")
    )


def active_users_trailing(valid: DataFrame, window_days: int = 30) -> DataFrame:
    """Per date with a valid listen: distinct names active in the trailing window."""
    return trailing_distinct_count(valid, "user_name", "date", window_days, "active_users")


def new_listeners_per_day(valid: DataFrame) -> DataFrame:
    """Users whose first listen falls on each date, and the running total."""
    firsts = valid.groupBy("user_name").agg(F.min("listened_at").alias("first"))
    per_day = firsts.groupBy(F.to_date("first").alias("date")).agg(F.count(F.lit(1)).alias("new_listeners"))
    # One row per calendar day: a running sum over the date span.
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select("date", "new_listeners", F.sum("new_listeners").over(running).alias("cumulative_listeners"))


def user_listening_summary(valid: DataFrame) -> DataFrame:
    """Listens, tracks, days and time span per user, from one row per user and track and one per user and day."""
    per_track = valid.groupBy("user_name", "track_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("listened_at").alias("first"), F.max("listened_at").alias("last")
    )
    tracks = per_track.groupBy("user_name").agg(
        F.sum("n").alias("listens"),
        F.count(F.lit(1)).alias("distinct_tracks"),
        F.min("first").alias("first_listen"),
        F.max("last").alias("last_listen"),
    )
    days = valid.select("user_name", "date").distinct().groupBy("user_name").agg(F.count(F.lit(1)).alias("active_days"))
    return tracks.join(days, "user_name").select(
        "user_name", "listens", "distinct_tracks", "active_days", "first_listen", "last_listen"
    )


def kept_spellings(listen_feed: DataFrame) -> DataFrame:
    """The spelling kept per track id over all run dates together."""
    return kept_track_spelling(listen_feed.where(F.col("track_id").isNotNull()), ["track_id"])


def track_popularity(valid: DataFrame, listen_feed: DataFrame) -> DataFrame:
    counts = valid.groupBy("track_id").agg(
        F.count(F.lit(1)).alias("listens"), F.count_distinct("user_name").alias("listeners")
    )
    names = kept_spellings(listen_feed).select("track_id", "track_name", "artist_name")
    return counts.join(names, "track_id", "left").select("track_id", "track_name", "artist_name", "listens", "listeners")


def artist_popularity(valid: DataFrame, listen_feed: DataFrame) -> DataFrame:
    """Per artist id of the kept spellings: listens, listeners and tracks with a valid listen."""
    artists = kept_spellings(listen_feed).where(F.col("artist_id").isNotNull()).select("track_id", "artist_id")
    # Reduce to one row per (track, user) before the join: the join then
    # carries at most one row per listener and track, not every listen.
    per_track_user = valid.groupBy("track_id", "user_name").agg(F.count(F.lit(1)).alias("n"))
    joined = per_track_user.join(artists, "track_id")
    return joined.groupBy("artist_id").agg(
        F.sum("n").alias("listens"),
        F.count_distinct("user_name").alias("listeners"),
        F.count_distinct("track_id").alias("tracks"),
    )


def top_tracks_per_user(valid: DataFrame, k: int = 3) -> DataFrame:
    counts = valid.groupBy("user_name", "track_id").agg(F.count(F.lit(1)).alias("listens"))
    top = top_k_per_group(counts, ["user_name"], [F.desc("listens"), F.asc("track_id")], k)
    return top.select("user_name", "track_id", "listens", F.col("rank").cast("int").alias("rank"))


def top_tracks_per_month(valid: DataFrame, k: int = 10) -> DataFrame:
    counts = valid.groupBy(F.trunc("date", "month").alias("month"), "track_id").agg(
        F.count(F.lit(1)).alias("listens")
    )
    top = top_k_per_group(counts, ["month"], [F.desc("listens"), F.asc("track_id")], k)
    return top.select("month", "track_id", "listens", F.col("rank").cast("int").alias("rank"))


def first_listen_each_track(valid: DataFrame) -> DataFrame:
    """Per track, every distinct (user, time) at the track's earliest valid listen time."""
    pairs = valid.select("track_id", "user_name", "listened_at").distinct()
    first = top_k_per_group(pairs, ["track_id"], [F.col("listened_at")], 1, "_r", ties=True)
    return first.drop("_r")


def weekly_retention(valid: DataFrame) -> DataFrame:
    """Per ISO week (Monday): listeners, and how many of them listen again the next week."""
    weeks = valid.select("user_name", F.to_date(F.date_trunc("week", "listened_at")).alias("week")).distinct()
    following = weeks.select("user_name", F.date_sub("week", 7).alias("week"), F.lit(True).alias("back"))
    flagged = weeks.join(following, ["user_name", "week"], "left")
    return flagged.groupBy("week").agg(
        F.count(F.lit(1)).alias("listeners"), F.count_if(F.col("back").isNotNull()).alias("retained")
    )
