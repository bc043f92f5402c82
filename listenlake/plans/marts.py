"""The three analytic marts and their fifteen data tests.

Each mart is a function of the stored tables; no mart reads another, so they
can be rebuilt in any order or concurrently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions import rounded_percentage
from listenlake.operators import checks
from listenlake.operators.rolling import trailing_distinct_count
from listenlake.operators.topk import top_k_per_group

MART_NAMES = ["active_users_daily", "first_song_each_user_listen", "top3_listening_days"]


def active_users_daily(listens: DataFrame, users: DataFrame, window_days: int = 7) -> DataFrame:
    """Per date with a listen: users active in the trailing window and their share of all users.

    The denominator counts every stored user, listeners or not; the share is
    exact and rounded half up to two places.
    """
    counts = trailing_distinct_count(listens, "user_id", "date", window_days, "number_active_users")
    total_users = users.select(F.count(F.lit(1))).scalar()
    return counts.select(
        "date",
        "number_active_users",
        rounded_percentage(F.col("number_active_users"), total_users).alias("percentage_active_users"),
    )


def first_song_each_user_listen(listens: DataFrame, users: DataFrame, tracks: DataFrame) -> DataFrame:
    """Each user's earliest listens (all ties) with user, track and artist names, by time.

    The earliest listens are found before the joins, with a rank filter that
    Spark applies per map task ahead of the shuffle, so a user with a third of
    all listens ships only its local earliest rows.
    """
    first = top_k_per_group(
        listens.select("user_id", "track_id", "listened_at"), ["user_id"], [F.col("listened_at")], 1, "_r", ties=True
    ).drop("_r")
    named = first.join(users.select(F.col("id").alias("user_id"), "user_name"), "user_id").join(
        tracks.select(F.col("id").alias("track_id"), "track_name", "artist_name"), "track_id"
    )
    return named.select("user_id", "user_name", "track_id", "track_name", "artist_name", "listened_at").orderBy(
        "listened_at"
    )


def user_daily_listen_counts(listens: DataFrame) -> DataFrame:
    """Stored listens per (user_id, date)."""
    return listens.groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("number_of_listens"))


def top3_listening_days(listens: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    """Each user's k busiest days; among equal counts the later date ranks first."""
    return top_listening_days(user_daily_listen_counts(listens), users, k)


def top_listening_days(per_day: DataFrame, users: DataFrame, k: int = 3) -> DataFrame:
    """:func:`top3_listening_days` from the listens per (user_id, date)."""
    top = top_k_per_group(per_day, ["user_id"], [F.desc("number_of_listens"), F.desc("date")], k, "_r").drop("_r")
    return top.join(users.select(F.col("id").alias("user_id"), "user_name"), "user_id").select(
        "user_id", "user_name", "date", "number_of_listens"
    )


def mart_data_tests(
    active: DataFrame, first_song: DataFrame, top3: DataFrame, users: DataFrame, tracks: DataFrame
) -> DataFrame:
    """The fifteen data tests, one row each: (mart, column_name, test, failures)."""
    reports = [
        checks.column_checks(top3, "top3_listening_days", not_null=["user_id", "user_name", "date", "number_of_listens"]),
        checks.relationship_check(top3, "top3_listening_days", "user_id", users, "id"),
        checks.column_checks(
            first_song,
            "first_song_each_user_listen",
            not_null=["user_name", "track_name", "artist_name", "listened_at"],
        ),
        checks.relationship_check(first_song, "first_song_each_user_listen", "user_name", users, "user_name"),
        checks.relationship_check(first_song, "first_song_each_user_listen", "track_name", tracks, "track_name"),
        checks.column_checks(
            active, "active_users_daily", not_null=["date", "number_active_users", "percentage_active_users"]
        ),
        checks.unique_check(active, "active_users_daily", "date", count="values"),
    ]
    report = checks.union_reports(reports)
    return report.select(
        F.col("table_name").alias("mart"), "column_name", F.col("rule").alias("test"), "failures"
    )
