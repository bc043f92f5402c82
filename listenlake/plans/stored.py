"""Reports over the stored users, tracks and listens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.operators import checks
from listenlake.operators.rolling import trailing_distinct_count, trailing_distinct_count_by
from listenlake.operators.skew import attach_dimension
from listenlake.schemas import LISTENS, TRACKS, USERS
from listenlake.session import materialize


def listener_ids(listens: DataFrame) -> DataFrame:
    """Distinct user ids with a stored listen (aggregated map-side before any join)."""
    return listens.select(F.col("user_id").alias("id")).distinct()


def users_without_listens(users: DataFrame, listens: DataFrame) -> DataFrame:
    return users.join(listener_ids(listens), "id", "left_anti").select("id", "user_name", "registered")


def cohort_activity_by_registration_year(users: DataFrame, listens: DataFrame) -> DataFrame:
    per_user = listens.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    joined = users.select("id", "registered").join(per_user, "id", "left")
    return joined.groupBy(F.year("registered").alias("registered_year")).agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("n").isNotNull()).alias("listening_users"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("listens"),
    )


def enriched_listens(listens: DataFrame, users: DataFrame, tracks: DataFrame) -> DataFrame:
    """Stored listens with user and track attributes, for reporting tools."""
    u = users.select(F.col("id").alias("user_id"), "user_name", "country")
    t = tracks.select(F.col("id").alias("track_id"), "track_name", "artist_name", "artist_id")
    # A listener or track with a large share of all listens is spread over its dates.
    joined = attach_dimension(attach_dimension(listens, u, "user_id", "date"), t, "track_id", "date")
    return joined.select(
        F.col("id").alias("listen_id"), "user_name", "country", "track_name", "artist_name", "artist_id",
        "listened_at", "date",
    )


def daily_to_weekly_active_ratio(listens: DataFrame) -> DataFrame:
    daily = listens.groupBy("date").agg(F.count_distinct("user_id").alias("daily_active"))
    weekly = trailing_distinct_count(listens, "user_id", "date", 7, "weekly_active")
    return daily.join(weekly, "date").select(
        "date", "daily_active", "weekly_active", (F.col("daily_active") / F.col("weekly_active")).alias("ratio")
    )


def active_users_daily_by_country(listens: DataFrame, users: DataFrame, window_days: int = 7) -> DataFrame:
    """Seven-day active users per (date, stored country); NULL country is its own group."""
    # One row per (user, day) before the join, so the join carries user-days, not listens.
    days = listens.select("user_id", "date").distinct()
    located = days.join(users.select(F.col("id").alias("user_id"), "country"), "user_id")
    # Every stored listen has a stored user, so the located user-days carry every listen date.
    return trailing_distinct_count_by(located, "user_id", ["country"], "date", window_days, "active_users")


def hot_key_report(listens: DataFrame) -> DataFrame:
    """Each listener's and each track's share of the stored listens: which join keys need splitting."""
    pairs = materialize(listens.groupBy("user_id", "track_id").agg(F.count(F.lit(1)).alias("n")), "pair-counts")
    keys = [
        F.struct(F.lit(c).alias("key_column"), F.col(c).alias("key_value")) for c in ("user_id", "track_id")
    ]
    counts = pairs.select(F.explode(F.array(*keys)).alias("k"), "n").groupBy("k.key_column", "k.key_value").agg(
        F.sum("n").alias("listens")
    )
    return counts.withColumn("share", F.col("listens") / pairs.select(F.sum("n")).scalar())


def narrow_track_name_columns(tracks: DataFrame, limit: int = 255) -> DataFrame:
    """Whether track and artist names can be narrowed back to ``limit`` characters."""
    cols = ["track_name", "artist_name"]
    stats = tracks.agg(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.max(F.length(c)).cast("int").alias("max_chars"),
            F.count_if(F.length(c) > limit).alias("too_long"),
        ).alias(c)
        for c in cols
    ])
    rows = stats.select(F.explode(F.array(*[F.col(c) for c in cols])).alias("r")).select("r.*")
    return rows.withColumn("narrowed", F.col("too_long") == 0)


def constraint_report(users: DataFrame, tracks: DataFrame, listens: DataFrame, unique_count: str = "rows") -> DataFrame:
    """Primary-key, unique, not-null, length and foreign-key checks of the three entity tables."""
    reports = []
    for spec, df in ((USERS, users), (TRACKS, tracks), (LISTENS, listens)):
        reports.append(checks.column_checks(df, spec.name, spec.not_null, spec.max_lengths))
        reports += [checks.unique_check(df, spec.name, c, unique_count) for c in spec.unique]
    parents = {"users": users, "tracks": tracks}
    for column, (parent, parent_column) in LISTENS.foreign_keys.items():
        reports.append(checks.relationship_check(listens, "listens", column, parents[parent], parent_column, "foreign_key"))
    return checks.union_reports(reports)
