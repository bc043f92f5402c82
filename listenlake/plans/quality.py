"""Data-quality checks of the daily entity builds and the load gate.

The checks of one run date are those a daily load runs before it writes:
warnings on profile names, errors on the built tracks and listens, and an
error when a feed has rows for the day but the build produced none.  All
checks of all run dates are computed in a handful of aggregates grouped by
``run_date`` (one per entity), never as one Spark job per check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions import uuid_bytes
from listenlake.plans import entities
from listenlake.session import materialize

WARN = "warn"
ERROR = "error"

# (table_name, check_name, severity) in report order.
CHECKS = [
    ("users", "null_user_name", WARN),
    ("users", "empty_user_name", WARN),
    ("users", "duplicate_user_name", WARN),
    ("users", "no_rows", ERROR),
    ("tracks", "null_track_name", ERROR),
    ("tracks", "empty_track_name", ERROR),
    ("tracks", "null_artist_name", ERROR),
    ("tracks", "empty_artist_name", ERROR),
    ("tracks", "null_track_id", ERROR),
    ("tracks", "count_mismatch", ERROR),
    ("tracks", "no_rows", ERROR),
    ("listens", "null_track_id", ERROR),
    ("listens", "empty_track_id", ERROR),
    ("listens", "null_user_id", ERROR),
    ("listens", "empty_user_id", ERROR),
    ("listens", "null_listened_at", ERROR),
    ("listens", "null_id", ERROR),
    ("listens", "duplicate_id", ERROR),
    ("listens", "no_rows", ERROR),
]


@dataclass
class DailyBuilds:
    """The three entity builds of every run date, plus the raw feeds they came from."""

    listen_feed: DataFrame
    profile_feed: DataFrame
    users: DataFrame
    track_groups: DataFrame
    listens: DataFrame

    @classmethod
    def of(cls, listen_feed: DataFrame, profile_feed: DataFrame) -> "DailyBuilds":
        return cls(
            listen_feed,
            profile_feed,
            entities.build_users(profile_feed),
            entities.track_groups(listen_feed),
            entities.build_listens(listen_feed),
        )

    @property
    def tracks(self) -> DataFrame:
        return entities.tracks_of(self.track_groups)

    def up_to(self, run_date: str | None, exclusive: bool = False) -> "DailyBuilds":
        """The builds of run dates on or before ``run_date`` (before it if ``exclusive``; all when None)."""
        if run_date is None:
            return self
        keep = (F.col("run_date") < F.lit(run_date)) if exclusive else (F.col("run_date") <= F.lit(run_date))
        return DailyBuilds(*(df.where(keep) for df in (
            self.listen_feed, self.profile_feed, self.users, self.track_groups, self.listens)))

    def written(self) -> "DailyBuilds":
        """The same builds, written once, so that checks and loads share them; listens with their ``landings``."""
        users, groups, listens = (
            materialize(df, name)
            for name, df in (("users", self.users), ("track-groups", self.track_groups), ("listens", entities.landed_listens(self.listen_feed)))
        )
        return DailyBuilds(self.listen_feed, self.profile_feed, users, groups, listens)


def _empty(c: str):
    return F.count_if(F.col(c) == F.lit(""))


def _null(c: str):
    return F.count_if(F.col(c).isNull())


def z(c: str):
    """A count column that is 0 where the run date had no row in that frame."""
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def check_counts(builds: DailyBuilds) -> DataFrame:
    """One row per run date of either feed with every check's failure count as a column."""
    listen_days = builds.track_groups.groupBy("run_date").agg(
        F.sum("listen_rows").alias("listen_rows"),
        # There is one group per track id.
        F.count("track_id").alias("input_track_ids"),
    )
    profiles = builds.profile_feed.withColumn("header", entities.is_header(F.col("user_name")))
    profile_days = profiles.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("profile_rows"),
        F.count_if(~F.col("header") & F.col("user_name").isNull()).alias("users__null_user_name"),
        F.count_if(~F.col("header") & (F.col("user_name") == F.lit(""))).alias("users__empty_user_name"),
        F.count_if(~F.col("header") & F.col("user_name").isNotNull()).alias("named_rows"),
    )
    user_days = builds.users.groupBy("run_date").agg(F.count(F.lit(1)).alias("user_rows"))
    track_days = builds.tracks.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("track_rows"),
        _null("track_name").alias("tracks__null_track_name"),
        _empty("track_name").alias("tracks__empty_track_name"),
        _null("artist_name").alias("tracks__null_artist_name"),
        _empty("artist_name").alias("tracks__empty_artist_name"),
        _null("track_id").alias("tracks__null_track_id"),
    )
    distinct_ids = F.count_distinct(uuid_bytes(F.col("id")))
    if "landings" in builds.listens.columns:
        # An id that landed once is distinct as it is.
        once = F.col("landings") == 1
        distinct_ids = F.count_if(once) + F.count_distinct(F.when(~once, uuid_bytes(F.col("id"))))
    listen_out = builds.listens.groupBy("run_date").agg(
        F.count(F.lit(1)).alias("listen_out_rows"),
        _null("track_id").alias("listens__null_track_id"),
        _empty("track_id").alias("listens__empty_track_id"),
        _null("user_id").alias("listens__null_user_id"),
        _empty("user_id").alias("listens__empty_user_id"),
        _null("listened_at").alias("listens__null_listened_at"),
        _null("id").alias("listens__null_id"),
        distinct_ids.alias("distinct_ids"),
    )
    # Every frame here has one row per run date, so the joins are over a
    # calendar-sized key set, never over entity rows.
    days = listen_days.join(profile_days, "run_date", "full")
    for part in (user_days, track_days, listen_out):
        days = days.join(part, "run_date", "left")
    has_profiles = z("profile_rows") > 0
    has_listens = z("listen_rows") > 0
    return days.select(
        "run_date",
        z("users__null_user_name").alias("users__null_user_name"),
        z("users__empty_user_name").alias("users__empty_user_name"),
        (z("named_rows") - z("user_rows")).alias("users__duplicate_user_name"),
        F.when(has_profiles & (z("user_rows") == 0), 1).otherwise(0).cast("long").alias("users__no_rows"),
        z("tracks__null_track_name").alias("tracks__null_track_name"),
        z("tracks__empty_track_name").alias("tracks__empty_track_name"),
        z("tracks__null_artist_name").alias("tracks__null_artist_name"),
        z("tracks__empty_artist_name").alias("tracks__empty_artist_name"),
        z("tracks__null_track_id").alias("tracks__null_track_id"),
        (z("track_rows") - z("input_track_ids")).alias("tracks__count_mismatch"),
        F.when(has_listens & (z("track_rows") == 0), 1).otherwise(0).cast("long").alias("tracks__no_rows"),
        z("listens__null_track_id").alias("listens__null_track_id"),
        z("listens__empty_track_id").alias("listens__empty_track_id"),
        z("listens__null_user_id").alias("listens__null_user_id"),
        z("listens__empty_user_id").alias("listens__empty_user_id"),
        z("listens__null_listened_at").alias("listens__null_listened_at"),
        z("listens__null_id").alias("listens__null_id"),
        (z("listen_out_rows") - z("distinct_ids")).alias("listens__duplicate_id"),
        F.when(has_listens & (z("listen_out_rows") == 0), 1).otherwise(0).cast("long").alias("listens__no_rows"),
    )


def quality_report(counts: DataFrame) -> DataFrame:
    """Unpivot :func:`check_counts` to one row per (run_date, table, check)."""
    rows = F.array(*[
        F.struct(
            F.lit(t).alias("table_name"),
            F.lit(c).alias("check_name"),
            F.lit(s).alias("severity"),
            F.col(f"{t}__{c}").alias("failures"),
        )
        for t, c, s in CHECKS
    ])
    return counts.select("run_date", F.inline(rows)).withColumn("passed", F.col("failures") == 0)


def gate(counts: DataFrame) -> DataFrame:
    """Per run date: ``published`` is true when no error-level check failed."""
    errors = [F.col(f"{t}__{c}") for t, c, s in CHECKS if s == ERROR]
    failed = errors[0] > 0
    for e in errors[1:]:
        failed = failed | (e > 0)
    return counts.select("run_date", (~failed).alias("published"))
