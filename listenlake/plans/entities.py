"""Entity builds: raw landed rows to users, tracks and listens.

Each builder works on every run date at once and keeps ``run_date`` as a
column, so a whole history of daily builds is one plan; filtering on one run
date before calling it reduces it to that day's build, and the filter reaches
the Parquet scan.

All "pick one row per key" choices are ``min`` over an ordered struct, which
Spark computes as a partial (map-side) aggregate: a key that holds a third of
all rows still sends at most one row per key and map task over the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listenlake.functions import (
    integer_text,
    listen_time,
    nulls_last_key,
    packed_key,
    registered_date,
    unpacked_key,
    uuid5_url,
)

# Every landed profile file keeps its header line; its first field reads '#id'.
PROFILE_HEADER_NAME = "#id"

USER_COLUMNS = ["id", "user_name", "gender", "age", "country", "registered"]
TRACK_COLUMNS = ["id", "track_name", "track_id", "artist_name", "artist_id"]
LISTEN_COLUMNS = ["id", "user_id", "track_id", "listened_at", "date"]
# Tasks that the listens of one month are dealt to.
MONTH_PARTS = 16


def is_header(user_name: Column) -> Column:
    return user_name.eqNullSafe(F.lit(PROFILE_HEADER_NAME))


def profile_rows(profile_feed: DataFrame) -> DataFrame:
    """Profile rows without the header line of each landed file."""
    return profile_feed.where(~is_header(F.col("user_name")))


def build_users(profile_feed: DataFrame) -> DataFrame:
    """One user per (run_date, user_name) with a UUID key and parsed fields.

    Header and NULL-name rows are left out.  Of several rows for one name the
    first by gender, age, country, registered (raw text, NULLs last) is kept.
    """
    rows = profile_rows(profile_feed).where(F.col("user_name").isNotNull())
    first = rows.groupBy("run_date", "user_name").agg(
        F.min(nulls_last_key(F.col("gender"), F.col("age"), F.col("country"), F.col("registered"))).alias("k")
    )
    return first.select(
        "run_date",
        uuid5_url(F.col("user_name")).alias("id"),
        "user_name",
        F.col("k.v0").alias("gender"),
        integer_text(F.col("k.v1")).alias("age"),
        F.col("k.v2").alias("country"),
        registered_date(F.col("k.v3")).alias("registered"),
    )


def kept_track_spelling(listen_rows: DataFrame, keys: list[str]) -> DataFrame:
    """One spelling per ``keys`` group: first by track_name, artist_name, artist_id, NULLs last."""
    first = listen_rows.groupBy(*keys).agg(
        F.min(nulls_last_key(F.col("track_name"), F.col("artist_name"), F.col("artist_id"))).alias("k")
    )
    return first.select(
        *keys,
        F.col("k.v0").alias("track_name"),
        F.col("k.v1").alias("artist_name"),
        F.col("k.v2").alias("artist_id"),
    )


def build_tracks(listen_feed: DataFrame) -> DataFrame:
    """One track per (run_date, track_id) from every listen row with a track id."""
    return tracks_of(track_groups(listen_feed.where(F.col("track_id").isNotNull())))


def track_groups(listen_feed: DataFrame) -> DataFrame:
    """Per run date and track id, or the lack of one: the number of listen rows and the kept spelling."""
    return listen_feed.groupBy("run_date", "track_id").agg(
        F.min(nulls_last_key(F.col("track_name"), F.col("artist_name"), F.col("artist_id"))).alias("k"),
        F.count(F.lit(1)).alias("listen_rows"),
    )


def tracks_of(groups: DataFrame) -> DataFrame:
    """The track records of :func:`track_groups`."""
    return groups.where(F.col("track_id").isNotNull()).select(
        "run_date",
        F.col("track_id").alias("id"),
        F.col("k.v0").alias("track_name"),
        "track_id",
        F.col("k.v1").alias("artist_name"),
        F.col("k.v2").alias("artist_id"),
    )


def listen_key(user_name: Column, track_id: Column, listened_at: Column) -> Column:
    """The text a listen id hashes: name, track id and raw time text, space-joined."""
    return F.concat_ws(" ", user_name, track_id, listened_at)


def parsed_listen_rows(listen_feed: DataFrame) -> DataFrame:
    """Raw listen rows with all three of name, track id and time, plus the parsed time."""
    return listen_feed.where(
        F.col("user_name").isNotNull() & F.col("track_id").isNotNull() & F.col("listened_at").isNotNull()
    ).withColumn("ts", listen_time(F.col("listened_at")))


def build_listens(listen_feed: DataFrame) -> DataFrame:
    """Deduplicated listens per run date with UUID ids, user ids, times and dates.

    Rows lacking a name, track id or time are left out; rows whose time does
    not parse are held back, and listed with the other quarantined rows.  The id
    hashes the raw time text, so two spellings of one instant are two listens
    and exact repeats collapse.  Repeats are removed with a hash aggregate on
    the raw (name, track id, time text) before any key is computed, so the
    hashing runs once per distinct listen.
    """
    rows = parsed_listen_rows(listen_feed).where(F.col("ts").isNotNull())
    return _keyed_listens(rows.select("run_date", "user_name", "track_id", "listened_at", "ts").distinct())


def landed_rows(listen_feed: DataFrame) -> DataFrame:
    """:func:`build_listens` with repeats, for steps that merge the rows of an id themselves."""
    return _keyed_listens(parsed_listen_rows(listen_feed).where(F.col("ts").isNotNull()))


def landed_listens(listen_feed: DataFrame) -> DataFrame:
    """:func:`build_listens` with ``landings``, the number of rows that an id has over all run dates.

    The rows are dealt out once, by month and part of a month.  A listen with one
    landing, as nearly all are, needs no further grouping by whoever reads them.
    """
    rows = parsed_listen_rows(listen_feed).where(F.col("ts").isNotNull())
    key = listen_key(F.col("user_name"), F.col("track_id"), F.col("listened_at"))
    dealt = rows.select(
        "run_date", "user_name", packed_key(F.col("track_id")).alias("track_id"), "listened_at", "ts",
        F.trunc("ts", "month").alias("month"), F.pmod(F.hash(key), F.lit(MONTH_PARTS)).alias("part"),
    ).repartition("month", "part")
    keyed = _keyed_listens(dealt.distinct().withColumn("track_id", unpacked_key(F.col("track_id"))), "month", "part")
    landings = F.count(F.lit(1)).over(Window.partitionBy("month", "part", "id"))
    return keyed.withColumn("landings", landings).drop("month", "part")


def _keyed_listens(distinct: DataFrame, *also: str) -> DataFrame:
    return distinct.select(
        *also,
        "run_date",
        uuid5_url(listen_key(F.col("user_name"), F.col("track_id"), F.col("listened_at"))).alias("id"),
        uuid5_url(F.col("user_name")).alias("user_id"),
        "track_id",
        F.col("ts").alias("listened_at"),
        F.to_date(F.col("ts")).alias("date"),
    )


def dated_listen_rows(listen_feed: DataFrame) -> DataFrame:
    """(user_name, track_id, date) of every row of a valid listen; repeated listens repeat."""
    rows = parsed_listen_rows(listen_feed).where(F.col("ts").isNotNull())
    return rows.select("user_name", "track_id", F.to_date("ts").alias("date"))


def valid_listens(listen_feed: DataFrame) -> DataFrame:
    """Distinct (user_name, track_id, listened_at text) over all run dates with a parseable time.

    This is the input of the activity reports, which count listens by name
    rather than by stored id.  Columns: user_name, track_id, listened_at_text,
    listened_at (parsed), date.
    """
    rows = parsed_listen_rows(listen_feed).where(F.col("ts").isNotNull())
    distinct = rows.select("user_name", "track_id", F.col("listened_at").alias("listened_at_text"), "ts").distinct()
    return distinct.select(
        "user_name",
        "track_id",
        "listened_at_text",
        F.col("ts").alias("listened_at"),
        F.to_date("ts").alias("date"),
    )
