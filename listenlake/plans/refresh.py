"""The daily refresh: one run date end to end on a versioned lake.

Steps, in order: land the day's files in the raw zone, build users, tracks
and listens, run the quality checks and gate, write the day's transformed
zone, upsert users, then tracks, then listens (listens kept in one folder
per month, and only the months the day touches rewritten), bring the three
marts up to date (equal to a full rebuild, but reading only what the day can
change), run their data tests and constraint checks, and publish everything
with one commit record.  A failed gate publishes nothing of the day.

A run stopped at any point leaves only unnamed folders behind; rerunning the
date starts from the last committed state and, because every upsert is
keyed, yields the same tables as one clean run.

:func:`catch_up` brings a lake to the state after a run date in one plan,
using the closed form of the daily loads (see ``listenlake.plans.history``),
instead of one refresh per day.
"""

from __future__ import annotations

import datetime
import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from listenlake.functions import loader_clean, rounded_percentage, uuid_bytes, uuid_text
from listenlake.operators import checks
from listenlake.operators.rolling import trailing_distinct_count
from listenlake.operators.topk import top_k_per_group
from listenlake.operators.upsert import upsert_by_key
from listenlake.plans import marts, quality
from listenlake.plans.history import MONTH_PARTS, LoadHistory, length_violation
from listenlake.plans.quality import DailyBuilds
from listenlake.schemas import LISTENS, TRACKS, USERS
from listenlake.sources import landing
from listenlake.sources.lake import Lake, Snapshot
from listenlake.sources.tables import LISTEN_FIELDS, PROFILE_FIELDS

ENTITY_TABLES = ["users", "tracks", "listens"]
# Stored listens per (user_id, date), kept by month: the base the busiest-days mart is updated from.
DAY_COUNTS = "user_day_counts"
DAY_COUNTS_SCHEMA = StructType([
    StructField("user_id", StringType(), True),
    StructField("date", DateType(), True),
    StructField("number_of_listens", LongType(), True),
])
PUBLISHED_TABLES = ENTITY_TABLES + marts.MART_NAMES
MONTH = "month"
STEPS = ["start", "land", "validate", "transformed", "users", "tracks", "listens", "marts", "checks", "publish"]


class PublishCheckError(ValueError):
    """The merged tables broke a constraint; the run date was not published."""


@dataclass
class RefreshResult:
    run_date: str
    published: bool
    snapshot: Snapshot
    quality_report: list
    unfinished_before: list[str]


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, F.date_format("date", "yyyy-MM"))


def _stamp(run_date: str):
    return F.to_timestamp_ntz(F.lit(run_date), F.lit("yyyyMMdd"))


def write_marts(lake: Lake, tables: dict, attempt: str) -> dict:
    """Rebuild each mart in full from the stored ``tables`` into a fresh folder; returns their folders."""
    snap = Snapshot(0, None, tables)
    users = lake.read(snap, "users", USERS.schema)
    tracks = lake.read(snap, "tracks", TRACKS.schema)
    listens = lake.read(snap, "listens", LISTENS.schema)
    day_counts = lake.read(snap, DAY_COUNTS, DAY_COUNTS_SCHEMA)
    built = {
        "active_users_daily": marts.active_users_daily(day_counts, users),
        "first_song_each_user_listen": marts.first_song_each_user_listen(listens, users, tracks),
        "top3_listening_days": marts.top_listening_days(day_counts, users),
    }
    return {name: lake.write_table(name, df, attempt) for name, df in built.items()}


def mart_tests(lake: Lake, tables: dict) -> DataFrame:
    """The fifteen mart data tests over the folders named in ``tables``."""
    snap = Snapshot(0, None, tables)
    return marts.mart_data_tests(
        lake.read(snap, "active_users_daily"),
        lake.read(snap, "first_song_each_user_listen"),
        lake.read(snap, "top3_listening_days"),
        lake.read(snap, "users", USERS.schema),
        lake.read(snap, "tracks", TRACKS.schema),
    )


def catch_up(spark: SparkSession, lake_root: str, listen_feed: DataFrame, profile_feed: DataFrame,
             user_store: DataFrame, run_date: str | None, exclusive: bool = False, create: bool = True) -> Snapshot:
    """Publish the state after every daily load up to ``run_date``, computed in one plan.

    With ``create`` the lake is started at ``lake_root``, which must be unused.
    """
    lake = Lake.create(spark, lake_root) if create else Lake(spark, lake_root)
    label = run_date or "all"
    attempt = lake.start_run(label)
    # The gate and parent availability are checkpointed once; the tables are written to the lake below.
    h = LoadHistory(DailyBuilds.of(listen_feed, profile_feed), user_store, run_date, exclusive,
                    materialize=True, materialize_tables=False)
    tables = write_state(lake, h, attempt)
    return lake.commit(label, attempt, tables, True, json.dumps({"kind": "catch_up", "exclusive": exclusive}))


def write_state(lake: Lake, h: LoadHistory, attempt: str) -> dict:
    """Write the stored tables, user-day counts and marts after a history of loads; returns their folders."""
    tables = {
        "users": lake.write_table("users", h.users, attempt),
        "tracks": lake.write_table("tracks", h.tracks, attempt),
        "listens": lake.write_table("listens", _month(h.listens), attempt, partition_by=MONTH, grouped=True),
    }
    listens = lake.read(Snapshot(0, None, tables), "listens", LISTENS.schema)
    tables[DAY_COUNTS] = write_day_counts(lake, listens, attempt)
    tables.update(write_marts(lake, tables, attempt))
    return tables


def write_day_counts(lake: Lake, listens: DataFrame, attempt: str) -> list[str]:
    """Write the stored listens per user and day by month; returns the folders."""
    return lake.write_table(DAY_COUNTS, _month(_day_counts(listens)), attempt, partition_by=MONTH, grouped=True)


def _day_counts(listens: DataFrame) -> DataFrame:
    """:func:`marts.user_daily_listen_counts` of stored listens, dealt out by month as they are to be written."""
    user = uuid_bytes(F.col("user_id"))
    days = listens.select(
        user.alias("user_id"), "date", F.trunc("date", "month").alias("month_start"),
        F.pmod(F.hash(user, "date"), F.lit(MONTH_PARTS)).alias("part"),
    )
    counts = days.repartition("month_start", "part").groupBy("month_start", "part", "user_id", "date").agg(
        F.count(F.lit(1)).alias("number_of_listens")
    )
    return counts.select(uuid_text(F.col("user_id")).alias("user_id"), "date", "number_of_listens")


def merge_listens_by_month(lake: Lake, current: list[str], batch: DataFrame, run_date: str, attempt: str) -> list[str]:
    """Upsert a batch of listens into the month folders it touches; other months keep their folders.

    An id fixes its listen time, hence its month, so a key can only match
    within its own month folder.  Stored listens keep their values and stay where
    they lie; only the batch, mostly small, is sent to them.
    """
    stamp = _stamp(run_date)

    def merge(old: DataFrame, changes: DataFrame) -> DataFrame:
        again = changes.select("id", F.lit(True).alias("again"))
        updated = F.when(F.col("again"), stamp).otherwise(F.col("last_updated"))
        stored = old.join(again, "id", "left").withColumn("last_updated", updated)
        new = not_stored(changes, old).withColumns({"date_created": stamp, "last_updated": stamp})
        return _month(stored.select(*LISTENS.columns).unionByName(new.select(*LISTENS.columns)))

    return lake.merge_partitioned(
        "listens", current, _month(batch), MONTH, merge, attempt, LISTENS.schema, grouped=True)


def not_stored(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The rows of ``batch`` whose id is not in ``stored``, of which only the ids in the batch are sent around."""
    known = stored.select("id").join(batch.select("id"), "id", "left_semi")
    return batch.join(known, "id", "left_anti")


def publish_checks(users: DataFrame, tracks: DataFrame, touched_listens: DataFrame, batch: DataFrame) -> DataFrame:
    """Constraint checks before publishing.

    Users and tracks (dimension tables) are checked whole.  Listens are
    checked in the months the day rewrote, which is where any new duplicate or
    NULL can be (an id determines its month), and foreign keys are checked on
    the day's batch, because stored parents are never deleted.
    """
    reports = [
        checks.column_checks(users, "users", USERS.not_null, USERS.max_lengths),
        *[checks.unique_check(users, "users", c) for c in USERS.unique],
        checks.column_checks(tracks, "tracks", TRACKS.not_null),
        checks.unique_check(tracks, "tracks", "id"),
        checks.column_checks(touched_listens, "listens", LISTENS.not_null),
        checks.unique_check(touched_listens, "listens", "id"),
        checks.relationship_check(batch, "listens", "user_id", users, "id", "foreign_key"),
        checks.relationship_check(batch, "listens", "track_id", tracks, "id", "foreign_key"),
    ]
    return checks.union_reports(reports)


def _raw(spark: SparkSession, lake_root: str, run_date: str, name: str, landed: list, fields: list[str]) -> DataFrame:
    if any(f.name == name for f in landed):
        return landing.read_raw(spark, lake_root, run_date, name)
    schema = ", ".join(f"{c} string" for c in fields + ["run_date"])
    return spark.createDataFrame([], schema)


def daily_refresh(
    spark: SparkSession,
    lake_root: str,
    run_date: str,
    listen_file: str | None,
    profile_file: str | None,
    on_step: Callable[[str], None] | None = None,
) -> RefreshResult:
    """Run one run date end to end and publish it, or publish nothing if its gate fails."""
    step = on_step or (lambda name: None)
    lake = Lake(spark, lake_root)
    unfinished = lake.unfinished_runs()
    head = lake.head()
    if "users" not in head.tables:
        raise ValueError(f"lake {lake_root} has no committed state; catch it up first")
    attempt = lake.start_run(run_date)
    step("start")

    landed = landing.ingest_raw_zone(spark, lake_root, run_date, listen_file, profile_file)
    step("land")

    listen_raw = _raw(spark, lake_root, run_date, "listens", landed, LISTEN_FIELDS)
    profile_raw = _raw(spark, lake_root, run_date, "profiles", landed, PROFILE_FIELDS)
    builds = DailyBuilds.of(listen_raw, profile_raw)
    report_rows = quality.quality_report(quality.check_counts(builds)).drop("run_date").collect()
    passed = all(r["passed"] or r["severity"] != quality.ERROR for r in report_rows)
    step("validate")
    if not passed:
        snap = lake.commit(run_date, attempt, head.tables, False, json.dumps({"gate": "failed"}))
        return RefreshResult(run_date, False, snap, report_rows, unfinished)

    transformed = f"{lake.root}/transformed/{run_date}/{attempt}"
    day_users = builds.users.drop("run_date")
    day_tracks = builds.tracks.drop("run_date")
    day_listens = builds.listens.drop("run_date")
    for name, df in (("users", day_users), ("tracks", day_tracks), ("listens", day_listens)):
        df.write.mode("errorifexists").parquet(f"{transformed}/{name}")
    step("transformed")
    day_users = spark.read.parquet(f"{transformed}/users")
    day_tracks = spark.read.parquet(f"{transformed}/tracks")
    day_listens = spark.read.parquet(f"{transformed}/listens")

    stamp = _stamp(run_date)
    tables = dict(head.tables)
    loadable_users = day_users.where(~length_violation(day_users, USERS.max_lengths))
    users = upsert_by_key(lake.read(head, "users", USERS.schema), loadable_users, ["id"], stamp, "replace")
    tables["users"] = lake.write_table("users", users, attempt)
    users = lake.read(Snapshot(0, None, tables), "users", USERS.schema)
    step("users")

    cleaned = day_tracks.select(
        "id",
        loader_clean(F.col("track_name")).alias("track_name"),
        "track_id",
        loader_clean(F.col("artist_name")).alias("artist_name"),
        loader_clean(F.col("artist_id")).alias("artist_id"),
    ).where(F.col("track_name").isNotNull())
    tracks = upsert_by_key(lake.read(head, "tracks", TRACKS.schema), cleaned, ["id"], stamp, "replace")
    tables["tracks"] = lake.write_table("tracks", tracks, attempt)
    tracks = lake.read(Snapshot(0, None, tables), "tracks", TRACKS.schema)
    step("tracks")

    batch = day_listens.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi").join(
        tracks.select(F.col("id").alias("track_id")), "track_id", "left_semi"
    )
    old_listens = head.tables.get("listens", [])
    tables["listens"] = merge_listens_by_month(lake, old_listens, batch, run_date, attempt)
    touched = sorted(set(tables["listens"]) - set(old_listens))
    touched_listens = _read(spark, touched, LISTENS.schema)
    # Listens the day inserted: not stored before in the months it touched (an id fixes its month).
    touched_months = {_month_of(p) for p in touched}
    before = _read(spark, [p for p in old_listens if _month_of(p) in touched_months], LISTENS.schema)
    added = not_stored(batch, before).persist()
    step("listens")

    tables.update(update_marts(lake, head, tables, users, tracks, cleaned.select("id"), added, attempt))
    added.unpersist()
    step("marts")

    violations = [r for r in publish_checks(users, tracks, touched_listens, batch).collect() if r["failures"]]
    if violations:
        raise PublishCheckError(f"run date {run_date} breaks constraints: {violations}")
    tests = [r.asDict() for r in mart_tests(lake, tables).collect()]
    step("checks")

    notes = {"landed": [f.__dict__ for f in landed], "mart_tests": tests, "unfinished_before": unfinished}
    snap = lake.commit(run_date, attempt, tables, True, json.dumps(notes, default=str))
    step("publish")
    return RefreshResult(run_date, True, snap, report_rows, unfinished)


def _month_of(folder: str) -> str:
    return folder.rsplit(f"{MONTH}=", 1)[1]


def _read(spark: SparkSession, folders: list[str], schema) -> DataFrame:
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def update_marts(
    lake: Lake,
    head: Snapshot,
    tables: dict,
    users: DataFrame,
    tracks: DataFrame,
    loaded_track_ids: DataFrame,
    added: DataFrame,
    attempt: str,
    window_days: int = 7,
) -> dict:
    """Bring the three marts and the per-user-day counts up to date after one load.

    Equal to rebuilding them from the stored tables, but reads only what the
    day can change: the months of the listens it inserted, the users who
    got listens, and the marts themselves.

    * per-user-day counts: the added listens' counts are added in the months
      they fall in;
    * busiest days: counts only grow, so a user's new top days are among
      their old top days and their updated days;
    * first listens: a user's earliest listens are their old earliest or
      their earliest added ones; rows whose track was reloaded get its new
      names;
    * seven-day active users: recounted for the dates the added listens can
      reach, percentages recomputed with the new user total.
    """
    spark = lake.spark
    out = {}
    user_names = users.select(F.col("id").alias("user_id"), "user_name")
    track_names = tracks.select(F.col("id").alias("track_id"), "track_name", "artist_name")

    delta = _month(added.groupBy("user_id", "date").agg(F.count(F.lit(1)).alias("number_of_listens")))

    def add_counts(old: DataFrame, changes: DataFrame) -> DataFrame:
        merged = old.alias("o").join(changes.alias("c"), ["user_id", "date"], "full")
        total = F.coalesce(F.col("o.number_of_listens"), F.lit(0)) + F.coalesce(F.col("c.number_of_listens"), F.lit(0))
        return _month(merged.select("user_id", "date", total.alias("number_of_listens")))

    out[DAY_COUNTS] = lake.merge_partitioned(
        DAY_COUNTS, head.tables.get(DAY_COUNTS, []), delta, MONTH, add_counts, attempt, DAY_COUNTS_SCHEMA)
    rewritten = sorted(set(out[DAY_COUNTS]) - set(head.tables.get(DAY_COUNTS, [])))
    updated = _read(spark, rewritten, DAY_COUNTS_SCHEMA).join(delta.select("user_id", "date"), ["user_id", "date"],
                                                              "left_semi")
    affected = delta.select("user_id").distinct()

    old_top3 = lake.read(head, "top3_listening_days")
    kept_top3 = old_top3.join(affected, "user_id", "left_anti")
    candidates = old_top3.join(affected, "user_id", "left_semi").select("user_id", "date", "number_of_listens")
    candidates = candidates.unionByName(updated).groupBy("user_id", "date").agg(
        F.max("number_of_listens").alias("number_of_listens"))
    new_top = top_k_per_group(candidates, ["user_id"], [F.desc("number_of_listens"), F.desc("date")], 3, "_r")
    new_top3 = new_top.drop("_r").join(user_names, "user_id").select(
        "user_id", "user_name", "date", "number_of_listens")
    out["top3_listening_days"] = lake.write_table("top3_listening_days", kept_top3.unionByName(new_top3), attempt)

    old_first = lake.read(head, "first_song_each_user_listen")
    first_added = top_k_per_group(
        added.select("user_id", "track_id", "listened_at"), ["user_id"], [F.col("listened_at")], 1, "_r", ties=True
    ).drop("_r")
    touched_users = first_added.select("user_id").distinct()
    pool = old_first.join(touched_users, "user_id", "left_semi").select("user_id", "track_id", "listened_at")
    earliest = top_k_per_group(pool.unionByName(first_added), ["user_id"], [F.col("listened_at")], 1, "_r",
                               ties=True).drop("_r")
    renamed = earliest.join(user_names, "user_id").join(track_names, "track_id")
    others = old_first.join(touched_users, "user_id", "left_anti")
    reloaded = loaded_track_ids.select(F.col("id").alias("track_id"))
    refreshed = others.join(reloaded, "track_id", "left_semi").drop("track_name", "artist_name").join(
        track_names, "track_id")
    columns = ["user_id", "user_name", "track_id", "track_name", "artist_name", "listened_at"]
    first_song = (
        others.join(reloaded, "track_id", "left_anti").select(*columns)
        .unionByName(refreshed.select(*columns))
        .unionByName(renamed.select(*columns))
    )
    out["first_song_each_user_listen"] = lake.write_table("first_song_each_user_listen", first_song, attempt)

    bounds = added.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    folders = tables["listens"]
    if bounds["lo"] is not None:
        span_lo = (bounds["lo"] - datetime.timedelta(days=window_days - 1)).strftime("%Y-%m")
        span_hi = (bounds["hi"] + datetime.timedelta(days=window_days - 1)).strftime("%Y-%m")
        folders = [p for p in folders if span_lo <= _month_of(p) <= span_hi]
    else:
        folders = []
    span = _read(spark, folders, LISTENS.schema)
    active = incremental_active_users_daily(lake.read(head, "active_users_daily"), span, added, users, window_days)
    out["active_users_daily"] = lake.write_table("active_users_daily", active, attempt)
    return out


def table_counts(lake: Lake, snapshot: Snapshot) -> DataFrame:
    """Row counts of the published tables of a snapshot."""
    schemas = {"users": USERS.schema, "tracks": TRACKS.schema, "listens": LISTENS.schema}
    frames = [
        lake.read(snapshot, t, schemas.get(t)).select(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for t in PUBLISHED_TABLES
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def backfill_counts(h: LoadHistory, listens: DataFrame, first: str, last: str) -> DataFrame:
    """Per run date from ``first`` to ``last`` in either feed: its gate and the stored listens after it.

    ``listens`` is the table after the last date.  A listen is stored from the run date
    that its creation stamp names, so the count after each date is a running sum over the
    (calendar-sized) list of run dates, equal to running the dates one by one.
    """
    created = listens.groupBy(F.date_format("date_created", "yyyyMMdd").alias("run_date")).agg(F.count("*").alias("new"))
    running = Window.orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = quality.gate(h.check_counts).join(created, "run_date", "left").select(
        "run_date", "published", F.sum(F.coalesce("new", F.lit(0))).over(running).cast("long").alias("listens_after")
    )
    return out.where((F.col("run_date") >= F.lit(first)) & (F.col("run_date") <= F.lit(last)))


def incremental_active_users_daily(
    previous: DataFrame, listens: DataFrame, added: DataFrame, users: DataFrame, window_days: int = 7
) -> DataFrame:
    """Update the seven-day active-user mart after a load without recounting unaffected dates.

    ``previous`` is the mart before the load, ``listens`` and ``users`` the
    stored tables after it, and ``added`` the listens the load inserted.  Only
    dates from the earliest to the latest added date plus the window can
    change; they are recounted from the listens of that span, every other
    date keeps its count, and all percentages are recomputed with the new
    user total.
    """
    bounds = added.agg(F.min("date").alias("lo"), F.max("date").alias("hi")).first()
    counts = previous.select("date", "number_active_users")
    if bounds["lo"] is not None:
        lo = F.lit(bounds["lo"])
        hi = F.date_add(F.lit(bounds["hi"]), window_days - 1)
        affected = F.col("date").between(lo, hi)
        span = listens.where(F.col("date").between(F.date_sub(lo, window_days - 1), hi))
        recount = trailing_distinct_count(span, "user_id", "date", window_days, "number_active_users").where(affected)
        counts = counts.where(~affected).unionByName(recount)
    total = users.select(F.count(F.lit(1))).scalar()
    return counts.select(
        "date",
        "number_active_users",
        rounded_percentage(F.col("number_active_users"), total).alias("percentage_active_users"),
    )
