"""Runnable jobs: one function per published query, each taking (spark, tables_dir).

``tables_dir`` is a folder holding the input tables as Parquet
(``listen_feed``, ``profile_feed``, ``user_store``, ``legacy_tracks``).
Jobs that take a run date default to the last run date of the feeds they
read.  Each returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators.upsert import upsert_by_key
from listenlake.plans import (
    activity, approx, changes, entities, erasure, held, marts, migrations, profile_history, quality, recommend, recovery,
    refresh, reports, sessions, spans, spellings, stored,
)
from listenlake.schemas import LISTENS, TRACKS, USERS
from listenlake.session import materialize, new_work_dir
from listenlake.sources import snapshots
from listenlake.sources.lake import Lake
from listenlake.plans.history import LoadHistory
from listenlake.plans.quality import DailyBuilds
from listenlake.sources.tables import Tables


def history(
    spark: SparkSession, tables_dir: str, run_date: str | None = None, exclusive: bool = False,
    materialize: bool = False, materialize_tables: bool | None = None,
) -> LoadHistory:
    """The stored tables after every daily load up to ``run_date`` (all when None).

    With ``exclusive`` the loads stop before ``run_date``: the state a load of
    that date starts from.  Jobs that read several of the stored tables pass
    ``materialize`` so the gate and parent availability are computed once;
    ``materialize_tables=False`` leaves the tables themselves unmaterialized,
    which pays when each table is read only once.
    """
    t = Tables(spark, tables_dir)
    return LoadHistory(
        DailyBuilds.of(t.listen_feed(), t.profile_feed()), t.user_store(), run_date, exclusive, materialize,
        materialize_tables,
    )


def _on(df: DataFrame, run_date: str) -> DataFrame:
    return df.where(F.col("run_date") == F.lit(run_date))


# ---- daily entity builds -----------------------------------------------------

def build_users(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Users built from one run date's profile rows."""
    t = Tables(spark, tables_dir)
    d = run_date or t.last_run_date("profile_feed")
    return entities.build_users(_on(t.profile_feed(), d)).drop("run_date")


def build_tracks(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Tracks built from one run date's listen rows, one spelling per track id."""
    t = Tables(spark, tables_dir)
    d = run_date or t.last_run_date("listen_feed")
    return entities.build_tracks(_on(t.listen_feed(), d)).drop("run_date")


def build_listens(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Deduplicated listens built from one run date's listen rows."""
    t = Tables(spark, tables_dir)
    d = run_date or t.last_run_date("listen_feed")
    return entities.build_listens(_on(t.listen_feed(), d)).drop("run_date")


def entity_quality_report(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """The data-quality checks of one run date's builds, one row per check."""
    t = Tables(spark, tables_dir)
    d = run_date or t.last_run_date()
    builds = DailyBuilds.of(_on(t.listen_feed(), d), _on(t.profile_feed(), d))
    return quality.quality_report(quality.check_counts(builds)).drop("run_date")


# ---- stored tables after the daily loads -------------------------------------

def load_users(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    return history(spark, tables_dir, run_date).users


def load_tracks(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    return history(spark, tables_dir, run_date).tracks


def load_listens(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    return history(spark, tables_dir, run_date, materialize=True, materialize_tables=False).listens


# ---- marts -------------------------------------------------------------------

def active_users_daily(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    h = history(spark, tables_dir, run_date, materialize=True, materialize_tables=False)
    return marts.active_users_daily(h.listens, h.users)


def first_song_each_user_listen(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    h = history(spark, tables_dir, run_date, materialize=True, materialize_tables=False)
    return marts.first_song_each_user_listen(h.listens, h.users, h.tracks)


def top3_listening_days(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    h = history(spark, tables_dir, run_date, materialize=True, materialize_tables=False)
    return marts.top3_listening_days(h.listens, h.users)


def user_daily_listen_counts(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    return marts.user_daily_listen_counts(load_listens(spark, tables_dir, run_date))


def mart_data_tests(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    h = history(spark, tables_dir, run_date, materialize=True)
    return marts.mart_data_tests(
        marts.active_users_daily(h.listens, h.users),
        marts.first_song_each_user_listen(h.listens, h.users, h.tracks),
        marts.top3_listening_days(h.listens, h.users),
        h.users,
        h.tracks,
    )


# ---- activity over the valid listens of the whole feed -----------------------

def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entities.valid_listens(Tables(spark, tables_dir).listen_feed())


def listens_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.listens_per_day(_valid(spark, tables_dir))


def active_users_30_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.active_users_trailing(_valid(spark, tables_dir), 30)


def new_listeners_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.new_listeners_per_day(_valid(spark, tables_dir))


def user_listening_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.user_listening_summary(_valid(spark, tables_dir))


def track_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = Tables(spark, tables_dir).listen_feed()
    return activity.track_popularity(entities.valid_listens(feed), feed)


def artist_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = Tables(spark, tables_dir).listen_feed()
    return activity.artist_popularity(entities.valid_listens(feed), feed)


def top3_tracks_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_tracks_per_user(_valid(spark, tables_dir), 3)


def top_tracks_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_tracks_per_month(_valid(spark, tables_dir), 10)


def first_listen_each_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.first_listen_each_track(_valid(spark, tables_dir))


def weekly_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.weekly_retention(_valid(spark, tables_dir))


# ---- feed reports ------------------------------------------------------------

def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_arrival_report(Tables(spark, tables_dir).listen_feed())


def duplicate_listen_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.duplicate_listen_report(Tables(spark, tables_dir).listen_feed())


def track_spelling_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.track_spelling_conflicts(Tables(spark, tables_dir).listen_feed())


def profile_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.profile_conflicts(Tables(spark, tables_dir).profile_feed())


def conform_profile_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.conform_profile_types(Tables(spark, tables_dir).profile_feed())


def orphan_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reports.orphan_listens(t.listen_feed(), t.profile_feed(), t.user_store())


def quarantined_listen_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.quarantined_listen_rows(history(spark, tables_dir))


def user_profile_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.user_profile_changes(history(spark, tables_dir))


def near_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists, and tracks of one artist, whose names differ in one or two characters."""
    return spellings.near_spellings(Tables(spark, tables_dir).listen_feed())


# ---- listening behaviour -------------------------------------------------------

def listening_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = sessions.GAP_MINUTES) -> DataFrame:
    """Each listener's sessions: valid listens with no pause longer than ``gap_minutes`` between them."""
    return sessions.listening_sessions(_valid(spark, tables_dir), gap_minutes)


def recommend_tracks(spark: SparkSession, tables_dir: str, start: str = "20240601") -> DataFrame:
    """Ten unplayed tracks for every listener, learned from the rows that landed before ``start``."""
    feed = Tables(spark, tables_dir).listen_feed()
    return recommend.recommend_tracks(feed.where(F.col("run_date") < start))


def recommendation_hits(spark: SparkSession, tables_dir: str, start: str = "20240601") -> DataFrame:
    """How many recommendations listeners did play from ``start`` on, beside those of a list of most played tracks."""
    feed = Tables(spark, tables_dir).listen_feed()
    past, later = feed.where(F.col("run_date") < start), feed.where(F.col("run_date") >= start)
    learned = recommend.hits(recommend.recommend_tracks(past), later).select(F.lit("learned").alias("list"), "hits")
    simple = recommend.hits(recommend.most_played_tracks(past), later).select(F.lit("most_played").alias("list"), "hits")
    return learned.unionByName(simple)


# ---- reports over the stored tables ------------------------------------------

def users_without_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = history(spark, tables_dir, materialize=True, materialize_tables=False)
    return stored.users_without_listens(h.users, h.listens)


def cohort_activity_by_registration_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = history(spark, tables_dir, materialize=True, materialize_tables=False)
    return stored.cohort_activity_by_registration_year(h.users, h.listens)


def enriched_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = history(spark, tables_dir, materialize=True, materialize_tables=False)
    return stored.enriched_listens(h.listens, h.users, h.tracks)


def daily_to_weekly_active_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.daily_to_weekly_active_ratio(load_listens(spark, tables_dir))


def active_users_daily_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    h = history(spark, tables_dir, materialize=True, materialize_tables=False)
    return stored.active_users_daily_by_country(h.listens, h.users)


def hot_key_report(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    return stored.hot_key_report(load_listens(spark, tables_dir, run_date))


def listens_with_profile_then(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored listen with its listener's gender, age and country as stored on the listen's day."""
    h = history(spark, tables_dir, materialize=True)
    profiles = materialize(profile_history.profile_history(h), "profile-history")
    return profile_history.listens_with_profile_then(h.listens, profiles)


def active_users_any_span(spark: SparkSession, tables_dir: str, days: DataFrame | None = None) -> DataFrame:
    """Distinct active listeners in each span (first_day, last_day) of ``days``, by default all runs of months."""
    summary = materialize(spans.return_days(load_listens(spark, tables_dir)), "return-days")
    return spans.active_users_any_span(summary, spans.month_spans(summary) if days is None else days)


def changes_between_run_dates(
    spark: SparkSession, tables_dir: str, since: str = "20231231", until: str | None = None
) -> DataFrame:
    """Stored rows that are new or changed after run date ``since``, up to ``until``.

    The rows themselves are written whole, one data set per table, before they are listed.
    """
    changed = changes.changed_rows(history(spark, tables_dir, until, materialize=True, materialize_tables=False), since)
    return changes.change_list({table: materialize(rows, f"changed-{table}") for table, rows in changed.items()})


def narrow_track_name_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored.narrow_track_name_columns(history(spark, tables_dir).tracks)


def constraint_report(spark: SparkSession, tables_dir: str, run_date: str | None = None) -> DataFrame:
    """Constraints of the stored tables after the previous run date upserted with D's raw builds."""
    t = Tables(spark, tables_dir)
    d = run_date or t.last_run_date()
    before = history(spark, tables_dir, run_date=d, exclusive=True, materialize=True, materialize_tables=False)
    day = DailyBuilds.of(_on(t.listen_feed(), d), _on(t.profile_feed(), d))
    stamp = F.to_timestamp_ntz(F.lit(d), F.lit("yyyyMMdd"))
    users = upsert_by_key(before.users, day.users.drop("run_date"), ["id"], stamp, "replace")
    tracks = upsert_by_key(before.tracks, day.tracks.drop("run_date"), ["id"], stamp, "replace")
    listens = upsert_by_key(before.listens, day.listens.drop("run_date"), ["id"], stamp, "keep")
    # Every check reads these tables again.
    merged = [materialize(df, "merged") for df in (users, tracks, listens)]
    return stored.constraint_report(*merged).select("table_name", "column_name", "rule", "failures")


# ---- schema evolution --------------------------------------------------------

def restore_not_null_legacy_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    legacy = Tables(spark, tables_dir).legacy_tracks()
    return migrations.nullable_columns_report(legacy, ["release_msid", "release_name"])


def migrate_tracks_schema(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Rewrite legacy tracks into the current schema as a new table version, after checking the key."""
    legacy = Tables(spark, tables_dir).legacy_tracks()
    migrations.require_valid_key(legacy, "legacy_tracks", "id")
    lake = Lake.create(spark, lake_root or new_work_dir(spark, "migrate-tracks"))
    attempt = lake.start_run("migration")
    folders = lake.write_table("tracks", migrations.migrate_tracks_schema(legacy), attempt)
    lake.commit("migration", attempt, lake.head().tables | {"tracks": folders}, True, "tracks schema migrated")
    return spark.read.parquet(*folders)


def migrate_users_add_profile_columns(users_first_schema: DataFrame) -> DataFrame:
    """Users under the first schema with the profile columns added, NULL on every existing row."""
    return migrations.add_columns(users_first_schema, migrations.PROFILE_COLUMNS).select(*USERS.columns)


# ---- lake workflows ------------------------------------------------------------

def rebuild_marts(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Bring a lake to the state after the last run date, rebuild the marts whole and test them.

    Returns one row per mart: its row count and the summed failures of its tests.
    """
    t = Tables(spark, tables_dir)
    lake = Lake(spark, lake_root or new_work_dir(spark, "marts"))
    snap = refresh.catch_up(spark, lake.root, t.listen_feed(), t.profile_feed(), t.user_store(), None)
    tests = refresh.mart_tests(lake, snap.tables).groupBy("mart").agg(F.sum("failures").alias("test_failures"))
    counts = [
        lake.read(snap, m).select(F.lit(m).alias("mart"), F.count(F.lit(1)).alias("row_count")) for m in marts.MART_NAMES
    ]
    rows = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return rows.join(tests, "mart").select("mart", "row_count", F.col("test_failures").cast("long"))


def recover_unidentified_listens(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Listens that lack a track id in the log, with one found or made from their names.

    The listens are published together with track records for the ids that were made.
    """
    feed = Tables(spark, tables_dir).listen_feed()
    identified = materialize(recovery.identified_listens(feed), "identified")
    lake = Lake.create(spark, lake_root or new_work_dir(spark, "recovery"))
    attempt = lake.start_run("recovery")
    tables = {
        "recovered_listens": lake.write_table("recovered_listens", recovery.recovered_listens(identified, feed), attempt),
        "recovered_tracks": lake.write_table("recovered_tracks", recovery.new_tracks(identified), attempt),
    }
    snap = lake.commit("recovery", attempt, lake.head().tables | tables, True, "listens without a track id recovered")
    return lake.read(snap, "recovered_listens")


def erase_listeners(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Bring a new lake to the state after the last run date and erase the listeners who asked for it.

    Returns the rows of each table before and after.
    """
    t = Tables(spark, tables_dir)
    lake = Lake.create(spark, lake_root or new_work_dir(spark, "erasure"))
    erasure.write_full_state(lake, history(spark, tables_dir, materialize=True, materialize_tables=False))
    return erasure.erase_listeners(lake, t.erasure_requests())


def undo_run_dates(
    spark: SparkSession, tables_dir: str, first: str = "20240101", last: str = "20240131", lake_root: str | None = None
) -> DataFrame:
    """Bring a new lake to the state after the last run date and undo the run dates ``first`` to ``last`` in it.

    Returns the stored listens afterwards.
    """
    lake = Lake.create(spark, lake_root or new_work_dir(spark, "undo"))
    erasure.write_full_state(lake, history(spark, tables_dir, materialize=True, materialize_tables=False))
    now = erasure.undo_run_dates(lake, Tables(spark, tables_dir).user_store(), first, last)
    return lake.read(now, "listens", LISTENS.schema)


def release_held_listens(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Bring a new lake to the state after the last run date and store the held listens that can be stored now.

    Returns the released listens with the dates that held and released them.
    """
    lake = Lake.create(spark, lake_root or new_work_dir(spark, "release"))
    h = history(spark, tables_dir, materialize=True, materialize_tables=False)
    erasure.write_full_state(lake, h)
    released = materialize(held.releasable_listens(h), "released")
    held.release(lake, released)
    return released


def backfill_run_dates(
    spark: SparkSession, tables_dir: str, first: str | None = None, last: str | None = None,
    lake_root: str | None = None,
) -> DataFrame:
    """Catch a lake up over run dates ``first``..``last`` (default: every run date) and report each date.

    The lake starts from the state that the run dates before ``first`` leave.  The
    state after ``last`` is published with one commit, and each date's line is read from
    it; it equals what one daily refresh per date, in order, would have left.
    """
    t = Tables(spark, tables_dir)
    dates = t.listen_feed().select("run_date").unionByName(t.profile_feed().select("run_date"))
    bounds = dates.agg(F.min("run_date"), F.max("run_date")).first()
    first, last = first or bounds[0], last or bounds[1]
    lake = Lake.create(spark, lake_root or new_work_dir(spark, "backfill"))
    h = history(spark, tables_dir, last, materialize=True, materialize_tables=False)
    attempt = lake.start_run(last)
    snap = lake.commit(last, attempt, refresh.write_state(lake, h, attempt), True, f"backfill from {first}")
    return refresh.backfill_counts(h, lake.read(snap, "listens", LISTENS.schema), first, last)


def listens_by_month_and_country(spark: SparkSession, tables_dir: str, lake_root: str | None = None) -> DataFrame:
    """Listens and listeners per month and country, in SQL over the named tables of a lake."""
    t = Tables(spark, tables_dir)
    lake = Lake(spark, lake_root or new_work_dir(spark, "sql"))
    snap = refresh.catch_up(spark, lake.root, t.listen_feed(), t.profile_feed(), t.user_store(), None)
    lake.register_views(snap, {"users": USERS.schema, "tracks": TRACKS.schema, "listens": LISTENS.schema,
                               refresh.DAY_COUNTS: refresh.DAY_COUNTS_SCHEMA})
    return spark.sql("""
        SELECT trunc(d.date, 'month') AS month, u.country, sum(d.number_of_listens) AS listens,
               count(DISTINCT d.user_id) AS listeners
        FROM user_day_counts d JOIN users u ON u.id = d.user_id
        GROUP BY 1, 2
    """)


def read_run_date_snapshot(spark: SparkSession, folder: str, run_date: str) -> DataFrame:
    """One run date's rows from a folder laid out ``run_date=<YYYYMMDD>/``; only that folder is read."""
    return snapshots.read_run_date(spark, folder, run_date)


# ---- approximate statistics --------------------------------------------------

def approx_active_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_active_users_daily(entities.dated_listen_rows(Tables(spark, tables_dir).listen_feed()))


def approx_listeners_per_track(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_listeners_per_track(entities.dated_listen_rows(Tables(spark, tables_dir).listen_feed()))


def approx_listens_per_user_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_listens_per_user_quantiles(_valid(spark, tables_dir))


def approx_top_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx.approx_top_tracks(_valid(spark, tables_dir))
