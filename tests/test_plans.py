"""Physical-plan properties: no Python UDFs, no nested-loop or cartesian joins, pushed-down scans."""

import contextlib
import datetime
import io

import pytest

from listenlake import jobs
from listenlake.operators.rolling import trailing_distinct_count_by
from listenlake.plans.quality import DailyBuilds, check_counts
from listenlake.sources.tables import Tables
from tests.conftest import data_dir

QUERIES = [
    "build_users", "build_tracks", "build_listens", "load_users", "load_tracks", "load_listens",
    "active_users_daily", "first_song_each_user_listen", "top3_listening_days", "listens_per_day",
    "active_users_30_day", "user_listening_summary", "track_popularity", "artist_popularity",
    "top3_tracks_per_user", "top_tracks_per_month", "first_listen_each_track", "weekly_retention",
    "quarantined_listen_rows", "orphan_listens", "enriched_listens", "active_users_daily_by_country",
    "daily_to_weekly_active_ratio", "constraint_report", "mart_data_tests",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_of(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_or_nested_loops(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name}: {bad}"


def test_run_date_filter_reaches_the_scan(spark):
    plan = plan_of(jobs.build_listens(spark, data_dir("sf0.001"), "20230101"))
    assert "PushedFilters: [IsNotNull(run_date), EqualTo(run_date,20230101)" in plan


def test_scan_reads_only_needed_columns(spark):
    plan = plan_of(jobs.listens_per_day(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("artist_name" not in s and "run_date" not in s.split("ReadSchema")[1] for s in scans)


@pytest.mark.parametrize("name", ["top3_tracks_per_user", "first_listen_each_track", "top_tracks_per_month"])
def test_top_k_is_limited_before_the_shuffle(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    partial = plan.index("WindowGroupLimit", plan.index("Exchange hashpartitioning"))
    assert "Partial" in plan[partial:plan.index("\n", partial)]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_listens_are_dealt_out_by_month_only(spark):
    plan = _plan(jobs.load_listens(spark, data_dir("sf0.001")))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 1 and "hashpartitioning(month" in exchanges[0]


def test_active_users_by_group_are_not_repeated_for_each_date_of_the_window(spark):
    days = spark.createDataFrame([("u", "X", datetime.date(2030, 1, d)) for d in (1, 3)], "user string, land string, date date")
    counted = trailing_distinct_count_by(days, "user", ["land"])
    assert [tuple(r)[1:] for r in counted.orderBy("date").collect()] == [("X", 1), ("X", 1)]
    assert "sequence(" not in _plan(counted)


def test_written_listens_that_landed_once_are_not_grouped_again(spark):
    t = Tables(spark, data_dir("sf0.001"))
    builds = DailyBuilds.of(t.listen_feed(), t.profile_feed())
    written = builds.written()
    assert written.listens.where("landings > 1").count() < 0.1 * written.listens.count()
    assert sorted(map(tuple, check_counts(written).collect())) == sorted(map(tuple, check_counts(builds).collect()))
