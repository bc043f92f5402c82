"""Every query with expected-result SQL returns exactly what that SQL returns on the test tables."""

import pytest

from listenlake import jobs
from listenlake.plans import duckdb_sql as sql
from tests.compare import assert_same
from tests.conftest import data_dir

QUERIES = [
    "build_users", "build_tracks", "build_listens", "entity_quality_report", "load_users", "load_tracks",
    "load_listens", "active_users_daily", "first_song_each_user_listen", "top3_listening_days",
    "user_daily_listen_counts", "mart_data_tests", "listens_per_day", "active_users_30_day",
    "new_listeners_per_day", "user_listening_summary", "track_popularity", "artist_popularity",
    "top3_tracks_per_user", "top_tracks_per_month", "first_listen_each_track", "weekly_retention",
    "late_arrival_report", "duplicate_listen_report", "track_spelling_conflicts", "profile_conflicts",
    "conform_profile_types", "orphan_listens", "quarantined_listen_rows", "user_profile_changes",
    "users_without_listens", "cohort_activity_by_registration_year", "enriched_listens",
    "daily_to_weekly_active_ratio", "active_users_daily_by_country", "narrow_track_name_columns",
    "constraint_report", "restore_not_null_legacy_tracks", "migrate_tracks_schema", "rebuild_marts",
    "backfill_run_dates", "hot_key_report", "listening_sessions", "recover_unidentified_listens",
    "listens_with_profile_then", "active_users_any_span", "release_held_listens", "undo_run_dates",
    "listens_by_month_and_country",
]


@pytest.mark.parametrize("folder", ["odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_matches_expected_sql(spark, duck, folder, name):
    d = data_dir(folder)
    assert_same(getattr(jobs, name)(spark, d), duck(d), getattr(sql, name.upper()), name)
