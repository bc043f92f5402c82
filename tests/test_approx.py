"""Approximate statistics stay within their stated error of the exact values."""

from listenlake import jobs
from listenlake.plans import duckdb_sql as sql
from tests.conftest import data_dir


def exact(duck, folder, query):
    return duck(folder).execute(query).fetchall()


def test_approx_active_users_within_five_percent(spark, duck):
    d = data_dir("odd")
    want = dict(exact(duck, d, sql.STREAM_ACTIVE_USERS_DAILY))
    got = {r[0]: r[1] for r in jobs.approx_active_users_daily(spark, d).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_approx_listeners_per_track_within_five_percent(spark, duck):
    d = data_dir("odd")
    want = {r[0]: r[4] for r in exact(duck, d, sql.TRACK_POPULARITY)}
    got = {r[0]: r[1] for r in jobs.approx_listeners_per_track(spark, d).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_approx_quantiles_rank_error(spark, duck):
    d = data_dir("odd")
    counts = sorted(r[1] for r in exact(duck, d, sql.USER_LISTENING_SUMMARY))
    n = len(counts)
    for q, v in jobs.approx_listens_per_user_quantiles(spark, d).collect():
        positions = [i + 1 for i, c in enumerate(counts) if c == v]
        assert positions, v
        assert any(abs(p - q * n) <= 0.01 * n + 1 for p in positions), (q, v)


def test_approx_top_tracks_bounds(spark, duck):
    d = data_dir("odd")
    per_track = {r[0]: r[3] for r in exact(duck, d, sql.TRACK_POPULARITY)}
    total = sum(per_track.values())
    got = {r[0]: r[1] for r in jobs.approx_top_tracks(spark, d).collect()}
    assert all(t in got for t, c in per_track.items() if c >= 0.001 * total)
    assert all(per_track[t] >= 0.0005 * total for t in got)
    assert all(abs(got[t] - per_track[t]) <= 0.0005 * total for t in got)
