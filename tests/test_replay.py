"""The one-plan load history equals a day-by-day replay of the loads."""

import pyarrow.parquet as pq
import pytest

from listenlake import jobs
from listenlake.plans import quality
from tests.conftest import data_dir
from tests.replay import replay


def rows(path):
    return pq.read_table(path).to_pylist()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_history_equals_replay(spark, folder):
    d = data_dir(folder)
    users, tracks, listens, published = replay(
        rows(f"{d}/listen_feed.parquet"), rows(f"{d}/profile_feed.parquet"), rows(f"{d}/user_store.parquet")
    )
    h = jobs.history(spark, d)

    def as_dict(df):
        return {r["id"]: r.asDict() for r in df.collect()}

    for name, want, got in (("users", users, h.users), ("tracks", tracks, h.tracks), ("listens", listens, h.listens)):
        got = as_dict(got)
        assert set(got) == set(want), name
        for k in want:
            assert got[k] == {c: want[k][c] for c in got[k]}, (name, k)
    gate = {r["run_date"]: r["published"] for r in quality.gate(h.check_counts).collect()}
    assert gate == published
