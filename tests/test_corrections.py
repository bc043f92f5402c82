"""Erasure, undone run dates and released listens on a whole lake, checked against its files."""

import glob
import os

import duckdb
import pytest

from listenlake import jobs
from listenlake.plans import changes
from listenlake.session import materialize, new_work_dir
from listenlake.sources.lake import Lake, lies_by
from tests.conftest import data_dir

PERSONAL = {"raw_listens": "user_name", "raw_profiles": "user_name", "quarantined_listens": "user_name", "users": "user_name",
            "listens": "user_id", "user_day_counts": "user_id", "first_song_each_user_listen": "user_name",
            "top3_listening_days": "user_name"}


def test_rows_in_order_lie_by_month(spark):
    rows = spark.range(0, 1000, 1, 4).selectExpr("floor(id / 100) AS month")
    assert lies_by(rows, "month") and not lies_by(rows.repartition(8), "month")


def test_only_folders_written_by_the_lake_are_deleted(spark):
    root = new_work_dir(spark, "old-versions")
    lake = Lake.create(spark, root)
    old = lake.write_table("t", spark.range(3), lake.start_run("1"))
    lake.commit("1", "1", {"t": old})
    later = Lake(spark, root)
    new = later.write_table("t", spark.range(4), later.start_run("2"))
    later.commit("2", "2", {"t": new})
    assert later.delete_old_versions() == old and spark.read.parquet(*old).count() == 3
    assert lake.delete_old_versions() == [] and not os.path.exists(old[0].removeprefix("file:"))
    assert later.read(later.head(), "t").count() == 4


@pytest.mark.parametrize("since", ["20230101", "20231231"])
def test_changes_turn_the_earlier_tables_into_the_later_ones(spark, since):
    d = data_dir("odd")
    then, now = jobs.history(spark, d, since), jobs.history(spark, d)
    for table, changed in changes.changed_rows(now, since).items():
        rows = {r.id: r for r in changed.collect()}
        old, new = ({r.id: r.asDict() for r in getattr(h, table).collect()} for h in (then, now))
        columns = list(next(iter(new.values())))
        applied = old | {i: {c: r[c] for c in columns} for i, r in rows.items()}
        assert applied == new, table
        for i, r in rows.items():
            differing = ",".join(sorted(c for c in columns if i in old and old[i][c] != new[i][c]))
            assert (r.change, r.changed_columns) == (("update", differing) if i in old else ("insert", None))
            assert i not in old or differing
