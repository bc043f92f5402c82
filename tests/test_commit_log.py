"""The commit log finds its newest complete record."""

import os

from listenlake.sources.lake import Lake


def test_commit_stopped_while_written_is_passed_over(spark, tmp_path):
    lake = Lake.create(spark, str(tmp_path))
    first = lake.commit("20230101", lake.start_run("20230101"), {"users": ["a"]})
    os.makedirs(tmp_path / "_commits" / f"seq={first.seq + 1:010d}" / "_temporary")
    assert lake.head() == first
    second = lake.commit("20230102", lake.start_run("20230102"), {"users": ["b"]})
    assert second.seq == first.seq + 2
    assert lake.head() == second
