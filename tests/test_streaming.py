"""Streaming jobs give the whole-feed answer, whatever the batch size, and survive a restart."""

import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from listenlake import jobs
from listenlake.plans import  quality
from listenlake.plans.quality import DailyBuilds
from listenlake.sources.landing import write_tsv_lines
from listenlake.sources.tables import Tables
from listenlake.streaming.profiles import stream_user_profiles_upsert
from tests.conftest import data_dir

T1 = "00000000-0000-4000-8000-000000000001"
T2 = "00000000-0000-4000-8000-000000000002"

# Made-up listens over four run dates, with repeats, a late earlier listen and an unparseable time.
ROWS = [
    ("u1", "2023-01-01T10:00:00Z", None, "A", T1, "One", "20230101"),
    ("u1", "2023-01-01T10:00:00Z", None, "A", T1, "One", "20230101"),
    ("u2", "2023-01-01T11:00:00Z", None, "A", T2, "Two", "20230101"),
    ("u2", "bad time", None, "A", T2, "Two", "20230102"),
    ("u1", "2023-01-05T10:00:00Z", None, "A", T2, "Two", "20230105"),
    ("u1", "2023-01-01T10:00:00Z", None, "A", T1, "One", "20230105"),
    ("u3", "2023-01-09 08:00:00", None, "A", T1, "One", "20230109"),
    ("u2", "2022-12-31T23:00:00+02:00", None, "A", T1, "One (live)", "20230109"),
    ("u2", "2022-12-31T23:00:00+02:00", None, "A", T1, "One", "20230109"),
]
SCHEMA = ("user_name string, listened_at string, artist_id string, artist_name string, track_id string, "
          "track_name string, run_date string")


def land(spark, folder, rows, base):
    spark.createDataFrame(rows, SCHEMA).write.mode("append").partitionBy("run_date").parquet(folder)
    files = sorted(p for p in glob.glob(f"{folder}/run_date=*/*.parquet"))
    for i, p in enumerate(files):
        os.utime(p, (base + i, base + i))


def run_twice(spark, job, files_per_batch):
    work = tempfile.mkdtemp(prefix="stream-test-")
    landing = f"{work}/landing"
    land(spark, landing, [r for r in ROWS if r[6] < "20230105"], 1_000_000_000)
    job(spark, landing, f"{work}/state", f"{work}/cp", files_per_batch, True)
    land(spark, landing, [r for r in ROWS if r[6] >= "20230105"], 1_000_000_100)
    return job(spark, landing, f"{work}/state", f"{work}/cp", files_per_batch, False)


def feed(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def land_in_order(spark, rows, folder, dates, base):
    """Write the rows of each run date as one file, in the given order of dates."""
    for i, date in enumerate(dates):
        path = f"{folder}/part-{base + i}"
        rows.where(F.col("run_date") == date).coalesce(1).write.parquet(path)
        for file in glob.glob(f"{path}/*.parquet"):
            os.utime(file, (base + i, base + i))


def test_profiles_in_any_order_equal_the_daily_loads(spark):
    t = Tables(spark, data_dir("sf0.001"))
    gate = quality.gate(quality.check_counts(DailyBuilds.of(t.listen_feed(), t.profile_feed())))
    work = tempfile.mkdtemp(prefix="stream-test-")
    profiles = t.profile_feed().withColumn("late", F.pmod(F.xxhash64("user_name", "country"), F.lit(3)) == 0)
    dates = sorted(r[0] for r in profiles.select("run_date").distinct().collect())
    folder = lambda n: f"{work}/landing/wave={n}"
    upsert = lambda start: stream_user_profiles_upsert(
        spark, f"{work}/landing/*/*", f"{work}/state", f"{work}/cp", gate, t.user_store(), 4, start)
    # Each run date comes in two files; the second ones arrive after all first ones, latest date first.
    land_in_order(spark, profiles.where("NOT late").drop("late"), folder(1), dates, 1_000_000_000)
    upsert(True)
    land_in_order(spark, profiles.where("late").drop("late"), folder(2), dates[::-1], 1_000_100_000)
    found = upsert(False)
    assert sorted(map(str, found.collect())) == sorted(map(str, jobs.load_users(spark, data_dir("sf0.001")).collect()))
