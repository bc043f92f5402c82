"""The daily refresh on a versioned lake: gating, idempotent reruns, resume after a stop, month rewrites."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from listenlake import jobs
from listenlake.plans import marts, refresh
from listenlake.plans.history import LoadHistory
from listenlake.plans.quality import DailyBuilds
from listenlake.schemas import LISTENS, USERS
from listenlake.sources import landing
from listenlake.sources.lake import Lake
from tests.conftest import data_dir

# Made-up listeners, tracks and times for the test.
T1 = "00000000-0000-4000-8000-000000000001"
T2 = "00000000-0000-4000-8000-000000000002"
R1 = "00000000-0000-4000-9000-000000000001"
HEADER = "#id\tgender\tage\tcountry\tregistered"

DAYS = {
    "20230101": {
        "profiles": [HEADER, "user_a\tm\t30\tPeru\tAug 3, 2006", "user_b\tf\t\tChile\tJan 5, 2010"],
        "listens": [
            f"user_a\t2023-01-01T10:00:00Z\t{R1}\tAlpha\t{T1}\tOne",
            f"user_a\t2023-01-01T10:00:00Z\t{R1}\tAlpha\t{T1}\tOne",
            f"user_b\t2023-01-01T11:00:00Z\t{R1}\tAlpha\t{T2}\t12\" Mix",
            f"user_z\t2023-01-01T12:00:00Z\t{R1}\tAlpha\t{T1}\tOne",
        ],
    },
    "20230102": {
        "profiles": [HEADER, "user_a\tm\t31\t\tAug 3, 2006", "user_z\tx\t\tPeru\tjunk"],
        "listens": [
            f"user_a\t2023-02-02T09:00:00Z\t{R1}\tAlpha\t{T1}\tOne",
            f"user_z\t2023-01-01T12:00:00Z\t{R1}\tAlpha\t{T1}\tOne",
            f"user_a\t2023-01-01T10:00:00Z\t{R1}\tAlpha\t{T1}\tOne",
        ],
    },
    # Every listen of this day lacks a parseable time: the gate fails.
    "20230103": {
        "profiles": [HEADER, "user_c\tf\t22\tPeru\tMar 1, 2001"],
        "listens": [f"user_c\tunknown\t{R1}\tAlpha\t{T2}\tTwo"],
    },
    "20230104": {
        "profiles": [],
        "listens": [f"user_b\t2023-03-04 08:00:00\t{R1}\tAlpha\t{T2}\tTwo"],
    },
}


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="lake-test-")


def write_day(work, run_date):
    files = {}
    for name in ("listens", "profiles"):
        lines = DAYS[run_date][name]
        if not lines:
            files[name] = None
            continue
        path = os.path.join(work, "landing", run_date, f"{name}.tsv")
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
        files[name] = path
    return files["listens"], files["profiles"]


def feeds(spark, upto=None):
    lrows, prows = [], []
    for d, day in DAYS.items():
        if upto and d > upto:
            continue
        lrows += [tuple(line.split("\t")) + (d,) for line in day["listens"]]
        prows += [tuple(x if x != "" else None for x in line.split("\t")) + (d,) for line in day["profiles"]]
    lf = spark.createDataFrame(
        [tuple(x if x != "" else None for x in r) for r in lrows],
        "user_name string, listened_at string, artist_id string, artist_name string, track_id string, "
        "track_name string, run_date string")
    pf = spark.createDataFrame(prows, "user_name string, gender string, age string, country string, "
                               "registered string, run_date string")
    return lf, pf


def empty_store(spark):
    return spark.createDataFrame([], USERS.schema)


def start_lake(spark, work):
    lf, pf = feeds(spark)
    return refresh.catch_up(spark, f"{work}/lake", lf.where("false"), pf.where("false"), empty_store(spark), None)


def refresh_all(spark, work, days):
    results = []
    for d in days:
        listen_file, profile_file = write_day(work, d)
        results.append(refresh.daily_refresh(spark, f"{work}/lake", d, listen_file, profile_file))
    return results


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_refreshes_equal_the_load_history(spark, work):
    start_lake(spark, work)
    results = refresh_all(spark, work, list(DAYS))
    assert [r.published for r in results] == [True, True, False, True]
    lake = Lake(spark, f"{work}/lake")
    head = lake.head()
    lf, pf = feeds(spark)
    h = LoadHistory(DailyBuilds.of(lf, pf), empty_store(spark))
    for table, spec in (("users", USERS.columns), ("listens", LISTENS.columns)):
        want = h.users if table == "users" else h.listens
        assert rows(lake.read(head, table), spec) == rows(want, spec)
    assert rows(lake.read(head, "tracks"), ["id", "track_name"]) == rows(h.tracks, ["id", "track_name"])
    # The marts, kept up to date day by day, equal a rebuild from the final tables.
    rebuilt = {
        "active_users_daily": marts.active_users_daily(h.listens, h.users),
        "first_song_each_user_listen": marts.first_song_each_user_listen(h.listens, h.users, h.tracks),
        "top3_listening_days": marts.top3_listening_days(h.listens, h.users),
    }
    for name, want in rebuilt.items():
        assert rows(lake.read(head, name), want.columns) == rows(want, want.columns), name
    # The loader removed the double quote from the title.
    assert {r["track_name"] for r in lake.read(head, "tracks").collect()} == {"One", "Two"}


def test_failed_gate_publishes_nothing(spark, work):
    start_lake(spark, work)
    refresh_all(spark, work, ["20230101", "20230102"])
    lake = Lake(spark, f"{work}/lake")
    before = lake.head()
    result = refresh_all(spark, work, ["20230103"])[0]
    after = lake.head()
    assert not result.published
    assert after.tables == before.tables
    assert "user_c" not in {r["user_name"] for r in lake.read(after, "users").collect()}


def test_rerun_changes_only_last_updated(spark, work):
    start_lake(spark, work)
    refresh_all(spark, work, ["20230101", "20230102"])
    lake = Lake(spark, f"{work}/lake")
    first = rows(lake.read(lake.head(), "listens"), LISTENS.columns)
    refresh_all(spark, work, ["20230102"])
    again = rows(lake.read(lake.head(), "listens"), LISTENS.columns)
    assert first == again


@pytest.mark.parametrize("stop_at", ["land", "users", "listens", "marts"])
def test_resume_after_stop(spark, work, stop_at):
    start_lake(spark, work)
    refresh_all(spark, work, ["20230101"])
    lake = Lake(spark, f"{work}/lake")
    before = lake.head()
    listen_file, profile_file = write_day(work, "20230102")

    class Stop(RuntimeError):
        pass

    def stop(step):
        if step == stop_at:
            raise Stop(step)

    with pytest.raises(Stop):
        refresh.daily_refresh(spark, lake.root, "20230102", listen_file, profile_file, on_step=stop)
    # Readers still see the state before the stopped run.
    assert lake.head().tables == before.tables
    result = refresh.daily_refresh(spark, lake.root, "20230102", listen_file, profile_file)
    assert result.unfinished_before
    clean = tempfile.mkdtemp(prefix="lake-clean-")
    start_lake(spark, clean)
    refresh_all(spark, clean, ["20230101", "20230102"])
    clean_lake = Lake(spark, f"{clean}/lake")
    for table in ("users", "tracks", "listens"):
        cols = LISTENS.columns if table == "listens" else lake.read(lake.head(), table).columns
        assert rows(lake.read(lake.head(), table), cols) == rows(clean_lake.read(clean_lake.head(), table), cols)


def test_only_touched_months_are_rewritten(spark, work):
    start_lake(spark, work)
    refresh_all(spark, work, ["20230101", "20230102"])
    lake = Lake(spark, f"{work}/lake")
    before = set(lake.head().tables["listens"])
    refresh_all(spark, work, ["20230104"])
    after = set(lake.head().tables["listens"])
    # 20230104 only adds a March listen: January and February keep their folders.
    assert {p for p in before if "month=2023-01" in p or "month=2023-02" in p} <= after
    assert any("month=2023-03" in p for p in after - before)


def test_landing_counts_malformed_lines_and_keeps_quotes(spark, work):
    from listenlake.sources import landing

    path = os.path.join(work, "f.tsv")
    with open(path, "w", encoding="utf-8") as f:
        # Made-up lines: one good with quotes, one with an unclosed quote and an extra field, one short.
        f.write(f'u1\t2023-01-01T00:00:00Z\t{R1}\t"Alpha"\t{T1}\t12" Mix\n')
        f.write(f'u2\t2023-01-01T00:00:00Z\t{R1}\t"Alpha\t{T1}\tOne\textra\n')
        f.write("u3\tshort\n")
    target = f"{work}/raw/20230101/listens"
    landed = landing.land_file(spark, path, target, landing.LISTEN_FILE_SCHEMA, "listens")
    assert (landed.landed_rows, landed.malformed_rows) == (1, 2)
    got = landing.read_landed(spark, target, landing.LISTEN_FILE_SCHEMA).collect()
    assert len(got) == 1
    assert got[0]["artist_name"] == '"Alpha"' and got[0]["track_name"] == '12" Mix'
    # Landing the date again: readers see one copy, the new one; the first is not deleted.
    with open(path, "w", encoding="utf-8") as f:
        f.write(f"u9\t2023-01-01T00:00:00Z\t{R1}\tBeta\t{T1}\tNine\n")
    again = landing.land_file(spark, path, target, landing.LISTEN_FILE_SCHEMA, "listens")
    assert again.path != landed.path and os.path.isdir(landed.path.removeprefix("file:"))
    got = landing.read_landed(spark, target, landing.LISTEN_FILE_SCHEMA).collect()
    assert [r["user_name"] for r in got] == ["u9"]


def test_lines_of_empty_fields_land_and_an_empty_file_replaces(spark, tmp_path):
    full, empty = tmp_path / "full.tsv", tmp_path / "empty.tsv"
    full.write_text("a\t\t\t\t\tb\n\t\t\t\t\t\nshort\tline\n")
    empty.write_text("")
    target = str(tmp_path / "raw")
    landed = landing.land_file(spark, str(full), target, landing.LISTEN_FILE_SCHEMA, "listens")
    assert (landed.landed_rows, landed.malformed_rows) == (2, 1)
    rows = {tuple(r) for r in landing.read_landed(spark, target, landing.LISTEN_FILE_SCHEMA).collect()}
    assert rows == {("a", None, None, None, None, "b"), (None,) * 6}
    landing.land_file(spark, str(empty), target, landing.LISTEN_FILE_SCHEMA, "listens")
    assert landing.read_landed(spark, target, landing.LISTEN_FILE_SCHEMA).count() == 0


def test_lake_jobs_run_again_on_the_same_lake(spark, tmp_path):
    folder = data_dir("sf0.001")
    root = str(tmp_path / "lake")
    first = sorted(jobs.rebuild_marts(spark, folder, root).collect())
    assert sorted(jobs.rebuild_marts(spark, folder, root).collect()) == first
    migrated = jobs.migrate_tracks_schema(spark, folder, root).count()
    assert jobs.migrate_tracks_schema(spark, folder, root).count() == migrated
