"""A hand-made day of profiles and listens with known marts: ties, window edges, gaps, repeats and NULLs."""

import datetime
import decimal

from pyspark.sql import functions as F

from listenlake.plans import marts
from listenlake.plans.history import LoadHistory
from listenlake.plans.quality import DailyBuilds


def T(n):
    return f"00000000-0000-4000-8000-00000000000{n}"


def R(n):
    return f"00000000-0000-4000-9000-00000000000{n}"


PROFILES = [
    ("#id", "gender", "age", "country", "registered"),
    ("user_000001", "m", None, "Japan", "Aug 13, 2006"),
    ("user_000002", "f", "22", "Peru", "Feb 4, 2006"),
    ("user_000003", None, None, None, "junk"),
]
LISTENS = [
    ("user_000001", "2009-05-01T10:00:00Z", R(1), "Alpha", T(1), "One"),
    ("user_000001", "2009-05-01T10:00:00Z", R(1), "Alpha", T(1), "One"),
    ("user_000001", "2009-05-01T10:00:00Z", None, "Bêta", T(2), "It's Two"),
    ("user_000001", "2009-05-03T09:00:00Z", R(1), "Alpha", None, "Unknown"),
    ("user_000002", None, R(1), "Alpha", T(3), "Three"),
    ("user_000002", "2009-05-02T23:59:59Z", R(1), "Alpha", T(1), "One (live)"),
    ("user_000002", "2009-05-07T00:00:00Z", R(1), "Alpha", T(1), "One"),
    ("user_000002", "2009-05-07T01:00:00Z", None, "Bêta", T(2), "It's Two"),
    ("user_000002", "2009-05-08T12:00:00Z", R(1), "Alpha", T(1), "One"),
    ("user_000002", "2009-05-20T12:00:00Z", R(1), "Alpha", T(1), "One"),
]


def history(spark):
    listen_feed = spark.createDataFrame(
        [r + ("20090521",) for r in LISTENS],
        "user_name string, listened_at string, artist_id string, artist_name string, track_id string, "
        "track_name string, run_date string",
    )
    profile_feed = spark.createDataFrame(
        [r + ("20090521",) for r in PROFILES],
        "user_name string, gender string, age string, country string, registered string, run_date string",
    )
    store = spark.createDataFrame(
        [], "id string, user_name string, gender string, age int, country string, registered date, "
        "date_created timestamp_ntz, last_updated timestamp_ntz")
    return LoadHistory(DailyBuilds.of(listen_feed, profile_feed), store)


def test_entities(spark):
    h = history(spark)
    assert h.users.count() == 3
    assert h.tracks.count() == 3
    assert h.listens.count() == 7
    u3 = h.users.where(F.col("user_name") == "user_000003").first()
    assert u3["registered"] is None and u3["gender"] is None
    t1 = h.tracks.where(F.col("id") == T(1)).first()
    assert t1["track_name"] == "One"


def test_active_users_daily(spark):
    h = history(spark)
    got = sorted(tuple(r) for r in marts.active_users_daily(h.listens, h.users).collect())
    D = datetime.date
    assert got == [
        (D(2009, 5, 1), 1, decimal.Decimal("33.33")),
        (D(2009, 5, 2), 2, decimal.Decimal("66.67")),
        (D(2009, 5, 7), 2, decimal.Decimal("66.67")),
        (D(2009, 5, 8), 1, decimal.Decimal("33.33")),
        (D(2009, 5, 20), 1, decimal.Decimal("33.33")),
    ]


def test_first_song_keeps_ties(spark):
    h = history(spark)
    got = sorted(
        (r["user_name"], r["track_name"], r["artist_name"], r["listened_at"])
        for r in marts.first_song_each_user_listen(h.listens, h.users, h.tracks).collect()
    )
    at = datetime.datetime
    assert got == [
        ("user_000001", "It's Two", "Bêta", at(2009, 5, 1, 10)),
        ("user_000001", "One", "Alpha", at(2009, 5, 1, 10)),
        ("user_000002", "One", "Alpha", at(2009, 5, 2, 23, 59, 59)),
    ]


def test_top3_breaks_ties_by_later_date(spark):
    h = history(spark)
    got = sorted(
        (r["user_name"], r["date"], r["number_of_listens"]) for r in marts.top3_listening_days(h.listens, h.users).collect()
    )
    D = datetime.date
    assert got == [
        ("user_000001", D(2009, 5, 1), 2),
        ("user_000002", D(2009, 5, 7), 2),
        ("user_000002", D(2009, 5, 8), 1),
        ("user_000002", D(2009, 5, 20), 1),
    ]
