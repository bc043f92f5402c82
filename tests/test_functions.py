import datetime
import decimal
import uuid

from pyspark.sql import functions as F

from listenlake.functions import (
    integer_text, listen_time, loader_clean, packed_key, registered_date, unpacked_key, uuid5_url,
    uuid_bytes, uuid_text,
)


def test_uuid5_matches_python(spark):
    texts = ["user_000001", "", "Björk 坂本", "user_000001 00000000-0000-4000-8000-000000000001 2009-05-01T10:00:00Z",
             "emoji 🎵 and ünïcödé", "a" * 1000]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = {r["t"]: r["u"] for r in df.select("t", uuid5_url(F.col("t")).alias("u")).collect()}
    for t in texts:
        assert got[t] == str(uuid.uuid5(uuid.NAMESPACE_URL, t))
    assert got[None] is None
    assert got["user_000001"] == "684350da-cc5c-5efa-964a-4c59bcf8a3a2"


def test_listen_time_accepts_iso_variants_and_rejects_junk(spark):
    cases = {
        "2023-01-01T18:39:23Z": datetime.datetime(2023, 1, 1, 18, 39, 23),
        "2023-01-01 18:39:23": datetime.datetime(2023, 1, 1, 18, 39, 23),
        "2023-01-01T18:39:23.123Z": datetime.datetime(2023, 1, 1, 18, 39, 23, 123000),
        "2023-01-01T23:39:23+02:00": datetime.datetime(2023, 1, 1, 23, 39, 23),
        "2023-01-01T00:10:00-05:00": datetime.datetime(2023, 1, 1, 0, 10),
        "2023-02-30T10:00:00Z": None,
        "0000-00-00T00:00:00Z": None,
        "unknown": None,
        "1686000000": None,
        " 2023-01-01T18:39:23Z": None,
        "2023-01-01T24:00:00Z": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["ts"] for r in df.select("t", listen_time(F.col("t")).alias("ts")).collect()}
    assert got == cases


def test_integer_and_registered_parsers(spark):
    ages = {" 31": 31, "22": 22, "+5": 5, "-1": -1, "22.5": None, "NaN": None, "twenty": None, "99999999999": None}
    df = spark.createDataFrame([(k,) for k in ages], "a string")
    assert {r["a"]: r["v"] for r in df.select("a", integer_text(F.col("a")).alias("v")).collect()} == ages
    dates = {"Aug 3, 2006": datetime.date(2006, 8, 3), "Feb 30, 2007": None, "2007-03-04": None,
             "13/08/2006": None, "junk": None, "aug 3, 2006": None, "Dec 31, 1999": datetime.date(1999, 12, 31)}
    df = spark.createDataFrame([(k,) for k in dates], "r string")
    assert {r["r"]: r["v"] for r in df.select("r", registered_date(F.col("r")).alias("v")).collect()} == dates


def test_loader_cleaning(spark):
    # Made-up titles exercising the quote and null-token rules.
    cases = {'12" Mix': "12 Mix", '"Heroes"': "Heroes", "NaN": None, "NaT": None, "null": None, '"null"': None,
             "Null": "Null", "nan": "nan", "plain": "plain"}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r["t"]: r["c"] for r in df.select("t", loader_clean(F.col("t")).alias("c")).collect()} == cases


def test_packed_keys_give_back_their_text(spark):
    one = "deebd734-0400-4e77-b57d-000000008af5"
    texts = [one, one.upper(), one + "\n", " " + one, "", "x", "Björk 坂本", "\x00", one.replace("-", "")]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    packed = df.select("t", packed_key(F.col("t")).alias("p"))
    rows = packed.select("t", "p", unpacked_key(F.col("p")).alias("back")).collect()
    assert all(r.t == r.back for r in rows) and len({r.p and bytes(r.p) for r in rows}) == len(rows)
    assert next(len(r.p) for r in rows if r.t == one) == 17


def test_uuids_become_bytes_and_text_again_without_exchanging_characters(spark):
    keys = [str(uuid.uuid5(uuid.NAMESPACE_URL, name)) for name in ("u1", "u2", "Björk 坂本")]
    packed = spark.createDataFrame([(k,) for k in keys], "t string").select("t", uuid_bytes(F.col("t")).alias("b"))
    rows = packed.select("t", "b", uuid_text(F.col("b")).alias("back")).collect()
    assert all(bytes(r.b) == uuid.UUID(r.t).bytes and r.back == r.t for r in rows)
    # Exchanging characters one by one takes several times as long, on every stored listen.
    assert "translate(" not in packed._jdf.queryExecution().toString()
