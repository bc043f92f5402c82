"""Recovery of listens that the log holds without a track id.

The daily builds leave such rows out, because a listen refers to its track by id.
Where the row still names track and artist, the names lead to an id: that of the only
known track with these names, or else a new one made from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions import listen_time, uuid5_url
from listenlake.operators.skew import attach_by_spread
from listenlake.plans.entities import listen_key, parsed_listen_rows


def name_key():
    """The text that a new track id is made from: artist, tab, track."""
    return F.concat_ws("\t", "artist_name", "track_name")


def known_names(listen_feed: DataFrame) -> DataFrame:
    """(track_name, artist_name, known_id) of all names that stand with exactly one track id."""
    ids = listen_feed.where("track_id IS NOT NULL AND track_name IS NOT NULL AND artist_name IS NOT NULL")
    per_name = ids.groupBy("track_name", "artist_name").agg(F.min("track_id").alias("known_id"), F.max("track_id").alias("last"))
    return per_name.where("known_id = last").drop("last")


def identified_listens(listen_feed: DataFrame) -> DataFrame:
    """Rows without a track id but with names, each once, with the track id that their names lead to.

    Columns: user_name, listened_at (text), ts, track_name, artist_name, track_id, matched.
    """
    rows = listen_feed.where(
        "track_id IS NULL AND user_name IS NOT NULL AND track_name IS NOT NULL AND artist_name IS NOT NULL"
    ).withColumn("ts", listen_time(F.col("listened_at")))
    rows = rows.where("ts IS NOT NULL").select("user_name", "listened_at", "ts", "track_name", "artist_name").distinct()
    # Names are looked up once each, not once per listen, so a track that everyone plays is one row of the join.
    both = ["track_name", "artist_name"]
    named = rows.select(*both).distinct().join(known_names(listen_feed), both, "left").select(
        *both, F.coalesce("known_id", uuid5_url(name_key())).alias("track_id"), F.col("known_id").isNotNull().alias("matched")
    )
    return attach_by_spread(rows.withColumn("day", F.to_date("ts")), named, both, "day").drop("day")


def recovered_listens(identified: DataFrame, listen_feed: DataFrame) -> DataFrame:
    """Listen records of :func:`identified_listens`, without those that the daily builds yield anyway.

    Ids are hashes of a text, so records are compared by that text before it is hashed.
    """
    key = listen_key(F.col("user_name"), F.col("track_id"), F.col("listened_at"))
    built = parsed_listen_rows(listen_feed).where("ts IS NOT NULL").select(key.alias("key"))
    candidates = identified.select(key.alias("key"), "user_name", "track_id", "ts", "matched").groupBy("key").agg(
        F.first("user_name").alias("user_name"), F.first("track_id").alias("track_id"), F.first("ts").alias("ts"),
        F.max("matched").alias("matched"),
    )
    return candidates.join(built, "key", "left_anti").select(
        uuid5_url(F.col("key")).alias("id"),
        uuid5_url(F.col("user_name")).alias("user_id"),
        "track_id",
        F.col("ts").alias("listened_at"),
        F.to_date("ts").alias("date"),
        "matched",
    )


def new_tracks(identified: DataFrame) -> DataFrame:
    """Track records of the ids that were made from names."""
    made = identified.where("NOT matched").select("track_id", "track_name", "artist_name").distinct()
    return made.select(
        F.col("track_id").alias("id"), "track_name", "track_id", "artist_name", F.lit(None).cast("string").alias("artist_id")
    )
