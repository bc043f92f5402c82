"""Names that differ in one or two characters, as misspelt artists and tracks do.

A name is cut into three segments.  Two edits leave at least one of them as it was, and
it then stands in the other name near the same place.  So names are compared only if one
holds a segment of the other at a place that it can have moved to; no pair within the
distance is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.session import materialize

MAX_DISTANCE = 2
MIN_LENGTH = 8
SEGMENTS = MAX_DISTANCE + 1


def names(listen_feed: DataFrame) -> DataFrame:
    """(kind, artist_name, name, n_rows): all artist names, and the track names of each artist."""
    artists = listen_feed.select(F.lit("artist").alias("kind"), F.lit("").alias("artist_name"), F.col("artist_name").alias("name"))
    tracks = listen_feed.where("artist_name IS NOT NULL").select(
        F.lit("track").alias("kind"), "artist_name", F.col("track_name").alias("name")
    )
    every = artists.unionByName(tracks).where(F.length("name") >= MIN_LENGTH)
    return every.groupBy("kind", "artist_name", "name").agg(F.count("*").alias("n_rows"))


def _segment(length: Column, i: int) -> tuple[Column, Column]:
    """Start, from 0, and length of segment ``i`` of names of a length; later segments take the rest."""
    size = lambda k: F.floor((length + k) / SEGMENTS).cast("int")
    start = F.lit(0)
    for k in range(i):
        start = start + size(k)
    return start, size(i)


def near_spellings(listen_feed: DataFrame) -> DataFrame:
    """All pairs of different names of one kind and artist within two edits of each other.

    Returns (kind, artist_name, name_a, name_b, distance, rows_a, rows_b) with the
    smaller name first.  Edits insert, delete or replace one character; names of fewer
    than eight characters are not compared.
    """
    found = materialize(names(listen_feed), "names").withColumn("length", F.length("name"))
    entries, probes = [], []
    for i in range(SEGMENTS):
        start, size = _segment(F.col("length"), i)
        entries.append(F.struct(F.col("length").alias("of"), F.lit(i).alias("i"), F.substring("name", start + 1, size).alias("part")))
        for longer in range(MAX_DISTANCE + 1):
            # The segment of a name shorter by ``longer``; i edits at most before it, the others after it.
            start, size = _segment(F.col("length") - longer, i)
            for shift in range(max(-i, longer - (MAX_DISTANCE - i)), min(i, longer + MAX_DISTANCE - i) + 1):
                part = F.substring("name", start + shift + 1, size)
                probes.append(F.struct((F.col("length") - longer).alias("of"), F.lit(i).alias("i"), part.alias("part")))
    key = ["kind", "artist_name", "of", "i", "part"]
    listed = found.select("kind", "artist_name", "name", "n_rows", F.inline(F.array(*entries)))
    sought = found.select(
        "kind", "artist_name", F.col("name").alias("other"), F.col("n_rows").alias("other_rows"),
        F.inline(F.array_distinct(F.array(*probes))),
    )
    distance = F.levenshtein("name", "other", MAX_DISTANCE)
    # Names of one length find each other from both sides; one is enough.
    once = (F.length("name") < F.length("other")) | (F.col("name") < F.col("other"))
    same = [listed[c] == sought[c] for c in key]
    # A names file is small, but it grows manyfold when its names are cut up, so no side is broadcast.
    pairs = listed.hint("merge").join(sought, [*same, once, distance > 0]).select(
        listed["kind"], listed["artist_name"], "name", "other", "n_rows", "other_rows", distance.alias("distance")
    )
    first = F.col("name") < F.col("other")
    pick = lambda a, b, name: F.when(first, F.col(a)).otherwise(F.col(b)).alias(name)
    return pairs.distinct().select(
        "kind", "artist_name", pick("name", "other", "name_a"), pick("other", "name", "name_b"), "distance",
        pick("n_rows", "other_rows", "rows_a"), pick("other_rows", "n_rows", "rows_b"),
    )
