"""Tracks that a listener has not played yet, in the order that listeners of like taste play them.

Listeners are grouped by the artists that they play (k-means).  Within a group, a track's
score is the share of listeners who play it, pulled towards its share among all listeners,
so that small groups and rare tracks are not ranked by chance.  Every group ranks every
track, so no listener runs out of recommendations before the catalogue is used up.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.operators.placing import placed
from listenlake.session import materialize

TASTE_GROUPS = 16
#: Artists are hashed into this many features.
FEATURES = 256
#: Weight of the share among all listeners, as a number of listeners.
PRIOR_LISTENERS = 100
#: Ranked tracks are handled in blocks of this many, one bit of an integer for each.
BLOCK = 32
COPIES = 64


def played_tracks(listen_feed: DataFrame) -> DataFrame:
    """Each listener's tracks, once each."""
    return listen_feed.where("user_name IS NOT NULL AND track_id IS NOT NULL").select("user_name", "track_id").distinct()


def taste_groups(listen_feed: DataFrame, groups: int = TASTE_GROUPS) -> DataFrame:
    """(user_name, taste): the taste group of every listener with a track."""
    artist = F.pmod(F.xxhash64(F.coalesce("artist_id", "track_id")), F.lit(FEATURES)).cast("int")
    rows = listen_feed.where("user_name IS NOT NULL AND track_id IS NOT NULL").select(
        "user_name", "track_id", artist.alias("feature")
    )
    counts = rows.distinct().groupBy("user_name", "feature").agg(F.count("*").alias("n"))
    # At most one entry per feature and listener.
    entries = counts.groupBy("user_name").agg(
        F.map_from_entries(F.collect_list(F.struct("feature", "n"))).alias("n"), F.sqrt(F.sum(F.pow("n", F.lit(2)))).alias("norm")
    )
    share = lambda feature: F.coalesce(F.try_element_at("n", feature), F.lit(0)) / F.col("norm")
    features = F.transform(F.sequence(F.lit(0), F.lit(FEATURES - 1)), share)
    listeners = materialize(entries.select("user_name", features.alias("features")), "taste").select(
        "user_name", array_to_vector("features").alias("features")
    )
    if listeners.isEmpty():
        return listeners.select("user_name", F.lit(0).alias("taste"))
    model = KMeans(k=groups, seed=1, predictionCol="taste").fit(listeners)
    return model.transform(listeners).select("user_name", "taste")


def ranked_tracks(played: DataFrame, taste: DataFrame, groups: int = TASTE_GROUPS) -> DataFrame:
    """(taste, track_id, score, place): every track in the order of each taste group, ties by id."""
    listeners = taste.count()
    counts = played.join(taste, "user_name").groupBy("track_id", "taste").agg(F.count("*").alias("n"))
    per_track = counts.groupBy("track_id").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("taste", "n"))).alias("n")
    )
    scored = per_track.select("track_id", "total", "n", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("taste"))
    sizes = taste.groupBy("taste").agg(F.count("*").alias("members"))
    in_group = F.coalesce(F.try_element_at("n", F.col("taste")), F.lit(0))
    score = (in_group + PRIOR_LISTENERS * F.col("total") / listeners) / (F.col("members") + PRIOR_LISTENERS)
    # One row per taste group.
    scored = scored.join(F.broadcast(sizes), "taste").select("taste", "track_id", score.alias("score"))
    return placed(scored, "taste", [F.desc("score"), "track_id"])


def first_unplayed(played: DataFrame, taste: DataFrame, ranking: DataFrame, k: int) -> DataFrame:
    """(user_name, rank, track_id, score): each listener's first ``k`` tracks of its group's ranking not played yet.

    A ranking is cut into blocks.  A listener needs those blocks at its beginning that
    have unplayed tracks, up to the first block without a played one.  Which tracks of
    a block are played is kept as bits of one integer, so even a listener who has
    played everything has few rows here.
    """
    ranking = materialize(ranking.withColumn("block", F.expr(f"place div {BLOCK}")), "ranking")
    bit = lambda place: F.expr(f"shiftleft(1L, CAST({place} % {BLOCK} AS INT))")
    placed_tracks = played.join(taste, "user_name").join(ranking, ["taste", "track_id"])
    heard = placed_tracks.groupBy("user_name", "taste", "block").agg(F.bit_or(bit("place")).alias("heard"))
    order = Window.partitionBy("user_name").orderBy("block")
    left = BLOCK - F.bit_count("heard")
    heard = heard.select(
        "user_name", "taste", "block", "heard", left.alias("left"),
        (F.row_number().over(order) - 1).alias("nth"),
        F.coalesce(F.sum(left).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("left_before"),
    )
    # Up to here every block has a played track; the block after them has none.
    start = materialize(heard.where("block = nth"), "heard")
    untouched = taste.join(start.groupBy("user_name").agg(F.count("*").alias("block")), "user_name", "left").select(
        "user_name", "taste", F.coalesce("block", F.lit(0)).alias("block"), F.lit(0).cast("long").alias("heard")
    )
    needed = start.where(f"left > 0 AND left_before < {k}").select("user_name", "taste", "block", "heard").unionByName(untouched)

    # All listeners of a group need its first block, so blocks are copied and listeners dealt to the copies.
    needed = needed.withColumn("copy", F.pmod(F.xxhash64("user_name"), F.lit(COPIES)))
    blocks = ranking.join(needed.select("taste", "block").distinct(), ["taste", "block"], "left_semi")
    tracks = blocks.groupBy("taste", "block").agg(F.collect_list(F.struct("place", "track_id", "score")).alias("tracks"))
    tracks = tracks.withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(COPIES - 1).cast("long"))))
    open_tracks = needed.join(tracks, ["taste", "block", "copy"]).select("user_name", "heard", F.explode("tracks").alias("t"))
    open_tracks = open_tracks.select("user_name", "heard", "t.*").where(F.col("heard").bitwiseAND(bit("place")) == 0)
    rank = F.row_number().over(Window.partitionBy("user_name").orderBy("place"))
    return open_tracks.select("user_name", rank.alias("rank"), "track_id", "score").where(F.col("rank") <= k)


def recommend_tracks(listen_feed: DataFrame, k: int = 10) -> DataFrame:
    """``k`` recommendations for every listener of the feed, fewer only if fewer tracks are left."""
    played = materialize(played_tracks(listen_feed), "played")
    taste = materialize(taste_groups(listen_feed), "taste-groups")
    return first_unplayed(played, taste, ranked_tracks(played, taste), k)


def most_played_tracks(listen_feed: DataFrame, k: int = 10) -> DataFrame:
    """The simple list to compare with: each listener's ``k`` unplayed tracks with the most listeners."""
    played = materialize(played_tracks(listen_feed), "played")
    everyone = played.select("user_name").distinct().withColumn("taste", F.lit(0))
    counts = played.groupBy("track_id").agg(F.count("*").cast("double").alias("score")).withColumn("taste", F.lit(0))
    return first_unplayed(played, everyone, placed(counts, "taste", [F.desc("score"), "track_id"]), k)


def hits(recommended: DataFrame, later_feed: DataFrame) -> DataFrame:
    """How many recommended tracks their listeners play in a later part of the feed."""
    found = recommended.join(played_tracks(later_feed), ["user_name", "track_id"], "left_semi")
    return found.agg(F.count("*").alias("hits"))
