"""Near-duplicate documents: MinHash signatures, a multi-index Hamming join and exact confirmation.

Each distinct set of word shingles gets a signature of 40 MinHash values of 16
bits.  The signature is split into eight chunks of five values, and every chunk
is indexed five times, each time leaving out one value.  By the pigeonhole
principle two signatures that differ in at most 15 of the 40 values have a chunk
with at most one difference, and so share a key.  At a Jaccard similarity of 0.8
eight values differ on average, and a pair shares no key with a probability of
2e-5.

Documents with equal sets are one node from the start.  Two exact bounds then
keep passages that many documents share from costing comparisons: a shingle that
only one candidate has can't be common to a pair, so candidates with too many of
them are left out, and pairs are only compared if what they share with anyone
could reach the similarity.  A large group of near copies is never expanded into
all pairs: its nodes are first compared with one leader for each key, components
are formed, and only members of keys that still span several components are
compared with each other, where they share one of their rarest shingles and a
bitmap of their sets does not rule the pair out.  Every link is confirmed on the
full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.components import components
from listenlake.llm.storage import materialize
from listenlake.llm.texts import blocks, mix, shingles, signed, words

CHUNKS, CHUNK_VALUES = 8, 5
VALUES = CHUNKS * CHUNK_VALUES
STAR_ROUNDS = 2
PARITY_BITS = 1024
_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)
_KEPT_VALUES = np.array([
    [chunk * CHUNK_VALUES + value for value in range(CHUNK_VALUES) if value != left_out]
    for chunk in range(CHUNKS)
    for left_out in range(CHUNK_VALUES)
])
_KEY_SEEDS = mix(np.arange(1001, 1001 + len(_KEPT_VALUES), dtype=np.uint64))
_SHIFTS = np.array([0, 16, 32, 48], np.uint64)


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets are linked by a Jaccard similarity of at least ``percent``.

    Returns one row per input row: (id_col, n_shingles, component_id, kept).  The
    component id is the smallest id reachable over links, and a document is kept
    if it is its own component id.  A text with fewer words than a shingle is one
    shingle; a null or wordless text has none and is linked with nothing.  Rows
    that repeat an id are one document for linking.  Rows without an id are linked
    with nothing: they are kept with a null component id.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = docs.schema[id_col].dataType.simpleString()
    signed_docs = materialize(
        source.mapInArrow(
            lambda batches: _sign(batches, shingle_words),
            f"id {id_type}, n_shingles long, set_a long, set_b long, keys array<long>",
        ),
        "signatures",
    )
    linked = signed_docs.where("n_shingles > 0 AND id IS NOT NULL")
    firsts = linked.groupBy("set_a", "set_b").agg(F.min("id").alias("node"))
    nodes = linked.join(firsts.withColumnRenamed("node", "id"), ["set_a", "set_b", "id"], "left_semi")
    labels = _link(nodes.selectExpr("id AS node", "n_shingles AS size", "keys"), source, shingle_words, percent)

    same_sets = linked.join(firsts, ["set_a", "set_b"]).where("id <> node").selectExpr("id AS a", "node AS b")
    labels = components(labels.selectExpr("node AS a", "component AS b").unionByName(same_sets))
    return (
        signed_docs.join(labels.withColumnRenamed("node", "id"), "id", "left")
        .select(
            F.col("id").alias(id_col),
            "n_shingles",
            F.coalesce("component", "id").alias("component_id"),
            (F.coalesce("component", "id").eqNullSafe(F.col("id"))).alias("kept"),
        )
    )


def shingle_sets(column: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a column."""
    for block in blocks(column):
        found = words(block)
        for i in range(len(block.bounds) - 1):
            yield np.unique(shingles(found.hash[found.bounds[i] : found.bounds[i + 1]], shingle_words))


def _sketch(shingle_set: np.ndarray) -> np.ndarray:
    """The set's MinHash values, one for each hash function."""
    lowest = np.full(VALUES, np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(shingle_set), 4096):
        part = shingle_set[first : first + 4096, None] * _FACTORS
        lowest = np.minimum(lowest, part.min(axis=0))
    return mix(lowest)


def _sign(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, first, second, sketches = [], [], [], []
        for one in shingle_sets(batch.column(1), shingle_words):
            sizes.append(len(one))
            first.append(one.sum(dtype=np.uint64))
            second.append(mix(one + np.uint64(77)).sum(dtype=np.uint64))
            sketches.append(_sketch(one))
        values = np.array(sketches, np.uint64).reshape(-1, VALUES)
        indexed = (values[:, _KEPT_VALUES] & np.uint64(0xFFFF)) << _SHIFTS
        keys = mix(indexed.sum(axis=2, dtype=np.uint64) ^ _KEY_SEEDS)
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                signed(np.array(first, np.uint64)),
                signed(np.array(second, np.uint64)),
                _lists(keys),
            ],
            names=["id", "n_shingles", "set_a", "set_b", "keys"],
        )


def _lists(rows: np.ndarray) -> pa.Array:
    offsets = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), signed(rows.ravel()))


def _link(nodes: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Components of the nodes (node, size, keys), as (node, component) of those with a link."""
    keys = materialize(nodes.select(F.explode("keys").alias("key"), "node"), "keys")
    met = keys.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = keys.join(met.select("key"), "key")
    candidates = members.select(F.col("node").alias("id")).distinct()
    texts = materialize(docs.join(candidates, "id", "left_semi"), "candidate-texts")
    profiles = _profiles(nodes, texts, shingle_words)
    profiles = profiles.where(f"coalesce(100 * shared >= {percent} * size, true)")
    members = materialize(members.join(profiles, "node"), "members")
    labels = members.selectExpr("node", "node AS component").limit(0)

    for attempt in range(STAR_ROUNDS + 1):
        members = _open_members(members, labels)
        if attempt < STAR_ROUNDS:
            row = F.struct("node", "size", "shared", "component")
            order = F.struct(F.expr("size - shared"), "node") if attempt == 0 else F.xxhash64("node")
            leaders = members.groupBy("key").agg(F.min_by(row, order).alias("leader")).select("key", "leader.*")
        else:
            leaders = _rare_shingles(members, texts, shingle_words, percent)
            members = leaders.where("rarity < coalesce(first_of_smaller, first)")
        also = "true" if attempt < STAR_ROUNDS else f"coalesce(l.size <= r.size AND {_parities_allow(percent)}, true)"
        pairs = materialize(_possible_pairs(members, leaders, percent, also), "pairs")
        links = _confirm(pairs, texts, shingle_words, percent)
        labels = components(links.unionByName(labels.selectExpr("component AS a", "node AS b")))
    return labels


def _holders(texts: DataFrame, shingle_words: int) -> DataFrame:
    """(shingle, node) for every distinct shingle of every text."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column(1), shingle_words))
            rows = np.repeat(np.arange(len(sets)), [len(one) for one in sets])
            hashes = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
            yield pa.RecordBatch.from_arrays([signed(hashes), batch.column(0).take(pa.array(rows))], ["shingle", "node"])

    id_type = texts.schema["id"].dataType.simpleString()
    return texts.select("id", "text").mapInArrow(explode, f"shingle long, node {id_type}")


def _profiles(nodes: DataFrame, texts: DataFrame, shingle_words: int) -> DataFrame:
    """(node, size, shared): set size, and how many of the shingles any other candidate has too.

    Both are null for an id that stands for several texts, which rules nothing out.
    """
    alone = (
        _holders(texts, shingle_words)
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .where("node = last")
        .groupBy("node")
        .agg(F.count("*").alias("alone"))
    )
    sizes = nodes.groupBy("node").agg(F.when(F.count("*") == 1, F.max("size")).alias("size"))
    return sizes.join(alone, "node", "left").selectExpr("node", "size", "size - coalesce(alone, 0) AS shared")


def _rare_shingles(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The members under new keys: the rarest shingles of each, one of which a linked pair must have in common.

    A set that shares ``percent`` of its shingles misses at most the rest.  So with all
    shingles in one order, rarest first, linked sets meet within one more than that,
    and within fewer still of the smaller set's.
    """
    nodes = members.select("node", "size", "shared", "component").distinct()
    texts = materialize(texts.join(nodes.select(F.col("node").alias("id")), "id", "left_semi"), "open-texts")
    holders = materialize(_holders(texts, shingle_words), "holders")
    counts = holders.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1")
    rarest = (
        holders.join(counts, "shingle")
        .groupBy("node")
        .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("ordered"))
        .join(nodes, "node")
        .join(_parities(texts, shingle_words), "node")
        .withColumn("alone", F.expr("size - size(ordered)"))
        .withColumn("first", F.expr(f"coalesce(size - ceil({percent} * size / 100) + 1 - alone, size(ordered))"))
        .withColumn("first_of_smaller", F.expr(f"size - ceil(2 * {percent} * size / {100 + percent}) + 1 - alone"))
        .where("first > 0")
    )
    return rarest.select(
        F.posexplode(F.expr("slice(ordered, 1, cast(first AS int)).shingle")).alias("rarity", "key"),
        "node", "size", "shared", "component", "first", "first_of_smaller", "parities",
    )


def _parities(texts: DataFrame, shingle_words: int) -> DataFrame:
    """(node, parities): for each of 1,024 hash buckets, whether the set has an odd number of shingles in it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.zeros((0, PARITY_BITS), np.uint8)]
            for one in shingle_sets(batch.column(1), shingle_words):
                buckets = (one % np.uint64(PARITY_BITS)).astype(np.int64)
                rows.append(np.bincount(buckets, minlength=PARITY_BITS)[None].astype(np.uint8) & 1)
            bits = np.packbits(np.concatenate(rows), axis=1).view(np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(bits)], ["node", "parities"])

    id_type = texts.schema["id"].dataType.simpleString()
    found = texts.select("id", "text").mapInArrow(count, f"node {id_type}, parities array<long>")
    return found.groupBy("node").agg(F.first("parities").alias("parities"))


def _parities_allow(percent: int) -> str:
    """Whether two sets can be similar enough: each bucket of unlike parity holds a shingle that only one of them has."""
    unlike = " + ".join(f"bit_count(l.parities[{i}] ^ r.parities[{i}])" for i in range(PARITY_BITS // 64))
    return f"{100 - percent} * (l.size + r.size) >= {100 + percent} * ({unlike})"


def _open_members(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The members, with their component, of the keys that span more than one component."""
    labelled = members.select("key", "node", "size", "shared").join(labels, "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    spread = labelled.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    return materialize(labelled.join(spread.where("low < high").select("key"), "key"), "open-keys")


def _possible_pairs(left: DataFrame, right: DataFrame, percent: int, also: str) -> DataFrame:
    """Distinct pairs that share a key, lie in different components and could be similar enough."""
    common = "least(l.shared, r.shared)"
    similar = f"coalesce(100 * {common} >= {percent} * (l.size + r.size - {common}), true)"
    return (
        left.alias("l")
        .join(right.alias("r"), F.expr(f"l.key = r.key AND l.component <> r.component AND {also} AND {similar}"))
        .selectExpr("least(l.node, r.node) AS a", "greatest(l.node, r.node) AS b")
        .distinct()
    )


def _confirm(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets reach the similarity."""
    both = pairs.join(texts.selectExpr("id AS a", "text AS text_a"), "a").join(
        texts.selectExpr("id AS b", "text AS text_b"), "b"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = []
            for a, b in zip(shingle_sets(batch.column(2), shingle_words), shingle_sets(batch.column(3), shingle_words)):
                common = len(np.intersect1d(a, b, assume_unique=True))
                passed.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, pairs.schema)
