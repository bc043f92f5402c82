"""Removal of long passages that stand anywhere else in the corpus, to the byte.

A byte goes if a string of ``length`` bytes covers it that also starts somewhere
else, in the same or another document.  Equal strings are found by widening: groups
of places that share a short string are kept, places alone in their group fall away,
and what is left is widened until the full length is reached.

1. Every string of the full length is represented by an anchor, the substring of
   ``ANCHOR_BYTES`` bytes with the smallest hash in it.  Equal strings have equal
   anchors at equal offsets, and neighbouring strings mostly share theirs, so a
   stretch of strings is one row.  Stretches whose anchor is unique fall away.
2. Stretches that are equal as a whole are repeated as a whole; that settles the
   inside of copied passages and collapses passages with very many copies.
3. At the edges of copied passages, where stretches share an anchor but differ, they
   are cut into cells of a few strings, at equal distances from the anchor.  Cells are
   judged like stretches, by the bytes that all their strings have in common.
4. Only the single strings of cells that still differ are hashed and counted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.storage import materialize
from listenlake.llm.texts import blocks, prefix_hashes, signed, substring_hashes

LENGTH = 400
ANCHOR_BYTES = 128
CELL_STRINGS = 16
_PLACE_BITS = np.uint64(31)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """What is left of every document without the strings that are repeated.

    Returns one row per input row: (id_col, n_bytes, n_removed, n_spans, kept), where
    ``kept`` is the remaining UTF-8 bytes in order and ``n_spans`` the number of maximal
    runs removed.  All strings are judged on the input, so every copy goes, the first
    included.  Strings never cross documents; a null text reads as an empty one.  Rows
    that are equal in full are copies of each other like any two documents.
    """
    source = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(id_col, text_col).alias("doc"), F.col(text_col).alias("text")
    )
    places = "anchor long, content long, doc long, first int, strings int"
    stretches = source.select("doc", "text").mapInArrow(lambda batches: _stretches(batches, length), places)
    stretches = _judge(materialize(stretches, "stretches"))
    cells = _open_texts(source, stretches).mapInArrow(lambda batches: _cells(batches, length), places)
    cells = _judge(materialize(cells, "cells"))
    strings = _open_texts(source, cells).mapInArrow(
        lambda batches: _strings(batches, length), "string long, doc long, first int"
    )
    strings = materialize(strings, "strings")
    twice = strings.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    single = strings.join(twice, "string").groupBy("doc").agg(F.collect_set(F.expr("struct(first, 1 AS strings)")).alias("gone"))
    whole = "transform(filter(places, p -> p.whole), p -> struct(p.first, p.strings)) AS gone"
    found = (
        single.unionByName(stretches.selectExpr("doc", whole))
        .unionByName(cells.selectExpr("doc", whole))
        .groupBy("doc")
        .agg(F.flatten(F.collect_list("gone")).alias("gone"))
        .select("doc", "gone.first", "gone.strings")
    )
    id_type = docs.schema[id_col].dataType.simpleString()
    return source.join(found, "doc", "left").select("id", "text", "first", "strings").mapInArrow(
        lambda batches: _remove(batches, length, id_col),
        f"`{id_col}` {id_type}, n_bytes long, n_removed long, n_spans long, kept binary",
    )


def _judge(places: DataFrame) -> DataFrame:
    """(doc, places) of the stretches or cells that are repeated as a whole, or must be compared more closely.

    Those whose anchor is unique hold no repeated string and fall away.
    """
    anchors = (
        places.groupBy("anchor")
        .agg(F.min("content").alias("low"), F.max("content").alias("high"), F.count("*").alias("n"))
        .where("n > 1")
        .selectExpr("anchor", "low <> high AS differ")
    )
    # Spark splits the join of a frequent anchor or content only if the other side is read from files.
    anchors = materialize(anchors, "anchors")
    shared = materialize(places.join(anchors, "anchor"), "shared-places")
    contents = shared.groupBy("content").agg(
        (F.count("*") > 1).alias("whole"), F.min(F.struct("doc", "first")).alias("example")
    )
    contents = materialize(contents, "contents")
    # Of equal places, one is enough to be compared with those that differ.
    judged = (
        shared.join(contents, "content")
        .withColumn("compare", F.expr("differ AND example.doc = doc AND example.first = first"))
        .where("whole OR compare")
        .groupBy("doc")
        .agg(F.collect_set(F.struct("first", "strings", "whole", "compare")).alias("places"))
    )
    return materialize(judged, "judged-places")


def _open_texts(source: DataFrame, judged: DataFrame) -> DataFrame:
    """The texts with the places (first, strings) that must be compared more closely."""
    compared = judged.withColumn("places", F.expr("filter(places, p -> p.compare)")).where("size(places) > 0")
    return source.select("doc", "text").join(compared, "doc").select("doc", "text", "places.first", "places.strings")


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of consecutive strings with the same anchor."""
    anchor_bytes = min(ANCHOR_BYTES, length)
    reach = length - anchor_bytes + 1
    for batch in batches:
        for block in blocks(batch.column(1)):
            if len(block.data) < length:
                continue
            sums, down = prefix_hashes(block.data)
            places = np.arange(len(block.data) - anchor_bytes + 1)
            hashes = substring_hashes(sums, down, places, places + anchor_bytes)
            ranked = _sliding_minimum((hashes >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64), reach)
            anchor = (ranked & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))).astype(np.int64)
            doc = np.searchsorted(block.bounds, np.arange(len(anchor)), "right") - 1
            inside = np.arange(len(anchor)) + length <= block.bounds[doc + 1]
            new = np.ones(len(anchor), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
            first = np.flatnonzero(new)
            strings = np.add.reduceat(inside, first, dtype=np.int64)
            first, strings = first[strings > 0], strings[strings > 0]
            if not len(first):
                continue
            content = substring_hashes(sums, down, first, first + strings + length - 1)
            yield pa.RecordBatch.from_arrays(
                [
                    signed(hashes[anchor[first]]),
                    signed(content),
                    batch.column(0).take(pa.array(doc[first] + block.first)),
                    pa.array(first - block.bounds[doc[first]], pa.int32()),
                    pa.array(strings, pa.int32()),
                ],
                ["anchor", "content", "doc", "first", "strings"],
            )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _cells(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The listed stretches in cells of a few strings, each with the bytes common to its strings as anchor."""
    anchor_bytes, size = min(ANCHOR_BYTES, length), min(CELL_STRINGS, length)
    for batch in batches:
        firsts, counts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        for block in blocks(batch.column(1)):
            sums, down = prefix_hashes(block.data)
            own = range(block.first, block.last)
            row = np.repeat(np.arange(block.first, block.last), [len(firsts[r]) for r in own])
            first = np.concatenate([firsts[r] for r in own]) + block.bounds[row - block.first]
            strings = np.concatenate([counts[r] for r in own])
            anchor = np.empty_like(first)
            for part in range(0, len(first), 1024):
                window = first[part : part + 1024, None] + np.arange(length - anchor_bytes + 1)
                hashes = substring_hashes(sums, down, window, window + anchor_bytes)
                anchor[part : part + 1024] = window[:, 0] + np.argmin(hashes >> _PLACE_BITS, axis=1)
            stretch = np.repeat(np.arange(len(first)), strings)
            place = np.arange(len(stretch)) + (first - np.cumsum(strings) + strings)[stretch]
            cell = (anchor[stretch] - place) // size
            new = np.ones(len(cell), bool)
            new[1:] = (cell[1:] != cell[:-1]) | (stretch[1:] != stretch[:-1])
            begin = np.flatnonzero(new)
            strings = np.diff(np.append(begin, len(cell)))
            common = anchor[stretch[begin]] - cell[begin] * size
            row, place = row[stretch[begin]], place[begin]
            yield pa.RecordBatch.from_arrays(
                [
                    signed(substring_hashes(sums, down, common, common + length - size + 1)),
                    signed(substring_hashes(sums, down, place, place + strings + length - 1)),
                    batch.column(0).take(pa.array(row)),
                    pa.array(place - block.bounds[row - block.first], pa.int32()),
                    pa.array(strings, pa.int32()),
                ],
                ["anchor", "content", "doc", "first", "strings"],
            )


def _strings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Every single string of the listed cells."""
    for batch in batches:
        firsts, counts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
        for block in blocks(batch.column(1)):
            sums, down = prefix_hashes(block.data)
            rows, places = [], []
            for row in range(block.first, block.last):
                own = np.unique(np.concatenate([np.arange(f, f + n) for f, n in zip(firsts[row], counts[row])]))
                rows.append(np.full(len(own), row))
                places.append(own)
            row, place = np.concatenate(rows), np.concatenate(places)
            start = place + block.bounds[row - block.first]
            yield pa.RecordBatch.from_arrays(
                [
                    signed(substring_hashes(sums, down, start, start + length)),
                    batch.column(0).take(pa.array(row)),
                    pa.array(place, pa.int32()),
                ],
                ["string", "doc", "first"],
            )


def _remove(batches: Iterator[pa.RecordBatch], length: int, id_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, removed, spans, kept = [], [], [], []
        for text, first, strings in zip(*(batch.column(c) for c in range(1, 4))):
            raw = (text.as_py() or "").encode()
            cover = np.zeros(len(raw) + 1, np.int64)
            begins = np.array(first.as_py() or (), np.int64)
            ends = begins + np.array(strings.as_py() or (), np.int64) + length - 1
            np.add.at(cover, begins, 1)
            np.add.at(cover, ends, -1)
            gone = np.cumsum(cover)[:-1] > 0
            sizes.append(len(raw))
            removed.append(int(gone.sum()))
            spans.append(int((gone & ~np.append(False, gone[:-1])).sum()))
            kept.append(np.frombuffer(raw, np.uint8)[~gone].tobytes() if removed[-1] else raw)
        numbers = [pa.array(c, pa.int64()) for c in (sizes, removed, spans)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *numbers, pa.array(kept, pa.binary())], [id_col, "n_bytes", "n_removed", "n_spans", "kept"]
        )
