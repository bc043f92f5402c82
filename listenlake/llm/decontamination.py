"""Benchmark passages in training text, found by spaced seeds and verified around each hit.

A seed mask is laid over consecutive words and hashes only the words at its
marked positions, so a word replaced at an unmarked position does not hide a
copied passage.  Every position of every document is hashed under every mask and
joined with the hashes of the benchmark.  At a hit the two texts are aligned, and
the stretch around it where most words agree is measured.

Words are runs of letters and digits in lower case, so punctuation and line
breaks do not matter.

Thousands of items may begin with the same instruction.  A document that holds it gives
one row, not one for each item: an item is only listed if its passage does not lie within
that of a better match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.texts import LETTERS, blocks, mix, words

MASKS = ("11101100101", "1101010111", "11001101011", "11111111")
MIN_MATCHED_WORDS = 12
MIN_ITEM_PERCENT = 80
MISMATCH_COST = 3
MAX_INDEX_BYTES = 16 << 20

_MASK_OFFSETS = [np.flatnonzero(np.array(list(mask)) == "1") for mask in MASKS]
_FACTORS = mix(np.arange(1, 33, dtype=np.uint64)) | np.uint64(1)


class SeedIndex:
    """The seeds of a bounded block of benchmark items, for lookup inside tasks."""

    def __init__(self, ids: list, texts: list[str | None]):
        self.ids, self.words, seeds, items, places = ids, [], [], [], []
        for block in blocks(pa.array(texts, pa.string())):
            found = words(block, inside=LETTERS)
            self.words += [found.hash[a:b] for a, b in zip(found.bounds[:-1], found.bounds[1:])]
        for item, own in enumerate(self.words):
            for mask in range(len(MASKS)):
                hashes = _seeds(own, mask)
                seeds.append(hashes)
                items.append(np.full(len(hashes), item))
                places.append(np.arange(len(hashes)))
        every = np.concatenate(seeds) if seeds else np.zeros(0, np.uint64)
        order = np.argsort(every, kind="stable")
        self.seeds = every[order]
        self.items = np.concatenate(items)[order] if items else order
        self.places = np.concatenate(places)[order] if places else order
        self.present = np.zeros(1 << 22, bool)
        self.present[self.seeds >> np.uint64(42)] = True

    def overlaps(self, own: np.ndarray) -> dict[int, tuple[int, int]]:
        """The passages that the words of a text share with the benchmark.

        Returns, by number of the best matching item, the matching words and how many
        items match within the same passage.
        """
        best: dict[int, tuple[int, int, int]] = {}
        for mask in range(len(MASKS)):
            hashes = _seeds(own, mask)
            near = np.flatnonzero(self.present[hashes >> np.uint64(42)])
            if not len(near):
                continue
            low, high = (np.searchsorted(self.seeds, hashes[near], side) for side in ("left", "right"))
            aligned = {
                (int(self.items[k]), int(at - self.places[k]))
                for at, a, b in zip(near, low, high)
                for k in range(a, b)
            }
            for item, shift in aligned:
                matched, start, end = _best_stretch(own, self.words[item], shift)
                needed = min(MIN_MATCHED_WORDS, MIN_ITEM_PERCENT * len(self.words[item]) / 100)
                if matched >= needed:
                    best[item] = max((matched, -start, end), best.get(item, (0, 0, 0)))
        listed: dict[int, tuple[int, int]] = {}
        for item in sorted(best, key=lambda item: (-best[item][0], item)):
            matched, start, end = best[item]
            for other, (_, n_items) in listed.items():
                if start <= best[other][1] and end <= best[other][2]:
                    listed[other] = (best[other][0], n_items + 1)
                    break
            else:
                listed[item] = (matched, 1)
        return listed


def _seeds(own: np.ndarray, mask: int) -> np.ndarray:
    """The seed at every position where the mask fits."""
    offsets = _MASK_OFFSETS[mask]
    count = max(0, len(own) - int(offsets[-1]))
    out = np.full(count, mask + 1, np.uint64)
    for k, offset in enumerate(offsets):
        out += own[offset : offset + count] * _FACTORS[k]
    return mix(out)


def _best_stretch(own: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """Equal words, start and end of the best stretch of an alignment, where each unequal word costs three equal ones."""
    first, last = max(0, -shift), min(len(item), len(own) - shift)
    equal = own[first + shift : last + shift] == item[first:last]
    score = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH_COST))])
    lowest = np.minimum.accumulate(score)
    end = int(np.argmax(score - lowest))
    start = int(np.argmin(score[: end + 1]))
    return int(equal[start:end].sum()), first + shift + start, first + shift + end


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """Pairs of a document and a benchmark item of which it holds a passage.

    Returns (id_col, item_col, n_matched_words, n_items) for every overlap of at least 12
    matching words, or of 80 % of a shorter item.  Where several items match within one
    passage of the document, the best one is listed and ``n_items`` counts them.  An item
    must have eight words to be found; null and empty texts on either side overlap with
    nothing.
    """
    kinds = [t.schema[c].dataType.simpleString() for t, c in ((docs, id_col), (benchmark, item_col))]
    schema = f"`{id_col}` {kinds[0]}, `{item_col}` {kinds[1]}, n_matched_words long, n_items long"
    parts = [
        docs.select(id_col, text_col).mapInArrow(_pairs_with(index, id_col, item_col), schema)
        for index in _indexes(benchmark, item_col)
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id"
) -> DataFrame:
    """The documents that hold no passage of the benchmark, with all their columns."""
    for index in _indexes(benchmark, item_col):
        docs = docs.mapInArrow(_clean_rows(index, docs.columns.index(text_col)), docs.schema)
    return docs


def _indexes(benchmark: DataFrame, item_col: str) -> Iterator:
    """Broadcast seed indexes over blocks of the benchmark, each of bounded size."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // MAX_INDEX_BYTES
    block = F.pmod(F.xxhash64(item_col, "text"), F.lit(n_blocks))
    for k in range(n_blocks):
        rows = benchmark.where(block == k).select(item_col, "text").orderBy(item_col, "text").collect()
        yield benchmark.sparkSession.sparkContext.broadcast(SeedIndex([r[0] for r in rows], [r[1] for r in rows]))


def _rows_with_overlaps(column: pa.Array, index: SeedIndex) -> Iterator[tuple[int, dict[int, tuple[int, int]]]]:
    for block in blocks(column):
        found = words(block, inside=LETTERS)
        for i in range(len(block.bounds) - 1):
            if overlaps := index.overlaps(found.hash[found.bounds[i] : found.bounds[i + 1]]):
                yield block.first + i, overlaps


def _pairs_with(index, id_col: str, item_col: str):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _rows_with_overlaps(batch.column(1), index.value)
            pairs = [(row, item, *hit) for row, hits in rows for item, hit in hits.items()]
            ids = batch.column(0).take(pa.array([p[0] for p in pairs], pa.int64()))
            items = pa.array([index.value.ids[p[1]] for p in pairs])
            if not pairs:
                continue
            yield pa.RecordBatch.from_arrays(
                [ids, items, *(pa.array([p[k] for p in pairs], pa.int64()) for k in (2, 3))],
                [id_col, item_col, "n_matched_words", "n_items"],
            )

    return find


def _clean_rows(index, text_at: int):
    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.ones(batch.num_rows, bool)
            keep[[row for row, _ in _rows_with_overlaps(batch.column(text_at), index.value)]] = False
            yield batch.filter(pa.array(keep))

    return clean
