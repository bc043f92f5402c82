"""Selection of documents that look like a target text, by importance resampling.

Two generative models over hashed n-grams are counted: one of the target (labelled
good documents) and one of all raw text.  A document's log importance is the sum
of the log ratios of the features it has.  Documents are then drawn without
replacement in proportion to their importance: Gumbel noise is added to each log
importance, and the top k are taken.

Features are words, the first four and five and the last three bytes of words (so
that unseen forms of a word count too), and how often words repeat the one before.
A feature only has a ratio where the two models differ by more than chance, so
long documents do not drift away on thousands of tiny differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from listenlake.llm.storage import free_names, materialize
from listenlake.llm.texts import Block, blocks, prefix_hashes, substring_hashes, words

BUCKETS = 1 << 20
MAX_LABELS = 200_000
MIN_DEVIANCE = 12.0
MIN_LOG_RATIO = 1.0
#: Added to both rates of a feature, so that a missing one says the same however many documents were counted.
SMALL_RATE = 0.001
#: Chosen on held-out labels, where it keeps nearly all good documents and few others.
LEAST_LOG_IMPORTANCE = -2.0
TEMPERATURE = 0.1


def select_like_target(
    docs: DataFrame, target_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: int | None = None,
    with_text: bool = True,
) -> DataFrame:
    """The documents with, as last columns, (log_importance, sampled).

    ``target_ids`` holds the ids of target documents in its first column; at most
    200,000 of them, spread evenly by hash, are used.  ``keep`` is the number of
    documents to draw; by default it is the number without strong evidence against
    them: a log importance of -2 or more.  At a temperature of 0.1 the draw follows the
    importance closely.  Null and empty texts have an importance of one.  Without
    any target document every ratio is one and the draw is even.  Where the input has a
    column of one of the new names, the new one gets an underscore at its end.  Without
    the text, results are small enough to be written, and texts are scored once, not twice.
    """
    importance, sampled, draw = free_names(docs, "log_importance", "sampled", "draw")
    weights = _log_ratios(docs, target_ids, id_col, text_col)
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    returned = [i for i, c in enumerate(docs.columns) if with_text or c != text_col]
    schema = StructType([*(docs.schema[i] for i in returned), StructField(importance, DoubleType())])
    text_at = docs.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [
                float(shared.value[features].sum())
                for block in blocks(batch.column(text_at))
                for features in _features(block)
            ]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in returned), pa.array(scores, pa.float64())], schema.names
            )

    scored = docs.mapInArrow(score, schema)
    if not with_text:
        scored = materialize(scored, "scores")
    uniform = (F.pmod(F.xxhash64(F.col(id_col), F.lit("draw")), F.lit(1 << 40)) + 0.5) / F.lit(float(1 << 40))
    drawn = scored.withColumn(draw, F.col(importance) / TEMPERATURE - F.log(-F.log(uniform)))
    draws = materialize(drawn.select(F.col(importance).alias("log_importance"), F.col(draw).alias("draw")), "draws")
    return drawn.withColumn(sampled, F.col(draw) >= F.lit(_lowest_draw(draws, keep))).drop(draw)


def _lowest_draw(draws: DataFrame, keep: int | None) -> float:
    """The k-th largest draw, exact up to a millionth of the rows."""
    rows, accepted = draws.agg(F.count("*"), F.count_if(F.col("log_importance") >= LEAST_LOG_IMPORTANCE)).first()
    keep = accepted if keep is None else keep
    if keep >= rows:
        return float("-inf")
    if keep <= 0:
        return float("inf")
    return draws.agg(F.percentile_approx("draw", 1 - keep / rows + 0.5 / rows, 1_000_000)).first()[0]


def _log_ratios(docs: DataFrame, target_ids: DataFrame, id_col: str, text_col: str) -> np.ndarray:
    """Log ratio of target to raw frequency for every bucket, zero where they may be equal."""
    ids = target_ids.select(F.col(target_ids.columns[0]).alias("id")).where("id IS NOT NULL")
    chosen = ids.orderBy(F.xxhash64("id"), "id").limit(MAX_LABELS).toPandas()["id"].to_numpy()
    target = docs.sparkSession.sparkContext.broadcast(pa.array(chosen, from_pandas=True))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, good = np.zeros(BUCKETS + 1, np.int64), np.zeros(BUCKETS + 1, np.int64)
        for batch in batches:
            known = pc.is_in(batch.column(0), value_set=target.value.cast(batch.column(0).type)).to_numpy(False)
            for block in blocks(batch.column(1)):
                for i, features in enumerate(_features(block)):
                    raw[features] += 1
                    raw[BUCKETS] += 1
                    if known[block.first + i]:
                        good[features] += 1
                        good[BUCKETS] += 1
        used = np.flatnonzero(raw)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(raw[used]), pa.array(good[used])], ["b", "r", "g"])

    counts = docs.select(id_col, text_col).mapInArrow(count, "b long, r long, g long")
    counts = materialize(counts.groupBy("b").agg(F.sum("r").alias("r"), F.sum("g").alias("g")), "feature-counts")
    weights = np.zeros(BUCKETS, np.float32)
    total = counts.where(F.col("b") == BUCKETS).first()
    if not total or not total["g"]:
        return weights
    expected = f"(r * {total['g'] / total['r']}D)"
    ratio = f"ln((g / {total['g']}D + {SMALL_RATE}D) / (r / {total['r']}D + {SMALL_RATE}D))"
    # One row for each bucket at most, whatever the number of documents.
    deviance = f"2 * (if(g > 0, g * ln(g / {expected}), 0) - g + {expected})"
    found = counts.where(
        f"b < {BUCKETS} AND {deviance} >= {MIN_DEVIANCE} AND abs({ratio}) >= {MIN_LOG_RATIO}"
    ).selectExpr("b", f"{ratio} AS ratio").toPandas()
    weights[found["b"]] = found["ratio"]
    return weights


def _features(block: Block) -> Iterator[np.ndarray]:
    """The distinct feature buckets of each text."""
    found = words(block)
    data = np.where((block.data > 64) & (block.data < 91), block.data + 32, block.data).astype(np.uint8)
    sums, down = prefix_hashes(data)
    kinds = [found.hash]
    for kind, size in ((1, 4), (2, 5)):
        first = substring_hashes(sums, down, found.start, np.minimum(found.start + size, found.end))
        kinds.append(first * np.uint64(2 * kind + 1))
    last = substring_hashes(sums, down, np.maximum(found.end - 3, found.start), found.end)
    kinds.append(last * np.uint64(7))
    buckets = (np.stack(kinds) >> np.uint64(44)).astype(np.int64)
    for a, b in zip(found.bounds[:-1], found.bounds[1:]):
        own = np.unique(buckets[:, a:b])
        if b - a > 1:
            repeats = int(10 * np.mean(found.hash[a + 1 : b] == found.hash[a : b - 1]) + 0.5)
            own = np.union1d(own, [repeats])
        yield own
