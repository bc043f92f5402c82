"""Packing documents into training sequences of several permitted lengths.

Lengths are in bytes of UTF-8, the tokens of a byte-level model, with one more
for the end-of-text mark.  Documents are dealt into shards of a bounded number of
pieces.  Within a shard, pieces are placed from the longest to the shortest, each
into the open bin that it fills best.  Where none has room, a bin of the size is
opened whose cost per byte is least, given what the shard's remaining pieces can
fill of it.  In the end every bin shrinks to the smallest permitted length that
holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.llm.storage import materialize

CAPACITIES = (1024, 2048, 4096, 8192, 16384)
SHARD_PIECES = 2000
#: Sequence length at which attention costs as much as everything else.
EVEN_COST_LENGTH = 16384


def sequence_cost(capacity: int) -> float:
    """Cost of one padded sequence: linear layers plus attention, which grows with the square."""
    return capacity * (1 + capacity / EVEN_COST_LENGTH)


def pack_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacities: Sequence[int] = CAPACITIES
) -> DataFrame:
    """Where each piece of each document goes.

    Returns (shard, bin, capacity, position, id_col, start, length): within a bin,
    pieces stand in the order of ``position``, and a piece is ``length`` bytes of the
    document from byte ``start``, the end mark included as its last byte.  A document
    longer than the largest capacity is cut into pieces of that length and a rest;
    a null or empty text is one piece with just its end mark.  Nothing is dropped.
    """
    sizes = sorted(set(capacities))
    largest = sizes[-1]
    lengths = docs.select(
        F.col(id_col).alias("doc"),
        F.xxhash64(id_col, text_col).alias("spread"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("total"),
    )
    lengths = materialize(lengths, "lengths")
    pieces = lengths.select(
        "doc", "spread", "total", F.explode(F.expr(f"sequence(0L, total - 1, {largest}L)")).alias("start")
    ).withColumn("length", F.least(F.col("total") - F.col("start"), F.lit(largest)))
    n_pieces = lengths.agg(F.sum(F.ceil(F.col("total") / largest))).first()[0] or 0
    shards = 1 + int(n_pieces) // SHARD_PIECES
    id_type = docs.schema[id_col].dataType.simpleString()

    def pack_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["length", "spread", "start"], ascending=[False, True, True], ignore_index=True)
        bins, capacity, position = best_fit(shard["length"].to_numpy(), sizes)
        return shard.assign(bin=bins, capacity=capacity, position=position)[
            ["shard", "bin", "capacity", "position", "doc", "start", "length"]
        ]

    return (
        pieces.withColumn("shard", F.pmod(F.xxhash64("spread", "start"), F.lit(shards)))
        .groupBy("shard")
        .applyInPandas(
            pack_shard,
            f"shard long, bin long, capacity long, position long, doc {id_type}, start long, length long",
        )
        .withColumnRenamed("doc", id_col)
    )


def best_fit(lengths: np.ndarray, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin, final capacity and position in the bin of each piece; lengths descend and fit the largest size."""
    rising = (-lengths).tolist()
    free: list[tuple[int, int]] = []
    bins, position, used, count = [], [], [], []
    for i, length in enumerate(lengths.tolist()):
        at = bisect_left(free, (length, -1))
        if at < len(free):
            room, chosen = free.pop(at)
        else:
            room, chosen = _cheapest_size(i, length, rising, sizes), len(used)
            used.append(0)
            count.append(0)
        bins.append(chosen)
        position.append(count[chosen])
        used[chosen] += length
        count[chosen] += 1
        if room > length:
            insort(free, (room - length, chosen))
    final = np.array(sizes)[np.searchsorted(sizes, used)] if used else np.zeros(0, np.int64)
    bins = np.array(bins, np.int64)
    return bins, final[bins] if len(bins) else bins, np.array(position, np.int64)


def _cheapest_size(i: int, length: int, rising: list[int], sizes: Sequence[int]) -> int:
    """The size with the least cost per byte that piece i and the pieces after it can fill."""
    best, least = sizes[-1], float("inf")
    for size in sizes[bisect_left(sizes, length) :]:
        room, after = size - length, i + 1
        while room and (after := bisect_left(rising, -room, after)) < len(rising):
            room += rising[after]
            after += 1
        cost = sequence_cost(size) / (size - room)
        if cost < least:
            best, least = size, cost
    return best
