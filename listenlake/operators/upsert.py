"""Keyed upsert of a batch into a stored table with audit stamps.

The stored table has the value columns plus ``date_created`` and
``last_updated``.  New keys are inserted with both stamps set to the load
time; matched keys either take the batch's values (``replace``, NULLs
included) or keep their own (``keep``) and advance ``last_updated``;
unmatched stored rows are untouched.  Rows are never deleted.

A presence flag on each side, not ``coalesce``, decides which value wins,
so a NULL in the batch really overwrites.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_by_key(
    target: DataFrame, batch: DataFrame, key: list[str], load_time: Column, matched: str = "replace"
) -> DataFrame:
    values = [c for c in batch.columns if c not in key]
    t = target.withColumn("__stored", F.lit(True)).alias("t")
    b = batch.withColumn("__batch", F.lit(True)).alias("b")
    cond = [F.col(f"t.{k}") == F.col(f"b.{k}") for k in key]
    joined = t.join(b, cond, "full")
    stored = F.col("t.__stored").isNotNull()
    in_batch = F.col("b.__batch").isNotNull()

    def value(c: str) -> Column:
        if matched == "replace":
            return F.when(in_batch, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
        return F.when(stored, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c)

    return joined.select(
        *[F.coalesce(F.col(f"t.{k}"), F.col(f"b.{k}")).alias(k) for k in key],
        *[value(c) for c in values],
        F.when(stored, F.col("t.date_created")).otherwise(load_time).alias("date_created"),
        F.when(in_batch, load_time).otherwise(F.col("t.last_updated")).alias("last_updated"),
    )
