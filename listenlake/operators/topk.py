"""Top-k rows per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    partition_by: list[str],
    order_by: list[Column],
    k: int,
    rank_col: str = "rank",
    ties: bool = False,
) -> DataFrame:
    """Rows ranked 1..k within each group, with the rank in ``rank_col``.

    ``ties=False`` numbers rows (exactly k per group when it has k rows);
    ``ties=True`` uses ``rank`` so every row tied at the cut is kept.  The
    filter sits directly on the window, which Spark plans as a group limit
    applied before and after the shuffle, so a hot group ships only its
    local top k from each map task.
    """
    fn = F.rank() if ties else F.row_number()
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, fn.over(w)).where(F.col(rank_col) <= k)
