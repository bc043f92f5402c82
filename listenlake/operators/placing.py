"""Places of rows in a sorted order, for groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.session import materialize


def placed(df: DataFrame, group: str, order: list, place: str = "place", size: str | None = None) -> DataFrame:
    """Add each row's place in its group's order, from 0, and with ``size`` the group's number of rows.

    ``order`` lists column names or sort expressions.  Rows are sorted across partitions
    and written.  A row's place follows from its place in its partition and the number of
    rows that its group has in earlier ones, so no group is gathered in one task.  Rows
    without a group form one of their own.
    """
    ordered = df.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    ordered = materialize(
        ordered.withColumns({"__part": F.spark_partition_id(), "__row": F.monotonically_increasing_id()}), "ordered"
    )
    runs = ordered.groupBy(group, "__part").agg(F.min("__row").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col(group).alias("__run_group"),
        F.col("__part").alias("__run_part"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("__shift"),
        F.sum("n").over(whole).alias("__size"),
    )
    same = F.col(group).eqNullSafe(F.col("__run_group")) & (F.col("__part") == F.col("__run_part"))
    columns = [F.col(c) for c in df.columns] + [(F.col("__row") + F.col("__shift")).alias(place)]
    if size:
        columns.append(F.col("__size").alias(size))
    return ordered.join(runs, same).select(*columns)
