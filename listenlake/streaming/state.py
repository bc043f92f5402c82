"""Micro-batch state kept as versioned lake tables, committed once per batch id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from listenlake.sources.lake import Lake, Snapshot


def batch_label(batch_id: int) -> str:
    return f"batch-{batch_id:010d}"


class BatchState:
    """Named state tables of a streaming query; ``apply`` runs one merge per micro-batch, once."""

    def __init__(self, spark: SparkSession, root: str, schemas: dict[str, StructType],
                 partitions: dict[str, str] | None = None):
        self.spark = spark
        self.schemas = schemas
        self.partitions = partitions or {}
        self.lake = Lake(spark, root)

    def start(self, initial: dict[str, DataFrame] | None = None) -> None:
        """Create the state lake and publish the initial tables (empty unless given)."""
        lake = Lake.create(self.spark, self.lake.root)
        attempt = lake.start_run("initial")
        tables = {
            name: lake.write_table(name, df, attempt, self.partitions.get(name))
            for name, df in (initial or {}).items()
        }
        lake.commit(None, attempt, tables, True, "initial state")

    def read(self, snapshot: Snapshot, name: str) -> DataFrame:
        return self.lake.read(snapshot, name, self.schemas[name])

    def apply(self, merge: Callable[..., dict]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function around ``merge(batch, state, head, attempt)``.

        ``merge`` returns, per state table, either a DataFrame (the table's
        new rows, written whole) or a list of folders it wrote itself (for
        partitioned tables merged partition by partition).
        """

        def on_batch(batch: DataFrame, batch_id: int) -> None:
            label = batch_label(batch_id)
            head = self.lake.head()
            if head.run_date is not None and head.run_date >= label:
                return  # this batch was committed before a restart
            attempt = self.lake.start_run(label)
            tables = dict(head.tables)
            for name, out in merge(batch, self, head, attempt).items():
                tables[name] = out if isinstance(out, list) else self.lake.write_table(name, out, attempt)
            self.lake.commit(label, attempt, tables, True, "")

        return on_batch

    def current(self, name: str) -> DataFrame:
        return self.read(self.lake.head(), name)
