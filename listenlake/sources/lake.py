"""A folder of versioned Parquet tables published through an append-only commit log.

Every write goes to a new, never-reused folder; nothing is overwritten in
place, because overwriting a path a plan is still reading destroys it.  A
run publishes by appending one commit record (a single-row JSON file under
``_commits/seq=N``) that names the folders making up each table.  Readers
take the highest committed record, so they see the complete state before
a run or the complete state after it, never a mix; folders of a run that
stopped before its commit are simply never named.  Old versions stay readable
until :meth:`Lake.delete_old_versions` is called.

Each run also appends a start record under ``_runs``; a start record with
no commit of the same attempt marks an unfinished run.

One writer per lake is assumed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_SCHEMA = "seq long, run_date string, attempt string, published boolean, tables string, notes string"
RUN_SCHEMA = "attempt string, run_date string"


def lies_by(df: DataFrame, column: str) -> bool:
    """Whether a table written by ``column`` as it lies has few files: two for each value or task at most, on average.

    So it is with rows that are kept in order of the column, such as landed ones by run date.
    """
    read = df.select(F.col(column).alias("value"), F.spark_partition_id().alias("task")).distinct()
    files, values, tasks = read.agg(F.count("*"), F.count_distinct("value"), F.count_distinct("task")).first()
    return files <= 2 * max(values, tasks)


@dataclass
class Snapshot:
    """One committed state: for each table, the folders that hold its rows."""

    seq: int
    run_date: str | None
    tables: dict[str, list[str]] = field(default_factory=dict)
    published: bool = True
    attempt: str | None = None


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    # ---- folders -------------------------------------------------------------
    def table_folder(self, table: str, attempt: str) -> str:
        return f"{self.root}/tables/{table}/{attempt}"

    def new_attempt(self, run_date: str) -> str:
        return f"{run_date}-{uuid.uuid4().hex[:12]}"

    def write_table(
        self, table: str, df: DataFrame, attempt: str, partition_by: str | None = None, values: list[str] | None = None,
        grouped: bool = False,
    ) -> list[str]:
        """Write ``df`` to a fresh folder and return the folders that make up the table.

        With ``partition_by`` the table is laid out one sub-folder per value
        and each sub-folder is returned, so a later version can reuse the
        untouched ones as they are.  Rows are grouped by value before they
        are written, and large groups split, so files are few and of even size;
        rows that lie so already are written as they are (``grouped``).
        """
        folder = self.table_folder(table, attempt)
        if partition_by is None:
            df.write.mode("errorifexists").option("compression", "zstd").parquet(folder)
            self._written.add(folder)
            return [folder]
        rows = df if grouped else df.hint("rebalance", partition_by)
        rows.write.mode("errorifexists").option("compression", "zstd").partitionBy(partition_by).parquet(folder)
        if values is None:
            # Partition values come from the folder names of what was written.
            written = self.spark.read.schema(df.schema).parquet(folder)
            values = [r[0] for r in written.select(partition_by).distinct().collect()]
        folders = sorted(f"{folder}/{partition_by}={v}" for v in values)
        self._written.update(folders)
        return folders

    def merge_partitioned(
        self,
        table: str,
        current: list[str],
        changes: DataFrame,
        part_col: str,
        merge,
        attempt: str,
        schema,
        grouped: bool = False,
    ) -> list[str]:
        """Rewrite only the partitions ``changes`` touches; every other partition keeps its folder.

        ``merge(old_rows, changes)`` gets the stored rows of the touched
        partitions (read with ``schema``) and returns their new rows,
        including ``part_col`` (``grouped`` as for :meth:`write_table`).  The touched partition values are listed on
        the driver; a partition is a calendar month or day, so the list is
        bounded by the date span, not by the data.
        """
        touched = sorted(r[0] for r in changes.select(part_col).distinct().collect())
        if not touched:
            return list(current)
        by_part = {p.rsplit(f"{part_col}=", 1)[1]: p for p in current}
        old_paths = [by_part[v] for v in touched if v in by_part]
        old = (self.spark.read.schema(schema).parquet(*old_paths) if old_paths
               else self.spark.createDataFrame([], schema))
        rewritten = self.write_table(table, merge(old, changes), attempt, part_col, touched, grouped)
        kept = [p for v, p in by_part.items() if v not in touched]
        return sorted(kept + rewritten)

    # ---- log -----------------------------------------------------------------
    @classmethod
    def create(cls, spark: SparkSession, root: str) -> "Lake":
        """Open the lake at a folder; an unused folder gets an empty state as commit 0."""
        lake = cls(spark, root)
        commits = spark._jvm.org.apache.hadoop.fs.Path(f"{lake.root}/_commits")
        if commits.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(commits):
            return lake
        spark.createDataFrame([("genesis", "")], RUN_SCHEMA).coalesce(1).write.json(f"{lake.root}/_runs/genesis")
        record = (0, None, "genesis", False, json.dumps({}), "empty lake")
        spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1).write.json(f"{lake.root}/_commits/seq={0:010d}")
        return lake

    def _records(self, log: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).json(f"{self.root}/{log}/*")

    def head(self) -> Snapshot:
        """The latest committed state; older commit records are not read."""
        for folder in self._commit_folders():
            r = self.spark.read.schema(COMMIT_SCHEMA).json(folder).first()
            # A commit that was stopped while it was written left a folder without a record.
            if r:
                return Snapshot(r["seq"], r["run_date"], json.loads(r["tables"]), r["published"], r["attempt"])
        raise FileNotFoundError(f"no commit in {self.root}")

    def _commit_folders(self) -> list[str]:
        """Folders of the commit log, newest first."""
        log = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_commits")
        files = log.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        return sorted((f.getPath().toString() for f in files.listStatus(log)), reverse=True)

    def history(self) -> DataFrame:
        """All commit records (one small row per run)."""
        return self._records("_commits", COMMIT_SCHEMA)

    def start_run(self, run_date: str) -> str:
        attempt = self.new_attempt(run_date)
        self.spark.createDataFrame([(attempt, run_date)], RUN_SCHEMA).coalesce(1).write.json(
            f"{self.root}/_runs/{attempt}"
        )
        return attempt

    def unfinished_runs(self) -> list[str]:
        """Attempts that started but never committed."""
        runs = self._records("_runs", RUN_SCHEMA)
        commits = self._records("_commits", COMMIT_SCHEMA)
        runs = runs.join(commits.select("attempt"), "attempt", "left_anti")
        return [r["attempt"] for r in runs.collect()]

    def commit(
        self, run_date: str, attempt: str, tables: dict[str, list[str]], published: bool = True, notes: str = ""
    ) -> Snapshot:
        """Append one commit record; this single-file write is the publishing step."""
        seq = int(self._commit_folders()[0].rsplit("seq=", 1)[1]) + 1
        record = (seq, run_date, attempt, published, json.dumps(tables, sort_keys=True), notes)
        self.spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1).write.json(
            f"{self.root}/_commits/seq={seq:010d}"
        )
        return Snapshot(seq, run_date, tables, published, attempt)

    def delete_old_versions(self) -> list[str]:
        """Delete the table folders that the latest commit no longer names; returns those left to the operator.

        Only folders that this object wrote itself are deleted.  Others, such as those of
        earlier runs, are listed for whoever manages the storage.
        """
        named = {folder for folders in self.head().tables.values() for folder in folders}
        past = self.history().select("tables").collect()
        old = {f for r in past for folders in json.loads(r["tables"]).values() for f in folders} | self._written
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        left = []
        for folder in sorted(old - named):
            path = hadoop.Path(folder)
            files = path.getFileSystem(conf)
            if folder in self._written:
                files.delete(path, True)
                self._written.discard(folder)
            elif files.exists(path):
                left.append(folder)
        return left

    def read(self, snapshot: Snapshot, table: str, schema=None) -> DataFrame:
        """A table of a snapshot; an empty table needs ``schema``."""
        paths = snapshot.tables.get(table, [])
        if not paths:
            if schema is None:
                raise ValueError(f"table {table} is empty and no schema was given")
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)

    def register_views(self, snapshot: Snapshot, schemas: dict | None = None) -> list[str]:
        """Expose each table of a snapshot as a temporary view named after it, for SQL users."""
        schemas = schemas or {}
        names = []
        for name in snapshot.tables:
            self.read(snapshot, name, schemas.get(name)).createOrReplaceTempView(name)
            names.append(name)
        return names

