"""Folders laid out one sub-folder per run date (``run_date=YYYYMMDD``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class MissingRunDate(FileNotFoundError):
    """The requested run date has no folder."""


def run_date_folder(folder: str, run_date: str) -> str:
    return f"{folder.rstrip('/')}/run_date={run_date}"


def write_by_run_date(df: DataFrame, folder: str) -> None:
    """Lay rows out one sub-folder per run date, a large date in several files and a small one in few."""
    df.hint("rebalance", "run_date").write.mode("errorifexists").partitionBy("run_date").parquet(folder)


def read_run_date(spark: SparkSession, folder: str, run_date: str) -> DataFrame:
    """Exactly the rows of one run date, reading that date's folder only.

    A date with no folder raises :class:`MissingRunDate` rather than
    returning an empty frame.
    """
    path = run_date_folder(folder, run_date)
    try:
        df = spark.read.parquet(path)
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            raise MissingRunDate(path) from e
        raise
    return df.withColumn("run_date", F.lit(run_date))
