"""Session settings and the shared scratch/lake folder.

Jobs that write (landing, publishing, checkpoints) put their files under the
folder the cluster names in ``spark.checkpoint.dir``.  Only when that setting
is absent and Spark runs in local mode does a job pick a fresh local folder of
its own, which is what tests do.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the plans are written for: adaptive execution re-plans joins and
# shuffle partition counts at run time and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide checkpoint folder, set to a fresh local one if unset in local mode."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running listenlake jobs")
    local = tempfile.mkdtemp(prefix="listenlake-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one job run."""
    return f"{shared_dir(spark)}/listenlake/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a table to a new folder of this run and return it as read back from there.

    Lineage stops at the files, and later steps read only the columns they need.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
