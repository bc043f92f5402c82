"""Streaming upsert of the users table from landed profile files, one file per run date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from listenlake.functions import run_ts
from listenlake.plans import entities
from listenlake.plans.history import length_violation
from listenlake.schemas import USERS
from listenlake.session import shared_dir
from listenlake.sources.landing import PROFILE_FILE_SCHEMA
from listenlake.streaming.listens import run_until_caught_up
from listenlake.streaming.state import BatchState

PROFILE_FEED_SCHEMA = StructType(PROFILE_FILE_SCHEMA.fields + [StructField("run_date", StringType(), True)])
VALUES = ["user_name", "gender", "age", "country", "registered"]
# The users table with the first and last run date that loaded each user; NULL for users never loaded.
STATE_SCHEMA = StructType(
    USERS.schema.fields + [StructField(c, StringType(), True) for c in ("first_run", "last_run")]
)


def stream_user_profiles_upsert(
    spark: SparkSession,
    folder: str,
    state_root: str,
    checkpoint: str,
    gate: DataFrame,
    user_store: DataFrame | None = None,
    files_per_batch: int = 1,
    start: bool = True,
) -> DataFrame:
    """Keep the users table current from the profile stream, loading each run date as the daily load does.

    ``gate`` has one row per run date with ``published``, the outcome of that
    date's quality checks; a date that failed loads nothing.  ``user_store``
    is the table to start from on the first run.

    A run date may come in several files that fall into different micro-batches, even
    after later run dates.  A user's row is chosen from the whole date, so each
    micro-batch loads the run dates it touches from all their files.
    """
    state = BatchState(spark, state_root, {"users": STATE_SCHEMA})
    if start:
        initial = user_store.select(*USERS.columns) if user_store is not None else spark.createDataFrame([], USERS.schema)
        no_run = F.lit(None).cast("string")
        state.start({"users": initial.withColumns({"first_run": no_run, "last_run": no_run})})
    # The gate is one row per run date; it is computed once, not once per micro-batch.
    shared_dir(spark)
    published = gate.where("published").select("run_date").checkpoint(eager=True)

    def merge(batch, st, head, attempt):
        # As literals, the run dates of the batch keep the other files from being read.
        touched = [r[0] for r in batch.select("run_date").distinct().collect()]
        whole = spark.read.schema(PROFILE_FEED_SCHEMA).parquet(folder).where(F.col("run_date").isin(touched))
        built = entities.build_users(whole).join(F.broadcast(published), "run_date", "left_semi")
        return {"users": merge_profile_loads(st.read(head, "users"), built.where(~length_violation(built, USERS.max_lengths)))}

    stream = spark.readStream.schema(PROFILE_FEED_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
    run_until_caught_up(stream, state.apply(merge), checkpoint)
    return state.current("users").select(*USERS.columns)


def merge_profile_loads(users: DataFrame, loads: DataFrame) -> DataFrame:
    """The users after more (run_date, user) loads, in whatever order the run dates arrive.

    A user keeps the values of the latest run date that loaded them, and the creation
    time of the first one, or that of the table before any load.
    """
    latest = loads.groupBy("id").agg(
        F.max(F.struct("run_date", *VALUES)).alias("load"), F.min("run_date").alias("load_first")
    )
    merged = users.join(latest, "id", "full")
    stored = F.col("user_name").isNotNull()
    newer = F.col("load").isNotNull() & (F.col("last_run").isNull() | (F.col("load.run_date") >= F.col("last_run")))
    before_any_load = stored & F.col("first_run").isNull()
    first_run = F.when(~before_any_load, F.least("first_run", "load_first"))
    return merged.select(
        "id",
        *[F.when(newer, F.col(f"load.{c}")).otherwise(F.col(c)).alias(c) for c in VALUES],
        F.when(before_any_load, F.col("date_created")).otherwise(run_ts(first_run)).alias("date_created"),
        F.when(newer, run_ts(F.col("load.run_date"))).otherwise(F.col("last_updated")).alias("last_updated"),
        first_run.alias("first_run"),
        F.when(newer, F.col("load.run_date")).otherwise(F.col("last_run")).alias("last_run"),
    )
