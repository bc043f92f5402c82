"""Landing of tab-separated text files into the raw zone.

Each landing of a run date's file goes to a new ``attempt=<time>-<id>``
folder under ``raw/<run_date>/<name>``; readers take the latest attempt, so
landing a date again replaces what readers see without deleting anything.

A landed file is read by position with every field a nullable string and an
empty field NULL.  By default a double quote is an ordinary character, so
values such as ``12" Mix`` or ``"Heroes"`` land byte for byte; the
CSV-style quoting of a default Spark CSV read (quotes group fields and are
removed) is available as ``quoting="csv"``.  Lines whose field count differs
from the file's are counted as malformed and not landed.
"""

from __future__ import annotations

import datetime
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from listenlake.sources.tables import LISTEN_FIELDS, PROFILE_FIELDS

MALFORMED = "_malformed"


def string_schema(fields: list[str]) -> StructType:
    return StructType([StructField(f, StringType(), True) for f in fields])


LISTEN_FILE_SCHEMA = string_schema(LISTEN_FIELDS)
PROFILE_FILE_SCHEMA = string_schema(PROFILE_FIELDS)


def parse_lines(lines: DataFrame, schema: StructType, *also: str) -> DataFrame:
    """Split text lines (column ``value``) at tabs; adds a ``_malformed`` column holding lines with other field counts."""
    parts = F.split("value", "\t", -1)
    fits = F.size(parts) == len(schema)
    fields = [F.when(fits & (parts[i] != ""), parts[i]).alias(f.name) for i, f in enumerate(schema)]
    return lines.select(*fields, F.when(~fits, F.col("value")).alias(MALFORMED), *also)


def read_tsv(spark: SparkSession, path: str, schema: StructType, quoting: str = "none") -> DataFrame:
    """Read a tab-separated file by position; adds a ``_malformed`` column holding bad lines."""
    if quoting == "none":
        # Not Spark's CSV reader: it skips lines that hold nothing but tabs.
        return parse_lines(spark.read.option("lineSep", "\n").text(path), schema)
    if quoting != "csv":
        raise ValueError(f"unknown quoting {quoting!r}")
    return (
        spark.read.schema(StructType(schema.fields + [StructField(MALFORMED, StringType(), True)]))
        .option("sep", "\t")
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", MALFORMED)
        .csv(path)
    )


@dataclass
class LandedFile:
    name: str
    path: str
    landed_rows: int
    malformed_rows: int


ATTEMPT = "attempt"


def new_attempt() -> str:
    """A folder value that sorts after every earlier landing: UTC time, then a random suffix."""
    return datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def land_file(
    spark: SparkSession, source: str, target: str, schema: StructType, name: str, quoting: str = "none"
) -> LandedFile:
    """Write one text file's well-formed lines as Parquet in a new attempt folder under ``target``.

    Readers of ``target`` (:func:`read_landed`) see this landing from now
    on.  Row counts are gathered with an observation during the write, so
    the file is read once.
    """
    raw = read_tsv(spark, source, schema, quoting)
    obs = Observation(f"landing_{name}")
    bad = F.col(MALFORMED).isNotNull()
    observed = raw.observe(obs, F.count_if(~bad).alias("landed"), F.count_if(bad).alias("malformed"))
    folder = f"{target.rstrip('/')}/{ATTEMPT}={new_attempt()}"
    observed.where(~bad).drop(MALFORMED).write.mode("errorifexists").parquet(folder)
    m = obs.get
    return LandedFile(name, folder, int(m["landed"]), int(m["malformed"]))


def read_landed(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The latest landing under ``target``; earlier attempts are not read.

    The latest is told by its files, not its rows: a landing without rows counts too.
    """
    with_attempt = StructType(schema.fields + [StructField(ATTEMPT, StringType(), True)])
    landed = spark.read.schema(with_attempt).parquet(target)
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(target)
    latest = files.agg(F.max(F.col(ATTEMPT).cast("string"))).first()[0]
    return landed.where(F.col(ATTEMPT) == F.lit(latest)).drop(ATTEMPT)


def raw_zone_path(lake_root: str, run_date: str, name: str) -> str:
    """``raw/<run_date>/<name>`` under the lake root."""
    return f"{lake_root.rstrip('/')}/raw/{run_date}/{name}"


def ingest_raw_zone(
    spark: SparkSession,
    lake_root: str,
    run_date: str,
    listen_file: str | None,
    profile_file: str | None,
    quoting: str = "none",
) -> list[LandedFile]:
    """Land one run date's listen and profile files under ``raw/<run_date>/``.

    Only that date's copy, as readers see it, is replaced; other dates stay
    as they were, and nothing is deleted.
    """
    landed = []
    if listen_file is not None:
        landed.append(land_file(spark, listen_file, raw_zone_path(lake_root, run_date, "listens"),
                                LISTEN_FILE_SCHEMA, "listens", quoting))
    if profile_file is not None:
        landed.append(land_file(spark, profile_file, raw_zone_path(lake_root, run_date, "profiles"),
                                PROFILE_FILE_SCHEMA, "profiles", quoting))
    return landed


RAW_SCHEMAS = {"listens": LISTEN_FILE_SCHEMA, "profiles": PROFILE_FILE_SCHEMA}


def read_raw(spark: SparkSession, lake_root: str, run_date: str, name: str) -> DataFrame:
    """One run date's latest landed file from the raw zone, with ``run_date`` added."""
    landed = read_landed(spark, raw_zone_path(lake_root, run_date, name), RAW_SCHEMAS[name])
    return landed.withColumn("run_date", F.lit(run_date))


def write_tsv_lines(df: DataFrame, columns: list[str], path: str) -> None:
    """Write rows as tab-separated lines, NULL as an empty field, no quoting or escaping."""
    line = F.concat_ws("\t", *[F.coalesce(F.col(c), F.lit("")) for c in columns])
    df.select(line.alias("value")).write.mode("errorifexists").text(path)
