"""Schema evolution of stored tables, as Spark rewrites and checks.

Parquet has no ALTER TABLE: adding, dropping and retyping columns are
rewrites into a new table version, and tightening a constraint is a check
over every stored row that decides whether the tighter schema may be
declared.  Nothing here changes a value it is not asked to change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from listenlake.operators import checks

# The profile columns a later users schema added.
PROFILE_COLUMNS = StructType([
    StructField("gender", StringType(), True),
    StructField("age", IntegerType(), True),
    StructField("country", StringType(), True),
    StructField("registered", DateType(), True),
])

# Columns the current tracks schema no longer has.
DROPPED_TRACK_COLUMNS = ["release_name", "recording_msid", "artist_msid", "release_msid"]


class MigrationError(ValueError):
    """A migration's precondition failed; nothing was written."""


def key_violations(df: DataFrame, table: str, key: str) -> DataFrame:
    """Two report rows: NULL keys and rows with a repeated key."""
    return checks.union_reports([
        checks.column_checks(df, table, not_null=[key]),
        checks.unique_check(df, table, key, "rows"),
    ])


def require_valid_key(df: DataFrame, table: str, key: str) -> None:
    """Raise :class:`MigrationError` if ``key`` has a NULL or a repeat (two report rows reach the driver)."""
    bad = [r for r in key_violations(df, table, key).collect() if r["failures"]]
    if bad:
        detail = ", ".join(f"{r['rule']}={r['failures']}" for r in bad)
        raise MigrationError(f"{table}.{key} is not a valid key: {detail}")


def migrate_tracks_schema(legacy: DataFrame) -> DataFrame:
    """Tracks under the oldest schema in the current one: track_id = id, artist_id NULL, release columns dropped."""
    current = legacy.drop(*DROPPED_TRACK_COLUMNS).withColumns({
        "track_id": F.col("id"),
        "artist_id": F.lit(None).cast("string"),
    })
    return current.select("id", "track_name", "track_id", "artist_name", "artist_id", "date_created", "last_updated")


def add_columns(df: DataFrame, fields: StructType) -> DataFrame:
    """Add typed columns that are NULL on every existing row."""
    return df.withColumns({f.name: F.lit(None).cast(f.dataType) for f in fields.fields})


def nullable_columns_report(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: NULL rows, and whether not-null can be restored (no NULL row)."""
    stats = checks.column_checks(df, "t", not_null=columns)
    return stats.select("column_name", F.col("failures").alias("nulls"), (F.col("failures") == 0).alias("tightened"))
