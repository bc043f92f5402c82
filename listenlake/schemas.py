"""Table specifications of the stored entity tables and the marts.

One spec per table: its Spark schema plus the constraints a relational
store would enforce (key, unique columns, not-null columns, character
limits, foreign keys).  Loads, constraint reports and migrations read them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: StructType
    key: tuple[str, ...]
    unique: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    max_lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


AUDIT = [("date_created", TimestampNTZType(), True), ("last_updated", TimestampNTZType(), True)]

USERS = TableSpec(
    name="users",
    schema=_schema(
        ("id", StringType(), False),
        ("user_name", StringType(), False),
        ("gender", StringType(), True),
        ("age", IntegerType(), True),
        ("country", StringType(), True),
        ("registered", DateType(), True),
        *AUDIT,
    ),
    key=("id",),
    unique=("id", "user_name"),
    not_null=("id", "user_name"),
    max_lengths={"user_name": 255, "gender": 1, "country": 100},
)

TRACKS = TableSpec(
    name="tracks",
    schema=_schema(
        ("id", StringType(), False),
        ("track_name", StringType(), False),
        ("track_id", StringType(), False),
        ("artist_name", StringType(), True),
        ("artist_id", StringType(), True),
        *AUDIT,
    ),
    key=("id",),
    unique=("id",),
    not_null=("id", "track_name", "track_id"),
)

LISTENS = TableSpec(
    name="listens",
    schema=_schema(
        ("id", StringType(), False),
        ("user_id", StringType(), False),
        ("track_id", StringType(), False),
        ("listened_at", TimestampNTZType(), False),
        ("date", DateType(), False),
        *AUDIT,
    ),
    key=("id",),
    unique=("id",),
    not_null=("id", "user_id", "track_id", "listened_at", "date"),
    foreign_keys={"user_id": ("users", "id"), "track_id": ("tracks", "id")},
)

# Tracks under the oldest schema revision, after its release columns were relaxed.
LEGACY_TRACKS = TableSpec(
    name="legacy_tracks",
    schema=_schema(
        ("id", StringType(), False),
        ("track_name", StringType(), False),
        ("artist_name", StringType(), False),
        ("release_name", StringType(), True),
        ("recording_msid", StringType(), False),
        ("artist_msid", StringType(), False),
        ("release_msid", StringType(), True),
        *AUDIT,
    ),
    key=("id",),
    unique=("id",),
    not_null=("id", "track_name", "artist_name", "recording_msid", "artist_msid"),
    max_lengths={"track_name": 255, "artist_name": 255, "release_name": 255},
)

ACTIVE_USERS_DAILY = _schema(
    ("date", DateType(), False),
    ("number_active_users", LongType(), False),
    ("percentage_active_users", DecimalType(5, 2), False),
)

ENTITY_SPECS = {s.name: s for s in (USERS, TRACKS, LISTENS)}
