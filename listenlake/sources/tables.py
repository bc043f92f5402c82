"""The input tables of a listenlake deployment, read from one folder.

``listen_feed`` and ``profile_feed`` are the landed text files with every
field a nullable string and the landing day in ``run_date`` (``YYYYMMDD``);
``user_store`` is the users table as stored before the first run date,
``legacy_tracks`` the tracks table under the oldest schema and
``erasure_requests`` names the listeners who asked for their data to be erased.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTEN_FIELDS = ["user_name", "listened_at", "artist_id", "artist_name", "track_id", "track_name"]
PROFILE_FIELDS = ["user_name", "gender", "age", "country", "registered"]


@dataclass(frozen=True)
class Tables:
    """Paths of the input tables, all Parquet, in one folder."""

    spark: SparkSession
    folder: str

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{name}.parquet")

    def listen_feed(self) -> DataFrame:
        return self._read("listen_feed").select(*LISTEN_FIELDS, "run_date")

    def profile_feed(self) -> DataFrame:
        return self._read("profile_feed").select(*PROFILE_FIELDS, "run_date")

    def user_store(self) -> DataFrame:
        return self._read("user_store")

    def legacy_tracks(self) -> DataFrame:
        return self._read("legacy_tracks")

    def erasure_requests(self) -> DataFrame:
        return self._read("erasure_requests")

    def last_run_date(self, *feeds: str) -> str:
        """The latest run date among the named feeds (default: both feeds)."""
        names = feeds or ("listen_feed", "profile_feed")
        frames = [getattr(self, n)().select("run_date") for n in names]
        combined = frames[0]
        for f in frames[1:]:
            combined = combined.unionByName(f)
        return combined.agg(F.max("run_date")).first()[0]
