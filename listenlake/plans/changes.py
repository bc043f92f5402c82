"""What changed in the stored tables between two run dates.

A stored row changes only when a load carries its key, so the changes follow from the
loads after the first date; earlier loads only tell how a row stood before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions import run_ts
from listenlake.plans.history import LoadHistory

_USER_VALUES = ["user_name", "gender", "age", "country", "registered"]
_TRACK_VALUES = ["track_name", "track_id", "artist_name", "artist_id"]
_LISTEN_VALUES = ["user_id", "track_id", "listened_at", "date"]


def changed_rows(h: LoadHistory, since: str) -> dict[str, DataFrame]:
    """Per table, the rows of a history's last state that are new or differ from the state after ``since``.

    Rows are whole, stamps included, with ``change`` (insert or update) and
    ``changed_columns``, the names of the columns that differ, comma-joined.
    """
    return {
        "users": _changed(h.user_loads, _USER_VALUES, since, h.user_store),
        "tracks": _changed(h.track_loads, _TRACK_VALUES, since),
        "listens": _changed(h.listen_loads, _LISTEN_VALUES, since),
    }


def _changed(loads: DataFrame, values: list[str], since: str, stored: DataFrame | None = None) -> DataFrame:
    latest = F.struct("run_date", *values)
    earlier = F.when(F.col("run_date") <= F.lit(since), latest)
    rows = loads.groupBy("id").agg(
        F.max(latest).alias("new"), F.max(earlier).alias("old"), F.min("run_date").alias("first_run")
    ).where(F.col("new.run_date") > F.lit(since))
    new = {c: F.col(f"new.{c}") for c in values} | {
        "date_created": run_ts(F.col("first_run")), "last_updated": run_ts(F.col("new.run_date"))
    }
    old = {c: F.col(f"old.{c}") for c in values} | {
        "date_created": new["date_created"], "last_updated": run_ts(F.col("old.run_date"))
    }
    existed = F.col("old").isNotNull()
    if stored is not None:
        rows = rows.join(stored.select("id", F.struct(*values, "date_created", "last_updated").alias("stored")), "id", "left")
        in_store = F.col("stored").isNotNull()
        new["date_created"] = F.when(in_store, F.col("stored.date_created")).otherwise(new["date_created"])
        old = {c: F.when(existed, v).otherwise(F.col(f"stored.{c}")) for c, v in old.items()}
        old["date_created"] = new["date_created"]
        existed = existed | in_store
    differing = F.array_compact(F.array(*[F.when(~new[c].eqNullSafe(old[c]), F.lit(c)) for c in sorted(new)]))
    return rows.select(
        "id", *[v.alias(c) for c, v in new.items()],
        F.when(existed, "update").otherwise("insert").alias("change"),
        F.when(existed, F.array_join(differing, ",")).alias("changed_columns"),
    ).where("change = 'insert' OR changed_columns <> ''")


def change_list(changed: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, change, changed_columns) of the changes of all tables."""
    lists = [df.select(F.lit(t).alias("table_name"), "id", "change", "changed_columns") for t, df in changed.items()]
    return reduce(DataFrame.unionByName, lists)
