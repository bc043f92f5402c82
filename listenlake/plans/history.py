"""The stored users, tracks and listens after a sequence of daily loads.

A daily load upserts one run date's builds by key: new keys are inserted with
both audit stamps set to the load time, matched keys take the new values (or,
for listens, keep theirs) and advance ``last_updated``.  Rows are never
deleted, a run date that fails its quality gate loads nothing, and listens
are held back when their user or track is not stored yet.

Replaying that loop date by date would be one Spark job per day.  Because
every load is a keyed overwrite, the state after run date D has a closed
form that one plan computes for all dates at once:

* a key's values come from the latest loaded run date that carried it,
* ``date_created`` is the first such run date (or the stored stamp),
* ``last_updated`` is the latest such run date,
* a user or track is stored "as of" run date d exactly when its first
  loaded run date is on or before d, since nothing is ever deleted.

Per-key latest and earliest are ``max``/``min`` aggregates over structs led
by ``run_date``, so they combine map-side and tolerate one key holding a
third of the rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.functions import loader_clean, packed_key, run_ts, unpacked_key, uuid_bytes, uuid_text
from listenlake.operators.skew import attach_dimension
from listenlake.plans import quality
from listenlake.plans.entities import MONTH_PARTS
from listenlake.plans.quality import DailyBuilds
from listenlake.schemas import USERS
from listenlake.session import materialize

# Sorts before every YYYYMMDD run date: users stored before the first load.
BEFORE_FIRST_RUN = "00000000"


def length_violation(df: DataFrame, limits: dict[str, int]):
    """True where any of the columns is longer (in characters) than its limit."""
    cond = F.lit(False)
    for c, n in limits.items():
        cond = cond | F.coalesce(F.length(F.col(c)) > n, F.lit(False))
    return cond


def merge_user_loads(stored: DataFrame, loads: DataFrame) -> DataFrame:
    """A users table after a set of (run_date, user) loads, applied in run-date order.

    Each id takes the values of its latest load, keeps a stored
    ``date_created`` (or gets its first load's time) and gets
    ``last_updated`` from its latest load; stored users without a load are
    unchanged.
    """
    latest = loads.groupBy("id").agg(
        F.max(F.struct("run_date", "user_name", "gender", "age", "country", "registered")).alias("l"),
        F.min("run_date").alias("first_run"),
    )
    merged = stored.alias("s").join(latest.alias("n"), F.col("s.id") == F.col("n.id"), "full")
    loaded = F.col("n.id").isNotNull()
    present = F.col("s.id").isNotNull()

    def pick(c):
        return F.when(loaded, F.col(f"n.l.{c}")).otherwise(F.col(f"s.{c}")).alias(c)

    return merged.select(
        F.coalesce(F.col("n.id"), F.col("s.id")).alias("id"),
        pick("user_name"),
        pick("gender"),
        pick("age").cast("int").alias("age"),
        pick("country"),
        pick("registered").cast("date").alias("registered"),
        F.when(present, F.col("s.date_created")).otherwise(run_ts(F.col("n.first_run"))).alias("date_created"),
        F.when(loaded, run_ts(F.col("n.l.run_date"))).otherwise(F.col("s.last_updated")).alias("last_updated"),
    )


@dataclass
class LoadHistory:
    """All daily loads up to ``run_date`` (every run date when None), from ``user_store``."""

    builds: DailyBuilds
    user_store: DataFrame
    run_date: str | None = None
    exclusive: bool = False
    materialize: bool = False
    materialize_tables: bool | None = None

    def _kept_table(self, df: DataFrame) -> DataFrame:
        """Like :meth:`_kept` for the final tables, unless ``materialize_tables`` is False."""
        if self.materialize_tables is False:
            return df
        return self._kept(df)

    def _kept(self, df: DataFrame) -> DataFrame:
        """With ``materialize``, write ``df`` once to the shared folder and read it from there.

        Jobs that read several stored tables then compute the gate and each
        table once, and their lineage stops at the files, so a lost
        executor is recovered from files rather than by replaying the feeds.
        """
        if not self.materialize:
            return df
        return materialize(df, "stored")

    @cached_property
    def upto(self) -> DailyBuilds:
        builds = self.builds.up_to(self.run_date, self.exclusive)
        return builds.written() if self.materialize else builds

    @cached_property
    def check_counts(self) -> DataFrame:
        return quality.check_counts(self.upto)

    @cached_property
    def published_dates(self) -> DataFrame:
        """Run dates whose quality gate passed (one row each; a calendar-sized frame)."""
        return self._kept(quality.gate(self.check_counts).where("published").select("run_date"))

    def _loaded(self, df: DataFrame) -> DataFrame:
        return df.join(F.broadcast(self.published_dates), "run_date", "left_semi")

    # ---- users -----------------------------------------------------------------
    @cached_property
    def user_loads(self) -> DataFrame:
        """Every (run_date, user) row a load wrote: built, gated and within the length limits."""
        built = self._loaded(self.upto.users)
        return built.where(~length_violation(built, USERS.max_lengths))

    @cached_property
    def users(self) -> DataFrame:
        """The users table after the loads."""
        return self._kept_table(merge_user_loads(self.user_store, self.user_loads))

    @cached_property
    def user_available_from(self) -> DataFrame:
        """(id, available_from): the first run date a user is stored on."""
        stored = self.user_store.select("id", F.lit(BEFORE_FIRST_RUN).alias("available_from"))
        loaded = self.user_loads.select("id", F.col("run_date").alias("available_from"))
        return self._kept(
            stored.unionByName(loaded).groupBy("id").agg(F.min("available_from").alias("available_from"))
        )

    # ---- tracks ----------------------------------------------------------------
    @cached_property
    def cleaned_tracks(self) -> DataFrame:
        """Gated track builds after load-time text cleaning (quarantined rows included)."""
        built = self._loaded(self.upto.tracks)
        return built.select(
            "run_date",
            "id",
            loader_clean(F.col("track_name")).alias("track_name"),
            "track_id",
            loader_clean(F.col("artist_name")).alias("artist_name"),
            loader_clean(F.col("artist_id")).alias("artist_id"),
        )

    @cached_property
    def track_loads(self) -> DataFrame:
        return self.cleaned_tracks.where(F.col("track_name").isNotNull())

    @cached_property
    def tracks(self) -> DataFrame:
        """The tracks table after the loads."""
        latest = self.track_loads.groupBy("id").agg(
            F.max(F.struct("run_date", "track_name", "track_id", "artist_name", "artist_id")).alias("l"),
            F.min("run_date").alias("first_run"),
        )
        return self._kept_table(latest.select(
            "id",
            F.col("l.track_name").alias("track_name"),
            F.col("l.track_id").alias("track_id"),
            F.col("l.artist_name").alias("artist_name"),
            F.col("l.artist_id").alias("artist_id"),
            run_ts(F.col("first_run")).alias("date_created"),
            run_ts(F.col("l.run_date")).alias("last_updated"),
        ))

    @cached_property
    def track_available_from(self) -> DataFrame:
        return self._kept(self.track_loads.groupBy("id").agg(F.min("run_date").alias("available_from")))

    # ---- listens ---------------------------------------------------------------
    def with_parents(self, listens: DataFrame, how: str = "inner") -> DataFrame:
        """Attach each listen's user and track availability (``user_from``, ``track_from``).

        ``listens`` needs run_date, user_id and track_id.  A listener holding a
        third of all rows must not land in one task: the join is either
        broadcast or split by adaptive execution, or, without it, spread over
        the listener's run dates (see :func:`attach_dimension`).
        """
        out = listens
        for key, avail, name in (
            ("user_id", self.user_available_from, "user_from"),
            ("track_id", self.track_available_from, "track_from"),
        ):
            parents = avail.select(F.col("id").alias(key), F.col("available_from").alias(name))
            out = attach_dimension(out, parents, key, "run_date", how)
        return out

    @cached_property
    def gated_listens(self) -> DataFrame:
        """Every (run_date, listen) of the run dates that passed their gate, held back or not."""
        return self._loaded(self.upto.listens)

    @cached_property
    def late_users(self) -> DataFrame:
        """Listeners with a listen before the first run date they are stored on (``user_from``; NULL if never)."""
        seen = self.gated_listens.groupBy("user_id").agg(F.min("run_date").alias("seen_from"))
        stored = self.user_available_from.select(F.col("id").alias("user_id"), F.col("available_from").alias("user_from"))
        late = seen.join(stored, "user_id", "left").where("user_from IS NULL OR user_from > seen_from")
        return self._kept(late.select("user_id", "user_from", F.lit(True).alias("late")))

    @cached_property
    def missing_tracks(self) -> DataFrame:
        """(run_date, track_id) of the tracks that listens of a run date name, but that are not stored by then.

        A run date's listens and tracks are built from the same rows, so only a track
        that this date's load left out can be missing.
        """
        left_out = self.cleaned_tracks.where(F.col("track_name").isNull()).select("run_date", "track_id")
        stored = self.track_available_from.select(F.col("id").alias("track_id"), "available_from")
        missing = left_out.join(stored, "track_id", "left").where("available_from IS NULL OR available_from > run_date")
        return self._kept(missing.select("run_date", "track_id"))

    @cached_property
    def listen_loads(self) -> DataFrame:
        """Every (run_date, listen) a load wrote: gated, with user and track stored by then.

        The listens are matched with the few parents that came late, not with all parents,
        so that they mostly need no shuffle.
        """
        known = self.gated_listens.join(self.missing_tracks, ["run_date", "track_id"], "left_anti")
        joined = attach_dimension(known, self.late_users, "user_id", "run_date", "left")
        return joined.where("late IS NULL OR user_from <= run_date").drop("user_from", "late")

    @cached_property
    def listens(self) -> DataFrame:
        """The listens table after the loads: one row per id.

        A listen's values are functions of the text its id hashes, so every
        load of an id carries the same values and per-column aggregates pick them
        exactly.  An id also fixes the month; the listens are dealt out by month and
        part of a month, so that they can be written by month as they lie.  Written builds
        lie so already; of them only listens with several landings are grouped.
        """
        id_bytes = uuid_bytes(F.col("id"))
        loads, once = self.listen_loads, None
        if "landings" in loads.columns:
            once = loads.where("landings = 1").select(
                "id", "user_id", "track_id", "listened_at", "date",
                run_ts(F.col("run_date")).alias("date_created"), run_ts(F.col("run_date")).alias("last_updated"),
            )
            loads = loads.where("landings > 1")
        loads = loads.select(
            F.trunc("date", "month").alias("month"), F.pmod(F.hash(id_bytes), F.lit(MONTH_PARTS)).alias("part"),
            id_bytes.alias("id"), uuid_bytes(F.col("user_id")).alias("user_id"),
            packed_key(F.col("track_id")).alias("track_id"), "listened_at", "run_date",
        )
        per_id = loads.repartition("month", "part").groupBy("month", "part", "id").agg(
            F.min("user_id").alias("user_id"),
            F.min("track_id").alias("track_id"),
            F.min("listened_at").alias("listened_at"),
            F.min("run_date").alias("first_run"),
            F.max("run_date").alias("last_run"),
        )
        grouped = per_id.select(
            uuid_text(F.col("id")).alias("id"),
            uuid_text(F.col("user_id")).alias("user_id"),
            unpacked_key(F.col("track_id")).alias("track_id"),
            "listened_at",
            F.to_date("listened_at").alias("date"),
            run_ts(F.col("first_run")).alias("date_created"),
            run_ts(F.col("last_run")).alias("last_updated"),
        )
        return self._kept_table(once.unionByName(grouped) if once else grouped)
