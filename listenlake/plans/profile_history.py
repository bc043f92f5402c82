"""Listeners' earlier profiles, and each listen with the profile of its day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.plans.history import BEFORE_FIRST_RUN, LoadHistory

PROFILE = ["gender", "age", "country"]


def profile_history(h: LoadHistory) -> DataFrame:
    """(user_id, from_date, until_date, gender, age, country): every stored profile with the days that it held.

    Dates are ``YYYYMMDD`` texts; ``until_date`` is the first day of the next profile, or
    null for the current one.
    """
    first = h.user_store.select(F.col("id").alias("user_id"), F.lit(BEFORE_FIRST_RUN).alias("from_date"), *PROFILE)
    loads = h.user_loads.select(F.col("id").alias("user_id"), F.col("run_date").alias("from_date"), *PROFILE)
    # A listener has one load per run date at most.
    following = F.lead("from_date").over(Window.partitionBy("user_id").orderBy("from_date"))
    return first.unionByName(loads).select("user_id", "from_date", following.alias("until_date"), *PROFILE)


def listens_with_profile_then(listens: DataFrame, profiles: DataFrame) -> DataFrame:
    """Every stored listen with its listener's profile as it stood after the loads of the listen's day.

    Profiles are looked up once for each (listener, day) with a listen, so the rows of a
    listener here are bounded by the calendar, and the listens then meet them by
    listener and day.
    """
    day = F.date_format("date", "yyyyMMdd")
    days = listens.select("user_id", "date").distinct().select("user_id", "date", day.alias("day"), F.lit(1).alias("order"))
    known = profiles.select(
        "user_id", F.col("from_date").alias("day"), F.lit(0).alias("order"), F.struct(*PROFILE).alias("profile")
    )
    so_far = Window.partitionBy("user_id").orderBy("day", "order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    then = days.unionByName(known, allowMissingColumns=True).select(
        "user_id", "date", "order", F.last("profile", ignorenulls=True).over(so_far).alias("profile")
    ).where("order = 1")
    return listens.join(then.drop("order"), ["user_id", "date"]).select(
        F.col("id").alias("listen_id"), "user_id", "listened_at",
        *[F.col(f"profile.{c}").alias(c) for c in PROFILE],
        F.col("profile").isNotNull().alias("profile_known"),
    )
