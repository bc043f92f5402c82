"""Joining a fact table to a dimension when one key may hold a large share of the facts.

A plain equi-join on the dimension key sends every fact row of a hot key to
one task.  When the facts carry a second column with many values per key
(a date, a run date), the dimension attributes are first resolved once per
distinct (key, spread) pair, a table whose rows per key are bounded by the
spread column's distinct values, and then joined back on the composite
key.  The hot key's rows are thereby spread over as many join keys as it
has spread values; no row is dropped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_by_spread(
    facts: DataFrame, dimension: DataFrame, key: str | list[str], spread: str, how: str = "inner"
) -> DataFrame:
    """``facts`` joined to ``dimension`` (which has ``key`` plus attribute columns) on ``key``.

    ``how`` is ``inner`` or ``left``; facts with a NULL key match nothing.
    """
    keys = [key] if isinstance(key, str) else key
    pairs = facts.select(*keys, spread).dropna(subset=keys).distinct()
    resolved = pairs.join(dimension, keys, "inner" if how == "inner" else "left")
    return facts.join(resolved, [*keys, spread], how)


def adaptive_skew_handling(spark) -> bool:
    """Whether adaptive execution will split skewed join partitions at run time."""
    conf = spark.conf
    return (
        conf.get("spark.sql.adaptive.enabled", "true").lower() == "true"
        and conf.get("spark.sql.adaptive.skewJoin.enabled", "true").lower() == "true"
    )


def attach_dimension(facts: DataFrame, dimension: DataFrame, key: str, spread: str, how: str = "inner") -> DataFrame:
    """Join facts to a dimension on ``key``, safe when one key holds a large share of the facts.

    With adaptive execution, a plain equi-join is best: Spark broadcasts the
    dimension at run time when its measured size is small (no shuffle of the
    facts, no skew), and otherwise splits any oversized partition of the fact
    side across several tasks, replicating the matching dimension rows.
    Without it, the hot keys are spread over ``spread`` explicitly
    (:func:`attach_by_spread`).
    """
    if adaptive_skew_handling(facts.sparkSession):
        return facts.join(dimension, key, how)
    return attach_by_spread(facts, dimension, key, spread, how)
