"""Column names and intermediate tables of the operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from listenlake.session import materialize

__all__ = ["free_names", "materialize"]


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The names, each with as many underscores at its end as it takes for the table not to have it yet."""
    taken = {c.lower() for c in df.columns}
    free = []
    for name in names:
        while name.lower() in taken:
            name += "_"
        free.append(name)
    return free
