"""Sort keys with an explicit NULL placement, usable inside min/max aggregates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(*cols: Column) -> Column:
    """A struct that orders rows by ``cols`` ascending, NULLs last in each.

    Spark orders structs field by field with NULL first, so each column is
    preceded by its NULL flag.  ``min`` over this key picks the first row of a
    group without a window, so the choice is a partial (map-side) aggregate.
    Strings compare by UTF-8 bytes, which is code point order.
    """
    fields = []
    for i, c in enumerate(cols):
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)
