"""Text cleaning applied when entity rows are written to the stored tables.

The load step writes values through a literal-quoting path that removes every
double quote and turns the tokens ``NaN`` and ``NaT`` (as given) and ``null``
(after quote removal) into NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value tokens produced by dataframe libraries, recognised on the raw value.
RAW_NULL_TOKENS = ["NaN", "NaT"]
# The SQL null literal, recognised after double quotes are removed.
QUOTED_NULL_TOKEN = "null"


def loader_clean(text: Column) -> Column:
    """Remove double quotes; map NaN/NaT (raw) and null (unquoted) to NULL."""
    stripped = F.translate(text, '"', "")
    return F.when(text.isin(*RAW_NULL_TOKENS) | (stripped == QUOTED_NULL_TOKEN), F.lit(None)).otherwise(stripped)
