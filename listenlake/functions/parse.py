"""Parsing of the text fields of the landing files.

Every parser returns NULL for text it does not accept, so callers can tell a
missing value (NULL in) from a bad one (non-NULL in, NULL out).  All parsers
are guarded by a regular expression first, so lenient Spark casts (which trim
spaces or accept lower-case month names) never widen what is accepted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-style listen time: date, 'T' or one space, time, optional fraction,
# optional 'Z' or +-HH:MM zone suffix (the zone is ignored).
LISTEN_TIME_PATTERN = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)(Z|[+-][0-9]{2}:[0-9]{2})?$"
)

# Registration dates are written as English month abbreviation, day, comma,
# four-digit year, such as 'Aug 3, 2006'.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
REGISTERED_PATTERN = r"^(" + "|".join(MONTH_ABBREVIATIONS) + r") [0-9]{1,2}, [0-9]{4}$"
REGISTERED_FORMAT = "MMM d, yyyy"

# Whole numbers: optional sign and digits, surrounding spaces allowed.
INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *$"


def listen_time(text: Column) -> Column:
    """Zone-less timestamp of a listen-time text, or NULL if unparseable.

    Once the pattern has matched, a cast to ``timestamp_ntz`` reads the wall
    clock time and ignores the zone suffix; impossible dates and times
    (2023-02-30, 24:00:00) cast to NULL.
    """
    return F.when(text.rlike(LISTEN_TIME_PATTERN), text.try_cast("timestamp_ntz"))


def integer_text(text: Column) -> Column:
    """The int the text spells (sign, digits, surrounding spaces), else NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), F.trim(text).try_cast("int"))


def registered_date(text: Column) -> Column:
    """The date spelled like 'Aug 3, 2006', else NULL (Feb 30 is NULL)."""
    return F.when(
        text.rlike(REGISTERED_PATTERN),
        F.try_to_date(text, REGISTERED_FORMAT),
    )


def run_ts(run_date: Column) -> Column:
    """Load time of a run date: the ``YYYYMMDD`` day at 00:00:00, zone-less."""
    return F.to_timestamp_ntz(run_date, F.lit("yyyyMMdd"))
