r"""Credentials in text, and weak parts of credentials that only count together.

Three kinds of strings are secrets by themselves:

- assign: a value of 12 or more characters given to a password, secret, token or key
- access: an access key identifier of 18 or more characters
- hex: a run of 16 or more hexadecimal digits

A credential may also be spread over several weak parts: a login (user name or
account), a short secret (a value of 4 to 11 characters given to a password and the
like) and an endpoint (a URL, or a host with a port).  Any one of them is common in
harmless text, so it is reported only if a part of another kind stands near it: each
part reaches 200 characters around itself, and parts whose reaches meet within one
document are joined.  A secret needs a login, an access key or an endpoint; a login
or an endpoint needs a secret of any strength.

Everything is made of Spark's own functions.  Matches come from splitting the text
at a pattern, so that lengths of what lies between give the positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listenlake.llm.storage import materialize

REACH = 200
KINDS = ("assign", "access", "hex", "login", "short_secret", "endpoint")

_ASSIGN = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_ACCESS = r"(AKIA[A-Z0-9]{14,})"
_HEX = r"([0-9a-f]{16,})"
_LOGIN = r"""(?<![A-Za-z0-9])(?i:user|username|user_name|login|account|client_id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@_.-]{2,})"""
_ENDPOINT = r"\b((?:https?|jdbc:[a-z]+|ftp|ssh)://[^\s\"'<>]{3,}|[a-z0-9-]+(?:\.[a-z0-9-]+)+:[0-9]{2,5})\b"


def _matches(text: Column, pattern: str, kind: int, longest_value: int = 1 << 30, least_value: int = 0) -> Column:
    """(start, kind, end) of the matches whose group has an allowed length, in code points."""
    whole = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    value = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(2))
    between = F.split(text, pattern, -1)
    empty = F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<struct<start:int,kind:int,end:int>>").alias("found"))

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["between"])
        end = start + F.length(part["whole"])
        size = F.length(part["value"])
        found = F.array(F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        keep = (size >= least_value) & (size <= longest_value)
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["found"], found)).otherwise(state["found"]).alias("found"))

    parts = F.arrays_zip(between.alias("between"), whole.alias("whole"), value.alias("value"))
    matched = F.filter(parts, lambda part: part["whole"].isNotNull())
    return F.when(text.rlike(pattern), F.aggregate(matched, empty, step, lambda state: state["found"])).otherwise(
        empty["found"]
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of secrets in every document.

    Returns one row per input row: (id_col, base, linked), two arrays of (start, kind,
    end) in order, with offsets in code points, ends exclusive and kinds as positions
    in ``KINDS``.  ``base`` holds the strings that are secrets by themselves, ``linked``
    the weak parts that complementary parts stand near to.  A null text has none.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.xxhash64(id_col, text_col).alias("text_key"),
            F.array_sort(
                F.concat(_matches(text, _ASSIGN, 0, least_value=12), _matches(text, _ACCESS, 1), _matches(text, _HEX, 2))
            ).alias("base"),
            F.concat(
                _matches(text, _LOGIN, 3), _matches(text, _ASSIGN, 4, 11, 4), _matches(text, _ENDPOINT, 5)
            ).alias("weak"),
        ),
        "spans",
    )
    linked = _linked_parts(found.where("size(weak) > 0"))
    none = F.expr("array()").cast("array<struct<start:int,kind:int,end:int>>")
    return found.join(linked, "text_key", "left").select(
        F.col("id").alias(id_col), "base", F.coalesce("linked", none).alias("linked")
    )


def _linked_parts(found: DataFrame) -> DataFrame:
    """The weak parts of each text that meet a complementary part, by an interval join.

    Parts are dealt into cells as wide as two reaches; a part lies in every cell that
    its reach touches, so only parts close to each other are compared.
    """
    one_each = found.groupBy("text_key").agg(F.any_value("base").alias("base"), F.any_value("weak").alias("weak"))
    parts = one_each.select("text_key", F.explode(F.concat("base", "weak")).alias("part")).select("text_key", "part.*")
    width = 2 * REACH
    parts = parts.withColumn(
        "cell", F.explode(F.expr(f"sequence((start - {REACH}) div {width} - 1, (end + {REACH}) div {width})"))
    )
    near = f"l.start - {REACH} < r.end + {REACH} AND r.start - {REACH} < l.end + {REACH}"
    secret = lambda side: f"{side}.kind IN (0, 2, 4)"
    locator = lambda side: f"{side}.kind IN (1, 3, 5)"
    complementary = f"({secret('l')} AND {locator('r')} OR {locator('l')} AND {secret('r')})"
    return (
        parts.where("kind >= 3")
        .alias("l")
        .join(parts.alias("r"), F.expr(f"l.text_key = r.text_key AND l.cell = r.cell AND {near} AND {complementary}"), "left_semi")
        .groupBy("text_key")
        .agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).alias("linked"))
    )


def span_names(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    one = lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))
    return F.concat_ws(",", F.transform(spans, one))
