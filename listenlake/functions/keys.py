"""Deterministic surrogate keys.

Users and listens are keyed by a version-5 UUID (RFC 4122, SHA-1 based) in the
URL namespace of a text.  The key is computed with built-in column functions
so it stays inside whole-stage code generation; no Python UDF is involved.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The RFC 4122 URL namespace UUID 6ba7b811-9dad-11d1-80b4-00c04fd430c8, as hex.
URL_NAMESPACE_HEX = "6ba7b8119dad11d180b400c04fd430c8"


def uuid5_url(text: Column) -> Column:
    """Version-5 UUID of ``text`` (UTF-8) in the URL namespace; NULL stays NULL.

    SHA-1 over namespace bytes + text bytes; the first 16 bytes are kept, the
    version nibble is set to 5 and the variant bits to 10.
    """
    digest = F.sha1(F.concat(F.unhex(F.lit(URL_NAMESPACE_HEX)), F.encode(text, "UTF-8")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab89ab89ab89ab")
    return F.concat(
        F.substring(digest, 1, 8),
        F.lit("-"),
        F.substring(digest, 9, 4),
        F.lit("-5"),
        F.substring(digest, 14, 3),
        F.lit("-"),
        variant,
        F.substring(digest, 18, 3),
        F.lit("-"),
        F.substring(digest, 21, 12),
    )


def uuid_bytes(text: Column) -> Column:
    """The 16 bytes of a UUID made by :func:`uuid5_url`; they sort like the text and take less than half its room."""
    return F.unhex(F.replace(text, F.lit("-"), F.lit("")))


def uuid_text(value: Column, first: int = 1) -> Column:
    """The text of :func:`uuid_bytes`, which begin at byte ``first`` of ``value``."""
    parts = ((0, 4), (4, 2), (6, 2), (8, 2), (10, 6))
    return F.lower(F.concat_ws("-", *[F.hex(F.substring(value, first + start, n)) for start, n in parts]))


# How the 36 characters of a UUID are written.
UUID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def packed_key(text: Column) -> Column:
    """A key from outside as bytes, for shuffles: a UUID takes 17, any other text one more than its own."""
    is_uuid = text.rlike(UUID_PATTERN)
    return F.when(is_uuid, F.concat(F.unhex(F.lit("00")), uuid_bytes(text))).otherwise(
        F.concat(F.unhex(F.lit("01")), text.cast("binary"))
    )


def unpacked_key(value: Column) -> Column:
    """The text of :func:`packed_key`."""
    is_uuid = F.substring(value, 1, 1) == F.unhex(F.lit("00"))
    return F.when(is_uuid, uuid_text(value, 2)).otherwise(F.substring(value, 2, 2**31 - 1).cast("string"))
