"""Column expressions shared by the entity builders, loads and reports."""

from listenlake.functions.keys import packed_key, unpacked_key, uuid5_url, uuid_bytes, uuid_text
from listenlake.functions.parse import (
    integer_text,
    listen_time,
    registered_date,
    run_ts,
)
from listenlake.functions.cleaning import loader_clean
from listenlake.functions.ordering import nulls_last_key

__all__ = [
    "packed_key",
    "unpacked_key",
    "uuid5_url",
    "uuid_bytes",
    "uuid_text",
    "integer_text",
    "listen_time",
    "registered_date",
    "run_ts",
    "loader_clean",
    "nulls_last_key",
]
