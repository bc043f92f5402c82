r"""Fill-in-the-middle examples: a text cut in three, with the middle moved to the end.

A text is a run of units, each a word with the white space before it; white space at
the very end is a unit of its own.  Two cuts between units, drawn from the document's
id, part it into prefix, middle and suffix, which are written after the marks
``<P>``, ``<M>`` and ``<S>`` in one of two orders:

- psm: prefix, suffix, middle
- spm: suffix, prefix, middle

Other texts stay plain: those not drawn, empty ones and those that hold a mark, so
that :func:`restored_text` always gives back the exact text.

Each Arrow batch goes through whole-column compute functions: texts are split to lists
of units, the lists flattened with the row that each unit came from, units numbered
within their row, filtered by the part that they fall into and joined again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text that are split to units at a time; a longer text goes alone.
SLICE_BYTES = 4 << 20

_UNIT = rb"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+)"
# Stands before each unit while a text is split; no UTF-8 text holds this byte.
_BREAK = b"\xff"


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50,
    spm_percent: int = 80,
) -> DataFrame:
    """Turn ``percent`` of the texts into fill-in-the-middle form, ``spm_percent`` of those suffix first.

    Returns one row per input row: (id_col, n_units, form, prefix_chars, middle_chars,
    output), where form is plain, psm or spm and the two lengths, in code points, are
    null for plain texts.  A null text reads as an empty one.  The draw depends on seed
    and id alone: rows with one id are drawn alike, and rows without an id as one.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * k + 1, 8), 16, 10).cast("long").alias(f"draw{k}") for k in range(4)]
    id_type = docs.schema[id_col].dataType.simpleString()
    cut = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), *draws).mapInArrow(
        lambda batches: _cut(batches, percent, spm_percent),
        f"id {id_type}, n_units long, form string, prefix_chars long, middle_chars long, output string",
    )
    return cut.withColumnRenamed("id", id_col)


def restored_text(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made an output from."""
    part = lambda begin, end: F.split_part(F.split_part(output, F.lit(begin), F.lit(2)), F.lit(end), F.lit(1))
    middle = F.split_part(output, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == "psm", F.concat(part(PREFIX, SUFFIX), middle, part(SUFFIX, MIDDLE)))
        .when(form == "spm", F.concat(part(PREFIX, MIDDLE), middle, part(SUFFIX, PREFIX)))
        .otherwise(output)
    )


def _cut(batches: Iterator[pa.RecordBatch], percent: int, spm_percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(ends):
            limit = (ends[first - 1] if first else 0) + SLICE_BYTES
            last = max(first + 1, int(np.searchsorted(ends, limit, "right")))
            yield _cut_slice(batch.slice(first, last - first), percent, spm_percent)
            first = last


def _cut_slice(rows: pa.RecordBatch, percent: int, spm_percent: int) -> pa.RecordBatch:
    text = rows.column("text")
    draw = [rows.column(f"draw{k}").to_numpy() for k in range(4)]
    # Every list starts with the empty string before the first break; as unit 0 it belongs to the prefix.
    units = pc.split_pattern(pc.replace_substring_regex(text.cast(pa.binary()), _UNIT, _BREAK + rb"\1"), _BREAK)
    sizes = pc.list_value_length(units).to_numpy()
    row, unit = pc.list_parent_indices(units).to_numpy(), pc.list_flatten(units)
    ordinal = np.arange(len(unit)) - np.repeat(np.cumsum(sizes) - sizes, sizes)

    one, other = draw[0] % sizes, draw[1] % sizes
    part = (ordinal > np.minimum(one, other)[row]).astype(np.int8) + (ordinal > np.maximum(one, other)[row])
    prefix, middle, suffix = (_joined(unit, row, part == k, len(rows)) for k in range(3))

    marked = np.zeros(len(rows), bool)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= pc.match_substring(text, mark).to_numpy(zero_copy_only=False)
    plain = marked | (sizes == 1) | (draw[2] % 100 >= percent)
    suffix_first = pa.array(draw[3] % 100 < spm_percent)
    moved = pc.if_else(
        suffix_first,
        pc.binary_join_element_wise(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle, ""),
        pc.binary_join_element_wise(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle, ""),
    )
    plain = pa.array(plain)
    length = lambda piece: pc.if_else(plain, None, pc.utf8_length(piece).cast(pa.int64()))
    form = pc.if_else(plain, "plain", pc.if_else(suffix_first, "spm", "psm"))
    return pa.RecordBatch.from_arrays(
        [rows.column("id"), pa.array(sizes - 1, pa.int64()), form, length(prefix), length(middle),
         pc.if_else(plain, text, moved)],
        ["id", "n_units", "form", "prefix_chars", "middle_chars", "output"],
    )


def _joined(unit: pa.Array, row: np.ndarray, chosen: np.ndarray, n_rows: int) -> pa.Array:
    """The chosen units of each row as one string."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(row[chosen], minlength=n_rows))]).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), unit.filter(pa.array(chosen)).cast(pa.binary()))
    return pc.binary_join(lists, b"").cast(pa.string())
