"""Line-first cleaning: judge every line, remove what fails, then judge the document by what it lost.

A line with at least one word fails if it
- does not end with sentence punctuation,
- is navigation: a third or more as many separators (| > and the like) as words, or
- holds a boilerplate phrase such as a copyright, cookie or licence notice.

A document is rejected if its failing lines hold more than ``max_lost_percent``
of its words, or if it is too short or too repetitive to be judged by lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from listenlake.llm.texts import Block, Words, blocks, prefix_hashes, shingles, substring_hashes, words

MIN_WORDS = 20
WINDOW_WORDS = 8
MAX_REPEATED_PERCENT = 30
BOILERPLATE = (
    b"all rights reserved", b"click here", b"cookie policy", b"enable javascript", b"lorem ipsum", b"privacy policy",
    b"sign up for", b"skip to content", b"subscribe to", b"terms of service", b"terms of use",
)

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[list(b"|>")] = True
#: Characters that end a sentence or what stands around one, in Latin, Greek, Arabic, Indic, Ethiopic and East Asian text.
_CLOSING = np.array([ord(c) for c in ".!?:;\"')]…”’»‹›«·؟۔।॥።。！？：；）］」』】》〉．｡"])
_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_failed_lines", "n_lost_words")


def clean_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_lost_percent: int = 50, with_text: bool = True
) -> DataFrame:
    """Statistics, verdict and, if asked for, the cleaned text of every document.

    Returns one row per input row: (id_col, n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, n_failed_lines, n_lost_words, base_failed, kept)
    and the text without its failing lines.  ``n_repeat_words`` counts the words
    in eight-word windows that the text holds more than once; ``base_failed`` says
    that there are fewer than 20 words or that over 30 % of them are such words.
    A null text reads as an empty one; blank lines are never removed.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, " + ", ".join(f"{c} long" for c in _COLUMNS) + ", text string" * with_text
    judged = docs.select(id_col, text_col).mapInArrow(lambda batches: _judge(batches, id_col, with_text), schema)
    failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return judged.selectExpr(
        f"`{id_col}`",
        *_COLUMNS,
        f"({failed}) AS base_failed",
        f"NOT ({failed}) AND 100 * n_lost_words <= {max_lost_percent} * n_words AS kept",
        *["text"] * with_text,
    )


def _judge(batches: Iterator[pa.RecordBatch], id_col: str, with_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_judge_block(block, with_text) for block in blocks(batch.column(1))]
        counts = np.concatenate([p[0] for p in parts], axis=1) if parts else np.zeros((len(_COLUMNS), 0), np.int64)
        columns = [batch.column(0), *(pa.array(c, pa.int64()) for c in counts)]
        if with_text:
            columns.append(pa.array([text for p in parts for text in p[1]], pa.string()))
        yield pa.RecordBatch.from_arrays(columns, [id_col, *_COLUMNS, *["text"] * with_text])


def _judge_block(block: Block, with_text: bool) -> tuple[np.ndarray, list[str]]:
    found = words(block, lower=False)
    data, bounds = block.data, block.bounds
    sums, down = prefix_hashes(data)

    line_start = np.union1d(np.flatnonzero(data == 10) + 1, bounds[:-1][np.diff(bounds) > 0])
    line_start = line_start[line_start < len(data)]
    line_end = np.append(line_start[1:], len(data))
    line_end = line_end - ((line_end > line_start) & (data[line_end - 1] == 10))
    first_word, last_word = np.searchsorted(found.start, line_start), np.searchsorted(found.start, line_end)
    line_words = last_word - first_word
    filled = line_words > 0
    line_doc = np.searchsorted(bounds, line_start, "right") - 1
    line_hash = substring_hashes(sums, down, line_start, line_end)

    separators = _range_sums(_SEPARATORS[data], line_start, line_end)
    word_end = found.end[np.maximum(last_word - 1, 0)] if len(found.end) else line_end
    final = _characters_before(data, word_end)
    failed = filled & (~np.isin(final, _CLOSING) | (3 * separators >= line_words) | _has_phrase(data, line_start))

    in_word = _range_sums((data & 0xC0) != 0x80, found.start, found.end)
    counts = np.array([
        np.diff(found.bounds),
        _range_sums(in_word, found.bounds[:-1], found.bounds[1:]),
        _range_sums(_SYMBOLS[data], bounds[:-1], bounds[1:]),
        _repeated_lines(line_doc[filled], line_hash[filled], len(bounds) - 1),
        [_repeated_words(found, i) for i in range(len(bounds) - 1)],
        np.bincount(line_doc[failed], minlength=len(bounds) - 1),
        np.bincount(line_doc[failed], line_words[failed], len(bounds) - 1),
    ]).astype(np.int64)
    if not with_text:
        return counts, []
    kept_lines: list[list[bytes]] = [[] for _ in range(len(bounds) - 1)]
    raw = data.tobytes()
    for i in np.flatnonzero(~failed):
        kept_lines[line_doc[i]].append(raw[line_start[i] : line_end[i]])
    return counts, [b"\n".join(lines).decode() for lines in kept_lines]


def _characters_before(data: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Code points of the UTF-8 characters that end at byte places; those of four bytes read as 0."""
    last, second, third = (data[np.maximum(end - k, 0)].astype(np.int64) for k in (1, 2, 3))
    two = (second & 0x1F) << 6 | last & 0x3F
    three = (third & 0x0F) << 12 | (second & 0x3F) << 6 | last & 0x3F
    return np.select([last < 0x80, second >= 0xC0, third >= 0xE0], [last, two, three], 0)


def _range_sums(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[end] - sums[start]


def _has_phrase(data: np.ndarray, line_start: np.ndarray) -> np.ndarray:
    """Which lines hold a boilerplate phrase, in any case."""
    out = np.zeros(len(line_start), bool)
    raw = data.tobytes().lower()
    for phrase in BOILERPLATE:
        at = raw.find(phrase)
        while at >= 0:
            out[np.searchsorted(line_start, at, "right") - 1] = True
            at = raw.find(phrase, at + 1)
    return out


def _repeated_lines(line_doc: np.ndarray, line_hash: np.ndarray, n_docs: int) -> np.ndarray:
    """Lines of each text that equal an earlier line of it."""
    order = np.lexsort((line_hash, line_doc))
    doc, line = line_doc[order], line_hash[order]
    again = (doc[1:] == doc[:-1]) & (line[1:] == line[:-1])
    return np.bincount(doc[1:][again], minlength=n_docs)


def _repeated_words(found: Words, i: int) -> int:
    """Words of a text in windows of eight words that it holds more than once."""
    hashes = found.hash[found.bounds[i] : found.bounds[i + 1]]
    if len(hashes) <= WINDOW_WORDS:
        return 0
    windows = shingles(hashes, WINDOW_WORDS)
    order = np.argsort(windows)
    equal = windows[order[1:]] == windows[order[:-1]]
    if not equal.any():
        return 0
    repeated = np.zeros(len(hashes) + 1, np.int64)
    starts = np.union1d(order[1:][equal], order[:-1][equal])
    repeated[starts] += 1
    repeated[starts + WINDOW_WORDS] -= 1
    return int((np.cumsum(repeated) > 0).sum())
