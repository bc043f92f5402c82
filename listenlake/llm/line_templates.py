"""Boilerplate lines across documents, found with a log-template tree.

Each line is led down a tree of fixed depth: by its number of words, then by its
first three words, where a word with a digit counts as a variable field.  The lines
of a leaf are sorted into templates.  Lines of one template agree in at least 70 % of
all their words, and also in 70 % of those after the first three, which are equal
throughout the leaf and so prove nothing; variable fields never count as agreement.
Lines of up to six words must agree in every word, and lines that are mostly numbers
must be equal.

A template recurs if its lines stand in many surroundings.  These are the nearest lines
before and after that are the text's own, so that all lines of a longer passage are
judged by what surrounds the passage.  A line is not its text's own if its template or
its last six words are seen often, which also tells edited copies of a line.  A document
counts once for each template, and copies count as one: equal texts are merged, and texts
with hardly a line of their own are told apart by the lines they share.  As some edited
copies escape that, the surroundings must also be a tenth of the different texts with the
template; for boilerplate in unrelated texts they are nearly all.  That keeps the
paragraphs of a document that was copied many times; finding copies is another
operator's work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listenlake.llm.storage import free_names, materialize
from listenlake.llm.texts import blocks, mix, signed, words

LEADING_WORDS = 3
MIN_SURROUNDINGS = 10
#: Of the different texts with a line; some copies are edited too much to be told as copies.
MIN_SURROUNDINGS_PERCENT = 10
MIN_AGREEMENT_PERCENT = 70
#: Up to this many words, 70 % of the words after the first three are all of them; endings have as many.
WHOLE_WORDS = 6
#: Texts with fewer of their words in lines of their own are taken for copies.
MIN_OWN_PERCENT = 20

_DIGITS = np.zeros(256, bool)
_DIGITS[48:58] = True


def drop_recurring_lines(
    docs: DataFrame, text_col: str = "text", min_surroundings: int = MIN_SURROUNDINGS
) -> DataFrame:
    """The documents without the lines of recurring templates, and, as last columns, (n_lines, n_dropped_lines).

    All input columns stay, with the text replaced; a document that consisted of
    such lines keeps an empty text.  Lines without a word are never dropped.  A null
    text stays null with no lines.  Repeated rows are treated alike.  Where the input has
    a column of one of the new names, the new one gets an underscore at its end.
    """
    key, length, gone, n_lines, n_dropped = free_names(
        docs, "text_key", "text_length", "dropped", "n_lines", "n_dropped_lines"
    )
    keyed = docs.withColumns({
        key: F.xxhash64(text_col), length: F.coalesce(F.octet_length(text_col), F.lit(-1))
    })
    lines = materialize(
        keyed.select(key, length, text_col)
        .mapInArrow(
            _lines, "text_key long, text_length int, line int, leaf long, words binary, size int, ending long"
        )
        .distinct(),
        "lines",
    )
    dropped = (
        _recurring_lines(lines, min_surroundings)
        .groupBy("text_key", "text_length")
        .agg(F.collect_set("line").alias(gone))
        .withColumnsRenamed({"text_key": key, "text_length": length})
    )
    kept = f"filter(split(`{text_col}`, '\\n', -1), (line, i) -> NOT array_contains(`{gone}`, i))"
    return (
        keyed.join(dropped, [key, length], "left")
        .withColumns({
            n_lines: F.expr(f"coalesce(size(split(`{text_col}`, '\\n', -1)), 0)").cast("long"),
            n_dropped: F.expr(f"coalesce(size(`{gone}`), 0)").cast("long"),
            text_col: F.expr(f"if(`{gone}` IS NULL, `{text_col}`, array_join({kept}, '\\n'))"),
        })
        .select(*docs.columns, n_lines, n_dropped)
    )


def _recurring_lines(lines: DataFrame, min_surroundings: int) -> DataFrame:
    """The lines (text_key, text_length, line) whose template recurs."""
    seen = _seen_templates(lines, min_surroundings)
    endings = lines.groupBy("ending").count().where(f"count >= {min_surroundings}").select("ending", F.lit(True).alias("shared"))
    # Spark splits the join of a frequent ending only if the other side is read from files.
    endings = materialize(endings, "endings")
    placed = lines.select(
        "text_key", "text_length", "line", "size", "ending", F.xxhash64("leaf", "words").alias("line_key")
    ).join(seen, "line_key", "left").join(endings, "ending", "left")
    text = Window.partitionBy("text_key", "text_length")
    is_own = F.col("template").isNull() & F.col("shared").isNull()
    own_ending = F.when(is_own, F.col("ending"))
    earlier = Window.unboundedPreceding, -1
    around = placed.withColumns({
        "before": F.last(own_ending, True).over(text.orderBy("line").rowsBetween(*earlier)),
        "after": F.last(own_ending, True).over(text.orderBy(F.desc("line")).rowsBetween(*earlier)),
        "own": F.sum(F.when(is_own, F.col("size")).otherwise(0)).over(text),
        "all": F.sum("size").over(text),
        "first_template": F.min("template").over(text),
    }).where("template IS NOT NULL")
    copied = f"100 * own < {MIN_OWN_PERCENT} * all"
    around = materialize(
        around.selectExpr(
            "text_key", "text_length", "line", "template",
            f"if({copied}, first_template, xxhash64(before, after)) AS around",
        ),
        "surroundings",
    )
    recurring = (
        around.groupBy("template", "text_key", "text_length")
        .agg(F.min("around").alias("around"))
        .groupBy("template", "around")
        .agg(F.count("*").alias("texts"))
        .groupBy("template")
        .agg(F.count("*").alias("surroundings"), F.sum("texts").alias("texts"))
        .where(f"surroundings >= {min_surroundings} AND 100 * surroundings >= {MIN_SURROUNDINGS_PERCENT} * texts")
    )
    return around.join(recurring, "template", "left_semi").select("text_key", "text_length", "line")


def _seen_templates(lines: DataFrame, min_lines: int) -> DataFrame:
    """The template of every line that belongs to one with enough lines: (line_key, template)."""
    alike = lines.groupBy("leaf", "words").agg(F.count("*").alias("n"))
    busy = alike.groupBy("leaf").agg(F.sum("n").alias("n")).where(f"n >= {min_lines}").select("leaf")
    alike = materialize(
        alike.join(busy, "leaf").select("leaf", "words", "n", F.xxhash64("leaf", "words").alias("line_key")), "busy-leaves"
    )

    def sort_leaf(leaf: pa.Table) -> pa.Table:
        keys, n = leaf["line_key"].to_numpy(), leaf["n"].to_numpy()
        codes = np.frombuffer(b"".join(leaf["words"].to_pylist()), np.uint8).reshape(len(keys), -1)
        return pa.table({"line_key": keys, "template": keys[leaf_templates(codes, n, min_lines)], "n": n})

    whole = alike.where("words = X''").selectExpr("line_key", "line_key AS template", "n")
    sorted_lines = (
        alike.where("words <> X''").groupBy("leaf").applyInArrow(sort_leaf, "line_key long, template long, n long")
    )
    named = materialize(whole.unionByName(sorted_lines), "templates")
    often = named.groupBy("template").agg(F.sum("n").alias("n")).where(f"n >= {min_lines}")
    return named.join(often, "template", "left_semi").select("line_key", "template")


def leaf_templates(codes: np.ndarray, n: np.ndarray, min_lines: int) -> np.ndarray:
    """For each line of a leaf, the number of the line that names its template.

    ``codes`` has a row for each different line and a column for each word, with zero
    for variable fields; ``n`` is how often each line occurs.  The words after the
    first three are cut into one section more than may differ, so lines of a template
    share a whole section.  Each line goes with its most frequent section; the most
    frequent words of those lines make a template, and the lines that agree with it
    leave.  A section that gives no template is not tried again for its lines.
    """
    size = codes.shape[1]
    tail = size - LEADING_WORDS
    sections = tail * (100 - MIN_AGREEMENT_PERCENT) // 100 + 1
    place = np.arange(tail, dtype=np.uint64) * np.uint64(256) + np.uint64(1)
    hashes = np.add.reduceat(mix(codes[:, LEADING_WORDS:] + place), np.arange(sections) * tail // sections, axis=1)
    section = np.unique(hashes, return_inverse=True)[1].reshape(hashes.shape)
    template = np.arange(len(codes))
    untried = np.ones(section.shape, bool)
    while True:
        lines_of = np.bincount(section.ravel(), (untried * n[:, None]).ravel())
        offered = np.where(untried, lines_of[section], 0)
        best = offered.argmax(axis=1)
        rows = np.flatnonzero(offered.max(axis=1) >= min_lines)
        if not len(rows):
            return template
        chosen = section[rows, best[rows]]
        order = np.argsort(chosen, kind="stable")
        for group in np.split(rows[order], np.flatnonzero(np.diff(chosen[order])) + 1):
            cells = codes[group] + 256 * np.arange(size)
            common = np.bincount(cells.ravel(), np.repeat(n[group], size), 256 * size).reshape(size, 256).argmax(axis=1)
            equal = (codes[group] == common) & (common > 0)
            joins = 100 * equal.sum(axis=1) >= MIN_AGREEMENT_PERCENT * size
            joins &= 100 * equal[:, LEADING_WORDS:].sum(axis=1) >= MIN_AGREEMENT_PERCENT * tail
            members = group[joins]
            if n[members].sum() >= min_lines:
                template[members] = members[0]
                untried[members] = False
            else:
                untried[group, best[group]] = False


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with a word: its leaf, its words as bytes unless the leaf tells all of them, and its last words."""
    for batch in batches:
        for block in blocks(batch.column(2)):
            found = words(block)
            digits = np.concatenate([[0], np.cumsum(_DIGITS[block.data])])
            variable = digits[found.end] > digits[found.start]
            hashes = np.where(variable, np.uint64(1), found.hash)
            begins = np.flatnonzero(block.data == 10) + 1
            begins = np.union1d(begins, block.bounds[:-1][np.diff(block.bounds) > 0])
            doc = np.searchsorted(block.bounds, begins, "right") - 1
            inside = doc < len(block.bounds) - 1
            begins, doc = begins[inside], doc[inside]
            number = np.arange(len(begins)) - np.searchsorted(doc, doc)
            word = np.searchsorted(found.start, np.append(begins, len(block.data)))
            size = np.diff(word)
            filled = size > 0
            doc, number, size, word = doc[filled], number[filled], size[filled], word[:-1][filled]
            if not len(doc):
                continue
            place = (np.arange(len(hashes)) - np.repeat(word, size)).astype(np.uint64) * np.uint64(31)
            numeric = 100 * np.add.reduceat(variable.astype(np.int64), word) > (100 - MIN_AGREEMENT_PERCENT) * size
            whole = numeric | (size <= WHOLE_WORDS)
            named = mix(np.where(np.repeat(numeric, size), found.hash, hashes) + place)
            leading = np.repeat(whole, size) | (place < np.uint64(31 * LEADING_WORDS))
            leaf = np.add.reduceat(np.where(leading, named, np.uint64(0)), word)
            ending = size.astype(np.uint64) * np.uint64(0)
            for k in range(1, WHOLE_WORDS + 1):
                ending = mix(ending * np.uint64(31) + np.where(k <= size, hashes[word + np.maximum(size - k, 0)], np.uint64(2)))
            codes = np.where(variable, 0, np.maximum(hashes >> np.uint64(56), np.uint64(1))).astype(np.uint8)
            codes = codes[np.repeat(~whole, size)]
            offsets = np.append(0, np.cumsum(np.where(whole, 0, size))).astype(np.int32)
            rows = pa.array(doc + block.first)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(rows),
                    batch.column(1).take(rows),
                    pa.array(number, pa.int32()),
                    signed(mix(leaf ^ size.astype(np.uint64))),
                    pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(codes)]),
                    pa.array(size, pa.int32()),
                    signed(ending),
                ],
                ["text_key", "text_length", "line", "leaf", "words", "size", "ending"],
            )
