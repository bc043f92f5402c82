"""The operators of this package applied to a folder of tables.

Every function takes (spark, tables_dir), where the folder holds ``documents``,
``pages``, ``benchmark`` and ``labels`` as Parquet, and returns the full result
over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.decontamination import benchmark_overlaps
from listenlake.llm.fill_in_middle import fill_in_middle, restored_text
from listenlake.llm.html_text import extract_text
from listenlake.llm.importance import select_like_target
from listenlake.llm.language_id import identify_language
from listenlake.llm.line_rules import clean_lines
from listenlake.llm.line_templates import drop_recurring_lines
from listenlake.llm.near_duplicates import near_duplicates
from listenlake.llm.packing import pack_documents
from listenlake.llm.repeated_passages import remove_repeated_passages
from listenlake.llm.secrets import KINDS, find_secrets, span_names


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's near-duplicate component on four-word shingles at a similarity of 0.8."""
    return near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=4)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence, of one of several lengths, and the place in it of every piece of every document."""
    return pack_documents(_table(spark, tables_dir, "documents"))


def documents_without_recurring_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the boilerplate lines that recur in unrelated documents."""
    lines = drop_recurring_lines(_table(spark, tables_dir, "documents"))
    return lines.select("doc_id", "n_lines", "n_dropped_lines", "text")


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the line-by-line quality verdict of every document."""
    judged = clean_lines(_table(spark, tables_dir, "documents"), with_text=False)
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_failed_lines", "n_lost_words",
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the number of matching words."""
    return benchmark_overlaps(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_text(_table(spark, tables_dir, "pages"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"), "n_repeated_words")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    found = identify_language(docs.select("doc_id", "text"), docs.where(~held_out).select("lang", "text"))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def documents_like_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document looks like labelled good, non-toxic text, and whether it was drawn."""
    good = _table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = select_like_target(docs, good, with_text=False)
    return scored.select("doc_id", "log_importance", "sampled")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts and a digest of the certain ones, and all spans."""
    found = find_secrets(_table(spark, tables_dir, "documents"))
    of_kind = lambda kind: F.size(F.filter("base", lambda span: span["kind"] == kind)).cast("long")
    counts = [of_kind(k).alias(f"n_{KINDS[k]}") for k in range(3)]
    every = F.array_sort(F.concat("base", "linked"))
    return found.select(
        "doc_id", *counts, F.sha2(span_names(F.col("base")), 256).alias("base_sha256"), span_names(every).alias("spans")
    )


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands elsewhere in passages of 400 bytes or more, and the rest with its digest.

    The rest may begin or end within a character; such a piece shows as a replacement character in ``text``.
    """
    left = remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return left.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"),
        F.make_valid_utf8(F.col("kept").cast("string")).alias("text"),
    )


def fill_in_middle_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fill-in-the-middle form of every document: its parts' lengths, and digests of it and of the text it restores to."""
    moved = fill_in_middle(_table(spark, tables_dir, "documents"))
    return moved.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
