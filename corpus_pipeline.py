"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame; :func:`run`
writes it as Parquet and gives it to the next one as its documents.  All stages but
the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.decontamination import without_benchmark
from listenlake.llm.importance import select_like_target
from listenlake.llm.line_templates import drop_recurring_lines
from listenlake.llm.near_duplicates import near_duplicates
from listenlake.llm.packing import pack_documents
from listenlake.llm.storage import materialize


def select_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents drawn for looking like labelled good, non-toxic text."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    good = labels.where("quality = 1 AND toxic = 0").select("doc_id")
    drawn = select_like_target(docs, good)
    return drawn.where(drawn[drawn.columns[-1]]).select(docs.columns)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines whose template recurs in unrelated documents."""
    cleaned = drop_recurring_lines(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once; without an id all stay."""
    kept = near_duplicates(docs).where("kept").select("doc_id").distinct()
    named = docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)
    return named.unionByName(docs.where("doc_id IS NULL"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold a passage of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Assign every piece of every document to a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality classifier", select_quality),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicate removal", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
