"""Corpus preparation from raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that the one
before it kept, and returns them with the columns of ``documents``; the last
returns packed pieces. :func:`run` stores every stage's result as Parquet and
continues from the stored table, so a lost executor costs one stage at most.

A null text counts as empty, and a stage that changes texts returns empty ones. Documents may have any
columns besides ``doc_id`` and ``text``; they stay as they are, but for ``n_chars``, which follows the text.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import line_dedup, packing, passage_dedup, quality_classifier, simhash
from marketlens.llm.ranks import row_name
from marketlens.llm.word_ids import default_tokenizer
from marketlens.session import scratch_path


#: Rows that travel to Python workers at once. Texts can be very long, and whole documents wait for their results.
ROWS_PER_BATCH = 1000
BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _with_changed_text(docs: DataFrame, change: Callable[[DataFrame], DataFrame], text: Column) -> DataFrame:
    """``docs`` with the texts that ``text`` reads from the result of ``change``, and their length.

    Other columns have names of their own meanwhile, so they can't be taken for those that ``change`` adds.
    """
    set_aside = {c: f"__own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    new = change(docs.withColumnsRenamed(set_aside)).withColumn("text", text)
    new = new.select("doc_id", "text", *[F.col(mine).alias(c) for c, mine in set_aside.items()])
    if "n_chars" in docs.columns:
        new = new.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return new.select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores below its threshold.

    All documents stay if no text is labelled as good, as nothing tells good from bad then. Scores
    are stored by the names of rows first. So no executor holds Python workers and writes whole documents at once.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = quality_classifier.train(docs, labels)
    if not model.learned:
        return docs
    name, path = row_name("doc_id", "text"), scratch_path(spark, "quality")
    (docs.select(name.alias("name"), quality_classifier.score_of(F.col("text"), model).alias("score"))
     .filter(F.col("score") >= quality_classifier.THRESHOLD).select("name").write.parquet(path))
    kept = spark.read.parquet(path)
    return docs.join(kept, name == kept["name"], "left_semi")


def drop_common_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove lines that at least ten documents share."""
    return _with_changed_text(docs, line_dedup.drop_common_lines, F.col("kept_text"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash group."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of 400 bytes or more that occur elsewhere; characters cut in half go too."""
    return _with_changed_text(docs, partial(passage_dedup.remove_repeated_passages, as_text=True), F.col("cut.kept"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 1,024 ids."""
    return packing.pack_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_common_lines),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("passage dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, ROWS_PER_BATCH)
    try:
        for _, stage in STAGES:
            path = scratch_path(spark, "corpus")
            stage(spark, docs, tables_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    finally:
        spark.conf.set(BATCH_SETTING, before)
    return docs
