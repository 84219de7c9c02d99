"""Corpus jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

They run the operators of this package over the whole ``documents`` or
``embeddings`` table and return digests of what the operators produce.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (bpe, filter_audit, line_dedup, merkle_manifest, nearest, packing, passage_dedup, quality_classifier,
                            quality_rules, sharding, simhash, token_shards, word_passages)
from marketlens.llm.word_ids import default_tokenizer
from marketlens.session import scratch_path

SHARDS = 16


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_shard_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token ids, read it back, and return each document's place and checksum."""
    path = scratch_path(spark, "token-shards")
    token_shards.write_token_shards(_table(spark, tables_dir, "documents"), path, default_tokenizer())
    return token_shards.read_token_shards(spark, path).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document with the streaming transducer; return digests of ids and text."""
    encoded = bpe.encode_texts(_table(spark, tables_dir, "documents"), default_tokenizer())
    return bpe.decode_ids(encoded, default_tokenizer()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def text_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether it passes the quality rules."""
    counts = F.col("quality.counts")
    return quality_rules.apply_rules(_table(spark, tables_dir, "documents")).select(
        "doc_id", *[counts[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines",
                                                 "n_repeat_words")],
        "quality.base_failed", "quality.kept")


def common_line_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove lines that at least ten documents share; return counts and a digest of what stays."""
    return line_dedup.drop_common_lines(_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def held_out() -> Column:
    """A quarter of all documents, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a classifier learned outside the held-out quarter."""
    docs = _table(spark, tables_dir, "documents")
    model = quality_classifier.train(docs.filter(~held_out()), _table(spark, tables_dir, "labels").filter(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"),
                        quality_classifier.score_of(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality_classifier.THRESHOLD).cast("int")))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest vectors of every twentieth vector of ``embeddings``."""
    return nearest.nearest_neighbours(_table(spark, tables_dir, "embeddings"), "vec_id % 20 = 0")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the tokenised corpus into sequences of 1,024; return the place and checksum of every piece."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), default_tokenizer()).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id of its near-duplicate group."""
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return simhash.group_near_duplicates(_table(spark, tables_dir, "documents")).select(
        "doc_id", digits.alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal the corpus into 16 shards by document id; return each document's shard, place and checksum."""
    text = F.coalesce("text", F.lit(""))
    return sharding.assign_shards(_table(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage of 400 bytes or more that occurs elsewhere; return counts and a digest of what stays."""
    cut = passage_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans",
                      F.sha2("cut.kept", 256).alias("kept_sha256"))


def earlier_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove every passage of 50 words or more that a document with a smaller id has; return counts and a digest of what stays."""
    return word_passages.remove_earlier_passages(_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source in each of their 120 orders."""
    return filter_audit.audit_orders(filter_audit.failure_counts(
        _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")))


CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def document_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Prove every document against one digest of the corpus, after lower-casing a third of the texts."""
    docs = _table(spark, tables_dir, "documents")
    about = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = merkle_manifest.row_digest(*about, F.translate("text", CAPITALS, CAPITALS.lower()))
    claim = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, lowered)
    return merkle_manifest.prove_rows(docs, merkle_manifest.row_digest(*about, F.col("text")), claim).select(
        F.col("key").alias("doc_id"), "leaf", "subroot", "root", F.sha2(F.array_join("siblings", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
