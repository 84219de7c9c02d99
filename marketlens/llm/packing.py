"""Best-fit packing of tokenised documents into sequences of a fixed capacity.

Lengths and gaps are integers up to the capacity, and pieces of one length are
interchangeable. So one sweep on the driver, longest pieces first, places whole
classes of equal length: each takes the smallest gaps that are large enough, and what is left of
a gap becomes one of its new size. The class table has at most ``capacity`` rows
however many documents there are; every piece finds its own place by its rank
within its length, in a join that Spark distributes. A full piece is a sequence of its own and needs no rank.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.ranks import number_within
from marketlens.llm.word_ids import word_ids
from marketlens.session import scratch_path

CAPACITY = 1024
#: Documents whose ids a task holds at once.
ENCODED_ROWS = 500
#: Tasks that number the pieces of one length, at most.
RANK_BUCKETS = 64
RUN_SCHEMA = pa.schema([(c, pa.int64()) for c in ("run_length", "first_rank", "n_pieces", "per_sequence", "first_sequence", "first_offset")])


def place_classes(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit placement of ``counts[length]`` pieces of each length, longest first.

    Returns runs ``(length, first_rank, n_pieces, per_sequence, first_sequence,
    first_offset)``: the piece of rank ``first_rank + i`` goes to sequence
    ``first_sequence + i // per_sequence``, ``i % per_sequence`` lengths after
    ``first_offset``.
    """
    runs, opened = [], 0
    spaces: list[int] = []                                  # sizes that open gaps have, ascending
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # size -> (first sequence, how many)

    def add(space: int, first: int, n: int) -> None:
        if space and n:
            if not gaps[space]:
                insort(spaces, space)
            gaps[space].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(spaces, length)
            if at == len(spaces):                           # no gap is large enough
                new = -(-left // (capacity // length))
                add(capacity, opened, new)
                opened += new
                continue
            space = spaces[at]
            first, n = gaps[space].pop()
            if not gaps[space]:
                spaces.pop(at)
            each = min(space // length, left)
            used = min(n, left // each)
            runs.append((length, rank, used * each, each, first, capacity - space))
            add(space - each * length, first, used)
            add(space, first + used, n - used)
            rank, left = rank + used * each, left - used * each
    return runs


def tokenised_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, piece, start, length, ids``: documents cut into pieces of at most ``capacity`` ids.

    The first piece of a longer document takes the remainder, all others are full.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in (b.slice(i, ENCODED_ROWS) for b in batches for i in range(0, len(b), ENCODED_ROWS)):
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py()) + end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc_id, i, a, b - a, ids[4 * a:4 * b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)],
                ["doc_id", "piece", "start", "length", "ids"])

    return (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids binary"))


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = CAPACITY,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset`` there.

    Null texts are empty and hold the end id alone. Rows that share an id are
    separate documents. Pieces fill each sequence from 0 without gaps.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "packing")
    (tokenised_pieces(docs, tokenizer, end_id, capacity, id_column, text_column)
     .withColumn("number", F.monotonically_increasing_id()).write.parquet(path))
    pieces = spark.read.parquet(path)
    places = ["doc_id", "piece", "start", "length", "ids"]
    # Numbers below zero are no sequences of the sweep.
    full = pieces.filter(F.col("length") == capacity).select(
        *places, (-1 - F.col("number")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pieces = pieces.filter(F.col("length") < capacity).drop("number")
    # At most one row per length, 1 to capacity.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    # An Arrow table needs no Python workers to be read, unlike a list of rows.
    runs = spark.createDataFrame(pa.Table.from_pylist([dict(zip(RUN_SCHEMA.names, r)) for r in place_classes(counts, capacity)], RUN_SCHEMA))
    ranked = number_within(pieces, "length", ["doc_id", "piece"], "rank", RANK_BUCKETS)
    after = F.col("rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(runs), (F.col("length") == F.col("run_length"))
                        & (after >= 0) & (after < F.col("n_pieces")))
            .select(*places, (F.col("first_sequence") + F.floor(after / F.col("per_sequence"))).alias("sequence_id"),
                    (F.col("first_offset") + after % F.col("per_sequence") * F.col("length")).alias("offset"))
            .union(full))
