"""Token ids of a corpus as bit-packed blocks, in ascending document order.

The file format is a folder of Parquet files, so it lies on any store that
Spark can write. One row is one block of whole documents:

``shard, place``   position of the block: shards in order, blocks in order inside each
``shard_start``    ids of the shard before this block
``width``          bits per id: as many as the largest id of the vocabulary needs
``doc_ids``        documents of the block
``offsets``        ids of the block before each document, and their total at the end
``payload``        the ids; 32 consecutive ids fill exactly ``width`` 32-bit words

Id ``i`` of a block starts at bit ``i * width``, so a reader reaches any
document or id from ``offsets`` without unpacking what lies before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.word_ids import word_ids

BLOCK_IDS = 1 << 18
GROUP = 32
BLOCK_SCHEMA = ("shard int, place long, shard_start long, width int, doc_ids array<long>, "
                "offsets array<long>, payload binary")


def pack_ids(ids: np.ndarray, width: int) -> bytes:
    """``ids`` in ``width`` bits each, zero-padded to whole groups of 32."""
    groups = -(-len(ids) // GROUP)
    padded = np.zeros((groups, GROUP), np.uint64)
    padded.reshape(-1)[:len(ids)] = ids
    words = np.zeros((groups, width + 1), np.uint64)
    for j in range(GROUP):
        word, shift = divmod(j * width, 32)
        moved = padded[:, j] << np.uint64(shift)
        words[:, word] |= moved & np.uint64(0xFFFFFFFF)
        words[:, word + 1] |= moved >> np.uint64(32)
    return words[:, :width].astype("<u4").tobytes()


def unpack_ids(payload: bytes, width: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a block as little-endian unsigned 32-bit integers."""
    first, last = start // GROUP, -(-end // GROUP)
    words = np.frombuffer(payload, "<u4", (last - first) * width, first * width * 4)
    words = np.pad(words.reshape(-1, width).astype(np.uint64), ((0, 0), (0, 1)))
    ids = np.empty((last - first, GROUP), "<u4")
    mask = np.uint64((1 << width) - 1)
    for j in range(GROUP):
        word, shift = divmod(j * width, 32)
        pair = words[:, word] | (words[:, word + 1] << np.uint64(32))
        ids[:, j] = (pair >> np.uint64(shift)) & mask
    return ids.reshape(-1)[start - first * GROUP:end - first * GROUP]


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0,
                       id_column: str = "doc_id", text_column: str = "text",
                       block_ids: int = BLOCK_IDS) -> None:
    """Encode every text, append ``end_id`` to each, and write the blocks to ``path``.

    Documents are dealt by ranges of their id and encoded in order, so the
    files hold them in ascending id order. Null texts are empty; null ids come
    first; rows that share an id each keep their own entry. A document longer
    than a block gets a block of its own length.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        width = max(encoder.tokenizer.get_vocab_size() - 1, end_id, 1).bit_length()
        shard, place, start = TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], "<u4").tobytes()
        doc_ids, parts, held = [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            offsets = np.cumsum([0, *(len(p) // 4 for p in parts)])
            columns = [[shard], [place], [start], [width], [doc_ids], [offsets], [pack_ids(ids, width)]]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()),
                     pa.list_(pa.int64()), pa.binary()]
            names = ["shard", "place", "shard_start", "width", "doc_ids", "offsets", "payload"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                parts.append(encoder.encode(text.as_py()) + end)
                held += len(parts[-1]) // 4
                if held >= block_ids:
                    yield block()
                    place, start, held = place + 1, start + held, 0
                    doc_ids, parts = [], []
        if parts:
            yield block()

    (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(blocks, BLOCK_SCHEMA).write.parquet(path))


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, ids`` of every document in the files.

    ``start`` counts the ids of all documents before it, ``ids`` holds
    little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum(F.element_at("offsets", -1)).alias("n"))
    # One row per shard: as many as the tasks that wrote them.
    starts = sizes.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                offsets = np.array(row["offsets"], np.int64)
                ids = unpack_ids(row["payload"], row["width"], 0, int(offsets[-1])).tobytes()
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(row["start"] + offsets[:-1]),
                    pa.array([ids[4 * a:4 * b] for a, b in zip(offsets, offsets[1:])], pa.binary()),
                ], ["doc_id", "start", "ids"])

    return (blocks.join(F.broadcast(starts), "shard")
            .select("doc_ids", "offsets", "width", "payload",
                    (F.col("shard_start") + F.col("before")).alias("start"))
            .mapInArrow(documents, "doc_id long, start long, ids binary"))
