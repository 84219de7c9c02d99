"""Near-duplicates by SimHash: fingerprints of documents that differ in few bits.

Fingerprints are embedded as bit counts of 32 two-bit segments. The Manhattan
distance of two embeddings never exceeds the number of differing bits, so
it is a lower bound that the search can use: points within distance d differ
in at most d segments. The segments are dealt into d + 3 groups, and each choice of
3 groups that agree is one grid; two near points share a cell in at least one.
Only the points of a cell are compared: first by Manhattan distance, then bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.components import connected_components
from marketlens.llm.ranks import row_name
from marketlens.session import materialize

SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Groups of segments that two fingerprints of one cell share.
SHARED_GROUPS = 3
#: Points of a cell that one comparison holds at most, twice over.
CELL_POINTS = 1024
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles as a signed integer; 0 without words."""
    from xxhash import xxh64_intdigest

    found = (text or "").encode().lower().split()       # ASCII case and white space only
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    hashes = np.array(list(map(xxh64_intdigest, shingles, repeat(SEED))), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def add_fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, name, fingerprint`` (long) of every row; ``name`` tells rows apart that share an id."""
    def marked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t.as_py(), words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(prints, pa.int64())],
                                             ["doc_id", "name", "fingerprint"])

    return (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"),
                        row_name(id_column, text_column).alias("name"))
            .mapInArrow(marked, "doc_id long, name struct<k:long,l:long>, fingerprint long"))


def segment_counts(bits: np.ndarray | Column) -> np.ndarray | Column:
    """Number of set bits in each two-bit segment, in the segment's own two bits."""
    if isinstance(bits, Column):
        both = bits.bitwiseAND(F.shiftright(bits, 1)).bitwiseAND(F.lit(LOW_BITS))
        one = bits.bitwiseXOR(F.shiftright(bits, 1)).bitwiseAND(F.lit(LOW_BITS))
        return F.shiftleft(both, 1).bitwiseOR(one)
    low = np.uint64(LOW_BITS)
    return ((bits & (bits >> np.uint64(1)) & low) << np.uint64(1)) | ((bits ^ (bits >> np.uint64(1))) & low)


def manhattan(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum of the absolute differences of two arrays of segment counts."""
    low = np.uint64(LOW_BITS)
    odd, high = (a ^ b) & low, ((a ^ b) >> np.uint64(1)) & low
    # Counts 0, 1, 2: 0 against 2 differs in the high bit alone, 1 against 2 in both, 0 against 1 in the low one.
    return np.bitwise_count(odd).astype(np.int64) + 2 * np.bitwise_count(high & ~odd)


def grids(max_bits: int, shared: int = SHARED_GROUPS) -> list[int]:
    """One mask of segments for each choice of ``shared`` out of ``max_bits + shared`` groups."""
    groups = max_bits + shared
    edges = [2 * (32 * i // groups) for i in range(groups + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    whole = [sum(chosen) for chosen in combinations(masks, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in whole]


def links_in_cells(points: np.ndarray, nodes: np.ndarray, cells: np.ndarray,
                   max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the near points of each cell: a star for each group of them, not all pairs.

    ``cells`` numbers the cells in ascending order; each is compared in shifts,
    so memory follows the number of points.
    """
    counts, label = segment_counts(points), np.arange(len(points))
    alive, step, found = np.arange(len(points)), 1, []
    while True:
        alive = alive[alive + step < len(points)]
        alive = alive[cells[alive] == cells[alive + step]]
        if not len(alive):
            break
        near = alive[manhattan(counts[alive], counts[alive + step]) <= max_bits]
        near = near[np.bitwise_count(points[near] ^ points[near + step]) <= max_bits]
        if len(near):
            found.append((near, near + step))
        step += 1
    if not found:
        return nodes[:0], nodes[:0]
    a, b = (np.concatenate(x) for x in zip(*found))
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (label == before).all():
            break
    joined = label != np.arange(len(points))
    return nodes[joined], nodes[label[joined]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` holds distinct ``fingerprint`` values. A cell with very many
    points is cut into chunks, and every two chunks are compared on their own,
    so no task holds a whole cell.
    """
    masks = F.array(*[F.lit(m) for m in grids(max_bits)])
    points = prints.select("fingerprint", F.posexplode(masks).alias("grid", "mask")).select(
        "fingerprint", "grid", segment_counts(F.col("fingerprint")).bitwiseAND(F.col("mask")).alias("cell"))
    sizes = points.groupBy("grid", "cell").count().filter("count > 1")
    chunks = F.ceil(F.col("count") / CELL_POINTS)
    own = F.pmod(F.xxhash64("fingerprint"), F.col("chunks"))
    dealt = (points.join(sizes, ["grid", "cell"]).withColumn("chunks", chunks).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)))
             .groupBy("grid", "cell", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"))
             .agg(F.collect_list("fingerprint").alias("points")).select("points"))

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            nodes = groups.flatten().to_numpy()
            cells = np.repeat(np.arange(len(groups)), groups.value_lengths().to_numpy())
            a, b = links_in_cells(nodes.view(np.uint64), nodes, cells, max_bits)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return dealt.mapInArrow(linked, "a long, b long")


def group_near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, words: int = SHINGLE_WORDS,
                          id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, name, fingerprint, component, component_id`` of every row.

    A component is all that can be reached over links of at most ``max_bits``
    differing bits; ``component`` is its smallest fingerprint and ``component_id``
    its smallest id, null if no row of it has one. Unrelated texts under one id are
    in different components, which may then have the same ``component_id``. Equal
    fingerprints enter the search once. Rows without words share fingerprint 0.
    """
    marked = materialize(add_fingerprints(docs, id_column, text_column, words))
    prints = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    component = connected_components(near_links(prints, max_bits))
    reached = prints.join(component, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    ids = reached.groupBy("component").agg(F.min("least").alias("component_id"))
    return (marked.join(reached.join(ids, "component"), "fingerprint")
            .select("doc_id", "name", "fingerprint", "component", "component_id"))


def drop_near_duplicates(docs: DataFrame, max_bits: int = MAX_BITS, words: int = SHINGLE_WORDS,
                         id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs`` of which no near-duplicate has a smaller id.

    One row of each group stays, also where rows share an id or have none.
    """
    groups = group_near_duplicates(docs, max_bits, words, id_column, text_column)
    first = (groups.groupBy("component")
             .agg(F.min(F.struct(F.isnull("doc_id").alias("unknown"), "doc_id", "name")).alias("first"))
             .select(F.col("first.name").alias("__first")))
    return (docs.withColumn("__name", row_name(id_column, text_column))
            .join(first, F.col("__name") == F.col("__first"), "left_semi")
            .dropDuplicates(["__name"]).drop("__name"))
