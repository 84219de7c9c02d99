"""Removal of passages that occur more than once, found by suffix sorting.

A byte goes if it lies in a string of ``length`` bytes that also starts
somewhere else. Call each start of such a string a window.

1. Every window gets the smallest hash among its shorter sequences (128 bytes for windows of
   400). Equal windows get the same one, so only windows under one hash can be equal.
   Neighbouring windows mostly share theirs: a document falls into runs of windows.
2. Runs with the same text are counted once, and copies are repeated as a whole. Only hashes
   under which different texts lie need sorting; most of a corpus leaves the search here.
3. The texts of the remaining runs are gathered by hash and suffix-sorted in two stages:
   suffixes smaller than their successor are sorted directly, all others are
   induced from them by scanning the buckets of first bytes in order. Windows whose
   common prefix with a neighbour reaches ``length`` are repeated.

Hashes that very many different runs share are split further by more hashes of the same kind.
A passage that very many documents share stays together even then: its parts are dealt
into chunks that are sorted apart, and one of each chunk's equal windows is compared with the
other chunks by a hash of its whole text. So no group grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marketlens.llm.ranks import row_name
from marketlens.session import scratch_path

LENGTH = 400
#: Text that is suffix-sorted at once, about, and the most that one hash may bring to it.
SORT_BYTES, CROWDED_BYTES = 1 << 18, 1 << 18
#: Further hashes that split the runs of a crowded one.
SPLITS = (1, 2, 3, 4)
#: Documents are hashed together up to about so many bytes.
HASH_BYTES = 1 << 18
FACTORS = [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F]


def words_at(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each position as one integer; ``data`` needs seven bytes more than positions."""
    return np.ndarray(len(data) - 7, f"{order}u8", data, strides=(1,))


def sequence_bytes(length: int) -> int:
    """Bytes of the sequences hashed in windows of ``length``: the largest power of two up to a third of it.

    Long sequences rarely occur twice by chance, short ones give longer runs.
    """
    return 1 << (length // 3).bit_length() - 1


def least_hashes(data: np.ndarray, length: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """For each window of ``data`` the smallest hash of its sequences, and all those hashes."""
    factor, sequence = np.uint64(FACTORS[seed]), sequence_bytes(length)
    hashes, size = words_at(data) * factor, 8
    while size < sequence:                             # two neighbours make a sequence of twice the size
        left = hashes[:-size] ^ (hashes[:-size] >> np.uint64(31))
        left *= factor
        left += hashes[size:]
        hashes, size = left, 2 * size
    hashes ^= hashes >> np.uint64(32)
    hashes *= factor
    n = len(hashes)
    # Smallest of each `span` neighbours, from the running minima of blocks in both directions.
    span = length - sequence + 1
    blocks = np.full((-(-n // span), span), np.uint64(0xFFFFFFFFFFFFFFFF))
    blocks.reshape(-1)[:n] = hashes
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    before = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    return np.minimum(after[:n - span + 1], before[span - 1:n]), hashes


def runs_of(values: np.ndarray, breaks: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First positions and lengths of runs of equal values; ``breaks`` start runs too."""
    new = np.concatenate([[True], values[1:] != values[:-1]])
    if breaks is not None:
        new[breaks] = True
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(values)))


def suffix_order(data: bytes, depth: int) -> np.ndarray:
    """Positions of ``data`` in the order of their suffixes, compared over ``depth`` bytes at least."""
    text = np.frombuffer(data, np.uint8)
    n = len(text)
    # A suffix is smaller than its successor if the first byte that differs from its own is larger.
    first, lengths = runs_of(text)
    rises = np.append(text[first[1:]] > text[first[:-1]], False)
    smaller = np.repeat(rises, lengths)
    direct = np.array(sorted(np.flatnonzero(smaller).tolist(), key=lambda i: data[i:i + depth]), np.int64)
    direct_ends = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))        # the last suffix precedes all that are longer
    order = []
    for byte in range(256):
        bucket, found = [], np.concatenate([np.empty(0, np.int64), *waiting[byte]])
        while len(found):                              # runs of one byte induce each other
            bucket.append(found)
            found = found[found > 0] - 1
            found = found[text[found] == byte]
        bucket = np.concatenate([np.empty(0, np.int64), *bucket, direct[direct_ends[byte]:direct_ends[byte + 1]]])
        order.append(bucket)
        induced = bucket[bucket > 0] - 1
        induced = induced[text[induced] > byte]
        induced = induced[np.argsort(text[induced], kind="stable")]
        for group in np.split(induced, np.flatnonzero(np.diff(text[induced])) + 1):
            if len(group):
                waiting[text[group[0]]].append(group)
    return np.concatenate(order)


def repeated_windows(texts: list[bytes], length: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each text, which of its windows equals another window of any of the texts, and one of each equal ones."""
    data = b"".join(texts)
    sizes = np.array([len(t) - length + 1 for t in texts])
    starts = np.cumsum([0, *map(len, texts)])[:-1]
    window = np.zeros(len(data), bool)
    for start, size in zip(starts, sizes):
        window[start:start + size] = True
    order = suffix_order(data, length)
    order = order[window[order]]
    words = words_at(np.frombuffer(data + bytes(8), np.uint8))
    alike = np.arange(len(order) - 1)                  # neighbours whose common prefix is long enough so far
    for i in [*range(0, length - 7, 8), length - 8]:
        alike = alike[words[order[alike] + i] == words[order[alike + 1] + i]]
    repeated = np.zeros(len(data), bool)
    repeated[order[alike]] = repeated[order[alike + 1]] = True
    window[order[alike + 1]] = False                   # equal windows are neighbours: the first one stays
    return [(repeated[start:start + size], window[start:start + size]) for start, size in zip(starts, sizes)]


def _window_runs(length: int):
    """Runs of windows of each document: hash, hash of its text, first window, windows, whether it may repeat itself."""
    from xxhash import xxh3_64_intdigest

    def of_group(names: list, texts: list[bytes]) -> tuple[list, ...]:
        data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
        least, hashes = least_hashes(data[:-1], length)
        ends = np.cumsum([len(t) for t in texts])
        breaks = np.concatenate([ends[:-1], ends - length + 1])
        first, sizes = runs_of(least, breaks[breaks < len(least)])
        owner = np.searchsorted(ends, first, side="right")
        inside = (owner < len(ends)) & (first + length <= ends[np.minimum(owner, len(ends) - 1)])
        first, sizes, owner = first[inside], sizes[inside], owner[inside]
        view, values = data.data, least[first]
        cuts = list(zip(first.tolist(), sizes.tolist()))
        marks = np.array([xxh3_64_intdigest(view[a:a + n + length - 1]) for a, n in cuts], np.uint64)
        # Windows of one run can only be equal if their least hash stands at two places.
        more = length - sequence_bytes(length)
        twice = [np.count_nonzero(hashes[a:a + n + more] == v) > 1 for (a, n), v in zip(cuts, values)]
        begins = ends - [len(t) for t in texts]
        return (owner, values.view(np.int64), marks.view(np.int64), (first - begins[owner]).astype(np.int32),
                sizes.astype(np.int32), np.array(twice, bool))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(rows: list[int], texts: list[bytes]) -> pa.RecordBatch:
            owner, *columns = of_group(rows, texts)
            place = np.array(rows)[owner]
            return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(place)), *map(pa.array, columns)],
                                              ["name", "hash", "mark", "start", "windows", "twice"])

        for batch in batches:
            rows, texts, held = [], [], 0
            for i, text in enumerate(batch.column(1)):
                text = (text.as_py() or "").encode()
                if len(text) >= length:
                    rows.append(i)
                    texts.append(text)
                    held += len(text)
                if held >= HASH_BYTES:
                    yield flush(rows, texts)
                    rows, texts, held = [], [], 0
            if rows:
                yield flush(rows, texts)

    return runs


def split_further(text: bytes, length: int) -> Iterator[tuple[int, int, int]]:
    """``(hash, first window, windows)``: a run's windows parted by further least hashes."""
    data = np.frombuffer(text + bytes(7), np.uint8)
    least = np.stack([least_hashes(data, length, seed)[0][:len(text) - length + 1] for seed in SPLITS])
    mixed = np.zeros(least.shape[1], np.uint64)
    for values in least:
        mixed = (mixed ^ values) * np.uint64(FACTORS[0])
    for first, size in zip(*runs_of(mixed)):
        yield int(mixed[first].view(np.int64)), int(first), int(size)


def find_repeats(docs: DataFrame, length: int, id_column: str, text_column: str) -> DataFrame:
    """``name, spans``: for each row with repeated passages, their byte ranges [start, end), which may overlap."""
    from xxhash import xxh3_64_intdigest

    spark = docs.sparkSession
    base = scratch_path(spark, "passages")
    named = docs.select(row_name(id_column, text_column).alias("name"), F.col(text_column).alias("text"))
    (named.mapInArrow(_window_runs(length), "name struct<k:long,l:long>, hash long, mark long, start int, windows int, twice boolean")
     .write.parquet(f"{base}/runs"))
    runs = spark.read.parquet(f"{base}/runs")
    kinds = runs.groupBy("hash", "mark", "windows", "twice").agg(
        F.count("*").alias("copies"), F.min(F.struct("name", "start")).alias("at"))
    mixed = (runs.groupBy("hash").agg(F.min("mark").alias("least"), F.max("mark").alias("most"),
                                      F.sum(F.col("windows") + length).alias("bytes"))
             .filter("least != most").select("hash", "bytes"))
    # A text that is alone under its hash is either copied, and so repeated as a whole, or can only repeat itself.
    unclear = F.col("bytes").isNotNull() | (F.col("twice") & (F.col("copies") == 1))
    (kinds.join(mixed, "hash", "left").withColumn("unclear", unclear)
     .filter(F.col("unclear") | (F.col("copies") > 1))
     .select("hash", "mark", "windows", "copies", "at", "unclear",
             (F.coalesce("bytes", F.lit(0)) > CROWDED_BYTES).alias("crowded"))
     .write.parquet(f"{base}/kinds"))
    kinds = spark.read.parquet(f"{base}/kinds")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, wanted in zip(*batch.columns):
                text, rows = text.as_py().encode(), []
                for r in wanted.as_py():
                    part = text[r["start"]:r["start"] + r["windows"] + length - 1]
                    cuts = split_further(part, length) if r["crowded"] else [(0, 0, r["windows"])]
                    rows += [(r["hash"] ^ mixed, r["hash"], r["mark"], r["windows"], a, part[a:a + n + length - 1])
                             for mixed, a, n in cuts]
                yield pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows))],
                                                 ["key", "hash", "mark", "windows", "first", "part"])

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for r, (repeated, distinct) in zip(rows.itertuples(), repeated_windows(rows["part"].tolist(), length)):
            first, sizes = runs_of(repeated)
            found += [(r.hash, r.mark, r.windows, r.first + a, r.first + a + n, None)
                      for a, n in zip(first, sizes) if repeated[a]]
            if r.chunks > 1:
                found += [(r.hash, r.mark, r.windows, r.first + a, r.first + a + 1,
                           xxh3_64_intdigest(r.part[a:a + length]) - (1 << 63)) for a in np.flatnonzero(distinct).tolist()]
        return pd.DataFrame(found, columns=["hash", "mark", "windows", "a", "b", "whole"]).astype({"whole": "Int64"})

    wanted = kinds.filter("unclear").groupBy(F.col("at.name").alias("owner")).agg(F.collect_list(F.struct(
        "hash", "mark", "windows", F.col("at.start").alias("start"), "crowded")).alias("wanted"))
    (named.join(wanted, F.col("name") == F.col("owner")).select("text", "wanted")
     .mapInArrow(texts, "key long, hash long, mark long, windows long, first long, part binary")
     .write.parquet(f"{base}/parts"))
    parts = spark.read.parquet(f"{base}/parts")
    # Groups are dealt by hash, so some are twice as large as their mean.
    groups = 1 + 2 * (parts.agg(F.sum(F.length("part"))).first()[0] or 0) // SORT_BYTES
    # One row for each SORT_BYTES of text at most, so the table is small next to the corpus.
    large = (parts.groupBy("key").agg(F.ceil(F.sum(F.length("part")) / SORT_BYTES).alias("chunks"))
             .filter("chunks > 1"))
    chunk = F.pmod(F.xxhash64("mark", "first"), F.col("chunks"))
    # Equal rows share a name and bring the same parts; each part is sorted once.
    (parts.join(F.broadcast(large), "key", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1)))
     .withColumn("group", F.pmod(F.xxhash64("key", chunk), F.lit(groups)))
     .dropDuplicates(["group", "hash", "mark", "windows", "first"])
     .groupBy("group").applyInPandas(sort, "hash long, mark long, windows long, a long, b long, whole long")
     .write.parquet(f"{base}/sorted"))
    sorted_out = spark.read.parquet(f"{base}/sorted")
    # A window has one row here for each chunk that holds it.
    across = (sorted_out.filter("whole is not null")
              .withColumn("chunks", F.count("*").over(Window.partitionBy("hash", "whole"))).filter("chunks > 1"))
    spans = ["hash", "mark", "windows", "a", "b"]
    # Runs with copies are repeated as a whole.
    copied = kinds.filter("copies > 1").select("hash", "mark", "windows", F.lit(0).cast("long").alias("a"),
                                               F.col("windows").cast("long").alias("b"))
    repeats = sorted_out.filter("whole is null").select(spans).union(across.select(spans)).union(copied)
    return (runs.join(repeats, ["hash", "mark", "windows"])
            .select("name", F.struct((F.col("start") + F.col("a")).alias("a"),
                                     (F.col("start") + F.col("b") + length - 1).alias("b")).alias("span"))
            .groupBy("name").agg(F.collect_list("span").alias("spans")))


def cut_spans(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int, int]:
    """What is left of ``text`` without ``spans``, bytes removed, and maximal removed stretches."""
    kept, at, stretches = [], 0, 0
    for a, b in sorted(spans):
        if a > at or not stretches:
            kept.append(text[at:a])
            stretches += 1
        at = max(at, b)
    kept.append(text[at:])
    left = b"".join(kept)
    return left, len(text) - len(left), stretches


def remove_repeated_passages(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id",
                             text_column: str = "text", as_text: bool = False) -> DataFrame:
    """All rows and columns of ``docs`` with ``cut``: kept bytes, ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every copy of a repeated passage goes, the first included. Null texts are
    empty. Texts shorter than ``length`` bytes stay as they are. Equal rows
    are copies of each other. ``length`` is at least 24. With ``as_text`` the kept bytes
    are a string, without the characters that a cut went through.
    """
    @pandas_udf(f"kept {'string' if as_text else 'binary'}, n_bytes long, n_removed long, n_spans long")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            data = (text or "").encode()
            found = [] if found is None else [(s["a"], s["b"]) for s in found]
            kept, removed, stretches = cut_spans(data, found)
            rows.append((kept.decode(errors="ignore") if as_text else kept, len(data), removed, stretches))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    found = find_repeats(docs, length, id_column, text_column).select(F.col("name").alias("__name"), "spans")
    return (docs.withColumn("__own", row_name(id_column, text_column))
            .join(found.withColumnRenamed("spans", "__spans"), F.col("__own") == F.col("__name"), "left")
            .withColumn("cut", cut(F.col(text_column), F.col("__spans"))).drop("__own", "__name", "__spans"))
