"""Removal of passages that an earlier document has already, found by relative Lempel-Ziv parsing.

A word goes if it lies in a window of ``length`` words that also starts in a document with a smaller id.

1. Every window gets an anchor: the smallest hash among its short word sequences. Equal windows share it,
   and neighbouring windows mostly do, so a document falls into runs of windows with one anchor.
2. A run that an earlier document has in full is repeated. Only where different runs share
   an anchor, and several documents hold them, their words have to be compared.
3. Under each such anchor the runs are parsed in the order of their documents. A reference block indexes
   the words of all runs before (a suffix automaton), and the next run is cut greedily into the longest factors that occur there.
   At the end of a factor the parser moves its start up just far enough for the next word to fit; so
   no long match that crosses a boundary is missed. Factors of ``length`` words or more are repeated.

An anchor that very many different runs share would make a large block. Its runs are cut into single windows,
which are then compared through a hash of all their words, so no task grows with the corpus.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.session import scratch_path

LENGTH = 50
#: Words of the sequences among which an anchor is chosen, a power of two. Shorter ones give longer runs but meet by chance.
SEQUENCE = 16
#: Most words that are indexed under one anchor, and words that a task parses, about.
BLOCK_WORDS, TASK_WORDS = 1 << 17, 1 << 19
#: Documents are hashed together up to about so many words.
HASH_WORDS = 1 << 17
MIXER = np.uint64(0x9E3779B97F4A7C15)
#: Hashes of words that a Python worker remembers.
MAX_WORDS = 500_000
RUN = ["anchor", "mark", "windows"]


class WordHashes(dict):
    """64-bit hashes of words; forgets all of them when full."""

    def __missing__(self, word: bytes) -> int:
        from xxhash import xxh3_64_intdigest

        if len(self) >= MAX_WORDS:
            self.clear()
        found = self[word] = xxh3_64_intdigest(word)
        return found

    def of_text(self, text: bytes) -> np.ndarray:
        words = text.split()                           # at ASCII white space only
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def anchors(words: np.ndarray, length: int, sequence: int) -> np.ndarray:
    """For each window of ``length`` words the smallest hash of its sequences of ``sequence`` words."""
    hashes, size = words * MIXER, 1
    while size < sequence:                             # two neighbours make a sequence of twice the size
        left = hashes[:-size] ^ (hashes[:-size] >> np.uint64(29))
        hashes, size = left * MIXER + hashes[size:], 2 * size
    hashes = (hashes ^ (hashes >> np.uint64(32))) * MIXER
    # Smallest of each `span` neighbours, from the running minima of blocks in both directions.
    n, span = len(hashes), length - sequence + 1
    blocks = np.full((-(-n // span), span), np.uint64(0xFFFFFFFFFFFFFFFF))
    blocks.reshape(-1)[:n] = hashes
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    before = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    return np.minimum(after[:n - span + 1], before[span - 1:n])


class ReferenceBlock:
    """All word sequences of the texts added so far, as a suffix automaton over word hashes."""

    def __init__(self):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.depth = [-1], [0]

    def add(self, words: list[int]) -> None:
        last = 0
        for word in [*words, -len(self.next)]:         # a symbol of its own ends each text
            state = len(self.next)
            self.next.append({})
            self.depth.append(self.depth[last] + 1)
            self.link.append(0)
            at = last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = state
                at = self.link[at]
            if at >= 0:
                target = self.next[at][word]
                if self.depth[target] != self.depth[at] + 1:
                    target = self._split(at, word, target)
                self.link[state] = target
            last = state

    def _split(self, at: int, word: int, target: int) -> int:
        """A state for the shorter sequences of ``target``, which now also end elsewhere."""
        copy = len(self.next)
        self.next.append(dict(self.next[target]))
        self.depth.append(self.depth[at] + 1)
        self.link.append(self.link[target])
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def factors(self, words: list[int], length: int) -> list[tuple[int, int]]:
        """``(start, end)`` of all maximal matches of at least ``length`` words, from left to right."""
        found, state, matched = [], 0, 0
        for end, word in enumerate(words):
            if word not in self.next[state]:
                if matched >= length:
                    found.append((end - matched, end))
                while state > 0 and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.depth[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            else:
                matched = 0
        if matched >= length:
            found.append((len(words) - matched, len(words)))
        return found


def repeated_factors(parts: list[tuple[int, list[int]]], length: int) -> list[list[tuple[int, int]]]:
    """For each ``(id, words)`` its factors that a part with a smaller id holds; ids ascend."""
    block, waiting, found, last = ReferenceBlock(), [], [], None
    for doc_id, words in parts:
        if doc_id != last:
            for ready in waiting:
                block.add(ready)
            waiting, last = [], doc_id
        found.append(block.factors(words, length))
        waiting.append(words)
    return found


def _window_runs(length: int, sequence: int):
    """Runs of windows of each document: id and name, anchor, hash of the words, first window and windows."""
    from xxhash import xxh3_64_intdigest

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()

        def flush(batch: pa.RecordBatch, rows: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
            words = np.concatenate(texts)
            ends = np.cumsum([len(t) for t in texts])
            least = anchors(words, length, sequence)
            new = np.concatenate([[True], least[1:] != least[:-1]])
            new[ends[:-1]] = True                      # the first window of each text, and the first that leaves it
            new[(ends - length + 1)[:-1]] = True
            first = np.flatnonzero(new)
            size = np.diff(np.append(first, len(least)))
            owner = np.searchsorted(ends, first, side="right")
            inside = first + length <= ends[owner]
            first, size, owner = first[inside], size[inside], owner[inside]
            view = words.data.cast("B")
            marks = [xxh3_64_intdigest(view[8 * a:8 * (a + n + length - 1)]) for a, n in zip(first.tolist(), size.tolist())]
            place = pa.array(np.array(rows)[owner])
            return pa.RecordBatch.from_arrays(
                [batch.column(0).take(place), batch.column(1).take(place), pa.array(least[first].view(np.int64)),
                 pa.array(np.array(marks, np.uint64).view(np.int64)),
                 pa.array((first - np.append(0, ends)[owner]).astype(np.int32)), pa.array(size.astype(np.int32))],
                ["id", "name", "anchor", "mark", "start", "windows"])

        for batch in batches:
            rows, texts, held = [], [], 0
            for i, text in enumerate(batch.column(2).cast(pa.binary())):
                words = known.of_text(text.as_py() or b"")
                if len(words) >= length:
                    rows.append(i)
                    texts.append(words)
                    held += len(words)
                if held >= HASH_WORDS:
                    yield flush(batch, rows, texts)
                    rows, texts, held = [], [], 0
            if rows:
                yield flush(batch, rows, texts)

    return runs


def find_repeats(named: DataFrame, length: int, sequence: int) -> DataFrame:
    """``id, name, spans``: for rows ``id, name, text`` with repeated passages, their ranges of words, which may overlap."""
    from xxhash import xxh3_64_intdigest

    spark = named.sparkSession
    base = scratch_path(spark, "word-passages")
    (named.mapInArrow(_window_runs(length, sequence), "id long, name long, anchor long, mark long, start int, windows int")
     .write.parquet(f"{base}/runs"))
    runs = spark.read.parquet(f"{base}/runs")
    kinds = runs.groupBy(*RUN).agg(F.min(F.struct("id", "name", "start")).alias("at"), F.max("id").alias("last"))
    kinds.write.parquet(f"{base}/kinds")
    kinds = spark.read.parquet(f"{base}/kinds")
    shared = (kinds.groupBy("anchor").agg(F.min("mark").alias("a"), F.max("mark").alias("b"), F.min("at.id").alias("first"),
                                          F.max("at.id").alias("last"), F.sum(F.col("windows") + length).alias("words"))
              .filter("a != b and first != last").select("anchor", (F.col("words") > BLOCK_WORDS).alias("crowded")))
    wanted = (kinds.join(shared, "anchor").groupBy(F.col("at.id").alias("id"), F.col("at.name").alias("name"))
              .agg(F.collect_list(F.struct(*RUN, F.col("at.start").alias("start"), "crowded")).alias("wanted")))

    def cut_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for doc_id, text, runs in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2)):
                words, rows = known.of_text(text.as_py()), []
                for r in runs.as_py():
                    key, n = [r[c] for c in RUN], r["windows"]
                    if not r["crowded"]:
                        rows.append((doc_id, *key, None, None, words[r["start"]:r["start"] + n + length - 1].tobytes()))
                        continue
                    # Text that repeats itself has few different windows at many places.
                    view, places = words.data.cast("B"), defaultdict(list)
                    for a in range(n):
                        at = 8 * (r["start"] + a)
                        places[xxh3_64_intdigest(view[at:at + 8 * length]) - (1 << 63)].append(a)
                    rows += [(doc_id, *key, at, whole, None) for whole, at in places.items()]
                types = [pa.int64()] * 3 + [pa.int32(), pa.list_(pa.int32()), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["id", *RUN, "at", "whole", "words"])

    (named.join(wanted, ["id", "name"]).dropDuplicates(["id", "name"]).select("id", "text", "wanted")
     .mapInArrow(cut_parts, "id long, anchor long, mark long, windows int, at array<int>, whole long, words binary")
     .write.parquet(f"{base}/parts"))
    parts = spark.read.parquet(f"{base}/parts")

    def parse(rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, block in rows.sort_values(["anchor", "id"]).groupby("anchor"):
            texts = [(i, np.frombuffer(w, np.uint64).tolist()) for i, w in zip(block["id"], block["words"])]
            for r, factors in zip(block.itertuples(), repeated_factors(texts, length)):
                if factors:
                    found.append((r.anchor, r.mark, r.windows, [{"a": a, "b": b - length + 1} for a, b in factors]))
        return pd.DataFrame(found, columns=[*RUN, "ranges"])

    tasks = 1 + (parts.agg(F.sum(F.length("words"))).first()[0] or 0) // (8 * TASK_WORDS)
    parsed = (parts.filter("whole is null").select("id", *RUN, "words")
              .groupBy(F.pmod(F.xxhash64("anchor"), F.lit(tasks)).alias("task"))
              .applyInPandas(parse, "anchor long, mark long, windows int, ranges array<struct<a:int,b:int>>"))
    # Single windows: those that a smaller id has too.
    single = parts.filter("whole is not null").select("id", *RUN, "at", "whole")
    earliest = single.groupBy("anchor", "whole").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    single = (single.join(earliest.drop("last"), ["anchor", "whole"]).filter("first < id")
              .select(*RUN, F.transform("at", lambda a: F.struct(a.alias("a"), (a + 1).alias("b"))).alias("ranges")))
    found = parsed.union(single).groupBy(*RUN).agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    found.write.parquet(f"{base}/found")
    # Later documents repeat the whole run, the first one only what was found in runs of others.
    repeats = (kinds.filter("last > at.id").join(spark.read.parquet(f"{base}/found"), RUN, "full")
               .select(*RUN, F.col("at.id").alias("first"), "ranges"))
    whole = F.array(F.struct(F.lit(0).alias("a"), F.col("windows").alias("b")))
    ranges = F.when(F.col("id") > F.col("first"), whole).otherwise(F.col("ranges"))
    spans = F.transform(ranges, lambda r: F.struct((F.col("start") + r["a"]).alias("a"), (F.col("start") + r["b"] + length - 1).alias("b")))
    return (runs.join(repeats, RUN).withColumn("spans", spans).filter("spans is not null")
            .groupBy("id", "name").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def remove_earlier_passages(docs: DataFrame, length: int = LENGTH, id_column: str = "doc_id", text_column: str = "text",
                            sequence: int = SEQUENCE) -> DataFrame:
    """All rows of ``docs`` as ``id, kept, n_words, n_removed``: the words that stay, joined by one space.

    Words are parted by ASCII white space. A null or empty text has none, and texts shorter than
    ``length`` words stay. Null ids come before all others. Rows that share an id don't count as earlier than
    each other. Other columns of ``docs`` are ignored. ``length`` is at least ``sequence``, a power of two.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, sizes, removed = [], [], []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                words, left, at = (text.as_py() or b"").split(), [], 0
                for a, b in sorted((s["a"], s["b"]) for s in spans.as_py() or []):
                    left += words[at:a]
                    at = max(at, b)
                left += words[at:]
                kept.append(b" ".join(left).decode())
                sizes.append(len(words))
                removed.append(len(words) - len(left))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array(sizes, pa.int64()),
                                              pa.array(removed, pa.int64())], ["id", "kept", "n_words", "n_removed"])

    first = -(1 << 63)                                 # stands for a null id, so that ids can be joined
    text = F.col(text_column)
    named = docs.select(F.coalesce(F.col(id_column).cast("long"), F.lit(first)).alias("id"), F.xxhash64(text).alias("name"),
                        text.alias("text"))
    return (named.join(find_repeats(named, length, sequence), ["id", "name"], "left")
            .select(F.when(F.col("id") != first, F.col("id")).alias("id"), "text", "spans")
            .mapInArrow(cut, "id long, kept string, n_words long, n_removed long"))
