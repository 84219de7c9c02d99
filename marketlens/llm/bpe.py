"""Byte-pair encoding as a streaming transducer with bounded lookahead, and its decoder.

Merges are applied in the order of the merge list. What follows a token can
change it only through a chain of merges of rising rank, each of which reaches
further left, and a finite list allows only chains of bounded reach. That
reach is the list's sufficient lookahead: tokens that end so many bytes before
the end of the bytes seen are final. The encoder emits them and forgets them,
so it holds a window of fixed size however long the input is.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.word_ids import Memo, byte_names, cut_words

NO_MERGE, TOKEN = 1 << 62, (1 << 32) - 1


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Bytes after a token's end that decide it, for a merge list in rank order.

    ``reach[t]``: how far left a difference that begins at the start of token
    ``t`` can still travel. A merge (a, b) carries it over ``a`` and goes on
    from ``a`` or ``ab``; or ``a`` first grows to ``ab`` in place. Merges apply
    in rank order, so the last ones are settled first.
    """
    reach: dict[str, int] = {}
    for a, b in reversed(merges):
        on = max(reach.get(a, 0), reach.get(a + b, 0))
        reach[b] = max(reach.get(b, 0), len(a) + on)
        reach[a] = on
    return max(reach.values(), default=0) + max((len(a + b) for a, b in merges), default=1)


class Transducer:
    """Encoder and decoder of one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        vocabulary = stored["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in stored["model"]["merges"]]
        names = byte_names()
        self.byte_ids = {names[c]: vocabulary[c] for c in names if c in vocabulary}
        # Rank of the merge above the id of what it makes.
        self.merges = {(vocabulary[a], vocabulary[b]): rank << 32 | vocabulary[a + b]
                       for rank, (a, b) in enumerate(merges)}
        self.bytes_of = {i: bytes(names[c] for c in token) for token, i in vocabulary.items()
                         if all(c in names for c in token)}
        added = {t["content"]: t["id"] for t in stored.get("added_tokens", [])}
        self.bytes_of |= {i: content.encode() for content, i in added.items()}
        self.added = added
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None
        self.lookahead = sufficient_lookahead(merges)
        self.memo = Memo(self._ids)

    def merge(self, data: bytes) -> list[int]:
        """Apply the merge list to ``data`` as a whole: the first of the lowest-ranked pairs, again and again."""
        ids, merges = [self.byte_ids[b] for b in data], self.merges
        ranks = [merges.get(pair, NO_MERGE) for pair in zip(ids, ids[1:])]
        while ranks and (best := min(ranks)) != NO_MERGE:
            i = ranks.index(best)
            ids[i] = best & TOKEN
            del ids[i + 1], ranks[i]
            if i:
                ranks[i - 1] = merges.get((ids[i - 1], ids[i]), NO_MERGE)
            if i < len(ranks):
                ranks[i] = merges.get((ids[i], ids[i + 1]), NO_MERGE)
        return ids

    def stream(self, chunks: Iterable[bytes]) -> Iterator[int]:
        """Ids of one word that arrives in chunks, each emitted once no later byte can change it."""
        held = b""
        for chunk in chunks:
            held += chunk
            if len(held) > 4 * self.lookahead:
                done = 0
                for token in self.merge(held):
                    end = done + len(self.bytes_of[token])
                    if end > len(held) - self.lookahead:
                        break
                    yield token
                    done = end
                held = held[done:]
        yield from self.merge(held)

    def word(self, word: str) -> Iterator[int]:
        data, step = word.encode(), 3 * self.lookahead
        return self.stream(data[i:i + step] for i in range(0, len(data), step))

    def _ids(self, text: str) -> tuple[int, ...]:
        return tuple(i for part in cut_words(text) for i in self.word(part))

    def _plain(self, text: str) -> Iterator[tuple[int, ...]]:
        """Ids of a text without added tokens, piece by piece; repeated pieces come from a bounded memo."""
        first, rest = self.memo.of_text(text)
        yield self._ids(first)
        yield from rest

    def encode(self, text: str | None) -> list[int]:
        """Ids of the whole text; a null or empty text has none."""
        ids: list[int] = []
        parts = self.added_pattern.split(text or "") if self.added_pattern else [text or ""]
        for part in filter(None, parts):
            if part in self.added:
                ids.append(self.added[part])
            else:
                for found in self._plain(part):
                    ids += found
        return ids

    def decode(self, ids: Iterable[int], step: int = 4096) -> Iterator[str]:
        """Text of ``ids`` in parts; bytes of a character that is not complete wait for the next part."""
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        ids = list(ids)
        for i in range(0, len(ids), step):
            yield machine.decode(b"".join(map(self.bytes_of.__getitem__, ids[i:i + step])))
        yield machine.decode(b"", True)


@lru_cache(maxsize=2)
def transducer(path: str) -> Transducer:
    """The transducer of this Python process, kept between tasks."""
    return Transducer(path)


def encode_texts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id, ids`` of every row; null and empty texts have no ids, repeated rows stay."""
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(tokenizer)
        for batch in batches:
            ids = [np.array(machine.encode(t.as_py()), np.int32) for t in batch.column(1)]
            offsets = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            flat = np.concatenate([np.empty(0, np.int32), *ids])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))], ["doc_id", "ids"])

    return (docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
            .mapInArrow(encoded, "doc_id long, ids array<int>"))


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id, ids, text`` for rows of ``doc_id, ids``; bytes that are no UTF-8 become U+FFFD."""
    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(tokenizer)
        for batch in batches:
            texts = ["".join(machine.decode(x.values.to_numpy().tolist() if x.is_valid else []))
                     for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             ["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, ids array<int>, text string")
