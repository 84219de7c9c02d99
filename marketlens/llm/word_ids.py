"""Token ids of whole texts by the tokenizers library, each distinct word encoded once.

A byte-level BPE tokenizer starts a new word at every space that another
character than white space follows. A text is therefore cut at those spaces,
and each distinct piece is encoded once per Python worker. Corpora repeat
their words, so most pieces come from a memo of bounded size.
"""

from __future__ import annotations

import os
import re
import unicodedata
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import regex

#: Words in each of the two generations of a memo, and endings of words kept besides.
MAX_WORDS, MAX_PARTS = 250_000, 50_000
MAX_WORD_LENGTH = 64
CUT = re.compile(r" (?=\S)")
#: How byte-level vocabularies of this family cut a text before merging.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


#: Below this character, all versions of Unicode agree on letters and digits.
SETTLED = "\u0530"


def settled_words() -> re.Pattern:
    """:data:`WORD` for texts below :data:`SETTLED`, with the characters of each class written out.

    The standard library's expressions know no classes of letters and digits, but search much faster.
    """
    kinds = {kind: "".join(re.escape(c) for c in map(chr, range(ord(SETTLED))) if unicodedata.category(c)[0] == kind) for kind in "LN"}
    letters, digits, space = kinds["L"], kinds["N"], "\t-\r \x85\xa0"
    return re.compile(f"'s|'t|'re|'ve|'m|'ll|'d| ?[{letters}]+| ?[{digits}]+| ?[^{space}{letters}{digits}]+"
                      f"|[{space}]+(?![^{space}])|[{space}]+")


SETTLED_WORD, UNSETTLED = settled_words(), re.compile(f"[{SETTLED}-\U0010ffff]")


def default_tokenizer() -> str:
    """``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def byte_names() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Bytes that are visible in Latin-1 stand for themselves, all others for the
    characters from 256 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def cut_words(text: str) -> list[str]:
    """The parts of a text that are merged each on their own, as the tokenizers library cuts them."""
    if text.isascii() or max(text) < SETTLED:
        return WORD.findall(text)
    from tokenizers.pre_tokenizers import ByteLevel

    return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]


class UnevenSpaces(Exception):
    """A piece of text that starts with white space depends on what stands before it."""


class PartMemo(dict):
    """What ``compute`` returns for a part of a text, in two generations.

    A full generation becomes the older one, and what is used again moves on.
    """

    def __init__(self, compute: Callable, size: int = MAX_WORDS):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, part: str):
        found = self.older.get(part)
        if found is None:
            found = self.compute(part)
        if len(part) <= MAX_WORD_LENGTH:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[part] = found
        return found


class Memo(dict):
    """What ``compute`` returns for a space and a word, in two generations like those of :class:`PartMemo`."""

    def __init__(self, compute: Callable, size: int = MAX_WORDS):
        super().__init__()
        self.compute, self.size, self.older = compute, size, {}

    def __missing__(self, word: str):
        if not word or word[0].isspace():
            raise UnevenSpaces
        found = self.older.get(word)
        if found is None:
            found = self.compute(" " + word)
        if len(word) <= MAX_WORD_LENGTH:
            if len(self) >= self.size:
                self.older = dict(self)
                self.clear()
            self[word] = found
        return found

    def of_text(self, text: str) -> tuple[str, list]:
        """The text up to the first cut, and the results of the words after it."""
        first, *rest = text.split(" ")
        try:
            return first, list(map(self.__getitem__, rest))
        except UnevenSpaces:
            first, *rest = CUT.split(text)
            return first, list(map(self.__getitem__, rest))


class WordIds:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens added.

    Texts that hold an added token, and tokenizers that are not plain byte-level
    ones, go through the library's whole chain.
    """

    def __init__(self, path: str):
        # Spark runs one task per core; threads of the library would only compete.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        cut = self.tokenizer.pre_tokenizer
        self.by_word = (self.tokenizer.normalizer is None and isinstance(cut, pre_tokenizers.ByteLevel)
                        and cut.use_regex and not cut.add_prefix_space)
        self.model, self.names = self.tokenizer.model, {b: c for c, b in byte_names().items()}
        self.part = lru_cache(MAX_PARTS)(self._part)
        self.parts = PartMemo(self._part)
        self.memo = Memo(self._word)

    def _part(self, part: str) -> bytes:
        named = part.encode().decode("latin-1").translate(self.names)
        return array("I", [t.id for t in self.model.tokenize(named)]).tobytes()

    def _word(self, word: str) -> bytes:
        if word[0] == " " and word.isascii() and word[1:].isalpha():
            return self._part(word)
        first, *others = cut_words(word)
        if others and CUT.match(first):
            # The word without what is attached to it is worth knowing too.
            return self.memo[first[1:]] + b"".join(map(self.part, others))
        return self._part(first) + b"".join(map(self.part, others))

    def encode(self, text: str | None) -> bytes:
        """Ids of the whole text; a null or empty text has none."""
        if not text:
            return b""
        if not self.by_word or any(t in text for t in self.added):
            found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
            return np.array(found[0].ids, "<u4").tobytes()
        if not UNSETTLED.search(text):
            return b"".join(map(self.parts.__getitem__, SETTLED_WORD.findall(text)))
        first, rest = self.memo.of_text(text)
        return (self._word(first) if first else b"") + b"".join(rest)


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The encoder of this Python process, kept between tasks."""
    return WordIds(path)
