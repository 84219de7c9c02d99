"""Filter audit, Merkle manifest and word passages against plain versions, on small tables with odd rows."""

from __future__ import annotations

import re
import string
from collections import defaultdict
from hashlib import sha256
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import filter_audit, merkle_manifest, queries, word_passages
from marketlens.session import scratch_path

WORDS = "the of and to in is river stone cloud window Paper green seven walk under night".split()


def prose(seed: int, n: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def rows() -> list[tuple]:
    """Invented texts: copies under several sources, shared passages, symbols, no text, one word, and odd white space."""
    shared = prose(70, 90)
    texts = [prose(i, 30 + 23 * i) for i in range(12)] + [None, "", " \t\n", "é" * 3000, "A#" * 40, "a\x1cb\xa0c"]
    texts += [texts[3], texts[3], texts[11], prose(80, 20) + " " + shared, shared + " " + prose(81, 60),
              prose(82, 25) + "\n" + shared + " x " + shared, texts[11].replace("river", "stone", 1)]
    langs = [None, "", "en", "en", "en", "pt"]
    return [(i, t, f"s{i % 3}" if i % 7 else None, langs[i % 6], len(t or ""), "n", "k") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    """``mask``, ``index`` and ``level`` clash with columns that the operators use."""
    schema = "doc_id long, text string, source string, lang string, n_chars long, mask string, index string"
    return spark.createDataFrame(rows(), schema).repartition(3)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# --------------------------------------------------------------------------- passages

def without_earlier_windows(texts: list[tuple[int, str | None]], length: int) -> dict:
    first: dict[tuple, int] = {}
    for i, text in sorted(texts, key=lambda r: r[0]):
        found = words(text)
        for a in range(len(found) - length + 1):
            first.setdefault(tuple(found[a:a + length]), i)
    kept = {}
    for i, text in texts:
        found = words(text)
        gone = {k for a in range(len(found) - length + 1) if first[tuple(found[a:a + length])] < i for k in range(a, a + length)}
        kept[i] = (" ".join(w for k, w in enumerate(found) if k not in gone), len(found), len(gone))
    return kept


@pytest.mark.parametrize("block_words", [1 << 15, 60], ids=["parsed", "crowded"])
def test_passages_equal_a_window_by_window_search(docs, monkeypatch, block_words):
    monkeypatch.setattr(word_passages, "BLOCK_WORDS", block_words)
    expected = without_earlier_windows([r[:2] for r in rows()], 20)
    assert sum(n for *_, n in expected.values()) > 300
    found = {r["id"]: tuple(r)[1:] for r in word_passages.remove_earlier_passages(docs, 20, sequence=4).collect()}
    assert found == expected
    assert word_passages.remove_earlier_passages(docs.limit(0)).count() == 0


def test_rows_that_share_an_id_do_not_remove_each_other(spark):
    text = prose(1, 80)
    table = spark.createDataFrame([(5, text), (5, text), (5, "x " + text), (None, text[:0]), (7, text)], "doc_id long, text string")
    found = word_passages.remove_earlier_passages(table).collect()
    assert sorted((r["id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (5, 0), (5, 0), (5, 0), (7, 80)]
    found = word_passages.remove_earlier_passages(table.union(spark.createDataFrame([(None, text)], table.schema))).collect()
    assert sorted((r["id"] or 0, r["n_removed"]) for r in found) == [(0, 0), (0, 0), (5, 80), (5, 80), (5, 80), (7, 80)]


def test_factors_are_all_maximal_matches():
    rng = np.random.default_rng(2)
    for _ in range(200):
        texts = [rng.integers(0, 3, rng.integers(1, 30)).tolist() for _ in range(4)]
        block = word_passages.ReferenceBlock()
        for text in texts[:3]:
            block.add(text)
        known = {tuple(t[a:a + 4]) for t in texts[:3] for a in range(len(t) - 3)}
        starts = {a for s, e in block.factors(texts[3], 4) for a in range(s, e - 3)}
        assert starts == {a for a in range(len(texts[3]) - 3) if tuple(texts[3][a:a + 4]) in known}


# --------------------------------------------------------------------------- filters

def test_filter_orders_equal_filters_applied_one_by_one(spark, docs):
    labels = spark.createDataFrame([(i, i % 2, i % 3 // 2) for i in range(0, 30)] + [(4, None, 1), (4, 0, 1), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    marks, first = {i: (i % 2, i % 3 // 2) for i in range(30)} | {4: (0, 1)}, {}
    for i, text, *_ in rows():
        first.setdefault(text or "", i)
    parts = defaultdict(list)
    for i, text, source, *_ in rows():
        own, text = words(text), text or ""
        failed = {"A": len(own) < 200, "B": 100 * len(set(own)) < 50 * len(own), "D": any(c in "#$%&*|" for c in text),
                  "C": 100 * sum(c in string.ascii_uppercase for c in text) > 2 * len(text), "E": first[text] < i}
        parts[source or ""].append(({f for f, bad in failed.items() if bad}, *marks[i]))
    expected = {}
    for part, members in parts.items():
        removed_by = defaultdict(int)
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone, left = [m for m in left if name in m[0]], [m for m in left if name not in m[0]]
                removed_by[name] += len(gone)
                failing = sum(name in m[0] for m in members)
                expected[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(m[0] == {name} for m in members),
                                                        sum(m[1] for m in gone), sum(m[2] for m in gone)]
        for (p, order, step), row in expected.items():
            if p == part:
                row.append(removed_by[order[step - 1]])
    found = filter_audit.audit_orders(filter_audit.failure_counts(docs, labels)).collect()
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == expected and len(found) == 600 * len(parts)
    assert filter_audit.audit_orders(filter_audit.failure_counts(docs.limit(0), labels)).count() == 0


def test_shapley_weights_are_those_of_all_orders():
    n = 4
    expected = [[0] * (1 << n) for _ in range(n)]
    for order in permutations(range(n)):
        before = 0
        for name in order:
            expected[name][before | 1 << name] += 1
            expected[name][before] -= 1
            before |= 1 << name
    for row in expected:
        row[0] = 0                                     # no filter removes nothing
    assert filter_audit.shapley_weights(n) == expected


# --------------------------------------------------------------------------- manifest

def plain_tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([merkle_manifest.digest("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_siblings(levels: list[list[str]], index: int) -> list[str]:
    found = []
    for nodes in levels[:-1]:
        first = index // 8 * 8
        found.append("".join(nodes[first:index] + nodes[index + 1:first + 8]))
        index //= 8
    return found


@pytest.mark.parametrize("block_levels", [4, 1])
def test_proofs_equal_those_of_whole_trees(spark, block_levels):
    """Groups of 1, 2, 9 and 700 rows, one of them without a name; ids are mixed and one is null."""
    groups = {None: 1, "": 2, "z": 700, "é": 9}
    table = [((i * 37) % 701, g, "u") for g, n in groups.items() for i in range(n)] + [(None, "z", "u")]
    leaf = merkle_manifest.row_digest(F.col("doc_id"), F.col("lang"))
    df = spark.createDataFrame(table, "doc_id long, lang string, tree string").repartition(5)
    found = merkle_manifest.prove_rows(df, leaf, F.when(F.col("doc_id") % 3 == 0, F.sha2(F.lit("false"), 256)),
                                       block_levels=block_levels).collect()

    def text(value) -> str:
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    ids = {g: sorted((i for i, lang, _ in table if lang == g), key=lambda i: -1 if i is None else i) for g in groups}
    trees = {g: plain_tree([merkle_manifest.digest(text(i) + text(g)) for i in ids[g]]) for g in groups}
    top = plain_tree([trees[g][-1][0] for g in groups])
    expected = {}
    for rank, g in enumerate(groups):
        for place, i in enumerate(ids[g]):
            expected[trees[g][0][place]] = (i, trees[g][-1][0], top[-1][0], plain_siblings(trees[g], place) + plain_siblings(top, rank))
    assert {r["leaf"]: (r["key"], r["subroot"], r["root"], r["siblings"]) for r in found} == expected
    assert all((r["folded_root"] == r["root"]) == (r["key"] is None or r["key"] % 3 > 0) for r in found)
    assert all(merkle_manifest.fold(r["leaf"], r["places"], r["siblings"]) == r["root"] for r in found)
    assert merkle_manifest.prove_rows(df.limit(0), leaf).count() == 0


def test_repeated_rows_are_leaves_of_their_own(spark):
    df = spark.createDataFrame([(1, "a")] * 20, "doc_id long, lang string")
    found = merkle_manifest.prove_rows(df, merkle_manifest.row_digest(F.col("lang"))).collect()
    assert len(found) == 20 and {r["folded_root"] for r in found} == {plain_tree([sha256(b"1:a").hexdigest()] * 20)[-1][0]}


def test_lower_cased_texts_are_not_verified(spark, docs):
    folder = scratch_path(spark, "test-documents")
    docs.write.parquet(f"{folder}/documents.parquet")
    found = {r["doc_id"]: r["verified"] for r in queries.document_manifest(spark, folder).collect()}
    changed = {r["doc_id"] for r in docs.filter(F.crc32(F.col("doc_id").cast("string")) % 3 == 0).collect()}
    capitals = {i for i, text, *_ in rows() if re.search("[A-Z]", text or "")}
    assert {i for i, verified in found.items() if not verified} == changed & capitals != set()
