"""Corpus operators on small tables that hold nulls, empty and long texts, copies, and clashing column names."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import (bpe, components, line_dedup, nearest, packing, passage_dedup, quality_classifier,
                            quality_rules, sharding, simhash, token_shards)
from marketlens.llm.word_ids import WordIds, default_tokenizer, word_ids
from marketlens.session import scratch_path

WORDS = "the of and to in is river stone cloud window paper green seven walk under night".split()


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] + ("\n" if rng.random() < 0.05 else "") for i in rng.integers(0, len(WORDS), n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Invented texts: copies, a near copy, a shared passage, shared lines, no text, and one long word."""
    passage = prose(99, 120)
    found = {i: prose(i, 40 + 7 * i) + "\nAll Rights reserved " for i in range(1, 13)}
    found |= {20: None, 21: "", 22: " \t\n", 23: "x" * 6000, 24: found[3], 25: found[3], 26: found[12].replace("river", "stone", 1)}
    return found | {27: prose(27, 30) + passage + prose(28, 20), 28: passage + "é" + prose(29, 30), 29: "<|endoftext|>  a   b\n c"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """``shard``, ``count`` and ``name`` clash with columns that the operators use."""
    return spark.createDataFrame([(i, t, "kept", i, "n") for i, t in texts.items()],
                                 "doc_id long, text string, shard string, count int, name string").repartition(3)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def library_ids(text: str | None) -> list[int]:
    return word_ids(default_tokenizer()).tokenizer.encode(text or "", add_special_tokens=False).ids


def test_token_shards_give_back_all_ids_in_order(spark, docs, empty, texts):
    path = scratch_path(spark, "test-shards")
    token_shards.write_token_shards(docs, path, default_tokenizer(), block_ids=300)
    start = 0
    for row in token_shards.read_token_shards(spark, path).orderBy("doc_id").collect():
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert (row["start"], ids) == (start, [*library_ids(texts[row["doc_id"]]), 0])
        start += len(ids)
    path = scratch_path(spark, "test-shards")
    token_shards.write_token_shards(empty, path, default_tokenizer())
    assert token_shards.read_token_shards(spark, path).count() == 0


def test_words_encoded_apart_equal_the_whole_text():
    """Made-up strings of white space, marks, rare letters and an added token, with a memo that is soon full."""
    pieces = [" ", "  ", "\n", "\t", "a", "b'", "'s", "é", "1", "!", "\xa0", "\u3000", "\x1c", "\u0560", "word", "<|endoftext|>"]
    encoder, rng = WordIds(default_tokenizer()), np.random.default_rng(5)
    encoder.memo.size = 20
    for length in rng.integers(1, 15, 3000):
        text = "".join(rng.choice(pieces, length))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library_ids(text), repr(text)


@pytest.mark.parametrize("width", [1, 7, 16, 17, 32])
def test_packed_ids_can_be_read_from_anywhere(width):
    ids = np.random.default_rng(width).integers(0, 1 << width, 1000, np.uint64).astype("<u4")
    assert (token_shards.unpack_ids(token_shards.pack_ids(ids, width), width, 333, 901) == ids[333:901]).all()


def test_transducer_equals_library_and_decodes_its_ids(docs, empty, texts):
    rows = bpe.decode_ids(bpe.encode_texts(docs, default_tokenizer()), default_tokenizer()).collect()
    assert {r["doc_id"]: (r["ids"], r["text"]) for r in rows} == {
        i: (library_ids(t), t or "") for i, t in texts.items()}
    assert bpe.encode_texts(empty, default_tokenizer()).count() == 0


def test_streamed_words_equal_words_merged_at_once():
    machine = bpe.transducer(default_tokenizer())
    letters = np.random.default_rng(1).choice(list(b"etaoin"), 3000).astype(np.uint8).tobytes()
    chunks = [letters[i:i + 100] for i in range(0, len(letters), 100)]
    assert list(machine.stream(chunks)) == machine.merge(letters)


def test_quality_counts_equal_a_plain_count(docs, texts):
    for row in quality_rules.apply_rules(docs).collect():
        text = texts[row["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = list(zip(words, words[1:], words[2:]))
        many = Counter(triples)
        covered = {i + k for i, t in enumerate(triples) if many[t] > 1 for k in range(3)}
        counts = row["quality"]["counts"]
        assert (counts["n_words"], counts["word_chars"], counts["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(covered))
        assert row["quality"]["base_failed"] == (len(words) < 50 or 2 * len(covered) > len(words))


def test_common_lines_go_from_every_document(docs, empty, texts):
    def key(line: str) -> str:
        return line.strip(" \t\n\x0b\f\r").lower()

    holders = Counter(k for t in texts.values() for k in {key(line) for line in (t or "").split("\n")})
    found = {r["doc_id"]: (r["kept_text"], r["n_dropped"], r["shard"]) for r in line_dedup.drop_common_lines(docs).collect()}
    assert sum(n for _, n, _ in found.values()) >= 12
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if not key(line) or holders[key(line)] < 10]
        assert found[i] == ("\n".join(kept), len(lines) - len(kept), "kept")
    assert line_dedup.drop_common_lines(empty).count() == 0


def test_very_common_line_is_looked_up_in_many_tasks(spark, monkeypatch):
    limit = 64

    class FewKeys(line_dedup.PerfectHash):
        def __call__(self, keys):
            assert len(keys) <= 2 * limit
            return line_dedup.PerfectHash.__call__(self, keys)

    monkeypatch.setattr(line_dedup, "PerfectHash", FewKeys)
    monkeypatch.setattr(line_dedup, "PROBE_LINES", limit, raising=False)
    docs = spark.createDataFrame([(i, "common\n" * 200 + f"own {i}") for i in range(12)], "doc_id long, text string")
    rows = line_dedup.drop_common_lines(docs).collect()
    assert {(r["kept_text"], r["n_dropped"]) for r in rows} == {(f"own {i}", 200) for i in range(12)}


def test_perfect_hash_numbers_all_keys():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 20_000).astype(np.uint64))
    assert sorted(line_dedup.PerfectHash.build(keys)(keys)) == list(range(len(keys)))


def test_repeated_passages_equal_a_window_by_window_search(docs, empty, texts):
    length = 100
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(d[p:p + length] for d in data.values() for p in range(len(d) - length + 1))
    for row in passage_dedup.remove_repeated_passages(docs, length).collect():
        own, gone = data[row["doc_id"]], set()
        for p in range(len(own) - length + 1):
            if seen[own[p:p + length]] > 1:
                gone.update(range(p, p + length))
        assert bytes(row["cut"]["kept"]) == bytes(b for p, b in enumerate(own) if p not in gone)
        assert row["cut"]["n_spans"] == sum(p - 1 not in gone for p in gone)
    assert passage_dedup.remove_repeated_passages(empty).count() == 0


def test_crowded_runs_are_split_without_losing_windows():
    text = prose(5, 400).encode()
    parts = list(passage_dedup.split_further(text, 100))
    assert [first for _, first, _ in parts] == np.cumsum([0, *(n for *_, n in parts)])[:-1].tolist()
    assert sum(n for *_, n in parts) == len(text) - 99


def test_passage_of_very_many_documents_is_never_sorted_at_once(spark, monkeypatch):
    """Invented texts around one passage; every two of them go on alike for some words after it."""
    length, limit, find = 100, 1 << 11, passage_dedup.repeated_windows
    passage = prose(99, 60)
    data = {i: (prose(1000 + i, 20) + passage + prose(5000 + i // 2, 12) + prose(9000 + i, 20)).encode() for i in range(300)}

    def find_in_few(texts, length):
        assert sum(map(len, texts)) <= 8 * limit
        return find(texts, length)

    monkeypatch.setattr(passage_dedup, "repeated_windows", find_in_few)
    monkeypatch.setattr(passage_dedup, "SORT_BYTES", limit)
    monkeypatch.setattr(passage_dedup, "CROWDED_BYTES", limit)
    docs = spark.createDataFrame([(i, d.decode()) for i, d in data.items()], "doc_id long, text string").repartition(3)
    seen = Counter(d[p:p + length] for d in data.values() for p in range(len(d) - length + 1))
    for row in passage_dedup.remove_repeated_passages(docs, length).collect():
        own = data[row["doc_id"]]
        gone = {q for p in range(len(own) - length + 1) if seen[own[p:p + length]] > 1 for q in range(p, p + length)}
        assert bytes(row["cut"]["kept"]) == bytes(b for p, b in enumerate(own) if p not in gone)


def test_suffix_order_equals_sorted_suffixes():
    rng = np.random.default_rng(4)
    for size in (1, 2, 30, 300):
        text = rng.choice(list(b"ab\x00\xff"), size).astype(np.uint8).tobytes()
        assert passage_dedup.suffix_order(text, size).tolist() == sorted(range(size), key=lambda i: text[i:])


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs, empty, texts):
    prints = {i: simhash.fingerprint(t) & (2 ** 64 - 1) for i, t in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        for i, a in prints.items():
            group[i] = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 3)
    rows = simhash.group_near_duplicates(docs).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    twice = docs.union(docs.filter("doc_id < 5"))
    kept = simhash.drop_near_duplicates(twice)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))
    assert simhash.group_near_duplicates(empty).count() == 0


def test_near_duplicates_do_not_depend_on_ids(spark):
    """Invented texts: unrelated ones under one id, and near copies that have no id."""
    a, b, c = (prose(i, 400) for i in (1, 2, 3))
    near = next(t for t in (f"{c} {word}" for word in WORDS) if 0 < (simhash.fingerprint(t) ^ simhash.fingerprint(c)).bit_count() <= 3)
    docs = spark.createDataFrame([(1, a), (1, b), (2, b), (None, c), (None, near)], "doc_id long, text string")
    kept = [(r["doc_id"], r["text"]) for r in simhash.drop_near_duplicates(docs).collect()]
    assert len(kept) == 3 and {(1, a), (1, b)} < set(kept) and {(None, c), (None, near)} & set(kept)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 40).select((F.col("id") + 1).alias("a"), F.col("id").alias("b"))
    found = components.connected_components(links).collect()
    assert {r["component"] for r in found} == {1} and len(found) == 40


def test_packing_places_every_piece_without_gaps(docs, empty, texts):
    rows = packing.pack_documents(docs, default_tokenizer(), capacity=256).collect()
    sequences: dict[int, list] = {}
    pieces: dict[int, dict[int, bytes]] = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], {})[r["piece"]] = r["ids"]
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([n for _, n in places])
        assert [a for a, _ in places] == [0, *ends[:-1]] and ends[-1] <= 256
    for i, text in texts.items():
        ids = b"".join(pieces[i][k] for k in sorted(pieces[i]))
        assert np.frombuffer(ids, "<u4").tolist() == [*library_ids(text), 2]
    assert len(sequences) <= 1.05 * sum(r["length"] for r in rows) / 256 + 1
    assert packing.pack_documents(empty, default_tokenizer()).count() == 0


def test_shards_number_their_rows_and_grow_into_the_new_one(spark):
    rows = sharding.assign_shards(spark.range(2000).select(F.col("id").alias("doc_id")), 16).collect()
    for shard in range(16):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    moved = [r for r in rows if r["grown_shard"] != r["shard"]]
    assert {r["grown_shard"] for r in moved} == {16} and 60 < len(moved) < 180


def test_neighbours_have_high_recall_and_exact_scores(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(600, 16)).astype(np.float32)
    vectors[300:340] = vectors[7]                       # a vector that many rows share
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(table, "vec_id % 20 = 0", k=10).collect()
    exact, hits = vectors.astype(np.float64), 0
    for q in range(0, 600, 20):
        own = sorted((r for r in found if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, 11))
        scores = exact @ exact[q]
        scores[q] = -np.inf
        best = set(np.lexsort((np.arange(600), -scores.round(9)))[:10].tolist())
        hits += len(best & {r["vec_id"] for r in own})
        assert all(abs(r["score"] - scores[r["vec_id"]]) < 1e-9 for r in own)
    assert hits >= 0.9 * 300
    assert nearest.nearest_neighbours(table.limit(0), "true").count() == 0


def test_classifier_separates_prose_from_noise(spark):
    noise = np.random.default_rng(6)
    rows = [(i, prose(i, 80), 1) if i % 4 else (i, "".join(noise.choice(list("#$%&XQZ |"), 300)), 0) for i in range(400)]
    table = spark.createDataFrame([*rows, (1000, None, 0), (1001, "", None)], "doc_id long, text string, quality int")
    labels = table.select("doc_id", "quality")
    model = quality_classifier.train(table.filter("doc_id % 3 > 0"), labels.filter("doc_id % 3 > 0"))
    scored = table.withColumn("score", quality_classifier.score_of(F.col("text"), model)).collect()
    assert all(0 <= r["score"] <= 1 for r in scored)
    held_out = [r for r in scored if r["doc_id"] < 400 and r["doc_id"] % 3 == 0]
    assert np.mean([(r["score"] >= 0.7) == (r["quality"] == 1) for r in held_out]) > 0.97


def test_all_documents_stay_without_trusted_texts(spark, docs):
    for rows in [], [(1, 0), (2, None)], [(-1, 1)]:
        folder = scratch_path(spark, "test-labels")
        spark.createDataFrame(rows, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
        assert corpus_pipeline.keep_good_quality(spark, docs, folder).count() == docs.count()


def test_checksums_of_ids_are_unsigned_and_little_endian():
    assert zlib.crc32(word_ids(default_tokenizer()).encode("a b")) == zlib.crc32(
        np.array(library_ids("a b"), "<u4").tobytes())


# --------------------------------------------------------------------------- pipeline

@pytest.fixture(scope="module")
def named_docs(spark, texts):
    """``cut``, ``n_lines`` and ``kept_text`` are names that operators give to their own results."""
    rows = [(i, t, 7, f"own {i}", None, -1) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, n_lines int, kept_text string, cut string, n_chars int").repartition(3)


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_common_lines, corpus_pipeline.keep_one_of_near_duplicates,
                                   corpus_pipeline.remove_repeated_passages])
def test_stages_keep_columns_that_share_a_name_with_results(spark, named_docs, texts, stage):
    found = stage(spark, named_docs, "").collect()
    assert found and found[0].__fields__ == named_docs.columns
    for r in found:
        assert (r["n_lines"], r["kept_text"], r["cut"]) == (7, f"own {r['doc_id']}", None)
        assert stage is corpus_pipeline.keep_one_of_near_duplicates or r["n_chars"] == len(r["text"])
    assert stage(spark, named_docs.limit(0), "").count() == 0


def test_texts_pass_one_python_worker_when_passages_go(spark, named_docs):
    """Each further one would hold memory on every core for as long as the executor lives."""
    plan = corpus_pipeline.remove_repeated_passages(spark, named_docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_pipeline_packs_what_every_stage_kept(spark, named_docs, texts):
    """Without labels the first stage keeps all; each stage here works on what the one before it returned."""
    folder = scratch_path(spark, "test-corpus")
    named_docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    docs = named_docs
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, folder)
    kept = {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
    pieces: dict[int, dict] = {}
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces.setdefault(r["doc_id"], {})[r["piece"]] = r["ids"]
    ids = {i: np.frombuffer(b"".join(p[k] for k in sorted(p)), "<u4").tolist() for i, p in pieces.items()}
    assert ids == {i: [*library_ids(t), 2] for i, t in kept.items()} and 0 < len(kept) < len(texts)


def test_best_fit_places_equal_a_plain_search():
    rng = np.random.default_rng(3)
    for _ in range(50):
        lengths = rng.integers(1, 21, rng.integers(1, 60)).tolist()
        gaps: list[int] = []
        for n in sorted(lengths, reverse=True):
            fitting = [g for g in gaps if g >= n]
            gap = min(fitting) if fitting else 20
            if fitting:
                gaps.remove(gap)
            gaps.append(gap - n)
        runs = packing.place_classes(Counter(lengths), 20)
        assert max(first + -(-n // each) for _, _, n, each, first, _ in runs) == len(gaps)


def test_shards_equal_a_plain_jump_hash(spark):
    """The published loop, over the same 64-bit hash of the key."""
    def jump(key: int, shards: int) -> int:
        b, j = -1, 0
        while j < shards:
            b, key = j, (key * 2862933555777941757 + 1) % 2 ** 64
            j = int((b + 1) * (2 ** 31 / ((key >> 33) + 1)))
        return b

    docs = spark.createDataFrame([(i, 1, "x") for i in [*range(500), None, None]], "doc_id long, slot int, shard string")
    rows = sharding.assign_shards(docs, 16).withColumn("h", F.xxhash64("doc_id")).collect()
    assert len(rows) == 502
    assert all((r["shard"], r["grown_shard"]) == (jump(r["h"] % 2 ** 64, 16), jump(r["h"] % 2 ** 64, 17)) for r in rows)
    assert sharding.assign_shards(docs.limit(0), 16).count() == 0


def test_pipeline_drops_what_the_classifier_rejects(spark):
    """Made-up prose and noise; a column ``name`` of the documents stays, and a repeated good row stays twice."""
    noise = np.random.default_rng(6)
    rows = [(i, prose(i, 80) if i % 4 else "".join(noise.choice(list("#$%&XQZ |"), 300)), "n") for i in range(200)]
    docs = spark.createDataFrame([*rows, rows[1], (None, rows[2][1], "n")], "doc_id long, text string, name string")
    folder = scratch_path(spark, "test-labels")
    docs.select("doc_id", (F.col("doc_id") % 4 > 0).cast("int").alias("quality")).write.parquet(f"{folder}/labels.parquet")
    kept = corpus_pipeline.keep_good_quality(spark, docs, folder)
    found = Counter(r["doc_id"] for r in kept.collect())
    assert kept.columns == docs.columns and found == Counter([*(i for i in range(200) if i % 4), 1, None])
