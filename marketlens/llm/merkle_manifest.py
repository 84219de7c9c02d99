"""Merkle manifest of a table: one digest for all of it, and a short proof for every row.

Rows are the leaves of one tree per group, in the order of a key. Every ``FANOUT`` consecutive nodes
become the digest of their digests until one is left, and the groups' roots, ordered by group, are the leaves of the tree above
them. Whoever trusts the root can check a row with its leaf and the siblings on its way up.

Proofs are made in blocks of consecutive leaves (an octopus multiproof). A block
derives all nodes that lie inside it. What it misses are the siblings of the nodes above it, a few for each
level: their coordinates are listed once for the whole block, fetched in one join, and shared by the proofs
of all its rows. So no task holds more than a block, whatever the size of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import scratch_path

FANOUT = 8
#: Levels of the tree inside a block, so a block has ``FANOUT ** BLOCK_LEVELS`` leaves.
BLOCK_LEVELS = 4
#: The tree of the groups' roots; names of other trees are never empty.
TOP = ""
DIGEST_LENGTH = 64
PROOF_SCHEMA = ("key long, leaf string, subroot string, root string, places array<int>, siblings array<string>, "
                "folded_root string")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the columns in hexadecimal; each adds its length in bytes, ``:`` and its value, or ``-`` if null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-"))
             for c in columns]
    return F.sha2(F.concat(*parts), 256)


def height(size: int) -> int:
    """Levels above the leaves of a tree with ``size`` of them."""
    levels = 0
    while FANOUT ** levels < size:
        levels += 1
    return levels


def raise_level(nodes: list[str]) -> list[str]:
    return [digest("".join(nodes[i:i + FANOUT])) for i in range(0, len(nodes), FANOUT)]


def fold(leaf: str, places: list[int], siblings: list[str]) -> str:
    """The root that follows from a leaf, its place in the run of each level, and the other digests of that run."""
    for place, others in zip(places, siblings):
        cut = place * DIGEST_LENGTH
        leaf = digest(others[:cut] + leaf + others[cut:])
    return leaf


def number_in_order(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``index``, the place of a row in its ``tree`` from 0, and the tree's ``size``.

    Rows are sorted by ranges, so that a tree of any size is spread over many tasks.
    """
    path = scratch_path(rows.sparkSession, "manifest")
    (rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
     .withColumn("at", F.monotonically_increasing_id()).write.parquet(path))
    rows = rows.sparkSession.read.parquet(path).withColumn("piece", F.shiftright("at", 33))
    pieces = rows.groupBy("tree", "piece").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    pieces = pieces.select("tree", "piece", (F.sum("n").over(whole.orderBy("piece")) - F.col("n") - F.col("first")).alias("shift"),
                           F.sum("n").over(whole).alias("size"))
    return (rows.join(pieces, ["tree", "piece"]).withColumn("index", F.col("at") + F.col("shift"))
            .drop("at", "piece", "shift"))


def higher_levels(nodes: DataFrame, level: int) -> DataFrame:
    """``tree, size, level, index, digest`` of the given nodes of ``level`` and of all levels above them."""
    spark, found = nodes.sparkSession, []
    largest = nodes.agg(F.max("size")).first()[0] or 0
    while True:
        path = scratch_path(spark, "manifest")
        nodes.select("tree", "size", F.lit(level).alias("level"), "index", "digest").write.parquet(path)
        found.append(spark.read.parquet(path))
        if FANOUT ** level >= largest:
            return reduce(DataFrame.union, found)
        run = F.array_sort(F.collect_list(F.struct("index", "digest")))
        nodes = (found[-1].filter(F.col("size") > FANOUT ** level)
                 .groupBy("tree", "size", F.floor(F.col("index") / FANOUT).alias("index"))
                 .agg(F.sha2(F.array_join(F.transform(run, lambda r: r["digest"]), ""), 256).alias("digest")))
        level += 1


def missing_nodes(tree: str, level: int, index: int, size: int) -> list[tuple[str, int, int]]:
    """Coordinates of the siblings of the node at ``index`` of ``level`` and of all nodes above it."""
    found = []
    for up in range(level, height(size)):
        first, nodes = index // FANOUT * FANOUT, -(-size // FANOUT ** up)
        found += [(tree, up, i) for i in range(first, min(first + FANOUT, nodes)) if i != index]
        index //= FANOUT
    return found


def _pack(rows: pa.Table, block_levels: int) -> pa.Table:
    """One block of leaves in order, with the node above it."""
    rows = rows.sort_by("index")
    leaves, size = rows["leaf"].to_pylist(), rows["size"][0].as_py()
    nodes = leaves
    for _ in range(min(block_levels, height(size))):
        nodes = raise_level(nodes)
    return pa.table({"tree": [rows["tree"][0].as_py()], "size": [size], "block": [rows["block"][0].as_py()],
                     "keys": pa.array([rows["key"].to_pylist()], pa.list_(pa.int64())), "leaves": [leaves],
                     "claims": pa.array([rows["claim"].to_pylist()], pa.list_(pa.string())), "digest": nodes})


def _missing(batches: Iterator[pa.RecordBatch], block_levels: int) -> Iterator[pa.RecordBatch]:
    """What each block needs from outside, in its own tree and in the tree of roots."""
    for batch in batches:
        rows = []
        for r in batch.to_pylist():
            needed = missing_nodes(r["tree"], min(block_levels, height(r["size"])), r["block"], r["size"])
            needed += missing_nodes(TOP, 0, r["rank"], r["trees"])
            rows += [(r["tree"], r["block"], *n) for n in needed]
        names = ["of_tree", "of_block", "tree", "level", "index"]
        types = [pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * 5, types)], names)


def _expand(batches: Iterator[pa.RecordBatch], block_levels: int) -> Iterator[pa.RecordBatch]:
    """The proofs of all rows of each block."""
    for batch in batches:
        for [block] in (batch.slice(i, 1).to_pylist() for i in range(len(batch))):
            levels = [block["leaves"]]
            for _ in range(min(block_levels, height(block["size"]))):
                levels.append(raise_level(levels[-1]))
            fetched: dict[tuple[bool, int], list[tuple[int, str]]] = {}
            for node in block["fetched"] or []:
                fetched.setdefault((node["tree"] == TOP, node["level"]), []).append((node["index"], node["digest"]))

            def path(top: bool, level: int, index: int, size: int) -> tuple[list[int], list[str]]:
                places, siblings = [], []
                for up in range(level, height(size)):
                    places.append(index % FANOUT)
                    siblings.append("".join(d for _, d in sorted(fetched.get((top, up), []))))
                    index //= FANOUT
                return places, siblings

            above = path(False, len(levels) - 1, block["block"], block["size"])
            subroot = fold(levels[-1][0], *above)
            over = path(True, 0, block["rank"], block["trees"])
            root, shared = fold(subroot, *over), (above[0] + over[0], above[1] + over[1])
            runs = [["".join(nodes[i:i + FANOUT]) for i in range(0, len(nodes), FANOUT)] for nodes in levels[:-1]]
            rows = []
            for i, (key, leaf, claim) in enumerate(zip(block["keys"], block["leaves"], block["claims"])):
                places, siblings = [], []
                for run in runs:
                    i, place = divmod(i, FANOUT)
                    cut = place * DIGEST_LENGTH
                    places.append(place)
                    siblings.append(run[i][:cut] + run[i][cut + DIGEST_LENGTH:])
                places, siblings = places + shared[0], siblings + shared[1]
                rows.append((key, leaf, subroot, root, places, siblings, fold(claim or leaf, places, siblings)))
            for start in range(0, len(rows), 1000):
                types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.string()), pa.string()]
                names = ["key", "leaf", "subroot", "root", "places", "siblings", "folded_root"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows[start:start + 1000]), types)], names)


def prove_rows(docs: DataFrame, leaf: Column, claim: Column | None = None, group_column: str = "lang",
               key_column: str = "doc_id", block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """The proof of every row of ``docs``: ``key, leaf, subroot, root, places, siblings, folded_root``.

    ``leaf`` is the digest of a row. ``siblings`` has one text per level: the other digests of the run, from left to
    right; ``places`` says where the row's own one goes. ``claim`` is a digest to check instead of the
    leaf, where it isn't null; ``folded_root`` follows from it and equals ``root`` only if the claim is true.
    Null keys and the null group come first. Rows that share a key are ordered by leaf. An empty table has no proofs.
    """
    def pack(rows: pa.Table) -> pa.Table:
        return _pack(rows, block_levels)

    spark = docs.sparkSession
    base = scratch_path(spark, "manifest")
    # A mark before the name keeps the null group apart from an empty name, and both apart from the tree of roots.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("-"))
    claim = F.lit(None).cast("string") if claim is None else claim
    (docs.select(tree.alias("tree"), F.col(key_column).cast("long").alias("key"), leaf.alias("leaf"), claim.alias("claim"))
     .write.parquet(f"{base}/leaves"))
    rows = number_in_order(spark.read.parquet(f"{base}/leaves"), ["key", "leaf"])
    (rows.withColumn("block", F.floor(F.col("index") / FANOUT ** block_levels))
     .groupBy("tree", "block").applyInArrow(pack, "tree string, size long, block long, keys array<long>, "
                                            "leaves array<string>, claims array<string>, digest string")
     .write.parquet(f"{base}/blocks"))
    blocks = spark.read.parquet(f"{base}/blocks")
    tops = blocks.select("tree", "size", F.col("block").alias("index"), "digest")
    # Trees that end inside their only block have their root there.
    low = F.col("size") <= FANOUT ** block_levels
    nodes = higher_levels(tops.filter(~low), block_levels)
    roots = (nodes.filter((F.col("index") == 0) & (F.pow(F.lit(FANOUT), F.col("level")) >= F.col("size")))
             .select("tree", "digest").union(tops.filter(low).select("tree", "digest")))
    ranked = number_in_order(roots.select(F.lit(TOP).alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    nodes = nodes.union(higher_levels(ranked.select("tree", "size", "index", "digest"), 0))
    places = ranked.select(F.col("name").alias("tree"), F.col("index").alias("rank"), F.col("size").alias("trees"))
    wanted = (blocks.select("tree", "size", "block").join(places, "tree")
              .mapInArrow(partial(_missing, block_levels=block_levels), "of_tree string, of_block long, tree string, level int, index long"))
    fetched = (wanted.join(nodes, ["tree", "level", "index"])
               .groupBy(F.col("of_tree").alias("tree"), F.col("of_block").alias("block"))
               .agg(F.collect_list(F.struct("tree", "level", "index", "digest")).alias("fetched")))
    return (blocks.drop("digest").join(places, "tree").join(fetched, ["tree", "block"], "left")
            .mapInArrow(partial(_expand, block_levels=block_levels), PROOF_SCHEMA))
