"""Rules of the person split, forests that grow by parts, and stage folders that follow their inputs."""

from __future__ import annotations

import shutil
from threading import Event
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from marketlens.operators import forest
from marketlens.operators import modeling as M
from marketlens.plans import jobs as PJ
from marketlens.plans import modeling as PM
from marketlens.plans.modeling import work_dir
from marketlens.session import ensure_checkpoint_dir, materialize, scratch_path
from marketlens.sources.sinks import load_model, persist_model


def test_seventy_percent_of_ninety_is_sixty_three(spark):
    people = spark.range(90).select(F.col("id").cast("string").alias("customer_unique_id"), F.lit(0).alias(M.LABEL))
    counts = {r["split"]: r["count"] for r in M.stratified_split(people).groupBy("split").count().collect()}
    assert counts == {"train": 63, "test": 13, "validation": 14}


def test_parts_of_a_forest_predict_like_forests_of_their_own(spark):
    """Invented rows whose label depends on three columns and some noise."""
    u = [F.rand(seed=i) for i in range(4)]
    rows = materialize(spark.range(600).select(*[c.alias(f"x{i}") for i, c in enumerate(u)], F.lit(1.0).alias("weight"))
                       .withColumn(M.LABEL, (F.col("x0") + F.col("x1") * F.col("x2") + F.col("x3") / 3 > 0.9).cast("int")))
    rows = VectorAssembler(inputCols=["x0", "x1", "x2"], outputCol="features").transform(rows)
    rf = RandomForestClassifier(labelCol=M.LABEL, weightCol="weight", maxDepth=8, numTrees=9, seed=1, featureSubsetStrategy="all")
    found = M.grown_forest_accuracy(rows, rows, rf, [4, 9], [0, 2, 8])
    assert found[4, 0] == found[9, 0] < found[9, 2] < found[9, 8]
    for size, depth in [(9, 8), (9, 2), (4, 8), (4, 2)]:
        # Where every split looks at all features, chance only picks the rows of a tree.
        alone = rf.copy({rf.maxDepth: depth, rf.numTrees: size}).fit(rows).transform(rows)
        share = alone.agg(F.avg((F.col("prediction") == F.col(M.LABEL)).cast("double"))).first()[0]
        assert found[size, depth] == pytest.approx(share, abs=0.0 if size == 9 else 0.05)


def test_saved_model_loads_in_another_session(spark):
    rows = spark.range(20).select(F.col("id").cast("double").alias("x"), (F.col("id") > 9).cast("int").alias(M.LABEL))
    model = M.fit_in_sample_logistic(rows.withColumn("x", F.col("x") % 13), ["x"])
    path, run_id = scratch_path(spark, "models-test"), "2024-01-01T00.00.00.000Z"
    persist_model(model, path, run_id)
    fresh = spark.newSession()
    again = load_model(fresh, path, run_id).transform(fresh.range(20).select(F.col("id").cast("double").alias("x")))
    before = model.transform(spark.range(20).select(F.col("id").cast("double").alias("x")))
    assert [r.probability for r in again.collect()] == [r.probability for r in before.collect()]
    with pytest.raises(Exception, match="already exists"):
        persist_model(model, path, run_id)
    with pytest.raises(Exception, match="does not exist"):
        load_model(fresh, path, "2030-01-01T00.00.00.000Z")


def test_a_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(master="spark://node:7077", getConf=dict, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context))


def test_stage_folder_changes_with_the_inputs(spark, small_dir, tmp_path):
    shutil.copy(f"{small_dir}/sellers.parquet", tmp_path / "sellers.parquet")
    first = work_dir(spark, str(tmp_path))
    assert work_dir(spark, str(tmp_path)) == first
    shutil.copy(f"{small_dir}/products.parquet", tmp_path / "products.parquet")
    assert work_dir(spark, str(tmp_path)) != first


def test_forest_from_counted_cells_judges_like_one_from_rows(spark):
    """Invented rows, each eight times: counted cells are as many as without copies, and the whole grid is searched on them."""
    u = [F.floor(F.rand(seed=i) * 40) for i in range(3)]
    once = materialize(spark.range(1500).select(*[c.cast("double").alias(f"x{i}") for i, c in enumerate(u)], (F.col("id") % 5).alias("fold"), F.lit(1.0).alias("weight"))
                       .withColumn(M.LABEL, (F.col("x0") + F.col("x1") > 40).cast("int")))
    rows = once.crossJoin(spark.range(8))
    features = VectorAssembler(inputCols=["x0", "x1", "x2"], outputCol="features")
    cuts = forest.split_points(features.transform(rows), 3)
    cells = [forest.CountedCells.of(features.transform(df), cuts, M.LABEL) for df in (once, rows)]
    assert len(cells[0].count) == len(cells[1].count) and 8 * cells[0].count.sum() == cells[1].count.sum() == 12000
    model, table = M.tune_random_forest(spark, once, ["x0", "x1", "x2"])
    found = {(r["num_trees"], r["max_depth"], r["min_instances_per_node"]): r["cv_accuracy"] for r in table.collect()}
    assert len(found) == 27 and table.filter("chosen").count() == 1
    rf = RandomForestClassifier(labelCol=M.LABEL, weightCol="weight", maxDepth=10, numTrees=100, seed=1, featureSubsetStrategy="2")
    fit, held_out = (features.transform(once.filter(c)) for c in ("fold != 0", "fold = 0"))
    assert found[100, 10, 1] == pytest.approx(M.grown_forest_accuracy(fit, held_out, rf, [100], [10])[100, 10], abs=0.03)
    assert M.score(model, once, [M.LABEL]).filter(F.col("prediction") == F.col(M.LABEL)).count() > 1450


def test_tree_splits_where_the_label_changes():
    bins = np.array([[b, 7] for b in range(10)], np.uint8)
    sums = [np.where(np.arange(10) < 4, 2.0, 0.0), np.where(np.arange(10) < 4, 0.0, 3.0), np.ones(10)]
    tree = forest.Tree.grow(bins, sums, 5, 1, np.random.default_rng(0))
    assert tree.feature[0] == 0 and tree.cut[0] == 3 and len(tree.cut) == 3
    assert (tree.votes(bins, [0, 5]) / forest.ONE).round(6).tolist() == [[round(18 / 26, 6)] * 10, [0.0] * 4 + [1.0] * 6]
    whole = forest.Tree.grow(bins, sums, 5, 7, np.random.default_rng(0))
    assert len(whole.cut) == 1


def test_trees_that_differ_in_their_leaves_share_levels(monkeypatch):
    """They are the trees that grow alone, for less work."""
    rng, work, best_cuts = np.random.default_rng(3), [], forest._best_cuts
    monkeypatch.setattr(forest, "_best_cuts", lambda key, *rest: work.append(len(key)) or best_cuts(key, *rest))
    bins = rng.integers(0, forest.BINS, (3000, 3)).astype(np.uint8)
    one = bins[:, 0] + rng.integers(0, 40, 3000) > 35
    sums = [np.where(one, 0.0, 2.0), np.where(one, 3.0, 0.0), np.ones(3000)]
    together = forest.Tree.grow_each(bins, sums, 12, [1, 2, 40], np.random.default_rng(5))
    shared = sum(work)
    work.clear()
    for leaf, tree in together.items():
        alone = forest.Tree.grow(bins, sums, 12, leaf, np.random.default_rng(5))
        assert all(np.array_equal(getattr(tree, c), getattr(alone, c)) for c in ("feature", "cut", "left", "vote"))
    assert len(together[1].cut) > len(together[40].cut) and shared < 0.9 * sum(work)


def test_bins_are_looked_up_for_many_rows_at_once(spark):
    """A value at the end of a bin is still in it."""
    values = [(0.5, 3.0), (1.0, 3.5), (1.5, -1.0), (2.0, 9.0), (7.0, 3.0)]
    rows = VectorAssembler(inputCols=["a", "b"], outputCol="features").transform(spark.createDataFrame(values, "a double, b double"))
    found = rows.select("a", "b", forest.cell_of([[1.0, 2.0], [3.0]]).alias("cell"))
    assert "ArrowEvalPython" in found._jdf.queryExecution().executedPlan().toString()
    assert {(r["a"], r["b"]): divmod(r["cell"], forest.BINS) for r in found.collect()} == dict(zip(values, [(0, 0), (0, 1), (1, 0), (1, 1), (2, 0)]))


def test_persons_are_split_while_features_are_built(spark, monkeypatch):
    people = spark.createDataFrame([(f"p{i}", i % 2) for i in range(40)], f"customer_unique_id string, {M.LABEL} int")
    begun = Event()
    monkeypatch.setattr(PM, "work_dir", lambda *_: "")
    monkeypatch.setattr(PM, "_stage", lambda spark, path, build: build())
    monkeypatch.setattr(PM, "_people", lambda *_: begun.set() or people)
    monkeypatch.setattr(PM, "model_table", lambda *_: people if begun.wait(30) else None)
    rows = PM.order_model_rows(spark, "").collect()
    assert len(rows) == 40 and all((r["fold"] is None) == (r["split"] != "train") for r in rows)


def test_a_model_scores_without_waiting_for_the_other(spark, monkeypatch):
    held = spark.createDataFrame([("o", "p", "test", 1)], f"order_id string, customer_unique_id string, split string, {M.LABEL} int")
    scored = Event()
    monkeypatch.setattr(PM, "training_rows", lambda *_: None)
    monkeypatch.setattr(PM, "order_model_rows", lambda *_: held)
    monkeypatch.setattr(PM, "tune_random_forest", lambda *_: None)
    monkeypatch.setattr(PM, "tune_logistic", lambda *_: scored.wait(30))
    monkeypatch.setattr(PM, "load_latest_model", lambda spark, folder, name: name)
    monkeypatch.setattr(M, "score", lambda model, rows, keep: rows.select(*keep, F.lit(0.5).alias("probability"), F.lit(scored.is_set()).alias("prediction"))
                        if model == "logistic" else scored.set() or rows.select(*keep, F.lit(0.5).alias("probability"), F.lit(True).alias("prediction")))
    assert sorted((r["model"], r["prediction"]) for r in PM.train_repeat_buyer_models(spark, "").collect()) == [("logistic", True), ("random_forest", True)]


def test_cleaned_tables_are_written_side_by_side(spark, monkeypatch, tmp_path):
    """The first table is only done when the second one is."""
    table, second, write = spark.range(3), Event(), PJ.write_table
    monkeypatch.setattr(PJ, "MarketTables", lambda *_: None)
    monkeypatch.setattr(PJ, "clean_tables", lambda _: {"orders": table, "customers": table})
    monkeypatch.setattr(PJ, "audits", lambda _: {})
    monkeypatch.setattr(PJ, "write_table", lambda df, path: write(df, path) if ("shoppers" in path and not second.set()) or second.wait(30) else None)
    assert [r["rows"] for r in PJ.clean_marketplace_tables(spark, "", str(tmp_path)).collect()] == [3, 3]
