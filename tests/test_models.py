"""Reports, importance and summaries of trained models against plain computations."""

from __future__ import annotations

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows, rows_of_duck, rows_of_spark
from marketlens.operators import analysis as A
from marketlens.operators import cleaning as C
from marketlens.operators import features as FE
from marketlens.operators import modeling as M
from marketlens.plans import modeling as PM
from marketlens.sources.sinks import new_run_id, persist_model, write_table
from marketlens.sources.tables import MarketTables


def plain_auc(rows: list[tuple[int, float]]) -> float:
    good, bad = [p for y, p in rows if y == 1], [p for y, p in rows if y == 0]
    return sum((g > b) + (g == b) / 2 for g, b in product(good, bad)) / (len(good) * len(bad))


@pytest.fixture(scope="module")
def trained(spark, sf_dir) -> str:
    """Small searches in place of the full ones, saved where the jobs look for them."""
    train = PM.training_rows(spark, sf_dir)
    found = {"random_forest": M.tune_random_forest(spark, train, grid={"num_trees": (20,), "max_depth": (5,), "min_instances": (2,)}),
             "logistic": M.tune_logistic(spark, train, inverse_strengths=(1.0,), mixes=(0.0,))}
    for name, (model, table) in found.items():
        persist_model(model, PM._model_dir(spark, sf_dir, name), new_run_id(spark))
        write_table(table, PM._search_table(spark, sf_dir, name))
    return sf_dir


def test_every_eligible_order_is_scored_alike_twice(spark, trained):
    first, second = (sorted(map(tuple, PM.score_held_out(spark, trained).collect())) for _ in range(2))
    assert first == second and len(first) == PM.order_model_rows(spark, trained).count()
    assert all(0 <= p <= 1 and (p == 0.5 or label == (p > 0.5)) for _, p, label in first)


def test_importance_names_all_features_of_the_saved_forest(spark, trained):
    rows = PM.forest_feature_importance(spark, trained).orderBy("rank").collect()
    assert {r["feature"] for r in rows} == set(M.MODEL_FEATURES) and len({r["auc"] for r in rows}) == 1
    assert [r["importance"] for r in rows] == sorted((r["importance"] for r in rows), reverse=True)


def test_strong_penalty_loses_the_search(spark):
    """One column decides the label; under the stronger absolute penalty its coefficient is 0 and all rows score alike."""
    train = spark.range(200).select((F.col("id") % 10).cast("double").alias("x"), (F.col("id") % 10 > 4).cast("int").alias(M.LABEL),
                                    (F.floor(F.col("id") / 10) % 5).cast("int").alias("fold"), F.lit(1.0).alias("weight"))
    model, table = M.tune_logistic(spark, train, ["x"], inverse_strengths=(1e-6, 1.0), mixes=(1.0,))
    assert {(r["c"], r["cv_auc"], r["chosen"]) for r in table.collect()} == {(1e-6, 0.5, False), (1.0, 1.0, True)}
    assert model.stages[-1].coefficients[0] > 0


def test_summary_measures_follow_from_its_coefficients(spark, sf_dir):
    terms = {r["term"]: r["value"] for r in PM.in_sample_logistic_summary(spark, sf_dir).collect()}
    t = MarketTables(spark, sf_dir)
    rows = M.summary_rows(t.orders, t.customers, t.items, t.payments).collect()
    scores = [terms["intercept"] + sum(terms[c] * r[c] for c in M.SUMMARY_FEATURES) for r in rows]
    labels = [r[M.LABEL] for r in rows]
    assert terms["train_accuracy"] == pytest.approx(np.mean([(s >= 0) == (y == 1) for s, y in zip(scores, labels)]), abs=1e-3)
    assert terms["train_auc"] == pytest.approx(plain_auc(list(zip(labels, np.round(scores, 10)))), abs=1e-3)
    top = PM.top_coefficients(spark, sf_dir).orderBy("rank").collect()
    largest = sorted(M.SUMMARY_FEATURES, key=lambda c: -abs(terms[c]))
    assert [r["feature"] for r in top] == largest and all(r["coefficient"] == pytest.approx(terms[r["feature"]], rel=1e-4) for r in top)


def test_category_summary_reaches_the_smallest_loss(spark):
    rng = np.random.default_rng(4)
    x, kind = rng.normal(size=(400, 9)).round(3) * [30, 8, 4, 1, 900, 70, 1, 1, 2], rng.integers(0, 3, 400)
    y = (rng.random(400) < 1 / (1 + np.exp(-(x[:, 0] / 30 - x[:, 4] / 900 + (kind == 1))))).astype(int)
    ohe = np.eye(3)[kind]
    rows = [(*map(float, v), o.tolist(), int(k), f"k{k}", int(label)) for v, o, k, label in zip(x, ohe, kind, y)]
    names = [f"{c} double" for c in M.CATEGORY_SUMMARY_FEATURES]
    df = spark.createDataFrame(rows, ", ".join(names) + f", category_grouped_ohe array<double>, category_grouped_index int, category_grouped string, {M.LABEL} int")
    terms = {r["term"]: (r["category"], r["value"]) for r in M.category_logistic_summary(spark, df).collect()}
    design, beta = np.hstack([x / x.std(0), ohe]), np.zeros(12)
    for _ in range(50):                                # Newton steps; the category columns span the intercept
        p = 1 / (1 + np.exp(-design @ beta))
        beta += np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]), design.T @ (y - p))
    smallest = -np.mean(np.log(np.where(y == 1, p, 1 - p)))
    assert terms["log_loss"][1] == pytest.approx(smallest, abs=1e-6) and terms["category_ohe_1"][0] == "k1"
    assert len(terms) == 4 + 9 + 3


def test_installment_behaviour_matches_exact_quartiles(spark, sf_dir, duck):
    t = MarketTables(spark, sf_dir)
    flags = FE.high_installment_flag(C.clean_payments(t.payments), relative_error=0)
    behaviour = A.installment_behaviour(flags, t.orders, t.customers, FE.repeat_buyers(t.orders, t.customers, t.items))
    counts = A.installment_repeat_counts(behaviour)
    expected = rows_of_duck(duck, A.INSTALLMENT_REPEAT_COUNTS_EXACT_SQL)
    assert_same_rows(rows_of_spark(counts), expected)
    cells = {(flag, buyer): n for flag, buyer, n in expected}
    rates = {r["high_installment_flag"]: (r["total"], r["num_repeat_buyers"], r["repurchase_rate"]) for r in A.installment_repurchase_rate(behaviour).collect()}
    pivot = {r["installment"]: (r["non_repeat_buyers"], r["repeat_buyers"]) for r in A.installment_repeat_pivot(spark, counts).collect()}
    for flag, name in ((0, "Low Installment"), (1, "High Installment")):
        no, yes = cells.get((flag, 0), 0), cells.get((flag, 1), 0)
        assert pivot[name] == (no, yes) and rates[flag] == (no + yes, yes, pytest.approx(yes / (no + yes)))
