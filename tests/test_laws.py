"""Queries without an exact SQL statement, checked against brute force or their laws."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import cleaning as C
from marketlens.operators import features as FE
from marketlens.operators import modeling as M
from marketlens.plans import analysis as PA
from marketlens.plans import cleaning as PC
from marketlens.plans import modeling as PM
from marketlens.plans.features import encode_categories
from marketlens.sources.tables import MarketTables

from compare import assert_same_rows, rows_of_duck, rows_of_spark


def vincenty_km(lat1, lon1, lat2, lon2):
    """Inverse geodesic on the WGS-84 ellipsoid by Vincenty's iteration, as an independent check."""
    a, f = 6378137.0, 1 / 298.257223563
    b = (1 - f) * a
    if lat1 == lat2 and lon1 == lon2:
        return 0.0
    L = math.radians(lon2 - lon1)
    U1, U2 = math.atan((1 - f) * math.tan(math.radians(lat1))), math.atan((1 - f) * math.tan(math.radians(lat2)))
    sinU1, cosU1, sinU2, cosU2 = math.sin(U1), math.cos(U1), math.sin(U2), math.cos(U2)
    lam = L
    for _ in range(200):
        sinl, cosl = math.sin(lam), math.cos(lam)
        sin_s = math.hypot(cosU2 * sinl, cosU1 * sinU2 - sinU1 * cosU2 * cosl)
        cos_s = sinU1 * sinU2 + cosU1 * cosU2 * cosl
        sigma = math.atan2(sin_s, cos_s)
        sin_a = cosU1 * cosU2 * sinl / sin_s
        cos2a = 1 - sin_a ** 2
        cos2sm = cos_s - 2 * sinU1 * sinU2 / cos2a if cos2a else 0.0
        Cc = f / 16 * cos2a * (4 + f * (4 - 3 * cos2a))
        prev = lam
        lam = L + (1 - Cc) * f * sin_a * (sigma + Cc * sin_s * (cos2sm + Cc * cos_s * (-1 + 2 * cos2sm ** 2)))
        if abs(lam - prev) < 1e-12:
            break
    u2 = cos2a * (a * a - b * b) / (b * b)
    A = 1 + u2 / 16384 * (4096 + u2 * (-768 + u2 * (320 - 175 * u2)))
    B = u2 / 1024 * (256 + u2 * (-128 + u2 * (74 - 47 * u2)))
    ds = B * sin_s * (cos2sm + B / 4 * (cos_s * (-1 + 2 * cos2sm ** 2)
                                        - B / 6 * cos2sm * (-3 + 4 * sin_s ** 2) * (-3 + 4 * cos2sm ** 2)))
    return b * A * (sigma - ds) / 1000.0


def test_validated_geolocation_matches_brute_force(spark, sf_dir):
    t = MarketTables(spark, sf_dir)
    matched = C.city_distance(C.match_cities(C.clean_geolocation(t.geolocation), t.cities)).collect()
    assert matched
    kept, exact_of = set(), {}
    for r in matched:
        exact = vincenty_km(r.geolocation_lat, r.geolocation_lng, r.latitude, r.longitude)
        assert abs(r.distance_km - exact) <= max(0.001, 1e-3 * exact)
        key = (r.geolocation_zip_code_prefix, r.geolocation_lat, r.geolocation_lng, r.latitude, r.longitude)
        exact_of[key] = exact
        if abs(exact - 10) > 0.001 and exact <= 10:
            kept.add(key)
    got = {(r.geolocation_zip_code_prefix, r.geolocation_lat, r.geolocation_lng, r.latitude, r.longitude)
           for r in C.validated_geolocation(t.geolocation, t.cities).collect()}
    assert kept <= got
    assert all(exact_of[k] <= 10.001 for k in got)


def test_exact_high_installment_flag_matches_sql(spark, sf_dir, duck):
    t = MarketTables(spark, sf_dir)
    out = FE.high_installment_flag(C.clean_payments(t.payments), relative_error=0)
    assert_same_rows(rows_of_spark(out), rows_of_duck(duck, FE.HIGH_INSTALLMENT_FLAG_EXACT_SQL))


def test_approximate_quartiles_within_rank_error(spark, sf_dir):
    t = MarketTables(spark, sf_dir)
    clean = FE.payment_installment_features(C.clean_payments(t.payments))
    bounds = {r.column_name: r for r in FE.iqr_bounds(clean, ["installment_value", "payment_installments"],
                                                      relative_error=0.05).collect()}
    for col in ("installment_value", "payment_installments"):
        values = np.sort(np.array([float(r[0]) for r in clean.select(col).collect()]))
        n = len(values)
        for q, p in ((bounds[col].q1, 0.25), (bounds[col].q3, 0.75)):
            lo, hi = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right")
            assert lo <= p * n + 0.05 * n and hi >= p * n - 0.05 * n
        b = bounds[col]
        assert b.lower == pytest.approx(b.q1 - 1.5 * (b.q3 - b.q1))


def test_approximate_state_answers(spark, sf_dir):
    for r in PA.approx_buyers_by_state(spark, sf_dir).collect():
        assert abs(r.approx_people - r.exact_people) <= max(0.1 * r.exact_people, 2 if r.exact_people < 20 else 0)
    rows = PA.approx_delivery_quantiles_by_state(spark, sf_dir).collect()
    assert rows and all(r.p50 <= r.p90 for r in rows)


def test_review_density_matches_numpy(spark, sf_dir):
    averages = {}
    for r in PA.buyer_review_average(spark, sf_dir).collect():
        averages.setdefault(r.is_repeat_buyer, []).append(r.avg_review_score)
    dens = PA.review_density(spark, sf_dir).collect()
    for g, xs in averages.items():
        xs = np.array(xs)
        if len(xs) < 2 or xs.std(ddof=1) == 0:
            assert not [d for d in dens if d.is_repeat_buyer == g]
            continue
        h = xs.std(ddof=1) * len(xs) ** -0.2
        grid = np.linspace(xs.min() - 3 * h, xs.max() + 3 * h, 200)
        want = np.exp(-0.5 * ((grid[:, None] - xs[None, :]) / h) ** 2).sum(1) / (len(xs) * h * math.sqrt(2 * math.pi))
        got = sorted((d.point, d.x, d.density) for d in dens if d.is_repeat_buyer == g)
        assert np.allclose([x for _, x, _ in got], grid) and np.allclose([v for _, _, v in got], want)


def test_stratified_split_counts(spark, sf_dir):
    split = PM.stratified_split(spark, sf_dir)
    for (label,) in split.select("is_repeat_buyer").distinct().collect():
        rows = split.filter(F.col("is_repeat_buyer") == label)
        n = rows.count()
        train = math.floor(0.7 * n)
        counts = {r.split: r["count"] for r in rows.groupBy("split").count().collect()}
        assert counts.get("train", 0) == train and counts.get("test", 0) == (n - train) // 2


def test_in_sample_logistic_matches_newton(spark, sf_dir):
    t = MarketTables(spark, sf_dir)
    rows = M.summary_rows(t.orders, t.customers, t.items, t.payments)
    model = M.fit_in_sample_logistic(rows)
    data = np.array([[r[c] for c in M.SUMMARY_FEATURES] + [r[M.LABEL]] for r in rows.collect()], dtype=float)
    X = np.hstack([np.ones((len(data), 1)), data[:, :-1]])
    y = data[:, -1]
    beta = np.zeros(X.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-X @ beta))
        step = np.linalg.solve(X.T @ (X * (p * (1 - p))[:, None]), X.T @ (y - p))
        beta += step
        if np.abs(step).max() < 1e-12:
            break
    lr = model.stages[-1]
    got = np.concatenate([[lr.intercept], lr.coefficients.toArray()])
    assert np.allclose(got, beta, rtol=1e-3, atol=1e-4)


def test_small_forest_search_beats_chance_and_reloads(spark, sf_dir):
    """The search mechanics on a two-point grid; the full grid runs in the model job."""
    from pyspark.ml import PipelineModel

    from marketlens.session import scratch_path

    train = PM.training_rows(spark, sf_dir)
    model, table = M.tune_random_forest(spark, train, grid={"num_trees": (20,), "max_depth": (5, 10),
                                                            "min_instances": (1,)})
    assert table.filter("chosen").count() == 1
    held = PM.order_model_rows(spark, sf_dir).filter(F.col("split") == "test")
    scored = M.score(model, held, [F.col(M.LABEL).alias("label")])
    from marketlens.operators.stats import roc_auc

    auc = roc_auc(scored.withColumnRenamed("probability", "score")).collect()[0].roc_auc
    assert auc >= 0.55
    path = scratch_path(spark, "model-test")
    model.write().save(path)
    again = M.score(PipelineModel.load(path), held, [F.col(M.LABEL).alias("label")])
    a = sorted(r.probability for r in scored.collect())
    b = sorted(r.probability for r in again.collect())
    assert np.allclose(a, b, rtol=0, atol=1e-12)


def test_feature_tables_are_linear_in_the_data(spark, sf_dir):
    wide = PM.build_order_features(spark, sf_dir)
    assert wide.count() == wide.select("order_id").distinct().count()
    per_item = PM.build_order_category_features(spark, sf_dir)
    assert per_item.count() == per_item.select("order_id", "order_item_id").distinct().count()
    model = PM.model_table(spark, sf_dir)
    assert model.columns == ["order_id", "customer_unique_id", *M.MODEL_FEATURES, M.LABEL]
    # Orders without a review are features and training rows too.
    assert wide.filter("review_score is null").count() > 0
    # The wide table covers cleaned orders, the models learn from every delivered one.
    clean = PC.clean_orders(spark, sf_dir)
    assert wide.join(clean, "order_id", "left_anti").count() == 0
    assert model.join(clean, "order_id", "left_semi").count() == wide.na.drop(subset=M.MODEL_FEATURES).count()
    assert model.join(clean, "order_id", "left_anti").count() > 0
    assert model.count() == PM.order_model_rows(spark, sf_dir).count()


def test_one_hot_expansion_and_assembly(spark, sf_dir):
    expanded = PM.expand_one_hot(spark, sf_dir)
    assert expanded.count() == encode_categories(spark, sf_dir).count()
    ohe = [c for c in expanded.columns if c.startswith("category_ohe_")]
    assert ohe and all(abs(sum(r[c] for c in ohe) - 1.0) < 1e-12 for r in expanded.select(*ohe).collect())
    assembled = PM.assemble_features(spark, sf_dir)
    widths = {r.features.size for r in assembled.select("features").collect()}
    assert widths == {len(M.ASSEMBLED_NUMERIC) + len(ohe)}


def test_correlations_match_numpy(spark, sf_dir):
    wide = PM.build_order_category_features(spark, sf_dir)
    cols = PM.TARGET_CORRELATION_COLUMNS
    data = [[None if r[c] is None else float(r[c]) for c in cols] for r in wide.select(*cols).collect()]
    got = {r.feature: r.correlation for r in PM.target_correlation(spark, sf_dir).collect()}
    for i, c in enumerate(cols):
        pairs = np.array([(row[i], row[-1]) for row in data if row[i] is not None and row[-1] is not None])
        if pairs[:, 0].std() == 0:
            assert got[c] is None
        else:
            assert got[c] == pytest.approx(np.corrcoef(pairs[:, 0], pairs[:, 1])[0, 1], abs=1e-9)
    matrix = {(r.row_feature, r.column_feature): r.correlation
              for r in PM.feature_correlation_matrix(spark, sf_dir).collect()}
    rows = PM.assemble_features(spark, sf_dir).select("features", M.LABEL).collect()
    values = np.array([[*r.features.toArray(), r[M.LABEL]] for r in rows])
    names = list(dict.fromkeys(a for a, _ in matrix))
    assert len(names) == values.shape[1] and len(matrix) == len(names) ** 2
    varied = [i for i in range(len(names)) if values[:, i].std() > 0]
    expected = np.corrcoef(values[:, varied], rowvar=False)
    got = np.array([[matrix[(names[i], names[j])] for j in varied] for i in varied], float)
    assert np.allclose(got, expected, atol=1e-9)
