"""Hand-sized cases for the boundaries and null rules of each operator.

Every input below is made up for the test; the ids are short placeholders.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketlens.operators import analysis as A
from marketlens.operators import cleaning as C
from marketlens.operators import features as FE
from marketlens.operators import modeling as M
from marketlens.operators import stats as ST
from marketlens.sources.tables import SCHEMAS


def ts(s):
    return dt.datetime.fromisoformat(s)


def frame(spark, logical, rows):
    return spark.createDataFrame(rows, SCHEMAS[logical])


def order_row(oid, cust="c1", status="delivered", purchase="2018-01-01 00:00:00", approved=None,
              carrier=None, delivered=None, estimate=None):
    return (oid, cust, status, ts(purchase) if purchase else None, ts(approved) if approved else None,
            ts(carrier) if carrier else None, ts(delivered) if delivered else None,
            ts(estimate) if estimate else None)


def test_clean_customers_zip_rule(spark):
    rows = [("a", "p", "01234", "x", "SP"), ("a", "p", "01234", "x", "SP"), ("b", "q", "1234", "x", "SP"),
            ("c", "r", "12a45", "x", "SP"), ("d", "s", None, "x", "SP"), ("e", "t", "12345\n", "x", "SP"),
            ("f", "u", "12345", None, "SP")]
    out = C.clean_customers(frame(spark, "customers", rows)).collect()
    assert [r.customer_id for r in out] == ["a"]
    again = C.clean_customers(C.clean_customers(frame(spark, "customers", rows)))
    assert again.count() == 1


def test_drop_misplaced_points_keeps_boundary_and_null(spark):
    df = spark.createDataFrame([(10.0,), (10.01,), (None,)], "distance_km double")
    kept = sorted((r.distance_km is None, r.distance_km) for r in C.drop_misplaced_points(df).collect())
    assert kept == [(False, 10.0), (True, None)]


def test_malformed_review_keys(spark):
    base = ("5", None, "ok", "2018-01-01 00:00:00", "2018-01-02 00:00:00")
    rows = [("a1b2", "o1", *base), ("2018-01-01 00:00:00", "o2", *base), ("very late.", "o3", *base),
            (None, "o4", *base)]
    out = C.drop_malformed_reviews(frame(spark, "reviews", rows)).collect()
    assert [r.review_id for r in out] == ["a1b2"]


def test_review_scores_and_times(spark):
    def r(score, created="2018-01-01 00:00:00", answered="2018-01-02 00:00:00"):
        return ("r", "o", score, None, "ok", created, answered)

    rows = [r("5"), r(" 4"), r("5.0"), r(""), r("9"), r("3", answered="2017-12-31 00:00:00"),
            r("2", created="2018-02-30 00:00:00")]
    out = C.valid_reviews(frame(spark, "reviews", rows)).collect()
    assert sorted(x.review_score for x in out) == [4, 5]


def test_early_reviews_remove_every_review_of_the_order(spark):
    orders = frame(spark, "orders", [
        order_row("A", approved="2018-03-01 00:00:00", carrier="2018-03-02 00:00:00",
                  delivered="2018-03-05 18:00:00", estimate="2018-03-10 00:00:00"),
        order_row("B", approved="2018-03-01 00:00:00", carrier="2018-03-02 00:00:00",
                  delivered="2018-03-05 18:00:00", estimate="2018-03-10 00:00:00")])
    reviews = frame(spark, "reviews", [
        ("a1", "A", "5", None, "ok", "2018-03-04 00:00:00", "2018-03-04 10:00:00"),
        ("a2", "A", "4", None, "ok", "2018-03-06 00:00:00", "2018-03-06 10:00:00"),
        ("b1", "B", "3", None, "ok", "2018-03-05 00:00:00", "2018-03-05 10:00:00")])
    early = C.early_reviews(C.valid_reviews(reviews), C.clean_orders(orders)).collect()
    assert [r.review_id for r in early] == ["a1"]
    assert [r.review_id for r in C.clean_reviews(reviews, orders).collect()] == ["b1"]


def test_clean_payments_rules(spark):
    rows = [("o", 1, "credit_card", 0, Decimal("10")), ("o", 1, "credit_card", 1, Decimal("0")),
            ("o", 1, "credit_card", None, Decimal("10")), ("o", 1, "credit_card", 1, Decimal("-5")),
            ("o", 1, "credit_card", 1, Decimal("-5"))]
    out = C.clean_payments(frame(spark, "payments", rows)).collect()
    assert [(r.payment_installments, r.payment_value) for r in out] == [(1, Decimal("-5.00"))]


def test_products_null_id_listed_and_kept(spark):
    rows = [(None, "cat", 1, 1, 1, 100, 10, 10, 10), ("p2", None, 1, 1, 1, 100, 10, 10, 10),
            ("p3", "cat", 1, 1, 1, 0, 10, 10, 10)]
    df = frame(spark, "products", rows)
    audit = {(r.product_id, r.bad_measure, r.missing_category, r.missing_id)
             for r in C.audit_products(df).collect()}
    assert audit == {(None, False, False, True), ("p2", False, True, False), ("p3", True, False, False)}
    assert [r.product_id for r in C.clean_products(df).collect()] == [None]


def test_delivery_days_round_half_up(spark):
    rows = [order_row("a", delivered="2018-01-01 11:59:59"), order_row("b", delivered="2018-01-01 12:00:00"),
            order_row("c", delivered="2018-01-02 12:00:00"), order_row("d", delivered=None),
            order_row("e", delivered="2017-12-31 12:00:00"), order_row("f", status="shipped")]
    out = {r.order_id: r.delivered_in_days for r in FE.delivery_time(frame(spark, "orders", rows)).collect()}
    assert out == {"a": 0.0, "b": 1.0, "c": 2.0, "d": None, "e": -1.0}


def test_delivery_speed_flags(spark):
    df = spark.createDataFrame([(str(i), float(d) if d is not None else None)
                                for i, d in enumerate([8, 9, 10, 11, 12, None])],
                               "order_id string, delivered_in_days double")
    out = [r.delivery_speed_flag for r in FE.delivery_speed(df).orderBy("order_id").collect()]
    assert out == [1, 1, 2, 2, 3, 3]


def test_delivery_speed_without_values_fails(spark):
    df = spark.createDataFrame([("a", None)], "order_id string, delivered_in_days double")
    with pytest.raises(Exception):
        FE.delivery_speed(df).collect()


def test_haversine_and_unknown_zip(spark):
    orders = frame(spark, "orders", [order_row("o1", cust="c1"), order_row("o2", cust="c2")])
    customers = frame(spark, "customers", [("c1", "p1", "00001", "x", "S"), ("c2", "p2", "00009", "x", "S")])
    sellers = frame(spark, "sellers", [("s1", "00002", "y", "S"), ("s2", "00001", "y", "S")])
    geo = frame(spark, "geolocation", [("00001", 0.0, 0.0, "x", "S"), ("00002", 0.0, 1.0, "y", "S")])
    items = frame(spark, "items", [("o1", 1, "p", "s1", ts("2018-01-01 00:00:00"), Decimal("1"), Decimal("1")),
                                   ("o1", 2, "p", "s2", ts("2018-01-01 00:00:00"), Decimal("1"), Decimal("1")),
                                   ("o2", 1, "p", "s1", ts("2018-01-01 00:00:00"), Decimal("1"), Decimal("1"))])
    out = sorted((r.order_id, r.seller_id, r.delivery_distance_in_km)
                 for r in FE.delivery_distance(orders, items, customers, sellers, geo).collect())
    assert out == [("o1", "s1", 111.19), ("o1", "s2", 0.0), ("o2", "s1", None)]


def test_ellipsoid_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 1.0), (0.0, 0.0, 1.0, 0.0), (5.0, 5.0, 5.0, 5.0)],
                               "a double, b double, c double, d double")
    from marketlens.functions.columns import ellipsoid_distance_km

    got = [round(r[0], 2) for r in df.select(ellipsoid_distance_km("a", "b", "c", "d")).collect()]
    assert got == [111.32, 110.57, 0.0]


def test_installment_value(spark):
    rows = [("o", 1, "credit_card", 3, Decimal("100")), ("o", 2, "credit_card", 2, Decimal("2.01")),
            ("o", 3, "credit_card", 0, Decimal("50")), ("o", 4, "credit_card", None, Decimal("50")),
            ("o", 5, "credit_card", 2, None), ("o", 6, "credit_card", 2, Decimal("-2.01"))]
    out = {r.payment_sequential: r.installment_value
           for r in FE.installment_value(frame(spark, "payments", rows)).collect()}
    assert out == {1: Decimal("33.33"), 2: Decimal("1.01"), 3: Decimal("0.00"), 4: Decimal("0.00"),
                   5: None, 6: Decimal("-1.01")}


def test_iqr_bounds_and_cap_exact(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 5, 6, 7, 100]] + [(None,)], "x double")
    b = FE.iqr_bounds(df, ["x"], relative_error=0).collect()[0]
    assert (b.q1, b.q3, b.lower, b.upper) == (2.0, 6.0, -4.0, 12.0)
    capped = sorted((r.x_capped is None, r.x_capped) for r in FE.iqr_cap(df, ["x"], relative_error=0).collect())
    assert capped[-2] == (False, 12.0) and capped[-1] == (True, None)


def test_high_installment_flag_example(spark):
    rows = [("a", 1, "credit_card", 1, Decimal("100")), ("b", 1, "credit_card", 1, Decimal("20")),
            ("c", 1, "credit_card", 4, Decimal("400")), ("d", 1, "credit_card", 2, Decimal("200"))]
    out = FE.high_installment_flag(frame(spark, "payments", rows), relative_error=0)
    got = {r.order_id: (r.high_installment_flag, r.installment_value_capped) for r in out.collect()}
    assert [got[k][0] for k in "abcd"] == [0, 1, 1, 1]


def test_repeat_buyers_orders_need_items(spark):
    orders = frame(spark, "orders", [order_row("o1", "c1"), order_row("o2", "c2"), order_row("o3", "c3")])
    customers = frame(spark, "customers", [("c1", "P", "1", "x", "S"), ("c2", "Q", "1", "x", "S"),
                                           ("c3", "Q", "1", "x", "S"), ("c3", "Q", "1", "x", "S")])
    item = ("p", "s", ts("2018-01-01 00:00:00"), Decimal("10"), Decimal("1"))
    items = frame(spark, "items", [("o1", 1, *item), ("o1", 2, *item), ("o1", 3, *item), ("o2", 1, *item),
                                   ("o2", 1, *item)])
    out = {r.customer_unique_id: (r.num_orders, r.total_purchase_value, r.is_repeat_buyer)
           for r in FE.repeat_buyers(orders, customers, items).collect()}
    assert out == {"P": (1, Decimal("30.00"), 0), "Q": (1, Decimal("10.00"), 0)}


def _sales(spark, pairs):
    return spark.createDataFrame([(k, Decimal(v)) for k, v in pairs],
                                 "product_category_name_english string, price decimal(18,2)")


def test_long_tail_grouping(spark):
    out = {r.product_category_name_english: r.category_grouped
           for r in FE.group_long_tail(_sales(spark, [("a", 50), ("b", 30), ("c", 15), ("d", 5)])).collect()}
    assert out == {"a": "a", "b": "b", "c": "other", "d": "other"}
    out = {r.product_category_name_english: r.category_grouped
           for r in FE.group_long_tail(_sales(spark, [("a", 90), ("b", 10)])).collect()}
    assert out == {"a": "other", "b": "other"}


def test_encode_categories_order_and_width(spark):
    df = spark.createDataFrame([("b",), ("b",), ("other",), ("a",)], "category_grouped string")
    out = {r.category_grouped: (r.category_grouped_index, r.category_grouped_ohe)
           for r in FE.encode_categories(df).collect()}
    assert out == {"b": (0, [1.0, 0.0, 0.0]), "a": (1, [0.0, 1.0, 0.0]), "other": (2, [0.0, 0.0, 1.0])}


def test_order_gaps_and_histogram(spark):
    orders = frame(spark, "orders", [order_row("o1", "c1", purchase="2018-01-01 23:00:00"),
                                     order_row("o2", "c1", purchase="2018-01-02 01:00:00"),
                                     order_row("o3", "c1", purchase="2018-01-02 09:00:00"),
                                     order_row("o4", "c1", purchase="2018-01-05 00:00:00")])
    customers = frame(spark, "customers", [("c1", "P", "1", "x", "S")])
    buyers = spark.createDataFrame([("P", 1)], "customer_unique_id string, is_repeat_buyer int")
    gaps = A.repeat_order_gaps(orders, customers, buyers)
    assert [r.days_since_last_order for r in gaps.orderBy("order_id").collect()] == [-1, 1, 0, 3]
    hist = {r.bin: r.order_count for r in A.order_gap_histogram(spark, gaps).collect()}
    assert len(hist) == 11 and hist["1-3"] == 1 and hist["3-7"] == 1 and hist["<1"] == 0


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, 1.0), (1.0, None)], "a double, y double")
    out = {r.feature: r.correlation for r in ST.correlation_with(df, ["a", "y"], "y").collect()}
    assert out["a"] is None and out["y"] == pytest.approx(1.0)


def test_split_and_weights_example(spark):
    people = spark.createDataFrame([(f"n{i}", 0) for i in range(80)] + [(f"p{i}", 1) for i in range(20)],
                                   "customer_unique_id string, is_repeat_buyer int")
    split = M.stratified_split(people)
    counts = {(r.is_repeat_buyer, r.split): r["count"] for r in split.groupBy("is_repeat_buyer", "split").count().collect()}
    assert counts == {(0, "train"): 56, (0, "test"): 12, (0, "validation"): 12,
                      (1, "train"): 14, (1, "test"): 3, (1, "validation"): 3}
    again = M.stratified_split(people.repartition(7))
    assert split.select("customer_unique_id", "split").exceptAll(again.select("customer_unique_id", "split")).count() == 0
    w = {r.is_repeat_buyer: r.weight for r in
         M.balanced_weights(split.filter(F.col("split") == "train")).select("is_repeat_buyer", "weight").distinct().collect()}
    assert w == {0: pytest.approx(0.625), 1: pytest.approx(2.5)}
    folds = M.stratified_folds(split).groupBy("is_repeat_buyer", "fold").count().collect()
    sizes = {}
    for r in folds:
        sizes.setdefault(r.is_repeat_buyer, []).append(r["count"])
    assert all(max(v) - min(v) <= 1 and len(v) == 5 for v in sizes.values())


def test_exact_auc_with_ties(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    row = ST.roc_auc(df).collect()[0]
    assert row.roc_auc == pytest.approx(0.875) and (row.positives, row.negatives) == (2, 2)
    empty = spark.createDataFrame([(0, 0.1)], "label int, score double")
    assert ST.roc_auc(empty).collect()[0].roc_auc is None


def _cells(spark, tn, fp, fn, tp):
    rows = [(0, 0)] * tn + [(0, 1)] * fp + [(1, 0)] * fn + [(1, 1)] * tp
    return spark.createDataFrame(rows, "label int, prediction int")


def test_density_integrates_to_one(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 2.5, 3, 4, 4.5, 5]] + [(0, 3.0), (0, 3.0)],
                               "g int, v double").repartition(3)
    out = ST.gaussian_kde(df, "g", "v").collect()
    assert {r.g for r in out} == {1}
    pts = sorted((r.point, r.x, r.density) for r in out)
    area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(pts, pts[1:]))
    assert len(pts) == 200 and math.isclose(area, 1.0, abs_tol=0.01)


def test_box_stats_interpolate(spark):
    df = spark.createDataFrame([(1, float(v)) for v in [1, 2, 3, 4, 100]], "g int, v double")
    r = ST.box_stats(df, "g", "v").collect()[0]
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)
