"""Scores, survival and forecast labels on hand-sized tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import forecast as FO
from marketlens.operators import history as H
from marketlens.operators import loyalty as L
from marketlens.operators import modeling as M
from marketlens.operators import stats as S
from marketlens.operators.links import LINKS, audit_table_links
from marketlens.plans import modeling as PM
from marketlens.sources.tables import SCHEMAS, MarketTables

START = dt.datetime(2017, 1, 1, 12)


def market(spark, purchases: list[tuple]) -> tuple:
    """Orders, customers and items of ``(person, day of purchase, day of delivery, price)``; price ``None`` has no item."""
    def day(n):
        return None if n is None else START + dt.timedelta(days=n)

    orders = [(f"o{i:02}", f"c{i}", "delivered", day(at), None, None, day(arrived), None) for i, (_, at, arrived, _) in enumerate(purchases)]
    customers = [(f"c{i}", p, None, None, None) for i, (p, *_) in enumerate(purchases)]
    items = [(f"o{i:02}", 1, None, None, None, Decimal(price), None) for i, (*_, price) in enumerate(purchases) if price is not None]
    return tuple(spark.createDataFrame(rows, SCHEMAS[name]) for rows, name in
                 [(orders, "orders"), (customers, "customers"), (items, "items")])


def test_equal_order_counts_get_equal_scores(spark):
    rows = L.customer_rfm_scores(*market(spark, [("a", 0, 1, 5), ("b", 1, 2, 5), ("c", 2, 3, 5), ("d", 3, 4, 5), ("e", 4, 5, 1), ("e", 5, 6, 3)]))
    found = {r["customer_unique_id"]: (r["frequency_score"], r["recency_score"], r["monetary_score"]) for r in rows.collect()}
    assert found == {"a": (1, 1, 2), "b": (1, 2, 2), "c": (1, 3, 2), "d": (1, 4, 2), "e": (5, 5, 1)}


def test_scores_of_many_ranges_equal_a_sort(spark):
    values = [(i * 7919) % 1000 // 3 for i in range(600)]
    df = spark.createDataFrame([("g", v) for v in set(values)], "g string, v int").withColumn("n", F.lit(1)).repartition(5)
    spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        ranked = {r["v"]: r["below"] for r in S.running_total(df, ["g"], "v", "n", "below").collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", True)
    assert ranked == {v: i for i, v in enumerate(sorted(set(values)))}


def test_people_without_a_second_order_stay_at_risk_until_the_end(spark):
    """Second orders after 2 and 5 days, and one person who has been seen for 3 days."""
    orders, customers, items = market(spark, [("a", 0, 1, 5), ("a", 2, 3, 5), ("b", 0, 1, 5), ("b", 5, 6, 5), ("c", 2, 3, 5)])
    payments = spark.createDataFrame([], SCHEMAS["payments"])
    rows = L.time_to_second_order(orders, customers, items, payments).orderBy("day").collect()
    assert [tuple(r)[:4] for r in rows] == [(0, 2, 3, 1), (0, 5, 1, 1)]
    assert [r["share_returned"] for r in rows] == pytest.approx([1 / 3, 1.0])


@pytest.mark.parametrize("delivered,again,expected", [
    (550, 551, ("train", 1)), (551, 552, None), (730, 731, None), (731, 732, ("test", 1)), (820, 1000, ("test", 1)),
    (821, 822, None), (100, 280, ("train", 1)), (100, 281, ("train", 0)), (100, 100, ("train", 0)), (100, None, ("train", 0)),
    (None, 5, None)])
def test_labels_and_splits_at_their_boundaries(spark, delivered, again, expected):
    """The latest purchase is on day 1000, so training ends on day 550 and tests run from after day 730 to day 820."""
    purchases = [("last", 1000, 1001, 5), ("p", 1, delivered, 5), ("p", 90, 95, None)] + ([("p", again, None, 5)] if again else [])
    found = [(r["split"], r["label"]) for r in FO.second_order_rows(*market(spark, purchases)).collect()]
    assert found == ([expected] if expected else [])


def test_link_audit_counts_faults_on_both_sides(spark):
    tables = {name: spark.createDataFrame([], schema) for name, schema in SCHEMAS.items()}
    tables["products"] = spark.createDataFrame([("p", c, *[None] * 7) for c in (" Toys ", "toys", "odd", None)], SCHEMAS["products"])
    tables["translation"] = spark.createDataFrame([("toys", "toys"), ("TOYS", "toys"), ("beds", "beds")], SCHEMAS["translation"])
    rows = {(r["child_table"], r["child_column"]): tuple(r)[3:] for r in audit_table_links(tables).collect()}
    assert rows.pop(("products", "product_category_name")) == (4, 1, 1, 1, 1)
    assert rows.pop(("order_items", "product_id")) == (0, 0, 0, 0, 1)
    assert len(rows) == len(LINKS) - 2 and set(rows.values()) == {(0, 0, 0, 0, 0)}


def test_drift_is_the_largest_gap_between_distributions(spark):
    rows = [(dt.datetime(2018, 1, 5), 2.0, None), (dt.datetime(2018, 1, 9), 3.0, 7.0), (dt.datetime(2018, 3, 1), 1.0, None),
            (dt.datetime(2018, 3, 2), 2.0, None), (dt.datetime(2018, 4, 2), None, 7.0)]
    df = spark.createDataFrame(rows, "order_purchase_timestamp timestamp_ntz, a double, b double")
    found = {(r["feature"], r["month"].month): (r["orders"], r["missing_share"], r["mean_value"], r["drift"])
             for r in H.monthly_feature_drift(df, ["a", "b"]).collect()}
    assert found == {("a", 1): (2, 0.0, 2.5, None), ("a", 3): (2, 0.0, 1.5, 0.5), ("a", 4): (1, 1.0, None, None),
                     ("b", 1): (2, 0.5, 7.0, None), ("b", 3): (2, 1.0, None, None), ("b", 4): (1, 0.0, 7.0, 0.0)}


def test_drift_of_real_features_equals_a_search_over_all_values(spark, sf_dir):
    t = MarketTables(spark, sf_dir)
    orders = M.delivered_order_features(t.orders, t.customers, t.items, t.payments, t.sellers, t.geolocation)
    data = [(r["order_purchase_timestamp"].strftime("%Y-%m"), r["delivery_distance_in_km"]) for r in orders.collect()]
    for r in PM.monthly_feature_drift(spark, sf_dir).filter("feature = 'delivery_distance_in_km'").collect():
        month = r["month"].strftime("%Y-%m")
        new, old = (np.sort([v for m, v in data if v is not None and f(m)]) for f in (lambda m: m == month, lambda m: m < month))
        if len(new) and len(old):
            both = np.concatenate([new, old])
            gaps = np.searchsorted(new, both, "right") / len(new) - np.searchsorted(old, both, "right") / len(old)
            assert r["drift"] == pytest.approx(np.abs(gaps).max(), abs=1e-12)
        else:
            assert r["drift"] is None
