"""What was known at a point in time, how it has changed since, and what people bought next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.cleaning import VALID_REVIEWS_SQL
from marketlens.operators.features import normalise_category, order_item_totals
from marketlens.operators.loyalty import person_orders
from marketlens.operators.stats import running_total, running_totals
from marketlens.session import materialize

HORIZON_DAYS = 180


def monthly_customer_snapshots(orders: DataFrame, customers: DataFrame, items: DataFrame, reviews: DataFrame,
                               horizon: int = HORIZON_DAYS) -> DataFrame:
    """One row per person and month after their first purchase: what had happened before it began, and whether they ordered again.

    Every event enters with the first month that begins after it and is added up from there. Events are reduced to one row per
    person and month first, so a person never brings more rows to a task than there are months. Only ``orders_again`` looks ahead; it is
    null where the ``horizon`` reaches beyond the latest purchase. ``reviews`` are valid reviews.
    """
    month = F.to_date(F.date_trunc("month", "at")) + F.make_ym_interval(months=F.lit(1))
    latest = orders.agg(F.max("order_purchase_timestamp").alias("_latest"))
    bought = F.col("order_purchase_timestamp")
    purchases = materialize(person_orders(orders, customers, items).join(order_item_totals(items), "order_id")
                            .join(orders.select("order_id", "order_estimated_delivery_date"), "order_id"))
    delivered = F.col("order_delivered_customer_date")
    columns = {"orders": F.lit(0), "spend": F.lit(0), "bought": F.lit(None).cast("timestamp_ntz"), "late": F.lit(0),
               "score": F.lit(0), "scores": F.lit(0)}
    types = {"orders": "long", "spend": "decimal(28,2)", "bought": "timestamp_ntz", "late": "long", "score": "long", "scores": "long"}

    def events(df: DataFrame, at, **values) -> DataFrame:
        return df.select("customer_unique_id", at.alias("at"), *[c.cast(types[n]).alias(n) for n, c in (columns | values).items()])

    rated = purchases.join(reviews.select("order_id", "review_score", "review_answer_timestamp"), "order_id")
    happened = (events(purchases, bought, orders=F.lit(1), spend=F.coalesce("order_value", F.lit(0)), bought=bought)
                .union(events(purchases.filter(delivered > F.col("order_estimated_delivery_date")), F.greatest(bought, delivered), late=F.lit(1)))
                .union(events(rated, F.greatest(bought, F.col("review_answer_timestamp")), score=F.col("review_score"), scores=F.lit(1))))
    by_month = happened.groupBy("customer_unique_id", month.alias("snapshot_date")).agg(
        *[F.sum(c).alias(c) for c in columns if c != "bought"], F.max("bought").alias("last"), F.min("bought").alias("first"))
    last_month = F.to_date(F.date_trunc("month", "_latest"))
    months = (purchases.groupBy("customer_unique_id").agg(F.min(bought).alias("at")).crossJoin(F.broadcast(latest))
              .withColumn("from", month).filter(F.col("from") <= last_month)
              .select("customer_unique_id", F.explode(F.sequence("from", last_month, F.make_ym_interval(months=F.lit(1)))).alias("snapshot_date")))
    person = Window.partitionBy("customer_unique_id").orderBy("snapshot_date")
    before, after = person.rowsBetween(Window.unboundedPreceding, 0), person.rowsBetween(1, Window.unboundedFollowing)
    end = F.col("snapshot_date").cast("timestamp_ntz") + F.make_dt_interval(days=F.lit(horizon))
    known = (by_month.join(months.withColumn("asked", F.lit(True)), ["customer_unique_id", "snapshot_date"], "full")
             .select("customer_unique_id", "snapshot_date", "asked", F.min("first").over(after).alias("next"),
                     *[F.sum(c).over(before).alias(c) for c in columns if c != "bought"], F.max("last").over(before).alias("last")))
    return (known.filter("asked").crossJoin(F.broadcast(latest)).select(
        "customer_unique_id", "snapshot_date", F.col("orders").alias("num_orders"), F.col("spend").cast("decimal(28,2)").alias("total_spend"),
        F.datediff("snapshot_date", "last").alias("days_since_last_order"), F.col("late").alias("late_deliveries"),
        F.try_divide(F.col("score").cast("double"), F.col("scores").cast("double")).alias("avg_review_score"),
        F.when(end <= F.col("_latest"), F.coalesce(F.col("next") < end, F.lit(False)).cast("int")).alias("orders_again")))


PEOPLE_ORDERS_SQL = """
SELECT p.customer_unique_id, o.*, (SELECT coalesce(sum(price), 0) FROM (SELECT DISTINCT * FROM order_items) i WHERE i.order_id = o.order_id) AS value
FROM market_orders o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shoppers) p USING (customer_id)
WHERE o.order_id IN (SELECT order_id FROM order_items)
"""

MONTHLY_CUSTOMER_SNAPSHOTS_SQL = f"""
WITH o AS ({PEOPLE_ORDERS_SQL}), v AS ({VALID_REVIEWS_SQL}), t AS (SELECT max(order_purchase_timestamp) AS t FROM market_orders),
d AS (SELECT CAST(unnest(generate_series(TIMESTAMP '2010-01-01', t, INTERVAL 1 MONTH)) AS TIMESTAMP) AS s FROM t),
r AS (SELECT o.customer_unique_id, o.order_purchase_timestamp AS bought, v.review_answer_timestamp AS answered, v.review_score AS score
      FROM o JOIN v ON o.order_id = v.order_id),
k AS (SELECT customer_unique_id, s, count(*) AS n, sum(value) AS spend, max(order_purchase_timestamp) AS last,
             count(*) FILTER (order_delivered_customer_date < s AND order_delivered_customer_date > order_estimated_delivery_date) AS late
      FROM o JOIN d ON order_purchase_timestamp < s GROUP BY ALL)
SELECT customer_unique_id, CAST(s AS DATE) AS snapshot_date, n AS num_orders, CAST(spend AS DECIMAL(28,2)) AS total_spend,
       CAST(date_diff('day', CAST(last AS DATE), CAST(s AS DATE)) AS INTEGER) AS days_since_last_order, late AS late_deliveries,
       (SELECT avg(score) FROM r WHERE r.customer_unique_id = k.customer_unique_id AND bought < s AND answered < s) AS avg_review_score,
       CASE WHEN s + INTERVAL 180 DAY <= (SELECT t FROM t) THEN CAST(EXISTS (
         SELECT 1 FROM o WHERE o.customer_unique_id = k.customer_unique_id AND order_purchase_timestamp >= s
                           AND order_purchase_timestamp < s + INTERVAL 180 DAY) AS INTEGER) END AS orders_again
FROM k
"""


def monthly_feature_drift(orders: DataFrame, features: list[str]) -> DataFrame:
    """Per feature and month of purchase: orders, share without the feature, mean, and drift from all earlier months.

    Drift is the largest distance between the two cumulative distributions (Kolmogorov-Smirnov). They are
    read off running counts per value, kept for all months at once; each needs one pass over the sorted values.
    """
    values = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])
    rows = materialize(orders.select(F.to_date(F.date_trunc("month", "order_purchase_timestamp")).alias("month"), F.inline(values)))
    months = [r["month"] for r in rows.select("month").distinct().orderBy("month").collect()]  # a calendar's worth
    if not months:
        return rows.selectExpr("feature", "month", "0L orders", "0D missing_share", "value mean_value", "value drift")
    counts = rows.filter("value is not null").groupBy("feature", "value").agg(
        *[F.count(F.when(F.col("month") == m, 1)).alias(f"new_{i}") for i, m in enumerate(months)],
        *[F.count(F.when(F.col("month") < m, 1)).alias(f"old_{i}") for i, m in enumerate(months)])
    names = [c for c in counts.columns if c.startswith(("new_", "old_"))]
    sizes = counts.groupBy("feature").agg(*[F.sum(c).alias(f"all_{c}") for c in names])

    def share(name: str):
        return F.try_divide((F.col(f"below_{name}") + F.col(name)).cast("double"), F.col(f"all_{name}").cast("double"))

    drifts = (running_totals(counts, ["feature"], "value", {f"below_{c}": c for c in names}).join(F.broadcast(sizes), "feature")
              .groupBy("feature").agg(*[F.max(F.abs(share(f"new_{i}") - share(f"old_{i}"))).alias(f"d{i}") for i in range(len(months))])
              .select("feature", F.inline(F.array(*[F.struct(F.lit(m).alias("month"), F.col(f"d{i}").alias("drift")) for i, m in enumerate(months)]))))
    summary = rows.groupBy("feature", "month").agg(
        F.count(F.lit(1)).alias("orders"), F.avg(F.col("value").isNull().cast("double")).alias("missing_share"), F.avg("value").alias("mean_value"))
    return summary.join(drifts, ["feature", "month"], "left")


def next_category_offers(orders: DataFrame, customers: DataFrame, items: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` categories to offer each person next: those that followed the categories of their latest order most often.

    Orders are numbered within their person over sorted ranges, so following orders meet by number and no task
    holds all orders of one person. People whose latest orders have the same categories get the same offers, so each such set is scored once.
    """
    category = normalise_category("product_category_name")
    bought = (items.select("order_id", "product_id").join(products.select("product_id", category.alias("category")), "product_id")
              .filter("category is not null").select("order_id", "category").distinct())
    at = F.struct("order_purchase_timestamp", "order_id").alias("at")
    purchases = person_orders(orders, customers, items).select("customer_unique_id", "order_id", at, F.lit(1).alias("one"))
    numbered = materialize(running_total(purchases, ["customer_unique_id"], "at", "one", "place").select("customer_unique_id", "order_id", "place"))
    placed = numbered.join(bought, "order_id").select("customer_unique_id", "place", "category")
    follow = (placed.withColumnRenamed("category", "earlier")
              .join(placed.select("customer_unique_id", (F.col("place") - 1).alias("place"), "category"), ["customer_unique_id", "place"])
              .groupBy("earlier", "category").agg(F.count(F.lit(1)).alias("pairs")))
    latest = numbered.groupBy("customer_unique_id").agg(F.max_by("order_id", "place").alias("order_id"))
    sets = bought.groupBy("order_id").agg(F.array_sort(F.collect_list("category")).alias("held"))
    people = materialize(latest.join(sets, "order_id").select("customer_unique_id", "held"))
    best = Window.partitionBy("held").orderBy(F.col("score").desc(), "product_category_name")
    offers = (people.select("held").distinct().select("held", F.explode("held").alias("earlier")).join(follow, "earlier")
              .groupBy("held", F.col("category").alias("product_category_name")).agg(F.sum("pairs").alias("score"))
              .withColumn("rank", F.row_number().over(best).cast("int")).filter(F.col("rank") <= k))
    return people.join(offers, "held").select("customer_unique_id", "rank", "product_category_name", "score")


NEXT_CATEGORY_OFFERS_SQL = f"""
WITH o AS (SELECT customer_unique_id, order_id, row_number() OVER (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id) AS n
           FROM ({PEOPLE_ORDERS_SQL})),
c AS (SELECT DISTINCT i.order_id, lower(trim(p.product_category_name, ' ')) AS c FROM order_items i JOIN products p USING (product_id)
      WHERE p.product_category_name IS NOT NULL),
f AS (SELECT x.c AS a, y.c AS b, count(*) AS n FROM o e JOIN o l ON e.customer_unique_id = l.customer_unique_id AND l.n = e.n + 1
      JOIN c x ON x.order_id = e.order_id JOIN c y ON y.order_id = l.order_id GROUP BY ALL),
s AS (SELECT o.customer_unique_id, f.b, sum(f.n) AS score FROM o JOIN c USING (order_id) JOIN f ON f.a = c.c
      WHERE o.n = (SELECT max(n) FROM o z WHERE z.customer_unique_id = o.customer_unique_id) GROUP BY ALL)
SELECT customer_unique_id, CAST(row_number() OVER (PARTITION BY customer_unique_id ORDER BY score DESC, b) AS INTEGER) AS rank,
       b AS product_category_name, CAST(score AS BIGINT) AS score
FROM s QUALIFY rank <= 3
"""
