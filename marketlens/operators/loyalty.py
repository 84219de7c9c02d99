"""Who to win back, and when people order again.

A person's first orders are found by rank within the person. Spark keeps only the
lowest ranks of each task before it shuffles, so a person with very many orders is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.features import REPEAT_BUYERS_SQL, customer_people, order_item_totals
from marketlens.operators.stats import running_total
from marketlens.session import materialize

SCORES = ["recency_score", "frequency_score", "monetary_score"]


def customer_rfm_scores(orders: DataFrame, customers: DataFrame, items: DataFrame, levels: int = 5) -> DataFrame:
    """Score every person from 1 to ``levels`` by how recently, how often and for how much they bought.

    A score follows from the share of persons with a strictly worse value, so equal values get equal scores. Exact ranks come from
    the number of persons per value, summed over sorted ranges; the few values at which a score changes then decide
    for every person. Persons without any price have spent 0.
    """
    latest = orders.agg(F.to_date(F.max("order_purchase_timestamp")).alias("_latest"))
    people = materialize(
        order_item_totals(items).join(orders.select("order_id", "customer_id", "order_purchase_timestamp"), "order_id")
        .join(customer_people(customers), "customer_id").groupBy("customer_unique_id")
        .agg(F.max("order_purchase_timestamp").alias("_last"), F.count(F.lit(1)).alias("num_orders"),
             F.coalesce(F.sum("order_value"), F.lit(0)).cast("decimal(28,2)").alias("total_purchase_value"))
        .crossJoin(F.broadcast(latest))
        .select("customer_unique_id", F.datediff("_latest", "_last").alias("recency_days"), "num_orders", "total_purchase_value"))
    # From worst to best.
    values = dict(zip(SCORES, [-F.col("recency_days"), F.col("num_orders"), F.col("total_purchase_value")]))
    measures = F.array(*[F.struct(F.lit(name).alias("score"), v.cast("decimal(28,2)").alias("value")) for name, v in values.items()])
    counts = people.select(F.inline(measures)).groupBy("score", "value").agg(F.count(F.lit(1)).alias("persons"))
    ranked = running_total(counts, ["score"], "value", "persons", "worse")
    total = people.agg(F.count(F.lit(1)).alias("_all"))
    level = F.lit(1) + F.floor(F.lit(levels) * F.col("worse") / F.col("_all"))
    steps = ranked.crossJoin(F.broadcast(total)).agg(
        *[F.min(F.when((F.col("score") == name) & (level >= s), F.col("value"))).alias(f"_{name}_{s}")
          for name in SCORES for s in range(2, levels + 1)])
    scored = [(F.lit(1) + sum(F.when(v >= F.col(f"_{name}_{s}"), 1).otherwise(0) for s in range(2, levels + 1)))
              .cast("int").alias(name) for name, v in values.items()]
    return people.crossJoin(F.broadcast(steps)).select(*people.columns, *scored)


CUSTOMER_RFM_SCORES_SQL = f"""
WITH b AS ({REPEAT_BUYERS_SQL}),
last AS (SELECT p.customer_unique_id, max(o.order_purchase_timestamp) AS t
         FROM market_orders o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shoppers) p USING (customer_id)
         WHERE o.order_id IN (SELECT order_id FROM order_items) GROUP BY 1),
v AS (SELECT customer_unique_id, num_orders, coalesce(total_purchase_value, 0) AS total_purchase_value,
             date_diff('day', CAST(t AS DATE), (SELECT CAST(max(order_purchase_timestamp) AS DATE) FROM market_orders)) AS recency_days
      FROM b JOIN last USING (customer_unique_id))
SELECT customer_unique_id, CAST(recency_days AS INTEGER) AS recency_days, num_orders, total_purchase_value,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY num_orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_purchase_value) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM v
"""


def person_orders(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Every order with items and its person, whatever its status."""
    return (orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_delivered_customer_date")
            .join(items.select("order_id"), "order_id", "left_semi").join(customer_people(customers), "customer_id"))


def earliest_orders(purchases: DataFrame, k: int = 1) -> DataFrame:
    """The first ``k`` of each person's :func:`person_orders` by purchase time, then ``order_id``, with their ``place`` from 1."""
    order = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    return purchases.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k)


def time_to_second_order(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Share of buyers who have ordered again by each day after their first order, with and without a voucher in it.

    Recent buyers have had less time to return. They count as at risk until the last day of the data and then leave
    (the Kaplan-Meier estimate). Only days on which someone returns have a row.
    """
    latest = orders.agg(F.max("order_purchase_timestamp").alias("_latest"))
    vouchers = payments.filter(F.col("payment_type") == "voucher").select(F.col("order_id").alias("_voucher")).distinct()
    at = F.col("order_purchase_timestamp")
    people = (earliest_orders(person_orders(orders, customers, items), 2).groupBy("customer_unique_id")
              .agg(F.max(F.when(F.col("place") == 1, F.col("order_id"))).alias("order_id"), F.min(at).alias("_first"),
                   F.max(F.when(F.col("place") == 2, at)).alias("_second"))
              .join(vouchers, F.col("order_id") == F.col("_voucher"), "left").crossJoin(F.broadcast(latest)))
    waits = people.groupBy(F.col("_voucher").isNotNull().cast("int").alias("used_voucher"),
                           F.datediff(F.coalesce("_second", "_latest"), "_first").alias("day")).agg(
        F.count(F.lit(1)).alias("_persons"), F.count("_second").alias("returned"))
    # From here on there is one row per day.
    group = Window.partitionBy("used_voucher")
    stayed = F.lit(1.0) - F.col("returned") / F.col("at_risk")
    return (waits.withColumn("at_risk", F.sum("_persons").over(group.orderBy(F.col("day").desc())))
            .filter(F.col("returned") > 0)
            .withColumn("share_returned", F.lit(1.0) - F.product(stayed).over(group.orderBy("day")))
            .select("used_voucher", "day", "at_risk", "returned", "share_returned"))


TIME_TO_SECOND_ORDER_SQL = """
WITH o AS (SELECT p.customer_unique_id, o.order_id, o.order_purchase_timestamp AS t,
                  row_number() OVER (PARTITION BY p.customer_unique_id ORDER BY o.order_purchase_timestamp, o.order_id) AS n
           FROM market_orders o JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shoppers) p USING (customer_id)
           WHERE o.order_id IN (SELECT order_id FROM order_items)),
w AS (SELECT CAST(a.order_id IN (SELECT order_id FROM order_payments WHERE payment_type = 'voucher') AS INTEGER) AS used_voucher,
             b.t IS NOT NULL AS again,
             date_diff('day', CAST(a.t AS DATE), CAST(coalesce(b.t, (SELECT max(order_purchase_timestamp) FROM market_orders)) AS DATE)) AS wait
      FROM o a LEFT JOIN o b ON a.customer_unique_id = b.customer_unique_id AND b.n = 2 WHERE a.n = 1),
d AS (SELECT used_voucher, wait, count(*) AS returned FROM w WHERE again GROUP BY ALL),
r AS (SELECT d.used_voucher, d.wait AS day, returned,
             (SELECT count(*) FROM w WHERE w.used_voucher = d.used_voucher AND w.wait >= d.wait) AS at_risk FROM d)
SELECT used_voucher, CAST(day AS INTEGER) AS day, at_risk, returned,
       1 - product(1 - returned / at_risk) OVER (PARTITION BY used_voucher ORDER BY day) AS share_returned
FROM r
"""
