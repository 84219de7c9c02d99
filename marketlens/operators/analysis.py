"""Behavioural analyses: the tables behind every chart of the exploration.

Inputs are the cleaned or derived tables named in each docstring. Person-level
links always go through :func:`customer_people` (one row per customer record)
so repeated customer records never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import safe_ratio, whole_days_between
from marketlens.operators.cleaning import CLEAN_REVIEWS_SQL, PAYMENT_KEY_COUNTS_SQL
from marketlens.operators.features import (
    CATEGORY_SALES_SHARE_SQL,
    DELIVERY_DISTANCE_SQL,
    DELIVERY_SPEED_SQL,
    DELIVERY_TIME_SQL,
    GROUP_LONG_TAIL_CATEGORIES_SQL,
    HIGH_INSTALLMENT_FLAG_EXACT_SQL,
    REPEAT_BUYERS_SQL,
    TRANSLATE_CATEGORIES_SQL,
    customer_people,
    normalise_category,
)
from marketlens.operators.stats import box_stats, gaussian_kde



def speed_label(flag: str = "delivery_speed_flag"):
    """Fast, Normal or Slow for speed flags 1, 2 and 3."""
    f = F.col(flag)
    return F.when(f == 1, "Fast").when(f == 2, "Normal").when(f == 3, "Slow")


# --------------------------------------------------------------------------- payments

def payment_type_counts(key_counts: DataFrame) -> DataFrame:
    """Number of payment key groups per payment type."""
    return key_counts.groupBy("payment_type").agg(F.count(F.lit(1)).alias("count"))


# --------------------------------------------------------------------------- categories

def category_distribution(grouped: DataFrame) -> DataFrame:
    """Item count and percent of all items per grouped category.

    The grand total is a window over the per-category aggregate, which has one
    row per category and is tiny.
    """
    counts = grouped.groupBy("category_grouped").agg(F.count(F.lit(1)).alias("item_count"))
    total = F.sum("item_count").over(Window.partitionBy())
    return counts.select("category_grouped", "item_count",
                         (F.lit(100.0) * F.col("item_count") / total).alias("percent"))


def repeat_buyer_items(items: DataFrame, orders: DataFrame, customers: DataFrame,
                       products: DataFrame, buyers: DataFrame) -> DataFrame:
    """Distinct item rows of repeat buyers' orders with customer record and category."""
    repeaters = buyers.filter(F.col("is_repeat_buyer") == 1).select("customer_unique_id")
    return (items.distinct().select("order_id", "product_id")
            .join(orders.select("order_id", "customer_id"), "order_id")
            .join(customer_people(customers), "customer_id")
            .join(repeaters, "customer_unique_id", "left_semi")
            .join(products.select("product_id", "product_category_name"), "product_id"))


def repeat_category_counts(repeat_items: DataFrame) -> DataFrame:
    """Items per repeat buyer's customer record and stored category text."""
    return (repeat_items.groupBy("customer_id", "product_category_name")
            .agg(F.count(F.lit(1)).alias("count")))


def repeat_category_popularity(counts: DataFrame) -> DataFrame:
    """Total items of repeat buyers per stored category."""
    return counts.groupBy("product_category_name").agg(F.sum("count").cast("long").alias("total_purchases"))


def top_repeat_categories(popularity: DataFrame, translation: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` translated categories with most repeat-buyer items.

    Untranslated and null categories are dropped before ranking; ties go by
    English name. The inputs are per-category aggregates, so the ranking
    window is small.
    """
    trans = translation.distinct().select(normalise_category("product_category_name").alias("_t"),
                                          "product_category_name_english")
    joined = popularity.join(F.broadcast(trans),
                             normalise_category("product_category_name") == F.col("_t"))
    order = Window.orderBy(F.col("total_purchases").desc(), F.col("product_category_name_english").asc())
    return (joined.select(F.row_number().over(order).cast("int").alias("rank"),
                          "product_category_name_english", "total_purchases")
            .filter(F.col("rank") <= k))


# --------------------------------------------------------------------------- order gaps

def repeat_order_gaps(orders: DataFrame, customers: DataFrame, buyers: DataFrame) -> DataFrame:
    """Every order of a repeat buyer with the previous purchase time and calendar-day gap.

    The first order of a person gets -1. Orders are ordered by purchase time,
    then ``order_id``. The previous order is found in two levels so that no
    task holds all orders of one person: within (person, purchase day), and
    for a day's first order, the last order of the person's previous day,
    taken from a per-(person, day) table whose size per person is bounded by
    the number of days, not the number of orders.
    """
    repeaters = buyers.filter(F.col("is_repeat_buyer") == 1).select("customer_unique_id")
    rows = (orders.select("order_id", "customer_id", "order_purchase_timestamp")
            .join(customer_people(customers), "customer_id")
            .join(repeaters, "customer_unique_id", "left_semi")
            .withColumn("_day", F.to_date("order_purchase_timestamp")))
    in_day = Window.partitionBy("customer_unique_id", "_day").orderBy("order_purchase_timestamp", "order_id")
    rows = rows.withColumn("_prev_in_day", F.lag("order_purchase_timestamp").over(in_day))
    day_last = rows.groupBy("customer_unique_id", "_day").agg(
        F.max(F.struct("order_purchase_timestamp", "order_id")).alias("_last"))
    by_day = Window.partitionBy("customer_unique_id").orderBy("_day")
    day_prev = day_last.select("customer_unique_id", "_day",
                               F.lag(F.col("_last.order_purchase_timestamp")).over(by_day).alias("_prev_day_last"))
    prev = F.coalesce(F.col("_prev_in_day"), F.col("_prev_day_last"))
    gap = F.when(prev.isNull(), F.lit(-1)).otherwise(F.datediff(F.col("_day"), F.to_date(prev)))
    return (rows.join(day_prev, ["customer_unique_id", "_day"])
            .select("customer_unique_id", "order_id", "order_purchase_timestamp",
                    prev.alias("prev_order_date"), gap.cast("int").alias("days_since_last_order")))


# Histogram bins of days between orders: left-closed edges and their labels.
GAP_BIN_EDGES = [0, 1, 3, 7, 14, 30, 60, 90, 180, 365, 730, 10000]
GAP_BIN_LABELS = ["<1", "1-3", "3-7", "7-14", "14-30", "30-60", "60-90", "90-180", "180-365",
                  "365-730", ">730"]


def order_gap_histogram(spark: SparkSession, gaps: DataFrame, edges: list[int] | None = None,
                        labels: list[str] | None = None) -> DataFrame:
    """Count gaps > 0 in left-closed bins; every bin appears, empty ones with 0."""
    edges = edges or GAP_BIN_EDGES
    labels = labels or GAP_BIN_LABELS
    d = F.col("days_since_last_order")
    start = F.lit(None).cast("int")
    for lo, hi in reversed(list(zip(edges[:-1], edges[1:]))):
        start = F.when((d >= lo) & (d < hi), F.lit(lo)).otherwise(start)
    counted = (gaps.filter(d > 0).select(start.alias("bin_start")).filter(F.col("bin_start").isNotNull())
               .groupBy("bin_start").agg(F.count(F.lit(1)).alias("order_count")))
    bins = spark.createDataFrame(list(zip(labels, edges[:-1])), "bin string, bin_start int")
    return (bins.join(counted, "bin_start", "left")
            .select("bin", "bin_start", F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count")))


# --------------------------------------------------------------------------- delivery speed

def speed_distribution(speed: DataFrame) -> DataFrame:
    """Delivered orders per speed flag, labelled Fast, Normal or Slow."""
    return (speed.groupBy("delivery_speed_flag").agg(F.count(F.lit(1)).alias("order_count"))
            .select("delivery_speed_flag", speed_label().alias("label"),
                    "order_count"))


def speed_reviews(speed: DataFrame, reviews: DataFrame) -> DataFrame:
    """One row per clean review row with its order's speed flag."""
    return reviews.select("order_id", "review_score").join(
        speed.select("order_id", "delivery_speed_flag"), "order_id")


def review_by_speed(speed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Mean review score per speed flag, each review row weighing one."""
    return speed_reviews(speed, reviews).groupBy("delivery_speed_flag").agg(
        F.avg("review_score").alias("avg_review_score"), F.count(F.lit(1)).alias("review_count"))


def review_box_stats(speed: DataFrame, reviews: DataFrame) -> DataFrame:
    """Box-plot statistics of review scores per speed flag."""
    stats = box_stats(speed_reviews(speed, reviews), "delivery_speed_flag", "review_score")
    return stats.select("delivery_speed_flag",
                        speed_label().alias("label"),
                        "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def orders_by_hour(orders: DataFrame) -> DataFrame:
    """Delivered orders per purchase hour; empty hours are absent."""
    return (orders.filter((F.col("order_status") == "delivered")
                          & F.col("order_purchase_timestamp").isNotNull())
            .groupBy(F.hour("order_purchase_timestamp").alias("time_of_purchase"))
            .agg(F.count(F.lit(1)).alias("num_orders")))


# --------------------------------------------------------------------------- payments vs loyalty

def voucher_repurchase(payments: DataFrame, orders: DataFrame, customers: DataFrame,
                       buyers: DataFrame) -> DataFrame:
    """Customer records that paid with a voucher, per repeat flag of their person.

    Semi joins replace the distinct-then-join of order and customer keys; the
    missing repeat flag is filled before counting, so 0 appears once.
    """
    voucher_orders = payments.filter(F.col("payment_type") == "voucher").select("order_id")
    voucher_customers = (orders.select("order_id", "customer_id")
                         .join(voucher_orders, "order_id", "left_semi").select("customer_id"))
    records = customers.distinct().join(voucher_customers, "customer_id", "left_semi")
    flag = F.coalesce(F.col("is_repeat_buyer"), F.lit(0)).cast("int")
    return (records.join(buyers.select("customer_unique_id", "is_repeat_buyer"), "customer_unique_id", "left")
            .groupBy(flag.alias("is_repeat_buyer")).agg(F.count(F.lit(1)).alias("customer_count")))


def installment_behaviour(flags: DataFrame, orders: DataFrame, customers: DataFrame,
                          buyers: DataFrame) -> DataFrame:
    """Flagged payment rows joined to their order, customer record and person."""
    return (flags.select("order_id", "high_installment_flag")
            .join(orders.select("order_id", "customer_id"), "order_id")
            .join(customer_people(customers), "customer_id")
            .join(buyers.select("customer_unique_id", "is_repeat_buyer"), "customer_unique_id"))


def installment_repeat_counts(behaviour: DataFrame) -> DataFrame:
    """Payment rows per (high_installment_flag, is_repeat_buyer)."""
    return behaviour.groupBy("high_installment_flag", "is_repeat_buyer").agg(
        F.count(F.lit(1)).alias("payment_rows"))


# With exact quartiles; the jobs use approximate ones.
INSTALLMENT_REPEAT_COUNTS_EXACT_SQL = f"""
WITH f AS ({HIGH_INSTALLMENT_FLAG_EXACT_SQL}), b AS ({REPEAT_BUYERS_SQL})
SELECT high_installment_flag, is_repeat_buyer, count(*) AS payment_rows
FROM f JOIN market_orders USING (order_id)
JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM shoppers) USING (customer_id) JOIN b USING (customer_unique_id)
GROUP BY ALL
"""


def installment_repurchase_rate(behaviour: DataFrame) -> DataFrame:
    """Per installment flag: rows, rows of repeat buyers and their ratio."""
    return (behaviour.groupBy("high_installment_flag")
            .agg(F.count(F.lit(1)).alias("total"),
                 F.sum("is_repeat_buyer").cast("long").alias("num_repeat_buyers"))
            .withColumn("repurchase_rate", safe_ratio("num_repeat_buyers", "total")))


def installment_repeat_pivot(spark: SparkSession, counts: DataFrame) -> DataFrame:
    """The counts as a labelled 2x2 table, missing cells 0."""
    cells = counts.groupBy("high_installment_flag").agg(
        F.sum(F.when(F.col("is_repeat_buyer") == 0, F.col("payment_rows"))).alias("_n0"),
        F.sum(F.when(F.col("is_repeat_buyer") == 1, F.col("payment_rows"))).alias("_n1"))
    labels = spark.createDataFrame([(0, "Low Installment"), (1, "High Installment")],
                                   "high_installment_flag int, installment string")
    return (labels.join(cells, "high_installment_flag", "left")
            .select("installment", F.coalesce("_n0", F.lit(0)).cast("long").alias("non_repeat_buyers"),
                    F.coalesce("_n1", F.lit(0)).cast("long").alias("repeat_buyers")))


# --------------------------------------------------------------------------- reviews vs loyalty

def buyer_review_average(reviews: DataFrame, orders: DataFrame, customers: DataFrame,
                         buyers: DataFrame) -> DataFrame:
    """Mean review score per person, with the person's repeat flag."""
    return (reviews.select("order_id", "review_score")
            .join(orders.select("order_id", "customer_id"), "order_id")
            .join(customer_people(customers), "customer_id")
            .join(buyers.select("customer_unique_id", "is_repeat_buyer"), "customer_unique_id")
            .groupBy("customer_unique_id", "is_repeat_buyer")
            .agg(F.avg("review_score").alias("avg_review_score")))


def review_density(averages: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of persons' mean scores per repeat flag."""
    return gaussian_kde(averages, "is_repeat_buyer", "avg_review_score", points).select(
        F.col("is_repeat_buyer").cast("int").alias("is_repeat_buyer"), "point", "x", "density")


# --------------------------------------------------------------------------- category sales

def top_category_sales(share: DataFrame, threshold: float = 0.8,
                       category: str = "product_category_name_english") -> DataFrame:
    """Categories within the top ``threshold`` of cumulative sales, in percent."""
    return (share.filter(F.col("cumulative_share") <= threshold)
            .select(category, F.round("total_sales", 2).cast("decimal(28,2)").alias("total_sales"),
                    (F.col("sales_share") * 100).alias("sales_percent"),
                    (F.col("cumulative_share") * 100).alias("cumulative_percent")))


def category_review_summary(translated: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review count and mean score per English category over reviewed orders."""
    pairs = translated.select("order_id", "product_category_name_english").distinct()
    return (pairs.join(reviews.select("order_id", "review_score"), "order_id")
            .groupBy("product_category_name_english")
            .agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_review_score")))


# --------------------------------------------------------------------------- delivery analyses

def approx_delivery_quantiles_by_state(times: DataFrame, customers: DataFrame,
                                       relative_error: float = 0.001) -> DataFrame:
    """Approximate median and 90th percentile of delivery days per customer state.

    ``times`` holds ``customer_id`` and ``delivered_in_days`` per delivered
    order (see :func:`order_delivery_days`).

    ``percentile_approx`` is a mergeable sketch, so each task summarises its
    rows and only small sketches are shuffled, whatever the state's size.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    states = customers.select("customer_id", "customer_state").distinct()
    rows = times.filter(F.col("delivered_in_days").isNotNull()).join(states, "customer_id")
    q = F.percentile_approx("delivered_in_days", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (rows.groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("customer_state", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def seller_delivery_scorecard(items: DataFrame, orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per seller: orders, items, revenue, late deliveries and mean review score.

    Item measures are partial aggregates by seller, so the one very large
    seller is summed across tasks rather than in one. Order-level measures go
    through the distinct (seller, order) pairs.
    """
    sold = items.filter(F.col("seller_id").isNotNull()).distinct()
    item_stats = sold.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("price").cast("decimal(28,2)").alias("revenue"))
    pairs = sold.select("seller_id", "order_id").distinct()
    late = ((F.col("order_status") == "delivered")
            & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")))
    order_flags = orders.select("order_id", F.coalesce(late, F.lit(False)).alias("_late"))
    order_stats = (pairs.join(order_flags, "order_id", "left").groupBy("seller_id")
                   .agg(F.count(F.lit(1)).alias("orders"),
                        F.count(F.when(F.col("_late"), 1)).alias("late_orders")))
    review_stats = (pairs.join(reviews.select("order_id", "review_score"), "order_id")
                    .groupBy("seller_id").agg(F.avg("review_score").alias("avg_review_score")))
    return (item_stats.join(order_stats, "seller_id").join(review_stats, "seller_id", "left")
            .select("seller_id", "orders", "items", "revenue", "late_orders", "avg_review_score"))


def seller_concentration(scorecard: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the most revenue and their shares of all items,
    revenue and late orders, with the running revenue share.

    Totals are a one-row aggregate; the ranking is ``orderBy().limit(k)``,
    which Spark runs as a per-partition top-k and a small merge, never a sort
    of all sellers in one task. Ties go by seller id.
    """
    totals = scorecard.agg(F.sum("items").alias("_items"), F.sum("revenue").alias("_revenue"),
                           F.sum("late_orders").alias("_late"))
    top = scorecard.orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()).limit(k)
    ranked = top.crossJoin(F.broadcast(totals))
    order = Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("seller_id").asc())
    running = F.sum("revenue").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ranked.select(
        F.row_number().over(order).cast("int").alias("rank"), "seller_id", "items", "revenue", "late_orders",
        safe_ratio("items", "_items").alias("item_share"),
        safe_ratio("revenue", "_revenue").alias("revenue_share"),
        safe_ratio("late_orders", "_late").alias("late_share"),
        safe_ratio(running, "_revenue").alias("cumulative_revenue_share"))


def late_delivery_review_impact(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Review count, mean and share of low scores for late versus on-time orders."""
    delivered = orders.filter((F.col("order_status") == "delivered")
                              & F.col("order_delivered_customer_date").isNotNull()
                              & F.col("order_estimated_delivery_date").isNotNull())
    late = F.when(F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"), 1) \
        .otherwise(0).cast("int")
    return (delivered.select("order_id", late.alias("late"))
            .join(reviews.select("order_id", "review_score"), "order_id")
            .groupBy("late").agg(
                F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("avg_review_score"),
                F.avg(F.when(F.col("review_score") <= 2, 1.0).otherwise(0.0)).alias("share_low")))


def monthly_repeat_cohort(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Per month of first purchase: people, those who became repeat buyers, their share."""
    with_items = items.select("order_id").distinct()
    per_person = (orders.select("order_id", "customer_id", "order_purchase_timestamp")
                  .join(with_items, "order_id", "left_semi")
                  .join(customer_people(customers), "customer_id")
                  .groupBy("customer_unique_id")
                  .agg(F.min("order_purchase_timestamp").alias("_first"), F.count(F.lit(1)).alias("_n")))
    return (per_person.groupBy(F.trunc(F.to_date("_first"), "month").alias("cohort_month"))
            .agg(F.count(F.lit(1)).alias("people"),
                 F.count(F.when(F.col("_n") > 1, 1)).alias("repeat_people"))
            .withColumn("repeat_share", safe_ratio("repeat_people", "people")))


def state_pair_distance_summary(distance: DataFrame, customers: DataFrame, sellers: DataFrame,
                                times: DataFrame) -> DataFrame:
    """Per (customer state, seller state): items, mean distance, mean delivery days."""
    cstate = customers.select("customer_id", "customer_state").distinct()
    return (distance
            .join(cstate, "customer_id", "left")
            .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
            .join(times.select("order_id", "delivered_in_days"), "order_id", "left")
            .groupBy("customer_state", "seller_state")
            .agg(F.count(F.lit(1)).alias("items"),
                 F.avg("delivery_distance_in_km").alias("avg_distance_km"),
                 F.avg("delivered_in_days").alias("avg_delivered_days")))


def approx_buyers_by_state(customers: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Approximate (HyperLogLog++) and exact distinct people per customer state."""
    return customers.groupBy("customer_state").agg(
        F.approx_count_distinct("customer_unique_id", rsd=relative_sd).alias("approx_people"),
        F.count_distinct("customer_unique_id").alias("exact_people"))


def late_delivery_rate_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders, those later than the estimate, their share
    and the mean whole days late among the late ones.

    Orders need status ``delivered`` and both the delivery and the estimated
    date; states are taken as stored from the customer record (null its own
    group). A partial aggregate by state, so a dominant state costs nothing extra.
    """
    states = customers.select("customer_id", "customer_state").distinct()
    delivered = orders.filter((F.col("order_status") == "delivered")
                              & F.col("order_delivered_customer_date").isNotNull()
                              & F.col("order_estimated_delivery_date").isNotNull())
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    days_late = whole_days_between("order_estimated_delivery_date", "order_delivered_customer_date")
    return (delivered.join(states, "customer_id")
            .groupBy("customer_state")
            .agg(F.count(F.lit(1)).alias("orders"), F.count(F.when(late, 1)).alias("late_orders"),
                 F.avg(F.when(late, days_late)).alias("avg_days_late"))
            .select("customer_state", "orders", "late_orders",
                    safe_ratio("late_orders", "orders").alias("late_share"), "avg_days_late"))


def payment_type_repeat_share(payments: DataFrame, orders: DataFrame, customers: DataFrame,
                              buyers: DataFrame) -> DataFrame:
    """Per payment type: payment rows of persons with a repeat flag, those of repeat buyers, share.

    Raw payment rows (repeated rows count each time) are joined to their order,
    customer record and person; persons without an order with items have no
    flag and are left out. A null type is its own group.
    """
    joined = (payments.select("order_id", "payment_type")
              .join(orders.select("order_id", "customer_id"), "order_id")
              .join(customer_people(customers), "customer_id")
              .join(buyers.select("customer_unique_id", "is_repeat_buyer"), "customer_unique_id"))
    return (joined.groupBy("payment_type")
            .agg(F.count(F.lit(1)).alias("payment_rows"),
                 F.sum("is_repeat_buyer").cast("long").alias("repeat_rows"))
            .withColumn("repeat_share", safe_ratio("repeat_rows", "payment_rows")))


def category_repeat_rate(orders: DataFrame, customers: DataFrame, translated: DataFrame,
                         buyers: DataFrame) -> DataFrame:
    """Per English category: persons whose first order contains it, and the share who buy again.

    A person's first order is the earliest purchase (ties by ``order_id``)
    among their orders with items; ``translated`` gives the categories of each
    order (a null English name is its own category). The first order is a
    ``min`` over a struct, a partial aggregate per person.
    """
    with_items = translated.select("order_id").distinct()
    firsts = (orders.select("order_id", "customer_id", "order_purchase_timestamp")
              .join(with_items, "order_id", "left_semi")
              .join(customer_people(customers), "customer_id")
              .groupBy("customer_unique_id")
              .agg(F.min(F.struct("order_purchase_timestamp", "order_id")).alias("_f"))
              .select("customer_unique_id", F.col("_f.order_id").alias("order_id")))
    cats = translated.select("order_id", "product_category_name_english").distinct()
    return (firsts.join(cats, "order_id")
            .join(buyers.select("customer_unique_id", "is_repeat_buyer"), "customer_unique_id")
            .groupBy("product_category_name_english")
            .agg(F.count(F.lit(1)).alias("first_buyers"),
                 F.sum("is_repeat_buyer").cast("long").alias("repeat_buyers"))
            .withColumn("repeat_rate", safe_ratio("repeat_buyers", "first_buyers")))


def delivery_promise_accuracy(orders: DataFrame, items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state and purchase month: delivered orders, mean signed days from the
    estimated to the actual delivery (negative is early) and the share delivered late.

    An order counts once for every seller state among its items; orders need
    status ``delivered`` and both dates.
    """
    states = (items.select("order_id", "seller_id").distinct()
              .join(sellers.select("seller_id", "seller_state"), "seller_id")
              .select("order_id", "seller_state").distinct())
    delivered = orders.filter((F.col("order_status") == "delivered")
                              & F.col("order_delivered_customer_date").isNotNull()
                              & F.col("order_estimated_delivery_date").isNotNull())
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    rows = delivered.select(
        "order_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("purchase_month"),
        whole_days_between("order_estimated_delivery_date", "order_delivered_customer_date").alias("_d"),
        late.alias("_late"))
    return (rows.join(states, "order_id")
            .groupBy("seller_state", "purchase_month")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("_d").alias("avg_days_vs_estimate"),
                 F.avg(F.when(F.col("_late"), 1.0).otherwise(0.0)).alias("late_share")))


def order_delivery_days(orders: DataFrame) -> DataFrame:
    """Delivered orders with customer id and whole delivery days (null when a time is missing)."""
    return (orders.filter(F.col("order_status") == "delivered")
            .select("order_id", "customer_id",
                    whole_days_between("order_purchase_timestamp",
                                       "order_delivered_customer_date").alias("delivered_in_days")))



# --------------------------------------------------------------------------- SQL statements
# The same analyses in plain SQL over the raw tables, for cross-checking.

PEOPLE_SQL = "SELECT DISTINCT customer_id, customer_unique_id FROM shoppers"

PAYMENT_TYPE_COUNTS_SQL = f"""
SELECT payment_type, COUNT(*) AS count FROM ({PAYMENT_KEY_COUNTS_SQL}) k GROUP BY payment_type
"""

CATEGORY_DISTRIBUTION_SQL = f"""
SELECT category_grouped, COUNT(*) AS item_count, 100.0 * COUNT(*) / SUM(COUNT(*)) OVER () AS percent
FROM ({GROUP_LONG_TAIL_CATEGORIES_SQL}) g GROUP BY category_grouped
"""

REPEAT_CATEGORY_COUNTS_SQL = f"""
WITH b AS ({REPEAT_BUYERS_SQL}), p AS ({PEOPLE_SQL})
SELECT o.customer_id, pr.product_category_name, COUNT(*) AS count
FROM (SELECT DISTINCT * FROM order_items) i
JOIN market_orders o ON i.order_id = o.order_id
JOIN p ON o.customer_id = p.customer_id
JOIN products pr ON i.product_id = pr.product_id
WHERE p.customer_unique_id IN (SELECT customer_unique_id FROM b WHERE is_repeat_buyer = 1)
GROUP BY o.customer_id, pr.product_category_name
"""

REPEAT_CATEGORY_POPULARITY_SQL = f"""
SELECT product_category_name, CAST(SUM(count) AS BIGINT) AS total_purchases
FROM ({REPEAT_CATEGORY_COUNTS_SQL}) c GROUP BY product_category_name
"""

TOP_REPEAT_CATEGORIES_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM category_translation),
j AS (SELECT t.product_category_name_english, p.total_purchases
      FROM ({REPEAT_CATEGORY_POPULARITY_SQL}) p
      JOIN t ON lower(trim(p.product_category_name)) = lower(trim(t.product_category_name))),
r AS (SELECT CAST(row_number() OVER (ORDER BY total_purchases DESC, product_category_name_english ASC) AS INTEGER) AS rank,
             product_category_name_english, total_purchases FROM j)
SELECT * FROM r WHERE rank <= 10
"""

REPEAT_ORDER_GAPS_SQL = f"""
WITH b AS ({REPEAT_BUYERS_SQL}), p AS ({PEOPLE_SQL}),
r AS (SELECT p.customer_unique_id, o.order_id, o.order_purchase_timestamp
      FROM market_orders o JOIN p ON o.customer_id = p.customer_id
      WHERE p.customer_unique_id IN (SELECT customer_unique_id FROM b WHERE is_repeat_buyer = 1))
SELECT customer_unique_id, order_id, order_purchase_timestamp,
       lag(order_purchase_timestamp) OVER w AS prev_order_date,
       CAST(CASE WHEN row_number() OVER w = 1 THEN -1
            ELSE date_diff('day', CAST(lag(order_purchase_timestamp) OVER w AS DATE),
                           CAST(order_purchase_timestamp AS DATE)) END AS INTEGER) AS days_since_last_order
FROM r
WINDOW w AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
"""

ORDER_GAP_HISTOGRAM_SQL = f"""
WITH g AS (SELECT days_since_last_order AS d FROM ({REPEAT_ORDER_GAPS_SQL}) x WHERE days_since_last_order > 0),
bins(bin, bin_start, bin_end) AS (VALUES ('<1', 0, 1), ('1-3', 1, 3), ('3-7', 3, 7), ('7-14', 7, 14),
  ('14-30', 14, 30), ('30-60', 30, 60), ('60-90', 60, 90), ('90-180', 90, 180),
  ('180-365', 180, 365), ('365-730', 365, 730), ('>730', 730, 10000))
SELECT bin, CAST(bin_start AS INTEGER) AS bin_start,
       CAST((SELECT COUNT(*) FROM g WHERE d >= bin_start AND d < bin_end) AS BIGINT) AS order_count
FROM bins
"""

SPEED_DISTRIBUTION_SQL = f"""
SELECT delivery_speed_flag,
       CASE delivery_speed_flag WHEN 1 THEN 'Fast' WHEN 2 THEN 'Normal' WHEN 3 THEN 'Slow' END AS label,
       COUNT(*) AS order_count
FROM ({DELIVERY_SPEED_SQL}) s GROUP BY delivery_speed_flag
"""

REVIEW_BY_SPEED_SQL = f"""
SELECT s.delivery_speed_flag, avg(r.review_score) AS avg_review_score, COUNT(*) AS review_count
FROM ({CLEAN_REVIEWS_SQL}) r JOIN ({DELIVERY_SPEED_SQL}) s ON r.order_id = s.order_id
GROUP BY s.delivery_speed_flag
"""

REVIEW_BOX_STATS_SQL = f"""
WITH j AS (SELECT s.delivery_speed_flag AS f, CAST(r.review_score AS DOUBLE) AS v
           FROM ({CLEAN_REVIEWS_SQL}) r JOIN ({DELIVERY_SPEED_SQL}) s ON r.order_id = s.order_id),
q AS (SELECT f, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3
      FROM j GROUP BY f),
w AS (SELECT q.f, q.q1, q.median, q.q3,
             min(CASE WHEN j.v >= q.q1 - 1.5 * (q.q3 - q.q1) THEN j.v END) AS whisker_low,
             max(CASE WHEN j.v <= q.q3 + 1.5 * (q.q3 - q.q1) THEN j.v END) AS whisker_high
      FROM q JOIN j ON q.f = j.f GROUP BY q.f, q.q1, q.median, q.q3)
SELECT w.f AS delivery_speed_flag,
       CASE w.f WHEN 1 THEN 'Fast' WHEN 2 THEN 'Normal' WHEN 3 THEN 'Slow' END AS label,
       w.q1, w.median, w.q3, w.whisker_low, w.whisker_high,
       (SELECT COUNT(*) FROM j WHERE j.f = w.f AND (j.v < w.whisker_low OR j.v > w.whisker_high)) AS outliers
FROM w
"""

ORDERS_BY_HOUR_SQL = """
SELECT CAST(hour(order_purchase_timestamp) AS INTEGER) AS time_of_purchase, COUNT(*) AS num_orders
FROM market_orders WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
GROUP BY 1
"""

VOUCHER_REPURCHASE_SQL = f"""
WITH b AS ({REPEAT_BUYERS_SQL}),
vc AS (SELECT DISTINCT customer_id FROM market_orders
       WHERE order_id IN (SELECT order_id FROM order_payments WHERE payment_type = 'voucher')),
recs AS (SELECT DISTINCT * FROM shoppers WHERE customer_id IN (SELECT customer_id FROM vc))
SELECT CAST(COALESCE(b.is_repeat_buyer, 0) AS INTEGER) AS is_repeat_buyer, COUNT(*) AS customer_count
FROM recs LEFT JOIN b ON recs.customer_unique_id = b.customer_unique_id
GROUP BY 1
"""

BUYER_REVIEW_AVERAGE_SQL = f"""
WITH b AS ({REPEAT_BUYERS_SQL}), p AS ({PEOPLE_SQL})
SELECT p.customer_unique_id, b.is_repeat_buyer, avg(r.review_score) AS avg_review_score
FROM ({CLEAN_REVIEWS_SQL}) r
JOIN market_orders o ON r.order_id = o.order_id
JOIN p ON o.customer_id = p.customer_id
JOIN b ON p.customer_unique_id = b.customer_unique_id
GROUP BY p.customer_unique_id, b.is_repeat_buyer
"""

TOP_CATEGORY_SALES_SQL = f"""
SELECT product_category_name_english, CAST(round(total_sales, 2) AS DECIMAL(28,2)) AS total_sales,
       sales_share * 100 AS sales_percent, cumulative_share * 100 AS cumulative_percent
FROM ({CATEGORY_SALES_SHARE_SQL}) s WHERE cumulative_share <= 0.8
"""

CATEGORY_REVIEW_SUMMARY_SQL = f"""
WITH pairs AS (SELECT DISTINCT order_id, product_category_name_english FROM ({TRANSLATE_CATEGORIES_SQL}) t)
SELECT pairs.product_category_name_english, COUNT(*) AS reviews, avg(r.review_score) AS avg_review_score
FROM pairs JOIN ({CLEAN_REVIEWS_SQL}) r ON pairs.order_id = r.order_id
GROUP BY pairs.product_category_name_english
"""

SELLER_DELIVERY_SCORECARD_SQL = f"""
WITH sold AS (SELECT DISTINCT * FROM order_items WHERE seller_id IS NOT NULL),
pairs AS (SELECT DISTINCT seller_id, order_id FROM sold),
i AS (SELECT seller_id, COUNT(*) AS items, CAST(SUM(price) AS DECIMAL(28,2)) AS revenue FROM sold GROUP BY seller_id),
o AS (SELECT pairs.seller_id, COUNT(*) AS orders,
             COUNT(CASE WHEN m.order_status = 'delivered'
                         AND m.order_delivered_customer_date > m.order_estimated_delivery_date THEN 1 END) AS late_orders
      FROM pairs LEFT JOIN market_orders m ON pairs.order_id = m.order_id GROUP BY pairs.seller_id),
r AS (SELECT pairs.seller_id, avg(r.review_score) AS avg_review_score
      FROM pairs JOIN ({CLEAN_REVIEWS_SQL}) r ON pairs.order_id = r.order_id GROUP BY pairs.seller_id)
SELECT i.seller_id, o.orders, i.items, i.revenue, o.late_orders, r.avg_review_score
FROM i JOIN o ON i.seller_id = o.seller_id LEFT JOIN r ON i.seller_id = r.seller_id
"""

LATE_DELIVERY_REVIEW_IMPACT_SQL = f"""
SELECT CAST(CASE WHEN o.order_delivered_customer_date > o.order_estimated_delivery_date THEN 1 ELSE 0 END AS INTEGER) AS late,
       COUNT(*) AS reviews, avg(r.review_score) AS avg_review_score,
       avg(CASE WHEN r.review_score <= 2 THEN 1.0 ELSE 0.0 END) AS share_low
FROM market_orders o JOIN ({CLEAN_REVIEWS_SQL}) r ON o.order_id = r.order_id
WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
  AND o.order_estimated_delivery_date IS NOT NULL
GROUP BY 1
"""

MONTHLY_REPEAT_COHORT_SQL = f"""
WITH p AS ({PEOPLE_SQL}),
per AS (SELECT p.customer_unique_id, min(o.order_purchase_timestamp) AS first_ts, COUNT(DISTINCT o.order_id) AS n
        FROM market_orders o JOIN p ON o.customer_id = p.customer_id
        WHERE o.order_id IN (SELECT order_id FROM order_items)
        GROUP BY p.customer_unique_id)
SELECT CAST(date_trunc('month', first_ts) AS DATE) AS cohort_month, COUNT(*) AS people,
       COUNT(CASE WHEN n > 1 THEN 1 END) AS repeat_people,
       COUNT(CASE WHEN n > 1 THEN 1 END) / COUNT(*) AS repeat_share
FROM per GROUP BY 1
"""

STATE_PAIR_DISTANCE_SUMMARY_SQL = f"""
WITH d AS ({DELIVERY_DISTANCE_SQL}),
cs AS (SELECT DISTINCT customer_id, customer_state FROM shoppers),
t AS ({DELIVERY_TIME_SQL})
SELECT cs.customer_state, s.seller_state, COUNT(*) AS items,
       avg(d.delivery_distance_in_km) AS avg_distance_km, avg(t.delivered_in_days) AS avg_delivered_days
FROM d LEFT JOIN cs ON d.customer_id = cs.customer_id
LEFT JOIN sellers s ON d.seller_id = s.seller_id
LEFT JOIN t ON d.order_id = t.order_id
GROUP BY cs.customer_state, s.seller_state
"""

LATE_DELIVERY_RATE_BY_STATE_SQL = """
WITH cs AS (SELECT DISTINCT customer_id, customer_state FROM shoppers),
d AS (SELECT o.*, cs.customer_state,
             o.order_delivered_customer_date > o.order_estimated_delivery_date AS late,
             CAST(round(CAST(date_diff('second', o.order_estimated_delivery_date, o.order_delivered_customer_date)
                             AS DECIMAL(20,0)) / 86400, 0) AS DOUBLE) AS days_late
      FROM market_orders o JOIN cs ON o.customer_id = cs.customer_id
      WHERE o.order_status = 'delivered' AND o.order_delivered_customer_date IS NOT NULL
        AND o.order_estimated_delivery_date IS NOT NULL)
SELECT customer_state, COUNT(*) AS orders, COUNT(CASE WHEN late THEN 1 END) AS late_orders,
       CAST(COUNT(CASE WHEN late THEN 1 END) AS DOUBLE) / COUNT(*) AS late_share,
       avg(CASE WHEN late THEN days_late END) AS avg_days_late
FROM d GROUP BY customer_state
"""

PAYMENT_TYPE_REPEAT_SHARE_SQL = f"""
WITH b AS ({REPEAT_BUYERS_SQL}), p AS ({PEOPLE_SQL})
SELECT pay.payment_type, COUNT(*) AS payment_rows, CAST(SUM(b.is_repeat_buyer) AS BIGINT) AS repeat_rows,
       CAST(SUM(b.is_repeat_buyer) AS DOUBLE) / COUNT(*) AS repeat_share
FROM order_payments pay JOIN market_orders o ON pay.order_id = o.order_id
JOIN p ON o.customer_id = p.customer_id
JOIN b ON p.customer_unique_id = b.customer_unique_id
GROUP BY pay.payment_type
"""

CATEGORY_REPEAT_RATE_SQL = f"""
WITH b AS ({REPEAT_BUYERS_SQL}), p AS ({PEOPLE_SQL}), t AS ({TRANSLATE_CATEGORIES_SQL}),
f AS (SELECT p.customer_unique_id,
             arg_min(o.order_id, (o.order_purchase_timestamp, o.order_id)) AS order_id
      FROM market_orders o JOIN p ON o.customer_id = p.customer_id
      WHERE o.order_id IN (SELECT order_id FROM t)
      GROUP BY p.customer_unique_id),
c AS (SELECT DISTINCT order_id, product_category_name_english FROM t)
SELECT c.product_category_name_english, COUNT(*) AS first_buyers,
       CAST(SUM(b.is_repeat_buyer) AS BIGINT) AS repeat_buyers,
       CAST(SUM(b.is_repeat_buyer) AS DOUBLE) / COUNT(*) AS repeat_rate
FROM f JOIN c ON f.order_id = c.order_id JOIN b ON f.customer_unique_id = b.customer_unique_id
GROUP BY c.product_category_name_english
"""

DELIVERY_PROMISE_ACCURACY_SQL = """
WITH st AS (SELECT DISTINCT i.order_id, s.seller_state
            FROM (SELECT DISTINCT order_id, seller_id FROM order_items) i
            JOIN sellers s ON i.seller_id = s.seller_id),
d AS (SELECT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS purchase_month,
             CAST(round(CAST(date_diff('second', order_estimated_delivery_date, order_delivered_customer_date)
                             AS DECIMAL(20,0)) / 86400, 0) AS DOUBLE) AS dd,
             order_delivered_customer_date > order_estimated_delivery_date AS late
      FROM market_orders
      WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
        AND order_estimated_delivery_date IS NOT NULL)
SELECT st.seller_state, d.purchase_month, COUNT(*) AS orders, avg(d.dd) AS avg_days_vs_estimate,
       avg(CASE WHEN d.late THEN 1.0 ELSE 0.0 END) AS late_share
FROM d JOIN st ON d.order_id = st.order_id
GROUP BY st.seller_state, d.purchase_month
"""

SELLER_CONCENTRATION_SQL = f"""
WITH sc AS ({SELLER_DELIVERY_SCORECARD_SQL}),
tot AS (SELECT SUM(items) AS ti, SUM(revenue) AS tr, SUM(late_orders) AS tl FROM sc),
r AS (SELECT *, row_number() OVER (ORDER BY revenue DESC NULLS LAST, seller_id ASC) AS rk FROM sc)
SELECT CAST(rk AS INTEGER) AS rank, seller_id, items, revenue, late_orders,
       CAST(items AS DOUBLE) / NULLIF(ti, 0) AS item_share,
       CAST(revenue AS DOUBLE) / NULLIF(CAST(tr AS DOUBLE), 0) AS revenue_share,
       CAST(late_orders AS DOUBLE) / NULLIF(tl, 0) AS late_share,
       CAST(SUM(revenue) OVER (ORDER BY rk ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / NULLIF(CAST(tr AS DOUBLE), 0) AS cumulative_revenue_share
FROM r, tot WHERE rk <= 10
"""
