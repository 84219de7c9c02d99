"""Feature derivations: delivery, distance, payment, loyalty and category features.

Scalar statistics (a global mean, quartile bounds) stay lazy: they are one-row
aggregates joined back with a broadcast cross join, never collected to the
driver and fed back as literals, so Catalyst plans the whole job at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import haversine_km, money_quotient, whole_days_between
from marketlens.session import materialize, stored


# --------------------------------------------------------------------------- delivery

def delivery_time(orders: DataFrame, drop_incomplete: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Per delivered order: purchase hour and month and whole days to delivery.

    Status must be exactly ``delivered``. Orders missing a time keep a null
    ``delivered_in_days`` unless ``drop_incomplete`` removes them. Columns named in ``keep`` stay.
    """
    out = (orders.filter(F.col("order_status") == "delivered")
           .select("order_id", "order_purchase_timestamp", "order_delivered_customer_date",
                   F.hour("order_purchase_timestamp").alias("time_of_purchase"),
                   F.month("order_purchase_timestamp").alias("month_of_purchase"),
                   whole_days_between("order_purchase_timestamp",
                                      "order_delivered_customer_date").alias("delivered_in_days"), *keep))
    if drop_incomplete:
        out = out.filter(F.col("order_purchase_timestamp").isNotNull()
                         & F.col("order_delivered_customer_date").isNotNull())
    return out


DELIVERY_TIME_SQL = """
SELECT order_id, order_purchase_timestamp, order_delivered_customer_date,
       CAST(hour(order_purchase_timestamp) AS INTEGER) AS time_of_purchase,
       CAST(month(order_purchase_timestamp) AS INTEGER) AS month_of_purchase,
       CAST(round(CAST(date_diff('second', order_purchase_timestamp, order_delivered_customer_date)
                       AS DECIMAL(20,0)) / 86400, 0) AS DOUBLE) AS delivered_in_days
FROM market_orders WHERE order_status = 'delivered'
"""


def delivery_speed(times: DataFrame, column: str = "delivered_in_days", keep: tuple[str, ...] = ()) -> DataFrame:
    """Flag each order fast (1), normal (2) or slow (3) against the global mean m.

    1 if days <= m - 1, 2 if days <= m + 1, else 3; a null gets 3. The mean is
    a one-row aggregate broadcast to every row. When rows exist but none has a
    value the job fails rather than flagging everything slow. Columns named in ``keep`` stay.
    """
    mean = times.agg(F.avg(column).alias("_mean_days"))
    days = F.col(column)
    m = F.col("_mean_days")
    flag = (F.when(m.isNull(), F.raise_error(F.lit(f"no non-null {column} to average")))
            .when(days <= m - 1, 1).when(days <= m + 1, 2).otherwise(3))
    return (times.crossJoin(F.broadcast(mean))
            .select("order_id", column, flag.cast("int").alias("delivery_speed_flag"), *keep))


DELIVERY_SPEED_SQL = f"""
WITH t AS ({DELIVERY_TIME_SQL}), m AS (SELECT avg(delivered_in_days) AS m FROM t)
SELECT order_id, delivered_in_days,
       CAST(CASE WHEN delivered_in_days <= m - 1 THEN 1 WHEN delivered_in_days <= m + 1 THEN 2 ELSE 3 END
            AS INTEGER) AS delivery_speed_flag
FROM t, m
"""


# --------------------------------------------------------------------------- locations

def zip_centroids(geo: DataFrame) -> DataFrame:
    """Mean latitude and longitude per exact zip-prefix text; repeated points count again."""
    return geo.groupBy("geolocation_zip_code_prefix").agg(
        F.avg("geolocation_lat").alias("avg_lat"), F.avg("geolocation_lng").alias("avg_lng"))


ZIP_CENTROIDS_SQL = """
SELECT geolocation_zip_code_prefix, avg(geolocation_lat) AS avg_lat, avg(geolocation_lng) AS avg_lng
FROM geolocation GROUP BY geolocation_zip_code_prefix
"""


def locate_parties(parties: DataFrame, centroids: DataFrame, zip_column: str,
                   lat_name: str = "latitude", lng_name: str = "longitude") -> DataFrame:
    """Attach the centroid of each party's zip (exact text), null when unknown.

    There is at most one centroid per zip prefix and the prefix space is
    bounded, so adaptive execution broadcasts the centroid side.
    """
    # The centroid side keeps its own column names through the join and is
    # renamed afterwards, so repeated lookups share one identical subplan and
    # Spark reuses its exchange instead of aggregating the points again.
    side = f"_centroid_{lat_name}"
    c = centroids.select("geolocation_zip_code_prefix", "avg_lat", "avg_lng").alias(side)
    joined = parties.join(c, F.col(zip_column) == F.col(f"{side}.geolocation_zip_code_prefix"), "left")
    return joined.select(*[F.col(x) for x in parties.columns],
                         F.col(f"{side}.avg_lat").alias(lat_name), F.col(f"{side}.avg_lng").alias(lng_name))


def party_locations(customers: DataFrame, sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """Every distinct customer record and every seller with its zip centroid."""
    parties = (customers.select(F.lit("customer").alias("party"), F.col("customer_id").alias("party_id"),
                                F.col("customer_zip_code_prefix").alias("zip")).distinct()
               .unionByName(sellers.select(F.lit("seller").alias("party"),
                                           F.col("seller_id").alias("party_id"),
                                           F.col("seller_zip_code_prefix").alias("zip"))))
    return locate_parties(parties, zip_centroids(geo), "zip").select(
        "party", "party_id", "zip", "latitude", "longitude")


PARTY_LOCATIONS_SQL = f"""
WITH c AS ({ZIP_CENTROIDS_SQL}),
p AS (SELECT DISTINCT 'customer' AS party, customer_id AS party_id, customer_zip_code_prefix AS zip FROM shoppers
      UNION ALL SELECT 'seller', seller_id, seller_zip_code_prefix FROM sellers)
SELECT p.party, p.party_id, p.zip, c.avg_lat AS latitude, c.avg_lng AS longitude
FROM p LEFT JOIN c ON p.zip = c.geolocation_zip_code_prefix
"""


def delivery_distance(orders: DataFrame, items: DataFrame, customers: DataFrame,
                      sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """Haversine km between customer and seller zip centroids, one row per item.

    Left joins keep every item: an unknown customer, seller or zip yields a
    null distance. Customer records are deduplicated first so repeated records
    cannot multiply items. The seller and centroid sides are small dimension
    tables; the one very large seller is harmless because adaptive execution
    broadcasts the seller table or splits its skewed partition.
    """
    # One row per zip prefix (a bounded key space), stored once and read by both lookups.
    centroids = materialize(zip_centroids(geo))
    cust = customers.select("customer_id", "customer_zip_code_prefix").distinct()
    base = (items.select("order_id", "seller_id")
            .join(orders.select("order_id", "customer_id"), "order_id", "left")
            .join(cust, "customer_id", "left")
            .join(sellers.select("seller_id", "seller_zip_code_prefix"), "seller_id", "left"))
    base = locate_parties(base, centroids, "customer_zip_code_prefix", "_c_lat", "_c_lng")
    base = locate_parties(base, centroids, "seller_zip_code_prefix", "_s_lat", "_s_lng")
    km = F.round(haversine_km("_c_lat", "_c_lng", "_s_lat", "_s_lng"), 2)
    return base.select("order_id", "customer_id", "seller_id", km.alias("delivery_distance_in_km"))


DELIVERY_DISTANCE_SQL = f"""
WITH c AS ({ZIP_CENTROIDS_SQL}),
cust AS (SELECT DISTINCT customer_id, customer_zip_code_prefix FROM shoppers),
b AS (
  SELECT i.order_id, o.customer_id, i.seller_id,
         cc.avg_lat AS clat, cc.avg_lng AS clng, sc.avg_lat AS slat, sc.avg_lng AS slng
  FROM order_items i
  LEFT JOIN market_orders o ON i.order_id = o.order_id
  LEFT JOIN cust ON o.customer_id = cust.customer_id
  LEFT JOIN sellers s ON i.seller_id = s.seller_id
  LEFT JOIN c cc ON cust.customer_zip_code_prefix = cc.geolocation_zip_code_prefix
  LEFT JOIN c sc ON s.seller_zip_code_prefix = sc.geolocation_zip_code_prefix),
h AS (
  SELECT *, pow(sin(radians(slat - clat) / 2), 2)
            + cos(radians(clat)) * cos(radians(slat)) * pow(sin(radians(slng - clng) / 2), 2) AS a
  FROM b)
SELECT order_id, customer_id, seller_id,
       round(2 * 6371.0 * atan2(sqrt(CASE WHEN a > 1 THEN 1.0 ELSE a END),
                                sqrt(1 - CASE WHEN a > 1 THEN 1.0 ELSE a END)), 2) AS delivery_distance_in_km
FROM h
"""


# --------------------------------------------------------------------------- payments

def voucher_flag(payments: DataFrame) -> DataFrame:
    """``used_voucher`` = 1 when this payment row's type is exactly ``voucher``."""
    return payments.select("order_id", "payment_sequential", "payment_type",
                           _voucher_col().alias("used_voucher"))


def _voucher_col() -> Column:
    return F.when(F.col("payment_type") == "voucher", 1).otherwise(0).cast("int")


VOUCHER_FLAG_SQL = """
SELECT order_id, payment_sequential, payment_type,
       CAST(CASE WHEN payment_type = 'voucher' THEN 1 ELSE 0 END AS INTEGER) AS used_voucher
FROM order_payments
"""


def _installment_value_col() -> Column:
    inst = F.col("payment_installments")
    return (F.when(inst > 0, money_quotient("payment_value", inst))
            .otherwise(F.lit(0).cast("decimal(18,2)")))


def installment_value(payments: DataFrame) -> DataFrame:
    """Value of one installment to the cent (half up); 0 without positive installments."""
    return payments.select("order_id", "payment_sequential", "payment_value", "payment_installments",
                           _installment_value_col().alias("installment_value"))


INSTALLMENT_VALUE_SQL = """
SELECT order_id, payment_sequential, payment_value, payment_installments,
       CAST(CASE WHEN payment_installments > 0
                 THEN CAST(sign(CAST(payment_value * 100 AS BIGINT))
                           * ((abs(CAST(payment_value * 100 AS BIGINT)) * 2 + payment_installments)
                              // (2 * payment_installments)) AS DECIMAL(18,0)) * 0.01
                 ELSE 0 END AS DECIMAL(18,2)) AS installment_value
FROM order_payments
"""


def iqr_bounds(df: DataFrame, columns: list[str], relative_error: float = 0.001) -> DataFrame:
    """Approximate quartiles and 1.5-IQR fences of several columns in one pass.

    One aggregate computes every column's quartiles with a mergeable sketch
    (``percentile_approx``), so map-side partial aggregation bounds the work
    per task. ``relative_error`` bounds the rank error; 0 gives exact ranks
    (memory then grows with the data, so keep it for tests).
    """
    accuracy = 2_000_000_000 if relative_error <= 0 else max(1, int(round(1.0 / relative_error)))
    aggs = [F.percentile_approx(F.col(c).cast("double"), F.array(F.lit(0.25), F.lit(0.75)),
                                accuracy).alias(f"_q_{i}") for i, c in enumerate(columns)]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_q_{i}")[0].alias("q1"),
                              F.col(f"_q_{i}")[1].alias("q3")) for i, c in enumerate(columns)])
    long = wide.select(F.inline(rows))
    iqr = F.col("q3") - F.col("q1")
    return long.select("column_name", "q1", "q3", (F.col("q1") - 1.5 * iqr).alias("lower"),
                       (F.col("q3") + 1.5 * iqr).alias("upper"))


def _bounds_wide(bounds: DataFrame, columns: list[str]) -> DataFrame:
    """Turn the long bounds table into one row with ``<col>_lower``/``<col>_upper``."""
    aggs = []
    for c in columns:
        aggs.append(F.max(F.when(F.col("column_name") == c, F.col("lower"))).alias(f"{c}_lower"))
        aggs.append(F.max(F.when(F.col("column_name") == c, F.col("upper"))).alias(f"{c}_upper"))
    return bounds.agg(*aggs)


def _clamp(value: Column, lower: Column, upper: Column) -> Column:
    # A when-chain, not least/greatest, so a null value stays null.
    v = value.cast("double")
    return F.when(v < lower, lower).when(v > upper, upper).otherwise(v)


def iqr_cap(df: DataFrame, columns: list[str], bounds: DataFrame | None = None,
            relative_error: float = 0.001) -> DataFrame:
    """Add ``<column>_capped``: each value clamped to its 1.5-IQR fences, as double."""
    if bounds is None:
        bounds = iqr_bounds(df, columns, relative_error)
    wide = _bounds_wide(bounds, columns)
    out = df.crossJoin(F.broadcast(wide))
    for c in columns:
        out = out.withColumn(f"{c}_capped", _clamp(F.col(c), F.col(f"{c}_lower"), F.col(f"{c}_upper")))
    return out.drop(*[f"{c}_{s}" for c in columns for s in ("lower", "upper")])


def payment_installment_features(clean: DataFrame) -> DataFrame:
    """Cleaned payments with ``installment_value`` and ``used_voucher`` added."""
    return clean.select("*", _installment_value_col().alias("installment_value"),
                        _voucher_col().alias("used_voucher"))


def high_installment_flag(clean: DataFrame, relative_error: float = 0.001,
                          materialize_input: bool = True) -> DataFrame:
    """Flag payments with many or small installments against non-voucher means.

    Both installment count and installment value are capped at their 1.5-IQR
    fences; the means of the capped columns come from non-voucher rows with a
    positive value. The flag is 0 for sequence 0, else 1 when capped count >=
    its mean or capped value <= its mean (both inclusive), else 0. The input is
    stored once because the statistics need two passes before the rows.
    """
    cols = ["installment_value", "payment_installments"]
    base = payment_installment_features(clean)
    if materialize_input:
        # Three passes (quartiles, means, rows) read one stored copy.
        base = stored(base)
    capped = iqr_cap(base, cols, relative_error=relative_error)
    eligible = (F.col("payment_value") > 0) & (F.col("used_voucher") == 0)
    means = capped.agg(
        F.avg(F.when(eligible, F.col("payment_installments_capped"))).alias("_avg_inst"),
        F.avg(F.when(eligible, F.col("installment_value_capped"))).alias("_avg_val"))
    flag = (F.when(F.col("payment_sequential") == 0, 0)
            .when((F.col("payment_installments_capped") >= F.col("_avg_inst"))
                  | (F.col("installment_value_capped") <= F.col("_avg_val")), 1)
            .otherwise(0).cast("int"))
    return (capped.crossJoin(F.broadcast(means))
            .select("order_id", "payment_type", "payment_sequential", "payment_value",
                    "payment_installments", "installment_value", "installment_value_capped",
                    flag.alias("high_installment_flag"), "used_voucher"))


# The flag with exact quartiles (nearest-rank, as percentile_approx with no error).
HIGH_INSTALLMENT_FLAG_EXACT_SQL = """
WITH c AS (
  SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
  FROM order_payments
  WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND payment_type IS NOT NULL
    AND payment_installments IS NOT NULL AND payment_value IS NOT NULL
    AND payment_installments <> 0 AND payment_value <> 0),
f AS (
  SELECT *,
         CAST(CASE WHEN payment_installments > 0
                   THEN CAST(sign(CAST(payment_value * 100 AS BIGINT))
                             * ((abs(CAST(payment_value * 100 AS BIGINT)) * 2 + payment_installments)
                                // (2 * payment_installments)) AS DECIMAL(18,0)) * 0.01
                   ELSE 0 END AS DECIMAL(18,2)) AS installment_value,
         CASE WHEN payment_type = 'voucher' THEN 1 ELSE 0 END AS used_voucher
  FROM c),
q AS (
  SELECT quantile_disc(CAST(installment_value AS DOUBLE), 0.25) AS v1,
         quantile_disc(CAST(installment_value AS DOUBLE), 0.75) AS v3,
         quantile_disc(CAST(payment_installments AS DOUBLE), 0.25) AS i1,
         quantile_disc(CAST(payment_installments AS DOUBLE), 0.75) AS i3
  FROM f),
b AS (SELECT v1 - 1.5 * (v3 - v1) AS vlo, v3 + 1.5 * (v3 - v1) AS vhi,
             i1 - 1.5 * (i3 - i1) AS ilo, i3 + 1.5 * (i3 - i1) AS ihi FROM q),
k AS (
  SELECT f.*,
         CASE WHEN CAST(installment_value AS DOUBLE) < vlo THEN vlo
              WHEN CAST(installment_value AS DOUBLE) > vhi THEN vhi
              ELSE CAST(installment_value AS DOUBLE) END AS installment_value_capped,
         CASE WHEN CAST(payment_installments AS DOUBLE) < ilo THEN ilo
              WHEN CAST(payment_installments AS DOUBLE) > ihi THEN ihi
              ELSE CAST(payment_installments AS DOUBLE) END AS payment_installments_capped
  FROM f, b),
m AS (
  SELECT avg(CASE WHEN payment_value > 0 AND used_voucher = 0 THEN payment_installments_capped END) AS ai,
         avg(CASE WHEN payment_value > 0 AND used_voucher = 0 THEN installment_value_capped END) AS av
  FROM k)
SELECT order_id, payment_type, payment_sequential, payment_value, payment_installments, installment_value,
       installment_value_capped,
       CAST(CASE WHEN payment_sequential = 0 THEN 0
                 WHEN payment_installments_capped >= ai OR installment_value_capped <= av THEN 1
                 ELSE 0 END AS INTEGER) AS high_installment_flag,
       CAST(used_voucher AS INTEGER) AS used_voucher
FROM k, m
"""


# --------------------------------------------------------------------------- loyalty

def customer_people(customers: DataFrame) -> DataFrame:
    """One row per customer record: ``customer_id`` -> ``customer_unique_id``."""
    return customers.select("customer_id", "customer_unique_id").distinct()


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: sum of item prices (repeated item rows once), freight excluded.

    Rows with equal order and item number are copies. Both the removal of copies and the
    sum start before the shuffle, so an order holding a large share of all items is spread over many tasks.
    """
    return (items.groupBy("order_id", "order_item_id").agg(F.max("price").alias("price"))
            .groupBy("order_id").agg(F.sum("price").alias("order_value"), F.count(F.lit(1)).alias("item_rows")))


def repeat_buyers(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """Per person: distinct orders with items, item spend without freight, repeat flag.

    Work is pre-aggregated to one row per order before it meets the person
    key, so a person with very many orders costs one partial aggregate per
    task, never a group held in one task. Every order status counts.
    """
    per_order = (order_item_totals(items)
                 .join(orders.select("order_id", "customer_id"), "order_id")
                 .join(customer_people(customers), "customer_id"))
    n = F.count(F.lit(1))
    return per_order.groupBy("customer_unique_id").agg(
        n.alias("num_orders"),
        F.sum("order_value").cast("decimal(28,2)").alias("total_purchase_value"),
        F.when(n > 1, 1).otherwise(0).cast("int").alias("is_repeat_buyer"))


REPEAT_BUYERS_SQL = """
WITH people AS (SELECT DISTINCT customer_id, customer_unique_id FROM shoppers),
items AS (SELECT DISTINCT * FROM order_items)
SELECT p.customer_unique_id, CAST(COUNT(DISTINCT o.order_id) AS BIGINT) AS num_orders,
       CAST(SUM(i.price) AS DECIMAL(28,2)) AS total_purchase_value,
       CAST(CASE WHEN COUNT(DISTINCT o.order_id) > 1 THEN 1 ELSE 0 END AS INTEGER) AS is_repeat_buyer
FROM market_orders o JOIN people p ON o.customer_id = p.customer_id
JOIN items i ON o.order_id = i.order_id
GROUP BY p.customer_unique_id
"""


# --------------------------------------------------------------------------- categories

def normalise_category(c: str | Column) -> Column:
    """Trim spaces (U+0020) and lower-case, for matching category names."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def translate_categories(items: DataFrame, products: DataFrame, translation: DataFrame) -> DataFrame:
    """Attach the English category to every item through its product.

    Every matching translation row yields a row, so a doubly translated name
    multiplies items. The translation list is a fixed reference table and is
    broadcast; products are joined by a shuffled (skew-split) join because a
    product catalogue grows with the business.
    """
    prods = products.select("product_id", normalise_category("product_category_name").alias("_cat"))
    trans = translation.select(normalise_category("product_category_name").alias("_tcat"),
                               "product_category_name_english")
    return (items.select("order_id", "order_item_id", "product_id", "seller_id", "price")
            .join(prods, "product_id", "left")
            .join(F.broadcast(trans), F.col("_cat") == F.col("_tcat"), "left")
            .select("order_id", "order_item_id", "product_id", "seller_id", "price",
                    "product_category_name_english"))


TRANSLATE_CATEGORIES_SQL = """
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, t.product_category_name_english
FROM order_items i
LEFT JOIN products p ON i.product_id = p.product_id
LEFT JOIN category_translation t
  ON lower(trim(p.product_category_name)) = lower(trim(t.product_category_name))
"""


def category_sales_share(df: DataFrame, category: str = "product_category_name_english",
                         value: str = "price") -> DataFrame:
    """Per category: exact total sales, share of all sales, running share.

    Groups are ordered by sales descending, then name, null last. The running
    total runs over the per-category aggregate (one row per category, a
    bounded reference list), so its single-partition window is cheap.
    """
    totals = df.groupBy(category).agg(F.sum(value).cast("decimal(28,2)").alias("total_sales"))
    grand = F.sum("total_sales").over(Window.partitionBy())
    order = Window.orderBy(F.col("total_sales").desc(), F.col(category).asc_nulls_last()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return totals.select(
        category, "total_sales",
        F.try_divide(F.col("total_sales").cast("double"), grand.cast("double")).alias("sales_share"),
        F.try_divide(F.sum("total_sales").over(order).cast("double"), grand.cast("double"))
        .alias("cumulative_share"))


CATEGORY_SALES_SHARE_SQL = f"""
WITH t AS ({TRANSLATE_CATEGORIES_SQL}),
g AS (SELECT product_category_name_english, CAST(SUM(price) AS DECIMAL(28,2)) AS total_sales
      FROM t GROUP BY product_category_name_english)
SELECT product_category_name_english, total_sales,
       CAST(total_sales AS DOUBLE) / CAST(SUM(total_sales) OVER () AS DOUBLE) AS sales_share,
       CAST(SUM(total_sales) OVER (ORDER BY total_sales DESC, product_category_name_english ASC NULLS LAST
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE)
         / CAST(SUM(total_sales) OVER () AS DOUBLE) AS cumulative_share
FROM g
"""


def group_long_tail(df: DataFrame, category: str = "product_category_name_english",
                    value: str = "price", threshold: float = 0.8) -> DataFrame:
    """Keep a category's name when its running share is within ``threshold``, else ``other``.

    The category that crosses the threshold is excluded, and a null category
    is always ``other`` although it takes part in the running share.
    """
    # One row per category, stored once: the rows below and any later index
    # over the grouped labels read it instead of re-aggregating the items.
    share = materialize(category_sales_share(df, category, value).select(
        F.col(category).alias("_grp"), "cumulative_share"))
    grouped = F.when(F.col(category).isNotNull() & (F.col("cumulative_share") <= threshold),
                     F.col(category)).otherwise(F.lit("other"))
    return (df.join(F.broadcast(share), F.col(category) == F.col("_grp"), "left")
            .withColumn("category_grouped", grouped).drop("_grp", "cumulative_share"))


def group_long_tail_categories(items: DataFrame, products: DataFrame, translation: DataFrame,
                               threshold: float = 0.8) -> DataFrame:
    """Items with English category and grouped sales category."""
    grouped = group_long_tail(translate_categories(items, products, translation), threshold=threshold)
    return grouped.select("order_id", "order_item_id", "product_id", "price",
                          "product_category_name_english", "category_grouped")


GROUP_LONG_TAIL_CATEGORIES_SQL = f"""
WITH t AS ({TRANSLATE_CATEGORIES_SQL}), s AS ({CATEGORY_SALES_SHARE_SQL})
SELECT t.order_id, t.order_item_id, t.product_id, t.price, t.product_category_name_english,
       CASE WHEN t.product_category_name_english IS NOT NULL AND s.cumulative_share <= 0.8
            THEN t.product_category_name_english ELSE 'other' END AS category_grouped
FROM t LEFT JOIN s ON t.product_category_name_english = s.product_category_name_english
"""


def category_index(grouped: DataFrame, label: str = "category_grouped") -> DataFrame:
    """Frequency-ordered index of each label (ties by label) and the label count k."""
    counts = grouped.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.orderBy(F.col("_n").desc(), F.col(label).asc())
    return counts.select(label, (F.row_number().over(order) - 1).cast("int").alias(f"{label}_index"),
                         F.count(F.lit(1)).over(Window.partitionBy()).cast("int").alias("_width"))


def one_hot(index: Column, width: Column) -> Column:
    """An array of ``width`` zeros with 1.0 at ``index``."""
    return F.transform(F.sequence(F.lit(0), width - 1), lambda i: F.when(i == index, F.lit(1.0)).otherwise(F.lit(0.0)))


def encode_categories(grouped: DataFrame, label: str = "category_grouped") -> DataFrame:
    """Add ``<label>_index`` (by frequency) and the one-hot ``<label>_ohe`` array.

    With k labels the array has k entries, 1.0 at the index. The label table is
    one row per category and is broadcast to the item rows.
    """
    index = materialize(category_index(grouped, label))
    return (grouped.join(F.broadcast(index), label, "left")
            .withColumn(f"{label}_ohe", one_hot(F.col(f"{label}_index"), F.col("_width"))).drop("_width"))


ENCODE_CATEGORIES_SQL = f"""
WITH g AS ({GROUP_LONG_TAIL_CATEGORIES_SQL}),
c AS (SELECT category_grouped, COUNT(*) AS n FROM g GROUP BY category_grouped),
i AS (SELECT category_grouped,
             CAST(row_number() OVER (ORDER BY n DESC, category_grouped ASC) - 1 AS INTEGER) AS idx,
             CAST(COUNT(*) OVER () AS INTEGER) AS k FROM c)
SELECT order_id, order_item_id, category_grouped, idx AS category_grouped_index,
       list_transform(range(k), lambda x: CASE WHEN x = idx THEN 1.0 ELSE 0.0 END::DOUBLE) AS category_grouped_ohe
FROM (SELECT g.order_id, g.order_item_id, g.category_grouped, i.idx, i.k
      FROM g JOIN i ON g.category_grouped = i.category_grouped) j
"""
