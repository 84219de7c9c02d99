"""Cleaning rules and audits for the raw marketplace tables.

Each rule is a ``DataFrame -> DataFrame`` function. A rule that "removes the
rows matching p" keeps the rows where p is false *or null*, and where the
source system is known to repeat rows the rule ends with ``distinct()`` so
every kept row appears once. Audits list offending rows and remove nothing.

The ``*_SQL`` constants state the same results in plain SQL over tables named
``market_orders``, ``shoppers``, ``order_items``, ``order_payments``,
``order_reviews``, ``products``, ``sellers``, ``geolocation`` and ``cities``;
the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import (
    FIVE_DIGIT_ZIP_PATTERN,
    PROSE_PATTERN,
    TIMESTAMP_PATTERN,
    ellipsoid_distance_km,
    parse_text_timestamp,
)


def _any_null(cols: list[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


# --------------------------------------------------------------------------- customers

def clean_customers(customers: DataFrame) -> DataFrame:
    """Keep records with a five-ASCII-digit zip prefix and a known city and state.

    A zip that lost its leading zero (four digits), carries a space or any other
    character fails. Text is kept as stored. Repeated records appear once.
    """
    return (customers
            .filter(F.col("customer_zip_code_prefix").rlike(FIVE_DIGIT_ZIP_PATTERN)
                    & F.col("customer_city").isNotNull()
                    & F.col("customer_state").isNotNull())
            .distinct())


CLEAN_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state
FROM shoppers
WHERE regexp_full_match(customer_zip_code_prefix, '[0-9]{5}')
  AND customer_city IS NOT NULL AND customer_state IS NOT NULL
"""


# --------------------------------------------------------------------------- geolocation

GEO_COLUMNS = ["geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
               "geolocation_city", "geolocation_state"]


def clean_geolocation(geo: DataFrame) -> DataFrame:
    """Drop points with any missing field; keep each distinct point once."""
    return geo.select(*GEO_COLUMNS).na.drop(how="any", subset=GEO_COLUMNS).distinct()


CLEAN_GEOLOCATION_SQL = """
SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state
FROM geolocation
WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL
  AND geolocation_lng IS NOT NULL AND geolocation_city IS NOT NULL AND geolocation_state IS NOT NULL
"""


def match_cities(points: DataFrame, cities: DataFrame, country: str = "BR") -> DataFrame:
    """Pair points with one country's reference towns by city and state.

    Only the point side is normalised (lower-case city, upper-case state); a
    town listed twice pairs twice. The town list is bounded by the zip-prefix
    space of one country, so it is broadcast rather than shuffled.
    """
    towns = (cities.filter(F.col("country_code") == F.lit(country))
             .select(F.col("city").alias("_town_city"), F.col("state").alias("_town_state"),
                     "latitude", "longitude"))
    cond = ((F.lower(F.col("geolocation_city")) == F.col("_town_city"))
            & (F.upper(F.col("geolocation_state")) == F.col("_town_state")))
    return points.join(F.broadcast(towns), cond, "inner").drop("_town_city", "_town_state")


def city_distance(matched: DataFrame) -> DataFrame:
    """Add ``distance_km``: the WGS-84 distance from each point to its town."""
    return matched.withColumn(
        "distance_km",
        ellipsoid_distance_km("geolocation_lat", "geolocation_lng", "latitude", "longitude"))


def drop_misplaced_points(df: DataFrame, max_km: float = 10.0) -> DataFrame:
    """Remove points strictly more than ``max_km`` from their town; a null distance stays."""
    return df.filter(~(F.col("distance_km") > F.lit(max_km)) | F.col("distance_km").isNull()).distinct()


def validated_geolocation(geo: DataFrame, cities: DataFrame, max_km: float = 10.0,
                          country: str = "BR") -> DataFrame:
    """Clean points that lie within ``max_km`` of a same-named town of ``country``."""
    matched = city_distance(match_cities(clean_geolocation(geo), cities, country))
    return drop_misplaced_points(matched, max_km).select(
        *GEO_COLUMNS, "latitude", "longitude", "distance_km")


# --------------------------------------------------------------------------- orders

ORDER_TIME_COLUMNS = ["order_approved_at", "order_delivered_carrier_date",
                      "order_delivered_customer_date", "order_estimated_delivery_date"]


def is_clean_order() -> Column:
    """Whether an order has all four later times and was delivered no earlier than approved; never null."""
    rule = F.col("order_delivered_customer_date") >= F.col("order_approved_at")
    for column in ORDER_TIME_COLUMNS:
        rule = rule & F.col(column).isNotNull()
    return F.coalesce(rule, F.lit(False))


def clean_orders(orders: DataFrame) -> DataFrame:
    """Keep orders with all four later times, delivered no earlier than approved.

    Status is not checked: a canceled order with every time present stays.
    """
    return orders.filter(is_clean_order())


CLEAN_ORDERS_SQL = """
SELECT * FROM market_orders
WHERE order_approved_at IS NOT NULL AND order_delivered_carrier_date IS NOT NULL
  AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
  AND order_delivered_customer_date >= order_approved_at
"""


def audit_missing_delivery_days(orders: DataFrame) -> DataFrame:
    """Delivered orders whose delivery duration cannot be computed."""
    return (orders
            .filter((F.col("order_status") == "delivered")
                    & (F.col("order_purchase_timestamp").isNull()
                       | F.col("order_delivered_customer_date").isNull()))
            .select("order_id", "customer_id", "order_purchase_timestamp",
                    "order_delivered_customer_date"))


AUDIT_MISSING_DELIVERY_DAYS_SQL = """
SELECT order_id, customer_id, order_purchase_timestamp, order_delivered_customer_date
FROM market_orders
WHERE order_status = 'delivered'
  AND (order_purchase_timestamp IS NULL OR order_delivered_customer_date IS NULL)
"""


# --------------------------------------------------------------------------- reviews

REVIEW_COLUMNS = ["review_id", "order_id", "review_score", "review_comment_message",
                  "review_creation_date", "review_answer_timestamp"]


def drop_malformed_reviews(reviews: DataFrame) -> DataFrame:
    """Drop column-shifted rows, read as raw text.

    A broken line shifts text across columns, leaving a timestamp or prose in
    a key or score column, or prose in the answer time. A null in any of the
    four checked columns also drops the row.
    """
    def has(c: str, pattern: str) -> Column:
        return F.col(c).rlike(pattern)

    shifted = F.lit(False)
    for c in ("review_id", "order_id", "review_score"):
        shifted = shifted | has(c, TIMESTAMP_PATTERN) | has(c, PROSE_PATTERN)
    shifted = shifted | has("review_answer_timestamp", PROSE_PATTERN)
    return reviews.filter(~shifted & ~_any_null(
        ["review_id", "order_id", "review_score", "review_answer_timestamp"]))


def complete_reviews(reviews: DataFrame) -> DataFrame:
    """Require review id, order id, comment text and creation date."""
    return reviews.na.drop(how="any", subset=["review_id", "order_id", "review_comment_message",
                                               "review_creation_date"])


def valid_review_scores(reviews: DataFrame) -> DataFrame:
    """Keep scores whose text, trimmed of spaces, is one digit 1 to 5, as integers."""
    score = F.trim(F.col("review_score"))
    return (reviews.filter(score.isin("1", "2", "3", "4", "5"))
            .withColumn("review_score", score.try_cast("int")))


def ordered_review_times(reviews: DataFrame) -> DataFrame:
    """Parse both times, keep answers no earlier than creation, drop the title."""
    return (reviews
            .withColumn("review_creation_date", parse_text_timestamp("review_creation_date"))
            .withColumn("review_answer_timestamp", parse_text_timestamp("review_answer_timestamp"))
            .filter(F.col("review_answer_timestamp") >= F.col("review_creation_date"))
            .drop("review_comment_title"))


def valid_reviews(raw_reviews: DataFrame) -> DataFrame:
    """Raw review text rows that survive every review rule; repeated rows stay."""
    out = ordered_review_times(valid_review_scores(complete_reviews(drop_malformed_reviews(raw_reviews))))
    return out.select(*REVIEW_COLUMNS)


VALID_REVIEWS_SQL = r"""
WITH r AS (
  SELECT * FROM order_reviews
  WHERE review_id IS NOT NULL AND order_id IS NOT NULL AND review_score IS NOT NULL
    AND review_answer_timestamp IS NOT NULL AND review_comment_message IS NOT NULL
    AND review_creation_date IS NOT NULL
    AND NOT regexp_matches(review_id, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND NOT regexp_matches(order_id, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND NOT regexp_matches(review_score, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND NOT regexp_matches(review_id, '[A-Za-z]{2,}[^\r\n]*[ .,!?;:]')
    AND NOT regexp_matches(order_id, '[A-Za-z]{2,}[^\r\n]*[ .,!?;:]')
    AND NOT regexp_matches(review_score, '[A-Za-z]{2,}[^\r\n]*[ .,!?;:]')
    AND NOT regexp_matches(review_answer_timestamp, '[A-Za-z]{2,}[^\r\n]*[ .,!?;:]')
    AND trim(review_score) IN ('1', '2', '3', '4', '5')
), t AS (
  SELECT review_id, order_id, CAST(trim(review_score) AS INTEGER) AS review_score,
         review_comment_message,
         CASE WHEN regexp_full_match(review_creation_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') END AS review_creation_date,
         CASE WHEN regexp_full_match(review_answer_timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') END AS review_answer_timestamp
  FROM r
)
SELECT * FROM t WHERE review_answer_timestamp >= review_creation_date
"""


def early_reviews(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Valid reviews created on a calendar day before their order's delivery day.

    ``reviews`` are valid reviews and ``orders`` cleaned orders; the same day
    is allowed. Both sides are large, so this is a shuffled equi-join on
    ``order_id`` with the date comparison as a residual condition.
    """
    o = orders.select("order_id", F.to_date("order_delivered_customer_date").alias("_delivery_day"))
    r = reviews.select("order_id", "review_id", F.to_date("review_creation_date").alias("_created_day"))
    return (r.join(o, "order_id")
            .filter(F.col("_created_day") < F.col("_delivery_day"))
            .select("order_id", "review_id",
                    F.col("_created_day").alias("review_creation_date"),
                    F.col("_delivery_day").alias("order_delivered_customer_date")))


EARLY_REVIEWS_SQL = f"""
WITH v AS ({VALID_REVIEWS_SQL}), o AS ({CLEAN_ORDERS_SQL})
SELECT v.order_id, v.review_id, CAST(v.review_creation_date AS DATE) AS review_creation_date,
       CAST(o.order_delivered_customer_date AS DATE) AS order_delivered_customer_date
FROM v JOIN o ON v.order_id = o.order_id
WHERE CAST(v.review_creation_date AS DATE) < CAST(o.order_delivered_customer_date AS DATE)
"""


def clean_reviews(raw_reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Valid reviews minus every review of any order that has an early review.

    ``orders`` are the raw orders; the early-review test runs against the
    cleaned ones. Reviews of orders that are not in the cleaned orders stay.
    """
    valid = valid_reviews(raw_reviews)
    early_orders = early_reviews(valid, clean_orders(orders)).select("order_id")
    return valid.join(early_orders, "order_id", "left_anti").select(*REVIEW_COLUMNS)


CLEAN_REVIEWS_SQL = f"""
WITH v AS ({VALID_REVIEWS_SQL}), e AS ({EARLY_REVIEWS_SQL})
SELECT * FROM v WHERE order_id NOT IN (SELECT order_id FROM e)
"""


# --------------------------------------------------------------------------- payments

PAYMENT_COLUMNS = ["order_id", "payment_sequential", "payment_type", "payment_installments",
                   "payment_value"]


def clean_payments(payments: DataFrame) -> DataFrame:
    """Drop rows with zero installments, zero value or a missing field; distinct.

    Negative values, sequence 0 and type ``not_defined`` with a value survive.
    """
    return (payments.select(*PAYMENT_COLUMNS)
            .na.drop(how="any", subset=PAYMENT_COLUMNS)
            .filter((F.col("payment_installments") != 0) & (F.col("payment_value") != 0))
            .distinct())


CLEAN_PAYMENTS_SQL = """
SELECT DISTINCT order_id, payment_sequential, payment_type, payment_installments, payment_value
FROM order_payments
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND payment_type IS NOT NULL
  AND payment_installments IS NOT NULL AND payment_value IS NOT NULL
  AND payment_installments <> 0 AND payment_value <> 0
"""


def payment_key_counts(clean: DataFrame) -> DataFrame:
    """Cleaned rows per order, type, sequence and installments; ``not_defined`` left out."""
    return (clean.filter(F.col("payment_type") != "not_defined")
            .groupBy("order_id", "payment_type", "payment_sequential", "payment_installments")
            .count())


PAYMENT_KEY_COUNTS_SQL = f"""
SELECT order_id, payment_type, payment_sequential, payment_installments, COUNT(*) AS count
FROM ({CLEAN_PAYMENTS_SQL}) c
WHERE payment_type <> 'not_defined'
GROUP BY order_id, payment_type, payment_sequential, payment_installments
"""


# --------------------------------------------------------------------------- sellers

SELLER_COLUMNS = ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]


def audit_sellers(sellers: DataFrame) -> DataFrame:
    """Sellers with a null id, zip, city or state. Nothing is removed."""
    return sellers.select(*SELLER_COLUMNS).filter(_any_null(SELLER_COLUMNS))


AUDIT_SELLERS_SQL = """
SELECT seller_id, seller_zip_code_prefix, seller_city, seller_state FROM sellers
WHERE seller_id IS NULL OR seller_zip_code_prefix IS NULL OR seller_city IS NULL OR seller_state IS NULL
"""


# --------------------------------------------------------------------------- items

ITEM_REQUIRED = ["order_id", "order_item_id", "product_id", "shipping_limit_date", "price",
                 "freight_value"]


def clean_order_items(items: DataFrame) -> DataFrame:
    """Require order, item and product ids, shipping limit, price and freight; distinct.

    ``seller_id`` is not checked; zero prices and zero freight survive.
    """
    return items.na.drop(how="any", subset=ITEM_REQUIRED).distinct()


CLEAN_ORDER_ITEMS_SQL = """
SELECT DISTINCT * FROM order_items
WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND product_id IS NOT NULL
  AND shipping_limit_date IS NOT NULL AND price IS NOT NULL AND freight_value IS NOT NULL
"""


def audit_zero_prices(clean_items: DataFrame) -> DataFrame:
    """Cleaned items whose price is exactly zero."""
    return clean_items.filter(F.col("price") == 0)


AUDIT_ZERO_PRICES_SQL = f"SELECT * FROM ({CLEAN_ORDER_ITEMS_SQL}) c WHERE price = 0"


# --------------------------------------------------------------------------- products

MEASURES = ["product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"]


def _bad_measure() -> Column:
    cond = F.lit(False)
    for c in MEASURES:
        cond = cond | F.col(c).isNull() | (F.col(c) <= 0)
    return cond


def audit_products(products: DataFrame) -> DataFrame:
    """One pass, three fault flags per product; rows with any fault are listed."""
    flagged = products.select(
        "product_id",
        _bad_measure().alias("bad_measure"),
        F.col("product_category_name").isNull().alias("missing_category"),
        F.col("product_id").isNull().alias("missing_id"))
    return flagged.filter(F.col("bad_measure") | F.col("missing_category") | F.col("missing_id"))


AUDIT_PRODUCTS_SQL = """
SELECT * FROM (
  SELECT product_id,
         (product_weight_g IS NULL OR product_weight_g <= 0 OR product_length_cm IS NULL
          OR product_length_cm <= 0 OR product_height_cm IS NULL OR product_height_cm <= 0
          OR product_width_cm IS NULL OR product_width_cm <= 0) AS bad_measure,
         product_category_name IS NULL AS missing_category,
         product_id IS NULL AS missing_id
  FROM products) p
WHERE bad_measure OR missing_category OR missing_id
"""


def clean_products(products: DataFrame) -> DataFrame:
    """Remove products with a bad size or no category; a null id alone survives. Distinct."""
    return (products.filter(~_bad_measure() & F.col("product_category_name").isNotNull())
            .distinct())


CLEAN_PRODUCTS_SQL = """
SELECT DISTINCT * FROM products
WHERE product_weight_g > 0 AND product_length_cm > 0 AND product_height_cm > 0
  AND product_width_cm > 0 AND product_category_name IS NOT NULL
"""


def audit_missing_feature(wide: DataFrame, column: str = "delivered_in_days") -> DataFrame:
    """Feature rows where ``column`` is null."""
    return wide.filter(F.col(column).isNull())
