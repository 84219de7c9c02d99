"""Analysis jobs over a folder of raw marketplace tables.

Each job cleans what it reads with the same rules as the cleaning jobs, so an
analysis never sees a row the cleaning stage would have removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import analysis as A
from marketlens.operators import cleaning as C
from marketlens.operators import features as FE
from marketlens.operators import history as H
from marketlens.operators import loyalty as L
from marketlens.sources.tables import MarketTables


def _buyers(t: MarketTables) -> DataFrame:
    return FE.repeat_buyers(t.orders, t.customers, t.items)


def _clean_reviews(t: MarketTables) -> DataFrame:
    return C.clean_reviews(t.reviews, t.orders)


def _speed(t: MarketTables) -> DataFrame:
    return FE.delivery_speed(FE.delivery_time(t.orders))


def _flags(t: MarketTables) -> DataFrame:
    return FE.high_installment_flag(C.clean_payments(t.payments))


def payment_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return A.payment_type_counts(C.payment_key_counts(C.clean_payments(t.payments)))


def category_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return A.category_distribution(FE.group_long_tail_categories(t.items, t.products, t.translation))


def _repeat_items(t: MarketTables) -> DataFrame:
    return A.repeat_buyer_items(t.items, t.orders, t.customers, t.products, _buyers(t))


def repeat_category_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.repeat_category_counts(_repeat_items(MarketTables(spark, tables_dir)))


def repeat_category_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.repeat_category_popularity(repeat_category_counts(spark, tables_dir))


def top_repeat_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return A.top_repeat_categories(repeat_category_popularity(spark, tables_dir), t.translation)


def repeat_order_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return A.repeat_order_gaps(t.orders, t.customers, _buyers(t))


def order_gap_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.order_gap_histogram(spark, repeat_order_gaps(spark, tables_dir))


def speed_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.speed_distribution(_speed(MarketTables(spark, tables_dir)))


def review_by_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return A.review_by_speed(_speed(t), _clean_reviews(t))


def review_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return A.review_box_stats(_speed(t), _clean_reviews(t))


def orders_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.orders_by_hour(MarketTables(spark, tables_dir).orders)


def voucher_repurchase(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return A.voucher_repurchase(t.payments, t.orders, t.customers, _buyers(t))


def _behaviour(t: MarketTables) -> DataFrame:
    return A.installment_behaviour(_flags(t), t.orders, t.customers, _buyers(t))


def installment_repeat_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.installment_repeat_counts(_behaviour(MarketTables(spark, tables_dir)))


def installment_repurchase_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.installment_repurchase_rate(_behaviour(MarketTables(spark, tables_dir)))


def installment_repeat_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.installment_repeat_pivot(spark, installment_repeat_counts(spark, tables_dir))


def buyer_review_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return A.buyer_review_average(_clean_reviews(t), t.orders, t.customers, _buyers(t))


def review_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.review_density(buyer_review_average(spark, tables_dir))


def top_category_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    share = FE.category_sales_share(FE.translate_categories(t.items, t.products, t.translation))
    return A.top_category_sales(share)


def category_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return A.category_review_summary(FE.translate_categories(t.items, t.products, t.translation),
                                     _clean_reviews(t))


def approx_delivery_quantiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return A.approx_delivery_quantiles_by_state(A.order_delivery_days(t.orders), t.customers)


def seller_delivery_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return A.seller_delivery_scorecard(t.items, t.orders, _clean_reviews(t))


def late_delivery_review_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return A.late_delivery_review_impact(t.orders, _clean_reviews(t))


def monthly_repeat_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return A.monthly_repeat_cohort(t.orders, t.customers, t.items)


def state_pair_distance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    distance = FE.delivery_distance(t.orders, t.items, t.customers, t.sellers, t.geolocation)
    return A.state_pair_distance_summary(distance, t.customers, t.sellers, FE.delivery_time(t.orders))


def approx_buyers_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.approx_buyers_by_state(MarketTables(spark, tables_dir).customers)


def late_delivery_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return A.late_delivery_rate_by_state(t.orders, t.customers)


def payment_type_repeat_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return A.payment_type_repeat_share(t.payments, t.orders, t.customers, _buyers(t))


def category_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    translated = FE.translate_categories(t.items, t.products, t.translation)
    return A.category_repeat_rate(t.orders, t.customers, translated, _buyers(t))


def delivery_promise_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return A.delivery_promise_accuracy(t.orders, t.items, t.sellers)


def seller_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    return A.seller_concentration(seller_delivery_scorecard(spark, tables_dir))


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return L.customer_rfm_scores(t.orders, t.customers, t.items)


def time_to_second_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return L.time_to_second_order(t.orders, t.customers, t.items, t.payments)


def next_category_offers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return H.next_category_offers(t.orders, t.customers, t.items, t.products)
