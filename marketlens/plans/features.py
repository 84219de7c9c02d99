"""Feature jobs over a folder of raw marketplace tables, one per derived table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import cleaning as C
from marketlens.operators import features as FE
from marketlens.sources.tables import MarketTables


def delivery_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.delivery_time(MarketTables(spark, tables_dir).orders)


def delivery_speed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.delivery_speed(FE.delivery_time(MarketTables(spark, tables_dir).orders))


def zip_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.zip_centroids(MarketTables(spark, tables_dir).geolocation)


def party_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return FE.party_locations(t.customers, t.sellers, t.geolocation)


def delivery_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return FE.delivery_distance(t.orders, t.items, t.customers, t.sellers, t.geolocation)


def voucher_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.voucher_flag(MarketTables(spark, tables_dir).payments)


def installment_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.installment_value(MarketTables(spark, tables_dir).payments)


def iqr_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = FE.payment_installment_features(C.clean_payments(MarketTables(spark, tables_dir).payments))
    return FE.iqr_bounds(clean, ["installment_value", "payment_installments"])


def iqr_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = FE.payment_installment_features(C.clean_payments(MarketTables(spark, tables_dir).payments))
    capped = FE.iqr_cap(clean, ["installment_value", "payment_installments"])
    return capped.select("order_id", "payment_sequential",
                         F.col("installment_value").cast("double").alias("installment_value"),
                         "installment_value_capped", "payment_installments",
                         "payment_installments_capped")


def high_installment_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.high_installment_flag(C.clean_payments(MarketTables(spark, tables_dir).payments))


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return FE.repeat_buyers(t.orders, t.customers, t.items)


def translate_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return FE.translate_categories(t.items, t.products, t.translation)


def category_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FE.category_sales_share(translate_categories(spark, tables_dir))


def group_long_tail_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return FE.group_long_tail_categories(t.items, t.products, t.translation)


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    encoded = FE.encode_categories(group_long_tail_categories(spark, tables_dir))
    return encoded.select("order_id", "order_item_id", "category_grouped", "category_grouped_index",
                          "category_grouped_ohe")
