"""Cleaning and audit jobs over a folder of raw marketplace tables.

Each job takes ``(spark, tables_dir)``, reads the raw tables it needs and
returns the result. Jobs whose output feeds later stages write it as a table
(under the session's shared checkpoint folder) and return the written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators import cleaning as C
from marketlens.operators import links as LK
from marketlens.session import scratch_path
from marketlens.sources.sinks import write_table
from marketlens.sources.tables import DEFAULT_TABLE_NAMES, MarketTables


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    return write_table(df, scratch_path(spark, "tables", name))


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, C.clean_customers(MarketTables(spark, tables_dir).customers), "customers")


def clean_geolocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.clean_geolocation(MarketTables(spark, tables_dir).geolocation)


def validated_geolocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return _written(spark, C.validated_geolocation(t.geolocation, t.cities), "geolocation")


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, C.clean_orders(MarketTables(spark, tables_dir).orders), "orders")


def audit_missing_delivery_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.audit_missing_delivery_days(MarketTables(spark, tables_dir).orders)


def valid_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.valid_reviews(MarketTables(spark, tables_dir).reviews)


def early_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return C.early_reviews(C.valid_reviews(t.reviews), C.clean_orders(t.orders))


def clean_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return _written(spark, C.clean_reviews(t.reviews, t.orders), "reviews")


def clean_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, C.clean_payments(MarketTables(spark, tables_dir).payments), "payments")


def payment_key_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.payment_key_counts(C.clean_payments(MarketTables(spark, tables_dir).payments))


def audit_sellers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.audit_sellers(MarketTables(spark, tables_dir).sellers)


def clean_order_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, C.clean_order_items(MarketTables(spark, tables_dir).items), "items")


def audit_zero_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.audit_zero_prices(C.clean_order_items(MarketTables(spark, tables_dir).items))


def audit_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return C.audit_products(MarketTables(spark, tables_dir).products)


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written(spark, C.clean_products(MarketTables(spark, tables_dir).products), "products")


def audit_table_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return LK.audit_table_links({name: t.table(name) for name in DEFAULT_TABLE_NAMES})
