"""Typed readers for the ten marketplace tables.

Every table gets a fixed schema: ids and zip prefixes stay strings (a zip such
as ``01234`` must keep its leading zero), money is ``decimal(18,2)`` and times
are ``timestamp_ntz``. Reviews are the exception: they arrive as raw text and
are parsed by the cleaning rules, so their schema is all strings.

Tables are read from Parquet by default; :func:`read_csv_typed` and
:func:`read_csv_raw` read the same tables from CSV exports.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()
S = T.StringType()
I = T.IntegerType()
D = T.DoubleType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "items": _schema(
        ("order_id", S), ("order_item_id", I), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", MONEY), ("freight_value", MONEY)),
    "payments": _schema(
        ("order_id", S), ("payment_sequential", I), ("payment_type", S),
        ("payment_installments", I), ("payment_value", MONEY)),
    "reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", S), ("review_comment_title", S),
        ("review_comment_message", S), ("review_creation_date", S),
        ("review_answer_timestamp", S)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", I),
        ("product_description_lenght", I), ("product_photos_qty", I),
        ("product_weight_g", I), ("product_length_cm", I), ("product_height_cm", I),
        ("product_width_cm", I)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    "translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
    "cities": _schema(
        ("city", S), ("state", S), ("country_code", S), ("latitude", D), ("longitude", D),
        ("name", S), ("country_id", T.LongType()), ("wikiDataId", S)),
}

#: File (table) name of each logical table in a data folder.
DEFAULT_TABLE_NAMES: dict[str, str] = {
    "orders": "market_orders",
    "customers": "shoppers",
    "items": "order_items",
    "payments": "order_payments",
    "reviews": "order_reviews",
    "products": "products",
    "sellers": "sellers",
    "geolocation": "geolocation",
    "translation": "category_translation",
    "cities": "cities",
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project ``df`` onto ``schema``: order, names and types.

    Casts that already hold are removed by the optimizer, so on well-typed
    Parquet this is free; a missing column fails early with a clear error.
    """
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a Parquet table and conform it to ``schema`` (column pruning still applies)."""
    return conform(spark.read.parquet(path), schema)


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   null_value: str = "", multi_line: bool = False) -> DataFrame:
    """Read a CSV table with a header into typed columns.

    With a schema the file is parsed once, without an inference pass; without
    one, types are inferred (a full extra scan, and zips lose leading zeros).
    ``null_value`` is the text that stands for a null (an empty field by default).
    ``multi_line`` allows line breaks inside quotes; each file is then read by one task.
    """
    reader = _csv_reader(spark, null_value, multi_line)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.schema(schema).csv(path)


def read_csv_raw(spark: SparkSession, path: str, null_value: str = "", multi_line: bool = False) -> DataFrame:
    """Read a CSV table with a header, every column a string."""
    return _csv_reader(spark, null_value, multi_line).option("inferSchema", False).csv(path)


def _csv_reader(spark: SparkSession, null_value: str, multi_line: bool):
    return (spark.read.option("header", True).option("multiLine", multi_line).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", null_value))


@dataclass
class MarketTables:
    """The marketplace tables of one data folder, read lazily and typed.

    ``base_dir`` holds one ``<name>.parquet`` per table (or ``<name>.csv``
    when ``file_format="csv"``). Nothing is read until a table is used, and
    each scan prunes columns and pushes filters of the query that uses it.
    """

    spark: SparkSession
    base_dir: str
    table_names: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_TABLE_NAMES))
    file_format: str = "parquet"
    csv_null_value: str = ""

    def path(self, logical: str) -> str:
        return f"{self.base_dir.rstrip('/')}/{self.table_names[logical]}.{self.file_format}"

    def table(self, logical: str) -> DataFrame:
        schema = SCHEMAS[logical]
        if self.file_format == "csv":
            if logical == "reviews":
                return conform(read_csv_raw(self.spark, self.path(logical), self.csv_null_value, multi_line=True), schema)
            return read_csv_typed(self.spark, self.path(logical), schema, self.csv_null_value)
        return read_parquet_typed(self.spark, self.path(logical), schema)

    @property
    def orders(self) -> DataFrame:
        return self.table("orders")

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def items(self) -> DataFrame:
        return self.table("items")

    @property
    def payments(self) -> DataFrame:
        return self.table("payments")

    @property
    def reviews(self) -> DataFrame:
        """Raw review rows, every column text."""
        return self.table("reviews")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def sellers(self) -> DataFrame:
        return self.table("sellers")

    @property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    @property
    def translation(self) -> DataFrame:
        return self.table("translation")

    @property
    def cities(self) -> DataFrame:
        return self.table("cities")
