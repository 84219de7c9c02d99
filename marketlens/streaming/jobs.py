"""Structured Streaming jobs: repeat buyers, hourly orders and the order ledger as data arrives.

The jobs read folders of Parquet files as append-only streams, keep their
running aggregates in Spark's checkpointed state store (exactly-once across
restarts) and put changed keys in place in a current table (see
:mod:`marketlens.streaming.current_table`). Stopping and restarting with the same
checkpoint location neither loses nor double-counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.features import customer_people
from marketlens.sources.tables import SCHEMAS
from marketlens.streaming.current_table import read_current, replace_rows

LEDGER_TABLES = ("orders", "items", "payments")


def _start(updates: DataFrame, keys: list[str], result_dir: str, checkpoint_location: str) -> StreamingQuery:
    """Process what is available, keeping ``result_dir`` current, then stop."""
    return (updates.writeStream.outputMode("update")
            .foreachBatch(lambda df, batch_id: replace_rows(df, batch_id, result_dir, keys))
            .option("checkpointLocation", checkpoint_location)
            .trigger(availableNow=True).start())


def _arriving(spark: SparkSession, table: str, folder: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def repeat_buyer_updates(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Running per-person totals over a stream of order items.

    Repeated item rows are dropped with a keyed streaming dedupe. A second
    dedupe on (person, order) emits one marker the first time an order of a
    person is seen, so distinct orders become a plain sum; the state of each
    dedupe is one small row per key, never a per-person collection.
    """
    people = customer_people(customers)
    keyed = (items.select("order_id", "order_item_id", "price")
             .dropDuplicates(["order_id", "order_item_id"])
             .join(orders.select("order_id", "customer_id"), "order_id")
             .join(people, "customer_id"))
    prices = keyed.select("customer_unique_id", F.lit(0).alias("_new_order"), "price")
    firsts = (keyed.select("customer_unique_id", "order_id").dropDuplicates(["customer_unique_id", "order_id"])
              .select("customer_unique_id", F.lit(1).alias("_new_order"),
                      F.lit(None).cast("decimal(18,2)").alias("price")))
    n = F.sum("_new_order")
    return (prices.unionByName(firsts).groupBy("customer_unique_id")
            .agg(n.cast("long").alias("num_orders"),
                 F.sum("price").cast("decimal(28,2)").alias("total_purchase_value"))
            .withColumn("is_repeat_buyer", F.when(F.col("num_orders") > 1, 1).otherwise(0).cast("int")))


def start_repeat_buyers(spark: SparkSession, items_dir: str, orders: DataFrame, customers: DataFrame,
                        result_dir: str, checkpoint_location: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume) the repeat-buyer stream; processes what is available, then stops."""
    updates = repeat_buyer_updates(_arriving(spark, "items", items_dir, max_files_per_trigger), orders, customers)
    return _start(updates, ["customer_unique_id"], result_dir, checkpoint_location)


def read_repeat_buyers(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current repeat-buyer table written by the stream."""
    return read_current(spark, result_dir).filter(F.col("num_orders") > 0)


def hourly_order_updates(orders: DataFrame) -> DataFrame:
    """Running order counts per one-hour purchase window.

    No watermark is set, so an order arriving long after later ones still
    updates its hour; the state is one row per hour, so it stays small.
    """
    w = F.window("order_purchase_timestamp", "1 hour")
    return (orders.filter(F.col("order_purchase_timestamp").isNotNull())
            .groupBy(w.alias("w"))
            .agg(F.count(F.lit(1)).alias("order_count"),
                 F.count(F.when(F.col("order_status") == "delivered", 1)).alias("delivered_count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "order_count", "delivered_count"))


def start_hourly_orders(spark: SparkSession, orders_dir: str, result_dir: str, checkpoint_location: str,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume) the hourly-orders stream; processes what is available, then stops."""
    updates = hourly_order_updates(_arriving(spark, "orders", orders_dir, max_files_per_trigger))
    return _start(updates, ["window_start"], result_dir, checkpoint_location)


def read_hourly_orders(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current hourly-orders table written by the stream."""
    return read_current(spark, result_dir)


def order_ledger_updates(orders: DataFrame, items: DataFrame, payments: DataFrame) -> DataFrame:
    """Running amount due, amount paid and balance per order, whichever of the three streams comes first.

    Copies are dropped by keys that the state store keeps for ever: items by order and number, payments as whole rows. So
    no row is ever late. What is left adds up, whatever its order.
    """
    def entries(df: DataFrame, **values) -> DataFrame:
        zero = F.lit(0).cast("decimal(28,2)")
        columns = {"status": F.lit(None).cast("string"), "items": F.lit(0), "due": zero, "paid": zero} | values
        return df.select("order_id", *[c.alias(name) for name, c in columns.items()])

    def money(column: str):
        return F.coalesce(F.col(column), F.lit(0)).cast("decimal(28,2)")

    rows = (entries(orders, status=F.col("order_status"))
            .union(entries(items.dropDuplicates(["order_id", "order_item_id"]), items=F.lit(1),
                           due=(money("price") + money("freight_value")).cast("decimal(28,2)")))
            .union(entries(payments.dropDuplicates(payments.columns), paid=money("payment_value"))))
    due, paid = F.sum("due").cast("decimal(28,2)"), F.sum("paid").cast("decimal(28,2)")
    return rows.groupBy("order_id").agg(
        F.max("status").alias("order_status"), F.sum("items").cast("long").alias("items"), due.alias("amount_due"),
        paid.alias("amount_paid"), (paid - due).cast("decimal(28,2)").alias("balance"))


def start_order_ledger(spark: SparkSession, folders: dict[str, str], result_dir: str, checkpoint_location: str,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start (or resume) the ledger over the ``orders``, ``items`` and ``payments`` folders; processes what is available, then stops."""
    streams = [_arriving(spark, table, folders[table], max_files_per_trigger) for table in LEDGER_TABLES]
    return _start(order_ledger_updates(*streams), ["order_id"], result_dir, checkpoint_location)


def read_order_ledger(spark: SparkSession, result_dir: str) -> DataFrame:
    """The current ledger, one row per order."""
    return read_current(spark, result_dir)
