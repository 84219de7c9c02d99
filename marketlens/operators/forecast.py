"""Forecast of a second order from the first one, without looking ahead.

Labels and splits follow from points in time: a training label is settled before the
first test order is delivered, so a model never learns from what could not be known yet.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.loyalty import earliest_orders, person_orders

#: Stands for a missing feature; no real value is negative, so trees can tell it apart.
MISSING = -1.0
HORIZON_DAYS, TRAIN_DAYS, TEST_DAYS = 180, 450, 270


def second_order_rows(orders: DataFrame, customers: DataFrame, items: DataFrame, horizon: int = HORIZON_DAYS,
                      train_before: int = TRAIN_DAYS, test_after: int = TEST_DAYS) -> DataFrame:
    """``customer_unique_id, order_id, split, label`` of persons whose first order was delivered in time to be judged.

    The label is 1 if the person buys again after that delivery and within ``horizon`` days of it. Days are counted back from the
    latest purchase: deliveries up to ``train_before`` days ago are for training, those of less than ``test_after`` days
    ago for testing, if their horizon has passed.
    """
    def days(n: int):
        return F.make_dt_interval(days=F.lit(n))

    purchases = person_orders(orders, customers, items)
    latest = orders.agg(F.max("order_purchase_timestamp").alias("_latest"))
    delivered, latest_day = F.col("order_delivered_customer_date"), F.col("_latest")
    split = (F.when(delivered <= latest_day - days(train_before), "train")
             .when((delivered > latest_day - days(test_after)) & (delivered <= latest_day - days(horizon)), "test"))
    first = (earliest_orders(purchases).filter((F.col("order_status") == "delivered") & delivered.isNotNull())
             .crossJoin(F.broadcast(latest)).withColumn("split", split).filter(F.col("split").isNotNull())
             .select("customer_unique_id", "order_id", "split", delivered.alias("_delivered")))
    again, at = F.col("_again"), F.col("_delivered")
    returned = (purchases.select("customer_unique_id", F.col("order_id").alias("_other"), F.col("order_purchase_timestamp").alias("_again"))
                .join(first, "customer_unique_id")
                .filter((F.col("_other") != F.col("order_id")) & (again > at) & (again <= at + days(horizon)))
                .select("customer_unique_id").distinct().withColumn("_returned", F.lit(1)))
    return (first.join(returned, "customer_unique_id", "left")
            .select("customer_unique_id", "order_id", "split", F.coalesce("_returned", F.lit(0)).alias("label")))


def fit_second_order(train: DataFrame, features: list[str], seed: int = 42) -> PipelineModel:
    """A forest of shallow trees with large leaves, as few people return; ``train`` has both labels."""
    forest = RandomForestClassifier(labelCol="label", featuresCol="features", numTrees=200, maxDepth=6,
                                    minInstancesPerNode=10, featureSubsetStrategy="2", seed=seed)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), forest]).fit(train)
