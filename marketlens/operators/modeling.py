"""Model preparation, training and scoring for the repeat-buyer classifiers.

Design points that keep this distributed and reproducible:

* The model table has one row per delivered order. Per-order features are
  aggregated before joining (mean distance over items, the first payment row,
  mean review score), so no order multiplies into item x payment x review rows.
* Splits and folds are by person, so a person's orders never straddle train
  and test. Which person goes where depends only on a seeded hash of the id:
  persons are ranked inside (class, hash bucket) groups and each bucket's
  offset comes from a small count table, so no window holds a whole class.
* Training rows are written to a table before a search, so a lost executor
  re-reads them instead of recomputing the feature joins for every fit.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from multiprocessing.pool import ThreadPool

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import whole_days_between
from marketlens.operators import cleaning as C
from marketlens.operators import features as FE
from marketlens.operators import forest, logistic
from marketlens.operators.features import customer_people
from marketlens.operators.stats import roc_auc
from marketlens.session import materialize, scratch_path

LABEL = "is_repeat_buyer"
MODEL_FEATURES = ["installment_value", "high_installment_flag", "used_voucher", "delivered_in_days",
                  "delivery_speed_flag", "delivery_distance_in_km"]
HASH_BUCKETS_HEX = 3  # 16^3 = 4096 rank buckets per class


# --------------------------------------------------------------------------- per-order features

def order_distance(distance: DataFrame) -> DataFrame:
    """Mean item delivery distance per order."""
    return distance.groupBy("order_id").agg(F.avg("delivery_distance_in_km").alias("delivery_distance_in_km"))


def order_payment_features(flags: DataFrame) -> DataFrame:
    """Per order: the first payment row's installment value and flag; any voucher.

    "First" is the smallest ``payment_sequential``, then the smallest value,
    taken with ``min`` over a struct, a partial aggregate.
    """
    first = F.min(F.struct("payment_sequential", "payment_value", "installment_value",
                           "high_installment_flag")).alias("_first")
    return (flags.groupBy("order_id").agg(first, F.max("used_voucher").alias("used_voucher"))
            .select("order_id", F.col("_first.installment_value").cast("double").alias("installment_value"),
                    F.col("_first.high_installment_flag").alias("high_installment_flag"),
                    F.col("used_voucher").cast("int").alias("used_voucher")))


def order_review_score(reviews: DataFrame) -> DataFrame:
    """Mean clean review score per order."""
    return reviews.groupBy("order_id").agg(F.avg("review_score").alias("review_score"))


def delivered_order_features(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
                             sellers: DataFrame, geo: DataFrame) -> DataFrame:
    """Delivery, distance and payment features of every delivered order; null where it has no such item or payment."""
    times = FE.delivery_time(orders)
    distance = order_distance(FE.delivery_distance(orders, items, customers, sellers, geo))
    pay = order_payment_features(FE.high_installment_flag(C.clean_payments(payments)))
    return (times.select("order_id", "order_purchase_timestamp", "time_of_purchase", "month_of_purchase").join(FE.delivery_speed(times), "order_id")
            .join(distance, "order_id", "left").join(pay, "order_id", "left"))


def order_features(orders: DataFrame, customers: DataFrame, items: DataFrame, payments: DataFrame,
                   raw_reviews: DataFrame, sellers: DataFrame, geo: DataFrame,
                   drop_incomplete: bool = False) -> DataFrame:
    """The wide feature table: one row per delivered order with a payment and located items.

    Delivery time, speed, mean distance, first-payment installment features,
    voucher use, loyalty (orders, spend, repeat flag) and mean review score,
    null without a review. ``is_clean_order`` marks orders that pass the cleaning rules. Each side is reduced to one row per order before the joins.
    Orders meet their person first, so that all further joins, by order, share one shuffle of the growing rows.
    """
    own = ("customer_id", "is_clean_order")
    times = FE.delivery_time(orders.withColumn("is_clean_order", C.is_clean_order()), drop_incomplete, own)
    speed = FE.delivery_speed(times, keep=("time_of_purchase", "month_of_purchase", *own))
    distance = order_distance(FE.delivery_distance(orders, items, customers, sellers, geo))
    pay = order_payment_features(FE.high_installment_flag(C.clean_payments(payments)))
    buyers = FE.repeat_buyers(orders, customers, items)
    reviews = order_review_score(C.clean_reviews(raw_reviews, orders))
    return (speed.join(customer_people(customers), "customer_id").join(buyers, "customer_unique_id")
            .join(distance, "order_id").join(pay, "order_id").join(reviews, "order_id", "left")
            .select("order_id", "customer_unique_id", "customer_id", "delivered_in_days",
                    "time_of_purchase", "month_of_purchase", "delivery_speed_flag",
                    "delivery_distance_in_km", "installment_value", "high_installment_flag",
                    "used_voucher", LABEL, "num_orders", "total_purchase_value", "review_score", "is_clean_order"))


def model_table(wide: DataFrame) -> DataFrame:
    """The six model features and the label of every order that has all six, from the wide feature table."""
    return (wide.select("order_id", "customer_unique_id", *MODEL_FEATURES, LABEL)
            .na.drop(how="any", subset=MODEL_FEATURES))


def order_category_features(orders: DataFrame, customers: DataFrame, items: DataFrame,
                            payments: DataFrame, raw_reviews: DataFrame, products: DataFrame,
                            sellers: DataFrame, geo: DataFrame, translation: DataFrame,
                            threshold: float = 0.8) -> DataFrame:
    """One row per item of orders with complete delivery times: order features,
    the item's product and the one-hot vector of its grouped sales category.

    Items are matched to their own category by (order, item number), one row
    per item, so the table grows linearly with items.
    """
    wide = order_features(orders, customers, items, payments, raw_reviews, sellers, geo,
                          drop_incomplete=True).drop("is_clean_order")
    encoded = FE.encode_categories(FE.group_long_tail_categories(items, products, translation, threshold))
    # A repeated item row or a category with two translations gives an item
    # several encoded rows; keep one, the most frequent label (lowest index).
    # Arrays follow from index and length, so only these are shuffled.
    first = F.min(F.struct("category_grouped_index", "category_grouped", "product_id",
                           F.size("category_grouped_ohe").alias("width"))).alias("_c")
    per_item = (encoded.groupBy("order_id", "order_item_id").agg(first)
                .select("order_id", "order_item_id", "_c.product_id", "_c.category_grouped",
                        "_c.category_grouped_index", F.col("_c.width").alias("_width")))
    ohe = FE.one_hot(F.col("category_grouped_index"), F.col("_width"))
    return wide.join(per_item, "order_id").withColumn("category_grouped_ohe", ohe).drop("_width")


# --------------------------------------------------------------------------- splits

def _seeded_hash(key: str, seed: int):
    return F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)


def stratified_split(people: DataFrame, label: str = LABEL, key: str = "customer_unique_id",
                     train: float = 0.7, seed: int = 42) -> DataFrame:
    """Exact per-class 70/15/15 split that depends only on ``seed`` and ``key``.

    Per class of n persons: floor(train * n) train, half the rest (rounded
    down) test, the remainder validation. Adds ``split`` and ``class_rank``
    (0-based position inside the class), which later defines the folds.
    """
    h = _seeded_hash(key, seed)
    rows = people.select(key, label, h.alias("_h"),
                         F.conv(F.substring(h, 1, HASH_BUCKETS_HEX), 16, 10).cast("int").alias("_b"))
    counts = rows.groupBy(label, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    before = Window.partitionBy(label).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(label, "_b", F.coalesce(F.sum("_nb").over(before), F.lit(0)).alias("_off"),
                            F.sum("_nb").over(Window.partitionBy(label)).alias("_n"))
    inner = Window.partitionBy(label, "_b").orderBy("_h", key)
    ranked = (rows.join(F.broadcast(offsets), [label, "_b"])
              .withColumn("class_rank", (F.col("_off") + F.row_number().over(inner) - 1).cast("long")))
    n_train = F.floor(F.col("_n") * F.lit(Decimal(str(train)))).cast("long")
    n_test = F.floor((F.col("_n") - n_train) / 2)
    split = (F.when(F.col("class_rank") < n_train, "train")
             .when(F.col("class_rank") < n_train + n_test, "test").otherwise("validation"))
    return ranked.select(key, label, split.alias("split"), "class_rank")


def stratified_folds(split: DataFrame, k: int = 5, label: str = LABEL,
                     key: str = "customer_unique_id") -> DataFrame:
    """Training persons in ``k`` class-balanced folds (class rank modulo k)."""
    return (split.filter(F.col("split") == "train")
            .select(key, label, F.pmod(F.col("class_rank"), F.lit(k)).cast("int").alias("fold")))


def balanced_weights(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Add ``weight`` = rows / (2 x rows of the row's class); both classes always count."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_nc"))
    total = counts.agg(F.sum("_nc").alias("_n"))
    w = (counts.crossJoin(total)
         .select(label, (F.col("_n").cast("double") / (F.lit(2.0) * F.col("_nc"))).alias("weight")))
    return df.join(F.broadcast(w), label)


# --------------------------------------------------------------------------- training

def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=features, outputCol="features", handleInvalid="error")


def _on_folds(train: DataFrame, folds: int, keys: list, measure, parallelism: int) -> dict:
    """Mean over the folds of what ``measure(rows to fit, rows held out, key)`` returns per candidate."""
    train = materialize(train)
    jobs = [(fold, key) for key in keys for fold in range(folds)]
    with ThreadPool(parallelism) as pool:
        found = pool.map(lambda job: measure(train.filter(F.col("fold") != job[0]),
                                             train.filter(F.col("fold") == job[0]), job[1]), jobs, chunksize=1)
    sums: dict = {}
    for scores in found:
        for candidate, value in scores.items():
            sums[candidate] = sums.get(candidate, 0.0) + value / folds
    return sums


@dataclass
class ForestNodes:
    """All nodes of a forest as columns, tree by tree; a leaf is its own child."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    share: np.ndarray                                  # of class 1 among the training rows of the node

    @classmethod
    def of(cls, spark: SparkSession, model: RandomForestClassificationModel) -> ForestNodes:
        path = scratch_path(spark, "forests")
        model.write().save(path)
        n, stats = F.col("nodeData"), F.col("nodeData.impurityStats")
        nodes = (spark.read.parquet(f"{path}/data").orderBy("treeID", "nodeData.id")
                 .select("treeID", n["leftChild"], n["rightChild"], n["split"]["featureIndex"],
                         F.get(n["split"]["leftCategoriesOrThreshold"], 0), stats[1] / (stats[0] + stats[1])).toArrow())
        tree, left, right, feature, threshold, share = (c.fill_null(0).to_numpy() for c in nodes.columns)
        roots = np.flatnonzero(np.append(True, tree[1:] != tree[:-1]))
        place, first = np.arange(len(tree)), roots[np.cumsum(np.append(False, tree[1:] != tree[:-1]))]
        return cls(roots, np.maximum(feature, 0), threshold, np.where(left < 0, place, first + left),
                   np.where(right < 0, place, first + right), share)

    def predictions(self, x: np.ndarray, sizes: list[int], depths: list[int]) -> dict[tuple[int, int], np.ndarray]:
        """Whether each row of ``x`` is of class 1, by the first ``size`` trees cut off at each ``depth``."""
        found, rows = {}, np.arange(len(x))[:, None]
        at = np.repeat(self.roots[None, :], len(x), axis=0)
        for level in range(max(depths) + 1):
            if level in depths:
                votes = np.cumsum(self.share[at], axis=1)
                found |= {(size, level): votes[:, size - 1] > size / 2 for size in sizes}
            at = np.where(x[rows, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return found


def grown_forest_accuracy(fit: DataFrame, held_out: DataFrame, rf: RandomForestClassifier, sizes: list[int],
                          depths: list[int]) -> dict[tuple[int, int], float]:
    """Held-out accuracy of forests of each size and depth, from one fit of the largest and deepest.

    Trees are grown from the root down and independently of each other. So a smaller forest is the first trees of a larger
    one, and a shallower tree is a deeper one cut off.
    """
    spark = fit.sparkSession
    nodes = spark.sparkContext.broadcast(ForestNodes.of(spark, rf.copy({rf.numTrees: max(sizes), rf.maxDepth: max(depths)}).fit(fit)))
    candidates = [(size, depth) for size in sizes for depth in depths]

    def count_right(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, 1000) for b in batches for i in range(0, len(b), 1000)):
            label = batch.column(1).to_numpy(zero_copy_only=False) == 1
            found = nodes.value.predictions(np.array(batch.column(0).to_pylist(), float), sizes, depths)
            right = [int((found[c] == label).sum()) for c in candidates]
            yield pa.RecordBatch.from_arrays([pa.array([right], pa.list_(pa.int64())), pa.array([len(batch)], pa.int64())], ["right", "rows"])

    counts = (held_out.select(vector_to_array("features").alias("x"), F.col(LABEL).cast("int"))
              .mapInArrow(count_right, "right array<long>, rows long")
              .agg(F.sum("rows"), *[F.sum(F.col("right")[i]) for i in range(len(candidates))]).first())
    return {c: (n or 0) / (counts[0] or 1) for c, n in zip(candidates, counts[1:])}


def tune_random_forest(spark: SparkSession, train: DataFrame, features: list[str] | None = None,
                       grid: dict | None = None, folds: int = 5, seed: int = 42,
                       parallelism: int = 8):
    """Grid search of forests by k-fold accuracy on ``fold``; the best is refitted.

    ``train`` carries the features, the label, ``weight`` and ``fold``. Each fold grows one forest per leaf
    size, which gives the figures of all tree counts and depths. Trees grow side by side from counted cells; MLlib
    grows them from rows if the features have too many cells. Returns (fitted pipeline model, table of
    candidates with ``cv_accuracy`` and ``chosen``).
    """
    grid = {"num_trees": (100, 200, 500), "max_depth": (10, 20, 30), "min_instances": (1, 2, 4)} | (grid or {})
    assembler = _assembler(features or MODEL_FEATURES)
    # Node-id caching and a larger aggregation buffer cut the number of passes
    # over the data per tree level; they change speed, not the fitted trees.
    rf = RandomForestClassifier(labelCol=LABEL, featuresCol="features", weightCol="weight",
                                featureSubsetStrategy="2", seed=seed, maxMemoryInMB=1024,
                                cacheNodeIds=True)

    def measure(fit: DataFrame, held_out: DataFrame, leaf: int) -> dict:
        found = grown_forest_accuracy(fit, held_out, rf.copy({rf.minInstancesPerNode: leaf}),
                                      list(grid["num_trees"]), list(grid["max_depth"]))
        return {(size, depth, leaf): value for (size, depth), value in found.items()}

    rows = assembler.transform(train)
    cuts = forest.split_points(rows, len(assembler.getInputCols()))
    if cuts is None:
        accuracy = _on_folds(rows, folds, list(grid["min_instances"]), measure, parallelism)
    else:
        cells = forest.CountedCells.of(rows, cuts, LABEL)
        accuracy = forest.search_accuracy(spark, cells, list(grid["num_trees"]), list(grid["max_depth"]),
                                          list(grid["min_instances"]), folds, seed)
    best = max(accuracy, key=accuracy.get)
    table = spark.createDataFrame([(*map(int, c), float(v), c == best) for c, v in sorted(accuracy.items())],
                                  "num_trees int, max_depth int, min_instances_per_node int, "
                                  "cv_accuracy double, chosen boolean")
    if cuts is not None:
        return PipelineModel([assembler, forest.fit_forest(spark, cells, cuts, *best, seed)]), table
    chosen = rf.copy({rf.numTrees: best[0], rf.maxDepth: best[1], rf.minInstancesPerNode: best[2]})
    return Pipeline(stages=[assembler, chosen]).fit(train), table


def tune_logistic(spark: SparkSession, train: DataFrame, features: list[str] | None = None,
                  inverse_strengths=(0.01, 0.1, 1.0, 10.0, 100.0), mixes=(0.0, 1.0, 0.5),
                  folds: int = 5, max_iter: int = 10000):
    """Grid search of penalised logistic regressions by k-fold ROC AUC; best refitted.

    An inverse strength C maps to ``regParam = 1 / (C * sum of weights)`` over
    the rows being fitted, which matches a loss summed over weighted rows plus
    the penalty; features are not standardised. All candidates are fitted on all
    folds together. Returns (fitted pipeline model, candidates table).
    """
    assembler = _assembler(features or MODEL_FEATURES)

    def penalised(rows: DataFrame, c: float, mix: float) -> LogisticRegression:
        weight_sum = rows.agg(F.sum("weight")).first()[0] or 1.0
        return LogisticRegression(labelCol=LABEL, featuresCol="features", weightCol="weight",
                                  standardization=False, maxIter=max_iter, regParam=1.0 / (c * weight_sum),
                                  elasticNetParam=mix)

    candidates = [(float(c), float(mix)) for c in inverse_strengths for mix in mixes]
    auc = logistic.search_auc(assembler.transform(train), LABEL, candidates, folds, max_iter)
    best = max(auc, key=auc.get)
    table = spark.createDataFrame([(*c, float(auc[c]), c == best) for c in candidates],
                                  "c double, elastic_net_mix double, cv_auc double, chosen boolean")
    return Pipeline(stages=[assembler, penalised(train, *best)]).fit(train), table


def score(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Class-1 probability and prediction (1 above 0.5, 0 otherwise)."""
    p1 = vector_to_array(F.col("probability"))[1]
    return model.transform(rows).select(*keep, p1.alias("probability"),
                                        F.when(p1 > 0.5, 1).otherwise(0).cast("int").alias("prediction"))


# --------------------------------------------------------------------------- in-sample summary

SUMMARY_FEATURES = ["delivered_in_days", "hour_of_purchase", "month_of_purchase", "item_count",
                    "order_price", "voucher_rows", "max_installments"]


def summary_rows(orders: DataFrame, customers: DataFrame, items: DataFrame,
                 payments: DataFrame) -> DataFrame:
    """Delivered orders with both times and an item, seven order features and the label."""
    item_stats = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("item_count"),
                                               F.sum("price").cast("double").alias("order_price"))
    pay_stats = payments.groupBy("order_id").agg(
        F.count(F.when(F.col("payment_type") == "voucher", 1)).alias("voucher_rows"),
        F.max("payment_installments").alias("max_installments"))
    buyers = FE.repeat_buyers(orders, customers, items).select("customer_unique_id", LABEL)
    base = (orders.filter((F.col("order_status") == "delivered")
                          & F.col("order_purchase_timestamp").isNotNull()
                          & F.col("order_delivered_customer_date").isNotNull())
            .select("order_id", "customer_id",
                    whole_days_between("order_purchase_timestamp", "order_delivered_customer_date")
                    .alias("delivered_in_days"),
                    F.hour("order_purchase_timestamp").alias("hour_of_purchase"),
                    F.month("order_purchase_timestamp").alias("month_of_purchase")))
    rows = (base.join(item_stats, "order_id").join(pay_stats, "order_id", "left")
            .join(customer_people(customers), "customer_id").join(buyers, "customer_unique_id"))
    return rows.select("order_id", *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c)
                                     for c in SUMMARY_FEATURES], LABEL)


def fit_in_sample_logistic(rows: DataFrame, features: list[str] | None = None) -> PipelineModel:
    """Unpenalised, unstandardised maximum-likelihood logistic fit with intercept."""
    features = features or SUMMARY_FEATURES
    lr = LogisticRegression(labelCol=LABEL, featuresCol="features", regParam=0.0, elasticNetParam=0.0,
                            standardization=False, maxIter=1000, tol=1e-12)
    return Pipeline(stages=[_assembler(features), lr]).fit(rows)


def coefficient_table(spark: SparkSession, model: PipelineModel, features: list[str]) -> DataFrame:
    """(term, value) rows: intercept and one coefficient per feature."""
    lr = model.stages[-1]
    rows = [("intercept", float(lr.intercept))] + [
        (name, float(v)) for name, v in zip(features, lr.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, value double")


def top_coefficients(coefficients: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` largest absolute coefficients (intercept excluded), sign kept."""
    order = Window.orderBy(F.abs("value").desc(), F.col("term").asc())
    return (coefficients.filter(F.col("term") != "intercept")
            .select(F.row_number().over(order).cast("int").alias("rank"), F.col("term").alias("feature"),
                    F.col("value").alias("coefficient"))
            .filter(F.col("rank") <= k))


def expand_one_hot(df: DataFrame, column: str, width: int, prefix: str = "category_ohe_") -> DataFrame:
    """Replace an array or vector column by ``width`` numeric columns ``<prefix>0`` ..."""
    arr = F.col(column)
    if isinstance(df.schema[column].dataType, VectorUDT):
        arr = vector_to_array(arr)
    return df.select(*[c for c in df.columns if c != column],
                     *[F.coalesce(arr[i], F.lit(0.0)).cast("double").alias(f"{prefix}{i}")
                       for i in range(width)])


ASSEMBLED_NUMERIC = ["delivered_in_days", "time_of_purchase", "month_of_purchase", "delivery_speed_flag",
                     "delivery_distance_in_km", "installment_value", "high_installment_flag", "used_voucher",
                     "num_orders", "total_purchase_value", "review_score"]


def assemble_features(df: DataFrame, columns: list[str]) -> DataFrame:
    """Cast ``columns`` to double, fill nulls with 0 and add the ``features`` vector."""
    casted = df.select(*[c for c in df.columns if c not in columns],
                       *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns])
    return _assembler(columns).transform(casted)


CATEGORY_SUMMARY_FEATURES = ["delivered_in_days", "time_of_purchase", "month_of_purchase", "delivery_speed_flag", "delivery_distance_in_km",
                             "installment_value", "high_installment_flag", "used_voucher", "review_score"]


def category_logistic_summary(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``term, category, value``: coefficients of the features and of each category's column, log loss, accuracy and ROC AUC.

    The category columns add up to 1 like the intercept, so many sets of coefficients fit equally well; the fit
    is judged by its loss. Missing features count as 0.
    """
    # One row per category.
    names = dict(rows.groupBy("category_grouped_index").agg(F.first("category_grouped")).collect())
    width = rows.agg(F.max(F.size("category_grouped_ohe"))).first()[0] or 0
    features = CATEGORY_SUMMARY_FEATURES + [f"category_ohe_{i}" for i in range(width)]
    wide = assemble_features(expand_one_hot(rows, "category_grouped_ohe", width), features).select("features", LABEL).cache()
    try:
        model = LogisticRegression(labelCol=LABEL, featuresCol="features", regParam=0.0, maxIter=500, tol=1e-10).fit(wide)
        p = vector_to_array("probability")[1]
        scored = model.transform(wide).select(F.col(LABEL).alias("label"), p.alias("probability"), F.when(p >= 0.5, 1).otherwise(0).alias("prediction"))
        # The log of a chance of 0 has no value, so chances stay a hair away from it.
        right = F.greatest(F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability")), F.lit(1e-300))
        loss, accuracy = scored.agg(F.avg(-F.log(right)), F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()
        auc = roc_auc(scored, "label", "probability").first()["roc_auc"]
    finally:
        wide.unpersist()
    table = [("intercept", None, float(model.intercept)), ("log_loss", None, loss), ("train_accuracy", None, accuracy), ("train_auc", None, auc)]
    for name, value in zip(features, model.coefficients.toArray()):
        table.append((name, names.get(int(name[13:])) if name.startswith("category_ohe_") else None, float(value)))
    return spark.createDataFrame(table, "term string, category string, value double")
