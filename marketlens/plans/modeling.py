"""Feature, model and report jobs for the repeat-buyer classifiers.

Stages hand over through written tables and saved models under a work
folder (by default below the session's shared checkpoint folder, one
sub-folder per data folder). A stage whose output already exists is not
recomputed, so a failed run restarts from the last completed stage.
"""

from __future__ import annotations

import hashlib
from multiprocessing.pool import ThreadPool

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import cleaning as C
from marketlens.operators import evaluation as E
from marketlens.operators import features as FE
from marketlens.operators import forecast as FO
from marketlens.operators import hazard as HZ
from marketlens.operators import history as H
from marketlens.operators import modeling as M
from marketlens.operators.stats import correlation_with, dense_correlation_matrix, roc_auc
from marketlens.plans.features import encode_categories
from marketlens.session import ensure_checkpoint_dir, materialize
from marketlens.sources.sinks import _path_exists, load_model, new_run_id, persist_model, write_table
from marketlens.sources.tables import MarketTables

TARGET_CORRELATION_COLUMNS = ["delivery_speed_flag", "delivery_distance_in_km", "high_installment_flag",
                              "used_voucher", "num_orders", "review_score", M.LABEL]


def work_dir(spark: SparkSession, tables_dir: str) -> str:
    """Stage outputs for one state of a data folder, below the shared checkpoint folder.

    The name follows from the path, length and modification time of every
    input file, so results of earlier inputs are never taken for current ones.
    """
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(tables_dir)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
    state = [tables_dir.rstrip("/")]
    while files.hasNext():
        file = files.next()
        state.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    key = hashlib.sha1("\n".join(sorted(state)).encode()).hexdigest()[:16]
    return f"{ensure_checkpoint_dir(spark)}/marketlens/{key}"


def _stage(spark: SparkSession, path: str, build) -> DataFrame:
    """Read a completed stage's table, or build and write it."""
    if _path_exists(spark, f"{path}/_SUCCESS"):
        return spark.read.parquet(path)
    return write_table(build(), path)


# --------------------------------------------------------------------------- feature job

def _order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The written feature table of all delivered orders."""
    t = MarketTables(spark, tables_dir)
    return _stage(spark, f"{work_dir(spark, tables_dir)}/order_features", lambda: M.order_features(
        t.orders, t.customers, t.items, t.payments, t.reviews, t.sellers, t.geolocation))


def build_order_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the wide per-order feature table and the model table; return the features of cleaned orders."""
    model_table(spark, tables_dir)
    return _order_features(spark, tables_dir).filter("is_clean_order").drop("is_clean_order")


def model_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table projected to six features and the label: what the models are trained on.

    It covers every delivered order, as predictions are wanted for orders with faulty times too.
    """
    return _stage(spark, f"{work_dir(spark, tables_dir)}/model_table_wide",
                  lambda: M.model_table(_order_features(spark, tables_dir)))


def build_order_category_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return _stage(spark, f"{work_dir(spark, tables_dir)}/order_category_features",
                  lambda: M.order_category_features(t.orders, t.customers, t.items, t.payments, t.reviews,
                                                    t.products, t.sellers, t.geolocation, t.translation))


def _one_hot_width(df: DataFrame) -> int:
    return int(df.agg(F.max(F.size("category_grouped_ohe"))).first()[0] or 0)


def _expanded(df: DataFrame) -> DataFrame:
    return M.expand_one_hot(df, "category_grouped_ohe", _one_hot_width(df))


def expand_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every item with its grouped category as one numeric column per label."""
    return _expanded(encode_categories(spark, tables_dir))


def _assembled_columns(df: DataFrame) -> list[str]:
    return M.ASSEMBLED_NUMERIC + [c for c in df.columns if c.startswith("category_ohe_")]


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    expanded = _expanded(build_order_category_features(spark, tables_dir))
    assembled = M.assemble_features(expanded, _assembled_columns(expanded))
    return assembled.select("order_id", "order_item_id", "features", M.LABEL)


def target_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    wide = build_order_category_features(spark, tables_dir)
    return correlation_with(wide, TARGET_CORRELATION_COLUMNS, M.LABEL)


def feature_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    expanded = _expanded(build_order_category_features(spark, tables_dir))
    cols = _assembled_columns(expanded)
    filled = expanded.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols],
                             F.col(M.LABEL).cast("double").alias(M.LABEL))
    return dense_correlation_matrix(spark, filled, cols + [M.LABEL])


# --------------------------------------------------------------------------- splits

def _people(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = MarketTables(spark, tables_dir)
    return FE.repeat_buyers(t.orders, t.customers, t.items).select("customer_unique_id", M.LABEL)


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.stratified_split(_people(spark, tables_dir)).select("customer_unique_id", M.LABEL, "split")


def stratified_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.stratified_folds(M.stratified_split(_people(spark, tables_dir)))


def balanced_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = M.stratified_split(_people(spark, tables_dir)).filter(F.col("split") == "train")
    return M.balanced_weights(train.select("customer_unique_id", M.LABEL)).select(
        "customer_unique_id", M.LABEL, "weight")


# --------------------------------------------------------------------------- model job

def order_model_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model table with each person's split and fold (written).

    The split needs none of the features, so it is made and stored while they are built.
    """
    def build():
        with ThreadPool(2) as pool:
            stored_split = pool.apply_async(lambda: materialize(M.stratified_split(_people(spark, tables_dir))))
            rows, split = model_table(spark, tables_dir), stored_split.get()
        folds = M.stratified_folds(split).select("customer_unique_id", "fold")
        return (rows.join(split.select("customer_unique_id", "split"), "customer_unique_id")
                .join(folds, "customer_unique_id", "left"))

    return _stage(spark, f"{work_dir(spark, tables_dir)}/model_rows", build)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training orders with balanced weights, written once and cached for the searches."""
    rows = order_model_rows(spark, tables_dir)
    train = _stage(spark, f"{work_dir(spark, tables_dir)}/training_rows",
                   lambda: M.balanced_weights(rows.filter(F.col("split") == "train")))
    return train.cache()


def _model_dir(spark: SparkSession, tables_dir: str, name: str) -> str:
    return f"{work_dir(spark, tables_dir)}/models/{name}"


def _search_table(spark: SparkSession, tables_dir: str, name: str) -> str:
    return f"{work_dir(spark, tables_dir)}/searches/{name}"


def tune_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest grid search; the refitted best model is saved under a new run id."""
    path = _search_table(spark, tables_dir, "random_forest")
    if _path_exists(spark, f"{path}/_SUCCESS") and list_runs_plain(spark, _model_dir(spark, tables_dir, "random_forest")):
        return spark.read.parquet(path)
    model, table = M.tune_random_forest(spark, training_rows(spark, tables_dir))
    persist_model(model, _model_dir(spark, tables_dir, "random_forest"), new_run_id(spark))
    return write_table(table, path)


def tune_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic grid search; the refitted best model is saved under a new run id."""
    path = _search_table(spark, tables_dir, "logistic")
    if _path_exists(spark, f"{path}/_SUCCESS") and list_runs_plain(spark, _model_dir(spark, tables_dir, "logistic")):
        return spark.read.parquet(path)
    model, table = M.tune_logistic(spark, training_rows(spark, tables_dir))
    persist_model(model, _model_dir(spark, tables_dir, "logistic"), new_run_id(spark))
    return write_table(table, path)


def list_runs_plain(spark: SparkSession, path: str) -> list[str]:
    """Run folders saved directly under ``path`` (model saves), oldest first."""
    if not _path_exists(spark, path):
        return []
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory())


def load_latest_model(spark: SparkSession, tables_dir: str, name: str):
    """The most recently saved model of a search, running the search if none exists."""
    from pyspark.ml import PipelineModel

    runs = list_runs_plain(spark, _model_dir(spark, tables_dir, name))
    if not runs:
        (tune_random_forest if name == "random_forest" else tune_logistic)(spark, tables_dir)
        runs = list_runs_plain(spark, _model_dir(spark, tables_dir, name))
    return PipelineModel.load(f"{_model_dir(spark, tables_dir, name)}/{runs[-1]}")


def train_repeat_buyer_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tune and save both models side by side, and score every held-out order with each as soon as it is there."""
    training_rows(spark, tables_dir)
    held = order_model_rows(spark, tables_dir).filter(F.col("split") != "train")
    keep = ["order_id", "customer_unique_id", "split", F.col(M.LABEL).alias("label")]

    def scored(name: str) -> DataFrame:
        (tune_random_forest if name == "random_forest" else tune_logistic)(spark, tables_dir)
        return M.score(load_latest_model(spark, tables_dir, name), held, keep).withColumn("model", F.lit(name))

    with ThreadPool(2) as pool:
        forest, logistic = pool.map(scored, ("random_forest", "logistic"), chunksize=1)
    return forest.unionByName(logistic).select("order_id", "customer_unique_id", "model", "split", "label", "prediction",
                      "probability")


def score_held_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch-score every eligible delivered order with the saved (not refitted) forest."""
    rows = order_model_rows(spark, tables_dir)
    return M.score(load_latest_model(spark, tables_dir, "random_forest"), rows, ["order_id"])


def persist_and_rescore_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the forest under a new run id, reload it in a new session, rescore held-out rows."""
    model = load_latest_model(spark, tables_dir, "random_forest")
    held = order_model_rows(spark, tables_dir).filter(F.col("split") != "train")
    before = M.score(model, held, ["order_id", "split"])
    persisted, run_id = f"{work_dir(spark, tables_dir)}/persisted", new_run_id(spark)
    persist_model(model, persisted, run_id)
    fresh = spark.newSession()
    reloaded = load_model(fresh, persisted, run_id)
    held_again = fresh.read.parquet(f"{work_dir(spark, tables_dir)}/model_rows") \
        .filter(F.col("split") != "train")
    after = M.score(reloaded, held_again, ["order_id"]).select(
        "order_id", F.col("probability").alias("reloaded_probability"),
        F.col("prediction").alias("reloaded_prediction"))
    return before.join(after, "order_id").select("order_id", "split", "probability", "prediction",
                                                 "reloaded_probability", "reloaded_prediction")


def forest_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which features the saved (not refitted) forest relies on, judged on the test orders."""
    forest = load_latest_model(spark, tables_dir, "random_forest")
    test = order_model_rows(spark, tables_dir).filter(F.col("split") == "test").withColumn("label", F.col(M.LABEL))
    return E.permutation_importance(test, M.MODEL_FEATURES,
                                    lambda rows: M.score(forest, rows, ["feature", "repeat", "label"]))


# --------------------------------------------------------------------------- in-sample summary

def _summary_fit(spark: SparkSession, tables_dir: str):
    t = MarketTables(spark, tables_dir)
    rows = write_table(M.summary_rows(t.orders, t.customers, t.items, t.payments),
                       f"{work_dir(spark, tables_dir)}/summary_rows/{new_run_id(spark)}")
    return rows, M.fit_in_sample_logistic(rows)


def in_sample_logistic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept, coefficients, training accuracy and exact training AUC of the fit."""
    rows, model = _summary_fit(spark, tables_dir)
    coefs = M.coefficient_table(spark, model, M.SUMMARY_FEATURES)
    scored = M.score(model, rows, [F.col(M.LABEL).alias("label")])
    acc = scored.agg(F.avg(F.when(F.when(F.col("probability") >= 0.5, 1).otherwise(0) == F.col("label"), 1.0)
                           .otherwise(0.0)).alias("value")).select(F.lit("train_accuracy").alias("term"), "value")
    auc = roc_auc(scored.withColumnRenamed("probability", "score"), "label", "score") \
        .select(F.lit("train_auc").alias("term"), F.col("roc_auc").alias("value"))
    return coefs.unionByName(acc).unionByName(auc)


def top_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, model = _summary_fit(spark, tables_dir)
    return M.top_coefficients(M.coefficient_table(spark, model, M.SUMMARY_FEATURES))


def category_logistic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and coefficients of an unpenalised logistic regression on order features and product categories, one row per item."""
    t = MarketTables(spark, tables_dir)
    features = M.delivered_order_features(t.orders, t.customers, t.items, t.payments, t.sellers, t.geolocation)
    labels = (FE.repeat_buyers(t.orders, t.customers, t.items).select("customer_unique_id", M.LABEL)
              .join(FE.customer_people(t.customers), "customer_unique_id").join(t.orders.select("order_id", "customer_id"), "customer_id")
              .select("order_id", M.LABEL))
    encoded = encode_categories(spark, tables_dir).select("order_id", "category_grouped", "category_grouped_index", "category_grouped_ohe")
    reviews = M.order_review_score(C.clean_reviews(t.reviews, t.orders))
    rows = (encoded.join(features.filter("delivered_in_days is not null"), "order_id").join(labels, "order_id")
            .join(reviews, "order_id", "left"))
    rows = write_table(rows, f"{work_dir(spark, tables_dir)}/category_summary_rows/{new_run_id(spark)}", mode="error")
    return M.category_logistic_summary(spark, rows)


def monthly_feature_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each month's orders have moved away from all earlier ones, per model feature."""
    t = MarketTables(spark, tables_dir)
    return H.monthly_feature_drift(M.delivered_order_features(t.orders, t.customers, t.items, t.payments, t.sellers, t.geolocation),
                                   M.MODEL_FEATURES)


def monthly_customer_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of each person at the start of each month, written as a table for training."""
    t = MarketTables(spark, tables_dir)
    return _stage(spark, f"{work_dir(spark, tables_dir)}/customer_snapshots",
                  lambda: H.monthly_customer_snapshots(t.orders, t.customers, t.items, C.valid_reviews(t.reviews)))


# --------------------------------------------------------------------------- forecast

def return_hazard_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the model features of a first order change the chance of returning on any later day."""
    t = MarketTables(spark, tables_dir)
    features = M.delivered_order_features(t.orders, t.customers, t.items, t.payments, t.sellers, t.geolocation)
    rows = (HZ.return_waits(t.orders, t.customers, t.items).join(features, "order_id").na.drop(subset=M.MODEL_FEATURES)
            .select("wait", "returned", *[F.col(c).cast("double").alias(c) for c in M.MODEL_FEATURES]))
    rows = write_table(rows, f"{work_dir(spark, tables_dir)}/return_waits/{new_run_id(spark)}", mode="error")
    return HZ.return_hazard_model(rows, M.MODEL_FEATURES)


def forecast_second_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chance of a second order within 180 days of the first delivery; trained on earlier buyers, tested on later ones.

    The fitted model is saved under a run id and loaded again to score. If all training labels agree, there
    is nothing to fit and everybody gets that label.
    """
    t = MarketTables(spark, tables_dir)
    features = M.delivered_order_features(t.orders, t.customers, t.items, t.payments, t.sellers, t.geolocation)
    run_id, root = new_run_id(spark), f"{work_dir(spark, tables_dir)}/second_order"
    rows = write_table(
        FO.second_order_rows(t.orders, t.customers, t.items).join(features, "order_id", "left")
        .select("customer_unique_id", "order_id", "split", "label",
                *[F.coalesce(F.col(c).cast("double"), F.lit(FO.MISSING)).alias(c) for c in M.MODEL_FEATURES]),
        f"{root}/rows/{run_id}", mode="error")
    keep = ["customer_unique_id", "order_id", "split", "label"]
    train = rows.filter(F.col("split") == "train")
    labels = [r["label"] for r in train.select("label").distinct().collect()]
    if len(labels) < 2:
        return rows.select(*keep, F.lit(float(labels[0]) if labels else 0.0).alias("probability"))
    persist_model(FO.fit_second_order(train, M.MODEL_FEATURES), f"{root}/models", run_id)
    return M.score(load_model(spark, f"{root}/models", run_id), rows, keep).drop("prediction")
