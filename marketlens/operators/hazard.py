"""How features of a person's first order change their chance of returning on any later day (Cox regression).

The likelihood compares each person who returns with all who had not yet. On one day these sums are the same for everybody,
so one aggregate by day gives all that a Newton step needs: as many rows as there are days, however many people.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.loyalty import earliest_orders, person_orders
from marketlens.operators.stats import running_total
from marketlens.session import materialize


def return_waits(orders: DataFrame, customers: DataFrame, items: DataFrame) -> DataFrame:
    """``customer_unique_id, order_id, wait, returned`` of persons whose first order has been delivered.

    ``wait`` counts calendar days from that delivery to the next purchase, or to the latest purchase of all if there is none.
    """
    purchases = person_orders(orders, customers, items)
    latest = orders.agg(F.max("order_purchase_timestamp").alias("_latest"))
    delivered = F.col("order_delivered_customer_date")
    first = (earliest_orders(purchases).filter(F.col("order_status") == "delivered").crossJoin(F.broadcast(latest))
             .filter(delivered <= F.col("_latest")).select("customer_unique_id", "order_id", delivered.alias("_delivered"), "_latest"))
    again = (purchases.select("customer_unique_id", F.col("order_id").alias("_other"), F.col("order_purchase_timestamp").alias("_at"))
             .join(first, "customer_unique_id").filter((F.col("_other") != F.col("order_id")) & (F.col("_at") > F.col("_delivered")))
             .groupBy("customer_unique_id").agg(F.min("_at").alias("_again")))
    return first.join(again, "customer_unique_id", "left").select(
        "customer_unique_id", "order_id", F.datediff(F.coalesce("_again", "_latest"), "_delivered").alias("wait"),
        F.col("_again").isNotNull().cast("int").alias("returned"))


def _likelihood(rows: DataFrame, names: list[str], b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log partial likelihood of ``b``, its gradient and its curvature, summed over all who returned."""
    k = len(names)
    risk = F.exp(sum((float(v) * F.col(c) for v, c in zip(b, names)), F.lit(0.0)))
    squares = [(i, j) for i in range(k) for j in range(i, k)]
    days = rows.withColumn("_risk", risk).groupBy("wait").agg(
        F.sum("returned"), *[F.sum(F.col("returned") * F.col(c)) for c in names], F.sum("_risk"),
        *[F.sum(F.col("_risk") * F.col(c)) for c in names],
        *[F.sum(F.col("_risk") * F.col(names[i]) * F.col(names[j])) for i, j in squares]).toPandas()
    table = days.sort_values("wait", ascending=False).to_numpy(float)[:, 1:]
    returned, own = table[:, 0], table[:, 1:1 + k]
    waiting = np.cumsum(table[:, 1 + k:], axis=0)      # everybody whose wait is at least as long
    total, mean = waiting[:, 0], waiting[:, 1:1 + k] / waiting[:, :1]
    spread = np.zeros((len(table), k, k))
    for place, (i, j) in enumerate(squares):
        spread[:, i, j] = spread[:, j, i] = waiting[:, 1 + k + place] / total
    spread -= mean[:, :, None] * mean[:, None, :]
    return (float((own @ b).sum() - (returned * np.log(total)).sum()), own.sum(0) - returned @ mean,
            np.tensordot(returned, spread, 1))


def concordance(scored: DataFrame) -> float | None:
    """Share of pairs of a returned person and one with a longer ``wait`` where the first has the larger ``score``, ties half.

    All longer waits fall into a few blocks of days whose lengths are powers of two. In each block the people with a smaller score are
    a running count, so no pairs are formed.
    """
    levels = (scored.agg(F.max("wait")).first()[0] or 0).bit_length()
    level = F.explode(F.sequence(F.lit(0), F.lit(levels))).alias("level")
    rows = scored.select("wait", "returned", "score", level)
    block = F.floor(F.col("wait") / F.pow(F.lit(2), "level")).cast("long")
    waiting = rows.select("level", block.alias("block"), "score", F.lit(1).alias("n"), F.lit(0).alias("asks"))
    asking = (rows.filter("returned = 1").filter(block % 2 == 0)
              .select("level", (block + 1).alias("block"), "score", F.lit(0), F.lit(1)))
    counts = waiting.union(asking).groupBy("level", "block", "score").agg(F.sum("n").alias("n"), F.sum("asks").alias("asks"))
    wins = F.sum(F.col("asks").cast("decimal(19,0)") * (2 * F.col("below") + F.col("n"))).alias("wins")
    blocks = (running_total(counts, ["level", "block"], "score", "n", "below").groupBy("level", "block")
              .agg(wins, (F.sum("asks").cast("decimal(19,0)") * F.sum("n")).alias("pairs")))
    return blocks.agg(F.try_divide(F.sum("wins").cast("double"), 2 * F.sum("pairs").cast("double"))).first()[0]


def return_hazard_model(rows: DataFrame, features: list[str], steps: int = 50, tolerance: float = 1e-9) -> DataFrame:
    """Coefficient of each feature, with the size and fit of the model, for rows of ``wait``, ``returned`` and ``features``.

    Fitted without penalty. A feature that never varies gets 0. Without anybody who returned, coefficients and fit are null.
    """
    spark, names = rows.sparkSession, [f"x{i}" for i in range(len(features))]
    persons, returns, *moments = rows.agg(F.count(F.lit(1)), F.sum("returned"), *[F.avg(f) for f in features],
                                          *[F.stddev_pop(f) for f in features]).first()
    columns = "feature string, coefficient double, persons long, returns long, log_likelihood double, concordance double"
    if not returns:
        return spark.createDataFrame([(f, None, persons, 0, None, None) for f in features], columns)
    mean, scale = np.array(moments[:len(features)], float), np.array(moments[len(features):], float)
    unit = np.where(scale > 0, scale, 1.0)
    rows = materialize(rows.select("wait", "returned", *[((F.col(f) - float(m)) / float(s)).alias(n)
                                                         for f, n, m, s in zip(features, names, mean, unit)]))
    b = np.zeros(len(features))
    fit, slope, curve = _likelihood(rows, names, b)
    for _ in range(steps):
        step = np.linalg.lstsq(curve, slope, rcond=1e-10)[0]
        better = _likelihood(rows, names, b + step)
        while better[0] < fit and np.abs(step).max() > 1e-12:
            step /= 2
            better = _likelihood(rows, names, b + step)
        gain, b, (fit, slope, curve) = better[0] - fit, b + step, better
        if gain < tolerance * returns:
            break
    score = sum((float(v) * F.col(n) for v, n in zip(b, names)), F.lit(0.0))
    agreement = concordance(rows.select("wait", "returned", score.alias("score")))
    # Centred features move all scores alike, which the likelihood does not notice.
    return spark.createDataFrame([(f, float(v), persons, returns, fit / returns, agreement) for f, v in zip(features, b / unit)], columns)
