"""The logistic search fits all candidates together, each to the least loss."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import logistic
from marketlens.operators import modeling as M
from marketlens.session import materialize


def _jobs_so_far(spark) -> int:
    spark.sparkContext.setJobGroup("count", "count")
    spark.range(1).count()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return max(spark.sparkContext.statusTracker().getJobIdsForGroup("count"))


def test_logistic_search_reads_the_rows_a_few_times_for_all_candidates(spark):
    """Invented rows of unlike scales. Where the loss is least, its slope is what the penalties hold against."""
    u = [F.randn(seed=i) for i in range(4)]
    rows = materialize(spark.range(800).select((u[0] * 300 + 900).alias("a"), (u[1] > 0.5).cast("double").alias("b"), (u[2] + u[0]).alias("d"),
                                               (F.col("id") % 5).cast("int").alias("fold"), (F.col("id") % 2 + 1.0).alias("weight"), u[3].alias("noise"))
                       .withColumn(M.LABEL, (F.col("a") / 300 + F.col("b") + 2 * F.col("noise") > 3.2).cast("int")))
    before = _jobs_so_far(spark)
    _, table = M.tune_logistic(spark, rows, ["a", "b", "d"], max_iter=20)
    assert table.count() == 15 and _jobs_so_far(spark) - before < 200
    plain = rows.select(F.array("a", "b", "d").alias("x"), F.col(M.LABEL).cast("double").alias("label"), "weight", "fold")
    candidates, center, scale = [(0.01, 0.0), (0.01, 1.0), (1.0, 0.5)], np.array([900.0, 0.3, 0.0]), np.array([300.0, 0.5, 1.4])
    found = logistic.fit_all(plain, candidates, 5, center, scale, 100)[2]
    x, y, w = (np.array(v) for v in zip(*plain.filter("fold != 2").select("x", "label", "weight").collect()))
    for (c, mix), own in zip(candidates, found):
        off = w * (1 / (1 + np.exp(-own[0] - (x - center) / scale @ own[1:])) - y)
        coef, slope = own[1:] / scale, off @ x
        assert off.sum() == pytest.approx(0, abs=1e-4)
        assert np.abs(slope + (1 - mix) / c * coef + mix / c * np.sign(coef))[coef != 0] == pytest.approx(0, abs=1e-2)
        assert (np.abs(slope[coef == 0]) <= mix / c + 1e-2).all()
