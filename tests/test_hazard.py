"""Cox regression and its concordance against plain loops over persons and pairs."""

from __future__ import annotations

import numpy as np
import pytest

from marketlens.operators import hazard as HZ
from marketlens.operators import modeling as M
from marketlens.plans import modeling as PM


@pytest.fixture(scope="module")
def people():
    """Invented persons with ties in waits and scores; the third feature never varies."""
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.integers(0, 2, 150), rng.normal(300, 90, 150).round(), np.full(150, 4.0)])
    wait = np.ceil(rng.exponential(30 * np.exp(-x[:, 0] + x[:, 1] / 300))).astype(int)
    return x, np.minimum(wait, 60), (wait <= 60).astype(int)


def likelihood(x, wait, returned, b) -> float:
    score = x @ b
    return np.mean([score[i] - np.log(np.exp(score[wait >= wait[i]]).sum()) for i in np.flatnonzero(returned)])


def test_coefficients_have_the_highest_likelihood(spark, people):
    x, wait, returned = people
    df = spark.createDataFrame([(int(w), int(r), *map(float, v)) for v, w, r in zip(*people)], "wait int, returned int, a double, b double, c double")
    rows = {r["feature"]: r for r in HZ.return_hazard_model(df, ["a", "b", "c"]).collect()}
    b = np.array([rows[f]["coefficient"] for f in "abc"])
    assert b[2] == 0 and rows["a"]["persons"] == 150 and rows["a"]["returns"] == returned.sum()
    best = likelihood(x, wait, returned, b)
    assert rows["a"]["log_likelihood"] == pytest.approx(best, abs=1e-9)
    for change in ([0.02, 0, 0], [-0.02, 0, 0], [0, 2e-4, 0], [0, -2e-4, 0], [0.01, 1e-4, 0]):
        assert likelihood(x, wait, returned, b + np.array(change)) < best
    score = x @ b
    pairs = [(score[i] > score[j]) + (abs(score[i] - score[j]) < 1e-12) / 2 for i in np.flatnonzero(returned) for j in np.flatnonzero(wait > wait[i])]
    assert rows["a"]["concordance"] == pytest.approx(np.mean(pairs), abs=1e-6)


def test_concordance_counts_ties_half(spark):
    df = spark.createDataFrame([(0, 1, 1.0), (0, 1, 2.0), (3, 1, 1.0), (4, 0, 0.5), (4, 1, 1.0)], "wait int, returned int, score double")
    # Pairs with a longer wait: 3 for each wait of 0, 2 for the wait of 3; those that return on day 4 have none.
    assert HZ.concordance(df) == pytest.approx((0.5 + 1 + 0.5 + 3 + 1 + 0.5) / 8)
    assert HZ.concordance(df.filter("returned = 0")) is None


def test_nobody_returned(spark):
    df = spark.createDataFrame([(3, 0, 1.0)], "wait int, returned int, a double")
    assert [tuple(r) for r in HZ.return_hazard_model(df, ["a"]).collect()] == [("a", None, 1, 0, None, None)]


def test_hazard_of_the_marketplace(spark, sf_dir):
    rows = PM.return_hazard_model(spark, sf_dir).collect()
    assert {r["feature"] for r in rows} == set(M.MODEL_FEATURES) and 0.5 < rows[0]["concordance"] < 1
