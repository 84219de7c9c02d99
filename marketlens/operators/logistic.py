"""Cross-validation of many penalised logistic regressions at once.

A regression on few features is told how to improve by sums over the rows: its loss, and the slope and curvature of the loss.
So one pass over the rows serves every candidate on every fold, and Newton's method needs few passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.stats import roc_auc_by
from marketlens.session import stored

SETTLED = 1e-7                                         # a last Newton step this small leaves an error of about its square


def _columns(batch: pa.RecordBatch, center: np.ndarray, scale: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A 1 and the scaled features of each row; its label, weight and fold."""
    x = batch.column(0).flatten().to_numpy().reshape(len(batch), len(center))
    return np.hstack([np.ones((len(batch), 1)), (x - center) / scale]), *(batch.column(i).to_numpy() for i in (1, 2, 3))


def _loss_sums(rows: DataFrame, coefs: np.ndarray, without: np.ndarray, center: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Per fit the sums over all rows but those of its held-out fold: loss, its slopes, and its curvatures."""
    one, other = np.triu_indices(coefs.shape[1])
    names = [f"s{i}" for i in range(1 + coefs.shape[1] + len(one))]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), len(coefs)))
        for batch in (b.slice(i, 10_000) for b in batches for i in range(0, len(b), 10_000)):
            x, label, weight, fold = _columns(batch, center, scale)
            margin, used = x @ coefs.T, weight[:, None] * (fold[:, None] != without)
            small = np.exp(-np.abs(margin))
            p = np.where(margin > 0, 1, small) / (1 + small)
            loss = np.log1p(small) + np.maximum(margin, 0) - label[:, None] * margin
            total += np.vstack([(used * loss).sum(axis=0), x.T @ (used * (p - label[:, None])), (x[:, one] * x[:, other]).T @ (used * p * (1 - p))])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(coefs))), *map(pa.array, total)], ["fit", *names])

    found = rows.mapInArrow(sums, ", ".join(["fit long", *[f"{n} double" for n in names]])).groupBy("fit").agg(*[F.sum(n) for n in names])
    return np.array(sorted(map(tuple, found.collect())))[:, 1:]


def _newton(coefs: np.ndarray, slope: np.ndarray, curve: np.ndarray, ridge: np.ndarray, lasso: np.ndarray) -> np.ndarray:
    """Where the loss would be least, penalties included, if it were the parabola that it looks like at ``coefs``; one coefficient at a time."""
    new = coefs.copy()
    for _ in range(10_000):
        before = new.copy()
        for j in range(new.shape[1]):
            bend = curve[:, j, j]
            pull = bend * new[:, j] - slope[:, j] - np.einsum("ki,ki->k", curve[:, j], new - coefs)
            size, by = np.maximum(np.abs(pull) - lasso[:, j], 0), bend + ridge[:, j]
            new[:, j] = np.sign(pull) * np.divide(size, by, out=np.zeros_like(by), where=by > 0)
        if np.abs(new - before).max() < SETTLED / 1000:
            break
    return new


def fit_all(rows: DataFrame, candidates: list[tuple[float, float]], folds: int, center: np.ndarray, scale: np.ndarray, max_iter: int) -> np.ndarray:
    """Intercept and coefficients of the scaled features, per fold held out and candidate (inverse strength, share of the l1 penalty)."""
    without = np.repeat(np.arange(folds), len(candidates))
    c, mix = (np.tile(v, folds)[:, None] for v in np.array(candidates, float).T)
    free = np.append(0.0, 1 / scale)                   # the intercept has no penalty
    ridge, lasso = (1 - mix) / c * free ** 2, mix / c * free
    held = {(r["fold"], r["label"]) for r in rows.select("fold", "label").distinct().collect()}
    # Without both classes only the intercept would grow, for ever.
    todo = np.flatnonzero([len({label for fold, label in held if fold != f}) == 2 for f in without])
    coefs = np.zeros((len(without), 1 + len(scale)))
    tried, least = coefs.copy(), np.full(len(without), np.inf)
    for _ in range(max_iter):
        if not len(todo):
            break
        sums = _loss_sums(rows, tried[todo], without[todo], center, scale)
        loss = sums[:, 0] + (ridge[todo] * tried[todo] ** 2 / 2 + lasso[todo] * np.abs(tried[todo])).sum(axis=1)
        good = loss <= least[todo] * (1 + 1e-12)
        back, on = todo[~good], todo[good]
        tried[back] = (tried[back] + coefs[back]) / 2  # the step went too far
        coefs[on], least[on] = tried[on], loss[good]
        if len(on):
            width = coefs.shape[1]
            curve = np.zeros((len(on), width, width))
            one, other = np.triu_indices(width)
            curve[:, one, other] = curve[:, other, one] = sums[good, 1 + width:]
            tried[on] = _newton(coefs[on], sums[good, 1:1 + width], curve, ridge[on], lasso[on])
        todo = todo[np.abs(tried[todo] - coefs[todo]).max(axis=1) > SETTLED]
    return tried.reshape(folds, len(candidates), -1)


def search_auc(train: DataFrame, label: str, candidates: list[tuple[float, float]], folds: int, max_iter: int) -> dict[tuple[float, float], float]:
    """Mean held-out ROC AUC over the folds per candidate; a fold without both classes counts as 0."""
    rows = stored(train.select(vector_to_array("features").alias("x"), F.col(label).cast("double").alias("label"),
                               F.col("weight").cast("double").alias("weight"), F.col("fold").cast("int").alias("fold")))
    width = len(rows.first()["x"])
    x = F.col("x")
    shape = rows.agg(*[F.avg(x[i]) for i in range(width)], *[F.stddev_pop(x[i]) for i in range(width)]).first()
    center, scale = np.array(shape[:width]), np.array([s or 1.0 for s in shape[width:]])
    coefs = fit_all(rows, candidates, folds, center, scale, max_iter)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, label, _, fold = _columns(batch, center, scale)
            for k in range(len(candidates)):
                own = coefs[fold, k]
                # Column by column, so that equal rows get equal scores.
                margin = sum(x[:, j] * own[:, j] for j in range(x.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(x), k)), pa.array(fold), pa.array(label), pa.array(margin)], ["candidate", "fold", "label", "score"])

    auc = roc_auc_by(rows.mapInArrow(score, "candidate long, fold int, label double, score double"), ["candidate", "fold"], "label", "score")
    found = dict.fromkeys(candidates, 0.0)
    for k, _, value in sorted((r["candidate"], r["fold"], r["roc_auc"] or 0.0) for r in auc.collect()):
        found[candidates[k]] += value / folds
    return found
