"""Text quality classifier learned from trusted good texts and unlabelled ones.

Positive-unlabelled learning: unlabelled text is a mixture of good and bad in which the
good have an estimated share, the class prior. The risk of the bad class is what
unlabelled text costs as bad, minus what the good in it would cost. That
difference can't be negative; where a step would make it so, the step goes back
instead (the non-negative risk estimator of Kiryo et al., 2017).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

#: Buckets for hashed three-byte sequences; a few summary measures follow them.
BUCKETS = 1024
MEASURES = 6
#: Most trusted positives, and as many unlabelled texts, that a fit reads.
SAMPLE_ROWS = 2000
THRESHOLD = 0.7


def features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed byte triples, and measures of case, symbols, repetition and length."""
    data = np.frombuffer((text or "").encode(), np.uint8)
    out = np.zeros(BUCKETS + MEASURES, np.float32)
    if len(data) >= 3:
        codes = data[:-2].astype(np.uint32) * 65536 + data[1:-1].astype(np.uint32) * 256 + data[2:]
        slots = (codes * np.uint32(2654435761)) >> np.uint32(22)
        counts = np.bincount(slots, minlength=BUCKETS)
        share = counts / len(codes)
        out[:BUCKETS] = np.sqrt(share)
        out[BUCKETS + 3] = np.square(share).sum() * 10
        out[BUCKETS + 4] = (counts > 0).sum() / min(len(codes), BUCKETS)
    if len(data):
        kinds = np.bincount(data, minlength=256)
        out[BUCKETS] = kinds[65:91].sum() / len(data) * 5
        out[BUCKETS + 1] = (kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()) / len(data) * 5
        out[BUCKETS + 2] = kinds[48:58].sum() / len(data) * 5
    out[BUCKETS + 5] = np.log1p(len(data)) / 10
    return out


@dataclass
class QualityModel:
    """Weights of a logistic score over :func:`features`."""

    weights: np.ndarray
    bias: float
    #: False if there was nothing to learn from; then the scores say nothing.
    learned: bool = True

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x @ self.weights + self.bias, -30, 30)))


def fit_non_negative(positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400,
                     rate: float = 0.05, penalty: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss by Adam steps over all rows."""
    weights = np.zeros(positive.shape[1] + 1, np.float32)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)
    p = np.hstack([positive, np.ones((len(positive), 1), np.float32)])
    u = np.hstack([unlabelled, np.ones((len(unlabelled), 1), np.float32)])
    for step in range(1, steps + 1):
        zp, zu = np.clip(p @ weights, -30, 30), np.clip(u @ weights, -30, 30)
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        bad_risk = np.log1p(np.exp(zu)).mean() - prior * np.log1p(np.exp(zp)).mean()
        bad = u.T @ (su / len(u)) - prior * (p.T @ (sp / len(p)))
        good = prior * (p.T @ ((sp - 1) / len(p)))
        gradient = (good + bad if bad_risk >= 0 else -bad) + penalty * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient ** 2
        weights -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return QualityModel(weights[:-1], float(weights[-1]))


def set_threshold(model: QualityModel, x: np.ndarray, good: np.ndarray, prior: float,
                  threshold: float) -> QualityModel:
    """Shift the bias so that ``threshold`` cuts where most texts are on the right side.

    Good texts weigh ``prior`` in all, bad ones the rest. With one class only,
    the model stays as it is.
    """
    if good.all() or not good.any():
        return model
    z = x @ model.weights + model.bias
    order = np.argsort(z)
    z, good = z[order], good[order]
    # Cut i calls everything before i bad.
    right = ((1 - prior) * np.concatenate([[0], np.cumsum(~good)]) / (~good).sum()
             + prior * np.concatenate([[good.sum()], good.sum() - np.cumsum(good)]) / good.sum())
    best = np.flatnonzero(right >= right.max() - 1e-12)
    edges = np.concatenate([[z[0] - 2], z, [z[-1] + 2]])
    widest = best[np.argmax(edges[best + 1] - edges[best])]
    cut = (edges[widest] + edges[widest + 1]) / 2
    return QualityModel(model.weights, model.bias - cut + float(np.log(threshold / (1 - threshold))))


def _sample(texts: DataFrame, keys: DataFrame, n: int) -> np.ndarray:
    """Features of ``n`` rows of (key, text) among ``keys``, in the order of a hash of the key.

    Keys are chosen without their texts; only the chosen ones, ``n`` at most, meet the texts.
    """
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [pa.array([features(t.as_py()).tobytes() for t in batch.column(0)], pa.binary())], ["x"])

    keys = (texts.select("key").join(keys, "key", "left_semi").distinct()
            .orderBy(F.xxhash64("key"), "key").limit(n))
    chosen = texts.join(F.broadcast(keys), "key", "left_semi").select("text").mapInArrow(measured, "x binary").collect()
    return np.array([np.frombuffer(r["x"], np.float32) for r in chosen[:n]]).reshape(-1, BUCKETS + MEASURES)


def train(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "quality", sample_rows: int = SAMPLE_ROWS,
          threshold: float = THRESHOLD) -> QualityModel:
    """Fit on at most ``sample_rows`` trusted positives and as many unlabelled texts of ``docs``.

    Labels also give the class prior, the share of label 1 among them, and, from
    at most ``sample_rows`` labelled texts, the place of the threshold. Rows of ``docs``
    with a null id, and labels without a text, are left out of the fit. Without any
    trusted positive the model is not ``learned`` and scores every text 0.5.
    """
    texts = docs.select(F.col(id_column).alias("key"), F.col(text_column).alias("text")).filter("key is not null")
    known = labels.select(F.col(id_column).alias("key"), F.col(label_column).alias("label")).filter("label is not null")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    good, bad = sizes.get(1, 0), sizes.get(0, 0)
    if not good:
        return QualityModel(np.zeros(BUCKETS + MEASURES), 0.0, learned=False)
    positive = _sample(texts, known.filter("label = 1"), sample_rows)
    unlabelled = _sample(texts, texts.select("key"), sample_rows)
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(BUCKETS + MEASURES), 0.0, learned=False)
    prior = good / (good + bad)
    model = fit_non_negative(positive, unlabelled, prior)
    negative = _sample(texts, known.filter("label = 0"), sample_rows // 2)
    return set_threshold(model, np.concatenate([positive, negative]),
                         np.arange(len(positive) + len(negative)) < len(positive), prior, threshold)


def score_of(text: Column, model: QualityModel) -> Column:
    """Quality score of a text column, 0 to 1; null and empty texts get one too."""
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([float(model.scores(features(t.as_py())[None])[0]) for t in texts], pa.float64())

    return score(text)
