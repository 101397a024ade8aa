"""Logistic regression on hashed text features: fitted on a bounded labelled sample, then calibrated.

The sample is chosen by a hash of the document id and is at most ``max_rows`` rows, so the driver's memory does
not grow with the corpus; the fitted weights are one small array that tasks receive with the scoring function.
"""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.llm.text import map_texts

#: Turns the text of a document into hashed feature numbers and their values.
Features = Callable[[str], tuple[np.ndarray, np.ndarray]]


@dataclass
class Model:
    """``sigmoid(scale * (weights . x + bias) + shift)``; without both labels, the constant ``prior``."""

    weights: np.ndarray
    bias: float = 0.0
    scale: float = 1.0
    shift: float = 0.0
    prior: float | None = None

    def logit(self, index: np.ndarray, value: np.ndarray) -> float:
        return float(self.weights[index] @ value) + self.bias

    def probability(self, index: np.ndarray, value: np.ndarray) -> float:
        if self.prior is not None:
            return self.prior
        return float(sigmoid(self.scale * self.logit(index, value) + self.shift))


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``(text, label)`` of at most ``max_rows`` labelled documents, the same ones on every run.

    Only the chosen ids are broadcast, and ``max_rows`` bounds them. Rows without an id or a label are left out,
    as is an id that carries both labels.
    """
    chosen = (
        labels.select(F.col("doc_id").alias("id"), F.col(label).cast("int").alias("label")).where("id is not null and label in (0, 1)")
        .groupBy("id").agg(F.min("label").alias("label"), F.max("label").alias("other")).where("label = other")
        .orderBy(F.xxhash64("id"), "id").limit(max_rows).select("id", "label")
    )
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    return texts.join(F.broadcast(chosen), "id").select("text", "label")


class Rows:
    """Sparse feature rows in one flat array each of indices and values."""

    def __init__(self, index: list[np.ndarray], value: list[np.ndarray], width: int):
        self.count, self.width = len(index), width
        lengths = np.array([len(i) for i in index], dtype=np.int64)
        self.row = np.repeat(np.arange(self.count), lengths)
        self.index = np.concatenate([*index, np.empty(0, np.int64)]).astype(np.int64)
        self.value = np.concatenate([*value, np.empty(0)]).astype(np.float64)

    def narrowed(self, columns: np.ndarray) -> "Rows":
        """The same rows over only the sorted ``columns``, which must cover them."""
        out = copy(self)
        out.index, out.width = np.searchsorted(columns, self.index), len(columns)
        return out

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * weights[self.index], self.count)

    def back(self, residual: np.ndarray) -> np.ndarray:
        return np.bincount(self.index, self.value * residual[self.row], self.width)

    def without_rare(self, least: int) -> "Rows":
        """Without the features that fewer than ``least`` rows have: one text's own words say nothing of others."""
        return self.only(np.bincount(self.index, minlength=self.width) >= least)

    def screened(self, y: np.ndarray, least: float) -> "Rows":
        """Without the features whose mean slope at constant scores is below ``least``; an L1 fit drops them anyway."""
        return self.only(np.abs(self.back(y - y.mean())) >= least * self.count) if self.count else self

    def only(self, columns: np.ndarray) -> "Rows":
        keep = columns[self.index]
        out = copy(self)
        out.row, out.index, out.value = self.row[keep], self.index[keep], self.value[keep]
        return out

    def largest_curvature(self) -> float:
        """The top eigenvalue of X'X, by power iteration."""
        v = np.ones(self.width) / np.sqrt(self.width)
        size = 0.0
        for _ in range(12):
            v = self.back(self.dot(v))
            size = float(np.linalg.norm(v))
            if size == 0:
                return 0.0
            v /= size
        return size


def collect_rows(sample: DataFrame, features: Features, width: int) -> tuple[Rows, np.ndarray]:
    """Features are computed in tasks; only the bounded sample's sparse rows reach the driver."""
    schema = pa.schema([("label", pa.int32()), ("index", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))])

    def make():
        def one(text, label):
            index, value = features(text or "")
            yield label, index, value

        return one

    got = map_texts(sample, make, schema).toArrow()
    arrays = lambda name: [np.asarray(x.values) for x in got.column(name)]
    return Rows(arrays("index"), arrays("value"), width), np.array(got.column("label").to_pylist(), dtype=float)


def fit(rows: Rows, y: np.ndarray, l1: float, l2: float, still: Rows | None = None, still_weight: float = 0.0, steps: int = 250) -> Model:
    """Accelerated proximal gradient on the mean log loss plus L1 and L2 penalties.

    ``still`` holds feature differences whose score should be zero; their mean squared score is penalised with
    ``still_weight``. A quarter of the rows is kept out of the fit and calibrates the score (Platt scaling).
    """
    if not 0 < y.sum() < len(y):
        return Model(np.zeros(rows.width), prior=float(y.mean()) if len(y) else 0.0)
    width = rows.width
    columns = np.unique(np.concatenate([rows.index, *([still.index] if still is not None else [])]))
    rows, still = rows.narrowed(columns), still and still.narrowed(columns)
    held = np.arange(len(y)) % 4 == 3
    if len({*y[held]}) < 2 or len({*y[~held]}) < 2:
        held[:] = False
    weight = np.where(held, 0, 1) / (~held).sum()
    curve = 0.25 * rows.largest_curvature() / (~held).sum() + 0.25 + l2
    if still and still.count:
        curve += 2 * still_weight * still.largest_curvature() / still.count
    w = ahead = np.zeros(rows.width)
    b = b_ahead = float(np.log(y.mean() / (1 - y.mean())))
    t = 1.0
    for _ in range(steps):
        residual = weight * (sigmoid(rows.dot(ahead) + b_ahead) - y)
        slope = rows.back(residual) + l2 * ahead
        if still and still.count:
            slope += 2 * still_weight / still.count * still.back(still.dot(ahead))
        moved = ahead - slope / curve
        new = np.sign(moved) * np.maximum(np.abs(moved) - l1 / curve, 0)
        new_b = b_ahead - residual.sum() / curve
        t_next = (1 + np.sqrt(1 + 4 * t * t)) / 2
        ahead, b_ahead = new + (t - 1) / t_next * (new - w), new_b + (t - 1) / t_next * (new_b - b)
        w, b, t = new, new_b, t_next
    scale, shift = calibrate((rows.dot(w) + b)[held if held.any() else ~held], y[held if held.any() else ~held])
    weights = np.zeros(width, np.float32)
    weights[columns] = w
    return Model(weights, float(b), scale, shift)


def calibrate(logits: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Platt scaling with smoothed targets, by damped Newton steps; the scale stays positive."""
    ones = y.sum()
    target = np.where(y == 1, (ones + 1) / (ones + 2), 1 / (len(y) - ones + 2))
    x = np.column_stack([logits, np.ones(len(y))])
    theta = np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ theta)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2)
        theta = theta - np.clip(np.linalg.solve(curve, x.T @ (p - target) + 1e-3 * (theta - [1, 0])), -1, 1)
    return (float(theta[0]), float(theta[1])) if theta[0] > 0 else (1.0, 0.0)
