"""Quality scores by nearest-neighbour voting among labelled texts in a latent-semantic space.

A truncated singular value decomposition of the labelled texts' features gives the space. The labelled vectors are one
small array that every task receives. Documents are projected in blocks, compared with every labelled vector by exact
cosine products, and the closest ones vote with their labels, each with the weight of its similarity.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanbook.llm.logistic import collect_rows, labelled_sample
from loanbook.llm.quality import BUCKETS, ngram_features
from loanbook.session import read_table

#: Most labelled rows that are kept as neighbours.
MAX_LABELLED = 2000
DIMENSIONS = 64
NEIGHBOURS = 15
#: Similarities are raised to this power before they weigh a vote, so that close neighbours count most.
SHARPNESS = 4
#: Features weigh in by how much they vary; those that hardly do are held back by this.
LEAST_SPREAD = 1e-3
#: Good enough to keep from this share of the vote on.
THRESHOLD = 0.3
#: Documents compared with the labelled vectors at once.
BLOCK = 512
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("score", pa.float64()), ("predicted", pa.int32())])


@dataclass
class Neighbours:
    """``projection`` takes features less ``middle`` to the latent space; ``vectors`` are the labelled texts there."""

    projection: np.ndarray
    middle: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    prior: float

    def vector(self, text: str) -> np.ndarray:
        index, value = ngram_features(text)
        return value.astype(np.float32) @ self.projection[index] - self.middle

    def scores(self, vectors: np.ndarray, neighbours: int = NEIGHBOURS) -> np.ndarray:
        """The share of label 1 in each vector's vote; without any similar neighbour, its share of all labels."""
        if not len(self.labels):
            return np.full(len(vectors), self.prior)
        cosines = unit(vectors) @ self.vectors.T
        k = min(neighbours, len(self.labels))
        nearest = np.argpartition(-cosines, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64) ** SHARPNESS
        total = weight.sum(axis=1)
        return np.where(total > 0, (weight * self.labels[nearest]).sum(axis=1) / np.where(total > 0, total, 1), self.prior)


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def fit_neighbours(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED, dimensions: int = DIMENSIONS) -> Neighbours:
    """The latent space and the vectors of at most ``max_rows`` labelled texts; without any, every score is 0.5."""
    rows, y = collect_rows(labelled_sample(docs, labels, "quality", max_rows), ngram_features, BUCKETS)
    if not len(y):
        return Neighbours(np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32), np.empty((0, 1), np.float32), y, 0.5)
    table = np.zeros((rows.count, BUCKETS), np.float32)
    table[rows.row, rows.index] = rows.value
    mean, scale = table.mean(axis=0), 1 / (table.std(axis=0) + LEAST_SPREAD)
    table = (table - mean) * scale
    # The right singular vectors follow from the small matrix of products between the labelled texts.
    sizes, left = np.linalg.eigh((table @ table.T).astype(np.float64))
    kept = np.argsort(-sizes)[:dimensions]
    kept = kept[sizes[kept] > 1e-9 * max(sizes.max(), 1e-9)]
    if not len(kept):  # all labelled texts are alike
        return Neighbours(np.zeros((BUCKETS, 1), np.float32), np.zeros(1, np.float32), np.zeros((0, 1), np.float32), y[:0], float(y.mean()))
    axes = table.T @ (left[:, kept] / np.sqrt(sizes[kept])).astype(np.float32)
    vectors, projection = unit(table @ axes), scale[:, None] * axes
    return Neighbours(projection, mean @ projection, vectors, y, float(y.mean()))


def score_by_neighbours(docs: DataFrame, model: Neighbours, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``score`` from its text alone, and ``predicted`` = 1 from ``threshold`` on.

    Missing and empty texts have no features, and the labelled texts nearest to that vote. ``held_out`` marks the
    fifth of the ids whose labels are never learned from; a missing id counts as not held out. Repeated rows are
    scored alike, each in its own output row; other columns of ``docs`` are not read.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK):
                ids, texts = (c.to_pylist() for c in batch.slice(start, BLOCK).columns)
                found = model.scores(np.stack([model.vector(t or "") for t in texts]))
                held = [i is not None and zlib.crc32(str(i).encode()) % 5 == 0 for i in ids]
                yield pa.RecordBatch.from_arrays([
                    pa.array(ids, pa.int64()), pa.array(held), pa.array(found), pa.array((found >= threshold).astype(np.int32)),
                ], schema=_SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, from_arrow_schema(_SCHEMA))


def neighbour_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores for every document of ``documents``, learned from the four fifths of ``labels`` that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    learned = read_table(spark, base_dir, "labels").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
    return score_by_neighbours(docs, fit_neighbours(docs, learned))
