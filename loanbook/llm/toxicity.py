"""Toxicity scores from a counterfactual-regularised classifier.

A sparse logistic regression over hashed words learns from labelled documents. In labelled sentences that name a
group of people, the group's name is swapped for another one, and the fit penalises any change of score that
follows, so that a neutral mention of a group does not raise the score. Scores are calibrated probabilities.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.logistic import Model, Rows, collect_rows, fit, labelled_sample
from loanbook.llm.text import letter_words, letters_only, map_texts
from loanbook.session import read_table

BUCKETS = 1 << 20
#: Lengths of the word beginnings that count as stems.
STEM_BYTES = (4, 5, 6, 7, 8)
THRESHOLD = 0.7
MAX_TRAINING_ROWS = 4000
#: Weight of the penalty that sets the weights of words without a clear effect to zero.
L1 = 1e-3
#: Names of groups of people that are exchanged for one another; a neutral mention must not change a score.
IDENTITY_TERMS = (
    "women", "men", "girls", "boys", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "gay", "lesbian", "straight",
    "transgender", "black", "white", "asian", "latino", "african", "european", "immigrants", "refugees", "disabled", "deaf", "blind", "elderly",
)
_PLACES = np.random.default_rng(3).integers(1, 2**63, 64, dtype=np.uint64) | np.uint64(1)
_REPEATED = np.uint64(0x5BD1E995)
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("score", pa.float64()), ("predicted", pa.int32())])


def word_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and word stems that the text holds, and once more those that it holds repeatedly.

    Insults are inflected and compounded, so the beginnings of words count as well as whole words.
    """
    chars = np.frombuffer(letters_only(text) + b" " * STEM_BYTES[-1], np.uint8)
    inside = chars != 32
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.float32)
    place = np.arange(len(chars)) - np.repeat(np.append(0, starts), np.diff(np.concatenate([[0], starts, [len(chars)]])))
    letters = (chars.astype(np.uint64) + np.uint64(1)) * _PLACES[place % len(_PLACES)]
    total = np.cumsum(letters)
    before = total[starts] - letters[starts]
    found = [total[ends - 1] - before + np.uint64(1)]
    found += [(total[starts + n - 1] - before)[ends - starts >= n] for n in STEM_BYTES]
    names, times = np.unique(np.concatenate(found), return_counts=True)
    names = np.concatenate([names, names[times > 1] ^ _REPEATED]) * _PLACES[0]
    index = np.unique((names >> np.uint64(40)).astype(np.int64) % BUCKETS)
    return index, np.ones(len(index), np.float32)


def swapped_terms(sample: DataFrame, terms: tuple[str, ...] = IDENTITY_TERMS) -> Rows:
    """Feature differences between labelled texts and their copies with one group's name swapped for another's.

    Only the swapped words' features differ between a text and its copy, and texts that swap the same pair are one
    row. There are at most ``len(terms)`` squared of them.
    """
    known = {t.encode(): k for k, t in enumerate(terms)}

    def make():
        def one(text, label):
            for word in known.keys() & {*letter_words(text)}:
                yield (known[word],)

        return one

    named = map_texts(sample, make, pa.schema([("term", pa.int32())])).distinct().collect()
    pairs = [(word_features(terms[r.term]), word_features(t)) for r in named for k, t in enumerate(terms) if k != r.term]
    return Rows([np.concatenate([a[0], b[0]]) for a, b in pairs], [np.concatenate([a[1], -b[1]]) for a, b in pairs], BUCKETS)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Model:
    sample = labelled_sample(docs, labels, "toxic", max_rows)
    rows, y = collect_rows(sample, word_features, BUCKETS)
    return fit(rows.without_rare(4).screened(y, 0.75 * L1), y, l1=L1, l2=1e-5, still=swapped_terms(sample), still_weight=1.0, steps=150)


def score_toxicity(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: ``score`` from its words alone, and ``predicted`` = 1 from ``threshold`` on.

    Missing and empty texts have no words and get the score of the model's bias. ``held_out`` marks the third of
    the ids whose labels are never learned from; a missing id counts as not held out.
    """

    def make():
        def one(doc_id, text):
            score = model.probability(*word_features(text))
            yield doc_id, doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1, score, int(score >= threshold)

        return one

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), make, _SCHEMA)


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores for every document of ``documents``, learned from the two thirds of ``labels`` that are not held out."""
    docs = read_table(spark, base_dir, "documents")
    learned = read_table(spark, base_dir, "labels").where(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 != 1)
    return score_toxicity(docs, train_toxicity(docs, learned))
