"""Quality rules: fixed text statistics plus a classifier on hashed word and character n-grams.

The classifier is a logistic regression trained on labelled quality rows and calibrated, so its threshold is a
probability that the text is good. Every text is read whole, in one pass of Arrow batches without a shuffle.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.logistic import Model, collect_rows, fit, labelled_sample
from loanbook.llm.text import map_texts, utf8
from loanbook.session import read_table

#: Hash buckets; words take the lower half and character trigrams the upper half.
BUCKETS = 1 << 14
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: A text is rejected when the calibrated probability that it is good lies below this.
MIN_GOOD = 0.2
#: Most labelled rows that the classifier is fitted on.
MAX_TRAINING_ROWS = 2000
WINDOW = 8

_SYMBOL = re.compile(r"[#*$%&|<>]+")
_MIX = np.random.default_rng(7).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("word_chars", pa.int64()), ("n_symbols", pa.int64()), ("n_dup_lines", pa.int64()),
    ("n_repeat_words", pa.int64()), ("base_failed", pa.bool_()), ("kept", pa.bool_()), ("good_probability", pa.float64()),
])


def ngram_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed words and character trigrams (case kept), each as its share of the text's words or trigrams."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    half = BUCKETS // 2
    found = np.zeros(BUCKETS)
    if len(chars) >= 3:
        mixed = chars[:-2] * _MIX[0] + chars[1:-1] * _MIX[1] + chars[2:] * _MIX[2]
        found[half:] = np.bincount((mixed >> np.uint64(40)) % np.uint64(half), minlength=half) / len(mixed)
    inside = np.flatnonzero((chars != 32) & ((chars < 9) | (chars > 13)))
    if len(inside):
        starts = np.flatnonzero(np.diff(inside, prepend=-2) > 1)
        place = (np.arange(len(inside)) - np.repeat(starts, np.diff(starts, append=len(inside)))) % WINDOW
        words = np.add.reduceat(chars[inside] * _MIX[place], starts)
        found[:half] = np.bincount((words >> np.uint64(40)) % np.uint64(half), minlength=half) / len(words)
    index = np.flatnonzero(found)
    return index, np.sqrt(found[index])


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight words found more than once in the text."""
    if len(words) <= WINDOW:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers) + 1) for w in words], dtype=np.uint64)
    if len(numbers) == len(words):
        return 0
    n = len(ids) - WINDOW + 1
    windows = sum(ids[k : k + n] * _MIX[k] for k in range(WINDOW))
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    edges = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def text_statistics(text: str) -> tuple[int, int, int, int, int]:
    """Words, their code points, symbol characters, repeated lines and words in repeated windows."""
    raw = utf8(text)
    words = raw.split()
    continuation = len(raw) - len(text)  # bytes after the first of each character
    spaces = sum(raw.count(c) for c in (b" ", b"\t", b"\n", b"\r", b"\x0b", b"\x0c"))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    symbols = sum(map(len, _SYMBOL.findall(text)))
    return len(words), len(raw) - continuation - spaces, symbols, len(lines) - len({*lines}), repeated_words(words)


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Model:
    rows, y = collect_rows(labelled_sample(docs, labels, "quality", max_rows), ngram_features, BUCKETS)
    return fit(rows, y, l1=0.0, l2=1e-4, steps=100)


def judge_quality(docs: DataFrame, model: Model, min_good: float = MIN_GOOD) -> DataFrame:
    """One row per document with its statistics, its probability of being good and whether it is kept.

    A missing or empty text has no words and fails the fixed rules. Repeated rows are judged alike, each in its
    own output row; other columns of ``docs`` are not read.
    """

    def make():
        def one(doc_id, text):
            n_words, word_chars, n_symbols, n_dup, n_repeat = text_statistics(text or "")
            failed = n_words < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_PERCENT * n_words
            good = model.probability(*ngram_features(text or ""))
            yield doc_id, n_words, word_chars, n_symbols, n_dup, n_repeat, failed, not failed and (model.prior is not None or good >= min_good), good

        return one

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), make, _SCHEMA)


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics and verdict for every document of ``documents``, learned from ``labels``."""
    docs = read_table(spark, base_dir, "documents")
    return judge_quality(docs, train_quality(docs, read_table(spark, base_dir, "labels")))
