"""Ranked lexical search with bit-sliced Bloom signatures.

Documents of similar size are indexed in blocks. A block's signatures are bitmaps over its documents, one for each
hash value: bit d is set when document d holds a term with that hash value. The bitmaps of a term's hash values, taken
together, never miss a document that holds the term, though they may name a few others. Terms are entered once more for
every level of repetition they reach. So the weighted sum of a query's bitmaps is an upper bound on each document's
score. Only documents whose bound falls below the scores already found are passed over; all others are scored exactly.

Every task keeps the best documents of each query, and the final ranking merges those. A frequent term, a passage that
many documents share or a group of copies costs its documents an exact scoring each, but never gathers them in a group.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanbook.llm.text import letter_words, letters_only, to_batch
from loanbook.session import new_work_dir, read_table

TOP = 20
#: Documents in one block of bitmaps, and those (or so many bytes) among which blocks of similar sizes are formed.
BLOCK_DOCS, BUFFER_DOCS, BUFFER_BYTES = 256, 1024, 4_000_000
#: Hash values of each entry, and bitmaps for each entry of a block's largest document.
HASHES, BITS_PER_ENTRY = 4, 12
#: Occurrences from which on a term is entered once more.
LEVELS = (1, 2, 3, 5, 9)
#: Queries are searched in blocks of about this many characters, which bounds what every task receives.
QUERY_CHARS = 400_000
#: Room for rounding in sums of single-precision bounds.
SLACK = 1.001

_ODD = np.random.default_rng(17).integers(1, 2**63, HASHES + 1, dtype=np.uint64) | np.uint64(1)
_NO_ID = 2**63 - 1
_INDEX = pa.schema([
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("texts", pa.list_(pa.binary())), ("slices", pa.binary()),
    ("terms", pa.list_(pa.binary())), ("n_docs", pa.list_(pa.int64())),
])
_BEST = pa.schema([("item_id", pa.string()), ("doc_id", pa.int64()), ("score", pa.int64())])


def term_hashes(terms: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, terms), np.uint64, len(terms))


def bitmap_numbers(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bitmaps, out of ``width``, of each term at a level of repetition: one row for each hash value."""
    keys = hashes * _ODD[HASHES] + np.uint64(level)
    return ((keys ^ (keys >> np.uint64(31))) * _ODD[:HASHES, None] >> np.uint64(32)) % np.uint64(width)


def index_rows(doc_ids: list[int | None], texts: list[bytes]) -> Iterator[tuple]:
    """Blocks of documents of similar size; the first one also carries how many of all these documents hold each term."""
    words = [t.split() for t in texts]
    lengths = np.array([len(w) for w in words])
    coded = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode()
    terms = coded.dictionary.to_pylist()
    pairs, times = np.unique(np.repeat(np.arange(len(texts)), lengths) * max(len(terms), 1) + np.asarray(coded.indices), return_counts=True)
    doc, term = np.divmod(pairs, max(len(terms), 1))
    hashes = term_hashes(terms)
    n_docs = np.bincount(term, minlength=len(terms)).tolist()
    sizes = sum(np.bincount(doc[times >= least], minlength=len(texts)) for least in LEVELS)
    order = np.argsort(sizes, kind="stable")
    for start in range(0, len(order), BLOCK_DOCS):
        chosen = order[start : start + BLOCK_DOCS]
        column = np.full(len(texts), -1)
        column[chosen] = np.arange(len(chosen))
        inside = column[doc] >= 0
        bits = np.zeros((max(BITS_PER_ENTRY * int(sizes[chosen].max()), 8), BLOCK_DOCS), bool)
        for level, least in enumerate(LEVELS):
            held = inside & (times >= least)
            bits[bitmap_numbers(hashes[term[held]], level, len(bits)), column[doc[held]]] = True
        yield (
            [doc_ids[k] for k in chosen], lengths[chosen].tolist(), [texts[k] for k in chosen], np.packbits(bits, axis=1).tobytes(),
            terms if start == 0 else [], n_docs if start == 0 else [],
        )


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Store the signatures of every text of ``docs`` (doc_id, text) at ``path``, with what exact scores need."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                doc_ids.append(doc_id)
                texts.append(letters_only(text))
                size += len(texts[-1])
                if len(texts) >= BUFFER_DOCS or size >= BUFFER_BYTES:
                    yield from (to_batch([row], _INDEX) for row in index_rows(doc_ids, texts))
                    doc_ids, texts, size = [], [], 0
        if texts:
            yield from (to_batch([row], _INDEX) for row in index_rows(doc_ids, texts))

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, from_arrow_schema(_INDEX)).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


class Queries:
    """A block of queries: for each, the numbers and weights of its terms, all in flat arrays."""

    def __init__(self, items: list[tuple[str, list[bytes]]], held: dict[bytes, int], n_docs: int, n_words: int):
        self.n_docs, self.n_words = n_docs, n_words
        self.ids = [item_id for item_id, _ in items]
        self.terms = {t: k for k, t in enumerate(sorted({w for _, words in items for w in words if w in held}))}
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) for t in self.terms}
        counts = [Counter(w for w in words if w in self.terms) for _, words in items]
        self.item = np.repeat(np.arange(len(items)), [len(c) for c in counts])
        self.term = np.array([self.terms[t] for c in counts for t in c], dtype=np.int64)
        self.weight = np.array([n * weight[t] for c in counts for t, n in c.items()], dtype=np.int64)
        self.filled, self.starts = np.unique(self.item, return_index=True)
        self.hashes = term_hashes(list(self.terms))

    def totals(self, amounts: np.ndarray) -> np.ndarray:
        """Per query, the weighted sum of its terms' ``amounts``; zero for a query without known terms."""
        out = np.zeros((len(self.ids), *amounts.shape[1:]), amounts.dtype)
        if not self.terms:
            return out
        weight = self.weight.astype(amounts.dtype).reshape(-1, *[1] * (amounts.ndim - 1))
        out[self.filled] = np.add.reduceat(amounts[self.term] * weight, self.starts, axis=0)
        return out

    def norms(self, lengths: np.ndarray) -> np.ndarray:
        """What a document's length adds to its terms' denominators: 100 for the average length."""
        return np.array([100 - 25 + 25 * int(n) * self.n_docs // max(self.n_words, 1) for n in lengths], dtype=np.int64)

    def bounds(self, slices: bytes, norms: np.ndarray) -> np.ndarray:
        """No score of a query (row) and a document (column) is greater than this."""
        bits = np.frombuffer(slices, np.uint8).reshape(-1, BLOCK_DOCS // 8)
        amounts = np.zeros((len(self.terms), len(norms)), np.float32)
        before = np.zeros(len(norms))
        for level, most in enumerate([*(least - 1 for least in LEVELS[1:]), math.inf]):
            held = np.bitwise_and.reduce(bits[bitmap_numbers(self.hashes, level, len(bits))], axis=0)
            rows = np.flatnonzero(held.any(axis=1))
            share = 1e9 / (1000 + 12 * norms / most)
            amounts[rows] += np.unpackbits(held[rows], axis=1, count=len(norms)) * (share - before).astype(np.float32)
            before = share
        return self.totals(amounts) * np.float32(SLACK)

    def scores(self, text: bytes, norm: int) -> np.ndarray:
        """The exact score of one document for every query, in whole numbers."""
        times = np.zeros(len(self.terms), np.int64)
        for term, n in Counter(filter(self.terms.__contains__, text.split())).items():
            times[self.terms[term]] = n
        return self.totals(1_000_000_000 * times // (1000 * times + 12 * norm))


class Best:
    """The ``top`` best documents of every query so far; of equal scores, the smaller id is better."""

    def __init__(self, queries: int, top: int):
        self.top = top
        self.found: list[list[tuple[int, int]]] = [[] for _ in range(queries)]
        #: The score that a document must reach to enter a query's list.
        self.floor = np.ones(queries, np.int64)

    def add(self, doc_id: int, scores: np.ndarray) -> None:
        for k in np.flatnonzero(scores >= self.floor):
            found = self.found[k]
            found.append((-int(scores[k]), doc_id))
            if len(found) >= 2 * self.top:
                self.cut(k)

    def cut(self, k: int) -> None:
        self.found[k] = sorted(self.found[k])[: self.top]
        if len(self.found[k]) == self.top:
            self.floor[k] = -self.found[k][-1][0]


def search_blocks(index: DataFrame, queries: Queries, top: int) -> DataFrame:
    """Each task's best documents of every query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(queries.ids), top)
        for batch in batches if queries.terms else ():
            for row in range(batch.num_rows):
                doc_ids, lengths, texts, slices = (batch.column(c)[row] for c in ("doc_ids", "lengths", "texts", "slices"))
                norms = queries.norms(np.asarray(lengths.values))
                bounds = queries.bounds(slices.as_py(), norms)
                for k in np.argsort(-bounds.max(axis=0), kind="stable"):  # good documents first, so that more are excluded
                    if (bounds[:, k] >= best.floor).any():
                        best.add(doc_ids[int(k)].as_py() if doc_ids[int(k)].is_valid else _NO_ID, queries.scores(texts[int(k)].as_py(), int(norms[k])))
                for k in range(len(queries.ids)):
                    best.cut(k)
        rows = [(queries.ids[k], None if i == _NO_ID else i, -score) for k, found in enumerate(best.found) for score, i in found]
        for start in range(0, len(rows), 10_000):
            yield to_batch(rows[start : start + 10_000], _BEST)

    return index.select("doc_ids", "lengths", "texts", "slices").mapInArrow(search, from_arrow_schema(_BEST))


def rank_documents(index: DataFrame, benchmark: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents of a stored index for every item (item_id, text), best first.

    Documents that score 0 are left out, and so are items without an id or without words. Items that share an id are
    one query with the words of all their different texts. Repeated rows of documents rank one after another, and
    among equal scores documents without an id come last.
    """
    id_type = benchmark.schema["item_id"].dataType
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null").distinct()
    lengths = F.explode("lengths").alias("n")
    n_docs, n_words = index.select(lengths).agg(F.count(F.when(F.col("n") > 0, 1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // QUERY_CHARS + 1
    best = None
    for block in range(blocks):
        texts: dict[str, list[bytes]] = {}
        for row in items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).orderBy("item_id", "text").collect():
            texts.setdefault(row.item_id, []).extend(letter_words(row.text))
        wanted = index.sparkSession.createDataFrame([(w,) for w in sorted({w for words in texts.values() for w in words})], "term binary")
        counts = index.select(F.explode(F.arrays_zip("terms", "n_docs")).alias("t")).select(F.col("t.terms").alias("term"), F.col("t.n_docs").alias("n"))
        held = {bytes(r.term): r.n for r in counts.join(F.broadcast(wanted), "term").groupBy("term").agg(F.sum("n").alias("n")).collect()}
        found = search_blocks(index, Queries(list(texts.items()), held, n_docs, n_words), top)
        best = found if best is None else best.unionByName(found)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(F.col("item_id").cast(id_type).alias("item_id"), "rank", "doc_id", "score")


def ranked_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of ``documents`` that best match each item of ``benchmark``."""
    index = build_index(read_table(spark, base_dir, "documents"), new_work_dir(spark, "signatures"))
    return rank_documents(index, read_table(spark, base_dir, "benchmark"))
