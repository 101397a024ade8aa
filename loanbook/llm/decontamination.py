"""Benchmark decontamination with a positional inverted index that is distributed over groups of documents.

Tasks split the training texts into shards of a few million characters and store each shard's postings: for every
word the places where it stands, counted through the shard. A search fetches only the postings of the benchmark's
words, one group per shard, and for each window of benchmark words intersects the offset-adjusted lists, starting
from the rarest word of the shard. Shards are cut by size, so neither a frequent word nor a passage that a third of
all documents share makes one task larger than another, and a stored index serves later benchmarks too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanbook.llm.text import letter_words
from loanbook.session import new_work_dir, read_table

WINDOW_WORDS = 10
#: A window's words are near each other when all stand within this many words of its rarest one.
NEAR_WORDS = 20
SHARD_CHARS = 2_000_000
#: Benchmark items are searched in blocks of about this many characters, so a block's broadcast is bounded.
BLOCK_CHARS = 8_000_000

_INDEX = pa.schema([
    ("shard", pa.int64()), ("term", pa.binary()), ("places", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
])
_HITS = pa.schema([("shard", pa.int64()), ("number", pa.int32()), ("item_id", pa.string()), ("words", pa.list_(pa.int32()))])


def shard_rows(shard: int, doc_ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
    """A shard's postings, one row per word, and a row without a word that lists its documents.

    Places leave a gap of more than ``NEAR_WORDS`` between documents, so no match crosses from one to the next.
    """
    lengths = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths + NEAR_WORDS + 1)[:-1]])
    words = pa.array([w for t in texts for w in t], pa.binary()).dictionary_encode()
    codes = np.asarray(words.indices)
    places = (np.arange(len(codes)) + np.repeat(starts - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths)).astype(np.int32)
    ends = np.cumsum(np.bincount(codes, minlength=len(words.dictionary))) if len(codes) else np.empty(0, np.int64)
    everywhere = np.concatenate([places[np.argsort(codes, kind="stable")], starts.astype(np.int32)])
    n = len(ends)
    offsets = np.concatenate([[0], ends, [len(everywhere)]]).astype(np.int32)
    only_last = np.array([0] * (n + 1) + [len(doc_ids)], dtype=np.int32)
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(n + 1, shard)),
        pa.concat_arrays([words.dictionary, pa.nulls(1, pa.binary())]),
        pa.ListArray.from_arrays(pa.array(offsets), pa.array(everywhere)),
        pa.ListArray.from_arrays(pa.array(only_last), pa.array(doc_ids, pa.int64())),
        pa.ListArray.from_arrays(pa.array(only_last), pa.array(lengths.astype(np.int32))),
    ], schema=_INDEX)


def build_index(docs: DataFrame, path: str) -> DataFrame:
    """Store the index of every text of ``docs`` (doc_id, text) at ``path``; a missing text has no words."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, doc_ids, texts, chars = TaskContext.get().partitionId() << 32, [], [], 0
        for batch in batches:
            for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
                doc_ids.append(doc_id)
                texts.append(letter_words(text))
                chars += len(text or "")
                if chars >= SHARD_CHARS:
                    yield shard_rows(shard, doc_ids, texts)
                    shard, doc_ids, texts, chars = shard + 1, [], [], 0
        if doc_ids:
            yield shard_rows(shard, doc_ids, texts)

    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(index, from_arrow_schema(_INDEX)).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def windows_of(words: list[bytes]) -> list[tuple[bytes, ...]]:
    """Every run of ten words; a shorter item is one window."""
    return [tuple(words[k : k + WINDOW_WORDS]) for k in range(max(1, len(words) - WINDOW_WORDS + 1))] if words else []


def phrase_places(lists: list[np.ndarray]) -> np.ndarray:
    """Where the words of ``lists`` stand one after another, from the shortest list on."""
    order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    places = lists[order[0]] - order[0]
    for k in order[1:]:
        if not len(places):
            break
        at = np.searchsorted(lists[k], places + k)
        places = places[lists[k][np.minimum(at, len(lists[k]) - 1)] == places + k]
    return places


def near_places(lists: list[np.ndarray]) -> np.ndarray:
    """Places of the rarest word with every other word within ``NEAR_WORDS`` of it."""
    places, *others = sorted(lists, key=len)
    for other in others:
        if not len(places):
            break
        at = np.searchsorted(other, places - NEAR_WORDS)
        nearest = other[np.minimum(at, len(other) - 1)]
        places = places[np.abs(nearest - places) <= NEAR_WORDS]
    return places


def searcher(items: list[tuple[str, list[bytes]]]) -> Callable[[pa.Table], pa.Table]:
    """The function that searches one shard's postings for ``items``."""

    def search(table: pa.Table) -> pa.Table:
        return search_shard(table, items)

    return search


def search_shard(table: pa.Table, items: list[tuple[str, list[bytes]]]) -> pa.Table:
    """One row per document and item: the document's words inside exact windows, none when it is only near."""
    postings = {t: np.asarray(p.values) for t, p in zip(table.column("term").to_pylist(), table.column("places"))}
    starts = postings.pop(None)
    shard = table.column("shard")[0].as_py()
    out = []
    for item_id, words in items:
        hit: dict[int, set[int]] = {}
        for window in windows_of(words):
            lists = [postings[w] for w in window if w in postings]
            if len(lists) < len(window):
                continue
            for number in np.searchsorted(starts, near_places(lists), side="right") - 1:
                hit.setdefault(int(number), set())
            for place in phrase_places(lists):
                number = int(np.searchsorted(starts, place, side="right")) - 1
                first = int(place - starts[number])
                hit.setdefault(number, set()).update(range(first, first + len(window)))
        out += [(shard, number, item_id, sorted(places)) for number, places in hit.items()]
    return pa.Table.from_arrays([pa.array([r[k] for r in out], f.type) for k, f in enumerate(_HITS)], schema=_HITS)


def find_items(index: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Search every benchmark item (item_id, text) in a stored index; one row per indexed document.

    Items without an id, or without words, match nothing; items that share an id count once. ``n_near_items``
    counts the items of which some window's words stand near each other in any order, exact matches included.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")).where("item_id is not null")
    blocks = (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS + 1
    hits = None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        wanted = [(r.item_id, letter_words(r.text)) for r in rows]
        terms = index.sparkSession.createDataFrame([(w,) for w in {w for _, words in wanted for w in words}], "term binary")
        lists = index.join(F.broadcast(terms), "term", "left_semi").unionByName(index.where("term is null"))
        found = lists.select("shard", "term", "places").groupBy("shard").applyInArrow(searcher(wanted), from_arrow_schema(_HITS))
        hits = found if hits is None else hits.unionByName(found)
    per_doc = hits.groupBy("shard", "number").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list("words")))).cast("long").alias("n_hit"),
        F.array_sort(F.collect_set(F.when(F.size("words") > 0, F.col("item_id")))).alias("items"),
        F.size(F.collect_set("item_id")).cast("long").alias("n_near_items"),
    )
    docs = index.where("term is null").select("shard", F.posexplode(F.arrays_zip("doc_ids", "lengths")).alias("number", "doc"))
    zero = lambda c: F.coalesce(c, F.lit(0).cast("long"))
    return docs.join(per_doc, ["shard", "number"], "left").select(
        F.col("doc.doc_ids").alias("doc_id"),
        F.col("doc.lengths").cast("long").alias("n_words"),
        zero(F.col("n_hit")).alias("n_hit"),
        F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("long").alias("n_items"),
        F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")).cast("binary"), 256).alias("items_sha256"),
        (zero(F.col("n_hit")) > 0).alias("contaminated"),
        zero(F.col("n_near_items")).alias("n_near_items"),
    )


def decontamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document of ``documents`` repeats items of ``benchmark``."""
    index = build_index(read_table(spark, base_dir, "documents"), new_work_dir(spark, "postings"))
    return find_items(index, read_table(spark, base_dir, "benchmark"))
