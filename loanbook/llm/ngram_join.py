"""Near-duplicate texts: an exact Jaccard join on word shingles by T-occurrence search.

Texts with the same shingle set are one class. For the rest, three steps find every linked pair:

1. Counting. A set can only link if other sets hold enough of its shingles. Most texts have too many shingles of
   their own, however long the passages are that they share, and leave here. A share of the hash range already shows
   that for nearly all of them, so only the texts that are left have all their shingles counted.
2. Routing. Sets that reach the similarity differ in few shingles. The hash range is cut into more stretches than
   that, so two linked sets agree completely on some stretch. Texts that share a stretch's signature are joined
   into cells.
3. Search. Within a cell, each text looks for earlier texts that reach the needed overlap in the inverted lists of
   its shingles (DivideSkip): the short lists are merged with a heap, and only ids found often enough there are
   looked up in the long lists by binary search.

Large cells are cut into slices, and each pair of slices is a search of its own, so no group has to fit into one
task. Only links that connect something new leave a search, never all pairs. Shingles and sets are told apart by
64-bit hashes.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanbook.llm.components import connected_components, stored, stored_keys
from loanbook.llm.text import map_texts, spaced_words, to_batch
from loanbook.session import new_work_dir, read_table

SHINGLE_WORDS = 3
#: Two texts link when 100 * shared shingles >= PERCENT * all their shingles.
PERCENT = 90
#: Most sets in one slice of a cell.
SLICE_SETS = 500
#: Bytes of text whose shingles are counted in one task, and most shingles that are combined before they are sent there.
COUNT_BYTES, COMBINED_SHINGLES = 12_000_000, 2_000_000
#: Empty hash stretches that a set may have before they count as agreement, besides those to be expected.
SPARE = 3

_ODD = np.random.default_rng(11).integers(1, 2**63, 4, dtype=np.uint64) | np.uint64(1)
_PROFILE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("n_counted", pa.int64()), ("set_id", pa.int64())])
_SIGNATURES = pa.schema([("set_id", pa.int64()), ("signature", pa.int64())])
_PARTS = pa.schema([("part", pa.int64()), ("sets", pa.list_(pa.int64())), ("known", pa.list_(pa.int32())), ("owners", pa.list_(pa.int16())), ("shingles", pa.list_(pa.int32()))])
_COUNTS = pa.schema([("bucket", pa.int64()), ("sets", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32()))])
_SHARED = pa.schema([("set_id", pa.int64()), ("n_shared", pa.int64())])
_LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("links", pa.int64())])


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD[3]
    return x ^ (x >> np.uint64(29))


def shingle_set(text: str | None, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; fewer words than a shingle has are one, no words none."""
    words = spaced_words(text)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    places = _ODD[0] ** np.arange(shingle_words, dtype=np.uint64)
    if len(hashes) < shingle_words:
        return mixed((hashes * places[: len(hashes)]).sum(keepdims=True) + np.uint64(len(hashes))) if len(hashes) else hashes
    n = len(hashes) - shingle_words + 1
    return np.unique(mixed(sum(hashes[k : k + n] * places[k] for k in range(shingle_words))))


def set_number(hashes: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - 2**63 if len(hashes) else None


def size_levels(n: int, percent: int) -> Iterator[tuple[int, int]]:
    """The size levels in which a set of ``n`` shingles can meet a partner, each with its largest size."""
    low = 2
    while low * percent <= 100 * n:
        high = low + max(1, low // 2)
        if n < high:
            yield low, high - 1
        low = high


def signatures(hashes: np.ndarray, percent: int) -> np.ndarray:
    """One signature per hash stretch and size level; any linked pair of different sets shares at least one."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(hashes)])
    out = [np.empty(0, np.uint64)]
    for level, largest in size_levels(len(hashes), percent):
        differing = 2 * largest * (100 - percent) // (100 + percent)
        if not differing:
            continue
        parts = differing + 1 + SPARE
        spare = SPARE + int(2 * parts * np.exp(-level / parts))  # short stretches are often empty
        parts += spare - SPARE
        cuts = np.searchsorted(hashes, np.array([k * 2**64 // parts for k in range(1, parts)], np.uint64))
        cuts = np.concatenate([[0], cuts, [len(hashes)]])
        names = mixed((total[cuts[1:]] - total[cuts[:-1]]) * _ODD[0] + np.arange(parts, dtype=np.uint64) * _ODD[1] + np.full(parts, level, np.uint64) * _ODD[2])
        full = np.diff(cuts) > 0
        # With up to ``spare`` empty stretches, a partner still agrees on a full one; beyond, empty ones count too.
        out.append(names[full] if (~full).sum() <= spare else names)
    return np.concatenate(out)


def counted_share(percent: int) -> float:
    """The share of the hash range that is counted first: a text without shared shingles has far too many of its own there."""
    return min(1.0, 2.5 * (100 - percent) / 100)


def within_share(hashes: np.ndarray, share: float) -> np.ndarray:
    """The hashes, which are sorted, in the first ``share`` of the hash range."""
    return hashes[: np.searchsorted(hashes >> np.uint64(32), np.uint64(share * 2**32))]


def profile(docs: DataFrame, shingle_words: int, share: float) -> DataFrame:
    def make():
        def one(doc_id, text):
            hashes = shingle_set(text, shingle_words)
            yield doc_id, len(hashes), len(within_share(hashes, share)), set_number(hashes)

        return one

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), make, _PROFILE)


def cut_by_hash(sets: dict[int, np.ndarray], parts: int, share: float) -> Iterator[tuple]:
    """The shingles of some sets, one row for each part of the first ``share`` of the hash range.

    A shingle that several of these sets hold is sent once, without an owner, and counted as ``known`` for each of
    them. So one that very many texts hold never gathers in one task.
    """
    names = np.fromiter(sets, np.int64, len(sets))
    hashes, owners = np.concatenate(list(sets.values())), np.repeat(np.arange(len(sets)), [len(s) for s in sets.values()])
    order = np.argsort(hashes)
    hashes, owners = hashes[order], owners[order]
    again = np.concatenate([[False], hashes[1:] == hashes[:-1]])
    shared = again | np.append(again[1:], False)
    part = (hashes >> np.uint64(32)) * np.uint64(parts) // np.uint64(share * 2**32)
    starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
    for start, end in zip(starts, np.append(starts[1:], len(part))):
        here, at = np.unique(owners[start:end], return_inverse=True)
        known = np.bincount(at[shared[start:end]], minlength=len(here))
        sent = ~again[start:end]
        at[shared[start:end]] = -1
        yield int(part[start]), names[here], known.astype(np.int32), at[sent].astype(np.int16), hashes[start:end][sent].astype(np.uint32).view(np.int32)


def count_shared(table: pa.Table, buckets: int) -> pa.Table:
    """How many shingles of each set other sets hold too, in one part of the hash range; one row per bucket of sets."""
    sets, known, owners, shingles = (table[name].combine_chunks() for name in ("sets", "known", "owners", "shingles"))
    begin = np.concatenate([[0], np.cumsum(sets.value_lengths().to_numpy())])[:-1]
    names, owner, hashes = sets.flatten().to_numpy(), owners.flatten().to_numpy().astype(np.int64), shingles.flatten().to_numpy()
    many = owner < 0
    owner += np.repeat(begin, owners.value_lengths().to_numpy())
    owner[many] = 0
    order = np.argsort(hashes)
    hashes, owner, many = hashes[order], owner[order], many[order]
    starts = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
    holder = names[owner]
    shared = (np.minimum.reduceat(holder, starts) < np.maximum.reduceat(holder, starts)) | np.logical_or.reduceat(many, starts)
    shared = np.repeat(shared, np.diff(np.append(starts, len(hashes)))) & ~many
    counts = np.bincount(owner[shared], minlength=len(names)) + known.flatten().to_numpy()
    names, first = np.unique(names, return_index=True)
    counts = counts[first]
    names, counts = names[counts > 0], counts[counts > 0]
    bucket = names % buckets
    order = np.argsort(bucket, kind="stable")
    held, starts = np.unique(bucket[order], return_index=True)
    ends = pa.array(np.append(starts, len(order)), pa.int32())
    lists = (pa.ListArray.from_arrays(ends, pa.array(values[order], kind)) for values, kind in ((names, pa.int64()), (counts, pa.int32())))
    return pa.table([pa.array(held, pa.int64()), *lists], schema=_COUNTS)


def add_counts(table: pa.Table) -> pa.Table:
    """The sum of each set's counts over all parts, for one bucket of sets."""
    names, at = np.unique(table["sets"].combine_chunks().flatten().to_numpy(), return_inverse=True)
    counts = np.bincount(at, table["counts"].combine_chunks().flatten().to_numpy(), len(names))
    return pa.table([names, counts.astype(np.int64)], schema=_SHARED)


def shared_shingles(docs: DataFrame, shingle_words: int, share: float = 1.0) -> DataFrame:
    """``(set_id, n_shared)``: how many of a set's shingles occur in other sets; sets without any are left out.

    Only shingles in the first ``share`` of the hash range are counted. Within a part, shingles are told apart by 32
    bits. Two that look alike can only raise a count.
    """
    parts = 1 + int(share * (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)) // COUNT_BYTES

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, held = {}, 0
        for batch in batches:
            for text in batch.column(0):
                hashes = shingle_set(text.as_py(), shingle_words)
                counted = within_share(hashes, share).copy()
                if len(counted) and sets.setdefault(set_number(hashes), counted) is counted:
                    held += len(counted)
                if held >= COMBINED_SHINGLES or len(sets) == 2**15 - 1:
                    yield to_batch(list(cut_by_hash(sets, parts, share)), _PARTS)
                    sets, held = {}, 0
        if sets:
            yield to_batch(list(cut_by_hash(sets, parts, share)), _PARTS)

    rows = docs.select("text").mapInArrow(cut, from_arrow_schema(_PARTS))
    counts = rows.groupBy("part").applyInArrow(lambda table: count_shared(table, parts), from_arrow_schema(_COUNTS))
    return counts.groupBy("bucket").applyInArrow(add_counts, from_arrow_schema(_SHARED))


def set_signatures(texts: DataFrame, percent: int, shingle_words: int) -> DataFrame:
    """One row per signature of each set of ``texts`` (set_id, text)."""

    def make():
        def one(set_id, text):
            hashes = shingle_set(text, shingle_words)
            if set_number(hashes) == set_id:
                yield from ((set_id, s) for s in signatures(hashes, percent).view(np.int64).tolist())

        return one

    return map_texts(texts.select("set_id", "text"), make, _SIGNATURES)


def search(sets: list[np.ndarray], percent: int, side: np.ndarray | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, the earlier sets (by size) that it links with; ``side`` keeps to pairs from two sides.

    The inverted lists are one array, sorted by shingle and then by set, and a set sees each list up to itself.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[k]) for k in order])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, code = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    by_list = np.argsort(code, kind="stable")
    lists, keys = owner[by_list], code[by_list].astype(np.int64) * len(sets) + owner[by_list]
    first = np.searchsorted(keys, code.astype(np.int64) * len(sets))
    place = np.empty(len(code), np.int64)
    place[by_list] = np.arange(len(code))
    offset = np.concatenate([[0], np.cumsum(sizes)])
    for q, size in enumerate(sizes):
        own = slice(offset[q], offset[q + 1])
        length = place[own] - first[own]
        needed = -(-percent * size // 100)
        used = np.flatnonzero(length)
        if not size or len(used) < needed:
            continue
        used = used[np.argsort(length[used], kind="stable")]
        long = min(needed - 1, int(needed / (0.01 * np.log2(length[used[-1]] + 1) + 1)))
        short, probed = used[: len(used) - long], used[len(used) - long :]
        merged = heapq.merge(*(lists[first[own][k] : place[own][k]].tolist() for k in short))
        found = [(c, n) for c, group in groupby(merged) if (n := sum(1 for _ in group)) >= needed - long]
        found = [(c, n) for c, n in found if 100 * sizes[c] >= percent * size and (side is None or side[order[c]] != side[order[q]])]
        if not found:
            continue
        near, shared = np.array(found).T
        if long:
            starts = code[own][probed].astype(np.int64) * len(sets)
            step = max(1, 1_000_000 // long)
            for k in range(0, len(near), step):
                wanted = starts[:, None] + near[None, k : k + step]
                at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
                shared[k : k + step] += (keys[at] == wanted).sum(axis=0)
        linked = near[100 * shared >= percent * (size + sizes[near] - shared)]
        if len(linked):
            yield int(order[q]), order[linked]


def search_cells(rows: DataFrame, percent: int, shingle_words: int, tasks: int) -> DataFrame:
    """Search each cell's rows (cell, low, high, slice, set_id, text), streamed one cell at a time, in so many tasks."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), group in groupby(cells(batches), key=lambda r: r[:3]):
            members = {r[4]: (r[3], hashes) for r in group if set_number(hashes := shingle_set(r[5], shingle_words)) == r[4]}
            if len(members) < 2:
                continue
            ids, (sides, sets) = list(members), zip(*members.values())
            root, links, out = list(range(len(ids))), np.zeros(len(ids), np.int64), []

            def top(k: int) -> int:
                while root[k] != k:
                    root[k] = k = root[root[k]]
                return k

            for k, near in search(sets, percent, None if low == high else np.array(sides)):
                links[k] += len(near)
                links[near] += 1
                for other in near:
                    if (x := top(k)) != (y := top(int(other))):
                        root[x] = y
                        out.append((ids[k], ids[other], 0))
            out += [(ids[k], ids[k], int(links[k])) for k in np.flatnonzero(links)]
            if out:
                yield to_batch(out, _LINKS)

    return rows.repartition(tasks, "cell", "low", "high").sortWithinPartitions("cell", "low", "high").mapInArrow(run, from_arrow_schema(_LINKS))


def near_duplicates(docs: DataFrame, percent: int = PERCENT, slice_sets: int = SLICE_SETS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its shingle count, its group's smallest id and how many other texts it links with.

    Missing and empty texts have no shingles and link with nothing. A text that only rows without an id hold is
    grouped with its exact copies alone. Repeated rows are copies of one another, and rows that share an id but not
    their text are grouped by their texts. Other columns of ``docs`` are not read.
    """
    folder = new_work_dir(docs.sparkSession, "near_duplicates")
    share = counted_share(percent)
    profiles = stored(profile(docs, shingle_words, share), f"{folder}/profiles")
    sizes = [F.first(c).alias(c) for c in ("n_shingles", "n_counted")]
    sets = stored(profiles.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), *sizes), f"{folder}/sets")
    own = F.col("n_counted") - F.coalesce("n_shared", F.lit(0))
    able = sets.join(shared_shingles(docs, shingle_words, share), "set_id", "left").where(100 * own <= (100 - percent) * F.col("n_shingles"))
    able = stored(able.select("set_id", "first_id", "n_shingles"), f"{folder}/able")
    wanted = stored_keys(able.drop("n_shingles"), f"{folder}/wanted")
    texts = docs.select(F.col("doc_id").cast("long").alias("first_id"), "text").join(wanted, "first_id").drop("first_id")
    texts = stored(texts, f"{folder}/texts")
    if share < 1:
        # Texts that link are both still here, so the rest is counted among these alone.
        able = able.join(shared_shingles(texts, shingle_words), "set_id").where(100 * F.col("n_shared") >= percent * F.col("n_shingles"))
        texts = texts.join(stored_keys(able.select("set_id"), f"{folder}/still_able"), "set_id", "left_semi")

    keys = stored(set_signatures(texts, percent, shingle_words), f"{folder}/keys")
    # The smallest and largest set of a signature tell whether it is shared, without gathering its sets.
    shared = keys.groupBy("signature").agg(F.min("set_id").alias("b"), F.max("set_id").alias("last")).where("b < last").select("signature", "b")
    shared = stored(shared, f"{folder}/shared")
    meets = keys.join(shared, "signature").where("set_id <> b").select(F.col("set_id").alias("a"), "b").distinct()
    cells = stored(connected_components(meets, f"{folder}/cells"), f"{folder}/members")

    slices = cells.groupBy(F.col("root").alias("cell")).agg(F.ceil(F.count("*") / slice_sets).alias("slices"))
    chosen = cells.join(stored(slices, f"{folder}/slices"), F.col("root") == F.col("cell")).select(F.col("node").alias("set_id"), "cell", "slices")
    chosen = stored_keys(chosen, f"{folder}/chosen")
    rows = texts.join(chosen, "set_id").withColumn("slice", F.pmod(F.xxhash64("set_id"), "slices"))
    rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
    rows = rows.select("cell", F.least("slice", "other").alias("low"), F.greatest("slice", "other").alias("high"), "slice", "set_id", "text")
    links = stored(search_cells(rows, percent, shingle_words, 1 + chosen.count() // slice_sets), f"{folder}/links")

    groups = stored(connected_components(links.select("a", "b"), f"{folder}/groups"), f"{folder}/roots")
    named = groups.join(sets, F.col("node") == F.col("set_id")).select("node", "root", "first_id")
    names = named.join(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "root").select(F.col("node").alias("set_id"), "component_id")
    counts = links.where("links > 0").groupBy(F.col("a").alias("set_id")).agg(F.sum("links").alias("n_links"))
    labels = sets.join(names, "set_id", "left").join(counts, "set_id", "left")
    labels = stored(labels.select("set_id", F.coalesce("component_id", "first_id").alias("component_id"), "n_links"), f"{folder}/labels")
    return profiles.join(labels, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links")
    )


def ngram_jaccard_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate texts among all of ``documents``."""
    return near_duplicates(read_table(spark, base_dir, "documents"))
