"""License scans: find license notices in texts by an exact set-similarity join with notice templates.

A text block (a run of words, whatever its line breaks) matches a template when it holds at least a given share of
the template's words, and among them those that name the license. The join is exact and filtered: words are ordered
by how many texts of the whole corpus hold them, rarest first; a match must share one of the template's first words in
that order (prefix filter), the block must hold enough known words (length filter), and the places of the first shared
word must leave room for the needed overlap (positional filter). Only what passes is counted out. Beside the join,
fixed phrases are located word by word.

Everything is DataFrame functions. The templates are a short list in code, so their table may be broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.session import read_table

#: Phrases that name a license wherever their words stand one after another.
PHRASES = (("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc"))


def versioned(name: str, number: int) -> str:
    """Pattern of a license's name with its version behind it, or before it as in "version 2 of the"."""
    between = r"(?: (?!(?:general|lesser|affero|mozilla|apache|cc|mit|bsd) )\S+)*? (?:version|license|v|gpl|or|and)"
    before = rf" {number}(?: (?:0|or|any|later|at|your|option|version))* of(?: the)?(?: gnu)? {name} "
    return rf"{before}|(?<! lesser| affero| library) {name}(?:{between})? {number} "


#: Notices as their licenses word them, and a pattern of what names the license; a block may leave out a fifth of a
#: notice's words, but not its name. Notices that hold no name are known by their wording alone.
TEMPLATES = (
    ("mit", "released under the mit license", "(?<! at) mit "),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", ""),
    ("apache-2", "licensed under the apache license version 2 0", versioned("apache", 2)),
    ("gpl-2", "gnu general public license version 2", versioned("general", 2)),
    ("gpl-3", "gnu general public license version 3", versioned("general", 3)),
    ("lgpl-3", "gnu lesser general public license version 3", versioned("lesser(?: general)?", 3)),
    ("agpl-3", "gnu affero general public license version 3", versioned("affero(?: general)?", 3)),
    ("mpl-2", "mozilla public license version 2 0", versioned("mozilla", 2)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", ""),
    ("cc-by", "licensed under cc by 4 0", " cc by (?!sa |nc |nd )"),
    ("cc-by", "creative commons attribution 4 0 international license", " attribution (?!share|non|no )"),
    ("cc-by-sa", "licensed under cc by sa 4 0", " cc by (?:nc )?sa "),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license", " sharealike "),
    ("cc-by-nc", "licensed under cc by nc 4 0", " cc by nc "),
    ("cc-by-nc", "creative commons attribution noncommercial 4 0 international license", " noncommercial "),
    ("cc0", "creative commons zero public domain dedication", ""),
)
#: Blocks start this many words apart and are twice as long, so any notice of up to this many words lies within one.
BLOCK_STEP = 20
MIN_CONTAINMENT = 0.8

_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def row_key(*columns: str) -> Column:
    """Tells rows apart by their values, so that results meet their row again even without a usable id."""
    return F.xxhash64(*columns)


def word_count(spaced: Column) -> Column:
    """Words of a string in which every word has a space of its own on either side."""
    return ((F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit("")))) / 2).cast("long")


def located_phrases(docs: DataFrame) -> DataFrame:
    """Per row: its word count, and number, first and last place and labels of the fixed phrases."""
    words = F.regexp_replace(F.concat(F.lit("."), F.coalesce("text", F.lit("")), F.lit(".")), _BETWEEN_WORDS, "  ")
    # Outer separators leave two spaces where a word needs one; a text without words is left with nothing.
    rows = docs.select("doc_id", row_key("doc_id", "text").alias("key"), words.alias("words"))
    rows = rows.withColumn("words", F.expr("substring(words, 2, greatest(length(words) - 2, 0))"))
    apart = {label: " " + phrase.replace(" ", "  ") + " " for label, phrase in PHRASES}
    low = F.lower("words")
    maybe = F.lit(False)
    for phrase in apart.values():
        maybe = maybe | low.contains(phrase)
    rows = rows.withColumn("n_words", word_count(F.col("words"))).withColumn("words", F.when(maybe, F.translate("words", _UPPER, _LOWER)))
    counts, firsts, lasts, labels = [], [], [], []
    for label, phrase in apart.items():
        text, there = F.col("words"), F.col("words").contains(phrase)
        size = len(phrase.split())
        counts.append(F.when(there, (F.length(text) - F.length(F.replace(text, F.lit(phrase), F.lit("")))) / len(phrase)).otherwise(0))
        firsts.append(F.when(there, word_count(F.substring_index(text, phrase, 1))))
        lasts.append(F.when(there, F.col("n_words") - size - word_count(F.substring_index(text, phrase, -1))))
        labels.append(F.when(there, F.lit(label)))
    return rows.select(
        "doc_id", "key", "n_words", sum(counts[1:], counts[0]).cast("long").alias("n_base"), F.least(*firsts).alias("first_word"),
        F.greatest(*lasts).alias("last_word"), F.array_sort(F.array_compact(F.array(*labels))).alias("base_labels"),
    )


def matching_blocks(docs: DataFrame, templates: Sequence[tuple[str, str, str]] = TEMPLATES, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """``(key, label, containment)`` of blocks and templates that reach the containment and name the license."""
    spark = docs.sparkSession
    known = sorted({w for _, notice, _ in templates for w in notice.split()})
    words = F.split(F.translate("text", _UPPER, _LOWER), _BETWEEN_WORDS)
    texts = docs.where("text is not null").select(row_key("doc_id", "text").alias("key"), words.alias("words"))
    # The counts cover every text of the corpus and are one row per template word.
    counts = texts.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, known)))).alias("word")).groupBy("word").count()
    held = {r.word: r["count"] for r in counts.collect()}
    order = {w: k for k, w in enumerate(sorted(known, key=lambda w: (held.get(w, 0), w)))}
    prefixes = []
    for number, (label, notice, name) in enumerate(templates):
        ranks = sorted(order[w] for w in {*notice.split()})
        needed = math.ceil(min_containment * len(ranks))
        prefixes += [(rank, place, number, label, name, ranks, needed) for place, rank in enumerate(ranks[: len(ranks) - needed + 1])]
    table = spark.createDataFrame(prefixes, "rank int, template_place int, template int, label string, name string, ranks array<int>, needed int")
    first = {p[0] for p in prefixes}

    starts = F.sequence(F.lit(1), F.greatest(F.size("words"), F.lit(1)), F.lit(BLOCK_STEP))
    blocks = texts.select("key", F.explode(F.transform(starts, lambda start: F.slice("words", start, 2 * BLOCK_STEP))).alias("block"))
    blocks = blocks.where(F.arrays_overlap("block", F.array(*(F.lit(w) for w, k in order.items() if k in first))))
    shared = F.array_intersect("block", F.array(*map(F.lit, known)))
    ranked = F.array_sort(F.transform(shared, lambda w: F.element_at(F.create_map(*(F.lit(x) for pair in order.items() for x in pair)), w)))
    blocks = blocks.select("key", F.concat(F.lit(" "), F.array_join("block", " "), F.lit(" ")).alias("block"), ranked.alias("held"))
    room = F.least(F.size("ranks") - F.col("template_place"), F.size("held") - F.col("place"))
    overlap = F.size(F.array_intersect("held", "ranks"))
    return (
        blocks.select("key", "block", "held", F.posexplode("held").alias("place", "rank"))
        .join(F.broadcast(table), "rank")
        .where((F.size("held") >= F.col("needed")) & (room >= F.col("needed")))
        .where((overlap >= F.col("needed")) & F.rlike("block", F.col("name")))
        .select("key", "label", (overlap / F.size("ranks")).alias("containment"))
    )


def scan_licenses(docs: DataFrame, templates: Sequence[tuple[str, str, str]] = TEMPLATES, min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """One row per document with its fixed phrases, all license labels and a score.

    ``score`` is 1 with a fixed phrase, else the best containment of a template, else 0. Missing and empty texts
    have no words and no labels. Repeated rows are judged alike, and other columns of ``docs`` are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    matches = matching_blocks(docs, templates, min_containment).groupBy("key").agg(F.collect_set("label").alias("found"), F.max("containment").alias("best"))
    every = F.array_sort(F.array_union("base_labels", F.coalesce("found", F.array().cast("array<string>"))))
    return located_phrases(docs).join(matches, "key", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"), F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"),
    )


def license_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    """License notices in every document of ``documents``."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
