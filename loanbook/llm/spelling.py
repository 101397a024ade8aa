"""Spelling variant grouping: words one edit apart, found by pivotal bigrams, and the common form of each.

A bigram touches at most two letters, so one edit leaves one of two disjoint bigrams of a word as it was. Bigrams are
ordered by how many words hold them, rarest first. Each word's first three make up its prefix, and a dynamic program
chooses the two disjoint ones of it that the fewest words hold: its pivots. Of two words one edit apart, the one whose
prefix ends first has a pivot in the other's prefix. The edit also lies wholly before or wholly behind that pivot, so
its place, from the start or from the end, and all letters on that side agree. Pivots meet the bigrams of prefixes on
all of this at once, and what meets is verified.

Texts are read once for their word counts; everything later works on the vocabulary, as joins.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from loanbook.llm.components import stored
from loanbook.llm.text import map_texts, to_batch
from loanbook.session import new_work_dir

#: Words shorter than this have too many neighbours that are words of their own.
MIN_LETTERS = 7
MIN_COUNT = 2
#: A near word is the common form when it occurs at least this many times as often.
DOMINANCE = 10
GRAM, PREFIX_GRAMS = 2, 3
#: Places that are left open at once for the edit; fewer mean more keys for each word but fewer vain comparisons.
STRETCH = 3
#: Words that one task counts before it hands on its counts.
MAX_COUNTED = 500_000
#: Words whose keys one task makes. Stored, the vocabulary is so small that it would be read by a task or two.
TASK_WORDS = 20_000

_UPPER, _LOWER = string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
_APART = bytes(b for b in range(0xC0) if not chr(b).isascii() or not chr(b).isalpha())
_LETTERS = bytes.maketrans(_UPPER + _APART, _LOWER + b" " * len(_APART))
_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])
_ENTRIES = pa.schema([("key", pa.int64()), ("last", pa.int32()), ("word", pa.string()), ("n", pa.int64())])


def latin_letters(text: str | None) -> bytes:
    """One Latin-1 byte per character: the letters A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased, and spaces for the rest."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS)


def latin_words(text: str | None) -> list[bytes]:
    """Runs of these letters."""
    return latin_letters(text).split()


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n)`` of the words in all texts that are long and frequent enough."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def part() -> Iterator[pa.RecordBatch]:
            rows = [(w.decode("latin-1"), n) for w, n in seen.items() if len(w) >= min_letters]
            for k in range(0, len(rows), 10_000):
                yield to_batch(rows[k : k + 10_000], _COUNTS)
            seen.clear()

        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(latin_words(text))
                if len(seen) >= MAX_COUNTED:
                    yield from part()
        yield from part()

    found = docs.select("text").mapInArrow(counts, from_arrow_schema(_COUNTS))
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def gram_counts(words: DataFrame) -> dict[str, int]:
    """How many words hold each bigram; there are at most as many as pairs of letters in the alphabet."""
    places = F.sequence(F.lit(1), F.length("word") - 1)
    grams = F.array_distinct(F.transform(places, lambda k: F.substring("word", k, F.lit(GRAM))))
    return {r.gram: r["count"] for r in words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()}


def choose_pivots(places: list[int], costs: list[int]) -> set[int]:
    """The two disjoint places with the smallest total cost; ``places`` are ascending and hold such a pair.

    ``one`` is the cheapest place among those that end before the current one starts.
    """
    best, one, behind = None, None, 0
    for place, cost in zip(places, costs):
        while places[behind] + GRAM <= place:
            if one is None or costs[behind] < one[0]:
                one = costs[behind], places[behind]
            behind += 1
        if one and (best is None or one[0] + cost < best[0]):
            best = one[0] + cost, {one[1], place}
    return best[1]


def meeting_keys(word: str, agreed: int, from_start: bool, other: int) -> Iterator[int]:
    """Under these keys meet words that agree on ``agreed`` letters at one end and are one edit apart on the rest.

    ``other`` is the length of the word that answers. There is a key for each stretch of ``STRETCH`` places in the rest
    where the edit may be; it names the letters on either side of that stretch, which the edit leaves as they were.
    """
    fixed, rest = (word[:agreed], word[agreed:]) if from_start else (word[len(word) - agreed :], word[: len(word) - agreed])
    left = other - agreed - 1
    for start in range(0, max(left + 1, 1), STRETCH):
        behind = max(left + 1 - start - STRETCH, 0)
        yield text_key(f"{other}{'<>'[from_start]}{fixed}{start}{rest[:start]}-{rest[len(rest) - behind :]}")


def text_key(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - 2**63


class GramOrder:
    """The order of bigrams, rarest first, and what follows from it for each word.

    Both kinds of entries carry ``last``, where the word's prefix ends in the order. All places of the prefix's last
    bigram belong to the prefix.
    """

    def __init__(self, held: dict[str, int]):
        self.held = held
        self.rank = {g: k for k, g in enumerate(sorted(held, key=lambda g: (held[g], g)))}

    def prefix(self, word: str) -> tuple[int, list[int]]:
        ranked = sorted((self.rank[word[k : k + GRAM]], k) for k in range(len(word) - GRAM + 1))
        last = ranked[PREFIX_GRAMS - 1][0]
        return last, [k for rank, k in ranked if rank <= last]

    def wanted(self, word: str, n: int) -> Iterator[tuple]:
        """What the pivots look for: an edit behind the first one leaves all up to it, any other all from the second on."""
        last, places = self.prefix(word)
        places = sorted(places[:PREFIX_GRAMS])
        first, second = sorted(choose_pivots(places, [self.held[word[k : k + GRAM]] for k in places]))
        for other in (len(word) - 1, len(word), len(word) + 1):
            for agreed, from_start in ((first + GRAM, True), (len(word) - second, False)):
                for key in meeting_keys(word, agreed, from_start, other):
                    yield key, last, word, n

    def answers(self, word: str, n: int) -> Iterator[tuple]:
        """What the bigrams of the prefix answer to."""
        last, places = self.prefix(word)
        for k in places:
            for agreed, from_start in ((k + GRAM, True), (len(word) - k, False)):
                for key in meeting_keys(word, agreed, from_start, len(word)):
                    yield key, last, word, n


def spread(words: DataFrame) -> DataFrame:
    """The vocabulary in as many tasks as its size asks for."""
    return words.repartition(1 + words.count() // TASK_WORDS)


def near_words(words: DataFrame, path: str) -> DataFrame:
    """``(word, n, near, near_n)`` of all words one inserted, deleted or replaced letter apart, in both directions."""
    order = GramOrder(gram_counts(words))
    words = spread(words)
    wanted = map_texts(words.select("word", "n"), lambda: order.wanted, _ENTRIES)
    answers = map_texts(words.select("word", "n"), lambda: order.answers, _ENTRIES)
    answers = answers.select("key", F.col("last").alias("near_last"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    met = wanted.join(answers, "key").where("last <= near_last and word <> near").where(F.levenshtein("word", "near", 1) == 1)
    pairs = stored(met.select("word", "n", "near", "near_n"), path)
    back = pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.unionByName(back).repartition("word").distinct()


def follow_forms(forms: DataFrame, folder: str) -> DataFrame:
    """``(word, root)`` for every word with a form, where the root is the last form on its way.

    Each turn doubles how far a word sees. Forms get more frequent by ``DOMINANCE`` each time, so a few turns do.
    """
    roots, turn = stored(forms.select("word", F.col("form").alias("root")), f"{folder}/roots0"), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = roots.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved"))
        turn += 1
        moved = stored(moved, f"{folder}/roots{turn}")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """One row per word of the texts with its near words, its common form and the root of its forms.

    ``form`` is the most frequent near word (the first in code-point order among equals) if it occurs ``dominance``
    times as often as the word, else null; ``root`` is the word itself without one. Missing and empty texts have no
    words, repeated rows count each time, and only ``text`` is read. ``min_letters`` must be at least 4, so that
    every prefix holds three bigrams, and with them two disjoint ones.
    """
    if min_letters < GRAM + PREFIX_GRAMS - 1:
        raise ValueError("shorter words have fewer than three bigrams")
    folder = new_work_dir(docs.sparkSession, "spelling")
    words = stored(word_counts(docs, min_letters, min_count), f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form"), F.col("near_n").alias("form_n")))
    near = near_words(words, f"{folder}/near").groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = F.col("best.form_n") >= dominance * F.col("n")
    near = near.select("word", "n_near", F.when(common, F.col("best.form")).alias("form"), F.when(common, F.col("best.form_n")).alias("form_n"))
    near = stored(near, f"{folder}/forms")
    roots = follow_forms(near.where("form is not null"), f"{folder}/roots")
    return words.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "form_n"
    )
