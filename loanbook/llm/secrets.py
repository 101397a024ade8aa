"""Secret scans: key patterns, and passwords that would cost too many guesses to find.

Fixed patterns find assigned credentials, access keys and long hexadecimal keys. Beyond them, values that stand
behind a credential word are priced: a dynamic program splits the value into dictionary words, dates, repeats,
keyboard walks and brute-force stretches at the least total guess cost, and a value that stays expensive is a
secret, while placeholders such as ``changeme`` or ``12345678`` are not.
"""

from __future__ import annotations

import hashlib
import math
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.llm.text import map_texts
from loanbook.session import read_table

KINDS = ("assign", "access", "hex", "guess")
#: A value behind a credential word is a secret from this many guesses on, as a power of ten.
MIN_GUESSES_LOG10 = 10.0
MASK = "[SECRET]"
#: Starts of one repeat or keyboard walk that are tried; going on from an earlier start is cheaper than a later one.
RUN_STARTS = 16

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ASSIGN_WORDS = re.compile(r"password|passwd|secret|token|api_?key", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
#: Words that announce a credential beyond the fixed pattern, alone or as a part of an identifier such as DB_PASS or
#: dbPass, then "is", ":" or "=", then the value. An authorization scheme may stand before the value. The parts of an
#: identifier are never given back, so that a long one is read once.
_CONTEXT = re.compile(
    r"""(?:(?<![A-Za-z0-9])|(?-i:(?<=[a-z0-9])(?=[A-Z]))|(?=passw|secret|token))"""
    r"""(?:(?:password|passwd|passphrase|passcode|pwd|pass|secret|credential|token|(?:api|access|private)[ _-]?key|authorization|auth|bearer|login)s?"""
    r"""(?:_[A-Za-z0-9]++|[0-9]++|(?-i:[A-Z][a-z0-9]++)|-?key){0,4}+["']?(?:\x20{0,4}[:=]\x20{0,4}|\x20is\x20)["']?(?:(?:bearer|basic|token)\x20{1,4})?"""
    r"""|bearer\x20{1,4})["']?([^\s"'<>]{6,})""",
    re.I | re.A,
)
_REST = re.compile(r"""[^\s"'<>]*""")
#: What may close a bracket or a list item around a value.
_CLOSING = ",;:)]}"
#: The most used words of leaked passwords and placeholders, commonest first.
COMMON_WORDS = (
    "password", "qwerty", "admin", "welcome", "login", "letmein", "monkey", "dragon", "master", "hello", "secret", "changeme", "default", "example",
    "test", "user", "guest", "root", "pass", "token", "your", "here", "none", "null", "true", "false", "sunshine", "princess", "football", "baseball",
    "shadow", "michael", "jordan", "summer", "winter", "spring", "autumn", "monday", "friday", "love", "please", "enter", "insert", "placeholder",
    "the", "and", "my", "key", "new", "old", "abc", "iloveyou", "trustno", "batman", "superman", "freedom", "whatever", "internet", "computer", "service",
)
KEYBOARD_ROWS = ("`1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./", "abcdefghijklmnopqrstuvwxyz")
_RANK = {w: k + 1 for k, w in enumerate(COMMON_WORDS)}
_NEXT = {pair for row in KEYBOARD_ROWS for a, b in zip(row, row[1:]) for pair in (a + b, b + a)}
_DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)?\d\d")
#: Letters that read like a word: never more than three consonants in a row.
_WORDLIKE = re.compile(r"[A-Za-z]?(?:[bcdfghj-np-tv-xz]{0,3}[aeiouy])+[bcdfghj-np-tv-xz]{0,3}")
_LONGEST_WORD = max(map(len, COMMON_WORDS))
_LEET = str.maketrans("013457@$!", "oieastasi")

_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()), ("base_sha256", pa.string()),
    ("spans", pa.string()), ("n_guess", pa.int64()),
])


def guess_cost(value: str) -> float:
    """Log10 of the guesses that find ``value``, over the cheapest way to split it into known patterns.

    Splits that reach ``MIN_GUESSES_LOG10`` are not followed further; without a cheaper one the cost is infinite. So
    the whole value counts, however long, and the search ends soon after it has become expensive.
    """
    low = value.lower()
    plain = low.translate(_LEET)
    n = len(value)
    best = [0.0] + [math.inf] * n
    furthest = same = walk = 0
    for i in range(n):
        if i > furthest:
            return math.inf
        if i and value[i] != value[i - 1]:
            same = i
        if i and low[i - 1 : i + 1] not in _NEXT:
            walk = i
        if best[i] >= MIN_GUESSES_LOG10:
            continue
        reach: dict[int, float] = {}

        def offer(end: int, guesses: float) -> None:
            reach[end] = min(reach.get(end, math.inf), math.log10(guesses))

        for j in range(i + 1, min(n, i + _LONGEST_WORD) + 1):
            if word := _RANK.get(low[i:j]) or (r := _RANK.get(plain[i:j])) and 4 * r:
                offer(j, word * (1 if value[i:j] == low[i:j] else 2) + 1)
        j = i + 1
        while i - same < RUN_STARTS and j < n and value[j] == value[i]:
            j += 1
        for end in range(i + 3, j + 1):  # a repeated character
            offer(end, 40 * (end - i))
        for size in range(2, min(7, (n - i) // 2) + 1):  # a repeated group, priced as one group and a count; longer ones cost too much
            if i >= RUN_STARTS and value[i - RUN_STARTS : i] == value[i - RUN_STARTS + size : i + size]:
                continue
            times = 1
            while value.startswith(value[i : i + size], i + times * size):
                times += 1
            if times > 1:
                offer(i + times * size, 10 ** min(1.4 * size, 12) * times)
        j = i + 1
        while i - walk < RUN_STARTS and j < n and low[j - 1 : j + 1] in _NEXT:
            j += 1
        for end in range(i + 3, j + 1):  # neighbouring keys or letters
            offer(end, 60 * (end - i))
        if date := _DATE.match(value, i):
            offer(date.end(), 365 * 60)
        if (word := _WORDLIKE.match(value, i, i + 64)) and len(word[0]) >= 4:  # natural words hold about two bits a letter
            offer(word.end(), 10 ** (0.6 * len(word[0])))
        pool = 10 if value[i].isdigit() else 26 if value[i].isascii() and value[i].isalpha() else 40
        offer(i + 1, pool)
        for end, cost in reach.items():
            best[end] = min(best[end], best[i] + cost + 0.1)  # the price of another piece
            if best[end] < MIN_GUESSES_LOG10:
                furthest = max(furthest, end)
    return best[n] if best[n] < MIN_GUESSES_LOG10 else math.inf


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` in code points, end exclusive, by start and then kind.

    A priced value that the patterns' spans cover whole adds nothing. Each pattern scans the text only where a plain
    search finds its fixed part.
    """
    spans: list[tuple[int, int, str]] = []
    if _ASSIGN_WORDS.search(text):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    taken: list[tuple[int, int]] = []
    for start, end in sorted(s[:2] for s in spans):
        if taken and start <= taken[-1][1]:
            start, end = taken[-1][0], max(end, taken.pop()[1])
        taken.append((start, end))
    at = 0
    for m in _CONTEXT.finditer(text):
        start, end = m.span(1)
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        covered = at < len(taken) and taken[at][0] <= start and not text[taken[at][1] : end].strip(_CLOSING)
        if not covered and guess_cost(m[1]) >= MIN_GUESSES_LOG10:
            spans.append((start, end, "guess"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def written(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Counts and positions of the secrets in every document; missing and empty texts have none.

    ``spans`` lists every span found and ``base_sha256`` digests those of the fixed patterns. Repeated rows each get
    their own output row, and other columns of ``docs`` are not read.
    """

    def make():
        def one(doc_id, text):
            spans = find_secrets(text or "")
            count = [sum(s[2] == kind for s in spans) for kind in KINDS]
            fixed = written([s for s in spans if s[2] != "guess"])
            yield doc_id, *count[:3], hashlib.sha256(fixed.encode()).hexdigest(), written(spans), count[3]

        return one

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), make, _SCHEMA)


def mask_text(text: str, mask: str = MASK) -> str:
    """The text with each stretch of overlapping secrets replaced by ``mask``.

    An assigned credential goes up to the end of its value, also past characters that its pattern does not know.
    """
    out, done = [], 0
    for start, end, kind in find_secrets(text):
        if kind == "assign":
            end += len(_REST.match(text, end)[0].rstrip(_CLOSING))
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join([*out, text[done:]]) if done else text


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with secrets masked in ``text`` and ``n_chars`` counted anew; every document stays."""

    def mask(batches):
        for batch in batches:
            texts = [t if t is None else mask_text(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(texts, batch.schema.field(c).type) if c == "text" else batch.column(c) for c in batch.schema.names], schema=batch.schema)

    return docs.mapInArrow(mask, docs.schema).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def secret_scans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document of ``documents``."""
    return scan_secrets(read_table(spark, base_dir, "documents"))
