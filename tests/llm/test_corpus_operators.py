"""Corpus operators against brute-force versions on small rows that the tests build.

All texts, credentials and personal details here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from loanbook.llm import decontamination, licenses, mixing, ngram_join, personal_data, quality, secrets, token_counts, toxicity, warc
from loanbook.session import new_work_dir

SYLLABLES = "an ti on er sh ou ble ing re th ea st".split()
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
LETTER_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))


def letter_words(text: str | None) -> list[str]:
    return LETTER_WORD.findall((text or "").translate(ASCII_LOWER))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(5)
    base = [prose(rng, rng.choice([1, 2, 9, 30, 80, 300])) for _ in range(60)]
    near = []
    for text in base[:30] * 3:
        words = text.split()
        for _ in range(rng.randint(0, 1 + len(words) // 60)):
            words[rng.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    odd = [None, "", "   \n\t ", "é ß İK", "one two", "one two", "ONE two", "x" * 5000, "a " * 5000, "\x1c\x85   z"]
    return base + near + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with a column whose name clashes with one that the operators use."""
    return spark.createDataFrame([(k, t, "en", "key") for k, t in enumerate(texts)], "doc_id long, text string, lang string, key string").repartition(4)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


@pytest.mark.parametrize("slice_sets, width, percent", [(500, 3, 90), (5, 3, 90), (500, 5, 80), (5, 2, 60)])
def test_jaccard_groups_match_all_pairs(docs, texts, monkeypatch, slice_sets, width, percent):
    monkeypatch.setattr(ngram_join, "COUNT_BYTES", 20_000)
    sets = []
    for text in texts:
        words = SPACED_WORD.findall((text or "").translate(ASCII_LOWER))
        sets.append({tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.near_duplicates(docs, percent, slice_sets, width).collect()}
    assert found == {k: (len(s), group[k]) for k, s in enumerate(sets)}
    assert len({*group}) < len(group)


def test_only_shingles_of_other_texts_count_as_shared(spark, monkeypatch):
    """A passage that every text holds is counted for each of them, and copies of one text do not count."""
    monkeypatch.setattr(ngram_join, "COUNT_BYTES", 2_000)
    passage = " ".join(f"p{k}" for k in range(20))
    rows = [f"{passage} " + " ".join(f"w{n}x{k}" for k in range(30)) for n in range(40)] + ["no other text says this"] * 9
    texts = spark.createDataFrame([(t,) for t in rows], "text string").repartition(7)
    counts = {r.set_id: r.n_shared for r in ngram_join.shared_shingles(texts, 3).collect()}
    assert counts == {ngram_join.set_number(ngram_join.shingle_set(t)): 18 for t in rows[:40]}


def test_counts_leave_a_task_as_one_row_per_bucket():
    """Texts spread over all parts of the hash range, so a row for each text and part would outgrow the texts."""
    hashes = {k: ngram_join.shingle_set(" ".join(f"w{n}" for n in range(k, k + 200))) for k in range(50)}
    parts = list(ngram_join.cut_by_hash({k: ngram_join.within_share(h, 0.5) for k, h in hashes.items()}, 4, 0.5))
    assert sorted(r[0] for r in parts) == [0, 1, 2, 3]
    table = pa.Table.from_batches([ngram_join.to_batch(parts[:1], ngram_join._PARTS)])
    assert ngram_join.count_shared(table, 3).num_rows == 3


def test_personal_data_learns_from_every_match_of_a_fixed_pattern(spark):
    spans = spark.range(30_000).selectExpr("id as key", "'ip' as kind", "0 as start", "7 as end", "'1.2.3.' || id % 400 as match", "'' as left", "'' as right", "id % 400 < 256 as valid")
    known = personal_data.known_formats(spans)
    assert known.agg(F.sum("weight")).first()[0] == 30_000 and known.count() < 100
    assert known.where("held").agg(F.sum("weight")).first()[0] == pytest.approx(7_500, rel=0.1)


def test_benchmark_passages_match_a_window_scan(spark, docs, texts):
    items = [(1, " ".join(texts[4].split()[:40]).upper()), (2, "one two"), (10, None), (None, "one"), (3, texts[7]), (3, texts[8])]
    windows: dict[tuple, set[str]] = {}
    for item, text in items:
        words = letter_words(text)
        for k in range(max(1, len(words) - 9) if words and item is not None else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(item))
    expected = {}
    for number, text in enumerate(texts):
        words, hit, found = letter_words(text), set(), set()
        for window, names in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit |= {*range(k, k + len(window))}
                    found |= names
        expected[number] = (len(words), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit))
    index = decontamination.build_index(docs, new_work_dir(spark, "test"))
    got = decontamination.find_items(index, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == expected
    assert any(e[4] for e in expected.values())


def test_phrases_and_notices(spark):
    rows = {
        1: "Released UNDER the MIT-License. Cc by nc cc BY nc", 2: "see the GNU General Public License, version 3 of 2007", 3: None, 4: "",
        5: "apache license\nversion 2", 6: "GNU Affero General Public License version 3", 7: "the license of the work is under the table", 8: "under the mit licenses",
    }
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()}
    for number, text in rows.items():
        words = letter_words(text)
        found = [(k, label) for label, phrase in licenses.PHRASES for k in range(len(words)) if words[k : k + len(phrase.split())] == phrase.split()]
        r = got[number]
        assert (r.n_words, r.n_base) == (len(words), len(found))
        assert (r.first_word, r.last_word) == ((min(found)[0], max(found)[0]) if found else (None, None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
    assert [got[k].labels for k in (2, 5, 6, 7)] == ["gpl-3", "apache-2", "agpl-3", ""]


def test_notices_across_line_breaks(spark):
    filler = "word " * 33
    rows = [
        ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted", "bsd"),
        ("GNU GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007", "gpl-3"),
        (filler + "\n# under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License", "gpl-3"),
        ("GNU General Public License version 3\nGNU Lesser General Public License version 3", "gpl-3,lgpl-3"),
        ("Mozilla Public License, v. 2.0\nversion 3 of the GNU General Public License", "gpl-3,mpl-2"),
    ]
    got = licenses.scan_licenses(spark.createDataFrame([(k, text) for k, (text, _) in enumerate(rows)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == [labels for _, labels in rows]


def test_notices_need_the_name_of_their_license(spark):
    rows = [
        ("Released under the BSD License.", ""), ("Released under the MIT.", "mit"), ("Mozilla Public License version 1.0", ""),
        ("released " + "word " * 50 + "under the license", ""), ("GNU General Public License version 4", ""),
        ("Creative Commons Attribution-ShareAlike 4.0 International License", "cc-by-sa"), ("Licensed under CC BY 4.0", "cc-by"), ("Licensed under CC BY-SA 4.0", "cc-by-sa"),
    ]
    got = licenses.scan_licenses(spark.createDataFrame([(k, text) for k, (text, _) in enumerate(rows)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == [labels for _, labels in rows]


def test_personal_data_matches_plain_patterns(spark):
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def right(kind, match):
        digits = re.sub("[^0-9]", "", match)
        luhn = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0
        return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else False, "card": 16 <= len(digits) <= 19 and luhn, "phone": 8 <= len(digits) <= 15}[kind]

    texts = [
        "a@b.c_d@e.f g..h@i..j k@l.m. n@o.p-", "1.2.3.4.5.6.7.8 999.1.2.3.4 0001.2.3.4", "12  34 4111 1111 1111 1111 4111-1111-1111-1111- 41111111111111111",
        "+1 (017) 555-7713 ++12 34 56 78 9-", "é😀x@y.zz 😀 4111111111111111", "", None, "1.2.3.4 " * 500,
    ]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for number, text in enumerate(texts):
        spans = [f"{k}:{m.start()}:{m.end()}" for k, p in kinds.items() for m in re.finditer(p, text or "") if right(k, m[0])]
        assert got[number].base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert {*spans} <= {*got[number].spans.split(","), ""}


def test_secrets(spark):
    key = "0123456789abcdef" * 2
    texts = [f'api_key = "{key}" AKIA{"Q" * 16}', "password: hunter", "token=abc", "login: x7Gq!pZ2vK", "passphrase is wonderful today", None, ""]
    got = [r for r in secrets.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    assert got[0].spans == "assign:0:43,hex:11:43,access:45:65"
    assert [(r.n_assign, r.n_access, r.n_hex, r.n_guess) for r in got] == [(1, 1, 1, 0), (1, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 1), (0, 0, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert secrets.mask_text(texts[0]) == '[SECRET]" [SECRET]'
    assert secrets.guess_cost("changeme123") < 6 < secrets.guess_cost("vK9#qLw2")


def test_secrets_are_masked_whole():
    # Made-up passwords.
    assert [s[2] for s in secrets.find_secrets("password: x7Gqwv@pZ2vK9#qLw2")] == ["assign", "guess"]
    assert secrets.mask_text("password: S3cr3tP@ssw0rd!xK9 end") == "[SECRET] end"


@pytest.mark.parametrize("before", ["DB_PASS=", "MYSQL_PWD=", "aws_secret_access_key = ", "private_key: ", "Authorization: Bearer "])
def test_credential_words_within_identifiers(before):
    # A made-up key.
    assert secrets.mask_text(f"{before}x7Gq!pZ2vK9#qLw2 end") == f"{before}[SECRET] end"


@pytest.mark.parametrize("text", ["pass" + "1" * 100_000, "token_" + "1" * 100_000, "pass" + "_" * 100_000, "secret" + "a" * 100_000, "login" + "1_" * 50_000])
def test_long_runs_after_a_credential_word_take_no_time(text):
    start = time.perf_counter()
    assert all(kind == "hex" for _, _, kind in secrets.find_secrets(text))
    assert time.perf_counter() - start < 1


def test_long_values_are_priced_whole():
    # A made-up key behind padding.
    assert secrets.guess_cost("=" * 64 + "x7Gq!pZ2vK9#qLw2") >= secrets.MIN_GUESSES_LOG10 > secrets.guess_cost("=" * 500)


def test_archives_round_trip_in_small_ranges(spark):
    shared = "<p>shared</p>" * 50
    pages = [(5, "u5", shared), (2, "u 2\r\n", shared), (3, None, None), (9, "u9", ""), (7, "u7", "é" * 3000)] + [(100 + k, "u", f"page {k}" * k) for k in range(40)]
    files = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3), new_work_dir(spark, "test"))
    first: dict[str, int] = {}
    for number, _, html in sorted(pages, key=lambda p: p[0]):
        first.setdefault(html or "", number)
    for size in (97, 1 << 20):
        got = warc.read_archives(files, range_bytes=size).collect()
        assert len(got) == len(pages)
        for r in got:
            html = next(h for n, _, h in pages if n == r.page_id) or ""
            original = first[html]
            digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
            assert (r.payload_bytes, r.payload_digest) == (len(html.encode()), digest)
            assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))
            assert r.payload == (html.encode() if r.record_type == "response" else None)


def test_token_counts_follow_edits(monkeypatch):
    monkeypatch.setattr(token_counts, "SEGMENT_CHARS", 7)
    encoding, rng = token_counts.tokenizer(os.environ["TOKENIZER_DIR"]), random.Random(1)
    parts = ["a", "'", "l", "s", " ", "  ", "\n", "é", "1", "!", "\x1c", "\x85", "😀", "word "]
    for _ in range(300):
        text = "".join(rng.choices(parts, k=rng.randint(0, 60)))
        tree = token_counts.SegmentTree.over(token_counts.count(encoding, token_counts.segments(text)))
        for _ in range(4):
            start, new = rng.randint(0, len(text)), "".join(rng.choices(parts, k=rng.choice([0, 1, 30])))
            end = start + rng.choice([0, 1, 20])
            expected = text[:start] + new + text[end:]
            tree, text, _ = token_counts.apply_edit(tree, text, start, end, new, encoding)
            assert text == expected
            assert (tree.chars[1], tree.tokens[1]) == (len(text), len(encoding.encode_ordinary(text)))


def test_quality_statistics():
    text = "a b c d e f g h a b c d e f g h\nsame line\nsame line\n\n#*$ é"
    assert quality.text_statistics(text) == (22, 36, 3, 1, 16)
    assert quality.text_statistics("") == (0, 0, 0, 0, 0)
    assert quality.repeated_words([b"x"] * 9) == 9


def test_classifiers_on_held_out_rows(spark):
    rng = random.Random(2)
    rows = [(k, prose(rng, 60) + (" you moron" if k % 3 == 0 else " the women"), int(k % 3 == 0)) for k in range(400)]
    rows += [(400 + k, " ".join(w + "###" for w in prose(rng, 60).split()), 0) for k in range(100)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int").withColumn("quality", (F.col("doc_id") < 400).cast("int"))
    labels = frame.where("doc_id % 5 <> 0").select("doc_id", "toxic", "quality")
    held = frame.where("doc_id % 5 = 0").select("doc_id", "text")
    toxic = toxicity.score_toxicity(held, toxicity.train_toxicity(frame.select("doc_id", "text"), labels)).collect()
    assert sum(r.predicted == int(r.doc_id < 400 and r.doc_id % 3 == 0) for r in toxic) >= 0.97 * len(toxic)
    kept = quality.judge_quality(held, quality.train_quality(frame.select("doc_id", "text"), labels)).collect()
    assert sum(r.kept == (r.doc_id < 400) for r in kept) >= 0.97 * len(kept)


def test_mix_reaches_its_targets(spark):
    rng = random.Random(3)
    words = {"en": "the and of with".split(), "fr": "les des une avec".split()}
    rows = [(k, " ".join(rng.choices(words["en" if k % 4 else "fr"], k=50)), "en" if k % 4 else "fr") for k in range(200)] + [(900, None, None), (901, "", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = mixing.mix_documents(docs, docs.select("doc_id", F.col("lang").alias("domain")), {"en": 1, "fr": 1}).collect()
    total = sum(r.n_tokens for r in mixed)
    assert len(mixed) == len(rows) and min(r.rate for r in mixed) >= 0
    assert abs(sum(r.rate * r.n_tokens * r.p_fr for r in mixed) / total - 0.5) < 0.01


def test_empty_tables(spark, nothing):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        licenses.scan_licenses(nothing), ngram_join.near_duplicates(nothing), personal_data.find_personal_data(nothing), secrets.scan_secrets(nothing),
        quality.judge_quality(nothing, quality.train_quality(nothing, labels)), toxicity.score_toxicity(nothing, toxicity.train_toxicity(nothing, labels)),
        mixing.mix_documents(nothing, mixing.reviewed_languages(nothing, labels)), warc.read_archives(warc.write_archives(pages, new_work_dir(spark, "test"))),
        decontamination.find_items(decontamination.build_index(nothing, new_work_dir(spark, "test")), items),
    ]
    assert [r.count() for r in results] == [0] * len(results)
