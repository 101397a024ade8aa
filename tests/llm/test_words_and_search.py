"""Spelling variants, nearest-neighbour quality and ranked search against brute force on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from loanbook.llm import neighbours, ranked_search, spelling
from loanbook.session import new_work_dir

SYLLABLES = "an ti on er sh ou ble ing re th éa st ñ".split()
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def made_up_word(rng: random.Random) -> str:
    return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5)))


def edited(rng: random.Random, word: str) -> str:
    k = rng.randrange(len(word))
    return rng.choice([word[:k] + word[k + 1 :], word[:k] + rng.choice("anéx") + word[k:], word[:k] + rng.choice("anéx") + word[k + 1 :]])


def near(a: str, b: str) -> bool:
    """Exactly one letter inserted, deleted or replaced."""
    short, long = sorted((a, b), key=len)
    if len(long) - len(short) > 1 or a == b:
        return False
    same = next((k for k, (x, y) in enumerate(zip(short, long)) if x != y), len(short))
    return short[same + (len(short) == len(long)) :] == long[same + 1 :]


def test_vocabulary_is_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TASK_WORDS", 10)
    words = spark.range(35).selectExpr("concat('word', id) AS word", "id AS n").coalesce(1)
    assert spelling.spread(words).rdd.getNumPartitions() == 4


def test_variants_match_all_pairs(spark):
    rng = random.Random(4)
    words = [made_up_word(rng) for _ in range(60)] + ["aaaaaaaa", "aaaaaaa", "abababab", "babababa", "ABABABABA"]
    pool = [w for w in words for _ in range(rng.choice([2, 30, 400]))]
    pool += [v for w in words for _ in range(4) for v in [edited(rng, w)] * rng.choice([1, 2, 3, 25])]
    rng.shuffle(pool)
    texts = [", ".join(pool[k : k + 50]) for k in range(0, len(pool), 50)] + [None, "", "1234 ?!", "日本語", "x" * 5000]
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(ASCII_LOWER)))
    known = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    expected, forms = {}, {}
    for word, n in known.items():
        others = sorted((-known[w], w) for w in known if near(word, w))
        forms[word] = others[0][1] if others and -others[0][0] >= 10 * n else None
        expected[word] = (forms[word], n, len(others), known[forms[word]] if forms[word] else None)
    docs = spark.createDataFrame([(t, "clash") for t in texts], "text string, word string").repartition(5)
    got = {r.word: r for r in spelling.group_variants(docs).collect()}
    assert {w: (r.form, r.n, r.n_near, r.form_n) for w, r in got.items()} == expected
    for word, r in got.items():
        while forms[word]:
            word = forms[word]
        assert r.root == word
    assert sum(r.root != r.form for r in got.values() if r.form) > 0


def test_pivots_are_the_cheapest_disjoint_pair():
    rng = random.Random(6)
    for _ in range(200):
        places = sorted(rng.sample(range(9), 4))
        costs = [rng.randint(1, 9) for _ in places]
        price = dict(zip(places, costs))
        chosen = spelling.choose_pivots(places, costs)
        pairs = [(a, b) for a in places for b in places if b - a >= 2]
        assert tuple(sorted(chosen)) in pairs and sum(price[k] for k in chosen) == min(price[a] + price[b] for a, b in pairs)


def brute_force_ranking(texts: dict, items: dict, top: int) -> set[tuple]:
    words = {k: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (t or "").translate(ASCII_LOWER)) for k, t in texts.items()}
    held = Counter(w for ws in words.values() for w in {*ws})
    n_docs, n_words = sum(bool(ws) for ws in words.values()), sum(map(len, words.values()))
    out = set()
    for item, text in items.items():
        wanted = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER))
        scores = []
        for doc, ws in words.items():
            times, m = Counter(ws), 75 + 25 * len(ws) * n_docs // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * times[t] // (1000 * times[t] + 12 * m)) for t in wanted if times[t])
            scores += [(-score, doc)] * (score > 0)
        out |= {(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:top])}
    return out


@pytest.mark.parametrize("partitions", [1, 6])
def test_ranking_matches_every_score(spark, partitions, monkeypatch):
    monkeypatch.setattr(ranked_search, "BUFFER_DOCS", 300)
    rng = random.Random(9)
    vocabulary = [made_up_word(rng) for _ in range(400)]
    texts = {k: " ".join(rng.choices(vocabulary, weights=range(1, 401), k=rng.choice([1, 5, 60, 700]))) for k in range(900)}
    texts |= {900 + k: texts[3].upper() for k in range(40)} | {950: None, 951: "", 952: " -- ", 953: "word " * 30_000, 954: "İ É \x85 x_y"}
    items = {k: " ".join(rng.choices(vocabulary, k=rng.choice([1, 8, 30]))) for k in range(30)}
    items |= {30: texts[3], 31: "word, WORD x", 32: None, 33: "", 34: "unheard of"}
    docs = spark.createDataFrame([(k, t, 1) for k, t in texts.items()], "doc_id long, text string, score int").repartition(partitions)
    index = ranked_search.build_index(docs, new_work_dir(spark, "test"))
    benchmark = spark.createDataFrame([*items.items(), (30, texts[3]), (None, "word")], "item_id long, text string")
    got = ranked_search.rank_documents(index, benchmark).collect()
    assert {tuple(r) for r in got} == brute_force_ranking(texts, items, 20) and len(got) == len({tuple(r) for r in got})


def test_bounds_are_never_below_scores(spark):
    rng = random.Random(10)
    vocabulary = [made_up_word(rng).encode() for _ in range(200)]
    texts = [b" ".join(rng.choices(vocabulary, k=rng.choice([1, 40, 400]))) for _ in range(200)]
    (doc_ids, lengths, ordered, slices, terms, n_docs), = ranked_search.index_rows(list(range(200)), texts)
    queries = ranked_search.Queries([(str(k), rng.choices(vocabulary, k=12)) for k in range(20)], dict(zip(terms, n_docs)), 200, sum(lengths))
    norms = queries.norms(lengths)
    exact = [queries.scores(t, int(m)) for t, m in zip(ordered, norms)]
    bounds = queries.bounds(slices, norms)
    assert all((bounds[:, k] >= exact[k]).all() for k in range(200))
    assert bounds.sum() < 1.5 * sum(e.sum() for e in exact)


def test_search_defines_odd_rows(spark):
    docs = spark.createDataFrame([(None, "apple pie"), (2, "apple pie"), (2, "apple pie"), (1, "pear")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "apple"), ("b", "pear")], "item_id string, text string")
    rank = lambda docs, items: sorted((r.item_id, r.rank, r.doc_id) for r in ranked_search.rank_documents(ranked_search.build_index(docs, new_work_dir(spark, "test")), items).collect())
    assert [r[1:] for r in rank(docs, items)] == [(1, 2), (2, 2), (3, None), (1, 1)]
    assert rank(docs.where("false"), items) == rank(docs, items.where("false")) == []


def test_neighbours_vote_on_held_out_rows(spark):
    rng = random.Random(2)
    rows = [(k, " ".join(made_up_word(rng) + ("###" if k % 3 == 0 else "") for _ in range(rng.randint(5, 90))), int(k % 3 != 0)) for k in range(500)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = neighbours.fit_neighbours(frame, frame.where("doc_id % 5 <> 0").select("doc_id", "quality"))
    got = neighbours.score_by_neighbours(frame.where("doc_id % 5 = 0"), model).collect()
    assert len(got) == 100 and sum(r.predicted == int(r.doc_id % 3 != 0) for r in got) >= 97


def test_neighbour_scores_match_a_plain_vote(spark):
    rng = random.Random(3)
    rows = [(k, " ".join(made_up_word(rng) for _ in range(30)), k % 2) for k in range(40)] + [(40, None, None), (41, "", None), (None, "x", None), (42, "y " * 100_000, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = neighbours.fit_neighbours(frame, frame.select("doc_id", "quality"))
    got = {r.doc_id: r.score for r in neighbours.score_by_neighbours(frame, model).collect()}
    assert len(got) == len(rows)
    for doc_id, text, _ in rows:
        vector = model.vector(text or "")
        votes = sorted(((float(v @ vector / max((vector @ vector) ** 0.5, 1e-12)), y) for v, y in zip(model.vectors, model.labels)), reverse=True)[: neighbours.NEIGHBOURS]
        weights = [max(c, 0) ** neighbours.SHARPNESS for c, _ in votes]
        assert got[doc_id] == pytest.approx(sum(w * y for w, (_, y) in zip(weights, votes)) / sum(weights), abs=1e-3)


@pytest.mark.parametrize("labels", [[], [(1, 1), (2, 1)]])
def test_neighbours_without_both_labels(spark, labels):
    docs = spark.createDataFrame([(1, "one two three"), (2, "one two three"), (3, "four")], "doc_id long, text string")
    model = neighbours.fit_neighbours(docs, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert {r.score for r in neighbours.score_by_neighbours(docs, model).collect()} == {1.0 if labels else 0.5}
    assert neighbours.score_by_neighbours(docs.where("false"), model).count() == 0
