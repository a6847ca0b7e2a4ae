"""Ranked search against scores worked out for every document, on made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tessera.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def brute_force(documents, items, best):
    counts = {i: Counter(terms(text)) for i, text in enumerate(documents)}
    holding = Counter(t for c in counts.values() for t in c)
    number, length = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    expected = set()
    for item, text in enumerate(items):
        scores = []
        for i, c in counts.items():
            m = 50 + 50 * c.total() * number // length
            score = 0
            for t in set(terms(text)) & set(c):
                score += math.floor(1000 * math.log((2 * number + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
            scores += [(-score, i)] * (score > 0)
        expected |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:best], 1)}
    return expected


@pytest.mark.parametrize("at_once", [4096, 3])
def test_best_documents_equal_brute_force(spark, scratch, monkeypatch, at_once):
    monkeypatch.setattr(search, "BLOCK_ITEMS", at_once)
    rng = random.Random(1)
    words = [f"w{i}" for i in range(60)] + ["Straße", "ÉTÉ", "été", "a_b", "x--Y", "12"]
    draw = lambda longest: " ".join(words[int(len(words) * rng.random() ** 2)] for _ in range(rng.randrange(longest)))
    documents = [None, "", "-- !", "w1 " * 5000, *(draw(rng.choice([5, 40, 300])) for _ in range(500)), *["w3 w40 w41"] * 90]
    items = [*(draw(12) for _ in range(20)), None, "", "unheard", "W40 w40", "w3, w40; w41"]
    rows = spark.createDataFrame(list(enumerate(documents)), "doc_id long, text string").withColumnRenamed("text", "Text")
    wanted = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    # The second time, the index holds the wanted terms only.
    index = search.build_index(rows, scratch, wanted if at_once == 3 else None)
    found = search.search(index, wanted, best=10)
    assert {tuple(r) for r in found.collect()} == brute_force(documents, items, 10)


def test_repeated_ids_and_rows_without_one(spark, scratch):
    rows = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (None, "a", 0), (2, "c", 0), (3, "c", 0)], "doc_id long, text string, terms int")
    items = spark.createDataFrame([(7, "a"), (7, "b a"), (None, "a")], "item_id long, text string")
    found = search.search(search.build_index(rows, scratch), items).collect()
    assert [(r.item_id, r["rank"], r.doc_id) for r in found] == [(7, 1, 1), (7, 2, 1)]
    assert found[0].score == found[1].score


def test_empty_tables(spark, scratch):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.search(search.build_index(none, f"{scratch}/a"), items).count() == 0
    some = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert search.search(search.build_index(some, f"{scratch}/b"), items.limit(0)).count() == 0
