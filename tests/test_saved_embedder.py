"""An embedder saved as one JSON object and restored from it, against sums written out in plain Python."""

from __future__ import annotations

import json
from pathlib import Path

import numpy as np

from tessera.operators.embedding import SIFEstimator, load_from_json, save_as_json
from tessera.plans.keyword_jobs import categorize_with

VECTORS = {"red": [1.0, 0.2, 0.0], "shoe": [0.1, 1.0, 0.3], "desk": [0.0, 0.4, 1.0], "garden": [0.7, 0.1, 0.9], 'a"b\\': [1.0, 1.0, 1.0]}


def fitted(spark, scratch):
    corpus = spark.createDataFrame([("red shoe",), ("red desk",), ("shoe",), ('a"b\\ é',)], "keyword string")
    vectors = spark.createDataFrame(list(VECTORS.items()), "word string, vector array<float>")
    return SIFEstimator().fit(corpus, vectors, counts_path=f"{scratch}/counts"), vectors


def saved(path):
    files = [p for p in Path(path.removeprefix("file:")).iterdir() if p.name.startswith("part-")]
    return json.loads("".join(p.read_text() for p in files))


def test_the_file_is_one_object_and_any_layout_is_read(spark, scratch):
    model, vectors = fitted(spark, scratch)
    save_as_json(model, f"{scratch}/model.json")
    data = saved(f"{scratch}/model.json")
    assert data["word_frequencies"] == {"red": 2, "shoe": 2, "desk": 1, 'a"b\\': 1, "é": 1}
    assert data["principal_components"] == model.components.tolist()
    data["word_frequencies"].update({f"word{i}": 1 for i in range(20_000)})
    spark.createDataFrame([(json.dumps(data),)], "value string").write.text(f"{scratch}/line.json")
    restored = load_from_json(spark, f"{scratch}/line.json", vectors, scratch)
    assert restored.total == 20_007 and restored.counts.count() == 20_005


def test_keywords_are_categorised_from_the_file_alone(spark, scratch):
    model, vectors = fitted(spark, scratch)
    save_as_json(model, f"{scratch}/model.json")
    data = saved(f"{scratch}/model.json")
    total, component = sum(data["word_frequencies"].values()), np.array(data["principal_components"][0])

    def unit(phrase):
        words = phrase.lower().split()
        shares = [data["word_frequencies"][w] / total if w in data["word_frequencies"] else 1 / (total + 1) for w in words]
        weights = [0.001 / (0.001 + share) for share in shares]
        v = sum(a * np.float32(VECTORS.get(w, [0, 0, 0])).astype(float) for a, w in zip(weights, words, strict=True)) / len(words)
        v = v - (v @ component) * component
        return v / np.linalg.norm(v)

    categories = {"1": "Red", "2": "Shoe", "3": "Desk & Garden", "4": "Garden"}
    taxonomy = spark.createDataFrame(list(categories.items()), "category_id string, category string")
    columns = ", ".join(f"c{i} string" for i in range(1, 20))
    facts = lambda *keywords: spark.createDataFrame([("f", i, *["DE" if c == 9 else k if c == 15 else "" for c in range(1, 20)]) for i, k in enumerate(keywords)], f"file_name string, line_no bigint, {columns}")
    found = {}
    for n, keywords in enumerate([("Red shoe", "garden desk", "garden desk"), ("garden desk",)]):
        restored = load_from_json(spark, f"{scratch}/model.json", vectors, f"{scratch}/{n}")
        found[n] = {(r.keyword, r["rank"]): (r.category_id, round(r.distance, 6)) for r in categorize_with(restored, facts(*keywords), taxonomy, f"{scratch}/{n}").collect()}
    for keyword in ("Red shoe", "garden desk"):
        near = sorted((round(1 - unit(keyword) @ unit(c.replace("&", " ")), 6), i) for i, c in categories.items())[:3]
        assert [found[0][keyword, rank] for rank in (1, 2, 3)] == [(i, d) for d, i in near]
    assert found[1] == {k: v for k, v in found[0].items() if k[0] == "garden desk"}
