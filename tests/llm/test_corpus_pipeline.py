"""The pipeline over a small table: what each stage removes, and columns that are none of its business.

The texts are made up; the credential is a run of letters.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

import corpus_pipeline

#: Names that the operators use inside.
CLASHING = ["_id", "_hash", "_text_hash", "_spans", "text_hash", "owner", "spans", "id", "kept", "digest", "set_hash", "component_id", "start", "html"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    sentence = lambda words=12: " ".join(f"word{rng.randrange(99999)}" for _ in range(words)) + "."
    page = lambda: " ".join(sentence() for _ in range(8))
    first, shared = page(), sentence(40)
    return {
        1: first,
        2: first,
        3: first.replace("word", "Word", 1),
        4: "too short",
        5: " ".join(["the same again"] * 30),
        6: f"{page()} {shared}",
        7: f"{page()} {shared}",
        8: f"{page()} password=abcdefghij {page()}",
        9: None,
        10: "",
    }


def test_stages_remove_what_they_should_and_keep_all_columns(spark, scratch, texts):
    rows = [(i, text, len(text or ""), *([str(i)] * len(CLASHING))) for i, text in texts.items()]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, n_chars long, {', '.join(f'`{c}` string' for c in CLASHING)}")
    columns, left = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == columns
        found = docs.collect()
        assert all(r[c] == str(r.doc_id) for r in found for c in CLASHING)
        left[name] = {r.doc_id: r.text for r in found}
        assert all(r.n_chars == len(r.text) for r in found)
    assert left["quality"].keys() == {1, 2, 3, 6, 7, 8}
    assert left["near_duplicates"].keys() == {1, 6, 7, 8}
    assert left["passages"] == {**left["near_duplicates"], 7: texts[7][: -len(texts[6].rsplit(". ", 1)[1])]}
    assert left["secrets"][8] == texts[8].replace("password=abcdefghij", "[secret]")


def test_the_whole_run_packs_what_is_left(spark, scratch, texts):
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert {r.doc_id for r in pieces} == {1, 6, 7, 8}
    for r in pieces:
        assert r.length & (r.length - 1) == 0
        if "token_ids" in r:
            assert r.ids_crc32 == zlib.crc32(np.array(r.token_ids, "<u4"))


def test_an_empty_table(spark, scratch):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
