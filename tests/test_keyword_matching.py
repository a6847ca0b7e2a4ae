"""Keyword embedding and matching against a direct NumPy statement of the definitions."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tests import sif_brute_force as bf


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sf_small(request, data_root):
    """The smallest tables, and the small tables with nulls, repeated rows and repeated keys."""
    import os

    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def small_tables(sf_small):
    facts = pd.read_parquet(f"{sf_small}/keyword_rows.parquet")
    vectors = pd.read_parquet(f"{sf_small}/word_vectors.parquet")
    taxonomy = pd.read_parquet(f"{sf_small}/taxonomy.parquet")
    return facts, vectors, taxonomy


@pytest.fixture(scope="module")
def expected_model(small_tables):
    facts, vectors, _ = small_tables
    return bf.Sif(bf.german_keywords(facts), vectors)


def test_components_match_numpy(spark, sf_small, expected_model):
    from tessera.plans import keyword_jobs as kj

    got = kj.principal_components(spark, sf_small).toPandas().sort_values("dim")
    assert list(got["dim"]) == list(range(expected_model.dim))
    np.testing.assert_allclose(got["value"].to_numpy(), expected_model.components[0], atol=1e-9)


def test_word_frequencies_and_weights(spark, sf_small, expected_model):
    from tessera.plans import keyword_jobs as kj

    freq = kj.word_frequencies(spark, sf_small).toPandas()
    assert dict(zip(freq["word"], freq["count"])) == dict(expected_model.counts)
    assert set(freq["total"]) == {expected_model.total}
    w = kj.sif_weights(spark, sf_small).toPandas()
    seen = w[w["word"].notna()]
    for word, weight in zip(seen["word"], seen["weight"]):
        assert weight == pytest.approx(expected_model.weight(word), rel=1e-12)
    unseen = w[w["word"].isna()]["weight"].tolist()
    assert unseen == [pytest.approx(expected_model.weight("\u0001no-such-word"), rel=1e-12)]


def test_top_categories_match_brute_force(spark, sf_small, small_tables, expected_model):
    from tessera.plans import keyword_jobs as kj

    facts, _, taxonomy = small_tables
    want = bf.top_categories(expected_model, bf.german_keywords(facts), taxonomy)
    got = kj.top_categories_per_keyword(spark, sf_small).toPandas()
    key = ["keyword", "rank"]
    want = want.sort_values(key).reset_index(drop=True)
    got = got.sort_values(key).reset_index(drop=True)
    assert len(got) == len(want)
    assert list(got["category_id"]) == list(want["category_id"])
    np.testing.assert_allclose(got["distance"], want["distance"], atol=1e-9)


def test_phrase_embeddings_match(spark, sf_small, small_tables, expected_model):
    from tessera.plans import keyword_jobs as kj

    facts, _, _ = small_tables
    got = kj.phrase_embeddings(spark, sf_small).toPandas()
    keywords = bf.german_keywords(facts)
    assert sorted(got["keyword"]) == keywords
    for k, e in zip(got["keyword"], got["embedding"]):
        want = expected_model.embed(k)
        if want is None:
            assert e is None
        else:
            np.testing.assert_allclose(np.asarray(e), want, atol=1e-10)


def test_phrase_vectors_same_for_every_lexicon_plan(spark, sf_small):
    """Broadcasting the whole lexicon, only the words in use, or shuffling gives one result."""
    from pyspark.sql import functions as F

    from tessera.context import read_table, run_folder
    from tessera.operators import keywords as kw
    from tessera.plans import keyword_jobs as kj

    facts = read_table(spark, sf_small, "keyword_rows")
    vectors = read_table(spark, sf_small, "word_vectors")
    corpus = kw.distinct_keywords(facts, kj.COUNTRY)
    model = kj.fit_embedder(corpus, vectors, run_folder(spark, "lexicon-plans"))
    dim = model.dim
    tokens = corpus.select(F.explode(F.split("keyword", r"\s+")).alias("w")).distinct()
    used = vectors.join(tokens.withColumnRenamed("w", "word"), "word", "left_semi").count()
    assert 0 < used < vectors.count()

    def vectors_with(limit_bytes):
        model.broadcast_lexicon_bytes = limit_bytes
        rows = model.phrase_vectors(corpus, "keyword", "keyword").collect()
        return {r["keyword"]: (r["n_tokens"], r["vector"]) for r in rows}

    whole = vectors_with(10**12)
    cut = vectors_with(used * (dim * 8 + 64))
    shuffled = vectors_with(0)
    assert whole.keys() == cut.keys() == shuffled.keys()
    for k, (n, v) in whole.items():
        for other in (cut, shuffled):
            assert other[k][0] == n
            if v is None:
                assert other[k][1] is None
            else:
                np.testing.assert_allclose(other[k][1], v, atol=1e-12)


def _shuffled_columns(df, capsys):
    """The columns that each exchange of the plan sends."""
    df.explain("formatted")
    return [part.split("\n")[1] for part in capsys.readouterr().out.split("\n\n") if ") Exchange" in part.split("\n")[0]]


def test_no_vector_is_shuffled_to_embed_phrases(spark, capsys):
    """Phrases are made up; one has more tokens than a task looks at once."""
    from tessera.operators.embedding import ROWS_AT_ONCE, SIFModel

    vectors = spark.createDataFrame([("red", [1.0, 0.0]), ("shoe", [0.0, 2.0])], "word string, vector array<float>")
    counts = spark.createDataFrame([("red", 1), ("shoe", 1)], "word string, count long")
    model = SIFModel(counts, 2, 1.0, np.zeros((0, 2)), vectors, 2)
    long = " ".join(["red", "shoe"] * ROWS_AT_ONCE)
    phrases = spark.createDataFrame([("red shoe",), (long,), ("unknown",), (" ",)], "keyword string")
    found = model.phrase_vectors(phrases, "keyword", "keyword")
    sent = _shuffled_columns(found, capsys)
    assert sent and all("_tokens" in columns for columns in sent if "keyword" in columns)
    rows = {r["keyword"]: (r["n_tokens"], r["vector"]) for r in found.collect()}
    weight = 1 / 1.5
    assert rows.pop(" ") == (0, None)
    assert rows.pop("unknown") == (1, [0.0, 0.0])
    for phrase, (n, vector) in rows.items():
        assert n == len(phrase.split())
        np.testing.assert_allclose(vector, [weight / 2, weight])
