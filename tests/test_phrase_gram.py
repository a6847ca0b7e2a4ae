"""The Gram matrix of phrase vectors, summed in the pass that makes the vectors."""

from __future__ import annotations

import numpy as np

from tessera.operators.embedding import SIFModel, gram_matrix


def test_phrase_gram_is_that_of_the_phrase_vectors(spark):
    vectors = spark.createDataFrame([("a", [1.0, 2.0]), ("b", [0.5, -1.0])], "word string, vector array<float>")
    counts = spark.createDataFrame([("a", 3), ("b", 1)], "word string, count long")
    model = SIFModel(counts, 4, 1e-3, np.zeros((0, 2)), vectors, 2)
    phrases = spark.createDataFrame([("a b",), ("b",), ("none",), (" ",)], "keyword string")
    expected = gram_matrix(model.phrase_vectors(phrases, "keyword", "keyword"), "vector", 2)
    assert np.allclose(model.phrase_gram(phrases, "keyword"), expected) and expected.any()
