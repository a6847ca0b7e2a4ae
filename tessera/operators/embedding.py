"""Smooth inverse frequency (SIF) phrase embeddings (Arora, Liang and Ma, ICLR 2017).

Fitting counts the tokens of a corpus of phrases, weights each word by
``alpha / (alpha + count / N)`` (``N`` the corpus token count; an unseen word weighs
``alpha / (alpha + 1 / (N + 1))``), averages the weighted word vectors of each phrase over its
token count, and finds the dominant directions of the *uncentred* matrix of those phrase
vectors. Embedding a phrase removes its projection on each direction.

Everything that grows with the data stays in Spark: token counts are a DataFrame, phrase
vectors are summed by a grouped aggregate, and the d x d Gram matrix is summed across
partitions. Only that d x d matrix reaches the driver, for an eigendecomposition.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import size_limit, write_and_reload
from tessera.functions.text import tokenize

DEFAULT_ALPHA = 1e-3

# Largest lexicon (words with a vector) joined by broadcast, whole or cut to the words in use;
# beyond it the token join shuffles on the word, and adaptive execution splits the partitions
# of very frequent words.
BROADCAST_LEXICON_BYTES = 256 * 1024 * 1024
# Vectors that a task works on at once.
ROWS_AT_ONCE = 2000


def word_frequencies(corpus: DataFrame, column: str = "keyword") -> DataFrame:
    """Token counts over a corpus of phrases: (word, count, total).

    Every occurrence counts, repeated tokens within a phrase included; ``total`` is the corpus
    token count and is equal on every row.
    """
    counts = (
        corpus.select(F.explode(tokenize(column)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    total = counts.agg(F.sum("count").alias("total"))
    return counts.crossJoin(F.broadcast(total))


def sif_weight(count: F.Column, total: F.Column, alpha: float) -> F.Column:
    """Weight of a word seen ``count`` times among ``total`` tokens."""
    return F.lit(alpha) / (F.lit(alpha) + count / total)


def unseen_weight(total: int, alpha: float) -> float:
    """Weight of a word that the corpus does not contain."""
    return alpha / (alpha + 1.0 / (total + 1.0))


def sif_weights(counts: DataFrame, alpha: float = DEFAULT_ALPHA) -> DataFrame:
    """(word, weight) per corpus token, plus one row with a null word for unseen words.

    ``counts`` is the output of :func:`word_frequencies`.
    """
    seen = counts.select("word", sif_weight(F.col("count"), F.col("total"), alpha).alias("weight"))
    total = counts.agg(F.sum("count").alias("total"))
    unseen = total.select(
        F.lit(None).cast("string").alias("word"),
        (F.lit(alpha) / (F.lit(alpha) + F.lit(1.0) / (F.col("total") + F.lit(1.0)))).alias("weight"),
    )
    return seen.unionByName(unseen)


GRAM_SCHEMA = "i int, row array<double>"


def gram_matrix(df: DataFrame, column: str, dim: int) -> np.ndarray:
    """Sum over rows of ``v v^T`` for the array column ``column`` (rows that are null are skipped).

    Each partition forms its partial d x d matrix with NumPy inside ``mapInArrow`` and emits it as
    d rows, which :func:`_gram_sum` adds up.
    """
    return _gram_sum(df.select(F.col(column).cast("array<double>")).mapInArrow(partial(_gram_rows, dim=dim), GRAM_SCHEMA), dim)


def _gram_rows(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[pa.RecordBatch]:
    """The sum of ``v v^T`` over the last column of the batches, as d rows (i, row)."""
    g = np.zeros((dim, dim))
    for part in _slices(batches):
        arr = part.column(part.num_columns - 1)
        x = _matrix(arr.filter(arr.is_valid()), dim)
        g += x.T @ x
    yield _numbered_rows(g, np.arange(dim), dim)


def _numbered_rows(g: np.ndarray, i: np.ndarray, dim: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(i.astype(np.int32)), _list_column(g, dim)], ["i", "row"])


def _gram_sum(parts: DataFrame, dim: int) -> np.ndarray:
    """Add up partial matrices, given as rows (i, row).

    These are dealt out by their row index and added up as they come, so the reduction is
    spread over tasks, no task holds more than one matrix however many partitions there are, and
    only the final d x d matrix is collected.
    """

    def added(batches):
        g, seen = np.zeros((dim, dim)), np.zeros(dim, bool)
        for part in _slices(batches):
            i = part.column(0).to_numpy()
            np.add.at(g, i, _matrix(part.column(1), dim))
            seen[i] = True
        yield _numbered_rows(g[seen], np.flatnonzero(seen), dim)

    g = np.zeros((dim, dim))
    for r in parts.repartition("i").mapInArrow(added, GRAM_SCHEMA).collect():
        g[r["i"]] = np.asarray(r["row"], dtype=np.float64)
    return g


def top_components(gram: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` dominant right singular vectors from a Gram matrix, as a k x d array.

    The sign of each vector is fixed so that its largest-magnitude coordinate is positive.
    """
    if k == 0:
        return np.zeros((0, gram.shape[0]))
    vals, vecs = np.linalg.eigh(gram)
    order = np.argsort(vals)[::-1][:k]
    comps = vecs[:, order].T.copy()
    for c in comps:
        j = int(np.argmax(np.abs(c)))
        if c[j] < 0:
            c *= -1.0
    return comps


@dataclass
class SIFModel:
    """A fitted embedder: word counts (a DataFrame), corpus size, alpha and components."""

    counts: DataFrame
    total: int
    alpha: float
    components: np.ndarray
    vectors: DataFrame
    dim: int
    broadcast_lexicon_bytes: int | None = field(default=None)

    @property
    def unseen(self) -> float:
        return unseen_weight(self.total, self.alpha)

    def lexicon(self) -> DataFrame:
        """(word, weight, vector) for every word that has a vector."""
        w = sif_weight(F.col("count"), F.lit(float(self.total)), self.alpha)
        lex = self.vectors.join(self.counts.select("word", "count"), "word", "left").select(
            "word",
            F.coalesce(w, F.lit(self.unseen)).alias("weight"),
            "vector",
        )
        return lex

    def _lexicon_for_join(self, words: DataFrame) -> tuple[DataFrame, bool]:
        """Lexicon rows for the tokens in ``words``, broadcast when their size allows, and whether they are.

        A lexicon that fits whole is broadcast as it is. A larger one (a pretrained model holds
        millions of words) is first cut to the distinct words the phrases use, by a semi join;
        the cut is broadcast when it fits, and only otherwise does the token join shuffle on
        the word.
        """
        row_bytes = self.dim * (4 if "float" in self.vectors.schema["vector"].dataType.simpleString() else 8) + 64
        limit = self.broadcast_lexicon_bytes
        if limit is None:
            limit = size_limit(self.vectors.sparkSession, "broadcastLexiconBytes", BROADCAST_LEXICON_BYTES)
        lex = self.lexicon()
        if self.vectors.count() * row_bytes <= limit:
            return F.broadcast(lex), True
        used = lex.join(words.select("word").distinct(), "word", "left_semi")
        if used.count() * row_bytes <= limit:
            return F.broadcast(used), True
        return used, False

    def _embedded(self, phrases: DataFrame, text: str, key: str, out: str, finish=None) -> DataFrame:
        """(key, n_tokens, out) for each phrase with tokens: its weighted mean word vector after ``finish``."""
        ktype = phrases.schema[key].dataType.simpleString()
        means = _phrase_means(self.dim, key, out, finish)
        return self._weighted_tokens(phrases, text, key).mapInArrow(means, f"{key} {ktype}, n_tokens long, {out} array<double>")

    def phrase_gram(self, phrases: DataFrame, text: str) -> np.ndarray:
        """:func:`gram_matrix` of the phrase vectors, which never leave the Python process that makes them."""
        means, dim = _phrase_means(self.dim, text, "vector", None), self.dim
        tokens = self._weighted_tokens(phrases, text, text)
        return _gram_sum(tokens.mapInArrow(lambda batches: _gram_rows(means(batches), dim), GRAM_SCHEMA), dim)

    def _weighted_tokens(self, phrases: DataFrame, text: str, key: str) -> DataFrame:
        """(key, weight, vector) for each token, those of a phrase one after the other.

        Phrases are dealt out and sorted by key before their tokens are exploded and looked up in the
        lexicon (broadcast whole or cut to the words in use when the size allows). The tokens of a
        phrase then follow each other, and one Arrow pass sums them with NumPy: no vector is
        shuffled. Only behind a lexicon too large to broadcast are the tokens brought together again.
        """
        tasks = int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        toks = phrases.select(F.col(key), tokenize(text).alias("_tokens")).filter(F.size("_tokens") > 0)
        exploded = toks.select(key, F.explode("_tokens").alias("word"))
        lexicon, whole = self._lexicon_for_join(exploded)
        if whole:
            dealt = toks.repartition(tasks, key).sortWithinPartitions(key)
            exploded = dealt.select(key, F.explode("_tokens").alias("word"))
        joined = exploded.join(lexicon, "word", "left").select(key, "weight", "vector")
        if not whole:
            joined = joined.repartition(tasks, key).sortWithinPartitions(key)
        return joined

    def phrase_vectors(self, phrases: DataFrame, text: str, key: str) -> DataFrame:
        """(key, n_tokens, vector): the weighted mean word vector of each phrase.

        ``vector`` is null for a phrase without tokens and all zeros when no token has a vector.
        ``phrases`` should hold each key once.
        """
        return self._embedded(phrases, text, key, "vector").unionByName(_without_tokens(phrases, text, key, "vector"))

    def transform(self, phrases: DataFrame, text: str, key: str, out: str = "embedding") -> DataFrame:
        """(key, out): phrase vectors with the fitted components removed; null stays null."""
        found = self._embedded(phrases, text, key, out, partial(_projected, comps=self.components, unit=False))
        return found.unionByName(_without_tokens(phrases, text, key, out)).select(key, out)

    def unit_transform(self, phrases: DataFrame, text: str, key: str, out: str = "unit") -> DataFrame:
        """(key, out): embeddings scaled to unit length, for cosine matching.

        A phrase whose embedding is null or all zeros has no direction and is dropped.
        """
        return self._embedded(phrases, text, key, out, partial(_projected, comps=self.components, unit=True)).select(key, out)

    def save(self, path: str) -> None:
        """Write word counts as Parquet and alpha, corpus size and components as JSON."""
        spark = self.counts.sparkSession
        self.counts.select("word", "count").write.mode("errorifexists").parquet(f"{path}/word_counts")
        meta = {
            "alpha": self.alpha,
            "total": int(self.total),
            "dim": int(self.dim),
            "components": self.components.tolist(),
        }
        spark.createDataFrame([(json.dumps(meta),)], "value string").coalesce(1).write.mode(
            "errorifexists"
        ).text(f"{path}/params")

    @classmethod
    def load(cls, spark: SparkSession, path: str, vectors: DataFrame) -> "SIFModel":
        """Restore a model written by :meth:`save`; word vectors are supplied again."""
        meta = json.loads(spark.read.text(f"{path}/params").first()["value"])
        counts = spark.read.parquet(f"{path}/word_counts")
        comps = np.asarray(meta["components"], dtype=np.float64).reshape(-1, meta["dim"])
        return cls(counts, meta["total"], meta["alpha"], comps, vectors, meta["dim"])


SAVED_SCHEMA = "word_frequencies map<string, bigint>, principal_components array<array<double>>"


def save_as_json(model: SIFModel, path: str) -> None:
    """Write a model as one JSON object: word_frequencies, a map from word to count, and principal_components.

    Each word has a line of its own, so that one task can write any number of them.
    """
    counts = model.counts.select("word", "count")
    first = counts.agg(F.min("word")).first()[0]
    entry = F.expr("substring(to_json(map(word, count)), 2)")  # "word":count}
    entry = F.concat(F.when(F.col("word") == first, "").otherwise(","), F.substring(entry, 1, F.length(entry) - 1))
    ends = [(0, '{"word_frequencies":{'), (2, f'}},"principal_components":{json.dumps(model.components.tolist())}}}')]
    lines = counts.select(F.lit(1).alias("part"), "word", entry.alias("value")).union(
        model.counts.sparkSession.createDataFrame(ends, "part int, value string").select("part", F.lit(""), "value")
    )
    lines.repartition(1).sortWithinPartitions("part", "word").select("value").write.mode("errorifexists").text(path)


def load_from_json(spark: SparkSession, path: str, vectors: DataFrame, work: str, alpha: float = DEFAULT_ALPHA) -> SIFModel:
    """Restore a model from a JSON object as :func:`save_as_json` describes it, in any layout of lines.

    Word vectors are supplied again, and the corpus size is the sum of the counts. The counts are kept under ``work``.
    """
    saved = spark.read.text(path, wholetext=True).select(F.from_json("value", SAVED_SCHEMA).alias("saved"))
    counts = saved.select(F.explode("saved.word_frequencies").alias("word", "count"))
    counts = write_and_reload(counts, f"{work}/restored_counts")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0))).first()[0]
    dim = _vector_dim(vectors)
    components = np.asarray(saved.select("saved.principal_components").first()[0], dtype=np.float64).reshape(-1, dim)
    return SIFModel(counts, int(total), alpha, components, vectors, dim)


def _list_column(x: np.ndarray, dim: int) -> pa.ListArray:
    offsets = pa.array(np.arange(0, len(x) * dim + 1, dim, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(x.ravel(), type=pa.float64()))


def _matrix(arr: pa.Array, dim: int) -> np.ndarray:
    return arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in slices of at most :data:`ROWS_AT_ONCE` rows, none of them empty."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(start, ROWS_AT_ONCE)


def _without_tokens(phrases: DataFrame, text: str, key: str, out: str) -> DataFrame:
    none = phrases.filter(F.size(tokenize(text)) == 0)
    return none.select(key, F.lit(0).cast("long").alias("n_tokens"), F.lit(None).cast("array<double>").alias(out))


def _phrase_means(dim: int, key: str, out: str, finish):
    """Arrow function: rows (key, weight, vector), equal keys together, to one (key, n_tokens, mean vector) per key.

    A null vector (a word without one) counts as a token and adds zeros. ``finish`` may change the
    means and say which to keep.
    """

    def finished(keys, counts, sums):
        means, keep = sums / counts[:, None], None
        if finish:
            means, keep = finish(means)
        columns = [keys, pa.array(counts)]
        if keep is not None:
            columns = [c.filter(pa.array(keep)) for c in columns]
        return pa.RecordBatch.from_arrays([*columns, _list_column(means, dim)], [key, "n_tokens", out])

    def run(batches):
        last = None  # key, count and sum of the latest phrase, whose tokens may go on in the next slice
        for part in _slices(batches):
            codes = part.column(0).dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
            starts = np.r_[0, np.flatnonzero(np.diff(codes)) + 1]
            x = np.zeros((part.num_rows, dim))
            valid = part.column(2).is_valid()
            x[valid.to_numpy(zero_copy_only=False)] = _matrix(part.column(2).filter(valid), dim)
            x *= part.column(1).fill_null(0.0).to_numpy(zero_copy_only=False)[:, None]
            keys, sums = part.column(0).take(pa.array(starts)), np.add.reduceat(x, starts, axis=0)
            counts = np.diff(np.r_[starts, part.num_rows]).astype(np.int64)
            if last and last[0][0].as_py() == keys[0].as_py():
                counts[0] += last[1][0]
                sums[0] += last[2][0]
            elif last:
                yield finished(*last)
            if len(keys) > 1:
                yield finished(keys[:-1], counts[:-1], sums[:-1])
            last = keys[-1:], counts[-1:], sums[-1:].copy()
        if last:
            yield finished(*last)

    return run


#: A vector shorter than this share of its length before a projection counts as zero.
ROUNDING = 1e-6


def _projected(x: np.ndarray, comps: np.ndarray, unit: bool) -> tuple[np.ndarray, np.ndarray | None]:
    """Rows minus their projections on the components; with ``unit``, only those with a direction, at
    unit length, and which these are."""
    before = np.linalg.norm(x, axis=1)
    if comps.size:
        x = x - (x @ comps.T) @ comps
    if not unit:
        return x, None
    n = np.linalg.norm(x, axis=1)
    keep = n > ROUNDING * before
    return x[keep] / n[keep, None], keep


def project_out(df: DataFrame, key: str, column: str, components: np.ndarray, out: str,
                unit: bool) -> DataFrame:
    """(key, out): each vector minus its projection on every component, optionally unit-scaled.

    The arithmetic runs in NumPy on slices of Arrow batches (one matrix product each), so the
    cost per row is linear in the dimension; the components are a small k x d array carried in
    the task closure. With ``unit`` set, rows of which only rounding noise is left are dropped; otherwise a null
    vector stays null.
    """
    comps = np.asarray(components, dtype=np.float64)
    ktype = df.schema[key].dataType.simpleString()
    list_type = pa.list_(pa.float64())

    def run(batches):
        for part in _slices(batches):
            keys, arr = part.column(0), part.column(1)
            valid = arr.is_valid()
            vkeys, varr = keys.filter(valid), arr.filter(valid)
            if len(varr):
                x, keep = _projected(_matrix(varr, len(varr[0])), comps, unit)
                if keep is not None:
                    vkeys = vkeys.filter(pa.array(keep))
                yield pa.RecordBatch.from_arrays([vkeys, _list_column(x, x.shape[1])], [key, out])
            if not unit and len(varr) < len(arr):
                nkeys = keys.filter(pc.invert(valid))
                yield pa.RecordBatch.from_arrays([nkeys, pa.nulls(len(nkeys), type=list_type)], [key, out])

    src = df.select(F.col(key), F.col(column).cast("array<double>"))
    return src.mapInArrow(run, f"{key} {ktype}, {out} array<double>")


class SIFEstimator:
    """Fits a :class:`SIFModel` on a corpus of phrases.

    ``sample_size`` optionally caps the phrases used for the components (counts always use the
    whole corpus); the sample is drawn by a seeded hash.
    """

    def __init__(self, alpha: float = DEFAULT_ALPHA, n_components: int = 1,
                 sample_size: int | None = None, seed: int = 0):
        self.alpha = alpha
        self.n_components = n_components
        self.sample_size = sample_size
        self.seed = seed

    def fit(self, corpus: DataFrame, vectors: DataFrame, column: str = "keyword",
            counts_path: str | None = None) -> SIFModel:
        """Fit on the phrases in ``column`` of ``corpus`` (expected distinct).

        ``counts_path``, when given, receives the word counts as Parquet and the model reads
        them back from there, so later stages do not recompute the corpus scan.
        """
        counts = word_frequencies(corpus, column).select("word", "count")
        if counts_path:
            counts.write.mode("errorifexists").parquet(counts_path)
            counts = corpus.sparkSession.read.parquet(counts_path)
        total = counts.agg(F.sum("count")).first()[0] or 0
        dim = _vector_dim(vectors)
        model = SIFModel(counts, int(total), self.alpha, np.zeros((0, dim)), vectors, dim)
        if self.n_components > 0:
            fit_on = corpus.select(column).filter(F.col(column).isNotNull())
            if self.sample_size is not None:
                from tessera.operators.keywords import sample_keywords

                fit_on = sample_keywords(fit_on, self.sample_size, self.seed, column)
            model.components = top_components(model.phrase_gram(fit_on, column), self.n_components)
        return model


def _vector_dim(vectors: DataFrame) -> int:
    row = vectors.select(F.size("vector").alias("d")).first()
    if row is None:
        raise ValueError("the word-vector table is empty")
    return int(row["d"])
