"""Toxicity scores from a support vector machine with a subsequence string kernel.

Words are compared by the character subsequences that they share. A subsequence may skip
characters, at a price for each, so an insult still matches with letters inserted or other
endings ("idxiot", "i.d.i.o.t", "i d i o t"). The kernel's features are enumerated rather than summed by
dynamic programming: with gaps bounded, a word has a few for each character.

Training chooses landmark words and maps sentences into the space that the landmarks span (the
Nyström approximation). There a linear machine is trained on sentences, labelled as their
documents are. Its weights fold back into one weight for each subsequence of a landmark, so scoring costs
a table look-up for each feature of each different word. A logistic curve over a text's highest word and
sentence values turns them into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.pieces import NUMBER, SPACE, WHITE, code_point_classes
from tessera.llm.text_arrays import mix, ranges, runs, span_hashes

#: Characters of a subsequence, the most it may skip, and the price of each one skipped.
LENGTH, SKIPPED, PRICE = 4, 2, 0.6
#: Slots of the table of weights (a power of two), by the subsequences' hashes.
SLOTS = 1 << 20
#: Labelled documents that training takes at most, chosen by a hash of their ids.
TRAINING_DOCUMENTS = 3000
#: Longer texts are scored but never trained on, so that the driver holds a bounded number of characters.
TRAINING_CHARACTERS = 30_000
#: Landmark words: those most tied to toxic texts, and frequent ones to tell them from.
TIED_LANDMARKS, COMMON_LANDMARKS = 120, 24
#: Characters of text that training works on at once.
_PART = 500_000
_SHAPES = [(0, *s) for s in combinations(range(1, LENGTH + SKIPPED), LENGTH - 1)]
_EDGE = 1  # marks a word's beginning and end


class Units(NamedTuple):
    """Words of some texts: their distinct forms (hash, letters, bounds), and each word's form, sentence and text."""

    names: np.ndarray
    letters: np.ndarray
    bounds: np.ndarray
    form: np.ndarray
    sentence: np.ndarray
    text: np.ndarray


class ToxicityModel(NamedTuple):
    """weights: by subsequence slot; curve: of the logistic (bias, then a factor for each text feature)."""

    weights: np.ndarray
    curve: np.ndarray


def units(texts: list[str | None]) -> Units:
    """Lower-cased letters and digits of each word; single characters in a row form one word."""
    lowered = [(text or "").lower() for text in texts]
    points = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.array([len(text) + 1 for text in lowered])
    classes = code_point_classes()[points]
    white = (classes == SPACE) | (classes == WHITE)
    starts = np.flatnonzero(~white & np.append(True, white[:-1]))
    ends = np.flatnonzero(~white & np.append(white[1:], True)) + 1
    single = ends - starts == 1
    owner = np.repeat(np.arange(len(texts)), sizes)
    new = ~(single & np.append(False, single[:-1]) & np.append(False, owner[starts[1:]] == owner[starts[:-1]]))[: len(starts)]
    breaks = np.isin(points, [ord(c) for c in "\n.!?"]).cumsum()
    word = np.zeros(len(points), np.int64)
    word[starts[new]] = 1
    word = word.cumsum() - 1
    spoken = classes <= NUMBER
    letters, word = points[spoken].astype(np.int64), word[spoken]
    begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))[: len(word)]
    stops = np.append(begins[1:], len(word))[: len(begins)]
    at = starts[new][word[begins]]
    names, first, form = np.unique(span_hashes(letters, begins, stops), return_index=True, return_inverse=True)
    lengths = stops[first] - begins[first] + 2
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    marked = np.full(bounds[-1], _EDGE)
    marked[ranges(bounds[:-1] + 1, lengths - 2)] = letters[ranges(begins[first], lengths - 2)]
    return Units(names, marked, bounds, form, breaks[at], owner[at])


def subsequences(letters: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to skip: (forms, slots of the subsequences, their weight in the kernel)."""
    forms = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    left = bounds[1:][forms] - np.arange(len(letters))
    for shape in _SHAPES:
        at = np.flatnonzero(left > shape[-1])
        key = np.zeros(len(at), np.uint64)
        for i in shape:
            key = key * np.uint64(0x100000001B3) + letters[at + i].astype(np.uint64)
        yield forms[at], (mix(key) & np.uint64(SLOTS - 1)).astype(np.int64), PRICE ** (shape[-1] - LENGTH + 1)


def word_values(letters: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each form's inner product with weights, by the form's own length in the kernel's space."""
    n = len(bounds) - 1
    total, norm = np.zeros(n), np.full(n, 1e-9)
    for forms, slots, weight in subsequences(letters, bounds):
        total += weight * np.bincount(forms, weights[slots], n)
        norm += weight * weight * np.bincount(forms, minlength=n)
    return total / np.sqrt(norm)


def _text_features(found: Units, values: np.ndarray, n_texts: int) -> np.ndarray:
    """For each text: its highest and second-highest word value, and its highest sentence sum
    by the square root of the sentence's words, so that length alone says nothing."""
    features = np.zeros((n_texts, 3))
    if len(found.form):
        of_words = values[found.form]
        order = np.lexsort((-of_words, found.text))
        texts = found.text[order]
        first = np.flatnonzero(np.append(True, texts[1:] != texts[:-1]))
        features[texts[first], 0] = of_words[order][first]
        second = first[np.diff(np.append(first, len(order))) > 1] + 1
        features[texts[second], 1] = of_words[order][second]
        starts = np.flatnonzero(np.append(True, (found.sentence[1:] != found.sentence[:-1]) | (found.text[1:] != found.text[:-1])))
        np.maximum.at(features[:, 2], found.text[starts], np.add.reduceat(np.maximum(of_words, 0), starts) / np.sqrt(np.diff(np.append(starts, len(of_words)))))
    return features


def _fit_linear(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float, logistic: bool = False) -> np.ndarray:
    """Weights of a machine with squared hinge or logistic loss, bias last, by Newton steps. y is 1 or -1."""
    x = np.column_stack((x, np.ones(len(x))))
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    ridge[-1, -1] = 1e-6
    for _ in range(25):
        margin = y * (x @ w)
        if logistic:
            p = 1 / (1 + np.exp(np.clip(margin, -30, 30)))
            slope, curve = -weight * y * p, weight * p * (1 - p)
        else:
            short = np.maximum(0, 1 - margin)
            slope, curve = -weight * y * short, weight * (short > 0)
        step = np.linalg.solve((x * curve[:, None]).T @ x + ridge + 1e-9 * np.eye(len(w)), x.T @ slope + ridge @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(texts: list[str | None], toxic: np.ndarray) -> ToxicityModel:
    """A model from labelled texts; toxic is 1 or 0 for each. With one label only, every score is that label's share."""
    n, share = len(texts), float(np.mean(toxic)) if len(texts) else 0.0
    flat = np.array([np.log((share * n + 0.5) / (n - share * n + 0.5)), 0, 0, 0])
    ends = np.cumsum([len(text or "") for text in texts]) // _PART
    parts = np.split(np.arange(n), np.flatnonzero(np.diff(ends)) + 1) if n else []
    letters, bounds = _landmarks(texts, toxic, parts)
    if share in (0.0, 1.0) or len(bounds) < 2:
        return ToxicityModel(np.zeros(SLOTS), flat)
    used, to_space = _landmark_space(letters, bounds)
    sums, owners = [], []
    for part in parts:
        found = units([texts[i] for i in part])
        starts = np.flatnonzero(np.append(True, (np.diff(found.sentence) != 0) | (np.diff(found.text) != 0)))[: len(found.form)]
        sums.append(_sentence_sums(found, starts, used, to_space))
        owners.append(part[found.text[starts]])
    y = np.where(toxic[np.concatenate(owners)] > 0, 1.0, -1.0)
    balance = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1)) * len(y)
    machine = _fit_linear(np.concatenate(sums), y, balance, 10.0)
    table = np.zeros(SLOTS)
    table[used] = machine[:-1] @ to_space
    features = np.concatenate([_features([texts[i] for i in part], table) for part in parts])
    curve = _fit_linear(features, np.where(toxic > 0, 1.0, -1.0), 1.0 + (toxic > 0), 0.01, logistic=True)
    return ToxicityModel(table, np.roll(curve, 1))


def _landmarks(texts: list[str | None], toxic: np.ndarray, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """(letters, bounds) of the words most tied to toxic texts and of the most frequent ones."""
    names, counts = [], []
    for part in parts:
        found = units([texts[i] for i in part])
        n_forms = max(len(found.names), 1)
        seen = np.unique(found.text * n_forms + found.form)
        of_toxic = np.bincount(seen % n_forms, toxic[part][seen // n_forms], len(found.names))
        names.append(found.names)
        counts.append(np.column_stack((of_toxic, np.bincount(seen % n_forms, minlength=len(found.names)))))
    if not names:
        return np.zeros(0, np.int64), np.zeros(1, np.int64)
    forms, inverse = np.unique(np.concatenate(names), return_inverse=True)
    in_toxic, in_all = (np.bincount(inverse, c, len(forms)) for c in np.concatenate(counts).T)
    share = toxic.mean()
    tied = (in_toxic - share * in_all) / np.sqrt(share * (1 - share) * in_all + 1)
    wanted = forms[np.union1d(np.argsort(-tied, kind="stable")[:TIED_LANDMARKS], np.argsort(-in_all, kind="stable")[:COMMON_LANDMARKS])]
    letters = []
    for part in parts:
        found = units([texts[i] for i in part])
        new = np.flatnonzero(np.isin(found.names, wanted))
        letters += [found.letters[found.bounds[i] : found.bounds[i + 1]] for i in new]
        wanted = np.setdiff1d(wanted, found.names[new])
    return np.concatenate(letters or [np.zeros(0, np.int64)]), np.concatenate(([0], np.cumsum([len(x) for x in letters], dtype=np.int64)))


def _landmark_space(letters: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(slots of the landmarks' subsequences, map from these to coordinates in the landmarks' span)."""
    n = len(bounds) - 1
    entries = [(forms, slots, np.full(len(forms), weight)) for forms, slots, weight in subsequences(letters, bounds)]
    rows, slots, weights = (np.concatenate(x) for x in zip(*entries, strict=True))
    weights = weights / np.sqrt(np.bincount(rows, weights * weights, n) + 1e-9)[rows]
    used, columns = np.unique(slots, return_inverse=True)
    basis = np.zeros((n, len(used)))
    np.add.at(basis, (rows, columns), weights)
    values, vectors = np.linalg.eigh(basis @ basis.T)
    keep = values > 1e-3 * values[-1]
    return used, (vectors[:, keep] / np.sqrt(values[keep])).T @ basis


def _sentence_sums(found: Units, starts: np.ndarray, used: np.ndarray, to_space: np.ndarray) -> np.ndarray:
    """Each sentence's coordinates: the sum of its words', each word scaled to length one in the kernel's space."""
    n = len(found.names)
    norm, entries = np.full(n, 1e-9), []
    for forms, slots, weight in subsequences(found.letters, found.bounds):
        norm += weight * weight * np.bincount(forms, minlength=n)
        column = np.minimum(np.searchsorted(used, slots), len(used) - 1)
        known = used[column] == slots
        entries.append((forms[known], column[known], np.full(known.sum(), weight)))
    forms, columns, weights = (np.concatenate(x) for x in zip(*entries, strict=True))
    weights /= np.sqrt(norm)[forms]
    sums = np.empty((len(starts), len(to_space)))
    for i, axis in enumerate(to_space):
        of_forms = np.bincount(forms, weights * axis[columns], n)
        sums[:, i] = np.add.reduceat(of_forms[found.form], starts) if len(starts) else 0
    return sums


def _features(texts: list[str | None], weights: np.ndarray) -> np.ndarray:
    found = units(texts)
    return _text_features(found, word_values(found.letters, found.bounds, weights), len(texts))


def score(texts: list[str | None], model: ToxicityModel) -> np.ndarray:
    """The probability that each text is labelled toxic."""
    features = _features(texts, model.weights)
    return 1 / (1 + np.exp(-np.clip(model.curve[0] + features @ model.curve[1:], -30, 30)))


def held_out(id_column: str = "doc_id") -> Column:
    """Documents whose labels are never learned from: a third, by the CRC-32 of the id as text."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))


def train_on(documents: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on at most TRAINING_DOCUMENTS labelled documents that are not held out.

    documents has doc_id and text, labels doc_id and toxic. Rows without text or label are left out,
    and so are texts of more than TRAINING_CHARACTERS characters. Repeated rows count once.
    """
    known = labels.where(~held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic").distinct()
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(TRAINING_DOCUMENTS)
    short = documents.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARACTERS)
    rows = short.join(F.broadcast(known), "doc_id").distinct().limit(2 * TRAINING_DOCUMENTS)
    rows = sorted(rows.select("doc_id", "text", "toxic").collect())
    return train([r.text for r in rows], np.array([r.toxic for r in rows], float))


def score_documents(documents: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """Each document's doc_id, held_out, score (0 to 1) and predicted: 1 from the threshold on, else 0.

    Null and empty texts get the score of a text without words.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    rows = documents.select("doc_id", held_out().alias("held_out"), "text")
    schema = f"doc_id {rows.schema[0].dataType.simpleString()}, held_out boolean, score double, predicted int"
    return rows.mapInArrow(partial(_scored, shared=shared, threshold=threshold), schema)


def _scored(batches: Iterator[pa.RecordBatch], shared: object, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in runs(batch, "text"):
            scores = score(run.column("text").to_pylist(), shared.value)
            predicted = pa.array((scores >= threshold).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [run.column("doc_id"), run.column("held_out"), pa.array(scores), predicted],
                ["doc_id", "held_out", "score", "predicted"],
            )
