"""Quality rules on how much a text repeats itself, from a suffix array over its words.

All texts of a run share one suffix array, in which a suffix ends with its text. Neighbours in
the array give the longest common prefixes, and these give, for each word, the longest passage
that begins there and occurs again in the same text. These passages are the maximal repeated
substrings and their suffixes, so their union is the repeated part of the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm import text_arrays as ta

#: Characters that pile up in junk.
SYMBOLS = np.zeros(256, bool)
SYMBOLS[[ord(c) for c in "#*$%&|<>"]] = True
#: Words of a window that counts as repeated in the base rule, and of a passage in the limits.
WINDOW_WORDS = 5


class RepeatLimits(NamedTuple):
    """A text is rejected if it repeats more of itself than this.

    Only passages of passage_words words or more count. The shares were chosen on texts labelled good or
    bad that pass the base rule: beyond them, the part of bad texts is almost three times that of all.
    """

    passage_words: int = 8
    #: Share of the text's words inside repeated passages.
    covered: float = 0.1
    #: Length of the longest repeated passage as a share of the text's words. Occurrences that overlap, as in
    #: the same few words over and over, reach this before they cover much.
    longest: float = 0.05


def rate_repetition(
    documents: DataFrame, limits: RepeatLimits = RepeatLimits(), *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """One row for each document: id, counts, base_failed and kept.

    n_words; word_chars, the code points in words; n_symbols; n_dup_lines, lines with a word that
    equal an earlier line; n_repeat_words, words in five-word windows that the text has more than
    once; covered_words and longest_repeat, of repeated passages. base_failed marks texts under
    ten words or with more than a fifth of their words in repeated windows. kept is false for
    those and for texts beyond the limits. A null or empty text has counts of 0 and fails.
    """
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    schema = (
        f"id {rows.schema[0].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, base_failed boolean, kept boolean, covered_words long, longest_repeat long"
    )
    return rows.mapInArrow(partial(_rated, limits=limits), schema).withColumnRenamed("id", id_column)


def repeat_lengths(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each place, the length of the longest passage from there that its text has twice or more.

    bounds are the places where texts begin, and the end. Equal symbols of two texts must differ.
    """
    n = len(symbols)
    if not n:
        return np.zeros(0, np.int64)
    ends = np.repeat(bounds[1:], np.diff(bounds))
    # A rank is the place of a suffix's group in the order so far; each level doubles the words
    # that it rests on, and only suffixes that still share a group are sorted again.
    _, groups, sizes = np.unique(symbols, return_inverse=True, return_counts=True)
    rank = (np.cumsum(sizes) - sizes)[groups]
    levels, width = [], 1
    while True:
        levels.append(np.append(rank, -1))
        shared = np.flatnonzero(np.bincount(rank, minlength=n)[rank] > 1)
        if not len(shared):
            break
        then = shared + width
        second = np.where(then < ends[shared], rank[np.minimum(then, n - 1)] + 1, 0)
        order = np.lexsort((second, rank[shared]))
        first, second = rank[shared][order], second[order]
        place = np.arange(len(order))
        new_group = np.append(True, first[1:] != first[:-1])
        new = new_group | np.append(True, second[1:] != second[:-1])
        rank = rank.copy()
        rank[shared[order]] = first + np.maximum.accumulate(place * new) - np.maximum.accumulate(place * new_group)
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    left, right = suffixes[:-1], suffixes[1:]
    common = np.zeros(n - 1, np.int64)
    near = np.flatnonzero(levels[0][left] == levels[0][right])
    for i in range(len(levels) - 1, -1, -1):
        at = common[near]
        common[near] += (levels[i][left[near] + at] == levels[i][right[near] + at]).astype(np.int64) << i
    longest = np.zeros(n, np.int64)
    longest[left] = common
    longest[right] = np.maximum(longest[right], common)
    return longest


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Which places lie in a repeated passage of at least this length."""
    starts = np.flatnonzero(lengths >= least)
    change = np.bincount(starts, minlength=len(lengths) + 1)
    change -= np.bincount(starts + lengths[starts], minlength=len(lengths) + 1)
    return np.cumsum(change)[:-1] > 0


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[bounds])


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, words: ta.Words) -> np.ndarray:
    cuts = np.flatnonzero(data == ord("\n"))
    starts = np.sort(np.concatenate((cuts + 1, offsets[:-1])))
    ends = np.sort(np.concatenate((cuts, offsets[1:])))
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    owners = np.searchsorted(offsets, starts, "right") - 1
    hashes = ta.mix(ta.span_hashes(data, starts, ends) + owners.astype(np.uint64))
    rows = len(offsets) - 1
    different = owners[np.unique(hashes, return_index=True)[1]]
    return np.bincount(owners, minlength=rows) - np.bincount(different, minlength=rows)


def rate(texts: pa.Array, limits: RepeatLimits) -> dict[str, np.ndarray]:
    """The columns of rate_repetition for some texts."""
    data, offsets = ta.utf8(texts)
    words = ta.words(data, offsets)
    n_words = np.diff(words.bounds)
    owners = np.repeat(np.arange(len(texts), dtype=np.uint64), n_words)
    lengths = repeat_lengths(ta.mix(ta.span_hashes(data, words.starts, words.ends) + owners), words.bounds)
    in_windows = _sums(covered(lengths, WINDOW_WORDS), words.bounds)
    in_passages = _sums(covered(lengths, limits.passage_words), words.bounds)
    longest = np.zeros(len(texts), np.int64)
    filled = np.flatnonzero(n_words)
    if len(filled):
        longest[filled] = np.maximum.reduceat(lengths, words.bounds[filled])
    failed = (n_words < 10) | (100 * in_windows > 20 * n_words)
    too_long = (longest >= limits.passage_words) & (longest > limits.longest * n_words)
    return {
        "n_words": n_words,
        "word_chars": _sums(((data & 0xC0) != 0x80) & ~ta.SEPARATORS[data], offsets),
        "n_symbols": _sums(SYMBOLS[data], offsets),
        "n_dup_lines": _repeated_lines(data, offsets, words),
        "n_repeat_words": in_windows,
        "base_failed": failed,
        "kept": ~(failed | (in_passages > limits.covered * n_words) | too_long),
        "covered_words": in_passages,
        "longest_repeat": longest,
    }


def _rated(batches: Iterator[pa.RecordBatch], limits: RepeatLimits) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in ta.runs(batch, "text"):
            rated = rate(run.column("text"), limits)
            yield pa.RecordBatch.from_arrays([run.column("id"), *map(pa.array, rated.values())], ["id", *rated])


def drop_repetitive(documents: DataFrame, limits: RepeatLimits = RepeatLimits(), *, text_column: str = "text") -> DataFrame:
    """The documents that rate_repetition keeps, with all their columns."""
    return documents.mapInArrow(partial(_good, limits=limits, column=text_column), documents.schema)


def _good(batches: Iterator[pa.RecordBatch], limits: RepeatLimits, column: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in ta.runs(batch, column):
            yield run.filter(pa.array(rate(run.column(column), limits)["kept"]))
