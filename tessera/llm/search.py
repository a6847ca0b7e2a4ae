"""Ranked lexical search over an index that is grouped by document length.

A term counts for less in a long document. The ranking formula sees a document's length only through one
small integer, its normaliser, so the index keeps documents of equal normaliser together in strata. Within
a stratum, a term's postings are grouped by how often it occurs, and all postings of a group add the same to
a score: it is worked out once for each frequency, not for each document.

The greatest frequency of each term bounds what any document of a stratum can score. Each task visits its
strata from the highest bound down and leaves out those that can't reach an item's best documents so far.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.context import write_and_reload
from tessera.llm import text_arrays as ta

#: Documents and postings of one row of the index; a stratum fills as many rows as it needs.
STRATUM_DOCUMENTS, STRATUM_POSTINGS = 1024, 1 << 16
#: Different terms that an index for given items is cut down to; their hashes go to every task.
FEW_TERMS = 1 << 20
#: Items, and terms of items, that are searched for at once.
BLOCK_ITEMS, BLOCK_TERMS = 4096, 1 << 17
#: Terms whose postings are added up in one go, which bounds a task's memory.
TERMS_AT_ONCE = 1024

#: Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_OUTSIDE_TERMS = np.ones(256, bool)
_OUTSIDE_TERMS[[*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(128, 256)]] = False

_COUNTED = "id long, n long, terms binary, frequencies binary"
_INDEX = "normaliser long, documents int, doc_ids binary, terms binary, frequencies binary, ends binary, members binary"
#: Numbers are packed as binary values.
_KINDS = {"doc_ids": np.int64, "terms": np.int64, "frequencies": np.int32, "ends": np.int32, "members": np.uint16}


class Wanted(NamedTuple):
    """The terms of a block of items: one entry for each item and term, with the item's number in item_ids."""

    item_ids: np.ndarray
    items: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def build_index(
    documents: DataFrame, folder: str, items: DataFrame | None = None, *, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Index every document that has a term; the result can be written and searched again.

    With items (item_id, text), the index has postings for their terms only, unless there are more than FEW_TERMS.
    It ranks these items as a whole index would, and is several times smaller.

    Each row holds up to STRATUM_DOCUMENTS documents of one normaliser. (terms[i], frequencies[i]) is a group of
    postings; its documents are doc_ids[m] for m in members[ends[i - 1] : ends[i]]. Null and empty texts have no
    terms. Rows without an id are left out. Rows that repeat an id are documents of their own. Intermediate tables
    go to folder, which all executors must share.
    """
    rows = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    known = None
    if items is not None:
        found = _item_terms(items, "item_id", "text").select("term").distinct().limit(FEW_TERMS + 1).toPandas()
        known = np.sort(found["term"].to_numpy(np.int64)) if len(found) <= FEW_TERMS else None
    counted = write_and_reload(rows.mapInArrow(partial(_count_terms, known=known), _COUNTED), f"{folder}/counted")
    total = counted.agg(F.count("*").alias("documents"), F.coalesce(F.sum("n"), F.lit(1)).alias("terms")).first()
    share = f"cast(50 * n as decimal(18, 0)) * cast({total.documents} as decimal(18, 0)) div {total.terms}"
    strata = counted.select("id", F.expr(f"50 + {share}").alias("normaliser"), "terms", "frequencies")
    # A range of normalisers and ids cuts even the most common length into many partitions.
    strata = strata.repartitionByRange("normaliser", "id").sortWithinPartitions("normaliser", "id")
    return write_and_reload(strata.mapInArrow(_postings, _INDEX), f"{folder}/index")


def search(index: DataFrame, items: DataFrame, *, best: int = 50, id_column: str = "item_id", text_column: str = "text") -> DataFrame:
    """The best documents for each item: item_id, rank (from 1), doc_id and score, where the score is above 0.

    Equal scores are ranked by document id. Rows that repeat an item's id are one item with the terms of all of
    them. Items without an id or without a term in any document get no row.
    """
    terms = _item_terms(items, id_column, text_column).persist()
    documents = index.agg(F.coalesce(F.sum("documents"), F.lit(0))).first()[0]
    size = terms.agg(F.count("*").alias("terms"), F.count_distinct("id").alias("items")).first()
    blocks = max(1, -(-size.terms // BLOCK_TERMS), -(-size["items"] // BLOCK_ITEMS))
    found = []
    for block in range(blocks):
        wanted = terms.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        found.append(_search_block(index, wanted["id"].to_numpy(np.int64), wanted["term"].to_numpy(np.int64), documents, best))
    terms.unpersist()
    ranked = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    everything = found[0]
    for more in found[1:]:
        everything = everything.union(more)
    everything = everything.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= best)
    return everything.select(F.col("item_id").alias(id_column), "rank", "doc_id", "score")


def _item_terms(items: DataFrame, id_column: str, text_column: str) -> DataFrame:
    rows = items.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).where("id is not null")
    return rows.mapInArrow(_terms, "id long, term long").distinct()


def _search_block(index: DataFrame, ids: np.ndarray, terms: np.ndarray, documents: int, best: int) -> DataFrame:
    distinct, places = np.unique(terms, return_inverse=True)
    counts = index.select("terms", "ends").mapInArrow(partial(_holders, wanted=distinct), "term int, holders long")
    holders = {r.term: r.holders for r in counts.groupBy("term").agg(F.sum("holders").alias("holders")).collect()}
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holders.get(i, 0) + 1))) for i in range(len(distinct))], np.int64)
    item_ids, items = np.unique(ids, return_inverse=True)
    wanted = Wanted(item_ids, items, terms, weights[places] if len(places) else weights)
    return index.mapInArrow(partial(_best, wanted=wanted, best=best), "item_id long, doc_id long, score long")


def _count_terms(batches: Iterator[pa.RecordBatch], known: np.ndarray | None = None) -> Iterator[pa.RecordBatch]:
    """The rows that have a term: their number of terms, and how often each different one occurs.

    If known is given, a sorted array, only its terms are listed.
    """
    for batch in batches:
        for run in ta.runs(batch, "text"):
            data, offsets = ta.utf8(run.column("text"))
            data = ta.ASCII_LOWER[data]
            words = ta.words(data, offsets, _OUTSIDE_TERMS)
            lengths = np.diff(words.bounds)
            hashes = ta.span_hashes(data, words.starts, words.ends).view(np.int64)
            owners = np.repeat(np.arange(run.num_rows), lengths)
            if known is not None:
                listed = np.append(known, 0)[np.searchsorted(known, hashes)] == hashes
                hashes, owners = hashes[listed], owners[listed]
            order = np.lexsort((hashes, owners))
            hashes, owners = hashes[order], owners[order]
            first = np.ones(len(order), bool)
            first[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
            at = np.flatnonzero(first)
            filled = np.flatnonzero(lengths)
            bounds = np.append(np.searchsorted(owners[at], filled), len(at))
            yield pa.RecordBatch.from_arrays(
                [
                    run.column("id").take(pa.array(filled)),
                    pa.array(lengths[filled]),
                    ta.packed(hashes[at], bounds),
                    ta.packed(np.diff(np.append(at, len(order))).astype(np.int32), bounds),
                ],
                ["id", "n", "terms", "frequencies"],
            )


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _count_terms(batches):
        terms, bounds = ta.unpacked(batch.column("terms"), np.int64)
        owners = np.repeat(np.arange(batch.num_rows), np.diff(bounds))
        yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(owners)), pa.array(terms)], ["id", "term"])


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn documents in order of their normaliser into rows of the index."""
    for batch in batches:
        normalisers = batch.column("normaliser").to_numpy()
        ids = batch.column("id").to_numpy()
        terms, bounds = ta.unpacked(batch.column("terms"), np.int64)
        frequencies, _ = ta.unpacked(batch.column("frequencies"), np.int32)
        start = 0
        while start < len(ids):
            stop = int(np.searchsorted(normalisers, normalisers[start], "right"))
            fits = int(np.searchsorted(bounds, bounds[start] + STRATUM_POSTINGS, "right")) - 1
            stop = min(stop, start + STRATUM_DOCUMENTS, max(fits, start + 1))
            span = slice(bounds[start], bounds[stop])
            members = np.repeat(np.arange(stop - start), np.diff(bounds[start : stop + 1]))
            order = np.lexsort((members, -frequencies[span], terms[span]))
            term, frequency = terms[span][order], frequencies[span][order]
            last = np.ones(len(order), bool)
            last[:-1] = (term[1:] != term[:-1]) | (frequency[1:] != frequency[:-1])
            ends = np.flatnonzero(last) + 1
            columns = zip((ids[start:stop], term[last], frequency[last], ends, members[order]), _KINDS.values(), strict=True)
            packed = [ta.packed(values.astype(kind), np.array([0, len(values)])) for values, kind in columns]
            yield pa.RecordBatch.from_arrays(
                [pa.array(normalisers[start : start + 1]), pa.array([stop - start], pa.int32()), *packed], ["normaliser", "documents", *_KINDS]
            )
            start = stop


def _holders(batches: Iterator[pa.RecordBatch], wanted: np.ndarray) -> Iterator[pa.RecordBatch]:
    """How many documents hold each wanted term, by its place in the sorted array wanted."""
    holders = np.zeros(len(wanted), np.int64)
    for batch in batches:
        for row in range(batch.num_rows):
            terms, ends = (ta.numbers(batch.column(c)[row], _KINDS[c]) for c in ("terms", "ends"))
            ends = np.append(0, ends)
            holders += ends[np.searchsorted(terms, wanted, "right")] - ends[np.searchsorted(terms, wanted)]
    seen = np.flatnonzero(holders)
    yield pa.RecordBatch.from_arrays([pa.array(seen.astype(np.int32)), pa.array(holders[seen])], ["term", "holders"])


class _Stratum:
    """One row of the index, with the most that it can add to each item's score."""

    def __init__(self, row: dict, wanted: Wanted):
        self.doc_ids, terms, self.frequencies, ends, self.members = (ta.numbers(row[c], kind) for c, kind in _KINDS.items())
        self.ends = np.append(0, ends)
        self.levels = np.unique(self.frequencies)
        levels = self.levels.astype(np.int64)
        self.level_impacts = 1_000_000_000 * levels // (1000 * levels + 20 * row["normaliser"].as_py())
        self.first = np.searchsorted(terms, wanted.terms).astype(np.int32)
        self.groups = np.searchsorted(terms, wanted.terms, "right").astype(np.int32) - self.first
        held = np.flatnonzero(self.groups)
        # The most frequent group of a term comes first.
        self.bounds = np.zeros(len(wanted.item_ids), np.int64)
        np.add.at(self.bounds, wanted.items[held], wanted.weights[held] * self.impacts(self.first[held]))

    def impacts(self, groups: np.ndarray) -> np.ndarray:
        return self.level_impacts[np.searchsorted(self.levels, self.frequencies[groups])]

    def scores(self, wanted: Wanted, open_items: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Item, document id and score of each document that holds a term of an open item."""
        number = np.cumsum(open_items) - 1
        total = np.zeros((int(open_items.sum()), len(self.doc_ids)), np.int64)
        every = np.flatnonzero((self.groups > 0) & open_items[wanted.items])
        for at in range(0, len(every), TERMS_AT_ONCE):
            held = every[at : at + TERMS_AT_ONCE]
            groups = ta.ranges(self.first[held], self.groups[held])
            entries = np.repeat(held, self.groups[held])
            sizes = self.ends[groups + 1] - self.ends[groups]
            members = self.members[ta.ranges(self.ends[groups], sizes)]
            added = wanted.weights[entries] * self.impacts(groups)
            np.add.at(total.ravel(), np.repeat(number[wanted.items[entries]], sizes) * len(self.doc_ids) + members, np.repeat(added, sizes))
        items, documents = np.nonzero(total)
        return np.flatnonzero(open_items)[items], self.doc_ids[documents], total[items, documents]


def _best(batches: Iterator[pa.RecordBatch], wanted: Wanted, best: int) -> Iterator[pa.RecordBatch]:
    found = np.zeros((3, 0), np.int64)  # item, document, score
    least = np.ones(len(wanted.item_ids), np.int64)  # score that a document needs to be among the best
    for batch in batches:
        rows = ({c: batch.column(c)[i] for c in batch.schema.names} for i in range(batch.num_rows))
        strata = sorted((_Stratum(row, wanted) for row in rows), key=lambda s: -int(s.bounds.sum()))
        for stratum in strata:
            open_items = stratum.bounds >= least
            if not open_items.any():
                continue
            items, documents, scores = stratum.scores(wanted, open_items)
            enough = scores >= least[items]
            found = np.concatenate((found, np.stack((items[enough], documents[enough], scores[enough]))), axis=1)
            found = found[:, np.lexsort((found[1], -found[2], found[0]))]
            begins = np.searchsorted(found[0], np.arange(len(least) + 1))
            place = np.arange(found.shape[1]) - begins[found[0]]
            full = np.diff(begins) >= best
            least[full] = found[2, begins[:-1][full] + best - 1]
            found = found[:, place < best]
    yield pa.RecordBatch.from_arrays([pa.array(wanted.item_ids[found[0]]), pa.array(found[1]), pa.array(found[2])], ["item_id", "doc_id", "score"])
