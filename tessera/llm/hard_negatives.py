"""Hard negatives for contrastive training, found by the threshold algorithm.

Rows are vectors with a label. For an anchor, rows of its own label are positives and rows of other labels are
negatives; a negative is hard if its score comes close to a positive's. Scores are inner products of components
scaled to integers, so they are exact and equal on every machine.

Candidates lie in blocks. A block keeps, for each dimension, the list of its rows sorted by that component. For
each anchor the lists are read from the end that the sign of the anchor's component favours, and each row met is
scored in full. The components last read bound what a row not yet met can score: once that bound is strictly
below the least score that is still wanted, the rest of the block is left unread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.context import write_and_reload
from tessera.llm import text_arrays as ta

#: Rows of a block of candidates and of a block of anchors.
CANDIDATES, ANCHORS = 4096, 256
#: Entries read from each list at first, and the factor by which every further reading goes deeper.
DEPTH, DEEPER = 16, 4
#: Marks a row that has not been scored, or isn't wanted.
_NONE = np.iinfo(np.int64).min

#: Numbers are packed as binary values; components and order are matrices.
_LISTS = "dimensions int, block long, ids binary, labels binary, components binary, order binary"
_PAIR = "dimensions int, anchor_block long, anchor_id long, positive_id long, positive_score long"
_FOUND = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    folder: str,
    *,
    id_column: str = "vec_id",
    label_column: str = "label",
    vector_column: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    percent: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    anchors is a condition on vectors. An anchor's positives are the highest-scoring other rows of its label. For
    each positive, the negatives are the highest-scoring rows of other labels whose score lies within percent of
    the positive's, both ends included. Equal scores are ranked by id. Each component x counts as floor(scale * x).

    Rows with a null id, label or vector, or with a null or non-finite component, take no part. Rows that repeat
    an id are one row, the one with the least label and vector. Vectors of different length are never compared.
    Scores must stay below 2 ** 50. Intermediate tables go to folder, which all executors must share.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"),
        F.struct(F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("vector")).alias("row"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"),
    )
    finite = F.forall("row.vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("id").isNotNull() & F.col("row.label").isNotNull() & F.col("row.vector").isNotNull() & finite)
    rows = rows.groupBy("id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor"))
    rows = write_and_reload(rows.select("id", "row.*", "is_anchor"), f"{folder}/rows")
    size = rows.agg(F.count("*").alias("rows"), F.count_if("is_anchor").alias("anchors")).first()
    anchor_blocks = max(1, -(-size.anchors // ANCHORS))
    candidates = write_and_reload(_blocks(rows, max(1, -(-size.rows // CANDIDATES)), scale), f"{folder}/candidates")
    anchor_rows = write_and_reload(_blocks(rows.where("is_anchor"), anchor_blocks, scale), f"{folder}/anchors")
    anchor_rows = anchor_rows.drop("order").toDF("dimensions", "anchor_block", "anchor_ids", "anchor_labels", "anchor_components")
    # Every block of candidates meets every block of anchors.
    candidates = candidates.withColumn("anchor_block", F.explode(F.sequence(F.lit(0), F.lit(anchor_blocks - 1)).cast("array<long>")))

    near = candidates.join(anchor_rows, ["dimensions", "anchor_block"]).mapInArrow(partial(_positives, count=positives), _PAIR)
    near = _first(near, ["anchor_id"], "positive_score", "positive_id", positives)
    near = write_and_reload(near.drop("rank"), f"{folder}/positives")
    wanted = near.groupBy("dimensions", "anchor_block").agg(F.collect_list(F.struct("anchor_id", "positive_id", "positive_score")).alias("wanted"))
    pairs = candidates.join(anchor_rows.join(wanted, ["dimensions", "anchor_block"]), ["dimensions", "anchor_block"])
    hard = pairs.mapInArrow(partial(_negatives, count=negatives, percent=percent), _FOUND)
    hard = _first(hard, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def _first(found: DataFrame, keys: list[str], score: str, id_column: str, count: int) -> DataFrame:
    ranked = Window.partitionBy(*keys).orderBy(F.desc(score), id_column)
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= count)


def _blocks(rows: DataFrame, count: int, scale: int) -> DataFrame:
    """Deal rows out by their ids' hash; each block becomes one row, sorted by id, with its sorted lists."""
    block = F.pmod(F.xxhash64("id"), F.lit(count)).alias("block")
    dealt = rows.groupBy(F.size("vector").alias("dimensions"), block).agg(F.sort_array(F.collect_list(F.struct("id", "label", "vector"))).alias("rows"))
    return dealt.mapInArrow(partial(_sorted_lists, scale=scale), _LISTS)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def _sorted_lists(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        members, dimensions = row["rows"].values, row["dimensions"].as_py()
        vectors = members.field("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(members), dimensions)
        components = np.floor(scale * vectors)
        order = np.argsort(components, axis=0, kind="stable").T.astype(np.int32)
        ids, labels = (members.field(c).to_numpy() for c in ("id", "label"))
        packed = [ta.packed(x.ravel(), np.array([0, x.size])) for x in (ids, labels, components, order)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([dimensions], pa.int32()), pa.array([row["block"].as_py()]), *packed],
            ["dimensions", "block", "ids", "labels", "components", "order"],
        )


def read_lists(anchors: np.ndarray, rows: np.ndarray, order: np.ndarray, least_wanted: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Scores of anchors with rows, _NONE where the lists didn't have to be read so far.

    order has each dimension's list of rows, from the least component up. least_wanted takes the scores found so far
    and returns, for each anchor, the score below which no further row is of interest.
    """
    count, dimensions = rows.shape
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    scores = np.full((len(anchors), count), _NONE)
    unread, reading = np.ones(count, bool), np.arange(len(anchors))
    done, depth, axis = 0, min(DEPTH, count), np.arange(dimensions)
    while True:
        met = np.zeros(count, bool)
        met[order[(up[reading] > 0).any(axis=0), count - depth : count - done]] = True
        met[order[(down[reading] < 0).any(axis=0), done:depth]] = True
        # A row with no list to be met in scores 0.
        fresh = np.flatnonzero(met & unread if depth < count else unread)
        # Products of whole numbers are exact in floating point as long as they are below 2 ** 53.
        scores[np.ix_(reading, fresh)] = anchors[reading] @ rows[fresh].T
        unread[fresh] = False
        if not unread.any():
            return scores
        bound = up[reading] @ rows[order[:, count - depth], axis] + down[reading] @ rows[order[:, depth - 1], axis]
        # What is still wanted can't lie above the best score found.
        if (bound <= scores[reading].max(axis=1)).any():
            reading = reading[bound >= least_wanted(scores)[reading]]
            if not len(reading):
                return scores
        done, depth = depth, min(depth * DEEPER, count)


def _ranked(scores: np.ndarray) -> np.ndarray:
    """Each row's scores in rising order, of equal ones the first column last; scores and columns share one number."""
    columns = np.arange(scores.shape[1] - 1, -1, -1)
    return np.sort(np.where(scores > _NONE, scores * len(columns) + columns, _NONE), axis=1)


def _taken(ranked: np.ndarray, ends: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and score of the count best before each row's end."""
    width = ranked.shape[1]
    places = ends[:, None] - np.arange(1, count + 1)
    rows, ranks = np.nonzero(places >= 0)
    values = ranked[rows, places[rows, ranks]]
    rows, values = rows[values > _NONE], values[values > _NONE]
    return rows, width - 1 - values % width, values // width


def _least(ranked: np.ndarray, ends: np.ndarray, count: int) -> np.ndarray:
    """The count-th best score before each row's end, _NONE if there are fewer."""
    values = np.where(ends >= count, ranked[np.arange(len(ranked)), np.maximum(ends - count, 0)], _NONE)
    return np.where(values > _NONE, values // ranked.shape[1], _NONE)


class _Pair:
    """A block of anchors beside a block of candidates."""

    def __init__(self, row: dict):
        self.dimensions = row["dimensions"].as_py()
        self.anchor_ids, self.ids = (ta.numbers(row[c], np.int64) for c in ("anchor_ids", "ids"))
        anchor_labels, labels = (ta.numbers(row[c], np.int64) for c in ("anchor_labels", "labels"))
        self.same_label = anchor_labels[:, None] == labels
        self.anchors = ta.numbers(row["anchor_components"], np.float64).reshape(len(self.anchor_ids), self.dimensions)
        self.rows = ta.numbers(row["components"], np.float64).reshape(len(self.ids), self.dimensions)
        self.order = ta.numbers(row["order"], np.int32).reshape(self.dimensions, len(self.ids))

    def read(self, allowed: np.ndarray, least_wanted: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The ranked scores of the allowed pairs."""
        scores = read_lists(self.anchors, self.rows, self.order, lambda found: least_wanted(_ranked(np.where(allowed, found, _NONE))))
        return _ranked(np.where(allowed, scores, _NONE))


def _positives(batches: Iterator[pa.RecordBatch], count: int) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        pair = _Pair(row)
        ends = np.full(len(pair.anchors), len(pair.ids))
        ranked = pair.read(pair.same_label & (pair.anchor_ids[:, None] != pair.ids), lambda ranked: _least(ranked, ends, count))
        a, b, scores = _taken(ranked, ends, count)
        block = np.full(len(a), row["anchor_block"].as_py())
        columns = [np.full(len(a), pair.dimensions, np.int32), block, pair.anchor_ids[a], pair.ids[b], scores]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["dimensions", "anchor_block", "anchor_id", "positive_id", "positive_score"])


def _negatives(batches: Iterator[pa.RecordBatch], count: int, percent: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    for row in _rows(batches):
        pair, wanted = _Pair(row), row["wanted"].values
        owners, positive_ids, positive_scores = (wanted.field(c).to_numpy() for c in ("anchor_id", "positive_id", "positive_score"))
        owners = np.searchsorted(pair.anchor_ids, owners)
        # A positive wants negatives from low to high.
        low, high = -(-percent[0] * positive_scores // 100), percent[1] * positive_scores // 100

        def ends(ranked: np.ndarray) -> np.ndarray:
            above = (high + 1) * ranked.shape[1]
            return np.array([np.searchsorted(ranked[a], value) for a, value in zip(owners, above, strict=True)], np.int64)

        def least_wanted(ranked: np.ndarray) -> np.ndarray:
            least = np.full(len(pair.anchors), np.iinfo(np.int64).max)
            some = low <= high
            np.minimum.at(least, owners[some], np.maximum(_least(ranked[owners], ends(ranked), count), low)[some])
            return least

        ranked = pair.read(~pair.same_label, least_wanted)
        w, b, scores = _taken(ranked[owners], ends(ranked), count)
        near = scores >= low[w]
        w, b, scores = w[near], b[near], scores[near]
        columns = [pair.anchor_ids[owners[w]], positive_ids[w], positive_scores[w], pair.ids[b], scores]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in columns], ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        )
