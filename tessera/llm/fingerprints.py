"""Document fingerprints from their most improbable byte windows.

Every window of 64 bytes has an entropy. How often each entropy occurs in the whole corpus ranks
windows by rarity, and the rarest windows of each neighbourhood are a text's features. They go
into a chain of small Bloom filters, a new one whenever the last is full, so a long text has a
long fingerprint. Two fingerprints are as alike as their filters' bits overlap beyond chance.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text_arrays import runs, span_hashes, utf8

#: Bytes of a window, and windows of a neighbourhood.
WINDOW = 64
#: Neighbourhoods that a window must be the rarest of to become a feature.
POPULAR = 16
#: Entropies are kept in so many steps.
STEPS = 1000
FILTER_BITS, FEATURE_BITS, FILTER_FEATURES = 2048, 5, 160
_NO_ID = -(1 << 63)
#: n * log2(n) for counts within a window, in whole numbers so that equal windows have equal sums.
_TERMS = np.round(np.arange(WINDOW + 2) * np.log2(np.maximum(np.arange(WINDOW + 2), 1)) * (1 << 20)).astype(np.int64)


def window_entropies(data: np.ndarray) -> np.ndarray:
    """The entropy step of the window that begins at each byte; the last 63 places have none.

    Sliding by one byte changes two counts: that of the byte that enters, by its equals among the
    64 bytes before it, and that of the byte that leaves, by its equals among the 64 after it.
    """
    n = len(data)
    if n < WINDOW:
        return np.zeros(0, np.int64)
    before, after = np.zeros(n, np.uint8), np.zeros(n, np.uint8)
    for lag in range(1, WINDOW + 1):
        equal = data[lag:] == data[:-lag]
        before[lag:] += equal
        after[: n - lag] += equal
    enters = before[WINDOW:]
    leaves = after[: n - WINDOW]
    change = _TERMS[enters + 1] - _TERMS[enters] - (_TERMS[leaves + 1] - _TERMS[leaves])
    first = _TERMS[np.bincount(data[:WINDOW])].sum()
    sums = np.cumsum(np.concatenate(([first], change)))
    bits = np.log2(WINDOW) - sums / (WINDOW << 20)
    return np.clip(np.round(bits * (STEPS / np.log2(WINDOW))), 0, STEPS).astype(np.int64)


def _windows(offsets: np.ndarray) -> np.ndarray:
    """Whether a window from each place stays within its text, for all places that have a window."""
    inside = np.ones(max(offsets[-1] - WINDOW + 1, 0), bool)
    for end in offsets[1:-1].tolist():
        inside[max(end - WINDOW + 1, 0) : end] = False
    return inside


def rarity_ranks(documents: DataFrame, text_column: str = "text") -> np.ndarray:
    """A rank for each entropy step: 0 for the one that windows of the whole corpus have least often."""
    rows = documents.select(F.col(text_column).alias("text"))
    counts = rows.mapInArrow(_count_entropies, "step int, n long").groupBy("step").agg(F.sum("n").alias("n")).collect()
    totals = np.zeros(STEPS + 1)
    for row in counts:
        totals[row.step] = row.n
    ranks = np.empty(STEPS + 1, np.int64)
    ranks[np.argsort(totals, kind="stable")] = np.arange(STEPS + 1)
    return ranks


def _count_entropies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(STEPS + 1, np.int64)
    for batch in batches:
        for run in runs(batch, "text"):
            data, offsets = utf8(run.column("text"))
            counts += np.bincount(window_entropies(data)[_windows(offsets)], minlength=STEPS + 1)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(STEPS + 1, dtype=np.int32)), pa.array(counts)], ["step", "n"])


def fingerprints(texts: pa.Array, ranks: np.ndarray) -> list[np.ndarray]:
    """Each text's Bloom filters, one to a row of 64-bit words.

    A text shorter than a window is one feature; an empty or null text has no filter.
    """
    data, offsets = utf8(texts)
    n_texts, sizes = len(texts), np.diff(offsets)
    inside = _windows(offsets)
    places = np.arange(len(inside))
    none = np.iinfo(np.int64).max
    rarest = np.where(inside, ranks[window_entropies(data)] << 32 | places, none)
    reach = 1
    while reach < WINDOW:  # the leftmost of the least ranks among the windows from each place on
        rarest[:-reach] = np.minimum(rarest[:-reach], rarest[reach:])
        reach *= 2
    popular = np.bincount(rarest[inside] & 0xFFFFFFFF, minlength=len(inside)) if inside.any() else np.zeros(0)
    chosen = np.flatnonzero(popular >= POPULAR)
    short = np.flatnonzero((sizes > 0) & (np.bincount(np.searchsorted(offsets, chosen, "right") - 1, minlength=n_texts) == 0))
    starts = np.concatenate((chosen, offsets[short]))
    ends = np.concatenate((chosen + WINDOW, offsets[short + 1]))
    hashes = span_hashes(data, starts, ends)
    owners = np.searchsorted(offsets, starts, "right") - 1
    order = np.argsort(owners, kind="stable")
    owners, hashes = owners[order], hashes[order]
    counts = np.bincount(owners, minlength=n_texts)
    n_filters = -(-counts // FILTER_FEATURES)
    first = np.concatenate(([0], np.cumsum(n_filters)))
    number = np.arange(len(owners)) - (np.cumsum(counts) - counts)[owners]
    filters = first[owners] + number // FILTER_FEATURES
    bits = np.zeros((first[-1], FILTER_BITS), bool)
    for i in range(FEATURE_BITS):
        bits[filters, (hashes >> np.uint64(12 * i)) % np.uint64(FILTER_BITS)] = True
    packed = np.packbits(bits, axis=1).view(np.uint64)
    return [packed[i:j] for i, j in zip(first[:-1], first[1:], strict=True)]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """From 0 (no more common bits than chance gives) to 1 (equal).

    Each filter of the shorter chain counts with its best match in the longer one.
    """
    if len(one) > len(other):
        one, other = other, one
    if not len(one):
        return float(len(other) == 0)
    n_other = np.bitwise_count(other).sum(axis=1, dtype=np.int64)
    best = 0.0
    for bits in one:
        n_bits = int(np.bitwise_count(bits).sum(dtype=np.int64))
        common = np.bitwise_count(other & bits).sum(axis=1, dtype=np.int64)
        chance = n_bits * n_other / FILTER_BITS
        best += float(np.max((common - chance) / np.maximum(np.minimum(n_bits, n_other) - chance, 1)).clip(0, 1))
    return best / len(one)


def written(filters: np.ndarray) -> str:
    """A fingerprint as text."""
    return base64.b64encode(filters.tobytes()).decode()


def compare_with_next(documents: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint each text and an edited one, and compare both with the text and the next text.

    The next document is the one with the next lower id, and the first one after the last. The
    edited text has its later half replaced by as much of the next text's beginning. Adds n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next to the id. Equal ids
    go by text, rows without id come last.

    Texts are dealt out once, by ranges of ids. The first row of each range is also sent to the
    range before it, so no row needs a neighbour from elsewhere.
    """
    spark = documents.sparkSession
    ranks = rarity_ranks(documents, text_column)
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(_NO_ID))
    n_ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = _cuts(documents, key, n_ranges)
    ids = documents.select(key.alias("key")).mapInArrow(partial(_highest, cuts=cuts), "part int, key long")
    highest = {row.part: row.key for row in ids.groupBy("part").agg(F.max("key").alias("key")).collect()}
    filled = sorted(highest, reverse=True)
    also_to = {highest[part]: before for before, part in zip([filled[-1], *filled[:-1]], filled, strict=True)} if filled else {}

    rows = documents.select(F.col(id_column).cast("long").alias("id"), key.alias("key"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    dealt = rows.mapInArrow(partial(_dealt, cuts=cuts, also_to=also_to), "part int, borrowed boolean, id long, key long, text string")
    ordered = dealt.repartitionById(n_ranges, "part").sortWithinPartitions("part", "borrowed", F.desc("key"), "text")
    schema = "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.select("borrowed", "id", "text").mapInArrow(partial(_compared, ranks=ranks), schema).withColumnRenamed("id", id_column)


def _cuts(documents: DataFrame, key: Column, n_ranges: int) -> np.ndarray:
    """Ids that part the rows into about equal ranges."""
    shares = F.array(*[F.lit(i / n_ranges) for i in range(1, n_ranges)]) if n_ranges > 1 else F.array(F.lit(0.5))
    found = documents.agg(F.percentile_approx(key, shares, F.lit(20 * n_ranges)).alias("cuts")).first().cuts
    return np.unique(np.array(found or [], np.int64))


def _highest(batches: Iterator[pa.RecordBatch], cuts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("key").to_numpy(zero_copy_only=False)
        parts = np.searchsorted(cuts, keys, "right")
        order = np.lexsort((keys, parts))
        last = np.flatnonzero(np.append(parts[order][1:] != parts[order][:-1], True))[: len(order)]
        yield pa.RecordBatch.from_arrays([pa.array(parts[order][last].astype(np.int32)), pa.array(keys[order][last])], ["part", "key"])


def _dealt(batches: Iterator[pa.RecordBatch], cuts: np.ndarray, also_to: dict[int, int]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("key").to_numpy(zero_copy_only=False)
        parts = np.searchsorted(cuts, keys, "right").astype(np.int32)
        names = ["part", "borrowed", *batch.schema.names]
        yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(np.zeros(len(keys), bool)), *batch.columns], names)
        again = [i for i, key in enumerate(keys.tolist()) if key in also_to]
        if again:
            lent = batch.take(pa.array(again))
            to = pa.array([also_to[key] for key in keys[again].tolist()], pa.int32())
            yield pa.RecordBatch.from_arrays([to, pa.array(np.ones(len(again), bool)), *lent.columns], names)


def _compared(batches: Iterator[pa.RecordBatch], ranks: np.ndarray) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple] = []  # the last row so far: it needs the one after it
    for batch in batches:
        for run in runs(batch, "text"):
            texts = run.column("text").to_pylist()
            found = fingerprints(run.column("text"), ranks)
            rows = [*waiting, *zip(run.column("borrowed").to_pylist(), run.column("id").to_pylist(), texts, found, strict=True)]
            waiting = rows[-1:]
            pairs = [(row, after) for row, after in zip(rows, rows[1:], strict=False) if not row[0]]
            edited = [_edited(row[2], after[2]) for row, after in pairs]
            of_edited = fingerprints(pa.array(edited, pa.string()), ranks)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row[1] for row, _ in pairs], pa.int64()),
                    pa.array([len(row[2]) for row, _ in pairs], pa.int64()),
                    pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
                    pa.array([written(row[3]) for row, _ in pairs], pa.string()),
                    pa.array(map(written, of_edited), pa.string()),
                    pa.array([likeness(row[3], filters) for (row, _), filters in zip(pairs, of_edited, strict=True)], pa.float64()),
                    pa.array([likeness(row[3], after[3]) for row, after in pairs], pa.float64()),
                ],
                ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
            )


def _edited(text: str, after: str) -> str:
    half = len(text) // 2
    return text[: len(text) - half] + after[:half]
