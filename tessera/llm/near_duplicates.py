"""Groups of nearly equal documents, found by MinHash bands and odd sketches.

A document is the set of its distinct word shingles. Documents with equal sets form one class,
and only classes are compared:

1. MinHash values in bands put similar classes into common buckets.
2. Each class also keeps an odd sketch: one-permutation MinHash samples folded into a parity
   bitmap. The XOR of two bitmaps counts the samples that differ, which tells similarities near
   the threshold apart far better than shared bands do.
3. Every class is compared with one hub in each of its buckets: the class that meets most others
   over all its buckets. So near copies of one text share few hubs, and these are close to most of
   them. Links that survive the sketch are confirmed on the full sets, and linked classes become
   groups. This is linear in the size of a bucket, so a bucket with a third of all documents costs
   no more than many small ones.
4. What is left are pairs in different groups, from buckets that hold several. Two sets that are
   similar enough share one of their rarest shingles, so only those are joined on, and only where
   enough shingles follow to reach the overlap; sketches and full sets decide as before. Texts made
   from one template share their common shingles only and never meet, however many there are.

No link is lost to a cap. The bands miss a pair at the very threshold with a chance of less than
one in ten thousand.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.context import write_and_reload
from tessera.llm import text_arrays as ta
from tessera.llm.components import connected_components

BANDS, BAND_ROWS = 24, 5
#: Samples (one for each bin of hash values) and bits of an odd sketch. With more bits, the code that
#: Spark generates for a comparison outgrows what the JVM compiles, and runs a hundred times slower.
SAMPLE_BINS, SKETCH_BITS = 8192, 1024
#: Standard errors by which a sketch may fall short of the threshold and still be confirmed.
SLACK = 4.0
#: Bins in which shingles are counted to tell rare from common ones. Their number bounds what the driver holds.
COUNT_BINS = 1 << 20

_SEEDS = ta.mix(np.arange(1, 2 * BANDS * BAND_ROWS + 1, dtype=np.uint64)).reshape(2, -1)
_SIGNATURE = "n_shingles long, set_hash long, bands array<long>, room double, sketch array<long>"


def group_near_duplicates(
    documents: DataFrame,
    folder: str,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row for each row of documents: its id, n_shingles and component_id.

    Two documents are linked if 100 * |intersection| >= percent * |union| holds for their sets of
    shingle_words-word shingles. component_id is the least id that links lead to, the document's
    own included. A document with fewer words has all of them as one shingle. One without words,
    or with a null text, has none and is linked with nothing; so is a row without an id. Rows that
    repeat an id each get a row. Intermediate tables go to folder, which all executors must share.
    """
    documents = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = write_and_reload(
        documents.mapInArrow(partial(_sign, width=shingle_words, threshold=percent / 100), f"id long, {_SIGNATURE}"), f"{folder}/signatures"
    )
    classes = signed.where("n_shingles > 0 and id is not null").groupBy("set_hash").agg(F.min("id").alias("id"))
    classes = write_and_reload(classes, f"{folder}/classes")
    first = signed.join(classes, ["set_hash", "id"], "left_semi").dropDuplicates(["set_hash"])
    buckets = first.select("set_hash", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = write_and_reload(buckets.join(sizes, "bucket"), f"{folder}/shared")
    central = shared.groupBy("set_hash").agg(F.sum("size").alias("met"))
    hubs = shared.join(central, "set_hash").groupBy("bucket").agg(F.max_by("set_hash", F.struct("met", "set_hash")).alias("hub"))
    shared = write_and_reload(shared.join(hubs, "bucket").select("set_hash", "bucket", "hub"), f"{folder}/buckets")
    members = write_and_reload(shared.select("set_hash").distinct(), f"{folder}/members")
    sketches = write_and_reload(
        first.join(members, "set_hash", "left_semi").select("set_hash", "n_shingles", "room", "sketch"),
        f"{folder}/sketches",
    )
    ids = classes.join(members, "set_hash", "left_semi").select("id")
    texts = documents.join(ids, "id", "left_semi").mapInArrow(
        partial(_with_set_hash, width=shingle_words), "set_hash long, text string"
    )
    texts = write_and_reload(texts.dropDuplicates(["set_hash"]), f"{folder}/texts")
    confirm = partial(_confirmed, texts=texts, width=shingle_words, percent=percent)

    to_hubs = shared.where("set_hash <> hub")
    to_hubs = to_hubs.select(F.greatest("set_hash", "hub").alias("a"), F.least("set_hash", "hub").alias("b")).distinct()
    likely = to_hubs.join(_named(sketches, "a"), "a").join(_named(sketches, "b"), "b")
    likely = likely.where(_may_link(percent)).select("a", "b")
    links = write_and_reload(confirm(likely), f"{folder}/hub-links")
    groups = connected_components(links, f"{folder}/hub-groups")

    grouped = shared.select("set_hash", "bucket").join(groups, F.col("set_hash") == F.col("node"), "left")
    grouped = grouped.select("set_hash", "bucket", F.coalesce("root", "set_hash").alias("root"))
    mixed = grouped.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low <> high")
    in_mixed = grouped.join(mixed.select("bucket"), "bucket", "left_semi").select("set_hash", "root").distinct()
    in_mixed = write_and_reload(in_mixed, f"{folder}/open")
    pairs = pairs_by_rare_shingles(texts.join(in_mixed, "set_hash"), f"{folder}/rare", width=shingle_words, percent=percent)
    across = pairs.join(_named(sketches, "a"), "a").join(_named(sketches, "b"), "b").where(_may_link(percent))
    across = write_and_reload(across.select("a", "b"), f"{folder}/across")
    more = write_and_reload(confirm(across.join(to_hubs, ["a", "b"], "left_anti")), f"{folder}/more-links")
    if not more.isEmpty():
        groups = connected_components(links.union(more), f"{folder}/groups")

    named = classes.join(groups, F.col("set_hash") == F.col("node"))
    lowest = named.groupBy("root").agg(F.min("id").alias("component_id"))
    found = named.join(lowest, "root").select("set_hash", "component_id")
    components = classes.join(found, "set_hash", "left").select("set_hash", F.coalesce("component_id", "id").alias("component_id"))
    linked = F.col("n_shingles") > 0
    return (
        signed.select("id", "n_shingles", F.when(linked, F.col("set_hash")).alias("set_hash"))
        .join(components, "set_hash", "left")
        .select(
            F.col("id").alias(id_column),
            "n_shingles",
            F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        )
    )


def pairs_by_rare_shingles(texts: DataFrame, folder: str, *, width: int, percent: int) -> DataFrame:
    """Distinct pairs a > b of set_hash values with different roots, among them all that are similar enough.

    texts has set_hash, text and root. All shingles are put in one order, rare ones first. Two sets
    with the needed overlap then share a shingle among the first few of each: the larger set looks
    up its first 100 - percent in a hundred, and fewer of the smaller set's are kept to be found.
    The order only decides how many pairs are tried, so counting in bins is enough.
    """
    counted = texts.mapInArrow(partial(_binned, width=width), "bin int, count long").groupBy("bin").agg(F.sum("count").alias("count"))
    counted = counted.toArrow()
    counts = np.zeros(COUNT_BINS, np.int64)
    counts[counted.column("bin").to_numpy()] = counted.column("count").to_numpy()
    shared = texts.sparkSession.sparkContext.broadcast(counts)
    schema = "shingle long, set_hash long, root long, size long, left long, kept boolean"
    rare = write_and_reload(texts.mapInArrow(partial(_rarest, counts=shared, width=width, percent=percent), schema), folder)
    # What follows the first common shingle, itself included, is all that two sets can share.
    least = rare.groupBy("shingle").agg(F.min("size").alias("least_size"))
    rare = rare.join(least, "shingle").where(f"{100 + percent} * left >= {percent} * (size + least_size)")
    useful = rare.groupBy("shingle").agg(
        F.min("root").alias("low"),
        F.max("root").alias("high"),
        F.max("kept").alias("found"),
        F.max("left").alias("most_left"),
        F.count("*").alias("n"),
        F.bit_xor(F.xxhash64("set_hash")).alias("members"),
    )
    # Of shingles with the same sets, the first in order finds all that the others do.
    useful = useful.where("low <> high and found").groupBy("low", "high", "n", "members").agg(F.max_by("shingle", "most_left").alias("shingle"))
    rare = rare.join(useful, "shingle", "left_semi")
    larger, smaller = rare.alias("larger"), rare.where("kept").alias("smaller")
    pairs = larger.join(
        smaller,
        F.expr(
            "larger.shingle = smaller.shingle and larger.root <> smaller.root"
            f" and larger.size >= smaller.size and 100 * smaller.size >= {percent} * larger.size"
            f" and {100 + percent} * least(larger.left, smaller.left) >= {percent} * (larger.size + smaller.size)"
        ),
    )
    a, b = F.col("larger.set_hash"), F.col("smaller.set_hash")
    return pairs.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()


def _named(rows: DataFrame, name: str) -> DataFrame:
    """set_hash becomes name, and every other column gets _name at its end."""
    return rows.select(*[F.col(c).alias(name if c == "set_hash" else f"{c}_{name}") for c in rows.columns])


def _may_link(percent: int) -> Column:
    """Whether sizes and odd sketches of a and b leave room for a similarity of percent or more."""
    odd = sum(F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_BITS // 64))
    near = f"100 * n_shingles_a >= {percent} * n_shingles_b and 100 * n_shingles_b >= {percent} * n_shingles_a"
    return F.expr(near) & (odd <= F.col("room_a") + F.col("room_b"))


def odd_bits_allowed(sizes: np.ndarray, samples: np.ndarray, threshold: float) -> np.ndarray:
    """Odd bits between a set and another of its size that is just similar enough, with SLACK standard errors.

    The union of the two has a known size then and fills a number of bins, and the least value of
    a filled bin is shared with a chance of threshold. Each side brings half of this to a comparison;
    similar sets have similar sizes.
    """
    union = np.maximum(2 * sizes / (1 + threshold), 1)
    bins = SAMPLE_BINS * -np.expm1(-union / SAMPLE_BINS)
    differing = np.maximum(2 * samples - 2 * threshold * bins, 0)
    even = np.exp(-4 * differing / SKETCH_BITS)
    # The fewer shingles share a bin, the less is left to chance.
    sampling = 4 * threshold * (1 - threshold) * bins * np.maximum(1 - bins / union, 0)
    folding = np.maximum(SKETCH_BITS / 4 * (1 - even) - differing * even, 0)
    return SKETCH_BITS / 2 * (1 - np.sqrt(even)) + SLACK * np.sqrt(sampling + folding) + 3


def _confirmed(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    return both.mapInArrow(partial(_similar, width=width, percent=percent), "a long, b long")


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(owner, hash) of each text's distinct shingles, sorted by both."""
    data, offsets = ta.utf8(texts)
    data = ta.ASCII_LOWER[data]
    words = ta.words(data, offsets)
    hashes = ta.span_hashes(data, words.starts, words.ends)
    n_words = np.diff(words.bounds)
    counts = np.where(n_words >= width, n_words - width + 1, np.minimum(n_words, 1))
    starts = ta.ranges(words.bounds[:-1], counts)
    owners = np.repeat(np.arange(len(texts)), counts)
    shingles = ta.span_hashes(hashes, starts, starts + np.repeat(np.minimum(n_words, width), counts))
    order = np.lexsort((shingles, owners))
    owners, shingles = owners[order], shingles[order]
    new = np.ones(len(order), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (shingles[1:] != shingles[:-1])
    return owners[new], shingles[new]


def _set_hashes(owners: np.ndarray, shingles: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Size and hash of each set; the hash is a sum, so it doesn't depend on any order."""
    bounds = np.searchsorted(owners, np.arange(rows + 1))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(ta.mix(shingles ^ np.uint64(0x5851F42D4C957F2D)))))
    sizes = np.diff(bounds)
    return bounds, ta.mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch], width: int, threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in ta.runs(batch, "text"):
            rows = run.num_rows
            owners, shingles = shingle_sets(run.column("text"), width)
            bounds, hashes = _set_hashes(owners, shingles, rows)
            filled = np.flatnonzero(np.diff(bounds))
            bands = np.zeros((rows, BANDS), np.uint64)
            if len(filled):
                for i in range(BANDS * BAND_ROWS):
                    values = (shingles ^ _SEEDS[0, i]) * (_SEEDS[1, i] | np.uint64(1))
                    band = i // BAND_ROWS
                    bands[filled, band] = ta.mix(bands[filled, band] + np.minimum.reduceat(values, bounds[filled]) + np.uint64(band + 1))
            # Sorted hashes put the least value of each bin first.
            bins = (owners.astype(np.uint64) * np.uint64(SAMPLE_BINS)) + (shingles >> np.uint64(64 - SAMPLE_BINS.bit_length() + 1))
            sampled = np.ones(len(bins), bool)
            sampled[1:] = bins[1:] != bins[:-1]
            bits = ta.mix(shingles[sampled] ^ _SEEDS[0, 0]) % np.uint64(SKETCH_BITS)
            folded = np.bincount(owners[sampled] * SKETCH_BITS + bits.astype(np.int64), minlength=rows * SKETCH_BITS) & 1
            sketch = np.packbits(folded.astype(np.uint8).reshape(rows, -1), axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    run.column("id"),
                    pa.array(np.diff(bounds)),
                    pa.array(hashes),
                    _lists(bands.view(np.int64)),
                    pa.array(odd_bits_allowed(np.diff(bounds), np.bincount(owners[sampled], minlength=rows), threshold) / 2),
                    _lists(sketch),
                ],
                ["id", "n_shingles", "set_hash", "bands", "room", "sketch"],
            )


def _lists(values: np.ndarray) -> pa.Array:
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(0, rows * width + 1, width, dtype=np.int32), pa.array(values.ravel()))


def _with_set_hash(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in ta.runs(batch, "text"):
            _, hashes = _set_hashes(*shingle_sets(run.column("text"), width), run.num_rows)
            yield pa.RecordBatch.from_arrays([pa.array(hashes), run.column("text")], ["set_hash", "text"])


def _bins(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNT_BINS)).astype(np.int64)


def _binned(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(COUNT_BINS, np.int64)
    for batch in batches:
        for run in ta.runs(batch, "text"):
            counts += np.bincount(_bins(shingle_sets(run.column("text"), width)[1]), minlength=COUNT_BINS)
    filled = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(counts[filled])], ["bin", "count"])


def _rarest(batches: Iterator[pa.RecordBatch], counts: Broadcast, width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in ta.runs(batch, "text"):
            owners, shingles = shingle_sets(run.column("text"), width)
            order = np.lexsort((shingles, counts.value[_bins(shingles)], owners))
            owners, shingles = owners[order], shingles[order]
            sizes = np.bincount(owners, minlength=run.num_rows)
            place = np.arange(len(owners)) - (np.cumsum(sizes) - sizes)[owners]
            # Shingles that the two sets must share at least: for any partner, and for one that isn't smaller.
            overlap, with_larger = -(-percent * sizes // 100), -(-2 * percent * sizes // (100 + percent))
            first = place <= (sizes - overlap)[owners]
            owners, place = owners[first], place[first]
            rows = pa.array(owners)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(shingles[first].view(np.int64)),
                    run.column("set_hash").take(rows),
                    run.column("root").take(rows),
                    pa.array(sizes[owners]),
                    pa.array(sizes[owners] - place),
                    pa.array(place <= (sizes - with_larger)[owners]),
                ],
                ["shingle", "set_hash", "root", "size", "left", "kept"],
            )


def _similar(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in ta.runs(batch, "text_a"):
            sides = [shingle_sets(run.column(c), width) for c in ("text_a", "text_b")]
            owners, shingles = (np.concatenate(x) for x in zip(*sides, strict=True))
            order = np.lexsort((shingles, owners))
            owners, shingles = owners[order], shingles[order]
            common = (owners[1:] == owners[:-1]) & (shingles[1:] == shingles[:-1])
            shared = np.bincount(owners[1:][common], minlength=run.num_rows)
            union = np.bincount(owners, minlength=run.num_rows) - shared
            yield run.select(["a", "b"]).filter(pa.array(100 * shared >= percent * union))
