"""Passages that documents share, found by hashing their lines phrase by phrase.

Lines are cut into phrases at punctuation, normalised (letter case and white space don't count) and hashed.
A short phrase says little alone, so it is hashed together with the phrases after it, and once more with those
before it; every word of a passage is then compared, wherever the passage begins. All documents' digests are
grouped, and the occurrence with the least document id and place is kept. Phrases in a row that occur
earlier form a passage; long enough passages are removed. Whole lines are hashed too, and a line that
occurs earlier as a line is removed on its own, unless it has very few words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.context import write_and_reload
from tessera.llm import text_arrays as ta

#: Phrases with fewer words are compared together with their neighbours.
PHRASE_WORDS = 4
_PHRASE_ENDS = np.zeros(256, bool)
_PHRASE_ENDS[[ord(c) for c in ".?,;:"]] = True
#: The same in scripts without spaces, as their three UTF-8 bytes in one number.
_WIDE_PHRASE_ENDS = [int.from_bytes(c.encode(), "big") for c in "。、．？！，；："]
_UNIT = "doc_id long, text_hash long, first int, last int, start int, end int, digest long, is_line boolean"


def repeated_passages(documents: DataFrame, folder: str, *, passage_words: int = 25, line_words: int = 4) -> DataFrame:
    """One row for each passage to remove: doc_id, text_hash, start and end (code points, end exclusive),
    n_words, kept_doc_id and kept_start of the kept occurrence of its beginning.

    A passage inside lines needs passage_words words, a whole line line_words; with 1, every line that occurs
    earlier is removed. documents needs doc_id and text. text_hash tells rows with the same id apart. Rows that
    repeat id and text are one document. Null and empty texts, and rows without an id, have no passages. In scripts
    without spaces each character is a word. Intermediate tables go to folder, which all executors must share.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    units = rows.mapInArrow(partial(_units, line_words=line_words), _UNIT)
    # Most units occur once. Counting moves their digests only, and making the units again costs less than keeping them.
    common = units.groupBy("digest").agg(F.count("*").alias("n")).where("n > 1").select("digest")
    common = write_and_reload(units.join(common, "digest", "left_semi"), f"{folder}/common")
    kept = common.groupBy("digest").agg(F.min(F.struct("doc_id", "text_hash", "first", "last", "start")).alias("kept"))
    # Within a document, an occurrence that overlaps the kept one is part of it.
    later = "(doc_id, text_hash) > (kept.doc_id, kept.text_hash) or (doc_id = kept.doc_id and text_hash = kept.text_hash and first > kept.last)"
    again = common.join(kept, "digest").where(later).drop("digest").distinct()
    run = Window.partitionBy("doc_id", "text_hash", "run")
    long_enough = F.max("last").over(run) - F.min("first").over(run) + 1 >= passage_words
    removed = _in_runs(again).withColumn("removed", F.col("is_line") | long_enough).where("removed").drop("run", "removed")
    passages = _in_runs(removed).groupBy("doc_id", "text_hash", "run").agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        (F.max("last") - F.min("first") + 1).cast("long").alias("n_words"),
        F.min(F.struct("first", "kept")).alias("begin"),
    )
    return passages.select(
        "doc_id", "text_hash", "start", "end", "n_words", F.col("begin.kept.doc_id").alias("kept_doc_id"), F.col("begin.kept.start").alias("kept_start")
    )


def _in_runs(units: DataFrame) -> DataFrame:
    """Number each document's runs of units that touch or overlap, in the column run."""
    in_order = Window.partitionBy("doc_id", "text_hash").orderBy("first", "last")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = units.withColumn("begins", F.coalesce(F.col("first") > reached + 1, F.lit(True)).cast("int"))
    return begins.withColumn("run", F.sum("begins").over(in_order.rowsBetween(Window.unboundedPreceding, 0))).drop("begins")


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with those passages cut out of text; all rows and other columns stay.

    Null and empty texts have no passages and stay as they are.
    """
    hashed, owner, spans = (ta.free_name(documents, name) for name in ("text_hash", "owner", "spans"))
    found = passages.groupBy(F.col("doc_id").alias(owner), F.col("text_hash").alias("hash")).agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(spans)
    )
    found = found.select(owner, F.col("hash").alias(f"{hashed}_found"), spans)
    signed = documents.mapInArrow(partial(_with_hash, name=hashed), ta.schema_with(documents, f"`{hashed}` long"))
    joined = signed.join(found, (signed["doc_id"].cast("long") == found[owner]) & (signed[hashed] == found[f"{hashed}_found"]), "left")
    return joined.select(*[f"`{c}`" for c in documents.columns], spans).mapInArrow(partial(_cut, spans=spans), documents.schema)


def _hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """32 bits are enough to tell the texts of one id apart, and half as many to move."""
    return ta.span_hashes(data, offsets[:-1], offsets[1:]).view(np.int64) >> 32


def _with_hash(batches: Iterator[pa.RecordBatch], name: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in ta.runs(batch, "text"):
            yield run.append_column(name, pa.array(_hashes(*ta.utf8(run.column("text")))))


def _cut(batches: Iterator[pa.RecordBatch], spans: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in ta.runs(batch, "text"):
            at = run.schema.get_field_index("text")
            texts = run.column(at).to_pylist()
            for row, cuts in enumerate(run.column(spans).to_pylist()):
                for cut in reversed(cuts or []):
                    texts[row] = texts[row][: cut["start"]] + texts[row][cut["end"] :]
            yield run.set_column(at, run.schema.field(at), pa.array(texts, run.schema.field(at).type)).drop_columns([spans])


def _words(data: np.ndarray, offsets: np.ndarray) -> ta.Words:
    """Words as elsewhere, but cut after commas and semicolons, and around each character of a script without spaces."""
    words = ta.words(data, offsets)
    cuts = np.flatnonzero((data == ord(",")) | (data == ord(";"))) + 1
    lead = np.flatnonzero(data >= 0xE0)
    lead = lead[lead + 2 < len(data)]
    if len(lead):
        two = data[lead].astype(np.int32) << 8 | data[lead + 1]
        # Thai and Lao, Burmese, Khmer, Chinese and Japanese, wide forms, rare Chinese characters
        spaceless = np.zeros(len(lead), bool)
        for low, high in ((0xE0B8, 0xE0BB), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE380, 0xE9BF), (0xEFBC, 0xEFBD), (0xF0A0, 0xF0B3)):
            spaceless |= (two >= low) & (two <= high)
        lead = lead[spaceless]
        cuts = np.concatenate((cuts, lead, lead + 3 + (data[lead] >= 0xF0)))
    if not len(cuts) or not len(words.starts):
        return words
    owners = np.searchsorted(words.starts, cuts, "right") - 1
    starts = np.union1d(words.starts, cuts[(owners >= 0) & (cuts < words.ends[owners])])
    ends = np.minimum(np.append(starts[1:], len(data)), words.ends[np.searchsorted(words.starts, starts, "right") - 1])
    return ta.Words(starts, ends, np.searchsorted(starts, offsets))


def _phrase_stops(data: np.ndarray, words: ta.Words, lines: np.ndarray) -> np.ndarray:
    """Numbers of the words that follow a phrase's last one."""
    ends = _PHRASE_ENDS[data[words.ends - 1]]
    wide = np.flatnonzero((words.ends - words.starts == 3) & (data[words.starts] >= 0xE3))
    at = words.starts[wide]
    ends[wide] |= np.isin(data[at].astype(np.int32) << 16 | data[at + 1].astype(np.int32) << 8 | data[at + 2], _WIDE_PHRASE_ENDS)
    ends[:-1] |= lines[1:] != lines[:-1]
    ends[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = True
    return np.flatnonzero(ends) + 1


def _compared(starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and stop of each unit: a phrase, or a short one with as many neighbours as it needs."""
    texts = np.searchsorted(bounds, starts, "right")
    ahead = np.searchsorted(stops, starts + PHRASE_WORDS)
    whole = np.flatnonzero(ahead < len(stops))
    whole = whole[stops[ahead[whole]] <= bounds[texts[whole]]]
    short = np.flatnonzero(stops - starts < PHRASE_WORDS)
    behind = np.searchsorted(starts, stops[short] - PHRASE_WORDS, "right") - 1
    inside = (behind >= 0) & (starts[behind] >= bounds[texts[short] - 1])
    pairs = np.concatenate((starts[whole], starts[behind[inside]])), np.concatenate((stops[ahead[whole]], stops[short[inside]]))
    both = np.unique(pairs[0].astype(np.int64) << 32 | pairs[1])
    return both >> 32, both & 0xFFFFFFFF


def _whole_lines(lines: np.ndarray, bounds: np.ndarray, line_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and stop of each line that has enough words, given each word's line."""
    cuts = np.unique(np.concatenate((np.flatnonzero(lines[1:] != lines[:-1]) + 1, bounds)))
    enough = np.diff(cuts) >= line_words
    return cuts[:-1][enough], cuts[1:][enough]


def _units(batches: Iterator[pa.RecordBatch], line_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in ta.runs(batch, "text"):
            data, offsets = ta.utf8(run.column("text"))
            words = _words(data, offsets)
            if not len(words.starts):
                continue
            hashes = ta.span_hashes(ta.ASCII_LOWER[data], words.starts, words.ends)
            lines = np.concatenate(([0], np.cumsum(data == ord("\n"))))[words.starts]
            phrases = _phrase_stops(data, words, lines)
            starts, stops = _compared(np.concatenate(([0], phrases[:-1])), phrases, words.bounds)
            digests = ta.span_hashes(hashes, starts, stops)
            line_starts, line_stops = _whole_lines(lines, words.bounds, line_words)
            is_line = np.arange(len(starts) + len(line_starts)) >= len(starts)
            # A line is compared with lines only.
            digests = np.concatenate((digests, ta.mix(ta.span_hashes(hashes, line_starts, line_stops) + np.uint64(1))))
            starts, stops = np.concatenate((starts, line_starts)), np.concatenate((stops, line_stops))
            owners = np.searchsorted(words.bounds, starts, "right") - 1
            points = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
            origin = points[offsets[owners]]
            yield pa.RecordBatch.from_arrays(
                [
                    run.column("doc_id").take(pa.array(owners)),
                    pa.array(_hashes(data, offsets)[owners]),
                    pa.array((starts - words.bounds[owners]).astype(np.int32)),
                    pa.array((stops - 1 - words.bounds[owners]).astype(np.int32)),
                    pa.array((points[words.starts[starts]] - origin).astype(np.int32)),
                    pa.array((points[words.ends[stops - 1]] - origin).astype(np.int32)),
                    pa.array(digests.view(np.int64)),
                    pa.array(is_line),
                ],
                ["doc_id", "text_hash", "first", "last", "start", "end", "digest", "is_line"],
            )
