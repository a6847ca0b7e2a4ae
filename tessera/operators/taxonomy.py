"""Category paths: segments, segment-wise translation, and building a segment dictionary.

A category is a ``/``-separated path. Translation splits each path into positioned segments,
joins them to a (segment, lang, translation) dictionary and reassembles them in order, so the
work is one join and one grouped aggregate however many paths there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.context import size_limit

# Dictionaries up to this many rows are broadcast to the segment rows.
BROADCAST_DICTIONARY_ROWS = 5_000_000
BATCH_CHARACTERS = 1000


def path_segments(taxonomy: DataFrame, column: str = "category") -> DataFrame:
    """(category_id, pos, segment): trimmed segments in path order; blanks are null."""
    seg = F.regexp_replace(F.col("_s"), r"^\s+|\s+$", "")
    return taxonomy.select("category_id", F.posexplode(F.split(column, "/", -1)).alias("pos", "_s")).select(
        "category_id", "pos", F.nullif(seg, F.lit("")).alias("segment")
    )


def distinct_segments(taxonomy: DataFrame, column: str = "category") -> DataFrame:
    """(segment): every distinct non-blank trimmed segment, compared exactly."""
    return path_segments(taxonomy, column).filter(F.col("segment").isNotNull()).select("segment").distinct()


def translate_paths(taxonomy: DataFrame, dictionary: DataFrame, lang: str,
                    column: str = "category") -> DataFrame:
    """Add ``<column>_<LANG>``: each segment translated (kept when it has no translation),
    blank segments dropped, joined by '/' in the original order. One row per taxonomy row."""
    words = dictionary.filter(F.col("lang") == lang).select("segment", "translation")
    if words.count() <= size_limit(taxonomy.sparkSession, "broadcastDictionaryRows", BROADCAST_DICTIONARY_ROWS):
        words = F.broadcast(words)
    segs = path_segments(taxonomy, column).join(words, "segment", "left")
    piece = F.struct(F.col("pos"), F.coalesce("translation", "segment").alias("t"))
    joined = segs.groupBy("category_id").agg(F.array_sort(F.collect_list(piece)).alias("_p"))
    text = F.array_join(F.transform(F.filter("_p", lambda p: p["t"].isNotNull()), lambda p: p["t"]), "/")
    out = joined.select("category_id", text.alias(f"{column}_{lang.upper()}"))
    return taxonomy.select("category_id", column).join(out, "category_id", "left")


def character_batches(texts: Sequence[str], max_chars: int = BATCH_CHARACTERS) -> list[list[str]]:
    """Consecutive groups of texts whose joined length stays near ``max_chars`` (a text longer
    than the limit forms its own group)."""
    batches, cur, size = [], [], 0
    for t in texts:
        if cur and size + len(t) + 1 > max_chars:
            batches.append(cur)
            cur, size = [], 0
        cur.append(t)
        size += len(t) + 1
    if cur:
        batches.append(cur)
    return batches


Translator = Callable[[list[str], str, str], list[str]]


def build_dictionary(segments: DataFrame, translator_factory: Callable[[], Translator],
                     source_lang: str, target_langs: Sequence[str],
                     max_chars: int = BATCH_CHARACTERS) -> DataFrame:
    """(segment, lang, translation, batch): segments sent to a translator in batches of about
    ``max_chars`` characters, one translator per task.

    ``translator_factory`` is called once per task and returns ``translate(texts, src, dest)``,
    which must answer one translation per text, in order.
    """
    langs = list(target_langs)

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        translate = translator_factory()
        n = 0
        for frame in frames:
            rows = []
            for batch in character_batches(frame["segment"].tolist(), max_chars):
                for lang in langs:
                    answers = translate(batch, source_lang, lang)
                    if len(answers) != len(batch):
                        raise ValueError("the translator must answer once per text")
                    rows.extend((s, lang, a, n) for s, a in zip(batch, answers))
                n += 1
            yield pd.DataFrame(rows, columns=["segment", "lang", "translation", "batch"])

    return segments.select("segment").mapInPandas(run, "segment string, lang string, translation string, batch int")


def memory_translator(dictionary: DataFrame, max_rows: int | None = None) -> Callable[[], Translator]:
    """A translator factory answering from stored translations (a translation memory); a text
    it has never seen comes back unchanged. The memory is broadcast after a size check."""
    if max_rows is None:
        max_rows = size_limit(dictionary.sparkSession, "broadcastDictionaryRows", BROADCAST_DICTIONARY_ROWS)
    n = dictionary.count()
    if n > max_rows:
        raise ValueError(f"translation memory of {n} rows is too large to broadcast")
    rows = dictionary.select("segment", "lang", "translation").collect()
    memory = {(r["segment"], r["lang"]): r["translation"] for r in rows}
    shared = dictionary.sparkSession.sparkContext.broadcast(memory)

    def factory() -> Translator:
        table = shared.value

        def translate(texts: list[str], src: str, dest: str) -> list[str]:
            return [table.get((t, dest), t) for t in texts]

        return translate

    return factory


def identity_translator() -> Translator:
    """A translator that returns every text unchanged."""

    def translate(texts: list[str], src: str, dest: str) -> list[str]:
        return list(texts)

    return translate


def answers_from_memory(built: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace the answers of a built dictionary by stored translations where there are any.

    Built with :func:`identity_translator`, this equals the translation-memory translator for a
    memory of any size: one shuffle join on (segment, lang) instead of a broadcast.
    """
    stored = dictionary.select("segment", "lang", F.col("translation").alias("_stored")).dropDuplicates(
        ["segment", "lang"]
    )
    return built.join(stored, ["segment", "lang"], "left").select(
        "segment", "lang", F.coalesce("_stored", "translation").alias("translation"), "batch"
    )
