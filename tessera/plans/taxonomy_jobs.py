"""Taxonomy jobs: path segments, segment-wise translation, and the segment dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.context import read_table, run_folder, size_limit, write_and_reload
from tessera.operators import taxonomy as tx

TARGET_LANGUAGES = ["de", "es", "sl"]


def distinct_path_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct trimmed, non-blank segments over all category paths."""
    return tx.distinct_segments(read_table(spark, data_dir, "taxonomy"))


def translate_taxonomy(spark: SparkSession, data_dir: str, lang: str = "es") -> DataFrame:
    """Each category path translated segment by segment, added as ``category_<LANG>``."""
    return tx.translate_paths(
        read_table(spark, data_dir, "taxonomy"), read_table(spark, data_dir, "segment_dictionary"), lang
    )


def build_segment_dictionary(spark: SparkSession, data_dir: str, source_lang: str = "en",
                             memory_rows_limit: int | None = None) -> DataFrame:
    """Distinct segments sent in batches of about 1,000 characters to a translator; the answers
    are stored as a new dictionary table.

    The translator answers from the stored dictionary (a translation memory) and returns a
    segment it has no answer for unchanged; a service client plugs in as another factory. A
    memory of up to ``memory_rows_limit`` rows is broadcast to the translating tasks; a larger
    one is joined to the batched segments instead, with the same result.
    """
    work = run_folder(spark, "segment-dictionary")
    segments = write_and_reload(distinct_path_segments(spark, data_dir), f"{work}/segments")
    memory = read_table(spark, data_dir, "segment_dictionary")
    if memory_rows_limit is None:
        memory_rows_limit = size_limit(spark, "broadcastDictionaryRows", tx.BROADCAST_DICTIONARY_ROWS)
    if memory.count() <= memory_rows_limit:
        built = tx.build_dictionary(segments, tx.memory_translator(memory, memory_rows_limit), source_lang,
                                    TARGET_LANGUAGES)
    else:
        batched = tx.build_dictionary(segments, tx.identity_translator, source_lang, TARGET_LANGUAGES)
        built = tx.answers_from_memory(batched, memory)
    return write_and_reload(built, f"{work}/dictionary")


# --- reference SQL (DuckDB dialect) over the tables registered as views under their names -----

_TRIM = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"

DISTINCT_PATH_SEGMENTS_SQL = f"""
SELECT DISTINCT segment FROM (
    SELECT {_TRIM.format(c="unnest(string_split(category, '/'))")} AS segment FROM taxonomy
) AS s WHERE segment <> ''
"""

TRANSLATE_TAXONOMY_SQL = f"""
WITH pieces AS (
    SELECT category_id, category,
           unnest(string_split(category, '/')) AS raw,
           generate_subscripts(string_split(category, '/'), 1) AS pos
    FROM taxonomy
), segments AS (
    SELECT category_id, category, pos, {_TRIM.format(c="raw")} AS segment FROM pieces
)
SELECT s.category_id, s.category,
       coalesce(string_agg(coalesce(d.translation, s.segment), '/' ORDER BY s.pos)
                FILTER (WHERE s.segment <> ''), '') AS category_ES
FROM segments s
LEFT JOIN (SELECT segment, translation FROM segment_dictionary WHERE lang = 'es') d ON d.segment = s.segment
GROUP BY s.category_id, s.category
"""
