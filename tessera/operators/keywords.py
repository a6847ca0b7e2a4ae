"""Keyword fact rows: country filter, keyword extraction, file statistics, row and file checks.

A fact row is one line of a headerless 19-column CSV feed: ``c9`` is a location code whose
prefix names the country and ``c15`` is the search keyword; the other fields are carried as text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.context import size_limit
from tessera.functions.text import clean_keyword, strip_nul

FACT_COLUMNS = [f"c{i}" for i in range(1, 20)]
COUNTRY_COLUMN = "c9"
KEYWORD_COLUMN = "c15"
# Repeated lines that are looked up in every task; with more of them, all rows are grouped.
BROADCAST_REPEATS = 2_000_000


def filter_prefix(df: DataFrame, column: str, prefix: str) -> DataFrame:
    """Rows whose ``column`` starts with ``prefix`` (case-sensitive).

    An empty prefix keeps every row, nulls included. The test is on the raw column so that it
    reaches the Parquet scan as a pushed ``StringStartsWith`` filter.
    """
    if prefix == "":
        return df
    return df.filter(F.col(column).startswith(prefix))


def with_keyword(df: DataFrame, source: str = KEYWORD_COLUMN, name: str = "keyword") -> DataFrame:
    """Add the cleaned keyword: NUL bytes removed, empty meaning none."""
    return df.withColumn(name, clean_keyword(source))


def country_facts(facts: DataFrame, prefix: str) -> DataFrame:
    """Fact rows of one country, with the cleaned ``keyword`` column added."""
    return with_keyword(filter_prefix(facts, COUNTRY_COLUMN, prefix))


def distinct_keywords(facts: DataFrame, prefix: str) -> DataFrame:
    """Distinct cleaned keywords among fact rows of one country (case and spaces kept).

    The aggregation is partial on the map side, so a keyword that holds a large share of the
    rows is reduced to one row per task before the shuffle.
    """
    return (
        country_facts(facts.select(COUNTRY_COLUMN, KEYWORD_COLUMN), prefix)
        .select("keyword")
        .filter(F.col("keyword").isNotNull())
        .distinct()
    )


def drop_empty_keywords(df: DataFrame, column: str = "keyword") -> DataFrame:
    """Remove null and empty keywords."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) != ""))


def strip_nul_fields(df: DataFrame, columns: list[str] = FACT_COLUMNS) -> DataFrame:
    """Remove NUL bytes from every listed string field, keeping the column order."""
    return df.select(*[strip_nul(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def repeated_lines(facts: DataFrame) -> DataFrame:
    """(line): the hash of each file name and line number that stands in more than one row."""
    lines = facts.select(F.xxhash64("file_name", "line_no").alias("line"))
    return lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("line")


def one_row_per_line(facts: DataFrame, repeated: DataFrame) -> DataFrame:
    """Fact rows, of each file's line only the least.

    With up to :data:`BROADCAST_REPEATS` lines (setting ``spark.tessera.broadcastRepeats``) in ``repeated``, which is
    :func:`repeated_lines` kept as a table, only their rows are grouped and all others pass without a shuffle.
    """

    def least(rows: DataFrame) -> DataFrame:
        first = rows.groupBy("file_name", "line_no").agg(F.min(F.struct(*FACT_COLUMNS)).alias("r"))
        return first.select("file_name", "line_no", "r.*")

    if repeated.count() > size_limit(facts.sparkSession, "broadcastRepeats", BROADCAST_REPEATS):
        return least(facts)
    same = F.xxhash64("file_name", "line_no") == F.col("line")
    again = facts.join(F.broadcast(repeated), same, "left_semi")
    return facts.join(F.broadcast(repeated), same, "left_anti").unionByName(least(again))


def scan_statistics(facts: DataFrame, prefix: str, file_column: str = "file_name") -> DataFrame:
    """Per file: all data rows, rows of the country, and distinct keywords among those rows."""
    matching = F.col(COUNTRY_COLUMN).startswith(prefix) if prefix else F.lit(True)
    kw = clean_keyword(KEYWORD_COLUMN)
    return facts.groupBy(file_column).agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.coalesce(matching, F.lit(False))).alias("matching_rows"),
        F.count_distinct(F.when(matching, kw)).alias("distinct_keywords"),
    )


def flag_short_rows(facts: DataFrame) -> DataFrame:
    """Mark rows that ended before the keyword column (``c15`` is null)."""
    return facts.withColumn("short", F.col(KEYWORD_COLUMN).isNull())


def quarantine_short_rows(facts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split fact rows into (rows that hold a keyword, short rows, per-file short-row counts)."""
    flagged = flag_short_rows(facts)
    good = flagged.filter(~F.col("short")).drop("short")
    short = flagged.filter(F.col("short")).drop("short")
    counts = short.groupBy("file_name").agg(F.count(F.lit(1)).alias("skipped_rows"))
    return good, short, counts


def gate_files(facts: DataFrame, check: F.Column | None = None) -> DataFrame:
    """Admit or reject whole files: a file is admitted iff ``check`` holds on all its rows.

    The default check is that the row reaches the keyword column.
    """
    ok = F.col(KEYWORD_COLUMN).isNotNull() if check is None else check
    return facts.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.bool_and(F.coalesce(ok, F.lit(False))), F.lit(True)).alias("admitted"),
    )


def split_by_gate(facts: DataFrame, gate: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of admitted files and rows of rejected files, via semi joins on the gate table."""
    admitted = gate.filter("admitted").select("file_name")
    rejected = gate.filter(~F.col("admitted")).select("file_name")
    return (
        facts.join(admitted, "file_name", "left_semi"),
        facts.join(rejected, "file_name", "left_semi"),
    )


def sample_keywords(keywords: DataFrame, n: int, seed: int, column: str = "keyword") -> DataFrame:
    """At most ``n`` distinct keywords, chosen by a seeded hash of the text.

    The keywords with the ``n`` smallest (hash, text) pairs are kept, so the choice depends only
    on the seed and the set of keywords, never on partitioning. Instead of a global sort, the
    top 16 bits of the hash split the keywords into 65,536 buckets: a small count per bucket
    (at most 65,536 rows reach the driver) finds the bucket where the sample ends, every bucket
    before it is kept whole, and only that one bucket is sorted.
    """
    distinct = keywords.select(column).filter(F.col(column).isNotNull()).distinct()
    h = F.xxhash64(F.lit(seed), F.col(column))
    hashed = distinct.select(column, h.alias("_h"), F.shiftrightunsigned(h, 48).alias("_b"))
    counts = sorted((r["_b"], r["n"]) for r in hashed.groupBy("_b").agg(F.count(F.lit(1)).alias("n")).collect())
    seen = 0
    for bucket, cnt in counts:
        if seen + cnt >= n:
            whole = hashed.filter(F.col("_b") < bucket)
            edge = hashed.filter(F.col("_b") == bucket).orderBy("_h", column).limit(n - seen)
            return whole.unionByName(edge).select(column)
        seen += cnt
    return distinct


def daily_totals(facts: DataFrame, category: str) -> DataFrame:
    """Facts and their impressions, clicks, cost and conversions per report date, category and currency.

    A date that is no calendar date and a blank currency are null. A value that is no plain
    decimal number counts as 0, so no fact is dropped.
    """
    def amount(c: str) -> Column:
        return F.sum(F.when(F.col(c).rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"), F.col(c).cast("double")).otherwise(0.0))

    date = F.when(F.col("c1").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date("c1", "yyyy-MM-dd"))
    currency = F.nullif(F.upper(F.btrim("c16", F.lit(" \t\n\r\f\v"))), F.lit(""))
    return facts.groupBy(date.alias("report_date"), F.col(category).alias("category"), currency.alias("currency")).agg(
        F.count(F.lit(1)).alias("facts"), amount("c11").alias("impressions"), amount("c12").alias("clicks"),
        amount("c13").alias("cost"), amount("c18").alias("conversions"),
    )
