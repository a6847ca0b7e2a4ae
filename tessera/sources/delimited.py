"""Delimited-text and word-vector readers for feeds that arrive as files rather than tables.

Fact feeds are headerless 19-column CSV files; other feeds carry a header line. Region lists are
headerless nine-column CSV files. Word vectors arrive in the common text format: an optional
``<count> <dimension>`` line, then one ``word v1 ... vD`` line per word.

Every reader is a lazy Spark scan: the files are split across tasks, and column pruning and
filters reach the reader as usual. Nothing is read on the driver.
"""

from __future__ import annotations

import csv
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from tessera.operators.keywords import FACT_COLUMNS

FACT_SCHEMA = StructType([StructField(c, StringType()) for c in FACT_COLUMNS])

# Column order of a headerless region list.
REGION_SCHEMA = StructType([
    StructField("strRegion", LongType()),
    StructField("region", StringType()),
    StructField("country", StringType()),
    StructField("geonameId", LongType()),
    StructField("lat_a", DoubleType()),
    StructField("lon_a", DoubleType()),
    StructField("lat_b", DoubleType()),
    StructField("lon_b", DoubleType()),
    StructField("extra", LongType()),
])

# Spark's CSV reader turns any field equal to its null marker into null, and its default marker
# is the empty string, so a quoted empty field would be read as null too. With a marker that does
# not occur in data, an unquoted empty field is null and a quoted empty field stays "".
NEVER_NULL = "\u0001\u0002no-null\u0002\u0001"

SHORT_ROW_ERROR = "row too short to hold column"
# The field counter drops doubled quotes first, then every quoted run: two flat patterns with
# no repeated group, so that a long quoted field cannot nest the regex engine deeply.
DOUBLED_QUOTE = '""'
QUOTED_RUN = '"[^"]*"'


def csv_read_options(sep: str = ",", header: bool = False) -> dict[str, str]:
    """Reader options shared by the batch readers here and the file-feed streams."""
    return {
        "header": str(header).lower(),
        "sep": sep,
        "quote": '"',
        "escape": '"',
        "multiLine": "false",
        "mode": "PERMISSIVE",
        "nullValue": NEVER_NULL,
    }


def _csv(spark: SparkSession, sep: str, header: bool):
    return spark.read.options(**csv_read_options(sep, header))


def read_fact_files(spark: SparkSession, path: str, sep: str = ",",
                    glob: str | None = None) -> DataFrame:
    """Headerless fact files as ``file_name`` plus text columns ``c1..c19``.

    An unquoted empty field and a field that a short row never reached are null; a quoted empty
    field stays an empty string. ``file_name`` is the file's name without its folder.
    """
    reader = _csv(spark, sep, header=False).schema(FACT_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.csv(path)
    return df.select(F.col("_metadata.file_name").alias("file_name"), *FACT_COLUMNS)


def _field_count(raw: F.Column, sep: str) -> F.Column:
    """Number of fields in a raw CSV line (quoted fields may hold the separator)."""
    bare = F.regexp_replace(F.regexp_replace(raw, DOUBLED_QUOTE, ""), QUOTED_RUN, "")
    return F.size(F.split(bare, re.escape(sep)))


def _headed(spark: SparkSession, path: str, column: str, sep: str, multi_line: bool) -> DataFrame:
    """Data rows of headed CSV files: ``file_name``, the column's ``value`` and whether the row is ``short``.

    Only a file's first line is its header, and blank lines are not rows. The reader hands over
    the raw text of rows with too few or too many fields; where such a row has no value, its
    fields are counted to tell an empty field from one that the row never reached.
    """
    reader = _csv(spark, sep, header=True).option("multiLine", multi_line)
    header = reader.csv(path).columns
    if column not in header:
        raise ValueError(f"no column {column!r} in the header of {path}")
    raw = "_raw_" + "_".join(header)  # a name that no column has
    schema = StructType([StructField(c, StringType()) for c in [*header, raw]])
    rows = reader.options(columnNameOfCorruptRecord=raw, columnPruning=False).schema(schema).csv(path)
    value, text = F.col(f"`{column}`"), F.col(f"`{raw}`")
    short = value.isNull() & text.isNotNull() & (_field_count(text, sep) <= header.index(column))
    return rows.select(F.col("_metadata.file_name").alias("file_name"), F.coalesce(value, F.lit("")).alias("value"), short.alias("short"))


def read_column(spark: SparkSession, path: str, column: str, sep: str = ",",
                errors: str = "raise", multi_line: bool = False) -> DataFrame:
    """One named column of headed CSV files, as text, keeping repeated values.

    A row too short to reach the column either stops the job (``errors='raise'``) or is left
    out (``errors='skip'``); :func:`short_row_counts` tells how many were left out. A field that
    is present but empty is the empty string. With ``multi_line``, quoted fields may hold line
    breaks; each file is then read by one task.
    """
    if errors not in ("raise", "skip"):
        raise ValueError("errors must be 'raise' or 'skip'")
    rows = _headed(spark, path, column, sep, multi_line)
    if errors == "skip":
        return rows.filter(~F.col("short")).select(F.col("value").alias(column))
    checked = F.when(F.col("short"), F.raise_error(F.lit(f"{SHORT_ROW_ERROR} {column!r}"))).otherwise(F.col("value"))
    return rows.select(checked.alias(column))


def short_row_counts(spark: SparkSession, path: str, column: str, sep: str = ",",
                     multi_line: bool = False) -> DataFrame:
    """Per file, data rows and rows too short to reach ``column``."""
    return (
        _headed(spark, path, column, sep, multi_line)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if("short").alias("skipped_rows"))
    )


def read_named_columns(spark: SparkSession, path: str, columns: list[str], sep: str = ",") -> DataFrame:
    """Named columns of headed CSV files as text, each found by the header of its own file.

    The files may order their columns differently and have others besides; a file that lacks a column has nulls
    there. Empty fields are null. Only a file's first line is its header, and quoted fields may not span lines.
    Finding the headers reads the first block of each file once more.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place")
    )
    headers = lines.filter("block = 0").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    layouts = {r.header: next(csv.reader([r.header.rstrip("\r")], delimiter=sep), []) for r in headers.select("header").distinct().collect()}
    fields = [f"field{i}" for i in range(max(map(len, layouts.values()), default=0) or 1)]
    rows = _csv(spark, sep, header=True).option("lineSep", "\n").schema(StructType([StructField(f, StringType()) for f in fields])).csv(path)
    rows = rows.select("*", F.col("_metadata.file_path").alias("file")).join(headers, "file")

    def found(column: str) -> F.Column:
        value = F.lit(None).cast("string")
        for header, names in layouts.items():
            if column in names:
                value = F.when(F.col("header") == header, F.nullif(F.col(fields[names.index(column)]), F.lit(""))).otherwise(value)
        return value.alias(column)

    return rows.select(*map(found, columns))


def read_table_csv(spark: SparkSession, path: str, sep: str = ",",
                   sampling_ratio: float = 1.0) -> DataFrame:
    """A headed CSV table with inferred column types.

    Inference is an extra pass over the input; on large inputs pass a ``sampling_ratio`` below
    one, or read with a schema instead.
    """
    return (
        _csv(spark, sep, header=True)
        .option("inferSchema", True)
        .option("samplingRatio", sampling_ratio)
        .csv(path)
    )


def read_regions_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headerless region list: id, name, country, geoname id, two corners, a spare number."""
    return _csv(spark, ",", header=False).schema(REGION_SCHEMA).csv(path)


def read_word_vectors_text(spark: SparkSession, path: str) -> DataFrame:
    """Word vectors from text files: ``word`` and ``vector array<float>``.

    A ``<count> <dimension>`` line is recognised by having exactly two fields and skipped. Lines
    may end in a space.
    """
    parts = F.split(F.rtrim(F.col("value")), " ")
    return (
        spark.read.text(path)
        .select(parts.alias("p"))
        .filter(F.size("p") > 2)
        .select(
            F.col("p")[0].alias("word"),
            F.slice("p", 2, F.size("p") - 1).cast("array<float>").alias("vector"),
        )
    )
