"""Delimited and JSON-lines outputs.

Spark's CSV writer trims white space and drops quotes around empty strings unless told
otherwise; these writers keep every field as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": '""',
}

ISO_Z = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def write_csv(df: DataFrame, path: str, header: bool = False, sep: str = ",",
              single_file: bool = False, max_records_per_file: int | None = None,
              partition_by: list[str] | None = None, timestamp_format: str | None = None) -> None:
    """Write CSV with a chosen delimiter, with or without a header.

    ``single_file`` coalesces to one task and is meant for small outputs only.
    """
    out = df.coalesce(1) if single_file else df
    w = out.write.mode("errorifexists").options(**CSV_OPTIONS).option("header", header).option("sep", sep)
    if max_records_per_file:
        w = w.option("maxRecordsPerFile", max_records_per_file)
    if timestamp_format:
        w = w.option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.csv(path)


def write_csv_per_file(df: DataFrame, path: str, file_column: str = "file_name") -> None:
    """Headerless CSV, one output folder per input file, named by the file's stem
    (``<path>/file=<name without folder and extension>/``)."""
    from tessera.functions.text import file_stem

    stems = df.withColumn("file", file_stem(file_column)).drop(file_column)
    write_csv(stems, path, header=False, partition_by=["file"])


def write_jsonl(df: DataFrame, path: str, ignore_null_fields: bool = True,
                timestamp_format: str = ISO_Z) -> None:
    """One JSON object per line; times as ISO text ending in Z."""
    (
        df.write.mode("errorifexists")
        .option("ignoreNullFields", ignore_null_fields)
        .option("timestampNTZFormat", timestamp_format)
        .option("timestampFormat", timestamp_format)
        .json(path)
    )
