"""Readers for landed forecast data: decoded grid messages and point-forecast JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POINT_FORECAST_SCHEMA = (
    "region string, strRegion bigint, issued string, "
    "forecast array<struct<validityDateTime: string, `2t`: double, sp: double, tcc: double, "
    "ws: double, rh: double, tp: double, sf: double>>"
)
POINT_PARAMETERS = ["2t", "sp", "tcc", "ws", "rh", "tp", "sf"]


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Decoded forecast messages stored as Parquet (one row per message)."""
    return spark.read.parquet(path)


def iso_utc(c: F.Column) -> F.Column:
    """An ISO-8601 time ending in Z, as a UTC timestamp without zone."""
    return F.to_timestamp_ntz(F.regexp_replace(c, "Z$", ""))


def parse_point_forecasts(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse (file_name, body) point-forecast files into one row per forecast record.

    A file name delivered more than once counts once. A body that is not a complete JSON
    document, or lacks its forecast list, goes to the quarantine output with its name.
    Returns (rows, quarantine): rows carry region, strRegion, validTime, validityDateTime and
    the parameters as doubles.
    """
    once = files.groupBy("file_name").agg(F.min("body").alias("body"))
    schema = POINT_FORECAST_SCHEMA + ", _corrupt string"
    parsed = once.select(
        "file_name",
        F.from_json("body", schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}).alias("j"),
    )
    bad_cond = F.col("j").isNull() | F.col("j._corrupt").isNotNull() | F.col("j.forecast").isNull()
    bad = parsed.filter(bad_cond).select("file_name", F.lit("unparsable body").alias("error"))
    good = parsed.filter(~bad_cond).select(
        "file_name", F.col("j.region").alias("region"), F.col("j.strRegion").alias("strRegion"),
        iso_utc(F.col("j.issued")).alias("validTime"), F.explode("j.forecast").alias("f"),
    )
    rows = good.select(
        "file_name", "region", "strRegion", "validTime",
        iso_utc(F.col("f.validityDateTime")).alias("validityDateTime"),
        *[F.col(f"f.`{p}`").cast("double").alias(p) for p in POINT_PARAMETERS],
    )
    return rows, bad
