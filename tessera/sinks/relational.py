"""Relational loading: append by column position and count rows around the load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FORECAST_DDL = (
    "`2t` FLOAT, sf FLOAT, sp FLOAT, tcc FLOAT, tp FLOAT, ws FLOAT, rh FLOAT, region STRING, "
    "strRegion BIGINT, geonameId BIGINT, validTime TIMESTAMP_NTZ, validityDateTime TIMESTAMP_NTZ"
)


def create_forecast_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the fixed-column forecast table as a Parquet table at ``location``."""
    spark.sql(f"CREATE TABLE {name} ({FORECAST_DDL}) USING parquet LOCATION '{location}'")


def append_by_position(spark: SparkSession, rows: DataFrame, table: str) -> tuple[int, int]:
    """Append ``rows`` to a catalog table, mapping fields by position; return counts before/after."""
    before = spark.table(table).count()
    rows.write.insertInto(table)
    after = spark.table(table).count()
    return before, after


def jdbc_row_count(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> int:
    """``SELECT count(*)`` of a JDBC table, run by the database."""
    q = f"(SELECT COUNT(*) AS n FROM {table}) counted"
    return int(spark.read.jdbc(url, q, properties=properties or {}).first()[0])


def jdbc_append(spark: SparkSession, rows: DataFrame, url: str, table: str, columns: list[str],
                properties: dict[str, str] | None = None) -> tuple[int, int]:
    """Append ``rows`` to a JDBC table, naming its columns by position; counts before and after.

    Credentials travel in ``properties`` and are never logged.
    """
    before = jdbc_row_count(spark, url, table, properties)
    rows.toDF(*columns).write.jdbc(url, table, mode="append", properties=properties or {})
    after = jdbc_row_count(spark, url, table, properties)
    return before, after
