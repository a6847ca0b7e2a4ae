"""A feed of archive uploads, read as they arrive: each file is loaded once, when a complete upload of it is there.

A batch first records what it is going to do with each upload and when it began (``intents``), then writes the rows
(``rows``), and last records what it did (``log``). Every record is one file that appears whole or not at all. A batch
that is run again after a failure follows its own intents, replaces its own rows, and leaves a written log alone, so
nothing is loaded twice and no logged time changes. The log is also what later batches and restarts know loaded names from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import read_or_empty
from tessera.operators.offers import OFFER_FIELDS
from tessera.operators.uploads import LOADED, OFFER_KEY, check_uploads, decide, loaded_offers
from tessera.streaming.files import batch_path, file_stream, run_until_idle

UPLOAD_SCHEMA = "upload_id bigint, file_name string, uploaded_at timestamp_ntz, content binary"
INTENT_SCHEMA = "upload_id bigint, file_name string, outcome string, started_at timestamp"
LOG_SCHEMA = "upload_id bigint, file_name string, outcome string, rows bigint, started_at timestamp, ended_at timestamp"
ROW_SCHEMA = "upload_id bigint, file_name string, member_path string, line_no bigint, " + ", ".join(f"{n} {t}" for n, t in OFFER_FIELDS)


def stream_offer_uploads(spark: SparkSession, folder: str, out: str, checkpoint: str) -> None:
    """Load the uploads that are in ``folder`` now, Parquet rows of :data:`UPLOAD_SCHEMA`, and stop.

    Uploads of a name have to arrive in the order of ``upload_id``. An incomplete one loads nothing and blocks nothing.
    """

    def batch(uploads: DataFrame, batch_id: int) -> None:
        log = batch_path(f"{out}/log", batch_id)
        if not read_or_empty(spark, log, LOG_SCHEMA).isEmpty():
            return
        intents = _intents(uploads, out, batch_id)
        rows = batch_path(f"{out}/rows", batch_id)
        loaded_offers(uploads, intents).write.mode("overwrite").parquet(rows)
        _write_log(intents, spark.read.schema(ROW_SCHEMA).parquet(rows), log)

    run_until_idle(file_stream(spark, folder, UPLOAD_SCHEMA), checkpoint, batch=batch)


def _intents(uploads: DataFrame, out: str, batch_id: int) -> DataFrame:
    """What the batch does with each upload; taken from its first attempt if there was one."""
    spark, path = uploads.sparkSession, batch_path(f"{out}/intents", batch_id)
    written = read_or_empty(spark, path, INTENT_SCHEMA)
    if written.isEmpty():
        loaded = read_load_log(spark, out).filter(F.col("outcome") == LOADED)
        decided = decide(check_uploads(uploads), loaded).withColumn("started_at", F.current_timestamp())
        decided.coalesce(1).write.mode("overwrite").parquet(path)
    return spark.read.schema(INTENT_SCHEMA).parquet(path)


def _write_log(intents: DataFrame, rows: DataFrame, path: str) -> None:
    counts = rows.groupBy("upload_id").agg(F.count("*").alias("rows"))
    loaded = F.col("outcome") == LOADED
    done = intents.join(counts, "upload_id", "left").select(
        "upload_id", "file_name", "outcome",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.when(loaded, F.col("started_at")).alias("started_at"),
        F.when(loaded, F.current_timestamp()).alias("ended_at"),
    )
    done.coalesce(1).write.mode("overwrite").parquet(path)


def read_load_log(spark: SparkSession, out: str) -> DataFrame:
    """One row for each upload: its outcome, the rows loaded, and when its load began and ended."""
    return read_or_empty(spark, f"{out}/log", LOG_SCHEMA).select("upload_id", "file_name", "outcome", "rows", "started_at", "ended_at")


def read_offers(spark: SparkSession, out: str) -> DataFrame:
    """The offer lines of all loaded uploads."""
    return read_or_empty(spark, f"{out}/rows", ROW_SCHEMA).select(*OFFER_KEY, *[n for n, _ in OFFER_FIELDS])
