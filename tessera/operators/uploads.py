"""Archives that are uploaded until they arrive whole: which upload of each file is loaded.

Uploads are rows ``(upload_id, file_name, content)``; a file that broke off on its way is sent again under the
same name. The first complete upload of a name is loaded, and what follows it is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.offers import OFFER_COLUMNS, offer_records
from tessera.sources.archives import check_archives, member_lines

INCOMPLETE, SKIPPED, LOADED = "incomplete", "skipped", "loaded"
OFFER_KEY = ["upload_id", "file_name", "member_path", "line_no"]


def _as_archives(uploads: DataFrame) -> DataFrame:
    return uploads.select(F.col("upload_id").cast("string").alias("path"), "content")


def check_uploads(uploads: DataFrame) -> DataFrame:
    """(upload_id, file_name, complete): whether an upload is a whole archive that can be read without a password."""
    checks = check_archives(_as_archives(uploads)).select(F.col("path").cast("bigint").alias("upload_id"), F.col("ok").alias("complete"))
    return uploads.select("upload_id", "file_name").join(checks, "upload_id")


def decide(checked: DataFrame, loaded_names: DataFrame | None = None) -> DataFrame:
    """(upload_id, file_name, outcome) for each checked upload.

    An incomplete upload is ``incomplete`` whatever came before it. Of the complete ones, the first of a name that isn't
    in ``loaded_names`` is ``loaded`` and the others are ``skipped``.
    """
    complete = checked.filter("complete")
    if loaded_names is not None:
        complete = complete.join(loaded_names.select("file_name"), "file_name", "left_anti")
    first = complete.groupBy("file_name").agg(F.min("upload_id").alias("upload_id")).select("upload_id", F.lit(True).alias("first"))
    outcome = F.when(~F.col("complete"), INCOMPLETE).when(F.col("first"), LOADED).otherwise(SKIPPED)
    return checked.join(first, "upload_id", "left").select("upload_id", "file_name", outcome.alias("outcome"))


def loaded_offers(uploads: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The typed offer lines of the uploads that ``outcomes`` marks as loaded."""
    chosen = outcomes.filter(F.col("outcome") == LOADED).select("upload_id", "file_name")
    whole = uploads.join(chosen.select("upload_id"), "upload_id", "left_semi")
    records = offer_records(member_lines(_as_archives(whole), checked=True))
    records = records.withColumn("upload_id", F.col("archive").cast("bigint")).join(chosen, "upload_id")
    return records.select(*OFFER_KEY, *OFFER_COLUMNS)
