"""A keyword vocabulary kept as a set of strings and merged with each new batch of keywords."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_SCHEMA = "keyword string"


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    """The stored vocabulary at ``path``; a store that does not exist yet is empty.

    Any other failure to read it (a corrupt or foreign file) is raised, so that a later write
    can never replace a vocabulary that was merely unreadable.
    """
    try:
        return spark.read.parquet(path).select(F.col("keyword").cast("string"))
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], VOCABULARY_SCHEMA)
        raise


def merge_vocabularies(old: DataFrame, new: DataFrame) -> DataFrame:
    """Exact set union of two keyword columns, without null or empty keywords."""
    both = old.select("keyword").unionByName(new.select("keyword"))
    return both.filter(F.col("keyword").isNotNull() & (F.col("keyword") != "")).distinct()


def merge_vocabulary(spark: SparkSession, store_path: str, new: DataFrame) -> DataFrame:
    """The stored vocabulary at ``store_path`` united with the ``keyword`` column of ``new``.

    Callers write the result as a new snapshot, never over ``store_path`` itself.
    """
    return merge_vocabularies(read_vocabulary(spark, store_path), new)
