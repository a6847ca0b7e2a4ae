"""From raw documents to training sequences.

Each stage takes (spark, docs, tables) and returns what it keeps of docs, in the same columns; the
last returns packed sequences. Every stage's result is written as Parquet and read again, so the
stages share no lineage.

    corpus_pipeline.run(spark, "/data/tables").write.parquet("/data/sequences")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import read_table, run_folder, write_and_reload
from tessera.llm.byte_pairs import tokenizer_file
from tessera.llm.near_duplicates import group_near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.repeated_passages import remove_passages, repeated_passages
from tessera.llm.repetition import drop_repetitive
from tessera.llm.secrets import redact_secrets


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are too short or repeat too much of themselves."""
    return drop_repetitive(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the least id of each group (5-word shingles, similarity 0.8 or more).

    Rows that repeat an id are one document; rows without an id stay.
    """
    groups = group_near_duplicates(docs, run_folder(spark, "pipeline-groups"))
    copies = groups.where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut out passages that an earlier document has."""
    found = write_and_reload(repeated_passages(docs, run_folder(spark, "pipeline-phrases")), run_folder(spark, "pipeline-passages"))
    return _counted(remove_passages(docs, found))


def secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Mask credentials."""
    return _counted(redact_secrets(docs))


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the texts and cut them into sequences of 1 to 2048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality", quality),
    ("near_duplicates", near_duplicates),
    ("passages", passages),
    ("secrets", secrets),
    ("packing", packing),
]


def _counted(docs: DataFrame) -> DataFrame:
    """n_chars, where there is such a column, follows the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs, folder = read_table(spark, tables, "documents"), run_folder(spark, "pipeline")
    for name, stage in STAGES:
        docs = write_and_reload(stage(spark, docs, tables), f"{folder}/{name}")
    return docs
