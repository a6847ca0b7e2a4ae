"""Jobs over a folder of tables: each applies one operator to its whole table.

Tokenizer files are taken from the folder that TOKENIZER_DIR names on the driver; executors must
find them under the same path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.context import read_table, run_folder
from tessera.llm.byte_pairs import round_trip_digests, tokenizer_file
from tessera.llm.fingerprints import compare_with_next
from tessera.llm.near_duplicates import group_near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.page_text import extract_main_text
from tessera.llm.repeated_passages import repeated_passages
from tessera.llm.repetition import rate_repetition
from tessera.llm.search import build_index, search
from tessera.llm.secrets import secret_digests
from tessera.llm.token_counts import count_tokens
from tessera.llm.toxicity import score_documents, train_on


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's group of near duplicates (3-word shingles, similarity 0.85 or more)."""
    documents = read_table(spark, tables, "documents")
    groups = group_near_duplicates(documents, run_folder(spark, "near-duplicates"), shingle_words=3, percent=85)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages that occur in an earlier document or place, each with the occurrence that is kept."""
    return repeated_passages(read_table(spark, tables, "documents"), run_folder(spark, "passages"))


def repetition_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """How much each document repeats itself, and whether it is good enough to keep."""
    return rate_repetition(read_table(spark, tables, "documents"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(read_table(spark, tables, "pages"))


def secret_scan(spark: SparkSession, tables: str) -> DataFrame:
    """The places of credentials in each document."""
    return secret_digests(read_table(spark, tables, "documents"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's fingerprint, compared with that of an edited copy and of the next document."""
    return compare_with_next(read_table(spark, tables, "documents"))


def tokenizer_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them."""
    return round_trip_digests(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's length in bytes and tokens, and whether it has more than 512 tokens."""
    return count_tokens(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"))


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Each document's toxicity, by a model trained on the labelled documents that are not held out."""
    documents = read_table(spark, tables, "documents")
    return score_documents(documents, train_on(documents, read_table(spark, tables, "labels")))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Training sequences of 1 to 2048 tokens, each within one document."""
    return pack_documents(read_table(spark, tables, "documents"), tokenizer_file("byte_bpe_50k.json"), with_ids=False)


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    items = read_table(spark, tables, "benchmark")
    return search(build_index(read_table(spark, tables, "documents"), run_folder(spark, "search"), items), items)
