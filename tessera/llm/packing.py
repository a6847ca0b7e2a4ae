"""Training sequences that never cross documents, by cutting documents at powers of two.

A document of n tokens becomes n // longest sequences of the longest length and one for each
binary digit 1 of the rest. Every sequence is then full. Sequences of equal length are put into
buckets, each the size of a training batch, so nothing is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.byte_pairs import loaded_merges
from tessera.llm.text_arrays import runs

#: Text that is encoded at once.
RUN_BYTES = 4 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    longest: int = 2048,
    end_id: int = 1,
    bucket_tokens: int = 1 << 16,
    with_ids: bool = True,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """One row for each sequence: the document's id, start (its tokens before this piece), length,
    ids_crc32 (of the ids as little-endian 32-bit numbers), doc_tokens, sequence_id, offset, bucket_id,
    and with_ids the token_ids themselves.

    Each text gets end_id after its own tokens, so an empty or null text is a sequence of one. longest
    must be a power of two. A piece fills its sequence, so offset is always 0. Sequence ids are
    different but not dense. Rows with null or repeated ids are packed like any other.

    A bucket holds sequences of one length and at most bucket_tokens tokens (one sequence, if that
    is longer). Each task fills its own buckets, so no row moves and a common length is no burden;
    only its last bucket of each length can be left partly filled.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    schema = f"id {rows.schema[0].dataType.simpleString()}, start long, length long, ids_crc32 long, doc_tokens long, bucket_id long"
    schema += ", token_ids array<int>" * with_ids
    make = partial(_pieces, path=tokenizer_path, longest=longest, end_id=end_id, bucket_tokens=bucket_tokens, with_ids=with_ids)
    pieces = rows.mapInArrow(make, schema)
    numbered = pieces.withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    columns = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "bucket_id", *["token_ids"] * with_ids]
    return numbered.select(columns).withColumnRenamed("id", id_column)


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Write the sequences to a new folder with one sub-folder for each length, the buckets in it one after the other."""
    sequences.sortWithinPartitions("length", "bucket_id", "sequence_id").write.partitionBy("length").parquet(path)


def power_of_two_pieces(sizes: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """(size number, piece length) for each piece, in document order, longer pieces first."""
    digits = longest >> np.arange(1, longest.bit_length())  # below longest, falling
    lengths = np.concatenate(([longest], digits))
    counts = np.column_stack((sizes // longest, (sizes[:, None] & digits) > 0)).astype(np.int64)
    owners = np.repeat(np.arange(len(sizes)), counts.sum(axis=1))
    return owners, np.repeat(np.tile(lengths, len(sizes)), counts.ravel())


class Buckets:
    """Numbers the buckets of one task: the task's partition, then the length's binary digit, then a count."""

    def __init__(self, partition: int, longest: int, tokens: int) -> None:
        self.first = partition << 40
        self.filled = np.zeros(longest.bit_length(), np.int64)
        self.room = np.maximum(tokens >> np.arange(longest.bit_length()), 1)

    def place(self, lengths: np.ndarray) -> np.ndarray:
        """The bucket of each of the next sequences."""
        digits = np.log2(lengths).astype(np.int64)
        order = np.argsort(digits, kind="stable")
        counts = np.bincount(digits, minlength=len(self.filled))
        earlier = np.empty(len(digits), np.int64)  # sequences of the same length before this one
        earlier[order] = np.arange(len(digits)) - (np.cumsum(counts) - counts)[digits[order]]
        numbers = (earlier + self.filled[digits]) // self.room[digits]
        self.filled += counts
        return self.first + (digits << 35) + numbers


def _pieces(
    batches: Iterator[pa.RecordBatch], path: str, longest: int, end_id: int, bucket_tokens: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    codec = loaded_merges(path)
    buckets = Buckets(TaskContext.get().partitionId(), longest, bucket_tokens)
    for batch in batches:
        for run in runs(batch, "text", RUN_BYTES):
            ids, bounds = codec.encode_with_specials(run.column("text"))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            sizes = np.diff(bounds) + 1
            owners, lengths = power_of_two_pieces(sizes, longest)
            ends = np.cumsum(lengths)
            cuts = [0, *ends.tolist()]
            sums = [zlib.crc32(ids[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)]
            starts = ends - lengths - (np.cumsum(sizes) - sizes)[owners]
            columns = {
                "id": run.column("id").take(pa.array(owners)),
                "start": pa.array(starts),
                "length": pa.array(lengths),
                "ids_crc32": pa.array(sums, pa.int64()),
                "doc_tokens": pa.array(sizes[owners]),
                "bucket_id": pa.array(buckets.place(lengths)),
            }
            if with_ids:
                columns["token_ids"] = pa.ListArray.from_arrays(np.array(cuts, np.int32), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_pydict(columns)
