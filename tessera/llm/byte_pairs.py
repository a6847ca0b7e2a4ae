"""Byte-level BPE: whole texts to token ids and back, by the ranks of a given vocabulary."""

from __future__ import annotations

import base64
import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.lookup import Lookup
from tessera.llm.pieces import split
from tessera.llm.text_arrays import ranges, runs, span_hashes, utf8

#: Pieces with more bytes are merged one by one with a heap, so that time stays near linear.
LONG_PIECE = 64
#: Text that is encoded at once: each distinct piece in it is merged once and remembered for the rest.
RUN_BYTES = 4 << 20
_SHIFT = 20
_NEVER = (1 << _SHIFT) - 1


class BytePairs:
    """A vocabulary: tokens by id, merges as left << 20 | right -> id, and special tokens by their bytes.

    A merge's id is also its rank: the lower goes first.
    """

    def __init__(self, tokens: dict[int, bytes], merges: dict[int, int], specials: dict[bytes, int]):
        self.tokens, self.merges, self.specials = tokens, merges, specials
        ids = {token: i for i, token in tokens.items()}
        self.of_byte = np.array([ids[bytes([b])] for b in range(256)])
        self._ranks = Lookup(np.array([*merges]), np.array([*merges.values()]), _NEVER)
        by_id = [tokens.get(i, b"") for i in range(max([*tokens, *specials.values()]) + 1)]
        for special, i in specials.items():
            by_id[i] = special
        self._bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self._bounds = np.concatenate(([0], np.cumsum([len(token) for token in by_id])))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts on end, where each text's ids begin and the end). Special tokens are plain text."""
        data, starts, first = split(texts)
        _, at, inverse = np.unique(span_hashes(data, starts[:-1], starts[1:]), return_index=True, return_inverse=True)
        ids, bounds = self.merge(data, starts[at], starts[at + 1])
        sizes = np.diff(bounds)[inverse]
        counted = np.concatenate(([0], np.cumsum(sizes)))
        return ids[ranges(bounds[inverse], sizes)], counted[first]

    def encode_with_specials(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """As encode, but a special token's string in a text becomes its id."""
        parts, n_parts, special = self.cut_specials(texts)
        ids, bounds = self.encode(parts)
        follows = np.ones(len(parts), np.int64)
        follows[np.cumsum(n_parts) - 1] = 0  # no special token comes after a text's last part
        whole = np.insert(ids, bounds[1:][follows > 0], special) if special else ids
        sizes = np.add.reduceat(np.diff(bounds) + follows, np.cumsum(n_parts) - n_parts) if len(texts) else n_parts
        return whole, np.concatenate(([0], np.cumsum(sizes)))

    def cut_specials(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, list[int]]:
        """(texts without special tokens, how many of them each text gave, ids of the special tokens between them)."""
        content = utf8(texts)[0].tobytes()
        if not any(special in content for special in self.specials):
            return texts, np.ones(len(texts), np.int64), []
        cut = re.compile("(" + "|".join(re.escape(s.decode()) for s in self.specials) + ")")
        parts = [cut.split(text or "") for text in texts.to_pylist()]  # every second part is special
        return (
            pa.array([x for text in parts for x in text[::2]], pa.string()),
            np.array([len(text) // 2 + 1 for text in parts]),
            [self.specials[x.encode()] for text in parts for x in text[1::2]],
        )

    def merge(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all pieces on end, where each piece's ids begin and the end).

        In every round each unfinished piece merges its pair of least rank, the leftmost first.
        """
        done: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []  # pieces, sizes, ids
        sizes = ends - starts
        long = np.flatnonzero(sizes > LONG_PIECE)
        for piece in long:
            ids = np.array(self.merge_long(data[starts[piece] : ends[piece]]))
            done.append((np.array([piece]), np.array([len(ids)]), ids))
        pieces = np.flatnonzero(sizes <= LONG_PIECE)
        sizes = sizes[pieces]
        ids = self.of_byte[data[ranges(starts[pieces], sizes)]]
        ranks = np.full(len(ids), _NEVER)
        ranks[:-1] = self._ranks[ids[:-1] << _SHIFT | ids[1:]]
        ranks[np.cumsum(sizes) - 1] = _NEVER
        while len(pieces):
            begins = np.cumsum(sizes) - sizes
            least = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), begins)
            at, rank = least & 0xFFFFFFFF, least >> 32
            goes_on = rank != _NEVER
            if not goes_on.all():
                done.append((pieces[~goes_on], sizes[~goes_on], ids[np.repeat(~goes_on, sizes)]))
            kept = np.repeat(goes_on, sizes)
            at, rank, last = at[goes_on], rank[goes_on], (begins + sizes - 1)[goes_on]
            first = begins[goes_on]
            ids[at] = rank
            kept[at + 1] = False
            after = np.minimum(at + 2, len(ids) - 1)
            ranks[at] = np.where(at + 1 < last, self._ranks[rank << _SHIFT | ids[after]], _NEVER)
            before = np.flatnonzero(at > first)
            ranks[at[before] - 1] = self._ranks[ids[at[before] - 1] << _SHIFT | rank[before]]
            ids, ranks, pieces, sizes = ids[kept], ranks[kept], pieces[goes_on], sizes[goes_on] - 1
        if not done:
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        pieces, sizes, ids = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(pieces)
        ids = ids[ranges((np.cumsum(sizes) - sizes)[order], sizes[order])]
        return ids, np.concatenate(([0], np.cumsum(sizes[order])))

    def merge_long(self, piece: np.ndarray) -> list[int]:
        """The ids of one piece, in time near linear in its length."""
        rank = self.merges.get
        ids: list[int | None] = self.of_byte[piece].tolist()
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = [(r, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (r := rank(ids[i] << _SHIFT | ids[i + 1])) is not None]
        heapq.heapify(heap)
        while heap:
            merged, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j < 0 or ids[j] != right:
                continue  # one side has been merged meanwhile
            ids[i], ids[j], after[i] = merged, None, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (r := rank(ids[a] << _SHIFT | ids[b])) is not None:
                    heapq.heappush(heap, (r, a, ids[a], ids[b]))
        return [i for i in ids if i is not None]

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(bytes of all tokens on end, where each token begins and the end)."""
        starts = self._bounds[ids]
        sizes = self._bounds[ids + 1] - starts
        return self._bytes[ranges(starts, sizes)], np.concatenate(([0], np.cumsum(sizes)))


def load_ranks(path: str) -> BytePairs:
    """A vocabulary of lines "base64 rank"; any two tokens merge whose bytes together are a token."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    merges = {
        ranks[token[:i]] << _SHIFT | ranks[token[i:]]: rank
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    }
    return BytePairs({rank: token for token, rank in ranks.items()}, merges, {})


def load_merges(path: str) -> BytePairs:
    """A tokenizer in JSON whose tokens spell bytes as printable characters, with a list of merges.

    Its special tokens are recognised in texts, as that format's library does by default.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    spelled = _spelled_bytes()
    vocabulary = stored["model"]["vocab"]
    merges = {}
    for pair in stored["model"]["merges"]:
        left, right = pair.split(" ") if isinstance(pair, str) else pair
        merges[vocabulary[left] << _SHIFT | vocabulary[right]] = vocabulary[left + right]
    ranks = list(merges.values())
    if ranks != sorted(ranks):
        raise ValueError("the merges' tokens are not numbered in the order of the merges")
    tokens = {i: bytes(spelled[c] for c in token) for token, i in vocabulary.items() if all(c in spelled for c in token)}
    specials = {t["content"].encode(): t["id"] for t in stored.get("added_tokens", []) if t["special"]}
    return BytePairs(tokens, merges, specials)


def _spelled_bytes() -> dict[str, int]:
    """Printable Latin-1 characters stand for themselves, other bytes for characters from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


loaded_ranks, loaded_merges = cache(load_ranks), cache(load_merges)


def encode_and_decode(documents: DataFrame, ranks_path: str, *, text_column: str = "text") -> DataFrame:
    """Each text's ids, and the text decoded from them, beside the other columns.

    Adds token_ids array<int>, token_offsets array<long> (the byte that each token begins at) and
    decoded binary, replacing columns of these names. A null text reads as empty. ranks_path must
    be readable on all executors.
    """
    names = ("token_ids", "token_offsets", "decoded")
    kept = documents.drop(*[n for n in names if n != text_column])
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema), "token_ids array<int>, token_offsets array<long>, decoded binary"])
    return kept.mapInArrow(partial(_encode_and_decode, path=ranks_path, column=text_column), schema)


def _encode_and_decode(batches: Iterator[pa.RecordBatch], path: str, column: str) -> Iterator[pa.RecordBatch]:
    codec = loaded_ranks(path)
    for run, ids, bounds in _encoded_runs(batches, codec, column):
        decoded, starts = codec.decode(ids)
        texts = starts[bounds]
        offsets = starts[:-1] - np.repeat(texts[:-1], np.diff(bounds))
        lists = bounds.astype(np.int32)
        added = [
            pa.ListArray.from_arrays(lists, pa.array(ids.astype(np.int32))),
            pa.ListArray.from_arrays(lists, pa.array(offsets)),
            pa.Array.from_buffers(pa.binary(), run.num_rows, [None, pa.py_buffer(texts.astype(np.int32)), pa.py_buffer(decoded)]),
        ]
        yield pa.RecordBatch.from_arrays([*run.columns, *added], [*run.schema.names, "token_ids", "token_offsets", "decoded"])


def _encoded_runs(batches: Iterator[pa.RecordBatch], codec: BytePairs, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for run in runs(batch, column, RUN_BYTES):
            yield run, *codec.encode(run.column(column))


def round_trip_digests(documents: DataFrame, ranks_path: str, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id, n_tokens, and SHA-256 of its ids (decimal, comma-joined) and of the decoded bytes.

    The same codec as encode_and_decode, with the digests taken where the ids are, so that long
    lists of ids don't leave the worker. Rows with a null or repeated id are treated as any other.
    """
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    schema = f"id {rows.schema[0].dataType.simpleString()}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(partial(_digests, path=ranks_path), schema).withColumnRenamed("id", id_column)


def _digests(batches: Iterator[pa.RecordBatch], path: str) -> Iterator[pa.RecordBatch]:
    codec = loaded_ranks(path)
    # Every id as ",digits", filled up with zero bytes that are dropped again.
    written = np.array([f",{i}" for i in range(max(codec.tokens) + 1)], "S")
    written = written.view(np.uint8).reshape(len(written), -1)
    for run, ids, bounds in _encoded_runs(batches, codec, "text"):
        decoded, starts = codec.decode(ids)
        texts = starts[bounds]
        of_ids, of_text = [], []
        for i in range(run.num_rows):
            digits = written[ids[bounds[i] : bounds[i + 1]]].ravel()
            of_ids.append(hashlib.sha256(digits[digits != 0][1:]).hexdigest())
            of_text.append(hashlib.sha256(decoded[texts[i] : texts[i + 1]]).hexdigest())
        yield pa.RecordBatch.from_arrays(
            [run.column("id"), pa.array(np.diff(bounds)), pa.array(of_ids), pa.array(of_text)],
            ["id", "n_tokens", "ids_sha256", "decoded_sha256"],
        )


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
