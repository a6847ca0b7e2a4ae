"""Token counts of whole texts from automata, without making the tokens.

Two automata work on a text. The first finds the pieces that are encoded one by one; chunks of
the text are maps between its states, which a parallel prefix scan composes (see pieces, scans).
The second is a transducer compiled from the BPE vocabulary. It reads a piece byte by byte, and
each transition carries the change in the number of tokens, which may be negative when tokens
fuse. The sum along a piece is its token count.

Why finitely many states do: the tokens of a string are those of a shorter prefix plus one last
token, and that token is the only one that stays apart from its neighbour when the two are
encoded together. So a state needs just the longest suffix that could still grow into a token,
and the last token at each place in it. States are compiled when a text first leads to them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.byte_pairs import RUN_BYTES, BytePairs, load_merges
from tessera.llm.lookup import Lookup
from tessera.llm.pieces import split
from tessera.llm.text_arrays import runs, span_hashes, utf8

#: Compiled transitions that a worker keeps at most; then it compiles afresh.
KEPT_TRANSITIONS = 1_500_000
_ZERO = 1 << 11  # a change of 0 tokens
_NO_TOKEN = -1
_UNKNOWN = -1


class TokenCounter:
    """The transducer of one vocabulary."""

    def __init__(self, codec: BytePairs):
        self.codec = codec
        self._ids = {token: i for i, token in codec.tokens.items()}
        self._growing = {token[:i] for token in self._ids for i in range(1, len(token))}
        self._start_over()

    def _start_over(self) -> None:
        first = (b"", (_NO_TOKEN,), (0,))
        self._states, self._numbers = [first], {first: 0}
        self._apart: dict[tuple[int, int], bool] = {}
        self._transitions = Lookup(np.zeros(0, np.int64), np.zeros(0, np.int64), _UNKNOWN)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text; special tokens in it count as one each, a null text has none."""
        parts, n_parts, _ = self.codec.cut_specials(texts)
        data, starts, first = split(parts)
        _, at, inverse = np.unique(span_hashes(data, starts[:-1], starts[1:]), return_index=True, return_inverse=True)
        counted = np.concatenate(([0], np.cumsum(self._count_pieces(data, starts[at], starts[at + 1])[inverse])))
        ends = np.concatenate(([0], np.cumsum(n_parts)))
        return np.diff(counted[first][ends]) + n_parts - 1

    def _count_pieces(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """All pieces advance together, the longest first, so that those still running lead the arrays."""
        if self._transitions.size > KEPT_TRANSITIONS:
            self._start_over()
        order = np.argsort(starts - ends, kind="stable")
        starts, sizes = starts[order], (ends - starts)[order]
        running = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0))
        state, total = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        for i, n in enumerate(running.tolist()):
            keys = state[:n] << 8 | data[starts[:n] + i]
            found = self._transitions[keys]
            if (found == _UNKNOWN).any():
                new = np.unique(keys[found == _UNKNOWN])
                self._transitions.add(new, np.array([self._compile(*divmod(key, 256)) for key in new.tolist()]))
                found = self._transitions[keys]
            state[:n] = found >> 12
            total[:n] += (found & 4095) - _ZERO
        counts = np.empty_like(total)
        counts[order] = total
        return counts

    def _compile(self, state: int, byte: int) -> int:
        """The transition from a state on a byte: next state << 12 | change in tokens + 2048."""
        suffix, lasts, counts = self._states[state]
        grown = suffix + bytes([byte])
        at = next(i for i in range(len(grown)) if (last := self._ids.get(grown[i:])) is not None and self._stay_apart(lasts[i], last))
        change = counts[at] + 1
        keep = next((i for i in range(len(grown)) if grown[i:] in self._growing), len(grown))
        reached = (grown[keep:], (*lasts[keep:], last), (*(c - change for c in counts[keep:]), 0))
        number = self._numbers.setdefault(reached, len(self._states))
        if number == len(self._states):
            self._states.append(reached)
        return number << 12 | change + _ZERO

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the two tokens' bytes together are encoded as just these two."""
        if (left, right) not in self._apart:
            tokens = [i for i in (left, right) if i != _NO_TOKEN]
            content = b"".join(map(self.codec.tokens.__getitem__, tokens))
            self._apart[left, right] = self.codec.merge_long(np.frombuffer(content, np.uint8)) == tokens
        return self._apart[left, right]


@cache
def _counter(path: str) -> TokenCounter:
    return TokenCounter(load_merges(path))


def count_tokens(
    documents: DataFrame, tokenizer_path: str, *, id_column: str = "doc_id", text_column: str = "text", limit: int = 512
) -> DataFrame:
    """Each document's id, n_bytes (UTF-8), n_tokens, and over_limit: whether it has more than limit tokens.

    Counts are those of the tokenizer's library on whole texts without added tokens. Null and
    empty texts have 0 of both. Rows with null or repeated ids each get a row.
    """
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    schema = f"id {rows.schema[0].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"
    return rows.mapInArrow(partial(_counted, path=tokenizer_path, limit=limit), schema).withColumnRenamed("id", id_column)


def _counted(batches: Iterator[pa.RecordBatch], path: str, limit: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in runs(batch, "text", RUN_BYTES):
            counts = _counter(path).count(run.column("text"))
            sizes = np.diff(utf8(run.column("text"))[1])
            yield pa.RecordBatch.from_arrays(
                [run.column("id"), pa.array(sizes), pa.array(counts), pa.array(counts > limit)],
                ["id", "n_bytes", "n_tokens", "over_limit"],
            )
