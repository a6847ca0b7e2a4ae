"""Credentials in texts: known forms, and strings that pass for random.

Known forms are assignments to names such as password, access keys, and long hexadecimal runs.
Beyond them, every long unbroken string goes through a battery of tests over the alphabet of its
inferred encoding: chi-squared uniformity, runs about the middle, and serial correlation. A
string counts as a secret if no test tells it from random text, and if ordinary text would
hardly look so uniform, with letters and digits so mixed, at that length. The latter probabilities are controlled per document for
false discoveries (Benjamini and Hochberg), so a text with many long strings isn't flagged by chance.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.text_arrays import runs, utf8

#: Kinds in their order within one start. Lengths are those of the whole match, for assign of the value.
FORMS = {
    "assign": (re.compile(rb"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I), 1, 6),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(rb"[0-9a-f]+"), 0, 24),
}
_LONG_HEX = re.compile(rb"[0-9a-f]{24,}")  # the runs that are long enough, found faster
KINDS = (*FORMS, "random")
_UNBROKEN = re.compile(rb"[A-Za-z0-9+/_-]{20,}={0,2}")


class Encoding(NamedTuple):
    """An alphabet, and the chance that two characters of ordinary text written in it are equal."""

    alphabet: bytes
    repeats: float


ENCODINGS = (
    Encoding(b"0123456789abcdef", 0.16),
    Encoding(b"0123456789ABCDEF", 0.16),
    Encoding(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 0.066),
    Encoding(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 0.06),
    Encoding(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_", 0.06),
    Encoding(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", 0.064),
    Encoding(b"abcdefghijklmnopqrstuvwxyz0123456789", 0.064),
    Encoding(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", 0.06),
)


#: Chance that ordinary text goes on with a digit after a letter, or with a letter after a digit.
SWITCHES = 0.1
_SWITCH = re.compile(rb"(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])")


class Battery(NamedTuple):
    """Levels of the tests."""

    #: A string is told from random text if the joint test of the battery falls below this.
    random_level: float = 0.01
    #: Share of ordinary strings accepted among those reported.
    false_discoveries: float = 0.001


def randomness(value: bytes) -> tuple[float, float]:
    """(chance that random text looks at most as random, chance that ordinary text looks as uniform and mixed).

    The encoding is the one with the smallest alphabet that holds the value. A value needs both letters
    and digits; one without both, such as a word or a number, is ordinary: (0, 1).
    """
    value = value.rstrip(b"=")
    encoding = min((e for e in ENCODINGS if not value.translate(None, e.alphabet)), key=lambda e: len(e.alphabet), default=None)
    if encoding is None or not re.search(rb"[0-9]", value) or not re.search(rb"[A-Za-z]", value):
        return 0.0, 1.0
    k, n = len(encoding.alphabet), len(value)
    places = np.array([encoding.alphabet.index(c) for c in value])
    counts = np.bincount(places, minlength=k)
    uniformity = k / n * float((counts * counts).sum()) - n
    spread = math.sqrt(2 * (k - 1) * (n - 1) / n)
    from_uniform = max(0.0, (uniformity - (k - 1)) / spread)

    high = places >= k / 2
    n_high = int(high.sum())
    n_low = n - n_high
    if not n_high or not n_low:
        return 0.0, 1.0
    expected = 1 + 2 * n_high * n_low / n
    deviation = math.sqrt(max((expected - 1) * (expected - 2) / (n - 1), 1e-9))
    from_runs = (1 + int((high[1:] != high[:-1]).sum()) - expected) / deviation
    centred = places - places.mean()
    serial = float((centred[1:] * centred[:-1]).sum() / max((centred * centred).sum(), 1e-9))
    from_serial = (serial + 1 / n) * math.sqrt(n)

    joint = from_uniform**2 + from_runs**2 + from_serial**2
    random = math.erfc(math.sqrt(joint / 2)) + math.sqrt(2 * joint / math.pi) * math.exp(-joint / 2)  # chi-squared, 3 degrees
    # In ordinary text the statistic grows with the length, which makes long strings easy to tell.
    excess = (n - 1) * (k * encoding.repeats - 1)
    ordinary = 0.5 * math.erfc((k - 1 + excess - uniformity) / math.sqrt(2 * (2 * (k - 1) + 4 * excess)))
    # Short strings are too short for the uniformity alone, so it is joined with the switches (Fisher's method).
    both = max(ordinary * _at_least(len(_SWITCH.findall(value)), n - 1), 1e-300)
    return random, both * (1 - math.log(both))


def _at_least(switches: int, places: int) -> float:
    """Chance of so many switches or more in ordinary text (binomial, by its normal limit in very long strings)."""
    if places > 1000:
        return 0.5 * math.erfc((switches - places * SWITCHES) / math.sqrt(2 * places * SWITCHES * (1 - SWITCHES)))
    return sum(math.comb(places, i) * SWITCHES**i * (1 - SWITCHES) ** (places - i) for i in range(switches, places + 1))


def discoveries(chances: list[float], share: float) -> int:
    """How many of the least chances can be reported with at most this share of them false."""
    ranked = sorted(chances)
    return max((i for i, p in enumerate(ranked, 1) if p <= share * i / len(ranked)), default=0)


def _spans(run: pa.RecordBatch, column: str, battery: Battery) -> list[list[tuple[int, int, int]]]:
    """Each text's spans (start, kind number, end) in code points, sorted."""
    data, offsets = utf8(run.column(column))
    # A line end after each text keeps matches inside it; no form contains one.
    joined = np.insert(data, offsets[1:], ord("\n"))
    begins = offsets[:-1] + np.arange(run.num_rows)
    content = joined.tobytes()
    found: list[tuple[int, int, int]] = []
    for kind, (form, group, least) in enumerate(FORMS.values()):
        form = _LONG_HEX if kind == 2 else form
        found += [(m.start(), kind, m.end()) for m in form.finditer(content) if m.end(group) - m.start(group) >= least]
    owner_of = partial(np.searchsorted, begins, side="right")
    taken = np.zeros(len(content) + 1, np.int64)
    for start, _, end in found:
        taken[start:end] = 1
    taken = np.cumsum(taken)
    tested: dict[int, list[tuple[float, float, int, int]]] = {}
    for m in _UNBROKEN.finditer(content):
        if taken[m.end() - 1] == taken[m.start()] and not taken[m.start()] - taken[max(m.start() - 1, 0)]:
            random, ordinary = randomness(m.group())
            tested.setdefault(int(owner_of(m.start())) - 1, []).append((ordinary, random, m.start(), m.end()))
    for strings in tested.values():
        strings.sort()
        reported = strings[: discoveries([s[0] for s in strings], battery.false_discoveries)]
        found += [(start, 3, end) for _, random, start, end in reported if random >= battery.random_level]
    points = np.concatenate(([0], np.cumsum((joined & 0xC0) != 0x80)))
    spans: list[list[tuple[int, int, int]]] = [[] for _ in range(run.num_rows)]
    for start, kind, end in sorted(found):
        owner = int(owner_of(start)) - 1
        spans[owner].append(tuple(int(x) for x in (points[start] - points[begins[owner]], kind, points[end] - points[begins[owner]])))
    return spans


def find_secrets(documents: DataFrame, battery: Battery = Battery(), *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's id and secrets: an array of (kind, start, end), in code points, end exclusive.

    Sorted by start, then by the order of KINDS. Random strings that touch a known form are left to
    it. Null and empty texts have an empty array.
    """
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    schema = f"id {rows.schema[0].dataType.simpleString()}, secrets array<struct<kind: string, start: long, end: long>>"
    return rows.mapInArrow(partial(_found, battery=battery), schema).withColumnRenamed("id", id_column)


def _found(batches: Iterator[pa.RecordBatch], battery: Battery) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    for batch in batches:
        for run in runs(batch, "text"):
            spans = [[(KINDS[k], i, j) for i, k, j in text] for text in _spans(run, "text", battery)]
            spans = [[{"kind": k, "start": i, "end": j} for k, i, j in text] for text in spans]
            yield pa.RecordBatch.from_arrays([run.column("id"), pa.array(spans, kind)], ["id", "secrets"])


def redact_secrets(documents: DataFrame, battery: Battery = Battery(), *, text_column: str = "text", mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in text_column replaced by mask; overlapping spans by one mask."""
    return documents.mapInArrow(partial(_redacted, battery=battery, column=text_column, mask=mask), documents.schema)


def _redacted(batches: Iterator[pa.RecordBatch], battery: Battery, column: str, mask: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in runs(batch, column):
            at = run.schema.get_field_index(column)
            texts = run.column(at).to_pylist()
            for row, spans in enumerate(_spans(run, column, battery)):
                if spans:
                    texts[row] = _masked(texts[row], spans, mask)
            yield run.set_column(at, run.schema.field(at), pa.array(texts, run.schema.field(at).type))


def _masked(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    parts, end = [], 0
    for start, _, stop in spans:
        if start >= end:
            parts += [text[end:start], mask]
        end = max(end, stop)
    return "".join(parts) + text[end:]


def written_spans(spans: list[tuple[int, int, int]]) -> str:
    """kind:start:end, comma-joined."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def secret_digests(documents: DataFrame, battery: Battery = Battery(), *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each document's counts of the known forms, the SHA-256 of their spans, and all spans as text."""
    rows = documents.select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    schema = f"id {rows.schema[0].dataType.simpleString()}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return rows.mapInArrow(partial(_digests, battery=battery), schema).withColumnRenamed("id", id_column)


def _digests(batches: Iterator[pa.RecordBatch], battery: Battery) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for run in runs(batch, "text"):
            spans = _spans(run, "text", battery)
            counts = [pa.array([sum(s[1] == kind for s in text) for text in spans], pa.int64()) for kind in range(3)]
            known = [written_spans([s for s in text if s[1] < 3]) for text in spans]
            yield pa.RecordBatch.from_arrays(
                [run.column("id"), *counts, pa.array([hashlib.sha256(s.encode()).hexdigest() for s in known]), pa.array(map(written_spans, spans), pa.string())],
                ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )
