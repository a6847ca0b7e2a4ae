"""The pieces that a byte-level BPE vocabulary encodes one by one, found without a regex.

Written as a pattern, with the first alternative that fits at each place:

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Code points are mapped to classes, and an automaton over the classes marks where pieces begin.
Some beginnings show only one symbol later, so a step can mark the symbol before it too.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa

from tessera.llm import text_arrays as ta
from tessera.llm.scans import states_before

LETTER, CONTRACTED, R_OR_V, L, E, NUMBER, SPACE, WHITE, APOSTROPHE, OTHER, END = range(11)
(NONE, LETTERS, NUMBERS, OTHERS, ONE_SPACE, ONE_WHITE, SPACES, WHITES, QUOTE, QUOTE_RV, QUOTE_L, CLOSED) = range(12)
HERE, BEFORE = 1, 2  # a piece begins at this symbol, at the symbol before it

#: White space of the pattern's \\s beyond ASCII.
_WIDE_SPACES = [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

#: Letters and numbers of Unicode 16, which tokenizer libraries know, that Python's own tables may lack (first, last).
_NEW_LETTERS = [
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
]
_NEW_NUMBERS = [
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA),
]


@cache
def code_point_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = "".join(unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)).encode()
    kinds = np.frombuffer(kinds, np.uint8)
    classes = np.full(len(kinds), OTHER, np.uint8)
    classes[kinds == ord("L")] = LETTER
    classes[kinds == ord("N")] = NUMBER
    for spans, kind in ((_NEW_LETTERS, LETTER), (_NEW_NUMBERS, NUMBER)):
        for first, last in spans:
            classes[first : last + 1] = kind
    classes[[*range(0x09, 0x0E), *_WIDE_SPACES]] = WHITE
    for characters, kind in (("stmd", CONTRACTED), ("rv", R_OR_V), ("l", L), ("e", E), (" ", SPACE), ("'", APOSTROPHE)):
        classes[[ord(c) for c in characters]] = kind
    return classes


@cache
def automaton() -> tuple[np.ndarray, np.ndarray]:
    """(step, marks), both by state and symbol."""
    step = np.zeros((CLOSED + 1, END + 1), np.uint8)
    marks = np.zeros_like(step)
    letters = (LETTER, CONTRACTED, R_OR_V, L, E)
    fresh = dict.fromkeys(letters, LETTERS) | {NUMBER: NUMBERS, SPACE: ONE_SPACE, WHITE: ONE_WHITE, APOSTROPHE: QUOTE, OTHER: OTHERS, END: NONE}
    for state in range(CLOSED + 1):
        for symbol, begun in fresh.items():
            step[state, symbol], marks[state, symbol] = begun, HERE
    for state, symbols in ((LETTERS, letters), (NUMBERS, (NUMBER,)), (OTHERS, (OTHER, APOSTROPHE)), (QUOTE, (OTHER, APOSTROPHE))):
        for symbol in symbols:  # the piece goes on
            step[state, symbol], marks[state, symbol] = {QUOTE: OTHERS}.get(state, state), 0
    for state in (ONE_SPACE, ONE_WHITE, SPACES, WHITES):
        several = BEFORE if state in (SPACES, WHITES) else 0
        for symbol in (*letters, NUMBER, APOSTROPHE, OTHER):  # the last white space leaves its run
            if state in (ONE_SPACE, SPACES):  # and belongs to what follows
                step[state, symbol] = OTHERS if symbol == APOSTROPHE else fresh[symbol]
                marks[state, symbol] = several
            else:
                marks[state, symbol] = HERE | several
        step[state, SPACE], step[state, WHITE] = SPACES, WHITES
        marks[state, SPACE] = marks[state, WHITE] = 0
    for symbol, state in ((CONTRACTED, CLOSED), (R_OR_V, QUOTE_RV), (L, QUOTE_L)):
        step[QUOTE, symbol], marks[QUOTE, symbol] = state, 0
    for state, last in ((QUOTE_RV, E), (QUOTE_L, L)):
        for symbol in fresh:  # no contraction after all: a word began after the quote
            step[state, symbol], marks[state, symbol] = step[LETTERS, symbol], marks[LETTERS, symbol] | BEFORE
        step[state, last], marks[state, last] = CLOSED, 0
    return step, marks


def split(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bytes of all texts on end, where each piece begins and the end, first piece of each text and the end)."""
    data, offsets = ta.utf8(texts)
    classes = code_point_classes()[np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)]
    at = np.flatnonzero((data & 0xC0) != 0x80)  # the byte that each code point begins at
    ends = np.searchsorted(at, offsets[1:])
    symbols = np.insert(classes, ends, END)
    step, marks = automaton()
    found = marks[states_before(symbols, step, NONE), symbols]
    begins = (found & HERE).astype(bool)
    begins[:-1] |= (found[1:] & BEFORE).astype(bool)
    starts = at[begins[symbols != END]]
    return data, np.append(starts, len(data)), np.searchsorted(starts, offsets)
