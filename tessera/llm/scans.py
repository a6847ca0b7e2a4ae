"""Finite automata run over long symbol arrays by composing the maps of their chunks."""

from __future__ import annotations

import numpy as np

#: Symbols of one chunk. Chunks advance together, one NumPy step for each position.
CHUNK = 512
#: Symbols at a chunk's end that mostly settle its last state, whatever the first.
TAIL = 8


def states_before(symbols: np.ndarray, step: np.ndarray, start: int) -> np.ndarray:
    """The automaton's state before each symbol; step[state, symbol] is the next state.

    Each chunk is a map from the state before it to the state after it. Composition is
    associative, so a parallel prefix scan over the chunks' maps gives each chunk its first
    state, and all chunks then run side by side.
    """
    n_states, n_symbols = step.shape
    rows = -(-len(symbols) // CHUNK)
    padded = np.zeros(rows * CHUNK, np.intp)
    padded[: len(symbols)] = symbols
    columns = np.ascontiguousarray(padded.reshape(rows, CHUNK).T)
    flat = step.ravel().astype(np.intp) * n_symbols  # states are kept as offsets into the table

    maps = _maps(columns[-TAIL:], flat, n_states, n_symbols)
    unsettled = np.flatnonzero((maps != maps[:, :1]).any(axis=1))
    maps[unsettled] = _maps(columns[:, unsettled], flat, n_states, n_symbols)
    maps //= n_symbols
    reach = 1
    while reach < rows:  # maps[i] becomes the map of all chunks up to i
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2

    state = np.concatenate(([start], maps[:-1, start])) * n_symbols if rows else np.zeros(0, np.intp)
    before = np.empty((CHUNK, rows), np.uint8)
    for i in range(CHUNK):
        before[i] = state // n_symbols
        state = flat[state + columns[i]]
    return before.T.ravel()[: len(symbols)]


def _maps(columns: np.ndarray, flat: np.ndarray, n_states: int, n_symbols: int) -> np.ndarray:
    state = np.tile(np.arange(n_states) * n_symbols, (columns.shape[1], 1))
    for column in columns:
        state = flat[state + column[:, None]]
    return state
