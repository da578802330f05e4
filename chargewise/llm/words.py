"""Words of whole Arrow text columns, found and hashed with numpy instead of per-word Python.

A batch of texts is one UTF-8 buffer.  Word boundaries come from a table that
says for each byte whether it belongs to words, and every word gets a 64-bit
key from differences of one running polynomial sum, so the cost per word is a
few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text is handled whole.
BLOCK_BYTES = 1 << 21

WHITE_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Everything but ASCII white space belongs to words.
NOT_SPACE = np.array([byte not in WHITE_SPACE for byte in range(256)])

#: ASCII letters and digits, and everything beyond ASCII, belong to words.
LETTERS_AND_DIGITS = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWERED = np.arange(256)
_LOWERED[ord("A") : ord("Z") + 1] += 32
_FOLDED_CODES = _BYTE_CODES[_LOWERED]
_powers: dict[str, np.ndarray] = {}


def _power(name: str, base: int, length: int) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < length:
        steps = np.full(max(length, BLOCK_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if length <= 4 * BLOCK_BYTES:
            _powers[name] = known
    return known[:length]


class Words(NamedTuple):
    """Words of a block of texts: byte bounds, 64-bit keys, and each text's first word."""

    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray
    first: np.ndarray  # one longer than the texts; text i has words first[i]:first[i + 1]


def find_words(
    data: np.ndarray, bounds: np.ndarray, in_word: np.ndarray = NOT_SPACE, fold_case: bool = True, cuts: np.ndarray | None = None
) -> Words:
    """Words of the texts ``data[bounds[i]:bounds[i + 1]]``; A-Z count as a-z if ``fold_case``.

    ``cuts`` marks bytes at which a word ends and another begins.
    """
    inside = in_word[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]  # a word never spans two texts
    if cuts is not None:
        edges = np.concatenate([edges, np.flatnonzero(cuts[1:]) + 1])
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    keys = _run_keys((_FOLDED_CODES if fold_case else _BYTE_CODES)[data], starts, ends)
    return Words(starts, ends, keys, np.searchsorted(starts, bounds))


def _run_keys(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One key for the codes of each run ``starts[i]:ends[i]``, wherever it lies; changes ``codes``."""
    codes *= _power("up", _BASE, len(codes))
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes, out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power("down", pow(_BASE, -1, 1 << 64), len(codes))[starts])


def run_keys(keys: np.ndarray, starts: np.ndarray, ends: np.ndarray, salt: int = 0) -> np.ndarray:
    """Keys for runs of words, from the words' keys; another ``salt`` gives independent keys."""
    return _run_keys(mix(keys + np.uint64(salt)), starts, ends)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of whole texts: (first row, row after the last, bytes, bounds).

    Null texts count as empty.
    """
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(values, dtype=np.uint8) if values is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(bounds, bounds[row] + BLOCK_BYTES, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, stop, data[bounds[row] : bounds[stop]], bounds[row : stop + 1] - bounds[row]
        row = stop


#: Odd multipliers that make a run's key depend on the order of its words.
_PLACES = mix(np.arange(101, 133, dtype=np.uint64)) | np.uint64(1)


def shingles(words: Words, size: int = 5) -> list[np.ndarray]:
    """Sorted distinct keys of every text's runs of ``size`` consecutive words.

    A text with fewer words has one run, all of its words; one without words has none.
    """
    keys, first = words.keys, words.first
    runs = np.zeros(max(len(keys) - size + 1, 0), dtype=np.uint64)
    for place in range(size):
        runs += keys[place : place + len(runs)] * _PLACES[place]
    runs = mix(runs)
    found = []
    for begin, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - begin >= size:
            found.append(np.unique(runs[begin : end - size + 1]))
        elif end > begin:
            short = (keys[begin:end] * _PLACES[: end - begin]).sum(dtype=np.uint64)
            found.append(mix(np.array([short + np.uint64(end - begin)], dtype=np.uint64)))
        else:
            found.append(np.zeros(0, dtype=np.uint64))
    return found
