"""Words and word shingles of UTF-8 text as 64-bit hashes, one numpy pass per text.

A word is a run of bytes other than space, tab, LF, VT, FF and CR; A-Z count as
a-z.  Separators never occur inside a multi-byte character, so bytes give the
same words as characters.  Two words get equal hashes only if they are equal or
by a 64-bit coincidence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE_WORDS = 5

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
# For prose in which punctuation may differ: all of ASCII but letters and digits.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_RANDOM = np.random.Generator(np.random.PCG64(20240117))
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64)
_BYTE[65:91] = _BYTE[97:123]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _STEP, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(256)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(text: np.ndarray, space: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Start and end byte of every word of a text given as uint8; ``space`` marks the bytes between words."""
    inside = np.zeros(len(text) + 2, np.int8)
    inside[1:-1] = ~space[text]
    edges = np.diff(inside)
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def hash_words(text: np.ndarray, starts: np.ndarray, ends: np.ndarray, space: np.ndarray = _SPACE) -> np.ndarray:
    """One hash per word, equal for equal words up to A-Z and a-z."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    first = np.concatenate(([0], np.cumsum(lengths)[:-1]))
    place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
    longest = int(lengths.max())
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    return mix(np.add.reduceat(_BYTE[text[~space[text]]] * powers[place], first))


def words(text: np.ndarray, space: np.ndarray = _SPACE) -> np.ndarray:
    return hash_words(text, *word_spans(text, space), space)


def shingles(hashes: np.ndarray, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of all runs of ``size`` words in order; a shorter text is one run, no words give none."""
    if not len(hashes):
        return hashes
    size = min(size, len(hashes))
    n = len(hashes) - size + 1
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * _STEP + hashes[i : i + n]
    return mix(total)


def texts(column: pa.Array) -> Iterator[np.ndarray | None]:
    """The UTF-8 bytes of each text of an Arrow string column, None for null, without copying."""
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1] if len(column) else []
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    known = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield whole[at[i] : at[i + 1]] if known[i] else None


def in_blocks(column: pa.Array, overlap: int, space: np.ndarray = _SPACE, size: int = 16_384) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The words of a column of texts one after the other, cut into blocks of bounded size.

    Gives (word hashes, row of each word, position of each word in its text).
    Blocks overlap by ``overlap`` words, so every run of one word more lies whole
    within a block.
    """
    held, n = [], 0

    def block():
        hashes, rows, places = (np.concatenate(parts) for parts in zip(*held))
        held[:] = [(hashes[-overlap:], rows[-overlap:], places[-overlap:])] if overlap else []
        return hashes, rows, places

    for row, text in enumerate(texts(column)):
        hashes = words(text, space) if text is not None else np.zeros(0, np.uint64)
        for at in range(0, len(hashes), size):
            part = hashes[at : at + size]
            held.append((part, np.full(len(part), row), np.arange(at, at + len(part))))
            n += len(part)
            if n >= size:
                yield block()
                n = 0
    if n:
        yield block()
