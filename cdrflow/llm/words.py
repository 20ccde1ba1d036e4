"""Words of a text and hashes of runs of words.

A word is a maximal run of characters other than the space and the ASCII
control characters 0x09 to 0x0D, which is what ``bytes.split()`` yields.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 21
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
# One random 64-bit value for each byte value.
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
# A-Z in lower case, white space as a space.
_LOWER_SPACED = bytes(32 if 9 <= b <= 13 else b + 32 if 65 <= b <= 90 else b for b in range(256))
_powers: dict[int, np.ndarray] = {}


def split_words(text: str | None, lower: bool = False) -> list[bytes]:
    """The UTF-8 words of a text, none for null; ``lower`` maps A-Z only."""
    if not text:
        return []
    data = text.encode("utf-8", "surrogatepass")
    return (data.lower() if lower else data).split()


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept for the next call."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 1 << 16), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:n]


def _block_hashes(words: list[bytes], width: int) -> np.ndarray:
    data = np.frombuffer(b" ".join(words) + b" ", dtype=np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.concatenate(([0], ends[:-1] + 1))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=sums[1:])
    first, last = starts[: len(words) - width + 1], ends[width - 1 :]
    return mix((sums[last] - sums[first]) * _power_table(_INVERSE, len(data))[first])


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all their bits."""
    hashes = hashes ^ (hashes >> np.uint64(31))
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


def run_hashes(words: list[bytes], width: int) -> np.ndarray:
    """A 64-bit hash of every run of ``width`` consecutive words, in order of their starts.

    Equal runs have equal hashes wherever they lie.  Long texts are hashed in
    blocks, so the working memory does not grow with the text.
    """
    if len(words) < width:
        return np.empty(0, dtype=np.uint64)
    return np.concatenate([_block_hashes(words[a:b], width) for a, b in _blocks(words, width)])


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of every word of a text in order, without making the words; A-Z count as a-z."""
    data = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER_SPACED)
    found, start = [np.empty(0, np.uint64)], 0
    while start < len(data):
        end = data.find(b" ", start + BLOCK_BYTES)
        end = len(data) if end < 0 else end
        block = np.frombuffer(data, np.uint8, end - start, start)
        edges = np.flatnonzero(np.diff(block != 32, prepend=False, append=False))
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[block] * _power_table(_BASE, len(block)), out=sums[1:])
        first, last = edges[::2], edges[1::2]
        found.append(mix((sums[last] - sums[first]) * _power_table(_INVERSE, len(block))[first]))
        start = end
    return np.concatenate(found)


def _blocks(words: list[bytes], width: int) -> Iterator[tuple[int, int]]:
    """Slices of about BLOCK_BYTES that overlap so that each run lies in exactly one."""
    start, size = 0, 0
    for i, word in enumerate(words):
        size += len(word) + 1
        if size >= BLOCK_BYTES and i - start + 1 >= width:
            yield start, i + 1
            start, size = i - width + 2, 0
    if len(words) - start >= width:
        yield start, len(words)
