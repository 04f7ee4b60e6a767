"""Vectorised scans of many texts at once, for use inside tasks.

The texts of a batch are laid into one byte buffer, one line feed between
them, and measured with numpy: where words lie, and 64-bit hashes of any byte
range, so that no Python code runs for each word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
BLANKS = b" \t\n\v\f\r"
#: Bytes of text scanned together; numpy needs some 100 times as much memory.
PIECE_BYTES = 1 << 18

_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a one-to-one map)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def pieces(texts: list[str | None], limit: int = PIECE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of consecutive texts as UTF-8 of up to `limit` bytes, or one longer text;
    with each run the index of its first text. Null counts as empty."""
    first, run, held = 0, [], 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if run and held + len(data) > limit:
            yield first, run
            first, run, held = i, [], 0
        run.append(data)
        held += len(data) + 1
    if run:
        yield first, run


class Scan:
    """The texts of one run: `data` holds them with a line feed before and after each."""

    def __init__(self, texts: list[bytes], table: bytes | None = None):
        joined = b"\n" + b"\n".join(texts) + b"\n"
        self.bytes = joined.translate(table) if table else joined
        self.data = np.frombuffer(self.bytes, np.uint8)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        self.ends = np.cumsum(sizes + 1)
        self.starts = self.ends - sizes
        self._sums: np.ndarray | None = None

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """How many bytes of each text the mask selects."""
        total = np.concatenate(([0], np.cumsum(mask)))
        return total[self.ends] - total[self.starts]

    def blank(self) -> np.ndarray:
        return (self.data == 32) | ((self.data >= 9) & (self.data <= 13))

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of each maximal run of selected bytes."""
        edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
        return edges[::2], edges[1::2]

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Index of the text that holds each position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte range, equal for equal bytes."""
        if self._sums is None:
            terms = BYTE_VALUES[self.data] * powers(BASE, len(self.data))
            self._sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)))
        inverse = powers(INVERSE, len(self.data) + 1)
        return mix((self._sums[ends] - self._sums[starts]) * inverse[starts])


def ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """A hash for each run of n consecutive word hashes."""
    count = max(0, len(words) - n + 1)
    total = np.zeros(count, np.uint64)
    for j in range(n):
        total += words[j : j + count] * np.uint64(2 * j + 1)
        total = total * np.uint64(BASE)
    return mix(total)
