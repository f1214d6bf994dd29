"""Numpy views of Arrow text columns: whole texts as bytes, their words and hashes of both.

Hashes are polynomials over the bytes modulo 2^64, so that one running sum gives the hash of every
word or window of a text; a final mix spreads their bits. They depend on nothing but the bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = 0x9E3779B97F4A7C15
INVERSE_BASE = pow(BASE, -1, 2**64)
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, dtype=U64) * U64(2) + U64(1)
LOWERED = np.arange(256) + 32 * ((np.arange(256) >= 65) & (np.arange(256) <= 90))
# Bytes of text worked on at once; a single longer text is still taken whole.
CHUNK_BYTES = 1 << 20

_powers = {BASE: np.ones(1, U64), INVERSE_BASE: np.ones(1, U64)}


def powers(base: int, n: int) -> np.ndarray:
    """The first ``n`` powers of ``base`` modulo 2^64."""
    known = _powers[base]
    while len(known) < n:
        known = np.concatenate([known, known * U64(pow(base, len(known), 2**64))])
        _powers[base] = known
    return known[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the finaliser of splitmix64)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts, and where each begins (one entry more than texts). Null is empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str, max_bytes: int = CHUNK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of a batch holding about ``max_bytes`` of text, each with ``bytes_of`` its texts."""
    data, offsets = bytes_of(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
        yield batch.slice(start, end - start), data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start]
        start = end


def word_bounds(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words (runs without the bytes ``between``), and each text's first word."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(offsets), np.int64)
    inside = ~between[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | cut[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, letters: np.ndarray = LOWERED) -> np.ndarray:
    """A 64-bit hash of each word, each byte taken as ``letters`` has it: by default, A-Z as a-z."""
    sums = np.zeros(len(data) + 1, U64)
    np.cumsum(BYTE_VALUES[letters][data] * powers(BASE, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE_BASE, len(data) + 1)[starts])


def gather(offsets: np.ndarray, data: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The entries ``picks`` of a ragged table, joined, and where each begins (one entry more).

    Entry ``i`` of the table is ``data[offsets[i]:offsets[i + 1]]``.
    """
    lengths = np.diff(offsets)[picks]
    begins = np.concatenate([[0], np.cumsum(lengths)])
    return data[np.arange(begins[-1]) + np.repeat(offsets[:-1][picks] - begins[:-1], lengths)], begins


class PieceTable(dict):
    """Numbers for the pieces of texts in order of first use, and the token ids of each piece.

    Texts repeat their words, so each distinct piece is tokenized once, by ``encode``: it takes new
    pieces and returns how many ids each has, and all their ids. When the table has grown beyond
    ``MOST`` pieces it starts anew, so its memory is bounded.
    """

    MOST = 1_000_000

    def __init__(self, encode: Callable[[list], tuple[list[int], np.ndarray]]):
        super().__init__()
        self.encode = encode
        self.offsets, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def numbers_of(self, pieces: list) -> np.ndarray:
        """The number of each piece; the table then has its ids."""
        if len(self) > self.MOST:
            self.clear()
            self.offsets, self.ids = self.offsets[:1], self.ids[:0]
        numbers = np.fromiter(map(self.get, pieces, repeat(-1)), np.int64, len(pieces))
        unknown = np.flatnonzero(numbers < 0)
        if len(unknown):
            missed = [pieces[n] for n in unknown.tolist()]
            new = list(dict.fromkeys(missed))
            self.update(zip(new, range(len(self), len(self) + len(new))))
            numbers[unknown] = np.fromiter(map(self.__getitem__, missed), np.int64, len(missed))
            sizes, ids = self.encode(new)
            self.offsets = np.concatenate([self.offsets, self.offsets[-1] + np.cumsum(sizes)])
            self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        return numbers

    def tokenize(self, texts: list[list]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the texts, given as lists of pieces, and where each text's ids begin."""
        numbers = self.numbers_of(list(chain.from_iterable(texts)))
        ids, begins = gather(self.offsets, self.ids, numbers)
        return ids, begins[np.concatenate([[0], np.cumsum([len(text) for text in texts])]).astype(np.int64)]
