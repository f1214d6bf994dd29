"""Document fingerprints by winnowing.

Every run of ``GRAM_BYTES`` bytes is hashed, and of every ``WINDOW`` neighbouring hashes the least is
chosen, the rightmost of equal ones. Two texts that share ``GRAM_BYTES + WINDOW - 1`` bytes in a row
therefore share a chosen hash; both are small, so that this also holds for short texts. Positions are kept, so that a shared passage can be located.

A fingerprint is written in hexadecimal, ten digits for each chosen hash: two for the bytes since
the last chosen one (the first counts from the start) and eight for the hash itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text_bytes import BASE, BYTE_VALUES, INVERSE_BASE, U64, bytes_of, mix, powers

GRAM_BYTES = 8
# A power of two below 256, so that a distance between chosen hashes fits a byte.
WINDOW = 8
ROWS_AT_ONCE = 256
ENTRY = np.dtype([("step", "u1"), ("hash", ">u4")])


def choose(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions and 32-bit hashes that winnowing chooses from the bytes of one text, none if empty.

    A text shorter than a gram is one gram; one shorter than a window is one window.
    """
    gram = min(GRAM_BYTES, len(text))
    if not gram:
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    with np.errstate(over="ignore"):
        sums = np.zeros(len(text) + 1, U64)
        np.cumsum(BYTE_VALUES[text] * powers(BASE, len(text)), out=sums[1:])
        hashes = mix((sums[gram:] - sums[:-gram]) * powers(INVERSE_BASE, len(text))[: len(text) - gram + 1])
    # Least hash first, then the rightmost position.
    least = (hashes & U64(0xFFFFFFFF00000000)) | (U64(0xFFFFFFFF) - np.arange(len(hashes), dtype=U64))
    if len(least) <= WINDOW:
        least = least.min(keepdims=True)
    else:
        step = 1
        while step < WINDOW:
            least = np.minimum(least[:-step], least[step:])
            step *= 2
    least = least[np.concatenate([[True], least[1:] != least[:-1]])]
    return (U64(0xFFFFFFFF) - (least & U64(0xFFFFFFFF))).astype(np.int64), (least >> U64(32)).astype(np.uint32)


def write_fingerprint(positions: np.ndarray, hashes: np.ndarray) -> str:
    entries = np.empty(len(hashes), ENTRY)
    entries["step"] = np.diff(positions, prepend=0)
    entries["hash"] = hashes
    return entries.tobytes().hex()


def read_fingerprint(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    """The positions (in bytes) and hashes that a fingerprint holds."""
    entries = np.frombuffer(bytes.fromhex(fingerprint), ENTRY)
    return np.cumsum(entries["step"], dtype=np.int64), entries["hash"].astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Shared distinct hashes over all distinct hashes; 1 when both have none."""
    a, b = np.unique(a), np.unique(b)
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared) if len(a) or len(b) else 1.0


def fingerprints(rows: DataFrame, text_col: str, keep: list[str], also: dict[str, str] | None = None, compare: dict[str, str] | None = None) -> DataFrame:
    """The columns ``keep`` and ``fingerprint``, that of the whole text in ``text_col``.

    ``also`` names further text columns and the columns to hold their fingerprints; ``compare`` names
    text columns and the columns to hold the likeness, 0 to 1, of their fingerprints to the text's.
    Null texts count as empty: their fingerprint is empty, and alike only to an empty one.
    """
    also, compare = also or {}, compare or {}
    texts = list(dict.fromkeys([text_col, *also, *compare]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                chosen = {}
                for k, name in enumerate(texts):
                    data, at = bytes_of(batch.column(f"_text{k}"))
                    chosen[name] = [choose(data[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                out = {c: batch.column(c) for c in keep}
                for name, to in {text_col: "fingerprint", **also}.items():
                    out[to] = pa.array([write_fingerprint(*c) for c in chosen[name]], pa.string())
                for name, to in compare.items():
                    out[to] = pa.array([likeness(a[1], b[1]) for a, b in zip(chosen[text_col], chosen[name])], pa.float64())
                yield pa.record_batch(out)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.select(*keep).schema]
    fields += [f"`{c}` string" for c in ["fingerprint", *also.values()]] + [f"`{c}` double" for c in compare.values()]
    selected = rows.select(*keep, *(F.col(name).cast("string").alias(f"_text{k}") for k, name in enumerate(texts)))
    return selected.mapInArrow(run, ", ".join(fields))
