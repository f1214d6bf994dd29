"""Stretches of a text that repeat with a period, and the text with each repetition taken once.

A run is a longest stretch of words in which words ``period`` apart are equal, with the smallest such
period, that is at least twice that long. Runs are found in four steps:

1. All words of a run are in stretches of ``GRAM`` words that come again within it. Other words are left
   out, which loses no run and leaves little of ordinary texts.
2. The first phase of Baier's suffix sorter groups the suffixes by their longest Lyndon prefix. The
   lengths of these prefixes are the Lyndon array; sorting with words in the opposite order gives the other.
3. Each Lyndon word so found is the root of at most one run. Comparing the text with itself one root
   further, forwards and backwards, extends the root as far as the period holds.
4. Roots whose stretch is long enough are runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text_bytes import BASE, U64, chunks, mix, word_bounds, word_hashes

LEAST_WORDS = 12
# At least half of a run comes again one period later, so that many words do.
GRAM = LEAST_WORDS // 2
# How often the words that come again are looked for among those found before.
PASSES = 3


def lyndon_array(ranks: list[int]) -> list[int]:
    """The length of the longest Lyndon word that begins at each position.

    Groups of suffixes are worked off from the highest to the lowest; those in the highest are final.
    Before each of them, the nearest suffix that is in a lower group has a Lyndon prefix that their own
    prefix goes on with. It moves to a new group just above its old one, the higher the more of them follow it.
    """
    members: dict[int, list[int]] = {}
    for i, rank in enumerate(ranks):
        members.setdefault(rank, []).append(i)
    groups = [members[rank] for rank in sorted(members)]
    group_of = [0] * len(ranks)
    for g, found in enumerate(groups):
        for i in found:
            group_of[i] = g
    below, above = list(range(-1, len(groups) - 1)), list(range(1, len(groups) + 1))
    lengths = [1] * len(groups)
    # Leads from position i - 1 back to the nearest one that is not final, which leads to itself; 0: none.
    waiting = list(range(len(ranks) + 1))
    top = len(groups) - 1
    while top >= 0:
        own = [i for i in groups[top] if group_of[i] == top]
        for i in own:
            waiting[i + 1] = i
        follows: dict[int, int] = {}
        for i in own:
            while waiting[i] != i:
                waiting[i] = i = waiting[waiting[i]]
            if i:
                follows[i - 1] = follows.get(i - 1, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in follows.items():
            moved.setdefault((times, group_of[i]), []).append(i)
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, over = len(groups), above[old]
            found = moved[times, old]
            for i in found:
                group_of[i] = new
            groups.append(found)
            lengths.append(lengths[old] + times * lengths[top])
            below.append(old)
            above.append(over)
            above[old] = below[over] = new
        top = below[top]
    return [lengths[g] for g in group_of]


def _names(symbols: np.ndarray, longest: int) -> list[np.ndarray]:
    """Numbers for all stretches of 1, 2, 4, ... symbols: equal ones for equal stretches."""
    levels = [np.unique(symbols, return_inverse=True)[1]]
    while 2 << len(levels) <= longest:
        half, last = 1 << (len(levels) - 1), levels[-1]
        levels.append(np.unique(last[:-half] * len(symbols) + last[half:], return_inverse=True)[1])
    return levels


def _extended(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many symbols are equal from ``left`` and ``right`` on (``step`` 1) or before them (-1)."""
    total = np.zeros(len(left), np.int64)
    open_ = np.arange(len(left))
    # The longest stretch fits three times at most, each shorter one once after it.
    for k in [len(names) - 1] * 2 + list(range(len(names) - 1, -1, -1)):
        size = 1 << k
        a, b = left[open_] + step * total[open_], right[open_] + step * total[open_]
        if step < 0:
            a, b = a - size, b - size
        inside = (a >= 0) & (b < len(names[k]))
        equal = np.zeros(len(open_), bool)
        equal[inside] = names[k][a[inside]] == names[k][b[inside]]
        total[open_[equal]] += size
    return total


def find_runs(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start (by position), length and period of all runs, by start and period.

    ``words`` has the hash of each word, ``texts`` the number of its text, in ascending order.
    """
    at, part = np.arange(len(words)), texts
    for _ in range(PASSES):
        n = max(len(at) - GRAM + 1, 0)
        with np.errstate(over="ignore"):
            grams = part[:n].astype(U64)
            for k in range(GRAM):
                grams = grams * U64(BASE) + words[at[k : k + n]]
            grams = mix(grams)
        grams[part[:n] != part[GRAM - 1 :]] = np.arange(np.count_nonzero(part[:n] != part[GRAM - 1 :]), dtype=U64)
        order = np.argsort(grams)
        same = grams[order[1:]] == grams[order[:-1]]
        again = np.zeros(len(at) + 1, np.int64)
        marked = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])] if n else order
        again[marked] += 1
        np.subtract.at(again, marked + GRAM, 1)
        kept = np.cumsum(again[:-1]) > 0
        # Neighbours that are kept stay together; a part ends where words between are left out.
        part = np.cumsum(np.concatenate([[True], ~kept[1:] | ~kept[:-1] | (part[1:] != part[:-1])]))[kept] if len(at) else part
        at = at[kept]
    if not len(at):
        return at, at, at
    ends = np.flatnonzero(np.diff(part, append=-1))
    # A separator of its own after each part, below all words in either order.
    symbols = np.insert(np.unique(words[at], return_inverse=True)[1] + 1, ends + 1, 0)
    place, separator = np.insert(at, ends + 1, -1), np.insert(np.zeros(len(at), bool), ends + 1, True)
    unique = symbols.copy()
    unique[separator] = symbols.max() + 1 + np.arange(len(ends))
    names = _names(unique, int(np.diff(ends, prepend=-1).max()))
    found = []
    for ranks in (symbols, np.where(separator, 0, symbols.max() + 1 - symbols)):
        period = np.array(lyndon_array(ranks.tolist()))
        root = np.flatnonzero(~separator)
        period = period[root]
        before, after = _extended(names, root, root + period, -1), _extended(names, root, root + period, 1)
        length = before + period + after
        run = length >= np.maximum(LEAST_WORDS, 2 * period)
        found.append(np.column_stack([place[root[run] - before[run]], period[run], length[run]]))
    start, period, length = np.unique(np.concatenate(found), axis=0).T
    return start, length, period


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    struct = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    for batch in batches:
        for part, data, offsets in chunks(batch, "_text"):
            starts, ends, first = word_bounds(data, offsets)
            with np.errstate(over="ignore"):
                hashes = word_hashes(data, starts, ends, np.arange(256))
            texts = np.repeat(np.arange(part.num_rows), np.diff(first))
            start, length, period = find_runs(hashes, texts)
            repeats = np.zeros(len(hashes) + 1, np.int64)
            np.add.at(repeats, start + period, 1)
            np.subtract.at(repeats, start + length, 1)
            kept = (np.cumsum(repeats) == 0).tolist()
            text = texts[start]
            begins = np.searchsorted(text, np.arange(part.num_rows + 1))
            runs = pa.StructArray.from_arrays([pa.array(start - first[text]), pa.array(length), pa.array(period)], fields=list(struct))
            raw, bounds, words = data.tobytes(), offsets.tolist(), first.tolist()
            once = []
            for k in range(part.num_rows):
                own = raw[bounds[k] : bounds[k + 1]].split()
                once.append(b" ".join(compress(own, kept[words[k] : words[k + 1]]) if begins[k] < begins[k + 1] else own))
            columns = {c: part.column(c) for c in part.schema.names if c != "_text"}
            lists = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), runs)
            yield pa.record_batch(columns | {"runs": lists, "collapsed": pa.array(once, pa.binary()).cast(pa.string())})


def periodic_runs(docs: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``runs`` and ``collapsed``.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of every run of at least
    ``LEAST_WORDS`` words, by start and period. ``collapsed`` is the text with its words joined by one space,
    without those that repeat what a run had one period before. Words are runs without ASCII
    white space. A null text counts as empty.
    """
    rows = docs.select(*keep, F.col(text_col).cast("string").alias("_text"))
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return rows.mapInArrow(_runs_of, fields + "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string")


def run_summary(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Per document: the number of runs, the longest one (the first of equal ones) with how often it holds
    its period in thousandths, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs, text_col, (id_col,))
    ranked = F.transform("runs", lambda r: F.struct((-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    written = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    found = found.select(id_col, F.size("runs").cast("bigint").alias("n_runs"), F.array_min(ranked).alias("best"), F.sha2(written, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
    length = -F.col("best.shorter")
    return found.select(
        id_col, "n_runs", "best.start", length.alias("length"), "best.period", F.floor(1000 * length / F.col("best.period")).alias("exponent_milli"), "runs_sha256", "collapsed_sha256"
    )
