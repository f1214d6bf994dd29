"""Near-duplicate documents by MinHash: bands of hash minima find candidates, full sets decide.

1. Every text becomes its set of distinct five-word shingles, hashed to 64 bits. Texts with equal
   sets form one class, so that copies cost nothing from here on.
2. Minima of universal hash functions over each set, taken in bands, give bucket keys. A class is
   joined to the smallest id of each of its buckets, and connected components of that graph are
   clusters outside which no near duplicate is missed (but for ``MISS_RATE``).
3. Within a cluster, signatures of minima rule out distant pairs and the whole sets confirm the
   rest. Large clusters are cut into blocks, and each pair of blocks is compared in its own task.
   Only links that join parts not yet joined are written, never all pairs.
4. Connected components of the confirmed links are the groups of near duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text_bytes import BASE, U64, chunks, mix, word_bounds, word_hashes
from orderlens.operators.components import connected_components
from orderlens.session import staged

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 80
BAND_ROWS = 5
# Chance that a pair exactly at the threshold shares no bucket.
MISS_RATE = 1e-5
# Texts of one block of a cluster and their bytes, about: two blocks meet in a task.
BLOCK_TEXTS = 1000
BLOCK_BYTES = 16 << 20
# Size of the table of hashed ids that keeps texts without candidates out of the shuffle.
MARKS = 1 << 20
# A pair is ruled out when its estimated similarity is this many standard errors below the threshold.
SIGNATURE_ERRORS = 5


def band_count(percent: int) -> int:
    return math.ceil(math.log(MISS_RATE) / math.log1p(-((percent / 100) ** BAND_ROWS)))


def hash_functions(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Multipliers (odd) and offsets of ``n`` universal hash functions over 64-bit values."""
    rng = np.random.default_rng(11)
    return rng.integers(0, 2**63, n, dtype=U64) * U64(2) + U64(1), rng.integers(0, 2**63, n, dtype=U64)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int = SHINGLE_WORDS) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle of all its words."""
    starts, ends, first = word_bounds(data, offsets)
    hashes = word_hashes(data, starts, ends)
    rolled = np.zeros(max(0, len(hashes) - words + 1), U64)
    for k in range(words):
        rolled = rolled * U64(BASE) + hashes[k : k + len(rolled)]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
        if b - a >= words:
            s = np.sort(rolled[a : b - words + 1])
            sets.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        elif b > a:
            whole = U64(b - a)
            for h in hashes[a:b]:
                whole = whole * U64(BASE) + h
            sets.append(mix(np.array([whole])))
        else:
            sets.append(np.zeros(0, U64))
    return sets


def signatures(sets: list[np.ndarray], n: int) -> np.ndarray:
    """For each set (none empty) the minimum of each of ``n`` hash functions."""
    values = np.concatenate(sets)
    begins = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    return np.array([np.minimum.reduceat(values * a + b, begins) for a, b in zip(*hash_functions(n))]).T


def _profile(column: str, bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                for part, data, offsets in chunks(batch, column):
                    sets = shingle_sets(data, offsets)
                    sizes = np.array([len(s) for s in sets])
                    full = np.flatnonzero(sizes)
                    digest = np.zeros((len(sets), 2), np.int64)
                    keys = np.zeros((len(sets), bands), np.int64)
                    if len(full):
                        values = np.concatenate([sets[i] for i in full])
                        begins = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
                        digest[full, 0] = np.add.reduceat(values, begins).view(np.int64)
                        digest[full, 1] = np.add.reduceat(mix(values + U64(1)), begins).view(np.int64)
                        minima = signatures([sets[i] for i in full], bands * BAND_ROWS).reshape(len(full), bands, BAND_ROWS)
                        key = np.zeros((len(full), bands), U64) + np.arange(bands, dtype=U64)
                        for r in range(BAND_ROWS):
                            key = mix(key * U64(BASE) + minima[:, :, r])
                        keys[full] = key.view(np.int64)
                    lists = pa.ListArray.from_arrays(
                        np.concatenate([[0], np.cumsum(np.where(sizes > 0, bands, 0))]).astype(np.int32), keys[full].ravel()
                    )
                    yield pa.record_batch(
                        [part.column("id"), pa.array(np.diff(offsets).astype(np.int64)), pa.array(sizes), pa.array(digest[:, 0]), pa.array(digest[:, 1]), lists],
                        ["id", "n_bytes", "n_shingles", "digest1", "digest2", "buckets"],
                    )

    return run


def linked_pairs(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Sets of ``left`` that are similar enough to sets of ``right``, or without ``right`` to each
    other, followed along their links: each such set with one that stands for all it reaches. Sets
    are given by position; those of ``right`` count on from ``left``.
    """
    sets = left + (right or [])
    bands = band_count(percent)
    marks = signatures(sets, bands * BAND_ROWS)
    marks = (marks >> U64(48)).astype(np.uint16)
    sizes = np.array([len(s) for s in sets], np.int64)
    t = percent / 100
    least = (t - SIGNATURE_ERRORS * math.sqrt(t * (1 - t) / marks.shape[1])) * marks.shape[1]
    parent = list(range(len(sets)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    links = []
    for i in range(len(left)):
        j = np.arange(len(left) if right else i + 1, len(sets))
        j = j[100 * np.minimum(sizes[i], sizes[j]) >= percent * np.maximum(sizes[i], sizes[j])]
        equal = np.count_nonzero(marks[j] == marks[i], axis=1)
        near = equal >= least
        for k in j[near][np.argsort(-equal[near], kind="stable")].tolist():
            if root(i) == root(k):
                continue
            small, large = sorted((sets[i], sets[k]), key=len)
            at = np.minimum(np.searchsorted(large, small), len(large) - 1)
            common = int(np.count_nonzero(large[at] == small))
            if 100 * common >= percent * (len(small) + len(large) - common):
                parent[root(k)] = root(i)
    return [(i, root(i)) for i in range(len(sets)) if root(i) != i]


def _confirm(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between two blocks of a cluster, or within one: each text with the least id it reaches."""

    def run(group: pa.Table) -> pa.Table:
        ids, blocks, sets = [], [], []
        with np.errstate(over="ignore"):
            for batch in group.to_batches():
                for part, data, offsets in chunks(batch, "text"):
                    ids += part.column("id").to_pylist()
                    blocks += part.column("block").to_pylist()
                    sets += shingle_sets(data, offsets)
            first, second = group.column("block1")[0].as_py(), group.column("block2")[0].as_py()
            order = sorted((i for i in range(len(ids)) if len(sets[i])), key=lambda i: (blocks[i] != first, ids[i]))
            left = [sets[i] for i in order if blocks[i] == first]
            right = [sets[i] for i in order if blocks[i] != first] if second != first else None
            links = linked_pairs(left, right, percent) if left and right != [] else []
        return pa.table({c: pa.array([ids[order[link[k]]] for link in links], pa.int64()) for k, c in enumerate("ab")})

    return run


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = THRESHOLD_PERCENT) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked when ``100 * common shingles >= percent * all shingles``. The component is
    the smallest id that links reach, the document's own included, and that document is the one
    kept. A null or blank text has no shingles and no links. A row without an id links with nothing,
    has no component and is kept. Rows that repeat an id go each by their own text. Other columns
    are not read.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    profiles = staged(
        rows.mapInArrow(_profile("text", band_count(percent)), "id long, n_bytes long, n_shingles long, digest1 long, digest2 long, buckets array<long>"),
        "near_dedup",
    )
    same_set = ["n_shingles", "digest1", "digest2"]
    classes = profiles.where("id is not null and n_shingles > 0").groupBy(*same_set)
    classes = staged(classes.agg(F.min("id").alias("class"), F.max("n_bytes").alias("n_bytes"), F.min("buckets").alias("buckets")), "near_dedup")

    keyed = classes.select("class", F.explode("buckets").alias("bucket"))
    heads = keyed.groupBy("bucket").agg(F.min("class").alias("head"), F.max("class").alias("last")).where("head < last")
    clusters = connected_components(keyed.join(heads, "bucket").select(F.col("class").alias("a"), F.col("head").alias("b")))

    blocks = F.ceil(F.greatest((F.count("*") + 1) / BLOCK_TEXTS, F.sum("n_bytes") / BLOCK_BYTES)).cast("int").alias("blocks")
    sizes = clusters.join(classes.select(F.col("class").alias("id"), "n_bytes"), "id").groupBy("component").agg(blocks)
    members = clusters.join(sizes, "component").unionByName(sizes.withColumn("id", F.col("component")))
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    placed = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "component", "block", F.least("block", "other").alias("block1"), F.greatest("block", "other").alias("block2")
    )
    # Most texts are in no cluster. A table of at most ``MARKS`` hashes of the members' ids, sent to all
    # tasks, holds most of the others back from the shuffle; the join then takes exactly the members.
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS)).alias("mark")
    marks = F.broadcast(members.select(mark).distinct())
    likely = rows.select("id", "text", mark).join(marks, "mark", "left_semi").drop("mark")
    meeting = likely.join(placed, "id").groupBy("component", "block1", "block2")
    groups = connected_components(meeting.applyInArrow(_confirm(percent), "a long, b long"))

    found = classes.join(groups.withColumnRenamed("id", "class"), "class", "left")
    found = found.select(*same_set, F.coalesce("component", "class").alias("found"))
    result = profiles.select("id", *same_set).join(found, same_set, "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("found", "id"))
    return result.select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
