"""Document quality from text statistics: random Fourier features, ridge regression, calibration.

1. Each whole text becomes a few statistics, such as the shares of symbols, capitals and repeated
   words. Nothing else of a document is an input.
2. Random Fourier features of the statistics approximate a Gaussian kernel. Each task adds up the
   normal equations of its labelled rows, and Spark adds up those of the tasks.
3. The sums are kept apart by fold, so that every labelled row can be scored by a model that has not
   seen it. Isotonic regression on these scores turns raw scores into chances of a good label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text_bytes import chunks, word_bounds, word_hashes
from orderlens.session import staged

ACCEPTED = 0.7
FEATURES = 128
# Width of the kernel, in units of the statistics (all about 0 to 1).
WIDTH = 0.5
RIDGE = 1e-3
FOLDS = 4
# Raw scores are counted in steps of 1 / SCORE_STEPS for the calibration.
SCORE_STEPS = 500
# The tasks' sums are added up in a tree: so many at a time, so many times.
SUMS_AT_ONCE = 32
SUM_LEVELS = 3

_byte = np.arange(256)
UPPER = (_byte >= 65) & (_byte <= 90)
DIGIT = (_byte >= 48) & (_byte <= 57)
PLAIN = UPPER | DIGIT | ((_byte >= 97) & (_byte <= 122)) | (_byte >= 128) | np.isin(_byte, [9, 10, 11, 12, 13, *b" .,;:'\"()-?"])


def statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row of statistics for each text; all are zero for an empty one."""

    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    starts, ends, first = word_bounds(data, offsets)
    size, words = np.maximum(np.diff(offsets), 1), np.maximum(np.diff(first), 1)
    with np.errstate(over="ignore"):
        hashes = word_hashes(data, starts, ends)
    again = np.zeros(len(hashes), bool)
    again[1:] = hashes[1:] == hashes[:-1]
    again[first[:-1][first[:-1] < len(again)]] = False
    letters = (ends - starts).astype(np.float64)
    shares = [
        per_text(~PLAIN[data], offsets) / size,
        per_text(UPPER[data], offsets) / size,
        per_text(DIGIT[data], offsets) / size,
        per_text(data == 10, offsets) / size,
        per_text(again, first) / words,
        per_text(~PLAIN[data[starts]] & (letters == 1), first) / words,
        np.minimum(per_text(letters, first) / words / 25, 1),
    ]
    return np.column_stack([np.sqrt(np.abs(s)) for s in shares] + [np.minimum(np.log10(np.diff(first) + 1) / 5, 1)])


def fourier_features(x: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(5)
    waves = rng.normal(0, 1 / WIDTH, (x.shape[1], FEATURES))
    return np.column_stack([np.sqrt(2 / FEATURES) * np.cos(x @ waves + rng.uniform(0, 2 * np.pi, FEATURES)), np.ones(len(x))])


@dataclass
class QualityModel:
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def scores(self, x: np.ndarray) -> np.ndarray:
        return np.interp(fourier_features(x) @ self.weights, self.knots, self.chances)


def isotonic(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The nondecreasing sequence nearest to ``values`` by squares weighted with ``counts``."""
    blocks: list[list[float]] = []
    for value, count in zip(values, counts):
        blocks.append([value, count, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, c, n = blocks.pop()
            u, d, m = blocks.pop()
            blocks.append([(u * d + v * c) / (c + d), c + d, n + m])
    return np.repeat([b[0] for b in blocks], [int(b[2]) for b in blocks])


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``x``, the statistics of each whole text (null: empty), written once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in chunks(batch, "_text"):
                yield pa.record_batch([part.column(id_col), pa.array(statistics(data, offsets).tolist(), pa.list_(pa.float64()))], [id_col, "x"])

    rows = docs.select(id_col, F.col(text_col).cast("string").alias("_text"))
    return staged(rows.mapInArrow(run, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, x array<double>"), "quality")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.array(batch.column("x").to_pylist(), float).reshape(batch.num_rows, -1)


def fit(labelled: DataFrame) -> QualityModel:
    """Fit a model to rows of ``x``, ``label`` (0 or 1; other rows are left out) and ``fold``.

    Without any row every score is 0.5.
    """
    size = FEATURES + 1

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            z, y, fold = fourier_features(_matrix(batch)) if batch.num_rows else None, batch.column("label").to_numpy(), batch.column("fold").to_numpy()
            for k in range(FOLDS if batch.num_rows else 0):
                own = z[fold == k]
                total[k] += own.T @ np.column_stack([own, y[fold == k]])
        yield pa.record_batch([pa.array([total.tobytes()], pa.binary())], ["total"])

    def add(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        added = sum(np.frombuffer(t.as_py()) for t in group.column("total"))
        return pa.table({"slot": pa.array([key[0].as_py()], pa.int64()), "total": pa.array([added.tobytes()], pa.binary())})

    labelled = labelled.where("label in (0, 1)").select("x", F.col("label").cast("double").alias("label"), F.col("fold").cast("int").alias("fold"))
    partial = labelled.mapInArrow(sums, "total binary").withColumn("slot", F.spark_partition_id())
    for _ in range(SUM_LEVELS):
        partial = partial.groupBy(F.floor(F.col("slot") / SUMS_AT_ONCE).alias("above")).applyInArrow(add, "slot long, total binary")
    found = partial.collect()
    total = np.sum([np.frombuffer(r.total) for r in found] or [np.zeros(FOLDS * size * (size + 1))], axis=0).reshape(FOLDS, size, size + 1)
    everything = total.sum(axis=0)
    if not everything[-1, -2]:
        return QualityModel(np.zeros(size), np.array([0.0, 1.0]), np.array([0.5, 0.5]))

    def solve(s: np.ndarray) -> np.ndarray:
        return np.linalg.solve(s[:, :-1] + RIDGE * max(1.0, s[-1, -2]) * np.diag([1.0] * FEATURES + [1e-6]), s[:, -1])

    by_fold = [solve(everything - own) for own in total]

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                z, fold = fourier_features(_matrix(batch)), batch.column("fold").to_numpy()
                raw = np.einsum("ij,ij->i", z, np.array(by_fold)[fold])
                yield pa.record_batch([pa.array(np.rint(np.clip(raw, -1, 2) * SCORE_STEPS).astype(np.int64)), batch.column("label")], ["step", "label"])

    counted = labelled.mapInArrow(steps, "step long, label double").groupBy("step").agg(F.count("*").alias("n"), F.avg("label").alias("share"))
    table = np.array([tuple(r) for r in counted.orderBy("step").collect()], float)
    fitted = isotonic(table[:, 2], table[:, 1])
    return QualityModel(solve(everything), table[:, 0] / SCORE_STEPS, np.clip(fitted, 0, 1))


def quality_scores(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """Per document: ``id_col``, ``held_out``, ``score`` (0 to 1, the chance of label 1) and ``predicted``.

    Labels are learned only from rows for which ``held_out``, a condition on ``id_col``, is not true.
    A null text counts as empty and is scored like any other. Labels other than 0 and 1 are ignored.
    """
    stats = text_statistics(docs, id_col, text_col)
    fold = F.pmod(F.xxhash64(id_col), F.lit(FOLDS))
    known = stats.where(~F.coalesce(held_out, F.lit(False))).join(labels.select(id_col, F.col(label_col).alias("label")), id_col)
    model = fit(known.select("x", "label", fold.alias("fold")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.record_batch([batch.column(id_col), pa.array(model.scores(_matrix(batch)))], [id_col, "score"])

    scored = stats.mapInArrow(run, f"`{id_col}` {stats.schema[id_col].dataType.simpleString()}, score double")
    return scored.select(id_col, F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))
