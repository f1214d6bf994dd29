"""Compare two builds of a table value by value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_fields(old: DataFrame, new: DataFrame, key: str = "id") -> list[str]:
    """The common columns whose values differ for some key.

    Each build adds up, per column, a 64-bit hash of key and value over all rows, so no row is shuffled. A
    column with equal sums is the same in both, but for a chance of about one in 10^19.
    """
    fields = [c for c in old.columns if c != key and c in new.columns]
    sums = [F.sum(F.xxhash64(key, c).cast("decimal(38,0)")).alias(c) for c in fields]
    before, after = old.agg(*sums).first(), new.agg(*sums).first()
    return [c for c in fields if before[c] != after[c] or old.schema[c].dataType != new.schema[c].dataType]


def compare_builds(old: DataFrame, new: DataFrame, key: str = "id") -> DataFrame:
    """One row per key and column whose values differ, with both values as text.

    Null differs from everything but null, and texts are compared exactly. Each key occurs once in a build;
    a key that only one of them holds differs in every column that is not null there. Only the columns that
    differ somewhere are shuffled to meet their counterparts.
    """
    common = [c for c in old.columns if c != key and c in new.columns]
    # One column at least, so that equal builds give an empty result with the same columns.
    fields = differing_fields(old, new, key) or common[:1]
    both = old.select(key, *fields).alias("old").join(new.select(key, *fields).alias("new"), key, "full_outer")
    pairs = [(F.lit(c), F.col(f"old.{c}"), F.col(f"new.{c}")) for c in fields]
    changed = [
        F.when(~a.eqNullSafe(b), F.struct(c.alias("field"), a.cast("string").alias("old_value"), b.cast("string").alias("new_value")))
        for c, a, b in pairs
    ]
    return both.select(key, F.explode(F.array_compact(F.array(*changed))).alias("change")).select(key, "change.*")
