"""First occurrence per integer line id."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.parsing import int0
from orderlens.sources.raw import EXPORT_FIELDS

# Neighbouring ids that are shuffled together.
BLOCK_IDS = 1000
# The most frequent ids whose copies are dropped early, and the ids counted to find them.
COMMON_IDS = 100
TRACKED_IDS = 10_000

def integer_id(df: DataFrame, key: str = "id") -> DataFrame:
    """Replace the id text by its integer value (0 for empty, junk or overflowing text)."""
    return df.withColumn(key, int0(F.col(key), null_as_zero=True))


def dedup_by_key(raw: DataFrame, key: str = "id", order_by=("batch_id", "line_no")) -> DataFrame:
    """Keep one line per integer id: the first in source order."""
    kept = first_per_id(integer_id(raw, key), key, order_by)
    return kept.select(key, *[c for c in EXPORT_FIELDS if c != key], *order_by)


def first_per_id(lines: DataFrame, key: str = "id", order_by=("batch_id", "line_no")) -> DataFrame:
    """One line per integer ``key``: the first by ``order_by``.

    Lines are dealt out by blocks of neighbouring ids, so that lines of one order stay together and the
    shuffle compresses well.
    """
    block = F.floor(F.col(key) / BLOCK_IDS)
    return first_per_group_id(lines.withColumn("_block", block), "_block", key, order_by).drop("_block")


def first_per_group_id(lines: DataFrame, group: str, key: str = "id", order_by=("batch_id", "line_no")) -> DataFrame:
    """One line per integer ``key``, with all lines of a ``group`` in one task; the key decides the group.

    Lines are sorted only after the shuffle. Copies of ids that stand on very many lines (junk ids all read
    as 0) leave before it, so they do not meet in one task.
    """
    dealt = without_common_copies(lines, key, order_by).repartition(group)
    return keep_first(dealt, [group, key], order_by)


def without_common_copies(lines: DataFrame, key: str, order_by) -> DataFrame:
    """The lines without the later ones of the most frequent keys.

    The frequent keys are an estimate, which only decides how many copies are left for the exact step
    after this one. Both lookups read no columns but the key and the order.
    """
    counted = lines.agg(F.expr(f"approx_top_k({key}, {COMMON_IDS}, {TRACKED_IDS})").alias("common"))
    common = counted.select(F.explode("common.item").alias(key))
    place = F.struct(*order_by)
    firsts = lines.join(F.broadcast(common), key, "left_semi").groupBy(key).agg(F.min(place).alias("_first"))
    counts = F.col("_first").isNull() | place.eqNullSafe(F.col("_first"))
    return lines.join(F.broadcast(firsts), key, "left").where(counts).drop("_first")


def keep_first(df: DataFrame, key: str | list[str], order_by=("batch_id", "line_no")) -> DataFrame:
    """One row per ``key``: the row first by ``order_by`` (a per-task group limit, then a shuffle)."""
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc() for c in order_by])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


# Reference SQL (DuckDB) for ``dedup_by_key`` over a view ``order_lines_raw``; the tests compare
# it with the Spark operator.
DEDUP_BY_KEY_SQL = r"""
SELECT id, customer_name, order_id, order_date, product, category, quantity, price,
       payment_method, status, total, batch_id, line_no
FROM (
  SELECT coalesce(try_cast(regexp_extract(coalesce(id, ''), '^ *([+-]?[0-9]+)', 1) AS BIGINT), 0) AS id,
         coalesce(customer_name, '') AS customer_name, coalesce(order_id, '') AS order_id,
         coalesce(order_date, '') AS order_date, coalesce(product, '') AS product,
         coalesce(category, '') AS category, coalesce(quantity, '') AS quantity,
         coalesce(price, '') AS price, coalesce(payment_method, '') AS payment_method,
         coalesce(status, '') AS status, coalesce(total, '') AS total, batch_id, line_no,
         row_number() OVER (PARTITION BY
           coalesce(try_cast(regexp_extract(coalesce(id, ''), '^ *([+-]?[0-9]+)', 1) AS BIGINT), 0)
           ORDER BY batch_id, line_no) AS rn
  FROM order_lines_raw
)
WHERE rn = 1
"""
