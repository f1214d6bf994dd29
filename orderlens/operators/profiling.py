"""Audits of the raw landed lines, before any repair.

All audits read the raw text (null read as empty) and group on exact text. Grouped audits are
hash aggregates with map-side partial aggregation, so a key repeated on a third of all lines
still leaves each map task as a single partial row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.parsing import int0, num0
from orderlens.operators.dedup import dedup_by_key
from orderlens.operators.rules import parse_quantity_text, parse_total_text
from orderlens.session import staged

# Labels of the date-format audit, in the order the rules are tried.
MISSING_DATE = "MISSING / BLANK DATE"
CLEAN_DATE = "CLEAN DATE"
CORRUPT_TEXT = "CORRUPT TEXT (e.g. abc, Jan 5 2023)"
FORMAT_CHAOS = "FORMAT CHAOS (e.g. MM/DD/YYYY, DD-MM-YYYY)"

# Output column of the completeness audit for each field it checks.
COMPLETENESS_FIELDS = {
    "missing_ids": "id",
    "missing_names": "customer_name",
    "missing_dates": "order_date",
    "missing_categories": "category",
    "missing_quantities": "quantity",
    "missing_prices": "price",
    "missing_totals": "total",
}


def _missing(c: Column) -> Column:
    return c.isNull() | (c == F.lit(""))


def duplicate_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Key texts on two or more rows, compared exactly, with their occurrence counts."""
    counts = df.groupBy(key).agg(F.count("*").alias("occurrence_count"))
    return counts.where(F.col("occurrence_count") > 1)


def completeness(df: DataFrame, fields: dict[str, str] = COMPLETENESS_FIELDS) -> DataFrame:
    """One row: rows whose field is null or empty, per field (nulls on an empty table)."""
    return df.agg(
        *[
            F.sum(F.when(_missing(F.col(src)), 1).otherwise(0)).cast("bigint").alias(out)
            for out, src in fields.items()
        ]
    )


def value_variants(df: DataFrame, col: str = "category") -> DataFrame:
    """Frequency of each exact spelling of ``col``."""
    return df.groupBy(col).agg(F.count("*").alias("entry_count"))


def date_format_label(c: Column) -> Column:
    iso_shaped = (F.char_length(c) == 10) & (F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
    return (
        F.when(F.trim(c) == "", F.lit(MISSING_DATE))
        .when(iso_shaped, F.lit(CLEAN_DATE))
        .when(c.rlike("[A-Za-z]"), F.lit(CORRUPT_TEXT))
        .otherwise(F.lit(FORMAT_CHAOS))
    )


def date_format_audit(df: DataFrame, col: str = "order_date") -> DataFrame:
    """Each distinct date text with its frequency and the shape it has."""
    counts = df.groupBy(col).agg(F.count("*").alias("total_occurrences"))
    return counts.withColumn("date_status", date_format_label(F.col(col)))


def total_mismatches(df: DataFrame, tolerance: str = "0.01") -> DataFrame:
    """Rows whose stated total differs from quantity x price by more than ``tolerance``.

    A product too large for 38 digits differs from any total; such a row has null amounts.
    """
    q = int0(F.col("quantity"), null_as_zero=True)
    p = num0(F.coalesce(F.col("price"), F.lit("")), scale=6, precision=28)
    t = num0(F.coalesce(F.col("total"), F.lit("")), scale=6, precision=28)
    rows = df.select("id", "quantity", "price", "total", q.alias("_q"), p.alias("_p"), t.alias("_t"))
    rows = rows.withColumn("calculated_total", F.try_multiply(F.col("_q").cast("decimal(20,0)"), F.col("_p")).try_cast("decimal(38,6)"))
    rows = rows.withColumn("discrepancy", F.try_subtract("_t", "calculated_total").try_cast("decimal(38,6)"))
    cond = (
        (F.col("_q") > 0)
        & (F.col("_p") > 0)
        & (F.col("_t") > 0)
        & F.coalesce(F.abs("discrepancy") > F.lit(tolerance).cast("decimal(10,2)"), F.lit(True))
    )
    return rows.where(cond).select("id", "quantity", "price", "total", "calculated_total", "discrepancy")


def sequence_gaps(df: DataFrame, key: str = "id", parts: int | None = None) -> DataFrame:
    """Neighbouring distinct integer ids more than one apart, with the count of ids between them.

    A global ``lead`` would pull every id into one task. Instead the distinct ids (de-duplicated
    with a map-side partial aggregate first, so a hot id such as the 0 of all junk ids costs one
    row per task) are range-partitioned into ``parts`` ordered slices: gaps inside a slice come
    from ``lead`` within the slice, and gaps between slices from the slice summaries, one row per
    slice, which are the only rows that meet a global window. That window therefore never holds
    more than ``parts`` rows, however large or sparse the ids are. ``parts`` defaults to the
    session's shuffle partition count. The ids are written with their slices once, so that both
    kinds of gap are taken from the same slices. The count of ids between two more than 2^63 apart
    is null.
    """
    spark = df.sparkSession
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ids = df.select(int0(F.col(key), null_as_zero=True).alias("v")).distinct()
    sliced = staged(ids.repartitionByRange(n, "v").withColumn("s", F.spark_partition_id()), "id_slices")
    inner = sliced.withColumn("nxt", F.lead("v").over(Window.partitionBy("s").orderBy("v"))).where(
        F.col("nxt").isNotNull()
    )
    edges = sliced.groupBy("s").agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    across = edges.withColumn("nxt", F.lead("lo").over(Window.orderBy("s"))).where(F.col("nxt").isNotNull())
    pairs = inner.select(F.col("v").alias("current_id"), F.col("nxt").alias("next_id")).unionByName(
        across.select(F.col("hi").alias("current_id"), F.col("nxt").alias("next_id"))
    )
    between = F.col("next_id").cast("decimal(20,0)") - F.col("current_id") - 1
    return pairs.where(between > 0).select("current_id", "next_id", between.try_cast("bigint").alias("missing_ids_count"))


def reexport_corrections(df: DataFrame) -> DataFrame:
    """Copies of a line id that the dedup drops though their quantity or total differs from the kept one.

    The kept copy of each id is found with the dedup itself, then joined to the other lines, so no id
    is gathered in one task. Unreadable quantities are null and differ from any number.
    """
    first = dedup_by_key(df).select(
        "id", F.col("batch_id").alias("_b"), F.col("line_no").alias("_l"), parse_quantity_text(F.col("quantity")).alias("first_quantity"), parse_total_text(F.col("total")).alias("first_total")
    )
    lines = df.select(
        int0(F.col("id"), null_as_zero=True).alias("id"), "batch_id", "line_no", parse_quantity_text(F.col("quantity")).alias("copy_quantity"), parse_total_text(F.col("total")).alias("copy_total")
    )
    differs = ~F.col("copy_quantity").eqNullSafe(F.col("first_quantity")) | ~F.col("copy_total").eqNullSafe(F.col("first_total"))
    other = (F.col("batch_id") != F.col("_b")) | (F.col("line_no") != F.col("_l"))
    return (
        lines.join(first, "id")
        .where(other & differs)
        .select("id", "batch_id", "line_no", "first_quantity", "copy_quantity", "first_total", "copy_total")
        .distinct()
    )


def order_consistency(
    df: DataFrame,
    key: str = "order_id",
    fields=(
        ("unique_customers", "customer_name"),
        ("unique_dates", "order_date"),
        ("unique_payments", "payment_method"),
        ("unique_statuses", "status"),
    ),
) -> DataFrame:
    """Orders whose lines disagree on customer, date, payment method or status.

    Repeated rows are removed first (a hash aggregate on the five columns), which shrinks the
    input of the four distinct counts to the distinct value combinations per order.
    """
    cols = [src for _, src in fields]
    lines = df.where(F.trim(F.col(key)) != "").select(key, *cols).distinct()
    counts = lines.groupBy(key).agg(*[F.count_distinct(src).alias(out) for out, src in fields])
    disagree = None
    for out, _ in fields:
        c = F.col(out) > 1
        disagree = c if disagree is None else (disagree | c)
    return counts.where(disagree)


# Reference SQL (DuckDB) stating what the profiling reports return, over a view named
# ``order_lines_raw``. The tests run it next to the Spark operators on the same tables.

# Integer value of an id text: leading spaces, sign and digits; 0 for none or 64-bit overflow.
_INT_ID_SQL = r"coalesce(try_cast(regexp_extract(coalesce(id, ''), '^ *([+-]?[0-9]+)', 1) AS BIGINT), 0)"

DUPLICATE_KEYS_SQL = """
SELECT coalesce(id, '') AS id, count(*) AS occurrence_count
FROM order_lines_raw
GROUP BY 1
HAVING count(*) > 1
"""

COMPLETENESS_SQL = """
SELECT
  CAST(sum(CASE WHEN coalesce(id, '') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_ids,
  CAST(sum(CASE WHEN coalesce(customer_name, '') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_names,
  CAST(sum(CASE WHEN coalesce(order_date, '') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_dates,
  CAST(sum(CASE WHEN coalesce(category, '') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_categories,
  CAST(sum(CASE WHEN coalesce(quantity, '') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_quantities,
  CAST(sum(CASE WHEN coalesce(price, '') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_prices,
  CAST(sum(CASE WHEN coalesce(total, '') = '' THEN 1 ELSE 0 END) AS BIGINT) AS missing_totals
FROM order_lines_raw
"""

VALUE_VARIANTS_SQL = """
SELECT coalesce(category, '') AS category, count(*) AS entry_count
FROM order_lines_raw
GROUP BY 1
"""

DATE_FORMAT_AUDIT_SQL = """
SELECT d AS order_date,
       count(*) AS total_occurrences,
       CASE
         WHEN trim(d, ' ') = '' THEN 'MISSING / BLANK DATE'
         WHEN length(d) = 10 AND substr(d, 5, 1) = '-' AND substr(d, 8, 1) = '-' THEN 'CLEAN DATE'
         WHEN regexp_matches(d, '[A-Za-z]') THEN 'CORRUPT TEXT (e.g. abc, Jan 5 2023)'
         ELSE 'FORMAT CHAOS (e.g. MM/DD/YYYY, DD-MM-YYYY)'
       END AS date_status
FROM (SELECT coalesce(order_date, '') AS d FROM order_lines_raw)
GROUP BY d
"""

TOTAL_MISMATCHES_SQL = r"""
WITH parsed AS (
  SELECT coalesce(id, '') AS id, coalesce(quantity, '') AS quantity, coalesce(price, '') AS price,
         coalesce(total, '') AS total,
         coalesce(try_cast(regexp_extract(coalesce(quantity, ''), '^ *([+-]?[0-9]+)', 1) AS BIGINT), 0) AS q,
         coalesce(try_cast(regexp_extract(coalesce(price, ''),
           '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DECIMAL(28, 6)), 0) AS p,
         coalesce(try_cast(regexp_extract(coalesce(total, ''),
           '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DECIMAL(28, 6)), 0) AS t
  FROM order_lines_raw
)
SELECT id, quantity, price, total,
       CAST(q * p AS DECIMAL(38, 6)) AS calculated_total,
       CAST(t - q * p AS DECIMAL(38, 6)) AS discrepancy
FROM parsed
WHERE q > 0 AND p > 0 AND t > 0 AND abs(t - q * p) > 0.01
"""

SEQUENCE_GAPS_SQL = f"""
SELECT v AS current_id, nxt AS next_id, nxt - v - 1 AS missing_ids_count
FROM (
  SELECT v, lead(v) OVER (ORDER BY v) AS nxt
  FROM (SELECT DISTINCT {_INT_ID_SQL} AS v FROM order_lines_raw)
)
WHERE nxt - v > 1
"""

ORDER_CONSISTENCY_SQL = """
SELECT order_id,
       count(DISTINCT customer_name) AS unique_customers,
       count(DISTINCT order_date) AS unique_dates,
       count(DISTINCT payment_method) AS unique_payments,
       count(DISTINCT status) AS unique_statuses
FROM (
  SELECT coalesce(order_id, '') AS order_id, coalesce(customer_name, '') AS customer_name,
         coalesce(order_date, '') AS order_date, coalesce(payment_method, '') AS payment_method,
         coalesce(status, '') AS status
  FROM order_lines_raw
)
WHERE trim(order_id, ' ') <> ''
GROUP BY order_id
HAVING count(DISTINCT customer_name) > 1 OR count(DISTINCT order_date) > 1
    OR count(DISTINCT payment_method) > 1 OR count(DISTINCT status) > 1
"""
