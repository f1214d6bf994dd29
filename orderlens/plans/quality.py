"""The data-quality scorecard: six numbers that summarize what cleaning found and changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import DATA_ERROR, INVALID_DATE, pct
from orderlens.operators.kpis import ratio_sql
from orderlens.plans.cleaning import CLEANING_STAGES_SQL

ISSUES = [
    "invalid_date_pct",
    "data_error_pct",
    "duplicates_removed",
    "hygiene_error_pct",
    "conflicting_category_products",
    "price_outliers",
]


def quality_summary(raw: DataFrame, clean: DataFrame, conflicts: DataFrame) -> DataFrame:
    """Six rows ``(issue, value)``.

    The three inputs are narrowed to a tag column (plus status and note for the clean rows) and
    unioned, so one aggregate counts everything in a single pass and no data reaches the driver.
    """
    tagged = (
        raw.select(F.lit("raw").alias("_src"), F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("note"))
        .unionByName(clean.select(F.lit("clean").alias("_src"), "status", F.col("data_quality_note").alias("note")))
        .unionByName(conflicts.select(F.lit("conflict").alias("_src"), F.lit(None).cast("string").alias("status"), F.lit(None).cast("string").alias("note")))
    )
    is_clean = F.col("_src") == "clean"
    counts = tagged.agg(
        F.count_if(is_clean).alias("n"),
        F.count_if(F.col("_src") == "raw").alias("n_raw"),
        F.count_if(F.col("_src") == "conflict").alias("n_conflicts"),
        F.count_if(is_clean & (F.col("status") == INVALID_DATE)).alias("n_invalid"),
        F.count_if(is_clean & (F.col("status") == DATA_ERROR)).alias("n_error"),
        F.count_if(is_clean & F.col("note").isNotNull()).alias("n_notes"),
    )
    n = F.when(F.col("n") > 0, F.col("n"))
    values = counts.select(
        pct(F.col("n_invalid"), n).alias("invalid_date_pct"),
        pct(F.col("n_error"), n).alias("data_error_pct"),
        (F.col("n_raw") - F.col("n")).cast("double").alias("duplicates_removed"),
        pct(F.col("n_invalid") + F.col("n_error"), n).alias("hygiene_error_pct"),
        F.col("n_conflicts").cast("double").alias("conflicting_category_products"),
        F.col("n_notes").cast("double").alias("price_outliers"),
    )
    return values.unpivot([], ISSUES, "issue", "value")


# Reference SQL (DuckDB) for the scorecard over the raw tables, built on the cleaning stages.
QUALITY_SUMMARY_SQL = CLEANING_STAGES_SQL + f""", conflicts AS (
  SELECT product FROM votes GROUP BY product HAVING count(*) > 1
), counts AS (
  SELECT (SELECT count(*) FROM noted) AS n,
         (SELECT count(*) FROM order_lines_raw) AS n_raw,
         (SELECT count(*) FROM conflicts) AS n_conflicts,
         (SELECT count_if(status = 'INVALID_DATE') FROM noted) AS n_invalid,
         (SELECT count_if(status = 'DATA_ERROR') FROM noted) AS n_error,
         (SELECT count_if(data_quality_note IS NOT NULL) FROM noted) AS n_notes
)
SELECT 'invalid_date_pct' AS issue, {ratio_sql("n_invalid", "n", 2, 100)} AS value FROM counts
UNION ALL SELECT 'data_error_pct', {ratio_sql("n_error", "n", 2, 100)} FROM counts
UNION ALL SELECT 'duplicates_removed', CAST(n_raw - n AS DOUBLE) FROM counts
UNION ALL SELECT 'hygiene_error_pct', {ratio_sql("n_invalid + n_error", "n", 2, 100)} FROM counts
UNION ALL SELECT 'conflicting_category_products', CAST(n_conflicts AS DOUBLE) FROM counts
UNION ALL SELECT 'price_outliers', CAST(n_notes AS DOUBLE) FROM counts
"""
