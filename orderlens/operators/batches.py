"""Reconcile landed export files against the export manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import pct
from orderlens.operators.profiling import date_format_label

MISSING_MANIFEST = "MISSING_MANIFEST"
NO_LINES = "NO_LINES"
UNDECLARED = "UNDECLARED"
COUNT_MISMATCH = "COUNT_MISMATCH"
OK = "OK"


def validate_export_batches(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """One row per batch id seen in the lines or the manifest, with counts and a status.

    Lines are reduced to (batch_id, line_no) counts first, so the full outer join meets one row
    per batch on each side.
    """
    per_line = lines.groupBy("batch_id", "line_no").agg(F.count("*").alias("_copies"))
    landed = per_line.groupBy("batch_id").agg(
        F.sum("_copies").alias("landed_rows"), F.count("*").alias("distinct_lines")
    )
    listed = manifest.groupBy("batch_id").agg(
        F.count("*").alias("manifest_rows"), F.max("declared_rows").alias("declared_rows")
    )
    j = landed.join(listed, "batch_id", "full_outer")
    landed_rows = F.coalesce(F.col("landed_rows"), F.lit(0)).cast("bigint")
    distinct_lines = F.coalesce(F.col("distinct_lines"), F.lit(0)).cast("bigint")
    manifest_rows = F.coalesce(F.col("manifest_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(manifest_rows == 0, F.lit(MISSING_MANIFEST))
        .when(landed_rows == 0, F.lit(NO_LINES))
        .when(F.col("declared_rows").isNull(), F.lit(UNDECLARED))
        .when(F.col("declared_rows") != distinct_lines, F.lit(COUNT_MISMATCH))
        .otherwise(F.lit(OK))
    )
    return j.select(
        "batch_id",
        landed_rows.alias("landed_rows"),
        distinct_lines.alias("distinct_lines"),
        (landed_rows - distinct_lines).alias("relanded_rows"),
        manifest_rows.alias("manifest_rows"),
        F.col("declared_rows").cast("bigint"),
        status.alias("status"),
    )


# Reference SQL (DuckDB) for ``validate_export_batches`` over views ``order_lines_raw`` and
# ``export_batches``; the tests compare it with the Spark operator.
VALIDATE_EXPORT_BATCHES_SQL = """
WITH landed AS (
  SELECT batch_id, count(*) AS landed_rows, count(DISTINCT line_no) AS distinct_lines
  FROM order_lines_raw GROUP BY batch_id
), listed AS (
  SELECT batch_id, count(*) AS manifest_rows, max(declared_rows) AS declared_rows
  FROM export_batches GROUP BY batch_id
), j AS (
  SELECT coalesce(l.batch_id, m.batch_id) AS batch_id,
         coalesce(l.landed_rows, 0) AS landed_rows,
         coalesce(l.distinct_lines, 0) AS distinct_lines,
         coalesce(m.manifest_rows, 0) AS manifest_rows,
         m.declared_rows
  FROM landed l FULL OUTER JOIN listed m ON l.batch_id = m.batch_id
)
SELECT batch_id, landed_rows, distinct_lines, landed_rows - distinct_lines AS relanded_rows,
       manifest_rows, declared_rows,
       CASE WHEN manifest_rows = 0 THEN 'MISSING_MANIFEST'
            WHEN landed_rows = 0 THEN 'NO_LINES'
            WHEN declared_rows IS NULL THEN 'UNDECLARED'
            WHEN declared_rows <> distinct_lines THEN 'COUNT_MISMATCH'
            ELSE 'OK' END AS status
FROM j
"""


def late_arrival_lag(lines: DataFrame, manifest: DataFrame, late_days: int = 30) -> DataFrame:
    """Per source system: days from each line's order date to the export time of its file.

    ``lines`` holds ``batch_id`` and a parsed ``order_date`` (null when unreadable). The manifest
    is reduced to one row per batch first (its repeated rows are copies), and lines of files with
    no manifest row are kept under a null ``source_system``. Quantiles come from a mergeable
    sketch (``percentile_approx``), so a system holding most of the lines still costs one partial
    sketch per map task, never one task holding all of its lags.
    """
    files = manifest.select("batch_id", "source_system", "exported_at").dropDuplicates(["batch_id"])
    lag = F.datediff(F.to_date(F.col("exported_at")), F.col("order_date"))
    j = lines.select("batch_id", "order_date").join(files, "batch_id", "left").withColumn("_lag", lag)
    q = F.percentile_approx("_lag", [0.5, 0.9, 0.99], 10000)
    dated = F.count("_lag")
    out = j.groupBy("source_system").agg(
        F.count("*").alias("line_count"),
        dated.alias("dated_lines"),
        F.min("_lag").alias("min_lag_days"),
        q.alias("_q"),
        F.max("_lag").alias("max_lag_days"),
        F.count_if(F.col("_lag") < 0).alias("future_dated_lines"),
        F.when(dated > 0, pct(F.count_if(F.col("_lag") > late_days), dated)).alias("late_share_pct"),
    )
    return out.select(
        "source_system",
        "line_count",
        "dated_lines",
        "min_lag_days",
        F.col("_q")[0].alias("p50_lag_days"),
        F.col("_q")[1].alias("p90_lag_days"),
        F.col("_q")[2].alias("p99_lag_days"),
        "max_lag_days",
        "future_dated_lines",
        "late_share_pct",
    )


def source_date_shapes(lines: DataFrame, manifest: DataFrame, col: str = "order_date") -> DataFrame:
    """Date-text shapes per source system: lines of each shape and their share of the system.

    Each system exports dates in its own usual format, so a shape that is common in one system
    and rare in the others shows which parser rule that system depends on. Lines are labelled
    before the shuffle and reduced with a partial aggregate per (system, shape), so a system that
    exports most of the lines costs one row per shape per map task. Lines of files missing from
    the manifest stay under a null ``source_system``; the manifest's repeated rows count once.
    """
    files = manifest.select("batch_id", "source_system").dropDuplicates(["batch_id"])
    labelled = lines.select("batch_id", date_format_label(F.col(col)).alias("date_status"), F.col(col))
    counts = labelled.join(files, "batch_id", "left").groupBy("source_system", "date_status").agg(
        F.count("*").alias("line_count"), F.min(col).alias("example_text")
    )
    system_total = F.sum("line_count").over(Window.partitionBy("source_system"))
    return counts.select(
        "source_system",
        "date_status",
        "line_count",
        pct(F.col("line_count"), system_total).alias("share_of_system_pct"),
        "example_text",
    )


def source_error_rates(judged: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per exporting system and month of export: landed lines, and those with an unusable field.

    ``judged`` holds ``batch_id``, ``line_no`` and the ``reasons`` found in each line. A line that landed
    twice counts once. Lines are reduced to counts per file before the manifest is joined; files that it
    does not list form one row with a null system and month.
    """
    lines = judged.groupBy("batch_id", "line_no").agg(F.min("reasons").alias("reasons"))
    counts = {"line_count": F.count("*")}
    for name, reason in (("bad_date_lines", "BAD_DATE"), ("bad_quantity_lines", "BAD_QUANTITY"), ("bad_price_lines", "BAD_PRICE")):
        counts[name] = F.count_if(F.contains(F.col("reasons"), F.lit(reason)))
    counts["flawed_lines"] = F.count_if(F.col("reasons") != "")
    per_file = lines.groupBy("batch_id").agg(*(count.alias(name) for name, count in counts.items()))
    files = manifest.groupBy("batch_id").agg(
        F.min("source_system").alias("source_system"), F.to_date(F.date_trunc("month", F.min("exported_at"))).alias("export_month")
    )
    per_month = per_file.join(files, "batch_id", "left").groupBy("source_system", "export_month").agg(*(F.sum(name).alias(name) for name in counts))
    return per_month.withColumn("flawed_pct", pct(F.col("flawed_lines"), F.col("line_count")))
