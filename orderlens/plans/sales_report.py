"""A monthly sales report kept current batch by batch.

New batches are merged by id range, as for the clean table, but with only the fields that the report
needs. Each run then adds up the report's figures for the ranges that it changed, and only for those. The
report is the sum of the latest figures of all ranges, so the figures of a line that an earlier copy
replaces leave it with its range's old figures.

Figures are written after the run's ledger, in a folder of its own; a run stopped between the two is
made up for by the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderlens.functions.parsing import parse_order_date_documented
from orderlens.plans import merge
from orderlens.plans.cleaning import repaired_lines
from orderlens.sources.raw import ORDER_FIELDS
from orderlens.sources.tables import committed

FIGURES = "figures"
GROUPS = ["order_month", "payment_method", "status"]
LINE_FIELDS = ["id", "order_date", "payment_method", "status", "quantity", "total", *ORDER_FIELDS]
FIGURES_SCHEMA = "order_month date, payment_method string, status string, line_count bigint, units decimal(38,0), revenue decimal(38,4)"


def _range_figures(lines: DataFrame) -> DataFrame:
    grouped = lines.withColumn("order_month", F.trunc("order_date", "month")).groupBy(merge.RANGE, *GROUPS)
    return grouped.agg(
        F.count("*").alias("line_count"),
        F.sum(F.col("quantity").cast("decimal(19,0)")).cast("decimal(38,0)").alias("units"),
        F.sum("total").cast("decimal(38,4)").alias("revenue"),
    )


def refresh_sales_report(raw: DataFrame, state_dir: str, batch_ids=None) -> DataFrame:
    """Add the batches of ``raw`` that the report does not hold yet; return the report as it now stands."""
    spark, state_dir = raw.sparkSession, state_dir.rstrip("/")
    merge.merge_new_batches(raw, state_dir, batch_ids, parse_order_date_documented, LINE_FIELDS)
    line_schema = repaired_lines(raw, parse_order_date_documented).select(*LINE_FIELDS).schema.add(merge.RANGE, LongType())
    for key in merge.committed_runs(spark, state_dir):
        target = f"{state_dir}/{FIGURES}/run={key}"
        if not committed(spark, target):
            lines = spark.read.schema(line_schema).parquet(f"{state_dir}/{merge.RANGES}/run={key}")
            _range_figures(lines).repartition(merge.RANGE).write.partitionBy(merge.RANGE).mode("overwrite").parquet(target)
    latest = [folder.replace(f"/{merge.RANGES}/", f"/{FIGURES}/") for folder in merge.range_folders(spark, state_dir).values()]
    if not latest:
        return spark.createDataFrame([], FIGURES_SCHEMA)
    sums = [F.sum("line_count").alias("line_count"), F.sum("units").alias("units"), F.sum("revenue").alias("revenue")]
    return spark.read.schema(FIGURES_SCHEMA).parquet(*latest).groupBy(*GROUPS).agg(*sums)
