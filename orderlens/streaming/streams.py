"""The continuous jobs: ingest, quarantine, first line per id, duplicate ids, the status mix and weekly revenue.

Each ``*_stream`` function is the streaming plan (a streaming DataFrame); each ``run_*`` function
runs it from the landing path until caught up and returns the current result as a batch
DataFrame. ``state_dir`` holds the query checkpoint and its output; running again with the same
``state_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.dedup import dedup_by_key, first_per_id, integer_id
from orderlens.operators.rules import apply_rules, normalize_fields, parse_fields, parse_price_text, parse_quantity_text
from orderlens.functions.measures import grand, is_valid_sale, pct
from orderlens.functions.parsing import parse_order_date_documented
from orderlens.session import staged
from orderlens.sources.raw import ORDER_FIELDS
from orderlens.sources.tables import write_version
from orderlens.streaming.landing import (
    changelog_writer,
    landed_lines_stream,
    latest_per_key,
    read_changelog,
    run_until_caught_up,
)

FIRST = "first"
# Days after a week's end within which its lines are expected.
LATE_DAYS = 30


def _paths(state_dir: str) -> tuple[str, str]:
    state_dir = state_dir.rstrip("/")
    return f"{state_dir}/checkpoint", f"{state_dir}/output"


# Ingest ------------------------------------------------------------------------------------------


def run_raw_exports(
    spark: SparkSession, landing: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append every landed line, once, to a Parquet table; return the table.

    The file sink records each micro-batch's files in its own log next to the data, and readers
    only see files of committed micro-batches: a stop and restart neither loses nor repeats lines.
    Lines landed twice stay twice, since they are in the input twice.
    """
    checkpoint, output = _paths(state_dir)
    lines = landed_lines_stream(spark, landing, max_files_per_trigger)
    query = (
        lines.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(output)
    )
    query.awaitTermination()
    return spark.read.schema(lines.schema).parquet(output)


# Quarantine --------------------------------------------------------------------------------------


def line_faults(lines: DataFrame) -> DataFrame:
    """The lines with ``reasons``: what makes each unfit for cleaning, joined by commas, or empty."""

    def zero(value: Column) -> Column:
        return F.coalesce(value, F.lit(0)) == 0

    reasons = F.concat_ws(
        ",",
        F.when(parse_order_date_documented(F.col("order_date")).isNull(), "BAD_DATE"),
        F.when(zero(parse_quantity_text(F.col("quantity"))), "BAD_QUANTITY"),
        F.when(zero(parse_price_text(F.col("price"))), "BAD_PRICE"),
    )
    return lines.withColumn("reasons", reasons)


def run_quarantine_lines(
    spark: SparkSession, landing: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Divert lines with an unusable date, quantity or price; return the quarantine with its reasons.

    Accepted lines go to a table of their own, ``accepted`` beside ``quarantined`` in the output. Each
    micro-batch writes its own folder in both, and writes it anew when it is replayed after a stop. Its
    files are read for each of the two, since keeping the lines in between would take much memory.
    """
    checkpoint, output = _paths(state_dir)
    judged = line_faults(landed_lines_stream(spark, landing, max_files_per_trigger))

    def write(batch: DataFrame, epoch_id: int) -> None:
        changelog_writer(f"{output}/accepted")(batch.where("reasons = ''").drop("reasons"), epoch_id)
        changelog_writer(f"{output}/quarantined")(batch.where("reasons <> ''"), epoch_id)

    query = judged.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()
    query.awaitTermination()
    return read_changelog(spark, f"{output}/quarantined", judged.schema)


# First line per id -------------------------------------------------------------------------------


def run_dedup_lines(
    spark: SparkSession, landing: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the first occurrence of each integer id as files land; return one row per id.

    The state is a table: each micro-batch adds the first line of each of its ids, in a folder that a
    replay writes anew. The first of these lines in source order counts, whichever file arrived first. So
    whole lines are kept on disk, not in the memory of the executors.
    """
    checkpoint, output = _paths(state_dir)
    lines = landed_lines_stream(spark, landing, max_files_per_trigger)
    write = changelog_writer(output)
    query = (
        lines.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, epoch_id: write(dedup_by_key(batch), epoch_id))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return first_per_id(read_changelog(spark, output, integer_id(lines).schema))


# Duplicate ids -----------------------------------------------------------------------------------


def id_counts_stream(lines: DataFrame) -> DataFrame:
    """Running number of rows per exact id text."""
    return lines.groupBy("id").agg(F.count("*").alias("occurrence_count"))


def run_duplicate_keys(
    spark: SparkSession, landing: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Id texts seen on two or more landed rows, with their running counts."""
    checkpoint, output = _paths(state_dir)
    plan = id_counts_stream(landed_lines_stream(spark, landing, max_files_per_trigger))
    run_until_caught_up(plan, checkpoint, output)
    folded = latest_per_key(read_changelog(spark, output, plan.schema), "id", "occurrence_count", F.max)
    return folded.where(F.col("occurrence_count") > 1).select("id", F.col("occurrence_count").cast("bigint"))


# Status mix --------------------------------------------------------------------------------------


def first_status_stream(lines: DataFrame) -> DataFrame:
    """Per integer id, the final status of its first line in source order.

    A line's final status depends only on its own fields (parsing and the numeric repair rules),
    so it is computed per landed line before the per-id state keeps the first one.
    """
    repaired = apply_rules(parse_fields(normalize_fields(integer_id(lines))))
    return repaired.groupBy("id").agg(F.min(F.struct(*ORDER_FIELDS, "status")).alias(FIRST))


def status_mix(first_status: DataFrame) -> DataFrame:
    """Lines per status and each status's share of all lines, from one status per id."""
    counts = first_status.groupBy("status").agg(F.count("*").alias("total_transactions"))
    return counts.select(
        "status",
        "total_transactions",
        pct(F.col("total_transactions"), grand(F.col("total_transactions"))).alias("status_share_percentage"),
    )


def run_status_share(
    spark: SparkSession, landing: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The status mix of cleaned lines, current with every file landed so far."""
    checkpoint, output = _paths(state_dir)
    plan = first_status_stream(landed_lines_stream(spark, landing, max_files_per_trigger))
    run_until_caught_up(plan, checkpoint, output)
    folded = latest_per_key(read_changelog(spark, output, plan.schema), "id", FIRST, F.min)
    return status_mix(folded.select(F.col(f"{FIRST}.status").alias("status")))


# Weekly revenue ----------------------------------------------------------------------------------


def first_sales_stream(lines: DataFrame) -> DataFrame:
    """Per integer id, date, status and total of its first line in source order."""
    repaired = apply_rules(parse_fields(normalize_fields(integer_id(lines)), parse_order_date_documented))
    return repaired.groupBy("id").agg(F.min(F.struct(*ORDER_FIELDS, "order_date", "status", "total")).alias(FIRST))


def judged_sales(first_sales: DataFrame, manifest: DataFrame) -> DataFrame:
    """The valid sales with ``week_start``, their week's Monday, and ``late``.

    A line is late if its file was exported more than ``LATE_DAYS`` days after its week's Sunday. That
    is decided by the manifest, not by when the stream meets the file, so that neither the order in
    which files land nor a restart moves a line. Lines of files without a manifest row are on time.
    """
    exports = manifest.groupBy("batch_id").agg(F.min("exported_at").cast("date").alias("exported"))
    sales = first_sales.select("id", f"{FIRST}.*").where(is_valid_sale(F.col("status"))).join(exports, "batch_id", "left")
    week = F.date_trunc("week", "order_date").cast("date")
    late = F.coalesce(F.date_diff("exported", week) > LATE_DAYS + 6, F.lit(False))
    return sales.select("id", "batch_id", "line_no", "order_date", "total", week.alias("week_start"), late.alias("late"))


def run_weekly_revenue(
    spark: SparkSession, landing: str, manifest: DataFrame, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Revenue per order week over every file landed so far, late lines apart.

    The late lines themselves go to a table of their own, ``late_lines`` beside the output, as a new
    version with each run.
    """
    checkpoint, output = _paths(state_dir)
    plan = first_sales_stream(landed_lines_stream(spark, landing, max_files_per_trigger))
    run_until_caught_up(plan, checkpoint, output)
    folded = latest_per_key(read_changelog(spark, output, plan.schema), "id", FIRST, F.min)
    sales = staged(judged_sales(folded, manifest), "weekly_sales")
    write_version(sales.where("late").drop("late"), f"{state_dir.rstrip('/')}/late_lines")

    def figures(name: str, counts: Column) -> list[Column]:
        revenue = F.coalesce(F.sum(F.when(counts, F.col("total"))), F.lit(0)).cast("decimal(38,4)")
        return [F.count_if(counts).alias(f"{name}_lines"), revenue.alias(f"{name}_revenue")]

    return sales.groupBy("week_start").agg(*figures("on_time", ~F.col("late")), *figures("late", F.col("late")))
