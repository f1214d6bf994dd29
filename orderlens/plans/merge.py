"""Incremental cleaning: fold newly landed export files into the clean table.

State, all under one folder:

* ``ranges/run=<n>-<key>/id_range=<r>``  the repaired lines, one per id, of a range of ids, as the run
  left them. A run writes only the ranges that its batches change; of every range, the one of the
  latest run counts, and files of other ranges stay as they are.
* ``ledger/run=<n>-<key>`` the batch ids that run merged, each with the number of its distinct lines then.
  A run counts only once its ledger folder is committed (Spark's ``_SUCCESS`` marker), and it is
  written after the lines.

A file can land in parts. A batch that has more distinct lines than the ledger says is merged again,
whole; lines merged before change nothing.

``<n>`` counts the runs and ``<key>`` is a fingerprint of the run's batch set, so a run stopped at any
point and started again over the same batches rewrites the same two folders; a run that was stopped and
then overtaken by more landed files leaves an uncommitted folder that no reader looks at.

Of lines with one id the first in source order counts (lowest batch_id, then line_no), so a
late-arriving first occurrence wins over a copy merged earlier, while a later copy, the usual
case, leaves its range untouched. Categories and price notes depend on every line of a product or
category, so they are recomputed, but only from one narrow aggregate joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions.parsing import parse_order_date_strict
from orderlens.operators.dedup import first_per_group_id, keep_first
from orderlens.plans.cleaning import finish_categories, repaired_lines, typed_lines
from orderlens.session import passing_tables, staged

RANGES = "ranges"
LEDGER = "ledger"
RANGE = "id_range"
# Ids in a range, and the ranges of that size; ids beyond them, mostly misread barcodes, are spread by hash.
RANGE_IDS = 1_000_000
MOST_RANGES = 100_000
STRAY_RANGES = 64


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed_runs(spark: SparkSession, state_dir: str) -> list[str]:
    """Keys of the runs whose ledger folder holds a finished write, in their order."""
    ledger, fs = _fs(spark, f"{state_dir}/{LEDGER}")
    if not fs.exists(ledger):
        return []
    keys = []
    for status in fs.listStatus(ledger):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("run="):
            marker, _ = _fs(spark, f"{status.getPath().toString()}/_SUCCESS")
            if fs.exists(marker):
                keys.append(name[len("run="):])
    return sorted(keys, key=lambda k: int(k.split("-")[0]))


def merged_batches(spark: SparkSession, state_dir: str) -> DataFrame:
    """Batch ids of all committed runs, with the most distinct lines merged of each."""
    keys = committed_runs(spark, state_dir)
    if not keys:
        return spark.createDataFrame([], "batch_id bigint, line_count bigint")
    runs = spark.read.parquet(*[f"{state_dir}/{LEDGER}/run={k}" for k in keys])
    return runs.groupBy("batch_id").agg(F.max("line_count").alias("line_count"))


def _run_key(pending: DataFrame) -> str | None:
    """Fingerprint of batch ids and their line counts (one aggregate row); None for the empty set."""
    row = pending.agg(
        F.count("*").alias("n"),
        F.sum(F.xxhash64("batch_id", "line_count").cast("decimal(38,0)")).alias("h"),
        F.min("batch_id").alias("lo"),
        F.max("batch_id").alias("hi"),
    ).first()
    if not row["n"]:
        return None
    return f"{row['lo']}-{row['hi']}-{row['n']}-{abs(int(row['h'])) % (1 << 61):x}"


def _id_range() -> Column:
    at = F.floor(F.col("id") / RANGE_IDS)
    stray = -1 - F.pmod(F.xxhash64("id"), F.lit(STRAY_RANGES))
    return F.when(at.between(0, MOST_RANGES - 1), at).otherwise(stray).cast("bigint")


def range_folders(spark: SparkSession, state_dir: str) -> dict[int, str]:
    """For each range of ids, the folder of the latest run that wrote it."""
    latest = {}
    for key in committed_runs(spark, state_dir):
        folder, fs = _fs(spark, f"{state_dir}/{RANGES}/run={key}")
        for status in fs.listStatus(folder):
            name = status.getPath().getName()
            if name.startswith(f"{RANGE}="):
                latest[int(name.split("=")[1])] = status.getPath().toString()
    return latest


def _changed_ranges(new_lines: DataFrame, folders: dict[int, str]) -> DataFrame:
    """All lines, new and merged before, of the ranges in which a new line counts."""
    spark = new_lines.sparkSession
    met = [r[0] for r in new_lines.select(RANGE).distinct().collect()]
    known = [folders[r] for r in met if r in folders]
    if not known:
        return new_lines
    merged = spark.read.schema(new_lines.drop(RANGE).schema).parquet(*known)
    before = merged.select("id", F.struct("batch_id", "line_no").alias("before"))
    counts = F.col("before").isNull() | (F.struct("batch_id", "line_no") < F.col("before"))
    better = staged(new_lines.join(before, "id", "left").where(counts).drop("before"), "merge_lines")
    changed = {r[0] for r in better.select(RANGE).distinct().collect()}
    kept = [folders[r] for r in changed if r in folders]
    if not kept:
        return better
    old = spark.read.schema(new_lines.drop(RANGE).schema).parquet(*kept).withColumn(RANGE, _id_range())
    return better.unionByName(old)


def merge_new_batches(
    raw: DataFrame, state_dir: str, batch_ids=None, date_parser=parse_order_date_strict, fields=None
) -> str | None:
    """Merge the batches of ``raw`` with lines not merged yet (only those in ``batch_ids`` when given).

    The state keeps the columns ``fields`` of the repaired lines, all when not given; ``id`` and the source
    order must be among them. Returns the run key, or None when there was nothing new.
    """
    spark = raw.sparkSession
    state_dir = state_dir.rstrip("/")
    landed = raw if batch_ids is None else raw.where(F.col("batch_id").isin(list(batch_ids)))
    counts = landed.select("batch_id", "line_no").distinct().groupBy("batch_id").agg(F.count("*").alias("line_count"))
    merged = merged_batches(spark, state_dir).select("batch_id", F.col("line_count").alias("merged_count"))
    grown = F.col("line_count") > F.coalesce("merged_count", F.lit(0))
    with passing_tables(spark):
        # Written once, so that the ledger holds the very counts that chose the lines: lines that land
        # meanwhile are found by the next run.
        pending = staged(counts.join(merged, "batch_id", "left").where(grown).select("batch_id", "line_count"), "merge_pending")
        key = _run_key(pending)
        if key is None:
            return None
        key = f"{len(committed_runs(spark, state_dir))}-{key}"
        new_lines = landed.join(pending.select("batch_id"), "batch_id", "left_semi")
        # Dealt out by range: it holds all lines of an id, and each range becomes one file.
        typed = typed_lines(new_lines, date_parser).select(*fields or "*")
        lines = first_per_group_id(typed.withColumn(RANGE, _id_range()), RANGE)
        folders = range_folders(spark, state_dir)
        if folders:
            changed = _changed_ranges(staged(lines, "merge_lines", "zstd"), folders).repartition(RANGE)
            lines = keep_first(changed, [RANGE, "id"])
        lines.write.partitionBy(RANGE).mode("overwrite").parquet(f"{state_dir}/{RANGES}/run={key}", compression="zstd")
        pending.write.mode("overwrite").parquet(f"{state_dir}/{LEDGER}/run={key}")
    return key


def merged_clean_table(
    spark: SparkSession, state_dir: str, aliases: DataFrame, fallback: DataFrame, lines_schema
) -> DataFrame:
    """The clean table over everything merged so far; ``lines_schema`` is that of the repaired lines."""
    folders = range_folders(spark, state_dir.rstrip("/"))
    if folders:
        lines = spark.read.schema(lines_schema).parquet(*folders.values())
    else:
        lines = spark.createDataFrame([], lines_schema)
    return finish_categories(lines, aliases, fallback, staging=True)


def merge_new_exports(
    raw: DataFrame, aliases: DataFrame, fallback: DataFrame, state_dir: str, batch_ids=None
) -> DataFrame:
    """One incremental run: merge what is new, then return the clean table as it now stands."""
    merge_new_batches(raw, state_dir, batch_ids)
    return merged_clean_table(raw.sparkSession, state_dir, aliases, fallback, repaired_lines(raw).schema)
