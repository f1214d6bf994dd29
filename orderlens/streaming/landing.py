"""Streaming reads of landed export files and restart-safe sinks for their results.

Every stream here follows one pattern:

* the source is Spark's file stream source over the landing path, so which files were taken in
  which micro-batch is recorded in the query's checkpoint;
* keyed state (status and sale per id, counts per id text) lives in Spark's own streaming aggregation,
  checkpointed with the query (set ``spark.sql.streaming.stateStore.providerClass`` to the
  RocksDB provider on a cluster so state does not sit on the JVM heap); whole first lines per id are
  too large for that and are kept in the changelog alone;
* the aggregation runs in update mode, and ``foreachBatch`` writes the rows a micro-batch changed
  to a folder named after the micro-batch id, in overwrite mode. A micro-batch that is replayed
  after a stop rewrites the same folder with the same rows, so nothing is lost or counted twice;
* the current result is the fold of that changelog: per key, the latest value, which for a
  ``min`` is the smallest and for a count the largest one written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.sources.raw import RAW_SCHEMA, bind_by_position, text_nulls_as_empty


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: a landing folder as is; a single file as a glob.

    The file stream source needs a folder or a glob; a one-character class on the last letter of
    a file name is a glob that matches just that file.
    """
    path = path.rstrip("/")
    if _is_file(spark, path):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def landed_lines_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed export lines as a stream, with the all-text schema and null text read as empty."""
    landed_schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(landed_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return text_nulls_as_empty(bind_by_position(reader.parquet(stream_path(spark, path)), RAW_SCHEMA))


def changelog_writer(target: str):
    """``foreachBatch`` function writing each micro-batch's changed rows to ``target/epoch=<id>``."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/epoch={epoch_id}")

    return write


def run_until_caught_up(
    df: DataFrame, checkpoint: str, target: str, output_mode: str = "update"
) -> StreamingQuery:
    """Process everything landed so far into the changelog at ``target``, then stop.

    Started again later with the same ``checkpoint``, it resumes where it stopped; the same
    function run with a processing-time trigger is the always-on form.
    """
    query = (
        df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(changelog_writer(target))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return query


def read_changelog(spark: SparkSession, target: str, schema) -> DataFrame:
    """All rows written to the changelog so far (empty, with ``schema``, before the first batch)."""
    try:
        return spark.read.schema(schema).parquet(target).drop("epoch")
    except Exception as exc:  # no micro-batch has written yet
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def latest_per_key(changes: DataFrame, key: str, value: str, pick=F.min) -> DataFrame:
    """Fold a changelog: per key, the value ``pick`` selects (``min`` for first-occurrence
    state, ``max`` for running counts)."""
    return changes.groupBy(key).agg(pick(value).alias(value))
