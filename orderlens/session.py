"""Where jobs keep intermediate tables: the shared folder the cluster names for checkpoints."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Folders of the tables staged by this process, for those who no longer need them.
_staged: list[str] = []


def work_dir(spark: SparkSession) -> str:
    """The shared folder of the session for intermediate tables.

    This is ``spark.checkpoint.dir`` (or the context's checkpoint folder). A session without one
    uses a folder in its warehouse, which on a cluster must not be on a machine's own disk: other
    executors could not read what one of them wrote there, so that case is an error.
    """
    sc = spark.sparkContext
    d = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not d:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        local_disk = warehouse.startswith("file:") or "://" not in warehouse
        if local_disk and not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share; {warehouse} is local")
        d = f"{warehouse}/_work"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def staged(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to a new folder of the work folder and return the written table.

    Later steps then read files that outlive the loss of an executor, and do not repeat the work.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/orderlens/{name}/{uuid.uuid4().hex}"
    df.write.parquet(path, compression=compression)
    _staged.append(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that are staged inside the block when it ends.

    For jobs that write their result themselves: whatever the block returns must not read these
    tables any more. Only folders that this process has just made are removed.
    """
    first = len(_staged)
    try:
        yield
    finally:
        hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        for path in _staged[first:]:
            folder = hadoop.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        del _staged[first:]


def durable_path(spark: SparkSession, name: str, *keys: str) -> str:
    """A folder under the work dir for ``name`` and input ``keys`` that outlives the application.

    Stream checkpoints and merge state live here, so that a job started again after a stop finds
    what the stopped run recorded.
    """
    digest = hashlib.sha1("\0".join(keys).encode()).hexdigest()[:16]
    return f"{work_dir(spark)}/orderlens/{name}/{digest}"
