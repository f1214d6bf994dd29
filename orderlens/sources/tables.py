"""Built tables that outlive the application, one version for each build.

A build never touches an earlier one: it goes to a new folder, and readers take the newest finished
version made from the input files as they are now. So results stay readable while a table is built
again, a stopped build is never read, and new input is noticed. Old versions are left to the owner
of the work folder to remove.
"""

from __future__ import annotations

import hashlib
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its ``_SUCCESS`` marker exists).

    A write that was stopped half way leaves no marker, so it is never mistaken for a table.
    """
    marker, fs = _path(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(marker))


def files_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of the names, sizes and times of all files under the paths."""
    found = []
    for path in paths:
        folder, fs = _path(spark, path)
        files = fs.listFiles(folder, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def write_version(df: DataFrame, folder: str, *parts: str) -> DataFrame:
    """Write ``df``, split by the columns ``parts``, as the newest version of the table in ``folder`` and
    return it as written."""
    path = f"{folder}/version={time.time_ns():020d}"
    df.write.partitionBy(*parts).parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def newest_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The newest finished version of the table in ``folder``, or None."""
    at, fs = _path(spark, folder)
    names = sorted((s.getPath().toString() for s in fs.listStatus(at)), reverse=True) if fs.exists(at) else []
    return next((spark.read.parquet(name) for name in names if committed(spark, name)), None)


def build_once(spark: SparkSession, folder: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The newest finished version of the table in ``folder``; ``build()`` is written if there is none."""
    table = newest_version(spark, folder)
    return write_version(build(), folder) if table is None else table
