"""Readers for the landed order-line exports, the export manifest and the category lookups.

The eleven export fields are kept as text exactly as exported; only null becomes the empty
string, so that profiling sees blanks and nulls alike and no later rule meets a null text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from orderlens.session import staged

# The eleven export fields, in export order.
EXPORT_FIELDS = [
    "id",
    "customer_name",
    "order_id",
    "order_date",
    "product",
    "category",
    "quantity",
    "price",
    "payment_method",
    "status",
    "total",
]
# Source-order columns: the export file a line came in and its position in that file.
ORDER_FIELDS = ["batch_id", "line_no"]

RAW_SCHEMA = StructType(
    [StructField(name, StringType()) for name in EXPORT_FIELDS]
    + [StructField(name, LongType()) for name in ORDER_FIELDS]
)

MANIFEST_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("file_name", StringType()),
        StructField("source_system", StringType()),
        StructField("exported_at", TimestampNTZType()),
        StructField("declared_rows", LongType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def bind_by_position(df: DataFrame, schema: StructType) -> DataFrame:
    """Rename and cast the columns of ``df`` to ``schema`` by position, not by name."""
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, found {len(df.columns)}")
    return df.select(
        [
            F.col(f"`{src}`").cast(field.dataType).alias(field.name)
            for src, field in zip(df.columns, schema.fields)
        ]
    )


def text_nulls_as_empty(df: DataFrame, columns=EXPORT_FIELDS) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in columns})


def read_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """All landed lines from Parquet, every row kept, text untouched except null -> ''."""
    landed = bind_by_position(spark.read.parquet(path), RAW_SCHEMA)
    return text_nulls_as_empty(landed)


def read_csv_exports(spark: SparkSession, folder: str, manifest: DataFrame, line_sep: str = "\r\n") -> DataFrame:
    """Every record of a folder of headed CSV exports, with its file, batch and position in the file.

    Columns are bound by position, whatever the header says; quoted values may hold commas, quotes and
    line breaks. ``line_sep`` is what ends the lines of the files; it is not guessed, since line breaks
    within values would then be changed. ``batch_id`` is the one that the manifest gives for the file name (null if unlisted),
    and ``line_no`` counts the records of the file from 1. Since a value may span lines, a file is read
    by one task, in order; the lines are written once, and each file's first row number then gives the
    positions without sorting any file.
    """
    text_schema = StructType([StructField(name, StringType()) for name in EXPORT_FIELDS])
    # Spark escapes the name as in a URL, but for plus signs.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    records = (
        spark.read.schema(text_schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("multiLine", True)
        .option("lineSep", line_sep)
        .option("escape", '"')
        .csv(folder)
        .select(file_name.alias("file_name"), F.monotonically_increasing_id().alias("row"), *EXPORT_FIELDS)
    )
    lines = text_nulls_as_empty(staged(records, "csv_exports", "zstd"))
    starts = lines.groupBy("file_name").agg(F.min("row").alias("first_row"))
    listed = manifest.groupBy("file_name").agg(F.min("batch_id").alias("batch_id"))
    # Written first, so that its size is known and the lines are not shuffled to meet a small table.
    files = staged(starts.join(listed, "file_name", "left"), "csv_files")
    line_no = (F.col("row") - F.col("first_row") + 1).alias("line_no")
    return lines.join(files, "file_name").select("file_name", "batch_id", line_no, *EXPORT_FIELDS)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    return bind_by_position(spark.read.parquet(path), MANIFEST_SCHEMA)


def read_aliases(spark: SparkSession, path: str) -> DataFrame:
    """Category spellings (trimmed, upper case) and the canonical category each stands for."""
    return spark.read.parquet(path).select(F.col("alias").cast("string"), F.col("category").cast("string"))


def read_fallback(spark: SparkSession, path: str) -> DataFrame:
    """Category to use for a product (trimmed, upper case) when no line carries a usable one."""
    return spark.read.parquet(path).select(F.col("product").cast("string"), F.col("category").cast("string"))
