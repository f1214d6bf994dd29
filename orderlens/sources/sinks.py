"""Writers for the clean table: Parquet for jobs, CSV for spreadsheet users."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

# Columns of the CSV export, in order; the note column is left out.
EXPORT_COLUMNS = [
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
EXPORT_DATE_FORMAT = "dd-MM-yyyy"
# A file with line breaks in its values is read by one task, so none may grow with the table.
EXPORT_FILE_ROWS = 500_000

CSV_READ_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("customer_name", StringType()),
        StructField("order_id", StringType()),
        StructField("order_date", StringType()),
        StructField("product", StringType()),
        StructField("category", StringType()),
        StructField("quantity", LongType()),
        StructField("price", DecimalType(18, 4)),
        StructField("payment_method", StringType()),
        StructField("status", StringType()),
        StructField("total", DecimalType(18, 4)),
    ]
)


def export_clean_csv(df: DataFrame, target: str, file_rows: int = EXPORT_FILE_ROWS) -> None:
    """Headed CSV files, dates as dd-MM-yyyy, no note column; every text value quoted so that
    commas, quotes and line breaks read back unchanged. No file holds more than ``file_rows`` rows.

    The CSV writer trims surrounding whitespace by default; that is switched off so that text
    such as a lone space is written as it is.
    """
    out = df.select(*EXPORT_COLUMNS)
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", file_rows)
        .option("dateFormat", EXPORT_DATE_FORMAT)
        .option("quoteAll", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(target)
    )


def read_exported_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an export written by ``export_clean_csv``; the date stays as written text.

    The CSV reader gives null for an empty field. The clean table holds no null text, so text
    columns read as null are the empty text and are read back as such.
    """
    df = (
        spark.read.schema(CSV_READ_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    text = [f.name for f in CSV_READ_SCHEMA.fields if isinstance(f.dataType, StringType)]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit("")) for c in text})
