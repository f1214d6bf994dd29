"""The CSV export reads back unchanged, including awkward text."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.plans.cleaning import CLEAN_COLUMNS
from orderlens.sources import sinks
from orderlens.sources.tables import write_version


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up rows: names with commas, quotes, a line break, a lone space and empty text.
    names = ["Lee, Ann", 'Ann "Al" Lee', "two\nlines", " ", "", "Ünal Groß"]
    data = [
        (i, n, f"ORD-{i}", dt.date(2024, 1, i), "LAMP", "HOME", 1, Decimal("5.5"), "PAYPAL", "DELIVERED",
         Decimal("5.5"), None)
        for i, n in enumerate(names, start=1)
    ]
    schema = ("id bigint, customer_name string, order_id string, order_date date, product string, "
              "category string, quantity bigint, price decimal(18,4), payment_method string, status string, "
              "total decimal(18,4), data_quality_note string")
    df = spark.createDataFrame(data, schema).select(*CLEAN_COLUMNS)
    target = str(tmp_path / "export")
    sinks.export_clean_csv(df, target)
    back = {r["id"]: r for r in sinks.read_exported_csv(spark, target).collect()}
    assert [back[i]["customer_name"] for i in range(1, 7)] == names
    assert back[3]["order_date"] == "03-01-2024"
    assert "data_quality_note" not in back[1].asDict()


def test_csv_export_splits_large_files(spark, tmp_path):
    df = spark.range(1, 8, numPartitions=1).selectExpr(
        "id", "'Ann' customer_name", "'ORD' order_id", "date'2024-01-02' order_date", "'LAMP' product", "'HOME' category",
        "1L quantity", "5.5BD price", "'PAYPAL' payment_method", "'DELIVERED' status", "5.5BD total")
    sinks.export_clean_csv(df, str(tmp_path / "export"), file_rows=3)
    lines = [len(f.read_text().splitlines()) for f in (tmp_path / "export").glob("*.csv")]
    assert sorted(lines) == [2, 4, 4]
    assert sinks.read_exported_csv(spark, str(tmp_path / "export")).count() == 7


def test_kept_tables_are_written_with_zstd(spark, tmp_path):
    table = write_version(spark.range(5), str(tmp_path))
    assert table.count() == 5 and all(name.endswith(".zstd.parquet") for name in table.inputFiles())
