"""Lenient parsing of the raw text fields, on hand-picked boundary values."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens.functions.parsing import (
    parse_order_date_documented,
    parse_order_date_strict,
    parse_order_date_text_month,
)
from orderlens.operators.dedup import dedup_by_key, integer_id, without_common_copies
from orderlens.operators.rules import parse_price_text, parse_quantity_text, parse_total_text

from conftest import make_raw


def _apply(spark, fn, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    rows = df.select("i", fn(F.col("v")).alias("out")).orderBy("i").collect()
    return [r["out"] for r in rows]


def test_strict_dates_accept_iso_and_month_first(spark):
    got = _apply(spark, parse_order_date_strict, ["2021/04/07", "04-07-2021", "4/7/2021"])
    assert got == [dt.date(2021, 4, 7)] * 3


def test_strict_dates_reject_other_shapes(spark):
    # "4-17-2021" and "12-5-2021" have "-" as 5th character, so they must be strict ISO and fail;
    # day-first, one-digit ISO parts, text months, impossible days, padding and time suffixes fail.
    values = ["4/17/2021", "12/5/2021", "25-12-2021", "2021-4-7", "Feb 6 2021", "02-30-2021", "",
              " 2021-04-07", "2021-04-07 10:00:00"]
    assert _apply(spark, parse_order_date_strict, values) == [None] * len(values)


def test_strict_dates_month_first(spark):
    got = _apply(spark, parse_order_date_strict, ["05-12-2021", "1/2/2024", "02-29-2024"])
    assert got == [dt.date(2021, 5, 12), dt.date(2024, 1, 2), dt.date(2024, 2, 29)]


def test_documented_dates_read_every_numeric_format(spark):
    got = _apply(spark, parse_order_date_documented, ["4/17/2021", "12/5/2021", "25-12-2021", "2021-4-7"])
    assert got == [dt.date(2021, 4, 17), dt.date(2021, 12, 5), dt.date(2021, 12, 25), dt.date(2021, 4, 7)]


def test_documented_dates_still_reject_text_and_impossible_days(spark):
    got = _apply(spark, parse_order_date_documented, ["Feb 6 2021", "02-30-2021", "", "abc", "0000-00-00"])
    assert got == [None] * 5


def test_text_month_dates(spark):
    got = _apply(spark, parse_order_date_text_month, ["Feb 6 2021", "Dec 31 2023", "Foo 6 2021", "2021-04-07"])
    assert got == [dt.date(2021, 2, 6), dt.date(2023, 12, 31), None, dt.date(2021, 4, 7)]


def test_quantity(spark):
    got = _apply(spark, parse_quantity_text, ["-3", "2.7", "1,000", "+3", "6b", "two", "1O", " 4 "])
    assert got == [-3, 2, 1, None, None, None, None, 4]


def test_price(spark):
    got = _apply(spark, parse_price_text, ["$1,250.50", "75$", "12abc", ".5", "ten", "-8.25"])
    assert got == [Decimal("1250.5"), Decimal("75"), Decimal("12"), None, None, Decimal("-8.25")]


def test_total(spark):
    got = _apply(spark, parse_total_text, ["$5", "", "12.345", "N/A", "-40.10"])
    assert got == [Decimal("0"), Decimal("0"), Decimal("12.345"), Decimal("0"), Decimal("-40.1")]


@pytest.mark.parametrize(
    "ids, expected_id, expected_line",
    [
        (["7", "007", "7x"], 7, 1),
        (["x", ""], 0, 1),
        (["9", " 9", "9"], 9, 1),
    ],
)
def test_dedup_keeps_first_line_per_integer_id(spark, ids, expected_id, expected_line):
    raw = make_raw(spark, [{"id": v, "product": f"P{i}"} for i, v in enumerate(ids)])
    out = dedup_by_key(raw).collect()
    assert len(out) == 1
    assert out[0]["id"] == expected_id and out[0]["line_no"] == expected_line


def test_dedup_orders_by_batch_then_line(spark):
    rows = [
        {"id": "5", "product": "late", "batch_id": 3, "line_no": 1},
        {"id": "5", "product": "early", "batch_id": 2, "line_no": 9},
        {"id": "5", "product": "earliest-line", "batch_id": 2, "line_no": 4},
    ]
    out = dedup_by_key(make_raw(spark, rows)).collect()
    assert [r["product"] for r in out] == ["earliest-line"]


def test_copies_of_frequent_ids_leave_before_the_shuffle(spark):
    # Made-up lines: most have an unreadable id, which reads as 0.
    rows = [{"id": "x" if i % 3 else str(i), "batch_id": 9 - i % 7} for i in range(1, 900)]
    lines = integer_id(make_raw(spark, rows))
    left = without_common_copies(lines, "id", ("batch_id", "line_no"))
    junk = left.where("id = 0").collect()
    assert [(r["batch_id"], r["line_no"]) for r in junk] == [(3, 13)]
    assert left.where("id <> 0").count() == 299
