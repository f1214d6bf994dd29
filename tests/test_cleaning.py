"""The cleaning job on small hand-built tables: repair rules, category repair, outlier notes."""

from __future__ import annotations

from decimal import Decimal

import pytest

from orderlens.plans import cleaning

from conftest import good_line, make_raw


@pytest.fixture(scope="module")
def lookups(spark):
    aliases = spark.createDataFrame(
        [("ELECTRONIC", "ELECTRONICS"), ("SPORT", "SPORTS"), ("BOOK", "BOOKS"), ("APPAREL", "CLOTHING")],
        "alias string, category string",
    )
    fallback = spark.createDataFrame([("JEANS", "CLOTHING")], "product string, category string")
    return aliases, fallback


def clean(spark, lookups, rows, staging=False):
    aliases, fallback = lookups
    return cleaning.clean_orders(make_raw(spark, rows), aliases, fallback, staging=staging)


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_clean_schema_and_a_good_line(spark, lookups):
    out = clean(spark, lookups, [good_line()])
    assert out.columns == cleaning.CLEAN_COLUMNS
    r = out.first()
    assert (r["quantity"], r["price"], r["total"], r["status"]) == (2, Decimal("5"), Decimal("10"), "DELIVERED")
    assert r["product"] == "LAMP" and r["category"] == "HOME" and r["data_quality_note"] is None


def test_return_then_data_error_then_invalid_date(spark, lookups):
    rows = [
        good_line(id="1", quantity="-1", total="5.00"),
        good_line(id="2", quantity="-1", price="0"),
        good_line(id="3", quantity="-1", price="0", order_date="TBD"),
    ]
    got = by_id(clean(spark, lookups, rows))
    assert got[1]["status"] == "RETURNED" and got[1]["total"] == Decimal("-5")
    assert got[2]["status"] == "DATA_ERROR"
    assert got[3]["status"] == "INVALID_DATE" and str(got[3]["order_date"]) == "1970-01-01"


def test_zero_quantity_is_a_data_error_with_total_kept(spark, lookups):
    r = clean(spark, lookups, [good_line(quantity="0", total="40")]).first()
    assert r["status"] == "DATA_ERROR" and r["total"] == Decimal("40")


def test_total_tolerance_and_recompute(spark, lookups):
    rows = [
        good_line(id="1", quantity="2", price="5", total="10.01"),
        good_line(id="2", quantity="2", price="5", total="10.011"),
        good_line(id="3", quantity="2", price="5", total=""),
    ]
    got = by_id(clean(spark, lookups, rows))
    assert got[1]["total"] == Decimal("10.01")
    assert got[2]["total"] == Decimal("10")
    assert got[3]["total"] == Decimal("10")


def test_negative_total_with_zero_price(spark, lookups):
    r = clean(spark, lookups, [good_line(quantity="2", price="0", total="-9")]).first()
    assert r["total"] == Decimal("0") and r["status"] == "DATA_ERROR"


def test_negative_price_is_made_positive(spark, lookups):
    r = clean(spark, lookups, [good_line(price="-5", total="10")]).first()
    assert r["price"] == Decimal("5") and r["total"] == Decimal("10")


def test_majority_category_per_product(spark, lookups):
    rows = [
        good_line(id="1", product="Novel", category="Home"),
        good_line(id="2", product="novel ", category="Books"),
        good_line(id="3", product="NOVEL", category="nan"),
        good_line(id="4", product="Novel", category="NaN"),
        good_line(id="5", product="Novel", category=" "),
        good_line(id="6", product="Novel", category="book"),
    ]
    got = clean(spark, lookups, rows).select("category").distinct().collect()
    assert [r["category"] for r in got] == ["BOOKS"]


def test_fallback_and_unassigned(spark, lookups):
    rows = [
        good_line(id="1", product="Jeans", category=""),
        good_line(id="2", product="Kettle", category="NAN"),
        good_line(id="3", product="", category=""),
    ]
    got = by_id(clean(spark, lookups, rows))
    assert got[1]["category"] == "CLOTHING"
    assert got[2]["category"] == "UNASSIGNED"
    assert got[3]["category"] == "UNASSIGNED"


def test_price_outlier_note_is_strictly_above_three_times_the_mean(spark, lookups):
    at_limit = [good_line(id=str(i), product="Mug", category="Home", price=p, total=p, quantity="1")
                for i, p in enumerate(["1", "1", "1", "9"], start=1)]
    above = [good_line(id=str(i), product="Ball", category="Sports", price=p, total=p, quantity="1")
             for i, p in enumerate(["1", "1", "1", "97"], start=11)]
    got = by_id(clean(spark, lookups, at_limit + above))
    assert all(got[i]["data_quality_note"] is None for i in (1, 2, 3, 4))
    assert got[14]["data_quality_note"] == "PRICE_OUTLIER_REVIEW: price is 3.9x the category average"
    assert all(got[i]["data_quality_note"] is None for i in (11, 12, 13))


def test_staged_and_lazy_plans_agree(spark, lookups, tmp_path):
    rows = [good_line(id=str(i), quantity=str(i % 4 - 1), price=str(i), total="") for i in range(1, 40)]
    rows += [good_line(id="7", product="dup")]
    lazy = clean(spark, lookups, rows)
    staged = clean(spark, lookups, rows, staging=True)
    assert sorted(lazy.collect()) == sorted(staged.collect())
    assert lazy.count() == 39


def test_staged_lines_leave_out_what_the_clean_table_does_not_use(spark, lookups, monkeypatch):
    columns = {}
    monkeypatch.setattr(cleaning, "staged", lambda df, name, *more: columns.update({name: df.columns}) or df)
    clean(spark, lookups, [good_line()], staging=True)
    assert set(columns["repaired_lines"]) == set(cleaning.CLEAN_COLUMNS) - {"data_quality_note"}
