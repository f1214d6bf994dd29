"""What is kept between runs when files land late or in parts, and values beyond the usual limits."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

from conftest import good_line, make_raw
from pyspark.sql import functions as F

from orderlens import jobs, session
from orderlens.operators import kpis, profiling
from orderlens.plans import cleaning, merge

TABLES = ("category_aliases", "category_fallback")


def merged_ids(spark, raw, lookups, state):
    return sorted(r.id for r in merge.merge_new_exports(raw, *lookups, state).collect())


def lookups(spark, tables_dir):
    return jobs.aliases(spark, tables_dir), jobs.fallback(spark, tables_dir)


def test_a_file_that_lands_in_parts_is_merged_whole(spark, small_dir, tmp_path):
    tables = lookups(spark, small_dir)
    whole = make_raw(spark, [good_line(id=str(i)) for i in range(1, 11)])
    head = whole.where("line_no <= 4")
    state = str(tmp_path / "head-first")
    assert merged_ids(spark, head, tables, state) == [1, 2, 3, 4]
    assert merged_ids(spark, whole, tables, state) == list(range(1, 11))
    assert merge.merge_new_batches(whole.unionAll(head), state) is None


def test_a_merge_stopped_before_its_ledger_is_made_again(spark, small_dir, tmp_path, monkeypatch):
    tables, state = lookups(spark, small_dir), str(tmp_path / "stopped")
    raw = make_raw(spark, [good_line(id=str(i)) for i in range(1, 6)])
    monkeypatch.setattr(merge, "LEDGER", "elsewhere")
    merge.merge_new_batches(raw, state)
    monkeypatch.undo()
    assert merge.committed_runs(spark, state) == []
    assert merged_ids(spark, raw, tables, state) == [1, 2, 3, 4, 5]


def test_a_new_batch_leaves_the_files_of_other_ids_as_they_were(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(merge, "RANGE_IDS", 10)
    tables, state = lookups(spark, small_dir), str(tmp_path / "ranges")
    # The last id is made up for the test: a barcode in the id field.
    first = make_raw(spark, [good_line(id=str(i)) for i in [*range(1, 40), 4006381333931]])
    merge.merge_new_exports(first, *tables, state)
    before = merge.range_folders(spark, state)
    # A copy of a merged line changes nothing, an earlier line and a new one each change their range.
    more = make_raw(spark, [good_line(id="5", batch_id=2), good_line(id="15", batch_id=0, customer_name="Earlier"), good_line(id="39", batch_id=2), good_line(id="41", batch_id=2)])
    rows = {r.id: r.customer_name for r in merge.merge_new_exports(first.unionAll(more), *tables, state).collect()}
    after = merge.range_folders(spark, state)
    assert {r for r in after if after[r] != before.get(r)} == {1, 4} and len(before) == 5
    assert sorted(rows) == [*range(1, 40), 41, 4006381333931] and rows[15] == "Earlier" and rows[5] == "Ann Lee"


def test_new_rules_build_the_clean_table_anew(spark, small_dir, monkeypatch):
    before = jobs._clean_folder(spark, small_dir)
    assert jobs._clean_folder(spark, small_dir) == before
    monkeypatch.setattr(cleaning, "rules_version", lambda: "other")
    assert jobs._clean_folder(spark, small_dir) != before


def test_passing_tables_are_removed_and_others_kept(spark):
    kept = session.staged(spark.range(3), "kept")
    with session.passing_tables(spark):
        passing = session.staged(spark.range(4), "passing")
        assert passing.count() == 4
    folder = passing.inputFiles()[0].removeprefix("file:").rsplit("/", 1)[0]
    assert not os.path.exists(folder) and kept.count() == 3


def test_reports_follow_new_files_and_old_results_stay_readable(spark, small_dir, tmp_path):
    folder = str(tmp_path)
    for name in TABLES:
        spark.read.parquet(f"{small_dir}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    make_raw(spark, [good_line(id="1")]).write.parquet(f"{folder}/order_lines_raw.parquet")
    before = jobs.clean_orders(spark, folder)
    assert jobs.net_revenue(spark, folder).first()[0] == 10.0
    make_raw(spark, [good_line(id="2", batch_id=2)]).write.mode("append").parquet(f"{folder}/order_lines_raw.parquet")
    assert jobs.net_revenue(spark, folder).first()[0] == 20.0
    jobs.clean_orders(spark, folder)
    assert before.count() == 1


def test_totals_beyond_the_money_type_are_zero(spark, small_dir):
    # Made up for the test: a barcode in the quantity field.
    rows = [good_line(id=str(i), quantity=q, price="49.90", total="-49.90") for i, q in enumerate(["4006381333931000", "-4006381333931000"])]
    clean = cleaning.clean_orders(make_raw(spark, rows), *lookups(spark, small_dir)).collect()
    assert [r.total for r in clean] == [0, 0]


def test_total_mismatches_keeps_rows_too_large_to_multiply(spark):
    raw = make_raw(spark, [good_line(id="1", quantity="9" * 18, price="9" * 22), good_line(id="2"), good_line(id="3", total="11")])
    rows = {r.id: (r.calculated_total, r.discrepancy) for r in profiling.total_mismatches(raw).collect()}
    assert rows == {"1": (None, None), "3": (10, 1)}


def test_sequence_gaps_without_exchange_reuse(spark):
    rng = random.Random(5)
    ids = sorted({rng.randrange(10**12) for _ in range(200_000)} | {-(2**63), 2**63 - 1})
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = profiling.sequence_gaps(spark.createDataFrame([(str(i),) for i in ids], "id string")).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    expected = [(a, b, b - a - 1 if b - a <= 2**63 else None) for a, b in zip(ids, ids[1:]) if b - a > 1]
    assert sorted(tuple(r) for r in found) == expected


def clean_rows(spark, rows):
    """Rows of the clean table, made up for the test: (customer, order, date, status, quantity, price, total)."""
    schema = (
        "id long, customer_name string, order_id string, order_date date, product string, category string, quantity long,"
        " price decimal(18,4), payment_method string, status string, total decimal(18,4), data_quality_note string"
    )
    full = [
        (i, c, o, dt.date.fromisoformat(d), "LAMP", "HOME", q, Decimal(p), "PAYPAL", s, Decimal(t), None)
        for i, (c, o, d, s, q, p, t) in enumerate(rows)
    ]
    return spark.createDataFrame(full, schema)


def test_reports_on_hand_worked_rows(spark):
    df = clean_rows(
        spark,
        [
            ("Zoé Weiß", "ORD-1", "2024-01-05", "DELIVERED", 2, "5", "10"),
            ("ZOÉ WEISS", "ord-1", "2024-01-31", "CANCELLED", 1, "4", "4"),
            ("Zoé Weiß", "ORD-2", "2024-02-01", "SHIPPED", 1, "6.005", "6.005"),
            ("Ann", "ORD-3", "2024-02-01", "RETURNED", -1, "3", "-3"),
            ("Ann", "ORD-4", "2024-02-02", "RETURNED", 1, "2", "2"),
            ("Ann", "ORD-5", "2024-02-03", "DELIVERED", 1, "1", "1"),
            ("", "ORD-6", "1970-01-01", "INVALID_DATE", 1, "9", "9"),
        ],
    )
    months = sorted(tuple(r) for r in kpis.monthly_net_revenue(df).collect())
    assert months == [(dt.date(2024, 1, 1), 2, 0, 14.0, 0.0, 0.0), (dt.date(2024, 2, 1), 4, 2, 6.01, 1.0, 5.0)]
    assert tuple(kpis.customer_repeat_rate(df).first()) == (2, 1, 50.0)
    assert kpis.net_revenue(df).first()[0] == 29.01
    assert kpis.gross_revenue(df).first()[0] == 32.01
    assert kpis.refund_outflow(df).first()[0] == 1.0
    assert kpis.refund_magnitude(df).first()[0] == 5.0
    assert kpis.return_rate(df).first()[0] == 28.57
    assert kpis.hygiene_error_rate(df).first()[0] == 14.29
    assert kpis.avg_order_value(df).first()[0] == 5.25
    assert kpis.avg_unit_price(df).first()[0] == 4.2
    assert kpis.avg_basket_size(df).first()[0] == 1.25
    assert tuple(kpis.cancellation_leakage(df).first()) == (4.0, 12.5)


def test_corrections_that_the_dedup_drops(spark):
    raw = make_raw(
        spark,
        [
            good_line(id="1", total="12.50", batch_id=1, line_no=1),
            good_line(id="01", total="12.5", batch_id=2, line_no=1),
            good_line(id="1", total="8.75", batch_id=2, line_no=2),
            good_line(id="1", total="8.75", batch_id=2, line_no=2),
            good_line(id="1", total="12.5", quantity="x", batch_id=3, line_no=1),
        ],
    )
    rows = sorted(tuple(r) for r in profiling.reexport_corrections(raw.orderBy(F.desc("batch_id"))).collect())
    assert [r[:3] for r in rows] == [(1, 2, 2), (1, 3, 1)]
    assert rows[0][3:] == (2, 2, Decimal("12.5"), Decimal("8.75")) and rows[1][3] == 2 and rows[1][4] != 2


def test_a_first_merge_shuffles_the_lines_once(spark, tmp_path, monkeypatch):
    written = []
    monkeypatch.setattr(merge, "staged", lambda df, name, *more: written.append(name) or session.staged(df, name, *more))
    lines = [good_line(id=str(i)) for i in (1, 2, 2, 3)]
    merge.merge_new_batches(make_raw(spark, lines), str(tmp_path))
    assert written == ["merge_pending"]
    more = [good_line(id="4", batch_id=2), good_line(id="1", batch_id=0)]
    merge.merge_new_batches(make_raw(spark, lines + more), str(tmp_path))
    folders = merge.range_folders(spark, str(tmp_path)).values()
    assert sorted(tuple(r) for r in spark.read.parquet(*folders).select("id", "batch_id").collect()) == [(1, 0), (2, 1), (3, 1), (4, 2)]
