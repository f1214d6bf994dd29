"""Order figures, hidden returns, the repair log, two-way dates, CSV exports and the quarantine, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from conftest import good_line, make_raw
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import categories, dates, kpis, orders
from orderlens.plans import cleaning, repair_log
from orderlens.sources.raw import EXPORT_FIELDS, read_csv_exports
from orderlens.streaming import streams


def lookups(spark, aliases=(("TECH", "ELECTRONICS"),), fallback=(("SOFA", "FURNITURE"),)):
    return spark.createDataFrame(list(aliases), "alias string, category string"), spark.createDataFrame(list(fallback), "product string, category string")


def test_categories_follow_alias_vote_and_fallback(spark):
    lines = [("Lamp", "tech", "1"), ("Lamp", "Electronics", "1"), ("Lamp", "Home", "1"), ("Sofa", "", "1"), ("Sofa", "nan", "1"), ("Pen", " ", "1")]
    lines += [("Cable", "Tech", "1")] * 7 + [("Cable", "Tech", "100")]
    raw = make_raw(spark, [good_line(id=str(i), product=p, category=c, price=price, quantity="1", total=price) for i, (p, c, price) in enumerate(lines, 1)])
    clean = sorted(cleaning.clean_orders(raw, *lookups(spark)).collect())
    assert [r.category for r in clean] == ["ELECTRONICS"] * 3 + ["FURNITURE"] * 2 + ["UNASSIGNED"] + ["ELECTRONICS"] * 8
    # 11 lines in the category, 110 in all: the mean is 10.
    assert [r.data_quality_note for r in clean] == [None] * 13 + ["PRICE_OUTLIER_REVIEW: price is 10.0x the category average"]


def test_repeated_lookup_rows_add_no_lines(spark):
    aliases, fallback = lookups(spark, [("TECH", "ELECTRONICS")] * 2 + [("TECH", "HOME")], [("SOFA", "FURNITURE"), ("SOFA", "HOME"), ("SOFA", "FURNITURE")])
    raw = make_raw(spark, [good_line(id="1", product="Lamp", category="tech"), good_line(id="2", product="Sofa", category="")])
    assert [(r.id, r.category) for r in sorted(cleaning.clean_orders(raw, aliases, fallback).collect())] == [(1, "ELECTRONICS"), (2, "FURNITURE")]
    lines = spark.createDataFrame([("LAMP", "TECH"), ("SOFA", "")], "product string, category string")
    renamed = categories.apply_category_aliases(lines, aliases)
    assert sorted(map(tuple, categories.fallback_categories(renamed, fallback).collect())) == [("LAMP", "ELECTRONICS"), ("SOFA", "FURNITURE")]


def test_quantities_at_the_limit_still_give_figures(spark):
    # The first quantity is made up for the test.
    rows = [("A", "X", 2**63 - 1, 10), ("A", "X", 5, 10), ("B", "Y", 5, 20)]
    clean = spark.createDataFrame(rows, "product string, category string, quantity long, t int").selectExpr("*", "'SHIPPED' as status", "cast(t as decimal(18,4)) as total")
    assert kpis.avg_unit_price(clean).first()[0] == 0
    assert kpis.avg_basket_size(clean).first()[0] == round((2**63 + 9) / 3, 2)
    assert {r["product"]: r.total_volume for r in kpis.inventory_classes(clean).collect()} == {"A": 2**63 - 1, "B": 5}
    assert sorted((r.category, r.units_sold, r.unit_volume_share_pct) for r in kpis.category_volume_vs_revenue(clean).collect()) == [("X", 2**63 - 1, 100.0), ("Y", 5, 0.0)]


def test_order_table(spark):
    rows = [
        good_line(id="3", order_id="ord-1", customer_name="Later Copy"),
        good_line(id="2", order_id="ORD-1", quantity="-1", total="-5"),
        good_line(id="4", order_id="Ord-1", quantity="0"),
        good_line(id="5", order_id=" "),
    ]
    (order,) = orders.build_order_table(cleaning.clean_orders(make_raw(spark, rows), *lookups(spark))).collect()
    assert tuple(order) == ("ORD-1", "Ann Lee", dt.date(2024, 3, 5), "PAYPAL", 3, 1, Decimal(15), Decimal(10), 1, 1)


def test_hidden_returns(spark):
    rows = [
        good_line(id="1", quantity="-2"),
        good_line(id="2", status="returned"),
        good_line(id="3", status="Returned", order_date="soon"),
        good_line(id="4", order_date="soon"),
    ]
    found = sorted(tuple(r) for r in orders.hidden_returns(make_raw(spark, rows)).collect())
    assert found == [("INVALID_DATE", 1, 33.33, 10.0), ("RETURNED", 2, 66.67, 20.0)]
    assert orders.hidden_returns(make_raw(spark, [good_line()])).count() == 0


def test_repair_log_traces_each_change(spark):
    rows = [good_line(id="1", quantity="-2", category="tech", order_date="?"), good_line(id="2", product="Sofa", category=""), good_line(id="3", product="Pen")]
    raw = make_raw(spark, rows)
    log = sorted(tuple(r) for r in repair_log.repair_log(raw, *lookups(spark)).collect())
    assert log == [
        (1, 3, "status", "unify_returns", "DELIVERED", "RETURNED"),
        (1, 3, "total", "unify_returns", "10.0000", "-10.0000"),
        (1, 8, "order_date", "isolate_invalid_dates", None, "1970-01-01"),
        (1, 8, "status", "isolate_invalid_dates", "RETURNED", "INVALID_DATE"),
        (1, 9, "category", "apply_category_aliases", "TECH", "ELECTRONICS"),
        (2, 11, "category", "fallback_categories", "", "FURNITURE"),
    ]


def test_repair_log_parses_lines_before_it_shuffles_them(spark, monkeypatch):
    plans = []
    monkeypatch.setattr(repair_log, "staged", lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or df)
    repair_log.repair_log(make_raw(spark, [good_line()]), *lookups(spark))
    after_exchange, before_exchange = plans[0].split("Exchange hashpartitioning", 1)
    assert "regexp_extract" in before_exchange and "regexp_extract" not in after_exchange


def test_repair_log_does_not_shuffle_the_lines_to_meet_the_vote(spark, small_dir):
    fields = {**good_line(), "batch_id": 1}
    line = [F.col("id").cast("string") if f == "id" else F.lit(v).alias(f) for f, v in fields.items()]
    raw = spark.range(60_000).select(*line, F.col("id").alias("line_no"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    # Less than the lines take, more than the winners.
    spark.conf.set(limit, "5k")
    try:
        log = repair_log.repair_log(raw, jobs.aliases(spark, small_dir), jobs.fallback(spark, small_dir))
        plan = log._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin [product" in plan and "SortMergeJoin" not in plan


def test_two_way_dates_follow_their_system(spark):
    texts = [(1, "25-12-2021"), (1, "05/12/2021"), (1, "5-05-2021"), (2, "05-12-2021"), (2, "12-25-2021"), (3, "05-12-2021"), (1, "2021-05-12"), (1, "05-12-2021 ")]
    raw = make_raw(spark, [good_line(id=str(i), batch_id=b, order_date=text) for i, (b, text) in enumerate(texts, 1)])
    manifest = spark.createDataFrame([(1, "till"), (1, "till"), (2, "web")], "batch_id long, source_system string")
    found = sorted(tuple(r) for r in dates.resolve_ambiguous_dates(raw, manifest).collect())
    december, may = dt.date(2021, 12, 5), dt.date(2021, 5, 12)
    assert found == [(2, "till", "DAY_FIRST", december), (4, "web", "MONTH_FIRST", may), (6, None, "MONTH_FIRST", may)]


def test_csv_exports_keep_order_and_text(spark, tmp_path):
    header = " , ".join(EXPORT_FIELDS).upper()
    odd = '7, padded ,"a ""b"", c","two\r\nlines",nan,,,,,,'
    files = {"a.csv": [header, odd, "," * 10, *(f"{i}" + "," * 10 for i in range(3000))], "b+c d.csv": [header, "8" + "," * 10], "none.csv": [header]}
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(line + "\r\n" for line in lines).encode())
    manifest = spark.createDataFrame([("a.csv", 4), ("a.csv", 4), ("gone.csv", 5)], "file_name string, batch_id long")
    rows = sorted(read_csv_exports(spark, str(tmp_path), manifest).collect(), key=lambda r: (r.file_name, r.line_no))
    assert [(r.file_name, r.batch_id, r.line_no) for r in rows] == [("a.csv", 4, n) for n in range(1, 3003)] + [("b+c d.csv", None, 1)]
    assert tuple(rows[0])[3:] == ("7", " padded ", 'a "b", c', "two\r\nlines", "nan", "", "", "", "", "", "")
    assert tuple(rows[1])[3:] == ("",) * 11 and [r.id for r in rows[2:]] == [*map(str, range(3000)), "8"]


def test_quarantine_over_files_and_restarts(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    bad = good_line(id="2", order_date="soon", quantity="x", price="0")
    make_raw(spark, [good_line(id="1"), bad, bad]).coalesce(1).write.parquet(landing)
    assert [r.reasons for r in streams.run_quarantine_lines(spark, landing, state).collect()] == ["BAD_DATE,BAD_QUANTITY,BAD_PRICE"] * 2
    make_raw(spark, [good_line(id="3", quantity="-1", price="-2"), good_line(id="4", price="")]).coalesce(1).write.mode("append").parquet(landing)
    for _ in range(2):
        held = streams.run_quarantine_lines(spark, landing, state, max_files_per_trigger=1)
        assert sorted((r.id, r.reasons) for r in held.collect()) == [("2", "BAD_DATE,BAD_QUANTITY,BAD_PRICE")] * 2 + [("4", "BAD_PRICE")]
    assert sorted(r.id for r in spark.read.parquet(f"{state}/output/accepted").collect()) == ["1", "3"]


def test_csv_lines_are_not_shuffled_to_meet_their_files(spark, tmp_path):
    (tmp_path / "7.csv").write_bytes(b"ID\r\n" + b"\r\n".join(b"%d,,,,,,,,,," % i for i in range(5)) + b"\r\n")
    manifest = spark.createDataFrame([("7.csv", 7)], "file_name string, batch_id long")
    lines = read_csv_exports(spark, str(tmp_path), manifest)
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert sorted((r.batch_id, r.line_no, r.id) for r in lines.collect()) == [(7, i + 1, str(i)) for i in range(5)]
