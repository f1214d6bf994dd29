"""Price intervals, customers over time and by spelling, baskets, unusual days and the kept reports."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

from conftest import good_line, make_raw

from orderlens.functions.parsing import parse_order_date_documented
from orderlens.operators import baskets, customers, prices, revenue_days
from orderlens.plans import cleaning, merge, sales_report
from orderlens.streaming import streams

CLEAN = "id long, customer_name string, order_id string, order_date date, product string, quantity long, price decimal(18,4), status string, total decimal(18,4), data_quality_note string"
START = dt.date(2024, 1, 1)


def clean_lines(spark, rows):
    """Clean lines from dicts of fields; ``day`` counts from a Monday."""
    base = {"customer_name": "Ann", "order_id": "ORD-1", "product": "LAMP", "quantity": 1, "price": Decimal(5), "status": "SHIPPED", "total": Decimal(5), "data_quality_note": None}
    data = [base | {"id": i, "order_date": START + dt.timedelta(days=r.get("day", 0))} | r for i, r in enumerate(rows)]
    fields = [f.split()[0] for f in CLEAN.split(", ")]
    return spark.createDataFrame([tuple(r[f] for f in fields) for r in data], CLEAN)


def day(n):
    return START + dt.timedelta(days=n)


def test_price_history_and_price_in_force(spark):
    priced = [(0, 5), (0, 6), (0, 6), (3, 6), (5, 5), (5, 7), (9, 6)]
    rows = [{"day": d, "price": Decimal(p)} for d, p in priced]
    rows += [{"day": 4, "price": Decimal(99), "data_quality_note": "high"}, {"product": "", "price": Decimal(1)}]
    missing = [(-1, "LAMP", 2), (4, "LAMP", 2), (5, "LAMP", -3), (800, "LAMP", 1), (4, "SOFA", 1), (4, "LAMP", 0)]
    rows += [{"day": d, "product": p, "quantity": q, "price": Decimal(0), "status": "DATA_ERROR"} for d, p, q in missing]
    clean = clean_lines(spark, rows)
    history = prices.product_price_history(clean)
    assert sorted(map(tuple, history.collect())) == [("LAMP", day(0), day(5), 6, 4), ("LAMP", day(5), day(9), 7, 2), ("LAMP", day(9), None, 6, 1)]
    estimates = [(r.order_date, r.price_in_force, r.estimated_total) for r in sorted(prices.estimate_missing_prices(clean, history).collect())]
    assert estimates == [(day(-1), None, None), (day(4), 6, 12), (day(5), 7, -21), (day(800), 6, 6), (day(4), None, None)]
    assert prices.product_price_history(clean.limit(0)).count() == 0


def test_price_history_deals_out_the_lines_once(spark):
    plan = prices.product_price_history(clean_lines(spark, [{}]))._jdf.queryExecution().executedPlan().toString()
    # The second shuffle holds one row per product and day.
    assert plan.count("Exchange hashpartitioning") == 2


def test_customers_of_month_ranges(spark):
    rng = random.Random(3)
    bought = [(month, rng.randrange(3000)) for month in (0, 1, 4) for _ in range(2500)]
    clean = clean_lines(spark, [{"day": 31 * m, "customer_name": f"{'N' if k % 2 else 'n'}ame {k % 3000}"} for k, (m, c) in enumerate(bought) for k in (c,)])
    found = {(r.from_month, r.to_month): r.customers for r in customers.customers_by_month_range(customers.monthly_customer_sketches(clean)).collect()}
    months = {m: day(31 * m).replace(day=1) for m in (0, 1, 4)}
    assert set(found) == {(months[a], months[b]) for a in months for b in months if a <= b}
    for a, b in ((0, 0), (0, 1), (1, 4), (0, 4)):
        exact = len({c for m, c in bought if a <= m <= b})
        assert abs(found[months[a], months[b]] - exact) <= 0.05 * exact


def test_retention_has_every_month(spark):
    rows = [{"customer_name": n, "day": d} for n, d in [("Ann", 0), ("ANN", 70), ("Bob", 3), ("Bob", 4), ("Cid", 100), ("", 200)]]
    rows.append({"customer_name": "Dan", "day": 300, "status": "RETURNED"})
    found = [tuple(r)[1:] for r in sorted(customers.customer_retention(clean_lines(spark, rows)).collect())]
    assert found == [(0, 2, 2, 100.0), (1, 2, 0, 0.0), (2, 2, 1, 50.0), (3, 2, 0, 0.0), (0, 1, 1, 100.0)]


def _one_change(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) <= 1 and a[at + (len(a) == len(b)) :] == b[at + 1 :]


def test_spellings_equal_brute_force(spark):
    # Names made up for the test.
    rng = random.Random(1)
    names = ["Ann Lee", "ANN  LEE", "Ann Lea", "Groß Maria Anna", "GROSS MARIA ANNA", "", "x" * 3000, "x" * 3001, "y" * 64, "y" * 65, "y" * 66, "y" * 67]
    for _ in range(250):
        name = rng.choice(names[3:5] + names[12:] + ["Maximilian Berger", "Long note " * 7])
        i = rng.randrange(len(name))
        names.append((name[:i] + rng.choice(["", "a", "b" + name[i : i + 1]]) + name[i + 1 :]).strip())
    names += [n for n in names if rng.random() < 0.3]
    forms = {n: " ".join(n.upper().split()) for n in names if n}
    root = {f: f for f in forms.values()}
    for a, b in combinations(root, 2):
        if min(len(a), len(b)) >= customers.FUZZY_CHARS and _one_change(a, b):
            old, new = root[a], root[b]
            root.update({f: new for f in root if root[f] == old})
    groups = {}
    for n, f in forms.items():
        groups.setdefault(root[f], []).append(n)
    expected = {n: (min(g, key=lambda s: (-names.count(s), s)), len(g), names.count(n)) for g in groups.values() if len(g) > 1 for n in g}
    found = customers.match_customer_spellings(clean_lines(spark, [{"customer_name": n} for n in names])).collect()
    assert {r.customer_name: tuple(r)[1:] for r in found} == expected and len(found) == len(expected)


def test_products_bought_together(spark):
    bought = [(f"ord-{i}" if i % 2 else f"ORD-{i}", p) for i in range(8) for p in (("A", "B", "B") if i < 5 else ("A",))]
    bought += [("ORD-1", "A"), ("Ord-1", "C"), ("", "B"), ("ORD-9", "D")]
    found = baskets.products_bought_together(clean_lines(spark, [{"order_id": o, "product": p} for o, p in bought])).collect()
    assert [tuple(r) for r in found] == [("A", "B", 5, 8, 5, 5 * 9 / 40)]


def test_unusual_days(spark):
    totals = {7 * week: 10 for week in range(14)} | {7 * 13: 31, 7 * 14: 30, 7 * 15: 3, 7 * 16: 4, 92: 1}
    found = revenue_days.unusual_revenue_days(clean_lines(spark, [{"day": d, "total": Decimal(t)} for d, t in totals.items()] + [{"day": 112}]))
    assert sorted(map(tuple, found.collect())) == [(day(91), 31, 10, "HIGH"), (day(92), 1, 0, "HIGH"), (day(105), 3, 10, "LOW")]
    assert revenue_days.unusual_revenue_days(clean_lines(spark, [{}]).limit(0)).count() == 0


def test_report_holds_each_line_once_in_any_order(spark, tmp_path):
    lines = [good_line(id="1", batch_id=2, quantity="3", total="15"), good_line(id="2", batch_id=2), good_line(id="3000000", batch_id=2, order_date="?"),
             good_line(id="1", batch_id=1, status="Shipped"), good_line(id="2", batch_id=3, total="7"), good_line(id="4", batch_id=3, payment_method="Cash", quantity="-1")]
    raw = make_raw(spark, lines + lines[:1])
    clean = cleaning.repaired_lines(raw, parse_order_date_documented).collect()
    expected = {}
    for r in clean:
        n, units, revenue = expected.get((r.order_date.replace(day=1), r.payment_method, r.status), (0, 0, 0))
        expected[r.order_date.replace(day=1), r.payment_method, r.status] = (n + 1, units + r.quantity, revenue + r.total)
    for name, steps in {"late_first": [[2], [3], [1], [1]], "together": [None]}.items():
        for batch_ids in steps:
            report = sales_report.refresh_sales_report(raw, str(tmp_path / name), batch_ids)
        assert {tuple(r)[:3]: tuple(r)[3:] for r in report.collect()} == expected


def test_report_keeps_only_the_fields_it_needs(spark, tmp_path):
    sales_report.refresh_sales_report(make_raw(spark, [good_line()]), str(tmp_path))
    (folder,) = merge.range_folders(spark, str(tmp_path)).values()
    assert sorted(spark.read.parquet(folder).columns) == ["batch_id", "id", "line_no", "order_date", "payment_method", "quantity", "status", "total"]


def test_weekly_revenue_keeps_late_lines_apart(spark, tmp_path):
    landing, state = str(tmp_path / "landing"), str(tmp_path / "state")
    # The Sunday of the lines' week is 2024-03-10.
    exported = [(1, dt.datetime(2024, 4, 9, 23)), (2, dt.datetime(2024, 4, 10)), (2, dt.datetime(2024, 4, 10))]
    manifest = spark.createDataFrame(exported, "batch_id long, exported_at timestamp")
    make_raw(spark, [good_line(id="1", batch_id=2), good_line(id="2", batch_id=2), good_line(id="3", batch_id=2, status="Returned")]).coalesce(1).write.parquet(landing)
    (week,) = streams.run_weekly_revenue(spark, landing, manifest, state).collect()
    assert tuple(week) == (dt.date(2024, 3, 4), 0, 0, 2, 20)
    make_raw(spark, [good_line(id="1", batch_id=1, quantity="1", total="5"), good_line(id="4", batch_id=7)]).coalesce(1).write.mode("append").parquet(landing)
    for _ in range(2):
        (week,) = streams.run_weekly_revenue(spark, landing, manifest, state).collect()
        assert tuple(week) == (dt.date(2024, 3, 4), 2, 15, 1, 10)


def test_order_items_are_not_shuffled_to_find_frequent_products(spark):
    clean = spark.range(60_000).selectExpr("concat('ORD-', id div 3) as order_id", "concat('P', id % 3) as product", "'DELIVERED' as status")
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    # Less than the items take, more than the products.
    spark.conf.set(limit, "20k")
    try:
        pairs = baskets.products_bought_together(clean)
        plan = pairs._jdf.queryExecution().sparkPlan().toString()
        found = sorted((r.product_a, r.product_b, r.orders_together) for r in pairs.collect())
    finally:
        spark.conf.set(limit, before)
    assert found == [(a, b, 20_000) for a, b in combinations(("P0", "P1", "P2"), 2)]
    assert "SortMergeJoin [order" in plan and "SortMergeJoin [product" not in plan
