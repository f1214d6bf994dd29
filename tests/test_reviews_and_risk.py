"""Error rates by source, compared builds, price reviews and return risk."""

from __future__ import annotations

import datetime as dt
import math
import random
from decimal import Decimal

import pytest
from conftest import good_line, make_raw
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import batches, builds, return_risk
from orderlens.plans import price_reviews
from orderlens.streaming.streams import line_faults

CLEAN = "id long, order_date date, product string, category string, quantity long, price decimal(18,4), payment_method string, status string, total decimal(18,4), data_quality_note string"


def clean_lines(spark, rows):
    base = {"order_date": dt.date(2024, 1, 1), "product": "LAMP", "category": "HOME", "quantity": 1, "price": Decimal(10), "payment_method": "PAYPAL", "status": "DELIVERED", "total": Decimal(10), "data_quality_note": None}
    fields = [f.split()[0] for f in CLEAN.split(", ")]
    return spark.createDataFrame([tuple(({"id": i} | base | r)[f] for f in fields) for i, r in enumerate(rows)], CLEAN)


def test_error_rates_per_source_and_month(spark):
    lines = [
        good_line(batch_id=1, line_no=1),
        good_line(batch_id=1, line_no=1),
        good_line(batch_id=1, line_no=2, quantity="two", price=""),
        good_line(batch_id=2, line_no=1, order_date="TBD"),
        good_line(batch_id=3, line_no=1, price="x"),
        good_line(batch_id=9, line_no=1),
    ]
    files = [(1, "pos", dt.datetime(2024, 3, 31, 23)), (1, "pos", dt.datetime(2024, 3, 31, 23)), (2, "pos", dt.datetime(2024, 3, 1)), (3, "pos", dt.datetime(2024, 4, 1)), (4, "api", dt.datetime(2024, 4, 1))]
    manifest = spark.createDataFrame(files, "batch_id long, source_system string, exported_at timestamp_ntz")
    found = {tuple(r)[:2]: tuple(r)[2:] for r in batches.source_error_rates(line_faults(make_raw(spark, lines)), manifest).collect()}
    assert found == {
        ("pos", dt.date(2024, 3, 1)): (3, 1, 1, 1, 2, 66.67),
        ("pos", dt.date(2024, 4, 1)): (1, 0, 0, 1, 1, 100.0),
        (None, None): (1, 0, 0, 0, 0, 0.0),
    }


def test_compared_builds(spark):
    schema = "id long, name string, price decimal(18,4), day date"
    day = dt.date(2024, 1, 5)
    old = spark.createDataFrame([(1, "a", Decimal(1), day), (2, "a", None, day), (3, None, None, None), (4, "x", None, None)], schema)
    new = spark.createDataFrame([(1, "a ", Decimal(2), day), (2, "a", Decimal(0), None), (3, None, None, None), (5, "y", None, None)], schema)
    found = {tuple(r) for r in builds.compare_builds(old, new).collect()}
    assert found == {
        (1, "name", "a", "a "),
        (1, "price", "1.0000", "2.0000"),
        (2, "price", None, "0.0000"),
        (2, "day", "2024-01-05", None),
        (4, "name", "x", None),
        (5, "name", None, "y"),
    }
    assert builds.compare_builds(old, old).count() == 0


def test_only_the_date_rule_differs_between_clean_builds(spark, small_dir):
    changes = jobs.compare_clean_builds(spark, small_dir).collect()
    assert {r.field for r in changes} <= {"order_date", "status", "data_quality_note"}
    assert {r.old_value for r in changes if r.field == "order_date"} == {"1970-01-01"}


def test_builds_made_together_equal_those_made_alone(spark, odd_dir, tmp_path):
    for name in ("order_lines_raw", "category_aliases", "category_fallback"):
        spark.read.parquet(f"{odd_dir}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    jobs.compare_clean_builds(spark, str(tmp_path))
    for documented in (False, True):
        together, alone = (jobs.clean_table(spark, d, documented) for d in (str(tmp_path), odd_dir))
        assert together.schema == alone.schema and together.count() == alone.count()
        assert together.exceptAll(alone).count() == 0


def test_comparing_builds_shuffles_only_columns_that_differ(spark):
    old = spark.range(100).selectExpr("id", "concat('name ', id) as name", "id % 7 as units")
    new = old.withColumn("units", F.when(F.col("id") == 5, 99).otherwise(F.col("units")))
    changes = builds.compare_builds(old, new)
    assert [tuple(r) for r in changes.collect()] == [(5, "units", "5", "99")]
    assert "name" not in changes._jdf.queryExecution().optimizedPlan().toString()


def test_price_reviews_flag_anew_and_release_settled_lines(spark, tmp_path):
    prices = [10] * 12 + [50, 900, 950, 2000]
    clean = clean_lines(spark, [{"price": Decimal(p), "total": Decimal(p), "quantity": 2} for p in prices] + [{"price": Decimal(5000), "status": "DATA_ERROR"}])
    decided = [(13, "CORRECT", 90), (13, "CORRECT", 90), (14, "ACCEPT", None), (14, "CORRECT", 9), (15, "CORRECT", 200), (12, "CORRECT", None), (77, "ACCEPT", None)]
    decisions = spark.createDataFrame([(i, d, p and Decimal(p)) for i, d, p in decided], "id long, decision string, right_price decimal(18,4)")
    out = price_reviews.release(price_reviews.apply_price_reviews(clean, decisions), str(tmp_path / "reviewed"))
    found = {r.id: r for r in out.collect()}
    assert sorted(found) == list(range(17))
    assert {i: (r.price, r.total) for i, r in found.items() if r.decision} == {13: (90, 180), 15: (200, 400)}
    # The mean is (12 * 10 + 50 + 90 + 950 + 200) / 16 = 88.125.
    assert {i: r.data_quality_note for i, r in found.items() if r.review == "open"} == {14: "PRICE_OUTLIER_REVIEW: price is 10.8x the category average"}
    accepted = price_reviews.apply_price_reviews(clean, decisions.where("id = 14 and decision = 'ACCEPT'"))
    assert {r.id for r in accepted.where("data_quality_note is not null").collect()} == {13, 15}
    assert price_reviews.apply_price_reviews(clean.limit(0), decisions).count() == 0


@pytest.mark.parametrize("spread", [5, 10**6, 2**62])
def test_nth_smallest(spark, spread):
    rng = random.Random(spread)
    values = [rng.randint(-spread, spread) for _ in range(300)]
    rows = spark.createDataFrame([(v,) for v in values], "v long")
    for n in (1, 150, 300):
        assert return_risk.nth_smallest(rows, "v", n) == sorted(values)[n - 1]


def test_return_risk_follows_the_teaching_rates(spark):
    rng = random.Random(4)
    rates = {"LAMP": 0.05, "SOFA": 0.5, "MUG": 0.2}
    rows = []
    for i in range(12000):
        product = rng.choice(list(rates))
        back = rng.random() < rates[product]
        rows.append({"product": product, "order_date": dt.date(2024, 1, 1) + dt.timedelta(days=i // 3000), "status": "RETURNED" if back else "DELIVERED", "quantity": -1 if back else 1})
    rows += [{"status": "SHIPPED", "product": p} for p in ("SOFA", "NEW", "", None)] + [{"status": "CANCELLED"}]
    clean = clean_lines(spark, rows)
    scores = {r.id: r for r in return_risk.return_risk_scores(clean).collect()}
    assert sorted(scores) == list(range(9600, 12004))
    assert all(scores[i].returned == (rows[i]["status"] == "RETURNED") for i in range(9600, 12000))
    assert all(scores[i].returned is None for i in range(12000, 12004))
    for i in range(9600, 12000):
        assert abs(scores[i].return_risk - rates[rows[i]["product"]]) < 0.05
    assert scores[12000].return_risk == pytest.approx(scores[next(i for i in range(9600, 12000) if rows[i]["product"] == "SOFA")].return_risk)

    # The outcome of scored lines has no bearing on any risk.
    turned = [r if i < 9600 or i >= 12000 else r | {"status": "DELIVERED", "quantity": 1} for i, r in enumerate(rows)]
    again = {r.id: r.return_risk for r in return_risk.return_risk_scores(clean_lines(spark, turned)).collect()}
    assert all(math.isclose(again[i], r.return_risk, rel_tol=1e-9) for i, r in scores.items())


def test_return_risk_without_enough_lines(spark):
    assert return_risk.return_risk_scores(clean_lines(spark, [])).count() == 0
    one = return_risk.return_risk_scores(clean_lines(spark, [{"status": "SHIPPED"}, {}])).collect()
    assert {(r.id, r.returned, r.return_risk) for r in one} == {(0, None, 0.5), (1, False, 0.5)}


def test_price_reviews_do_not_shuffle_the_lines(spark, small_dir):
    clean = jobs.clean_table(spark, small_dir)
    decisions = spark.createDataFrame([(1, "ACCEPT", None)], "id bigint, decision string, right_price decimal(18,4)")
    plan = price_reviews.apply_price_reviews(clean, decisions)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("BroadcastHashJoin") == 2 and "Exchange hashpartitioning" not in plan
