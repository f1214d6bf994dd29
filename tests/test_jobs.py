"""Whole jobs on the sample tables: invariants, equal results from the batch, streaming and
incremental forms, the CSV round trip, and the shape of the physical plans."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.operators import kpis
from orderlens.plans import cleaning


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_clean_table_invariants(spark, tables):
    clean = jobs.clean_table(spark, tables)
    n = clean.count()
    assert n == clean.select("id").distinct().count() == jobs.dedup_by_key(spark, tables).count()
    per_product = clean.where(F.col("product") != "").groupBy("product").agg(F.countDistinct("category").alias("k"))
    assert per_product.where("k > 1").count() == 0
    for c in ("order_date", "quantity", "price", "total", "category"):
        assert clean.where(F.col(c).isNull()).count() == 0, c
    assert clean.where(F.col("price") < 0).count() == 0


def test_amounts_add_up(spark, tables):
    split = jobs.integrity_split(spark, tables).collect()
    net = jobs.net_revenue(spark, tables).first()[0]
    n = jobs.clean_table(spark, tables).count()
    assert sum(r["record_count"] for r in split) == n
    assert abs(sum(r["revenue_share"] for r in split) - net) <= Decimal("0.01")
    assert jobs.refund_outflow(spark, tables).first()[0] <= jobs.refund_magnitude(spark, tables).first()[0]
    shares = jobs.status_share(spark, tables).collect()
    assert sum(r["total_transactions"] for r in shares) == n


def test_clean_table_does_not_depend_on_partitioning(spark, tables):
    raw = jobs.raw_lines(spark, tables)
    a, f = jobs.aliases(spark, tables), jobs.fallback(spark, tables)
    one = cleaning.clean_orders(raw.repartition(1), a, f)
    many = cleaning.clean_orders(raw.repartition(7, "product"), a, f)
    assert rows(one) == rows(many) == rows(jobs.clean_table(spark, tables))


def test_streams_equal_batch_jobs(spark, tables):
    assert rows(jobs.stream_dedup_lines(spark, tables)) == rows(jobs.dedup_by_key(spark, tables))
    assert rows(jobs.stream_duplicate_keys(spark, tables)) == rows(jobs.duplicate_keys(spark, tables))
    assert rows(jobs.stream_status_share(spark, tables)) == rows(jobs.status_share(spark, tables))
    assert rows(jobs.stream_raw_exports(spark, tables)) == rows(jobs.ingest_raw_exports(spark, tables))


def test_streams_are_idempotent_on_restart(spark, tables):
    first = rows(jobs.stream_dedup_lines(spark, tables))
    assert rows(jobs.stream_dedup_lines(spark, tables)) == first


def test_merge_equals_rebuild_and_reruns_cleanly(spark, tables):
    rebuilt = rows(jobs.clean_table(spark, tables))
    assert rows(jobs.merge_new_exports(spark, tables)) == rebuilt
    assert rows(jobs.merge_new_exports(spark, tables)) == rebuilt


def test_csv_export_round_trip(spark, tables):
    clean = jobs.clean_table(spark, tables).drop("data_quality_note")
    clean = clean.withColumn("order_date", F.date_format("order_date", "dd-MM-yyyy"))
    back = jobs.export_clean_csv(spark, tables)
    assert back.columns == clean.columns
    assert rows(back) == rows(clean)


def test_one_row_kpis_on_an_empty_table(spark, tables):
    empty = jobs.clean_table(spark, tables).limit(0)
    for fn in (kpis.avg_unit_price, kpis.avg_basket_size, kpis.gross_revenue, kpis.net_revenue,
               kpis.refund_outflow, kpis.avg_order_value, kpis.return_rate, kpis.hygiene_error_rate):
        out = fn(empty).collect()
        assert len(out) == 1 and all(v is None for v in out[0]), fn.__name__


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_plan_stays_on_the_jvm(spark, small_dir):
    plan = _plan(cleaning.clean_orders(jobs.raw_lines(spark, small_dir), jobs.aliases(spark, small_dir),
                                       jobs.fallback(spark, small_dir)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_kpi_scans_only_the_columns_it_needs(spark, small_dir):
    plan = _plan(jobs.return_rate(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and all("customer_name" not in line and "data_quality_note" not in line for line in scan)


def test_dedup_limits_groups_before_the_shuffle(spark, small_dir):
    plan = _plan(jobs.dedup_by_key(spark, small_dir))
    after_exchange, before_exchange = plan.split("Exchange hashpartitioning", 1)
    assert "WindowGroupLimit" in after_exchange
    # Copies of frequent ids leave before the shuffle, without sorting whole lines for it.
    assert "approx_top_k" in before_exchange and "WindowGroupLimit" not in before_exchange


def test_small_product_facts_do_not_shuffle_the_lines(spark, small_dir):
    from orderlens.session import staged

    lines = staged(cleaning.repaired_lines(jobs.raw_lines(spark, small_dir)), "test_lines")
    joined = cleaning.finish_categories(lines, jobs.aliases(spark, small_dir), jobs.fallback(spark, small_dir), staging=True)
    plan = _plan(joined)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_merge_in_two_steps_with_late_lower_batches(spark, small_dir, tmp_path):
    from orderlens.plans import merge

    raw = jobs.raw_lines(spark, small_dir)
    a, f = jobs.aliases(spark, small_dir), jobs.fallback(spark, small_dir)
    ids = sorted(r["batch_id"] for r in raw.select("batch_id").distinct().collect())
    later_half = ids[len(ids) // 2:]
    state = str(tmp_path / "merge-state")
    first = merge.merge_new_exports(raw, a, f, state, batch_ids=later_half)
    assert first.count() < jobs.clean_table(spark, small_dir).count()
    # The lower batch ids land afterwards; their first occurrences must win over merged copies.
    both = merge.merge_new_exports(raw, a, f, state)
    assert rows(both) == rows(jobs.clean_table(spark, small_dir))
    assert merge.merge_new_batches(raw, state) is None
