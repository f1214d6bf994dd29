"""Export files against their lines: the lag from a line's order date to its file's export time."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderlens import jobs
from orderlens.functions.parsing import parse_order_date_strict
from orderlens.operators import batches
from orderlens.operators.profiling import date_format_label
from orderlens.sources.raw import MANIFEST_SCHEMA

from conftest import good_line, make_raw


def _manifest(spark, rows):
    return spark.createDataFrame(rows, MANIFEST_SCHEMA)


def test_lag_per_source_system(spark):
    shop = dt.datetime(2024, 3, 10, 10, 0)
    market = dt.datetime(2024, 5, 1, 23, 59)
    manifest = _manifest(
        spark,
        [
            (1, "a.csv", "shopfront", shop, 4),
            (1, "a.csv", "shopfront", shop, 4),  # a repeated manifest row must not double lines
            (2, "b.csv", "marketplace", market, 2),
            (3, "c.csv", "pos_sync", market, 0),  # a file with no lines gives no group
        ],
    )
    raw = make_raw(
        spark,
        [
            good_line(order_date="2024-03-05", batch_id=1),  # 5 days
            good_line(order_date="2024-03-12", batch_id=1),  # dated after the export
            good_line(order_date="", batch_id=1),  # unreadable: counted, not dated
            good_line(order_date="2024-01-01", batch_id=1),  # 69 days, late
            good_line(order_date="3/1/2024", batch_id=2),  # 61 days, late
            good_line(order_date="2024-04-30", batch_id=2),  # 1 day
            good_line(order_date="2024-01-01", batch_id=4),  # no manifest row
        ],
    )
    lines = raw.select("batch_id", parse_order_date_strict(F.col("order_date")).alias("order_date"))
    got = {r["source_system"]: r.asDict() for r in batches.late_arrival_lag(lines, manifest).collect()}

    assert set(got) == {"shopfront", "marketplace", None}
    s = got["shopfront"]
    assert (s["line_count"], s["dated_lines"], s["min_lag_days"], s["max_lag_days"]) == (4, 3, -2, 69)
    assert s["future_dated_lines"] == 1
    assert float(s["late_share_pct"]) == pytest.approx(33.33)
    assert s["p50_lag_days"] == 5
    m = got["marketplace"]
    assert (m["line_count"], m["dated_lines"], m["min_lag_days"], m["max_lag_days"]) == (2, 2, 1, 61)
    assert (m["future_dated_lines"], float(m["late_share_pct"])) == (0, 50.0)
    n = got[None]
    assert (n["line_count"], n["dated_lines"], n["min_lag_days"], n["late_share_pct"]) == (1, 0, None, None)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_lag_matches_brute_force(spark, data_root, name):
    """Counts and extremes equal a pandas aggregation of per-line lags; quantiles hold their rank."""
    tables = os.path.join(data_root, name)
    got = {r["source_system"]: r.asDict() for r in jobs.late_arrival_lag(spark, tables).collect()}

    files = jobs.manifest(spark, tables).dropDuplicates(["batch_id"])
    per_line = (
        jobs.raw_lines(spark, tables)
        .select("batch_id", parse_order_date_strict(F.col("order_date")).alias("d"))
        .join(files, "batch_id", "left")
        .select("source_system", F.datediff(F.to_date("exported_at"), F.col("d")).alias("lag"))
        .toPandas()
    )
    per_line["source_system"] = per_line["source_system"].astype(object).where(
        per_line["source_system"].notna(), None
    )
    assert len(got) == per_line["source_system"].nunique(dropna=False)
    for system, g in per_line.groupby("source_system", dropna=False):
        key = None if not isinstance(system, str) else system
        row = got[key]
        lags = g["lag"].dropna()
        assert row["line_count"] == len(g)
        assert row["dated_lines"] == len(lags)
        assert row["future_dated_lines"] == int((lags < 0).sum())
        if len(lags) == 0:
            assert row["min_lag_days"] is None and row["late_share_pct"] is None
            continue
        assert (row["min_lag_days"], row["max_lag_days"]) == (lags.min(), lags.max())
        assert float(row["late_share_pct"]) == pytest.approx(100 * (lags > 30).mean(), abs=0.006)
        for q, col in [(0.5, "p50_lag_days"), (0.9, "p90_lag_days"), (0.99, "p99_lag_days")]:
            v = row[col]
            assert (lags <= v).mean() >= q - 0.01
            assert (lags < v).mean() <= q + 0.01


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_date_shapes_per_system_match_brute_force(spark, data_root, name):
    """Line counts per (system, shape) equal a pandas count; shares add up to 100 per system."""
    tables = os.path.join(data_root, name)
    got = jobs.source_date_shapes(spark, tables).toPandas()

    files = jobs.manifest(spark, tables).dropDuplicates(["batch_id"]).select("batch_id", "source_system")
    per_line = (
        jobs.raw_lines(spark, tables)
        .select("batch_id", date_format_label(F.col("order_date")).alias("date_status"))
        .join(files, "batch_id", "left")
        .toPandas()
    )
    want = per_line.fillna({"source_system": "<none>"}).value_counts(["source_system", "date_status"])
    have = got.fillna({"source_system": "<none>"}).set_index(["source_system", "date_status"])["line_count"]
    assert dict(have) == dict(want)
    assert int(got["line_count"].sum()) == len(per_line)
    shares = got.fillna({"source_system": "<none>"}).groupby("source_system")["share_of_system_pct"].sum()
    assert all(abs(float(v) - 100) < 0.05 * len(got) for v in shares)
