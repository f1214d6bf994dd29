"""Profiling reports on small hand-built raw lines."""

from __future__ import annotations

import random

import pytest

from orderlens.operators import profiling

from conftest import good_line, make_raw


def test_gap_report_on_a_short_sequence(spark):
    raw = make_raw(spark, [{"id": v} for v in ["1", "2", "2", "5", "200000"]])
    got = sorted(tuple(r) for r in profiling.sequence_gaps(raw).collect())
    assert got == [(2, 5, 2), (5, 200000, 199994)]


@pytest.mark.parametrize("parts", [1, 3, 16])
def test_gap_report_matches_brute_force_on_sparse_ids(spark, parts):
    rng = random.Random(7)
    values = [rng.randrange(-10**15, 10**15) for _ in range(300)] + [0, 1, 2, 3, 10, 10]
    texts = [str(v) for v in values] + ["x", "", "007", " 12"]
    raw = make_raw(spark, [{"id": t} for t in texts])
    ints = sorted({int(t) if t.strip().lstrip("-").isdigit() else 0 for t in texts})
    expected = sorted((a, b, b - a - 1) for a, b in zip(ints, ints[1:]) if b - a > 1)
    got = sorted(tuple(r) for r in profiling.sequence_gaps(raw, parts=parts).collect())
    assert got == expected


def test_clean_date_shape_is_not_checked_beyond_dashes(spark):
    raw = make_raw(spark, [{"order_date": v} for v in ["abcd-ef-gh", "  ", "Jan 5 2023", "05/12/2021"]])
    got = {r["order_date"]: r["date_status"] for r in profiling.date_format_audit(raw).collect()}
    assert got == {
        "abcd-ef-gh": profiling.CLEAN_DATE,
        "  ": profiling.MISSING_DATE,
        "Jan 5 2023": profiling.CORRUPT_TEXT,
        "05/12/2021": profiling.FORMAT_CHAOS,
    }


def test_order_with_a_missing_status_is_reported(spark):
    raw = make_raw(spark, [good_line(id="1", order_id="ORD-9", status="Shipped"),
                           good_line(id="2", order_id="ORD-9", status=None),
                           good_line(id="3", order_id="ORD-8"), good_line(id="4", order_id="ORD-8")])
    got = [tuple(r) for r in profiling.order_consistency(raw).collect()]
    assert got == [("ORD-9", 1, 1, 1, 2)]


def test_duplicate_keys_compare_exact_text(spark):
    raw = make_raw(spark, [{"id": v} for v in ["7", "007", " 7", "7", "", ""]])
    got = sorted(tuple(r) for r in profiling.duplicate_keys(raw).collect())
    assert got == [("", 2), ("7", 2)]
