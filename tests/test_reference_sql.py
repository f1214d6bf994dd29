"""Spark jobs against independent DuckDB SQL over the same Parquet tables.

Both sides run on the smallest scale tables and on the odd tables (nulls, repeated rows and
repeated keys); results are compared as multisets of rows.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import duckdb
import pytest

from orderlens import jobs
from orderlens.operators import batches, dedup, kpis, profiling
from orderlens.plans import cleaning, quality

TABLES = ["order_lines_raw", "export_batches", "category_aliases", "category_fallback"]

CASES = {
    "duplicate_keys": (jobs.duplicate_keys, profiling.DUPLICATE_KEYS_SQL),
    "completeness": (jobs.completeness, profiling.COMPLETENESS_SQL),
    "value_variants": (jobs.value_variants, profiling.VALUE_VARIANTS_SQL),
    "date_format_audit": (jobs.date_format_audit, profiling.DATE_FORMAT_AUDIT_SQL),
    "total_mismatches": (jobs.total_mismatches, profiling.TOTAL_MISMATCHES_SQL),
    "sequence_gaps": (jobs.sequence_gaps, profiling.SEQUENCE_GAPS_SQL),
    "order_consistency": (jobs.order_consistency, profiling.ORDER_CONSISTENCY_SQL),
    "validate_export_batches": (jobs.validate_export_batches, batches.VALIDATE_EXPORT_BATCHES_SQL),
    "dedup_by_key": (jobs.dedup_by_key, dedup.DEDUP_BY_KEY_SQL),
    "clean_orders": (jobs.clean_orders, cleaning.CLEAN_ORDERS_SQL),
    "category_conflicts": (jobs.category_conflicts, cleaning.CATEGORY_CONFLICTS_SQL),
    "quality_summary": (jobs.quality_summary, quality.QUALITY_SUMMARY_SQL),
    "outlier_sensitivity": (jobs.outlier_sensitivity, kpis.OUTLIER_SENSITIVITY_SQL),
    "normalize_fields": (jobs.normalize_fields, cleaning.NORMALIZE_FIELDS_SQL),
    "parse_order_dates": (jobs.parse_order_dates, cleaning.PARSE_ORDER_DATES_SQL),
    "parse_quantity": (jobs.parse_quantity, cleaning.PARSE_QUANTITY_SQL),
    "parse_price": (jobs.parse_price, cleaning.PARSE_PRICE_SQL),
    "parse_total": (jobs.parse_total, cleaning.PARSE_TOTAL_SQL),
    "fill_missing_numbers": (jobs.fill_missing_numbers, cleaning.FILL_MISSING_NUMBERS_SQL),
    "fix_negative_prices": (jobs.fix_negative_prices, cleaning.FIX_NEGATIVE_PRICES_SQL),
    "unify_returns": (jobs.unify_returns, cleaning.UNIFY_RETURNS_SQL),
    "flag_data_errors": (jobs.flag_data_errors, cleaning.FLAG_DATA_ERRORS_SQL),
    "fill_missing_totals": (jobs.fill_missing_totals, cleaning.FILL_MISSING_TOTALS_SQL),
    "reconcile_totals": (jobs.reconcile_totals, cleaning.RECONCILE_TOTALS_SQL),
    "fix_negative_totals": (jobs.fix_negative_totals, cleaning.FIX_NEGATIVE_TOTALS_SQL),
    "isolate_invalid_dates": (jobs.isolate_invalid_dates, cleaning.ISOLATE_INVALID_DATES_SQL),
    "apply_category_aliases": (jobs.apply_category_aliases, cleaning.APPLY_CATEGORY_ALIASES_SQL),
    "canonicalize_categories": (jobs.canonicalize_categories, cleaning.CANONICALIZE_CATEGORIES_SQL),
    "fallback_categories": (jobs.fallback_categories, cleaning.FALLBACK_CATEGORIES_SQL),
    "flag_price_outliers": (jobs.flag_price_outliers, cleaning.FLAG_PRICE_OUTLIERS_SQL),
    "return_rate": (jobs.return_rate, kpis.RETURN_RATE_SQL),
    "hygiene_error_rate": (jobs.hygiene_error_rate, kpis.HYGIENE_ERROR_RATE_SQL),
    "avg_unit_price": (jobs.avg_unit_price, kpis.AVG_UNIT_PRICE_SQL),
    "avg_basket_size": (jobs.avg_basket_size, kpis.AVG_BASKET_SIZE_SQL),
    "avg_order_value": (jobs.avg_order_value, kpis.AVG_ORDER_VALUE_SQL),
    "gross_revenue": (jobs.gross_revenue, kpis.GROSS_REVENUE_SQL),
    "refund_outflow": (jobs.refund_outflow, kpis.REFUND_OUTFLOW_SQL),
    "refund_magnitude": (jobs.refund_magnitude, kpis.REFUND_MAGNITUDE_SQL),
    "net_revenue": (jobs.net_revenue, kpis.NET_REVENUE_SQL),
    "cancellation_leakage": (jobs.cancellation_leakage, kpis.CANCELLATION_LEAKAGE_SQL),
    "status_share": (jobs.status_share, kpis.STATUS_SHARE_SQL),
    "integrity_split": (jobs.integrity_split, kpis.INTEGRITY_SPLIT_SQL),
    "payment_contribution": (jobs.payment_contribution, kpis.PAYMENT_CONTRIBUTION_SQL),
    "category_revenue_share": (jobs.category_revenue_share, kpis.CATEGORY_REVENUE_SHARE_SQL),
    "top_products": (jobs.top_products, kpis.TOP_PRODUCTS_SQL),
    "review_queue": (jobs.review_queue, kpis.REVIEW_QUEUE_SQL),
    "category_return_ratio": (jobs.category_return_ratio, kpis.CATEGORY_RETURN_RATIO_SQL),
    "payment_refund_drag": (jobs.payment_refund_drag, kpis.PAYMENT_REFUND_DRAG_SQL),
    "category_return_ratio_ex_outliers": (jobs.category_return_ratio_ex_outliers, kpis.CATEGORY_RETURN_RATIO_EX_OUTLIERS_SQL),
    "payment_refund_drag_ex_outliers": (jobs.payment_refund_drag_ex_outliers, kpis.PAYMENT_REFUND_DRAG_EX_OUTLIERS_SQL),
    "high_return_products": (jobs.high_return_products, kpis.HIGH_RETURN_PRODUCTS_SQL),
    "inventory_classes": (jobs.inventory_classes, kpis.INVENTORY_CLASSES_SQL),
    "category_volume_vs_revenue": (jobs.category_volume_vs_revenue, kpis.CATEGORY_VOLUME_VS_REVENUE_SQL),
}


def _norm(v):
    if isinstance(v, Decimal):
        return ("n", str(v.normalize() if v != 0 else Decimal(0)))
    if isinstance(v, float):
        return ("n", str(Decimal(repr(v)).normalize()))
    if isinstance(v, int) and not isinstance(v, bool):
        return ("n", str(Decimal(v).normalize()))
    if isinstance(v, (dt.date, dt.datetime)):
        return ("d", v.isoformat())
    return ("s", "" if v is None else "\0" + str(v)) if v is None or isinstance(v, str) else ("o", repr(v))


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, sorted(tuple(_norm(v) for v in r) for r in rel.fetchall())


def spark_rows(df):
    return df.columns, sorted(tuple(_norm(v) for v in r) for r in df.collect())


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, which, name):
    tables_dir = os.path.join(data_root, which)
    job, sql = CASES[name]
    s_cols, s_rows = spark_rows(job(spark, tables_dir))
    d_cols, d_rows = duck_rows(tables_dir, sql)
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    assert s_rows == d_rows
