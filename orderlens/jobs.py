"""One function per job, each taking ``(spark, tables_dir)`` and returning a DataFrame.

``tables_dir`` is a folder holding the landed tables as Parquet: ``order_lines_raw``,
``export_batches``, ``category_aliases`` and ``category_fallback``.

Jobs over the clean table share one build of it, also between applications, until new files land: the
first job that needs it writes it, the others scan the written Parquet, so every KPI is a pruned
columnar scan plus a small aggregate instead of a re-run of dedup and repair.
"""

from __future__ import annotations

import functools
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens import session
from orderlens.functions.parsing import (
    parse_order_date_documented,
    parse_order_date_strict,
    parse_order_date_text_month,
)
from orderlens.operators import baskets, batches, builds, customers, dates, kpis, orders, outliers, prices, profiling, return_risk, revenue_days, rules
from orderlens.operators import categories as cat
from orderlens.operators.dedup import dedup_by_key as _dedup
from orderlens.plans import cleaning, merge, price_reviews, quality, sales_report
from orderlens.plans.repair_log import repair_log as _repair_log
from orderlens.sources import raw as src
from orderlens.sources import sinks
from orderlens.sources.tables import build_once, files_fingerprint, write_version
from orderlens.streaming import streams

CLEAN_TABLE = "clean_orders"
CLEAN_TABLE_DOCUMENTED = "clean_orders_documented_dates"


# Inputs ------------------------------------------------------------------------------------------


def raw_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_raw_lines(spark, src.table_path(tables_dir, "order_lines_raw"))


def manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_manifest(spark, src.table_path(tables_dir, "export_batches"))


def aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_aliases(spark, src.table_path(tables_dir, "category_aliases"))


def fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return src.read_fallback(spark, src.table_path(tables_dir, "category_fallback"))


def _clean_lazy(spark: SparkSession, tables_dir: str, documented: bool = False) -> DataFrame:
    """The clean table's plan, with the repaired lines staged once in the work folder."""
    parser = parse_order_date_documented if documented else parse_order_date_strict
    return cleaning.clean_orders(
        raw_lines(spark, tables_dir), aliases(spark, tables_dir), fallback(spark, tables_dir), parser, staging=True
    )


def _clean_folder(spark: SparkSession, tables_dir: str, documented: bool = False) -> str:
    """Where the versions of the clean table made from the input files and by the rules as they are now lie."""
    inputs = [src.table_path(tables_dir, t) for t in ("order_lines_raw", "category_aliases", "category_fallback")]
    name = CLEAN_TABLE_DOCUMENTED if documented else CLEAN_TABLE
    return session.durable_path(spark, name, tables_dir, files_fingerprint(spark, inputs), cleaning.rules_version())


def clean_table(spark: SparkSession, tables_dir: str, documented: bool = False) -> DataFrame:
    """The written clean table over all files landed so far; built if no application has done so.

    With ``documented`` it is the one whose date rule accepts every documented numeric format.
    """
    folder = _clean_folder(spark, tables_dir, documented)
    with session.passing_tables(spark):
        return build_once(spark, folder, lambda: _clean_lazy(spark, tables_dir, documented))


# Ingest, validation, cleaning and export ---------------------------------------------------------


def ingest_raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_lines(spark, tables_dir)


def validate_export_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.validate_export_batches(raw_lines(spark, tables_dir), manifest(spark, tables_dir))


def late_arrival_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source system, days from each landed line's order date to its file's export time.

    Every landed line counts (re-exported copies included, since each copy arrived with its own
    file); dates are read with the strict rule the clean table uses. The spread of these lags is
    what a streaming watermark or an incremental merge window has to cover.
    """
    lines = raw_lines(spark, tables_dir).select(
        "batch_id", parse_order_date_strict(F.col("order_date")).alias("order_date")
    )
    return batches.late_arrival_lag(lines, manifest(spark, tables_dir))


def source_date_shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date-text shape audit split by the exporting system named in the manifest."""
    return batches.source_date_shapes(raw_lines(spark, tables_dir), manifest(spark, tables_dir))


def source_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of lines with an unusable date, quantity or price, per exporting system and month."""
    judged = streams.line_faults(raw_lines(spark, tables_dir))
    return batches.source_error_rates(judged, manifest(spark, tables_dir))


def clean_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the clean table anew, as the version that later jobs read, and return it as written."""
    folder = _clean_folder(spark, tables_dir)
    with session.passing_tables(spark):
        return write_version(_clean_lazy(spark, tables_dir), folder)


def clean_orders_documented_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean table with the date rule that accepts every documented numeric format."""
    folder = _clean_folder(spark, tables_dir, documented=True)
    with session.passing_tables(spark):
        return write_version(_clean_lazy(spark, tables_dir, documented=True), folder)


def compare_clean_builds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of the clean table that changes when all documented date formats are accepted.

    Where both tables have to be built, they share one de-duplication of the landed lines.
    """

    @functools.cache
    def undated() -> DataFrame:
        return session.staged(cleaning.undated_lines(raw_lines(spark, tables_dir)), "undated_lines", "zstd")

    def build(date_parser) -> DataFrame:
        lines = cleaning.dated_lines(undated(), date_parser)
        return cleaning.finish_categories(lines, aliases(spark, tables_dir), fallback(spark, tables_dir), staging=True)

    with session.passing_tables(spark):
        old = build_once(spark, _clean_folder(spark, tables_dir), lambda: build(parse_order_date_strict))
        new = build_once(spark, _clean_folder(spark, tables_dir, documented=True), lambda: build(parse_order_date_documented))
    return builds.compare_builds(old, new)


def apply_price_reviews(spark: SparkSession, tables_dir: str, decisions: DataFrame) -> DataFrame:
    """Apply reviewers' decisions to the clean table, and write the released lines and the open queue.

    ``decisions`` holds ``id``, ``decision`` (``ACCEPT`` or ``CORRECT``) and ``right_price``.
    """
    clean = clean_table(spark, tables_dir)
    folder = session.durable_path(spark, "reviewed_orders", tables_dir)
    with session.passing_tables(spark):
        return price_reviews.release(price_reviews.apply_price_reviews(clean, decisions), folder).drop("review")


def export_clean_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the clean table as headed CSV to a new folder and return the files read back."""
    target = f"{session.work_dir(spark)}/orderlens/clean_orders_csv/{uuid.uuid4().hex}"
    sinks.export_clean_csv(clean_table(spark, tables_dir), target)
    return sinks.read_exported_csv(spark, target)


def merge_new_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the export files not merged yet into the incrementally kept clean table.

    The state folder is durable (it outlives the application), so each call merges only what
    landed since the last one, and a call that was stopped is simply made again. New cleaning rules
    start a state of their own.
    """
    state = session.durable_path(spark, "merge_new_exports", tables_dir, cleaning.rules_version())
    return merge.merge_new_exports(
        raw_lines(spark, tables_dir), aliases(spark, tables_dir), fallback(spark, tables_dir), state
    )


def monthly_net_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, refunds and line counts per order month."""
    return kpis.monthly_net_revenue(clean_table(spark, tables_dir))


def customer_repeat_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of customers with more than one order."""
    return kpis.customer_repeat_rate(clean_table(spark, tables_dir))


def reexport_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped copies of a line whose quantity or total differs from the copy that is kept."""
    return profiling.reexport_corrections(raw_lines(spark, tables_dir))


def build_order_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order value, size, returns and flaws, one row per order."""
    return orders.build_order_table(clean_table(spark, tables_dir))


def hidden_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned lines by final status, to show what later flags hide from the return figures."""
    return orders.hidden_returns(raw_lines(spark, tables_dir))


def repair_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that a cleaning rule changed, with the rule, the old and the new value."""
    return _repair_log(raw_lines(spark, tables_dir), aliases(spark, tables_dir), fallback(spark, tables_dir))


def resolve_ambiguous_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates that read both month first and day first, in the order their source system writes."""
    return dates.resolve_ambiguous_dates(raw_lines(spark, tables_dir), manifest(spark, tables_dir))


# Prices, customers and baskets over time ---------------------------------------------------------


def product_price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's price over time, as validity intervals."""
    return prices.product_price_history(clean_table(spark, tables_dir, documented=True))


def estimate_missing_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What lines without a usable price are worth at their product's price in force on their date."""
    clean = clean_table(spark, tables_dir, documented=True)
    return prices.estimate_missing_prices(clean, prices.product_price_history(clean))


def customers_by_month_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct customers of every range of months, from one stored summary per month."""
    inputs = files_fingerprint(spark, [src.table_path(tables_dir, "order_lines_raw")])
    folder = session.durable_path(spark, "monthly_customers", tables_dir, inputs, cleaning.rules_version(customers))
    clean = clean_table(spark, tables_dir, documented=True)
    return customers.customers_by_month_range(build_once(spark, folder, lambda: customers.monthly_customer_sketches(clean)))


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the customers won in each month who buy again in each later month."""
    return customers.customer_retention(clean_table(spark, tables_dir, documented=True))


def match_customer_spellings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers recorded under several spellings, each with one main name."""
    return customers.match_customer_spellings(clean_table(spark, tables_dir))


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of products that meet in orders, and how much more often than by chance."""
    return baskets.products_bought_together(clean_table(spark, tables_dir, documented=True))


def unusual_revenue_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with far more or less revenue than their weekday usually brings."""
    return revenue_days.unusual_revenue_days(clean_table(spark, tables_dir, documented=True))


def return_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk of return of each open line, and of the newest finished lines to check the model by."""
    return return_risk.return_risk_scores(clean_table(spark, tables_dir, documented=True))


def refresh_sales_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored monthly sales report, with the export files that it does not hold yet added."""
    state = session.durable_path(spark, "refresh_sales_report", tables_dir, cleaning.rules_version(sales_report))
    return sales_report.refresh_sales_report(raw_lines(spark, tables_dir), state)


# Streams over the landed lines -------------------------------------------------------------------


def _landing(tables_dir: str) -> str:
    return src.table_path(tables_dir, "order_lines_raw")


def stream_raw_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = session.durable_path(spark, "stream_raw_exports", tables_dir)
    return streams.run_raw_exports(spark, _landing(tables_dir), state)


def stream_quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed lines with an unusable date, quantity or price, held back with the reasons."""
    state = session.durable_path(spark, "stream_quarantine_lines", tables_dir)
    return streams.run_quarantine_lines(spark, _landing(tables_dir), state)


def stream_dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = session.durable_path(spark, "stream_dedup_lines", tables_dir, cleaning.rules_version(streams))
    return streams.run_dedup_lines(spark, _landing(tables_dir), state)


def stream_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = session.durable_path(spark, "stream_duplicate_keys", tables_dir)
    return streams.run_duplicate_keys(spark, _landing(tables_dir), state)


def stream_status_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = session.durable_path(spark, "stream_status_share", tables_dir)
    return streams.run_status_share(spark, _landing(tables_dir), state)


def stream_weekly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per order week as files land, with lines that came long after the week apart."""
    state = session.durable_path(spark, "stream_weekly_revenue", tables_dir, cleaning.rules_version(streams))
    return streams.run_weekly_revenue(spark, _landing(tables_dir), manifest(spark, tables_dir), state)


# Dedup, field parsing and the repair rules -------------------------------------------------------


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dedup(raw_lines(spark, tables_dir))


def normalize_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = rules.normalize_fields(_dedup(raw_lines(spark, tables_dir)))
    return out.select("id", "customer_name", "order_id", "product", "category", "payment_method", "status")


def _parsed(spark: SparkSession, tables_dir: str, column: str, expr) -> DataFrame:
    kept = _dedup(raw_lines(spark, tables_dir))
    return kept.select("id", expr(F.col(column)).alias(column))


def parse_order_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir, "order_date", parse_order_date_strict)


def parse_order_dates_documented(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir, "order_date", parse_order_date_documented)


def parse_text_month_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir, "order_date", parse_order_date_text_month)


def parse_quantity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir, "quantity", rules.parse_quantity_text)


def parse_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir, "price", rules.parse_price_text)


def parse_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir, "total", rules.parse_total_text)


def _line_state(spark: SparkSession, tables_dir: str, until) -> DataFrame:
    """The line state (id, order_date, quantity, price, total, status) after the rule ``until``."""
    return cleaning.repaired_lines(raw_lines(spark, tables_dir), until=until).select(*rules.LINE_STATE)


def fill_missing_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _line_state(spark, tables_dir, rules.fill_missing_numbers)


def fix_negative_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _line_state(spark, tables_dir, rules.fix_negative_prices)


def unify_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _line_state(spark, tables_dir, rules.unify_returns)


def flag_data_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _line_state(spark, tables_dir, rules.flag_data_errors)


def fill_missing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _line_state(spark, tables_dir, rules.fill_missing_totals)


def reconcile_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _line_state(spark, tables_dir, rules.reconcile_totals)


def fix_negative_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _line_state(spark, tables_dir, rules.fix_negative_totals)


def isolate_invalid_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _line_state(spark, tables_dir, rules.isolate_invalid_dates)


# Category repair and price outliers --------------------------------------------------------------


def _categories_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.category_input(raw_lines(spark, tables_dir), aliases(spark, tables_dir))


def apply_category_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _categories_input(spark, tables_dir).select("id", "product", "category")


def canonicalize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    voted = cat.canonicalize_categories(_categories_input(spark, tables_dir))
    return voted.select("id", "product", "category")


def fallback_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    voted = cat.canonicalize_categories(_categories_input(spark, tables_dir))
    return cat.fallback_categories(voted, fallback(spark, tables_dir)).select("id", "product", "category")


def flag_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_table(spark, tables_dir).select("id", "category", "price", "status", "data_quality_note")


def category_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.category_conflicts(_categories_input(spark, tables_dir))


def iqr_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.iqr_price_outliers(clean_table(spark, tables_dir))


def zscore_price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outliers.zscore_price_outliers(clean_table(spark, tables_dir))


# Profiling audits of the raw lines ---------------------------------------------------------------


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.duplicate_keys(raw_lines(spark, tables_dir))


def completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.completeness(raw_lines(spark, tables_dir))


def value_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.value_variants(raw_lines(spark, tables_dir))


def date_format_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.date_format_audit(raw_lines(spark, tables_dir))


def total_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.total_mismatches(raw_lines(spark, tables_dir))


def sequence_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.sequence_gaps(raw_lines(spark, tables_dir))


def order_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.order_consistency(raw_lines(spark, tables_dir))


def quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.quality_summary(
        raw_lines(spark, tables_dir),
        clean_table(spark, tables_dir),
        cat.category_conflicts(_categories_input(spark, tables_dir)),
    )


# KPIs over the clean table -----------------------------------------------------------------------


def _kpi(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(clean_table(spark, tables_dir))

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


avg_unit_price = _kpi(kpis.avg_unit_price)
avg_basket_size = _kpi(kpis.avg_basket_size)
cancellation_leakage = _kpi(kpis.cancellation_leakage)
status_share = _kpi(kpis.status_share)
integrity_split = _kpi(kpis.integrity_split)
payment_contribution = _kpi(kpis.payment_contribution)
gross_revenue = _kpi(kpis.gross_revenue)
refund_outflow = _kpi(kpis.refund_outflow)
refund_magnitude = _kpi(kpis.refund_magnitude)
net_revenue = _kpi(kpis.net_revenue)
avg_order_value = _kpi(kpis.avg_order_value)
return_rate = _kpi(kpis.return_rate)
hygiene_error_rate = _kpi(kpis.hygiene_error_rate)
category_revenue_share = _kpi(kpis.category_revenue_share)
top_products = _kpi(kpis.top_products)
category_return_ratio = _kpi(kpis.category_return_ratio)
payment_refund_drag = _kpi(kpis.payment_refund_drag)
category_return_ratio_ex_outliers = _kpi(kpis.category_return_ratio_ex_outliers)
payment_refund_drag_ex_outliers = _kpi(kpis.payment_refund_drag_ex_outliers)
high_return_products = _kpi(kpis.high_return_products)
inventory_classes = _kpi(kpis.inventory_classes)
category_volume_vs_revenue = _kpi(kpis.category_volume_vs_revenue)
review_queue = _kpi(kpis.review_queue)
outlier_sensitivity = _kpi(kpis.outlier_sensitivity)
