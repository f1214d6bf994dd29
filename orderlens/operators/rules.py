"""Repair rules for the de-duplicated lines, in the order the cleaning job applies them.

Each rule is one ``withColumns`` whose expressions all read the row as the previous rule left it,
so a rule that changes two columns sees the old value of both. Rules are plain projections: they
pipeline into one whole-stage-codegen span and never shuffle.

The *line state* the numeric rules work on has the columns
``id, order_date, quantity, price, total, status``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import DATA_ERROR, INVALID_DATE, MONEY, RETURNED, exact_amount, line_amount
from orderlens.functions.parsing import (
    has_ascii_letter,
    int0,
    num0,
    parse_order_date_strict,
    starts_like_number,
)

LINE_STATE = ["id", "order_date", "quantity", "price", "total", "status"]
# Date given to lines whose order date could not be read.
INVALID_DATE_SENTINEL = _dt.date(1970, 1, 1)
# Tolerance, in currency units, between a stated total and quantity x price.
TOTAL_TOLERANCE = "0.01"


def _c(name: str) -> Column:
    return F.col(name)


def normalize_fields(df: DataFrame) -> DataFrame:
    """Trim (spaces only) every text field; upper-case product, category, payment method, status."""
    trimmed = {c: F.trim(_c(c)) for c in ("customer_name", "order_id")}
    upper = {c: F.upper(F.trim(_c(c))) for c in ("product", "category", "payment_method", "status")}
    return df.withColumns({**trimmed, **upper})


def parse_quantity_text(q: Column) -> Column:
    """Signed whole number when the text looks numeric (no letter, digit first), else null."""
    u = F.trim(q)
    accepted = ~has_ascii_letter(u) & starts_like_number(u)
    return F.when(accepted, int0(q))


def parse_price_text(p: Column) -> Column:
    """Decimal after removing ``$`` and ``,``, when the text starts like a number; sign kept."""
    v = F.translate(p, "$,", "")
    return F.when(starts_like_number(v), num0(v, allow_bare_point=False))


def parse_total_text(t: Column) -> Column:
    """The leading number of the text, or 0; nothing is stripped, so ``$5`` gives 0."""
    return num0(F.coalesce(t, F.lit("")))


def parse_fields(df: DataFrame, date_parser=parse_order_date_strict) -> DataFrame:
    """Turn the raw order date, quantity, price and total texts into typed values (nulls kept)."""
    return df.withColumns(
        {
            "order_date": date_parser(_c("order_date")),
            "quantity": parse_quantity_text(_c("quantity")),
            "price": parse_price_text(_c("price")),
            "total": parse_total_text(_c("total")),
        }
    )


def fill_missing_numbers(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "quantity": F.coalesce(_c("quantity"), F.lit(0).cast("bigint")),
            "price": F.coalesce(_c("price"), F.lit(0).cast(MONEY)),
            "total": F.coalesce(_c("total"), F.lit(0).cast(MONEY)),
        }
    )


def fix_negative_prices(df: DataFrame) -> DataFrame:
    return df.withColumn("price", F.abs(_c("price")).cast(MONEY))


def unify_returns(df: DataFrame) -> DataFrame:
    """Negative quantity: a return; total follows the signed quantity."""
    is_return = _c("quantity") < 0
    return df.withColumns(
        {
            "total": F.when(is_return, line_amount(_c("quantity"), _c("price"))).otherwise(_c("total")),
            "status": F.when(is_return, F.lit(RETURNED)).otherwise(_c("status")),
        }
    )


def flag_data_errors(df: DataFrame) -> DataFrame:
    """Zero or missing quantity or price: DATA_ERROR, over any earlier status; total untouched."""
    bad = (
        _c("quantity").isNull()
        | (_c("quantity") == 0)
        | _c("price").isNull()
        | (_c("price") == 0)
    )
    return df.withColumn("status", F.when(bad, F.lit(DATA_ERROR)).otherwise(_c("status")))


def fill_missing_totals(df: DataFrame) -> DataFrame:
    """Missing total becomes quantity x price when both are known (dormant after zero-filling)."""
    fill = _c("total").isNull() & _c("quantity").isNotNull() & _c("price").isNotNull()
    return df.withColumn(
        "total", F.when(fill, line_amount(_c("quantity"), _c("price"))).otherwise(_c("total"))
    )


def reconcile_totals(df: DataFrame, tolerance: str = TOTAL_TOLERANCE) -> DataFrame:
    """Positive quantity and price: a total off by strictly more than ``tolerance`` is recomputed."""
    amount = line_amount(_c("quantity"), _c("price"))
    off = F.abs(_c("total") - exact_amount(_c("quantity"), _c("price"))) > F.lit(tolerance).cast(MONEY)
    cond = (_c("quantity") > 0) & (_c("price") > 0) & off
    return df.withColumn("total", F.when(cond, amount).otherwise(_c("total")))


def fix_negative_totals(df: DataFrame) -> DataFrame:
    cond = (_c("total") < 0) & (_c("quantity") > 0)
    return df.withColumn(
        "total", F.when(cond, line_amount(_c("quantity"), _c("price"))).otherwise(_c("total"))
    )


def isolate_invalid_dates(df: DataFrame, sentinel: _dt.date = INVALID_DATE_SENTINEL) -> DataFrame:
    """No parsed date: sentinel date and INVALID_DATE, over any earlier status."""
    missing = _c("order_date").isNull()
    return df.withColumns(
        {
            "order_date": F.coalesce(_c("order_date"), F.lit(sentinel)),
            "status": F.when(missing, F.lit(INVALID_DATE)).otherwise(_c("status")),
        }
    )


# The numeric rules in the order the cleaning job applies them.
NUMERIC_RULES = [
    fill_missing_numbers,
    fix_negative_prices,
    unify_returns,
    flag_data_errors,
    fill_missing_totals,
    reconcile_totals,
    fix_negative_totals,
    isolate_invalid_dates,
]


def apply_rules(df: DataFrame, until=None) -> DataFrame:
    """Apply the numeric rules in order, stopping after the rule ``until`` when given."""
    for rule in NUMERIC_RULES:
        df = rule(df)
        if rule is until:
            break
    return df
