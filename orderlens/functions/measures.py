"""Money types, status sets and exact rounding for the KPIs."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Money is kept at scale 4: raw totals carry three decimals and are compared with a 0.01
# tolerance, so rounding to cents first would move that boundary.
MONEY = DecimalType(18, 4)
# Wide enough for any sum of money; every quotient is taken between two values of this type.
WIDE = DecimalType(24, 4)

RETURNED = "RETURNED"
DATA_ERROR = "DATA_ERROR"
INVALID_DATE = "INVALID_DATE"
CANCELLED = "CANCELLED"
# Statuses set by the repair rules that make a line unusable as a sale or an average.
FLAGGED_STATUSES = [DATA_ERROR, INVALID_DATE]
# Lines that are not valid sales: returns and the two flags. Cancelled lines are valid.
INVALID_FOR_SALES = [RETURNED, DATA_ERROR, INVALID_DATE]


def is_valid_sale(status: Column) -> Column:
    """Status is known and not a return or a flag (a null status is not valid)."""
    return ~status.isin(*INVALID_FOR_SALES)


def exact_amount(quantity: Column, price: Column) -> Column:
    """quantity x price, exact and wide enough for any two values."""
    return quantity.cast("decimal(20,0)") * price


def line_amount(quantity: Column, price: Column) -> Column:
    """quantity x price in the money type; 0 when it does not fit, null when either is null."""
    amount = exact_amount(quantity, price)
    return F.when(amount.isNotNull(), F.coalesce(amount.try_cast(MONEY), F.lit(0).cast(MONEY)))


def round_half_up(x: Column, places: int) -> Column:
    """Decimal rounding, half away from zero, returned as double."""
    return F.round(x, places).cast("double")


def ratio(numerator: Column, denominator: Column, places: int, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half away from zero; null when the denominator is 0.

    Both operands are cast to ``decimal(24,4)`` before dividing, so that the quotient keeps enough
    digits to be rounded once and the result is exact for every practical input. Where one does not
    fit, as after a barcode landed in the quantity field, the quotient is that of doubles.
    """
    n = numerator.try_cast(WIDE)
    d = denominator.try_cast(WIDE)
    if scale != 1:
        n = (n * F.lit(scale)).try_cast(WIDE)
    rough = F.try_divide(numerator.cast("double") * scale, denominator.cast("double"))
    fits = n.isNotNull() & d.isNotNull()
    return F.when(fits, F.round(F.try_divide(n, d), places).cast("double")).otherwise(F.round(rough, places))


def units(quantity: Column) -> Column:
    """Summed quantity; the sum of a column of any length fits."""
    return F.sum(quantity.cast("decimal(19,0)"))


def as_bigint(x: Column) -> Column:
    """A whole decimal as bigint; beyond its range, the nearest value in it."""
    least, most = (F.lit(v).cast("decimal(38,0)") for v in (-(2**63), 2**63 - 1))
    return F.greatest(F.least(x, most), least).cast("bigint")


def pct(part: Column, whole: Column, places: int = 2) -> Column:
    """Percentage ``100 * part / whole`` rounded to ``places``; null when ``whole`` is 0."""
    return ratio(part, whole, places, scale=100)


def grand(x: Column) -> Column:
    """Sum of an already aggregated column over the whole (small) result, without a second scan."""
    return F.sum(x).over(Window.partitionBy())
