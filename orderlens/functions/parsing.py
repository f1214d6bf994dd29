"""Lenient text-to-value parsing, written only with built-in Spark SQL functions.

Everything here is a ``Column -> Column`` function, so it compiles into whole-stage code and runs
on the executors; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Leading spaces, an optional sign and digits: the integer a lenient cast reads.
INT_PREFIX = r"^ *([+-]?[0-9]+)"
# Leading spaces, optional sign, digits with an optional point and fraction, optional exponent.
NUM_PREFIX_DIGIT_FIRST = r"^ *([+-]?[0-9]+\.?[0-9]*(?:[eE][+-]?[0-9]+)?)"
# The same, also accepting a bare point and fraction such as ".5".
NUM_PREFIX = r"^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"

ASCII_LETTER = "[A-Za-z]"

# English month abbreviations accepted by the text-month date parser, in calendar order.
MONTH_ABBREVIATIONS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]


def int0(c: Column, null_as_zero: bool = False) -> Column:
    """The integer read from the text's leading spaces, sign and digits.

    No such prefix, or a value beyond 64 bits, gives 0. Null stays null unless
    ``null_as_zero``, which reads null as the empty text (hence 0).
    """
    digits = F.regexp_extract(c, INT_PREFIX, 1)
    value = F.coalesce(digits.try_cast("bigint"), F.lit(0).cast("bigint"))
    if null_as_zero:
        return value
    return F.when(c.isNotNull(), value)


def num0(c: Column, scale: int = 4, precision: int = 18, allow_bare_point: bool = True) -> Column:
    """The decimal read from the text's leading number, rounded half away from zero to ``scale``.

    No such number, or one too large for ``decimal(precision, scale)``, gives 0; null stays null.
    """
    pattern = NUM_PREFIX if allow_bare_point else NUM_PREFIX_DIGIT_FIRST
    text = F.regexp_extract(c, pattern, 1)
    dtype = DecimalType(precision, scale)
    value = F.coalesce(text.try_cast(dtype), F.lit(0).cast(dtype))
    return F.when(c.isNotNull(), value)


def has_ascii_letter(c: Column) -> Column:
    return c.rlike(ASCII_LETTER)


def starts_like_number(c: Column) -> Column:
    """True when the text, trimmed of spaces and with every ``-`` removed, starts with a digit."""
    return F.replace(F.trim(c), F.lit("-"), F.lit("")).rlike("^[0-9]")


def is_usable_category(c: Column) -> Column:
    """A category counts when it is not null, not empty after trimming, and not ``NAN``."""
    return c.isNotNull() & (F.trim(c) != F.lit("")) & (c != F.lit("NAN"))


def _slashes_to_dashes(c: Column) -> Column:
    return F.translate(c, "/", "-")


def parse_order_date_strict(raw: Column) -> Column:
    """The project's own date rule, which rejects some valid dates on purpose.

    Any ASCII letter gives null. After ``/`` becomes ``-``: a ``-`` in 5th position asks for strict
    ``yyyy-MM-dd``; else a ``-`` 5th from the end asks for month-day-year with one or two digit
    month and day; a failed branch does not fall through to the other.
    """
    s = _slashes_to_dashes(raw)
    iso = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(s, "yyyy-MM-dd"))
    mdy = F.when(s.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"), F.try_to_date(s, "M-d-yyyy"))
    fifth = F.substring(s, 5, 1)
    fifth_from_end = F.when(F.char_length(s) >= 5, F.substring(s, -5, 1))
    return (
        F.when(raw.isNull() | has_ascii_letter(raw), F.lit(None).cast("date"))
        .when(fifth == "-", iso)
        .when(fifth_from_end == "-", mdy)
        .otherwise(F.lit(None).cast("date"))
    )


def parse_order_date_documented(raw: Column) -> Column:
    """Every documented numeric format: year first, then month first, then day first."""
    s = _slashes_to_dashes(raw)
    ymd = F.when(s.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(s, "yyyy-M-d"))
    ab_y = s.rlike(r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$")
    mdy_or_dmy = F.when(
        ab_y, F.coalesce(F.try_to_date(s, "M-d-yyyy"), F.try_to_date(s, "d-M-yyyy"))
    )
    return F.when(raw.isNull() | has_ascii_letter(raw), F.lit(None).cast("date")).otherwise(
        F.coalesce(ymd, mdy_or_dmy)
    )


def parse_order_date_text_month(raw: Column) -> Column:
    """The documented numeric formats, then ``Mon d yyyy`` with an English month abbreviation."""
    months = "|".join(MONTH_ABBREVIATIONS)
    text_month = F.when(
        raw.rlike(rf"^({months}) [0-9]{{1,2}} [0-9]{{4}}$"), F.try_to_date(raw, "MMM d yyyy")
    )
    return F.coalesce(parse_order_date_documented(raw), text_month)
