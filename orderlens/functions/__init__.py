"""Column expressions shared by the operators."""

from orderlens.functions.parsing import (
    int0,
    num0,
    is_usable_category,
    parse_order_date_strict,
    parse_order_date_documented,
    parse_order_date_text_month,
)
from orderlens.functions.measures import (
    MONEY,
    FLAGGED_STATUSES,
    INVALID_FOR_SALES,
    line_amount,
    round_half_up,
    pct,
    ratio,
    grand,
)
