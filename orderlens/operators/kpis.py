"""Business KPIs over the clean order-line table.

Every KPI is one scan of a few columns (pruned at the Parquet reader) and, for the grouped ones,
one partial aggregate. Shares of a total are computed with a window over the already aggregated
rows (a handful of groups), never with a second scan. Amounts are summed as exact decimals and
rounded half away from zero before being returned as doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import (
    CANCELLED,
    DATA_ERROR,
    FLAGGED_STATUSES,
    INVALID_DATE,
    RETURNED,
    as_bigint,
    grand,
    is_valid_sale,
    pct,
    ratio,
    round_half_up,
    units,
)
from orderlens.operators.rules import INVALID_DATE_SENTINEL
from orderlens.plans.cleaning import CLEAN_ORDERS_SQL

# Quadrant labels of the inventory classification, by (high volume, high value).
STAR = "STAR (High Volume / High Value)"
LUXURY = "LUXURY (Low Volume / High Value)"
COMMODITY = "COMMODITY (High Volume / Low Value)"
DEAD_STOCK = "DEAD STOCK (Low Volume / Low Value)"

FLAWED_GROUP = "Repaired/Flawed Records"
PERFECT_GROUP = "Perfect Ingestion Records"


def _col(name: str) -> Column:
    return F.col(name)


def _sum_if(cond: Column, x: Column) -> Column:
    return F.sum(F.when(cond, x))


def avg_unit_price(df: DataFrame) -> DataFrame:
    """Σtotal ÷ Σquantity over valid sales with positive quantity."""
    sel = df.where((_col("quantity") > 0) & is_valid_sale(_col("status")))
    return sel.agg(ratio(F.sum("total"), units(_col("quantity")), 2).alias("average_unit_selling_price"))


def avg_basket_size(df: DataFrame) -> DataFrame:
    """Mean quantity per line over valid sales with positive quantity."""
    sel = df.where((_col("quantity") > 0) & is_valid_sale(_col("status")))
    return sel.agg(ratio(units(_col("quantity")), F.count("*"), 2).alias("average_units_per_transaction"))


def cancellation_leakage(df: DataFrame) -> DataFrame:
    c = F.coalesce(_sum_if(_col("status") == CANCELLED, _col("total")), F.lit(0))
    g = _sum_if(_col("quantity") > 0, _col("total"))
    has_rows = F.count("*") > 0
    return df.agg(
        F.when(has_rows, round_half_up(c, 2)).alias("cancelled_revenue_loss"),
        F.when(has_rows, pct(c, g)).alias("cancelled_revenue_percentage"),
    )


def status_share(df: DataFrame) -> DataFrame:
    counts = df.groupBy("status").agg(F.count("*").alias("total_transactions"))
    return counts.select(
        "status",
        "total_transactions",
        pct(_col("total_transactions"), grand(_col("total_transactions"))).alias("status_share_percentage"),
    )


def integrity_split(df: DataFrame) -> DataFrame:
    group = F.when(_col("status").isin(*FLAGGED_STATUSES), F.lit(FLAWED_GROUP)).otherwise(F.lit(PERFECT_GROUP))
    return df.groupBy(group.alias("record_integrity_group")).agg(
        F.count("*").alias("record_count"), round_half_up(F.sum("total"), 2).alias("revenue_share")
    )



def payment_contribution(df: DataFrame) -> DataFrame:
    sums = df.where(_col("total") > 0).groupBy("payment_method").agg(F.sum("total").alias("_s"))
    return sums.select(
        "payment_method",
        round_half_up(_col("_s"), 2).alias("cash_flow_processed"),
        pct(_col("_s"), grand(_col("_s"))).alias("payment_revenue_contribution_pct"),
    )


def gross_revenue(df: DataFrame) -> DataFrame:
    return df.agg(round_half_up(_sum_if(_col("quantity") > 0, _col("total")), 2).alias("gross_revenue"))


def refund_outflow(df: DataFrame) -> DataFrame:
    """|Σtotal| of returned lines: positive and negative encodings of a return cancel out."""
    s = _sum_if(_col("status") == RETURNED, _col("total"))
    return df.agg(F.abs(F.round(s, 2)).cast("double").alias("total_refund_outflow"))


def refund_magnitude(df: DataFrame) -> DataFrame:
    """Σ|total| of returned lines: both encodings of a return add up."""
    s = _sum_if(_col("status") == RETURNED, F.abs(_col("total")))
    return df.agg(round_half_up(s, 2).alias("total_refund_outflow"))


def net_revenue(df: DataFrame) -> DataFrame:
    return df.agg(round_half_up(F.sum("total"), 2).alias("net_revenue"))


def avg_order_value(df: DataFrame) -> DataFrame:
    sel = df.where((_col("total") > 0) & is_valid_sale(_col("status")))
    return sel.agg(ratio(F.sum("total"), F.count("*"), 2).alias("average_order_value"))


def _share_of_rows(cond: Column, alias: str, df: DataFrame) -> DataFrame:
    n = F.count("*")
    return df.agg(F.when(n > 0, pct(F.count_if(cond), n)).alias(alias))


def return_rate(df: DataFrame) -> DataFrame:
    return _share_of_rows(_col("status") == RETURNED, "return_rate_percentage", df)


def hygiene_error_rate(df: DataFrame) -> DataFrame:
    return _share_of_rows(_col("status").isin(DATA_ERROR, INVALID_DATE), "data_hygiene_error_rate", df)


def category_revenue_share(df: DataFrame) -> DataFrame:
    sums = df.where(is_valid_sale(_col("status"))).groupBy("category").agg(F.sum("total").alias("_s"))
    return sums.select(
        "category",
        round_half_up(_col("_s"), 2).alias("category_net_revenue"),
        pct(_col("_s"), grand(_col("_s"))).alias("revenue_share_pct"),
    )


def top_products(df: DataFrame, k: int = 1) -> DataFrame:
    """The ``k`` (category, product) groups with the highest rounded Σtotal; ties by name."""
    sums = df.groupBy("category", "product").agg(F.round(F.sum("total"), 2).alias("_r"))
    return (
        sums.orderBy(F.col("_r").desc(), F.col("category").asc(), F.col("product").asc())
        .limit(k)
        .select("category", "product", _col("_r").cast("double").alias("total_net_revenue"))
    )


def return_drag(df: DataFrame, by: str, by_magnitude: bool) -> DataFrame:
    """Per group: G = Σtotal of non-returned lines, R = returned outflow, and R ÷ G to 4 places.

    With ``by_magnitude`` the outflow adds |total| of each return; otherwise it is the absolute
    value of the signed sum, as the project's script computes it.
    """
    is_ret = _col("status") == RETURNED
    not_ret = ~is_ret | _col("status").isNull()
    g = F.coalesce(_sum_if(not_ret, _col("total")), F.lit(0))
    if by_magnitude:
        r = F.coalesce(_sum_if(is_ret, F.abs(_col("total"))), F.lit(0))
    else:
        r = F.abs(F.coalesce(_sum_if(is_ret, _col("total")), F.lit(0)))
    agg = df.groupBy(by).agg(g.alias("_g"), r.alias("_r"))
    return agg.select(
        by,
        round_half_up(_col("_g"), 2).alias("_G"),
        round_half_up(_col("_r"), 2).alias("_R"),
        ratio(_col("_r"), F.when(_col("_g") != 0, _col("_g")), 4).alias("_ratio"),
    )


def category_return_ratio(df: DataFrame) -> DataFrame:
    d = return_drag(df, "category", by_magnitude=False)
    return d.select(
        "category",
        _col("_G").alias("gross_revenue"),
        _col("_R").alias("return_outflow"),
        _col("_ratio").alias("return_to_revenue_ratio"),
    )


def payment_refund_drag(df: DataFrame) -> DataFrame:
    d = return_drag(df, "payment_method", by_magnitude=False)
    return d.select(
        "payment_method",
        _col("_G").alias("raw_cash_processed"),
        _col("_R").alias("refund_outflow"),
        _col("_ratio").alias("gateway_refund_drag_ratio"),
    )


def category_return_ratio_ex_outliers(df: DataFrame) -> DataFrame:
    d = return_drag(df.where(_col("data_quality_note").isNull()), "category", by_magnitude=True)
    return d.select(
        "category",
        _col("_G").alias("gross_revenue"),
        _col("_R").alias("return_outflow"),
        _col("_ratio").alias("return_to_revenue_ratio"),
    )


def payment_refund_drag_ex_outliers(df: DataFrame) -> DataFrame:
    d = return_drag(df.where(_col("data_quality_note").isNull()), "payment_method", by_magnitude=True)
    return d.select(
        "payment_method",
        _col("_G").alias("raw_cash_processed"),
        _col("_R").alias("refund_outflow"),
        _col("_ratio").alias("gateway_refund_drag_ratio"),
    )


def high_return_products(df: DataFrame, threshold: float = 15.0) -> DataFrame:
    agg = df.groupBy("product", "category").agg(
        F.count("*").alias("total_transactions"),
        F.count_if(_col("status") == RETURNED).alias("return_count"),
    )
    rate = pct(_col("return_count"), _col("total_transactions"))
    return agg.withColumn("product_return_rate_pct", rate).where(
        _col("product_return_rate_pct") > F.lit(threshold)
    )


def inventory_classes(df: DataFrame, volume: int = 20, value: int = 500) -> DataFrame:
    agg = df.where(is_valid_sale(_col("status"))).groupBy("product").agg(
        units(_col("quantity")).alias("total_volume"), F.sum("total").alias("_v")
    )
    hi_vol = _col("total_volume") >= volume
    hi_val = _col("_v") >= value
    label = (
        F.when(hi_vol & hi_val, F.lit(STAR))
        .when(hi_val, F.lit(LUXURY))
        .when(hi_vol, F.lit(COMMODITY))
        .otherwise(F.lit(DEAD_STOCK))
    )
    return agg.select(
        "product",
        as_bigint(_col("total_volume")).alias("total_volume"),
        round_half_up(_col("_v"), 2).alias("total_value"),
        label.alias("inventory_classification"),
    )


def category_volume_vs_revenue(df: DataFrame) -> DataFrame:
    agg = df.where(is_valid_sale(_col("status"))).groupBy("category").agg(
        units(_col("quantity")).alias("units_sold"), F.sum("total").alias("_s")
    )
    return agg.select(
        "category",
        as_bigint(_col("units_sold")).alias("units_sold"),
        pct(_col("units_sold"), grand(_col("units_sold"))).alias("unit_volume_share_pct"),
        round_half_up(_col("_s"), 2).alias("net_revenue_generated"),
        pct(_col("_s"), grand(_col("_s"))).alias("revenue_share_pct"),
    )


def review_queue(df: DataFrame) -> DataFrame:
    return df.where(_col("data_quality_note").isNotNull()).select(
        "id", "product", "category", "price", "quantity", "total", "data_quality_note"
    )


def monthly_net_revenue(df: DataFrame) -> DataFrame:
    """Line counts, net revenue and refunds per month of the order date, undated lines left out.

    ``refund_outflow`` is the signed sum of returned totals without its sign, ``refund_magnitude`` the
    sum of their sizes; both are 0 in a month without returns.
    """
    returned = _col("status") == RETURNED
    none = F.lit(0)
    return (
        df.where(_col("order_date") != F.lit(INVALID_DATE_SENTINEL))
        .groupBy(F.trunc("order_date", "month").alias("order_month"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(returned).alias("returned_lines"),
            round_half_up(F.sum("total"), 2).alias("net_revenue"),
            round_half_up(F.abs(F.coalesce(_sum_if(returned, _col("total")), none)), 2).alias("refund_outflow"),
            round_half_up(F.coalesce(_sum_if(returned, F.abs(_col("total"))), none), 2).alias("refund_magnitude"),
        )
    )


def customer_repeat_rate(df: DataFrame) -> DataFrame:
    """Customers with valid lines, those with two or more orders, and their share in percent.

    Names and order ids are compared in upper case. Whether a customer has two orders shows in the
    least and greatest order id, so no customer's orders are gathered.
    """
    lines = df.where(is_valid_sale(_col("status")) & (_col("customer_name") != "") & (_col("order_id") != ""))
    order = F.upper("order_id")
    each = lines.groupBy(F.upper("customer_name").alias("_name")).agg((F.min(order) < F.max(order)).alias("_again"))
    customers, repeat = F.count("*"), F.count_if("_again")
    return each.agg(customers.alias("customers"), repeat.alias("repeat_customers"), pct(repeat, customers).alias("repeat_rate_percentage"))


def outlier_sensitivity(df: DataFrame, groupings=("category", "payment_method")) -> DataFrame:
    """Return-to-revenue ratio per group with and without price-outlier lines, and its rank.

    One conditional aggregate per grouping (four sums), then ``rank`` over the few group rows.
    """
    is_ret = _col("status") == RETURNED
    not_ret = ~is_ret | _col("status").isNull()
    clean = _col("data_quality_note").isNull()
    parts = []
    for by in groupings:
        agg = df.groupBy(_col(by).alias("group_value")).agg(
            _sum_if(is_ret, F.abs(_col("total"))).alias("_rw"),
            _sum_if(not_ret, _col("total")).alias("_gw"),
            _sum_if(is_ret & clean, F.abs(_col("total"))).alias("_ro"),
            _sum_if(not_ret & clean, _col("total")).alias("_go"),
            F.count_if(clean).alias("_n_clean"),
        )
        with_ratio = agg.select(
            F.lit(by).alias("grouping"),
            "group_value",
            ratio(F.coalesce(_col("_rw"), F.lit(0)), F.when(_col("_gw") != 0, _col("_gw")), 4).alias("ratio_with"),
            F.when(
                _col("_n_clean") > 0,
                ratio(F.coalesce(_col("_ro"), F.lit(0)), F.when(_col("_go") != 0, _col("_go")), 4),
            ).alias("ratio_without"),
        )
        parts.append(with_ratio)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w_with = Window.partitionBy("grouping").orderBy(_col("ratio_with").desc_nulls_last())
    w_without = Window.partitionBy("grouping").orderBy(_col("ratio_without").desc_nulls_last())
    return out.select(
        "grouping",
        "group_value",
        "ratio_with",
        "ratio_without",
        F.rank().over(w_with).alias("rank_with"),
        F.rank().over(w_without).alias("rank_without"),
    )



# Reference SQL (DuckDB) for the KPIs, each over the clean table as the cleaning reference SQL
# restates it (so over views ``order_lines_raw``, ``category_aliases`` and ``category_fallback``).
# Ratios are computed exactly in scaled integers and rounded half away from zero.


def ratio_sql(num: str, den: str, places: int, scale: int = 1) -> str:
    """SQL for ``scale * num / den`` rounded half away from zero to ``places``; null when den is 0."""
    n = f"CAST(({num}) * 10000 AS HUGEINT)"
    d = f"CAST(({den}) * 10000 AS HUGEINT)"
    k = scale * 10**places
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(sign({n}) * sign({d}) * "
        f"((2 * {k} * abs({n}) + abs({d})) // (2 * abs({d}))) AS DOUBLE) / {10**places} END)"
    )


def _amount_sql(x: str) -> str:
    return f"CAST(round({x}, 2) AS DOUBLE)"


def _over_clean(select: str) -> str:
    return f"WITH clean_orders AS (\n{CLEAN_ORDERS_SQL}\n)\n{select}"


_VALID = "status NOT IN ('RETURNED', 'DATA_ERROR', 'INVALID_DATE')"
_RET = "status = 'RETURNED'"
_FLAGGED = "status IN ('DATA_ERROR', 'INVALID_DATE')"

RETURN_RATE_SQL = _over_clean(
    f"SELECT {ratio_sql(f'count_if({_RET})', 'count(*)', 2, 100)} AS return_rate_percentage FROM clean_orders"
)

HYGIENE_ERROR_RATE_SQL = _over_clean(
    f"SELECT {ratio_sql(f'count_if({_FLAGGED})', 'count(*)', 2, 100)} AS data_hygiene_error_rate "
    "FROM clean_orders"
)

AVG_UNIT_PRICE_SQL = _over_clean(
    f"SELECT {ratio_sql('sum(total)', 'sum(quantity)', 2)} AS average_unit_selling_price "
    f"FROM clean_orders WHERE quantity > 0 AND {_VALID}"
)

AVG_BASKET_SIZE_SQL = _over_clean(
    f"SELECT {ratio_sql('sum(quantity)', 'count(*)', 2)} AS average_units_per_transaction "
    f"FROM clean_orders WHERE quantity > 0 AND {_VALID}"
)

AVG_ORDER_VALUE_SQL = _over_clean(
    f"SELECT {ratio_sql('sum(total)', 'count(*)', 2)} AS average_order_value "
    f"FROM clean_orders WHERE total > 0 AND {_VALID}"
)

GROSS_REVENUE_SQL = _over_clean(
    f"SELECT {_amount_sql('sum(total) FILTER (WHERE quantity > 0)')} AS gross_revenue FROM clean_orders"
)

REFUND_OUTFLOW_SQL = _over_clean(
    f"SELECT abs({_amount_sql(f'sum(total) FILTER (WHERE {_RET})')}) AS total_refund_outflow FROM clean_orders"
)

REFUND_MAGNITUDE_SQL = _over_clean(
    f"SELECT {_amount_sql(f'sum(abs(total)) FILTER (WHERE {_RET})')} AS total_refund_outflow FROM clean_orders"
)

NET_REVENUE_SQL = _over_clean(f"SELECT {_amount_sql('sum(total)')} AS net_revenue FROM clean_orders")

CANCELLATION_LEAKAGE_SQL = _over_clean(
    "SELECT CASE WHEN n > 0 THEN " + _amount_sql("c") + " END AS cancelled_revenue_loss,\n"
    "       CASE WHEN n > 0 THEN " + ratio_sql("c", "g", 2, 100) + " END AS cancelled_revenue_percentage\n"
    "FROM (SELECT count(*) AS n,\n"
    "             coalesce(sum(total) FILTER (WHERE status = 'CANCELLED'), 0) AS c,\n"
    "             sum(total) FILTER (WHERE quantity > 0) AS g\n"
    "      FROM clean_orders)"
)

STATUS_SHARE_SQL = _over_clean(
    "SELECT status, n AS total_transactions, "
    + ratio_sql("n", "sum(n) OVER ()", 2, 100)
    + " AS status_share_percentage\n"
    "FROM (SELECT status, count(*) AS n FROM clean_orders GROUP BY status)"
)

INTEGRITY_SPLIT_SQL = _over_clean(
    f"SELECT CASE WHEN {_FLAGGED} THEN 'Repaired/Flawed Records' ELSE 'Perfect Ingestion Records' END\n"
    "         AS record_integrity_group,\n"
    f"       count(*) AS record_count, {_amount_sql('sum(total)')} AS revenue_share\n"
    "FROM clean_orders GROUP BY 1"
)

PAYMENT_CONTRIBUTION_SQL = _over_clean(
    f"SELECT payment_method, {_amount_sql('s')} AS cash_flow_processed,\n"
    f"       {ratio_sql('s', 'sum(s) OVER ()', 2, 100)} AS payment_revenue_contribution_pct\n"
    "FROM (SELECT payment_method, sum(total) AS s FROM clean_orders WHERE total > 0 GROUP BY payment_method)"
)

CATEGORY_REVENUE_SHARE_SQL = _over_clean(
    f"SELECT category, {_amount_sql('s')} AS category_net_revenue,\n"
    f"       {ratio_sql('s', 'sum(s) OVER ()', 2, 100)} AS revenue_share_pct\n"
    f"FROM (SELECT category, sum(total) AS s FROM clean_orders WHERE {_VALID} GROUP BY category)"
)

TOP_PRODUCTS_SQL = _over_clean(
    "SELECT category, product, CAST(t AS DOUBLE) AS total_net_revenue\n"
    "FROM (SELECT category, product, round(sum(total), 2) AS t FROM clean_orders GROUP BY category, product)\n"
    "ORDER BY t DESC, category, product LIMIT 1"
)

REVIEW_QUEUE_SQL = _over_clean(
    "SELECT id, product, category, price, quantity, total, data_quality_note\n"
    "FROM clean_orders WHERE data_quality_note IS NOT NULL"
)


def _return_drag_sql(by: str, names: tuple[str, str, str], magnitude: bool, where: str = "TRUE") -> str:
    r = f"sum(abs(total)) FILTER (WHERE {_RET})" if magnitude else f"abs(sum(total) FILTER (WHERE {_RET}))"
    g_name, r_name, ratio_name = names
    return _over_clean(
        f"SELECT {by}, {_amount_sql('g')} AS {g_name}, {_amount_sql('r')} AS {r_name},\n"
        f"       {ratio_sql('r', 'g', 4)} AS {ratio_name}\n"
        f"FROM (SELECT {by}, coalesce(sum(total) FILTER (WHERE NOT ({_RET})), 0) AS g,\n"
        f"             coalesce({r}, 0) AS r\n"
        f"      FROM clean_orders WHERE {where} GROUP BY {by})"
    )


_CATEGORY_DRAG = ("gross_revenue", "return_outflow", "return_to_revenue_ratio")
_PAYMENT_DRAG = ("raw_cash_processed", "refund_outflow", "gateway_refund_drag_ratio")

CATEGORY_RETURN_RATIO_SQL = _return_drag_sql("category", _CATEGORY_DRAG, magnitude=False)
PAYMENT_REFUND_DRAG_SQL = _return_drag_sql("payment_method", _PAYMENT_DRAG, magnitude=False)
CATEGORY_RETURN_RATIO_EX_OUTLIERS_SQL = _return_drag_sql(
    "category", _CATEGORY_DRAG, magnitude=True, where="data_quality_note IS NULL"
)
PAYMENT_REFUND_DRAG_EX_OUTLIERS_SQL = _return_drag_sql(
    "payment_method", _PAYMENT_DRAG, magnitude=True, where="data_quality_note IS NULL"
)

HIGH_RETURN_PRODUCTS_SQL = _over_clean(
    "SELECT * FROM (\n"
    "  SELECT product, category, count(*) AS total_transactions, count_if(" + _RET + ") AS return_count,\n"
    "         " + ratio_sql(f"count_if({_RET})", "count(*)", 2, 100) + " AS product_return_rate_pct\n"
    "  FROM clean_orders GROUP BY product, category)\n"
    "WHERE product_return_rate_pct > 15.0"
)

INVENTORY_CLASSES_SQL = _over_clean(
    f"SELECT product, v AS total_volume, {_amount_sql('w')} AS total_value,\n"
    "       CASE WHEN v >= 20 AND w >= 500 THEN 'STAR (High Volume / High Value)'\n"
    "            WHEN w >= 500 THEN 'LUXURY (Low Volume / High Value)'\n"
    "            WHEN v >= 20 THEN 'COMMODITY (High Volume / Low Value)'\n"
    "            ELSE 'DEAD STOCK (Low Volume / Low Value)' END AS inventory_classification\n"
    f"FROM (SELECT product, CAST(sum(quantity) AS BIGINT) AS v, sum(total) AS w FROM clean_orders\n"
    f"      WHERE {_VALID} GROUP BY product)"
)

CATEGORY_VOLUME_VS_REVENUE_SQL = _over_clean(
    "SELECT category, u AS units_sold, " + ratio_sql("u", "sum(u) OVER ()", 2, 100) + " AS unit_volume_share_pct,\n"
    f"       {_amount_sql('s')} AS net_revenue_generated,\n"
    "       " + ratio_sql("s", "sum(s) OVER ()", 2, 100) + " AS revenue_share_pct\n"
    "FROM (SELECT category, CAST(sum(quantity) AS BIGINT) AS u, sum(total) AS s FROM clean_orders\n"
    f"      WHERE {_VALID} GROUP BY category)"
)


def _sensitivity_part_sql(by: str) -> str:
    return (
        f"SELECT '{by}' AS grouping, {by} AS group_value,\n"
        f"       sum(abs(total)) FILTER (WHERE {_RET}) AS rw,\n"
        f"       sum(total) FILTER (WHERE NOT ({_RET})) AS gw,\n"
        f"       sum(abs(total)) FILTER (WHERE {_RET} AND data_quality_note IS NULL) AS rc,\n"
        f"       sum(total) FILTER (WHERE NOT ({_RET}) AND data_quality_note IS NULL) AS gc,\n"
        f"       count_if(data_quality_note IS NULL) AS n_clean\n"
        f"FROM clean_orders GROUP BY {by}"
    )


OUTLIER_SENSITIVITY_SQL = _over_clean(
    "SELECT grouping, group_value, ratio_with, ratio_without,\n"
    "       rank() OVER (PARTITION BY grouping ORDER BY ratio_with DESC NULLS LAST) AS rank_with,\n"
    "       rank() OVER (PARTITION BY grouping ORDER BY ratio_without DESC NULLS LAST) AS rank_without\n"
    "FROM (\n"
    "  SELECT grouping, group_value, " + ratio_sql("coalesce(rw, 0)", "gw", 4) + " AS ratio_with,\n"
    "         CASE WHEN n_clean > 0 THEN " + ratio_sql("coalesce(rc, 0)", "gc", 4) + " END AS ratio_without\n"
    "  FROM (" + _sensitivity_part_sql("category") + "\n  UNION ALL\n" + _sensitivity_part_sql("payment_method") + ")\n"
    ")"
)
