"""Figures per order, and the returns that later quality flags hide."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import FLAGGED_STATUSES, RETURNED, grand, is_valid_sale, pct, round_half_up
from orderlens.operators.dedup import dedup_by_key
from orderlens.operators.rules import apply_rules, normalize_fields, parse_fields

AMOUNT_SUM = "decimal(38,4)"


def build_order_table(lines: DataFrame) -> DataFrame:
    """One row per order: what its first line says about it, and sums over all its lines.

    ``lines`` is the clean table; lines without an order id belong to no order. Order ids are compared
    in upper case. Customer, date and payment method are those of the line with the lowest id.
    ``net_total`` covers every line, ``valid_total`` only those that are neither returned nor flawed.
    """
    status, total = F.col("status"), F.col("total")
    named = lines.where("order_id <> ''").withColumn("order_id", F.upper("order_id"))
    orders = named.groupBy("order_id").agg(
        F.min_by(F.struct("customer_name", "order_date", "payment_method"), "id").alias("first"),
        F.count("*").alias("line_count"),
        F.sum(F.col("quantity").cast("decimal(28,0)")).alias("units"),
        F.sum(total).cast(AMOUNT_SUM).alias("net_total"),
        F.coalesce(F.sum(F.when(is_valid_sale(status), total)), F.lit(0)).cast(AMOUNT_SUM).alias("valid_total"),
        F.count_if(status == RETURNED).alias("returned_lines"),
        F.count_if(status.isin(FLAGGED_STATUSES)).alias("flawed_lines"),
    )
    return orders.select("order_id", "first.*", "line_count", "units", "net_total", "valid_total", "returned_lines", "flawed_lines")


def hidden_returns(raw: DataFrame) -> DataFrame:
    """Lines that came in as returns, by the status that cleaning gives them in the end.

    A line is a return if its quantity is negative or its own status says so. A later flag, such as an
    unreadable date, replaces that status, and the return figures then miss the line. Status and total
    depend on nothing but the line itself, so one pass over the raw lines gives both states.
    """
    kept = normalize_fields(dedup_by_key(raw)).withColumn("said_returned", F.col("status") == RETURNED)
    returns = apply_rules(parse_fields(kept)).where("said_returned or quantity < 0")
    found = returns.groupBy("status").agg(F.count("*").alias("return_lines"), F.sum(F.abs("total")).alias("amount"))
    return found.select(
        "status",
        "return_lines",
        pct(F.col("return_lines"), grand(F.col("return_lines"))).alias("return_share_pct"),
        round_half_up(F.col("amount"), 2).alias("refund_magnitude"),
    )
