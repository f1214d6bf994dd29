"""Products that customers buy together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import is_valid_sale
from orderlens.session import staged


def products_bought_together(clean: DataFrame, least_orders: int = 5) -> DataFrame:
    """Pairs of products in ``least_orders`` common orders or more, with their ``lift``: how many times
    more often they meet than by chance.

    A product counts once per order. Products in fewer orders than that can be in no pair and are left
    out first. Orders of any size count in full: pairs come from a join on the order, whose larger
    orders adaptive execution splits among tasks, and are added up before they are shuffled.
    """
    sales = clean.where(is_valid_sale(F.col("status")) & (F.col("order_id") != "") & (F.col("product") != ""))
    items = staged(sales.select(F.upper("order_id").alias("order"), "product").distinct(), "order_products")
    order_count = items.agg(F.count_distinct("order")).first()[0]
    sold = items.groupBy("product").agg(F.count("*").alias("orders")).where(F.col("orders") >= least_orders)
    # Written first, so that its size is known and the items are not shuffled to meet a small table.
    sold = staged(sold, "sold_products", "zstd")
    frequent = items.join(sold.select("product"), "product", "left_semi")
    pairs = frequent.withColumnRenamed("product", "product_a").join(frequent.withColumnRenamed("product", "product_b"), "order")
    pairs = pairs.where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    pairs = pairs.where(F.col("orders_together") >= least_orders)
    for side in "ab":
        pairs = pairs.join(sold.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together") * F.lit(float(order_count)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return pairs.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))
