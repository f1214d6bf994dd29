"""Prices over time: validity intervals per product, and the price in force on a line's date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import DATA_ERROR, FLAGGED_STATUSES, exact_amount


def product_price_history(clean: DataFrame) -> DataFrame:
    """One row per product and longest stretch of days with one price: ``valid_from``, ``valid_to``
    (excluded; null while it lasts), ``price`` and ``line_count``, the lines dated in it.

    A day's price is that of most of its lines, on a tie the higher one; days without lines keep the
    price before them. Lines without a product, flagged lines and price outliers do not count. Lines
    are dealt out once by product and day, and added up there by price, so the windows meet one row per
    product and day, however many lines a product has.
    """
    usable = (F.col("product") != "") & F.col("data_quality_note").isNull() & ~F.col("status").isin(*FLAGGED_STATUSES)
    dealt = clean.where(usable).select("product", "order_date", "price").repartition("product", "order_date")
    prices = dealt.groupBy("product", "order_date", "price").agg(F.count("*").alias("n"))
    days = prices.groupBy("product", "order_date").agg(
        F.max(F.struct("n", "price"))["price"].alias("price"), F.sum("n").alias("line_count")
    )
    by_day = Window.partitionBy("product").orderBy("order_date")
    changed = ~F.lag("price").over(by_day).eqNullSafe(F.col("price"))
    days = days.withColumn("changed", changed.cast("int")).withColumn("stretch", F.sum("changed").over(by_day))
    stretches = days.groupBy("product", "stretch").agg(
        F.min("order_date").alias("valid_from"), F.first("price").alias("price"), F.sum("line_count").alias("line_count")
    )
    next_start = F.lead("valid_from").over(Window.partitionBy("product").orderBy("stretch"))
    return stretches.select("product", "valid_from", next_start.alias("valid_to"), "price", "line_count")


def with_price_in_force(lines: DataFrame, history: DataFrame) -> DataFrame:
    """The lines with ``price_in_force``, the price of their product's interval that holds their date.

    It is null before the first interval and for products without any. The price changes of a product,
    at most one a day, go along with it in one row, so each line meets one row and none is repeated.
    """
    changes = history.groupBy("product").agg(F.collect_list(F.struct("valid_from", "price")).alias("changes"))
    begun = F.filter("changes", lambda change: change["valid_from"] <= F.col("order_date"))
    return lines.join(changes, "product", "left").withColumn("price_in_force", F.array_max(begun)["price"]).drop("changes")


def estimate_missing_prices(clean: DataFrame, history: DataFrame) -> DataFrame:
    """What lines without a usable price are worth at the price in force; negative for returns."""
    lines = clean.where((F.col("status") == DATA_ERROR) & (F.col("price") == 0) & (F.col("quantity") != 0))
    priced = with_price_in_force(lines.select("id", "product", "order_date", "quantity", "total"), history)
    worth = exact_amount(F.col("quantity"), F.col("price_in_force")).cast("decimal(38,4)")
    return priced.select("id", "product", "order_date", "quantity", "total", "price_in_force", worth.alias("estimated_total"))
