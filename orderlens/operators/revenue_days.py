"""Days whose revenue is far from what their weekday usually brings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import is_valid_sale

# A day is judged by so many days of its weekday before it; an odd number, so the median is one of them.
USUAL_DAYS = 13
FACTOR = 3


def unusual_revenue_days(clean: DataFrame) -> DataFrame:
    """Days with more than ``FACTOR`` times, or less than that part of, the median revenue of the
    ``USUAL_DAYS`` same weekdays before them.

    Every calendar day from the first to the last with valid lines counts, with 0 where there are none.
    The lines are first added up by day, so the windows meet one row per calendar day.
    """
    money = "decimal(38,4)"
    sales = clean.where(is_valid_sale(F.col("status"))).groupBy("order_date").agg(F.sum("total").cast(money).alias("revenue"))
    span = sales.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last")).where("first is not null")
    days = span.select(F.explode(F.sequence("first", "last")).alias("order_date"))
    days = days.join(sales, "order_date", "left").withColumn("revenue", F.coalesce("revenue", F.lit(0).cast(money)))
    before = Window.partitionBy(F.dayofweek("order_date")).orderBy("order_date").rowsBetween(-USUAL_DAYS, -1)
    days = days.withColumn("before", F.sort_array(F.collect_list("revenue").over(before))).where(F.size("before") == USUAL_DAYS)
    days = days.withColumn("usual_revenue", F.col("before")[USUAL_DAYS // 2])
    direction = F.when(F.col("revenue") > FACTOR * F.col("usual_revenue"), "HIGH").when(FACTOR * F.col("revenue") < F.col("usual_revenue"), "LOW")
    return days.select("order_date", "revenue", "usual_revenue", direction.alias("direction")).where("direction is not null")
