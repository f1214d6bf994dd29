"""Order dates that read both month first and day first, settled by the system that wrote them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.dedup import dedup_by_key
from orderlens.session import staged

DAY_FIRST = "DAY_FIRST"
MONTH_FIRST = "MONTH_FIRST"


def resolve_ambiguous_dates(raw: DataFrame, manifest: DataFrame) -> DataFrame:
    """The date of each line whose text, such as ``05-12-2021``, is a real date in either order.

    A source system writes day first if more of its lines are real dates only that way than only month
    first. Lines of files that the manifest doesn't list have no system and are read month first.
    """
    text = F.translate("order_date", "/", "-")
    systems = manifest.groupBy("batch_id").agg(F.min("source_system").alias("source_system"))
    dates = (
        dedup_by_key(raw)
        .where(text.rlike("^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"))
        .select("id", "batch_id", F.try_to_date(text, "M-d-yyyy").alias("month_first"), F.try_to_date(text, "d-M-yyyy").alias("day_first"))
        .join(systems, "batch_id", "left")
    )
    # Written once: the dates are counted per system first and then read in the order found.
    dates = staged(dates, "two_way_dates")
    only_day_first = F.count_if(F.col("month_first").isNull() & F.col("day_first").isNotNull())
    only_month_first = F.count_if(F.col("day_first").isNull() & F.col("month_first").isNotNull())
    orders = dates.groupBy("source_system").agg(F.when(only_day_first > only_month_first, DAY_FIRST).otherwise(MONTH_FIRST).alias("field_order"))
    field_order = F.coalesce("field_order", F.lit(MONTH_FIRST))
    return (
        dates.where("month_first <> day_first")
        .join(orders.where("source_system is not null"), "source_system", "left")
        .select("id", "source_system", field_order.alias("field_order"), F.when(field_order == DAY_FIRST, F.col("day_first")).otherwise(F.col("month_first")).alias("order_date"))
    )
