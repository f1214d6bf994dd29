"""Category repair: alias spellings, one majority category per product, fallback map, price outliers.

All product- and category-level facts are computed as small aggregates (partially aggregated on
the map side, so a product holding a large share of the lines costs one row per task before the
shuffle) and joined back on their key. No join is hinted: Spark's size check decides whether a
lookup is broadcast, and with adaptive execution a skewed join partition is split at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import DATA_ERROR, INVALID_DATE
from orderlens.functions.parsing import is_usable_category
from orderlens.session import staged

UNASSIGNED = "UNASSIGNED"
OUTLIER_NOTE_PREFIX = "PRICE_OUTLIER_REVIEW: price is "
OUTLIER_NOTE_SUFFIX = "x the category average"
OUTLIER_FACTOR = 3


def _lookup(table: DataFrame, key: str, key_name: str, value_name: str) -> DataFrame:
    """One row per key of a lookup table, so that a repeated row adds no lines: of several categories the
    first in code-point order counts."""
    return table.groupBy(F.col(key).alias(key_name)).agg(F.min("category").alias(value_name))


def apply_category_aliases(df: DataFrame, aliases: DataFrame, col: str = "category") -> DataFrame:
    """Replace a category equal to a known alias by the canonical category it stands for."""
    lookup = _lookup(aliases, "alias", "_alias", "_canonical")
    joined = df.join(lookup, F.col(col) == F.col("_alias"), "left")
    return joined.withColumn(col, F.coalesce(F.col("_canonical"), F.col(col))).drop("_alias", "_canonical")


def category_votes(df: DataFrame, key: str = "product", col: str = "category") -> DataFrame:
    """Usable-category line counts per (product, category)."""
    return df.where(is_usable_category(F.col(col))).groupBy(key, col).agg(F.count("*").alias("votes"))


def vote_winners(votes: DataFrame, key: str = "product", col: str = "category") -> DataFrame:
    """Per product: the category on most lines (ties to the first in code-point order), and the
    number of distinct usable categories."""
    order = F.struct((-F.col("votes")).alias("v"), F.col(col).alias("c"))
    return votes.groupBy(key).agg(
        F.min_by(F.col(col), order).alias("winner"),
        F.count("*").alias("category_count"),
    )


def canonicalize_categories(
    df: DataFrame, key: str = "product", col: str = "category", staging: bool = False
) -> DataFrame:
    """Every line of a product takes the product's majority usable category, if it has one.

    With ``staging`` the winners are written to the shared work folder first, so that their size is known
    and the lines are not shuffled to meet a small table.
    """
    winners = vote_winners(category_votes(df, key, col), key, col).select(
        F.col(key).alias("_key"), F.col("winner").alias("_winner")
    )
    if staging:
        winners = staged(winners, "vote_winners", "zstd")
    joined = df.join(winners, F.col(key) == F.col("_key"), "left")
    return joined.withColumn(col, F.coalesce(F.col("_winner"), F.col(col))).drop("_key", "_winner")


def fallback_categories(
    df: DataFrame, mapping: DataFrame, key: str = "product", col: str = "category", default: str = UNASSIGNED
) -> DataFrame:
    """Fill a still unusable category from the product map, else ``UNASSIGNED``."""
    lookup = _lookup(mapping, "product", "_fb_key", "_fb_cat")
    joined = df.join(lookup, F.col(key) == F.col("_fb_key"), "left")
    filled = F.when(
        ~is_usable_category(F.col(col)), F.coalesce(F.col("_fb_cat"), F.lit(default))
    ).otherwise(F.col(col))
    return joined.withColumn(col, filled).drop("_fb_key", "_fb_cat")


def category_conflicts(df: DataFrame, key: str = "product", col: str = "category") -> DataFrame:
    """Products with two or more distinct usable categories, and the category the vote picks."""
    w = vote_winners(category_votes(df, key, col), key, col)
    return w.where(F.col("category_count") > 1).select(
        key, F.col("category_count").cast("bigint"), F.col("winner").alias("canonical_category")
    )


def price_outlier_eligible(status_col: str = "status"):
    return ~F.col(status_col).isin(DATA_ERROR, INVALID_DATE)


def product_facts(lines: DataFrame, aliases: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per product: its final category, and that category's eligible price sum and line count.

    The lines are aggregated once, per product and category as landed. Aliases, the vote, the fallback
    and the category sums all work on that small table, since every line of a product ends in the same
    category: the vote's winner, else the fallback.
    """
    eligible = price_outlier_eligible()
    landed = lines.groupBy("product", "category").agg(
        F.count("*").alias("lines"), F.sum(F.when(eligible, F.col("price"))).alias("price_sum"), F.count_if(eligible).alias("price_lines")
    )
    sums = [F.sum("price_sum").cast("decimal(28,4)").alias("price_sum"), F.sum("price_lines").alias("price_lines")]
    counted = apply_category_aliases(landed, aliases).groupBy("product", "category").agg(F.sum("lines").alias("lines"), *sums)
    votes = F.when(is_usable_category(F.col("category")), F.struct(-F.col("lines"), "category"))
    products = counted.groupBy("product").agg(F.min_by("category", votes).alias("category"), *sums)
    # A window over one row per product, so that the lines are aggregated only once.
    same_category = Window.partitionBy("category")
    return fallback_categories(products, mapping).select(
        "product",
        "category",
        F.sum("price_sum").over(same_category).cast("decimal(28,4)").alias("price_sum"),
        F.sum("price_lines").over(same_category).alias("price_lines"),
    )


def outlier_note(factor: int = OUTLIER_FACTOR) -> Column:
    """The note of a line whose ``price`` exceeds ``factor`` times its category's mean, else null.

    The mean is given as ``price_sum`` over ``price_lines``. The test ``price * n > factor * sum`` and the
    printed ratio are exact: the ratio is ``price * n / sum`` rounded half away from zero to one decimal by
    integral division.
    """
    price_times_lines = F.col("price") * F.col("price_lines").cast("decimal(20,0)")
    is_outlier = price_outlier_eligible() & (price_times_lines > F.col("price_sum") * F.lit(factor))
    tenths = F.expr("(price * cast(price_lines as decimal(20,0)) * 20 + price_sum) div (price_sum * 2)")
    text = F.concat(
        F.lit(OUTLIER_NOTE_PREFIX),
        (tenths.cast("bigint") / F.lit(10)).cast("decimal(20,1)").cast("string"),
        F.lit(OUTLIER_NOTE_SUFFIX),
    )
    return F.when(is_outlier, text)


def finish_categories(lines: DataFrame, facts: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Give each line its product's final category, and note lines priced above ``factor`` times the
    exact mean price of that category. ``facts`` are the ``product_facts`` of the lines.

    The mean is over eligible lines (not DATA_ERROR or INVALID_DATE), the line itself included.
    """
    joined = lines.drop("category").join(facts, "product")
    return joined.withColumn("data_quality_note", outlier_note(factor))
