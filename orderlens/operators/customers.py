"""Customers over time and under several spellings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.measures import is_valid_sale, pct
from orderlens.operators.components import connected_components
from orderlens.session import staged

# log2 of the buckets of a month's sketch: a standard error below 1%, in 16 KB at most.
SKETCH_BITS = 14
# Names from this length on may differ by one character.
FUZZY_CHARS = 12
# Names up to this length are compared by what is left without one character, longer ones by halves.
SHORT_CHARS = 64


def _customer_months(clean: DataFrame) -> DataFrame:
    """``customer`` (upper case) and ``month`` of each valid line with a customer name."""
    sales = clean.where(is_valid_sale(F.col("status")) & (F.col("customer_name") != ""))
    return sales.select(F.upper("customer_name").alias("customer"), F.trunc("order_date", "month").alias("month"))


# Distinct customers of any range of months ---------------------------------------------------------


def monthly_customer_sketches(clean: DataFrame) -> DataFrame:
    """One row per month with valid lines: ``month`` and ``customers``, a sketch of who bought in it."""
    sketch = F.hll_sketch_agg("customer", F.lit(SKETCH_BITS)).alias("customers")
    return _customer_months(clean).groupBy("month").agg(sketch)


def customers_by_month_range(sketches: DataFrame) -> DataFrame:
    """Distinct customers of each range of months, estimated from the months' sketches alone.

    For each first month, the sketches of the later ones join one running union, so the work grows
    with the ranges, not with the lines or customers behind them.
    """
    starts = sketches.select(F.col("month").alias("from_month"))
    later = starts.join(sketches, F.col("month") >= F.col("from_month"))
    so_far = Window.partitionBy("from_month").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    customers = F.hll_sketch_estimate(F.hll_union_agg("customers").over(so_far))
    return later.select("from_month", F.col("month").alias("to_month"), customers.alias("customers"))


# Retention -----------------------------------------------------------------------------------------


def customer_retention(clean: DataFrame) -> DataFrame:
    """Per month in which customers first bought, and per month since: how many of them bought again.

    Months without buyers are included, up to the latest month of any line. One shuffle brings each
    customer's months together, at most one per calendar month; all else works on counts by month.
    """
    months = _customer_months(clean).groupBy("customer").agg(F.collect_set("month").alias("months"))
    bought = months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    since = F.months_between("month", "cohort_month").cast("int").alias("months_since")
    active = bought.groupBy("cohort_month", "month", since).agg(F.count("*").alias("active_customers"))
    latest = F.max("month").over(Window.partitionBy())
    cohorts = active.withColumn("latest", latest).where("months_since = 0").select(
        "cohort_month",
        F.col("active_customers").alias("cohort_customers"),
        F.explode(F.sequence(F.lit(0), F.months_between("latest", "cohort_month").cast("int"))).alias("months_since"),
    )
    grid = cohorts.join(active.drop("month"), ["cohort_month", "months_since"], "left").fillna(0, ["active_customers"])
    share = pct(F.col("active_customers"), F.col("cohort_customers")).alias("retention_pct")
    return grid.select("cohort_month", "months_since", "cohort_customers", "active_customers", share)


# Spellings -----------------------------------------------------------------------------------------


def _blocking_keys(form: Column) -> Column:
    """Keys of which two names that differ by one character share at least one.

    Short names: what is left when any one character goes, and the name itself. Only names made by one
    change to the same text meet there, so no common first name fills a block. Of longer names, a change
    leaves the first or the last half as it is. Lengths about the limit have keys of both kinds.
    """
    n = F.char_length(form)
    shortened = F.transform(F.sequence(F.lit(1), n), lambda i: F.xxhash64(F.concat(F.substring(form, F.lit(1), i - 1), F.substring(form, i + 1, n))))
    halves = [F.floor((n - less) / 2).cast("int") for less in (0, 1)]
    parts = F.array(*(F.xxhash64(F.lit(side), h, part) for h in halves for side, part in (("first", F.substring(form, F.lit(1), h)), ("last", F.right(form, h)))))
    none = F.array().cast("array<bigint>")
    short = F.when(n <= SHORT_CHARS + 1, F.array_append(shortened, F.xxhash64(form))).otherwise(none)
    return F.array_distinct(F.concat(short, F.when(n >= SHORT_CHARS, parts).otherwise(none)))


def match_customer_spellings(clean: DataFrame) -> DataFrame:
    """Spellings of customers who have two or more, each with the customer's ``main_name``.

    Spellings belong together if they are equal but for case and runs of spaces, or if both have
    ``FUZZY_CHARS`` characters or more and differ by one. Chains count. The main name is the spelling
    of most lines, on a tie the first in code-point order.
    """
    form = F.regexp_replace(F.upper("customer_name"), " +", " ").alias("form")
    names = clean.where("customer_name <> ''").groupBy("customer_name").agg(F.count("*").alias("line_count"))
    names = staged(names.select("customer_name", "line_count", form), "spellings")

    long_forms = names.select("form").distinct().where(F.char_length("form") >= FUZZY_CHARS)
    keyed = long_forms.select(F.explode(_blocking_keys(F.col("form"))).alias("key"), F.col("form").alias("a"))
    pairs = keyed.join(keyed.withColumnRenamed("a", "b"), "key").where("a < b")
    links = pairs.where(F.levenshtein("a", "b", 1) >= 0).select("a", "b").distinct()
    joined = connected_components(links).withColumnRenamed("id", "form")

    customer = F.coalesce("component", "form").alias("customer")
    spellings = names.join(joined, "form", "left").select("customer_name", "line_count", customer)
    main = F.min(F.struct((-F.col("line_count")).alias("n"), "customer_name"))["customer_name"]
    customers = spellings.groupBy("customer").agg(main.alias("main_name"), F.count("*").alias("spelling_count")).where("spelling_count > 1")
    return spellings.join(customers, "customer").select("customer_name", "main_name", "spelling_count", "line_count")
