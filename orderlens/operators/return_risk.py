"""Risk of return for order lines, learned from the older finished lines.

The model is a logistic regression on a few return rates: how often lines of the same product, payment
method and number of units came back. Teaching lines are reduced to counts per combination of these
first, so fitting works on a table that grows with the catalogue and not with the lines. Each half of them
is fitted on the rates of the other half, so that a rate gets no more weight than it has for new lines.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import RETURNED
from orderlens.session import staged

DELIVERED = "DELIVERED"
OPEN_STATUSES = ["PROCESSING", "SHIPPED"]
TEACHING_PERCENT = 80
# A rate counts as if this many further lines had come back at the overall rate.
PRIOR_LINES = 100
# Units from here on count alike.
MANY_UNITS = 10
FACTORS = ["product", "payment_method", "units"]
SLICES = 4096


def nth_smallest(rows: DataFrame, column: str, n: int) -> int:
    """The ``n``-th smallest value (from 1) of a whole-number column, by counting in ever finer slices.

    Each pass brings at most ``SLICES`` counts to the driver, so no task sorts the rows.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while low < high:
        width = (high - low) // SLICES + 1
        part = F.expr(f"(cast({column} as decimal(20,0)) - ({low})) div {width}").alias("part")
        for part, count in sorted(rows.where(F.col(column).between(low, high)).groupBy(part).count().collect()):
            if n <= count:
                break
            n -= count
        low = low + part * width
        high = min(high, low + width - 1)
    return low


def is_teaching(finished: DataFrame) -> Column:
    """Whether a finished line is among the first ``TEACHING_PERCENT`` by ``day``, then ``id``."""
    n = finished.count() * TEACHING_PERCENT // 100
    if n == 0:
        return F.lit(False)
    day = nth_smallest(finished, "day", n)
    earlier = finished.where(F.col("day") < day).count()
    last_id = nth_smallest(finished.where(F.col("day") == day), "id", n - earlier)
    return (F.col("day") < day) | ((F.col("day") == day) & (F.col("id") <= last_id))


def _log_odds(share: Column | float) -> Column:
    share = F.lit(share) if isinstance(share, float) else share
    return F.log(share / (1 - share))


def _with_rates(rows: DataFrame, counts: DataFrame, base: float) -> DataFrame:
    """``rows`` with, for each factor, how far its value moves the log odds of a return; 0 if never seen."""
    for factor in FACTORS:
        rate = (F.sum("returns") + PRIOR_LINES * base) / (F.sum("lines") + PRIOR_LINES)
        rates = counts.groupBy(factor).agg((_log_odds(rate) - _log_odds(base)).alias(f"{factor}_rate"))
        rows = rows.join(rates, factor, "left").fillna(0.0, [f"{factor}_rate"])
    return rows


def return_risk_scores(clean: DataFrame) -> DataFrame:
    """Per open line and per finished line that did not teach: ``id``, ``returned`` and ``return_risk``.

    ``returned`` is null for open lines. A return also shows in the signs of quantity and total, so the
    model sees neither. Without teaching lines the risk is one half, and where all of them ended alike
    it is their share of returns, drawn slightly towards one half.
    """
    lines = clean.where(F.col("status").isin(DELIVERED, RETURNED, *OPEN_STATUSES)).select(
        "id",
        F.unix_date("order_date").alias("day"),
        "product",
        "payment_method",
        F.least(F.abs(F.greatest("quantity", F.lit(-MANY_UNITS))), F.lit(MANY_UNITS)).alias("units"),
        F.when(~F.col("status").isin(*OPEN_STATUSES), F.col("status") == RETURNED).alias("returned"),
    )
    finished = F.col("returned").isNotNull()
    teaches = finished & is_teaching(lines.where(finished))
    counts = staged(
        lines.where(teaches).groupBy(*FACTORS, F.pmod(F.xxhash64("id"), F.lit(2)).alias("half")).agg(F.count("*").alias("lines"), F.count_if("returned").alias("returns")), "return_counts"
    )
    total, returns = counts.agg(F.coalesce(F.sum("lines"), F.lit(0)), F.coalesce(F.sum("returns"), F.lit(0))).first()
    base = (returns + 1) / (total + 2)
    scored = lines.where(~teaches)
    if returns in (0, total):
        return scored.select("id", "returned", F.lit(base).alias("return_risk"))

    rates = [f"{factor}_rate" for factor in FACTORS]
    outcomes = F.explode(F.array(*(F.struct(F.lit(label).alias("label"), n.cast("double").alias("weight")) for label, n in ((1.0, F.col("returns")), (0.0, F.col("lines") - F.col("returns"))))))
    halves = [counts.where(F.col("half") == half) for half in (0, 1)]
    rated = _with_rates(halves[0], halves[1], base).unionByName(_with_rates(halves[1], halves[0], base))
    examples = rated.select(array_to_vector(F.array(*rates)).alias("features"), outcomes.alias("outcome")).select("features", "outcome.*")
    # The penalty weighs as much as one line, which keeps the weights finite on small tables.
    model = LogisticRegression(weightCol="weight", regParam=1 / total, standardization=False).fit(examples.where("weight > 0"))
    odds = sum((F.col(r) * float(w) for r, w in zip(rates, model.coefficients)), F.lit(float(model.intercept)))
    return _with_rates(scored, counts, base).select("id", "returned", (1 / (1 + F.exp(-odds))).alias("return_risk"))
