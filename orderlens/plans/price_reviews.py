"""Reviewers' decisions on price outliers: settle the reviewed lines, flag anew, release the rest.

Lines leave the review queue only through a decision, so no price that was noted as an outlier reaches a
report unchecked. A correction changes its category's mean, so every run flags all lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions.measures import MONEY, line_amount
from orderlens.operators.categories import outlier_note, price_outlier_eligible
from orderlens.session import staged
from orderlens.sources.tables import write_version

ACCEPT = "ACCEPT"
CORRECT = "CORRECT"
RELEASED = "released"
OPEN = "open"


def settled_decisions(decisions: DataFrame) -> DataFrame:
    """One row per line with a usable decision: ``id``, ``decision`` and ``right_price``.

    A correction needs a price. Repeated rows count once; a line with decisions that contradict each
    other stays undecided.
    """
    usable = (F.col("decision") == ACCEPT) | ((F.col("decision") == CORRECT) & F.col("right_price").isNotNull())
    price = F.when(F.col("decision") == CORRECT, F.col("right_price").cast(MONEY))
    verdict = F.struct("decision", price.alias("right_price"))
    per_line = decisions.where(usable).groupBy("id").agg(F.min(verdict).alias("least"), F.max(verdict).alias("most"))
    return per_line.where(F.col("least").eqNullSafe(F.col("most"))).select("id", "least.decision", "least.right_price")


def apply_price_reviews(clean: DataFrame, decisions: DataFrame) -> DataFrame:
    """The clean lines with reviewed prices, a new outlier note and the ``decision`` taken, if any.

    A corrected line takes the right price and a total that follows it; an accepted line keeps its values.
    Decided lines count in their category's mean but get no note. Statuses stay. Decisions and means are
    written to the work folder first, so that their size is known and lines are not shuffled to meet them.
    """
    corrected = F.col("decision") == CORRECT
    lines = clean.join(staged(settled_decisions(decisions), "price_decisions"), "id", "left").withColumn("price", F.when(corrected, F.col("right_price")).otherwise(F.col("price")))
    lines = lines.withColumn("total", F.when(corrected, line_amount(F.col("quantity"), F.col("price"))).otherwise(F.col("total")))
    eligible = price_outlier_eligible()
    means = lines.groupBy("category").agg(
        F.sum(F.when(eligible, F.col("price"))).cast("decimal(28,4)").alias("price_sum"), F.count_if(eligible).alias("price_lines")
    )
    flagged = lines.join(staged(means, "category_means"), "category", "left").withColumn("data_quality_note", F.when(F.col("decision").isNull(), outlier_note()))
    return flagged.select(*clean.columns, "decision")


def release(reviewed: DataFrame, folder: str) -> DataFrame:
    """Write reviewed lines as a new version in ``folder``, and return it as written.

    Lines without a note go to its part ``review=released``, the others to the open queue ``review=open``;
    both appear together when the write is finished.
    """
    state = F.when(F.col("data_quality_note").isNull(), RELEASED).otherwise(OPEN)
    return write_version(reviewed.withColumn("review", state), folder, "review")
