"""Mix sources to target weights by weighted sampling without replacement, repeated in epochs.

Each source has a budget of words. As many complete epochs as fit are taken of every document; the
rest of the budget goes to documents in the order of Efraimidis-Spirakis keys (an exponential draw
divided by the document's weight, least first), up to where the running sum of sizes meets it.

The order is found without sorting a source in one task: keys are cut into slices of about equal
rows, the sizes of whole slices are summed, and only the slice in which a budget ends is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.session import staged

WORD = r"[^\x20\x09-\x0D]+"
MOST_EPOCHS = 2
# Rows of a source that one slice of its order holds, about; at most seven times as many (see below).
SLICE_ROWS = 20_000
# Share of symbols at which a document's weight has halved.
SYMBOL_SHARE = 0.1
KEY_BITS = 53


def document_weight(text: Column) -> Column:
    """A quality weight, 0 to 1: texts full of symbols weigh less."""
    kept = F.octet_length(F.translate(text, "#$%&*+/<=>@[]\\^_`{|}~!", ""))
    size = F.greatest(F.octet_length(text), F.lit(1))
    return F.coalesce(F.lit(1.0) / (1 + (1 - kept / size) / SYMBOL_SHARE), F.lit(1.0))


def target_words(sizes: DataFrame, weights: tuple[int, ...], share: float) -> DataFrame:
    """Per source: ``source_size`` and ``target``, the words to take.

    ``sizes`` has ``source`` and ``source_size``. Sources in code-point order, null last, weigh
    ``weights`` in turn and share ``share`` times all words. No target exceeds ``MOST_EPOCHS`` times
    its source; what is cut off is shared again by weight among the others until none exceeds it.

    Sharing again and again ends where every source takes the lesser of its limit and a common level
    times its weight. Sources reach their limits in the order of limit over weight, so the level
    follows from running sums in that order.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    turns = F.array(*(F.lit(float(w)) for w in weights))
    rows = sizes.select("source", "source_size", (F.col("source_size") * float(MOST_EPOCHS)).alias("most"), turns[(place % len(weights)).cast("int")].alias("weight"))
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(filled), F.lit(0.0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    level = left / heavy
    rows = rows.withColumn("level", level).withColumn("open", F.col("level") * F.col("weight") < F.col("most"))
    common = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), F.col("source").isNull(), "source", "level"))).over(everything)["level"]
    return rows.select("source", "source_size", F.coalesce(F.least("most", common * F.col("weight")), "most").alias("target"))


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = 17, draw_col: str | None = None
) -> DataFrame:
    """Per row: ``id_col``, ``size`` (words), ``source_size``, ``target`` and ``taken``.

    ``taken`` is a multiple of ``size``, at most ``MOST_EPOCHS`` times it; in all, a source's taken
    words differ from its target by half a document at most. The draw depends on ``draw_col`` (by
    default the id), the text and ``seed`` alone, so a rerun takes the same documents. A null text has
    size 0, a null source is a source like any other, and equal rows are taken together or not at all
    unless the budget ends between them.
    """
    text = F.col(text_col).cast("string")
    draw = (F.pmod(F.xxhash64(F.lit(seed), draw_col or id_col, text), F.lit(2**KEY_BITS)) + 1) / float(2**KEY_BITS + 1)
    size = F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")
    rows = staged(
        docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"), size.alias("size"), (-F.log(draw) / document_weight(text)).alias("key")), "mixture"
    )
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = target_words(sources.select("source", "source_size"), weights, share)
    plan = sources.select(F.col("source").alias("s"), "n").join(targets, F.col("s").eqNullSafe(F.col("source"))).drop("s")
    plan = staged(plan.select("source", "n", "source_size", "target"), "mixture")

    # Slices of the order. Weights lie between 1/11 and 1, so keys are exponential draws with a mean of 1
    # to 11. Spread as key / (1 + key), no slice then holds more than seven times its even share.
    slices = F.greatest(F.lit(1), F.ceil(F.col("n") / SLICE_ROWS))
    other = plan.withColumnRenamed("source", "s")
    epochs = F.least(F.floor(F.col("target") / F.greatest("source_size", F.lit(1))), F.lit(MOST_EPOCHS))
    placed = rows.join(other, F.col("source").eqNullSafe(F.col("s"))).select(
        "id", "source", "size", "key", "source_size", "target", epochs.alias("epochs"), F.floor(F.col("key") / (1 + F.col("key")) * slices).alias("slice")
    )
    budget = F.col("target") - F.col("epochs") * F.col("source_size")
    totals = placed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(F.col("source").alias("s"), F.col("slice").alias("k"), "slice_size", F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("ahead"))
    placed = placed.join(totals, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k"))).withColumn("budget", budget)
    ends_here = (F.col("ahead") < F.col("budget")) & (F.col("ahead") + F.col("slice_size") > F.col("budget"))

    whole = placed.where(~ends_here).withColumn("more", (F.col("ahead") < F.col("budget")).cast("int"))
    order = Window.partitionBy("source", "slice").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("ahead") + F.coalesce(F.sum("size").over(order), F.lit(0))
    # The document in which the budget ends is taken if more than half of it fits.
    cut = placed.where(ends_here).withColumn("more", (reached + F.col("size") / 2 <= F.col("budget")).cast("int"))
    columns = [F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * (F.col("epochs") + F.col("more"))).cast("bigint").alias("taken"), (F.col("epochs") + F.col("more")).cast("int").alias("copies")]
    return whole.select(*columns).unionAll(cut.select(*columns))
