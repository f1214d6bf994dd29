"""A log of every value that the cleaning rules change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators import categories as cat
from orderlens.operators.dedup import first_per_id, integer_id
from orderlens.operators.rules import LINE_STATE, NUMERIC_RULES, normalize_fields, parse_fields
from orderlens.session import staged
from orderlens.sources.raw import ORDER_FIELDS

STATE_FIELDS = [field for field in LINE_STATE if field != "id"]


def _change(step: int, rule: str, field: str, old: Column, new: Column) -> Column:
    """The log entry of a field, or null if it kept its value."""
    entry = F.struct(
        F.lit(step).alias("step"), F.lit(field).alias("field"), F.lit(rule).alias("rule"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value")
    )
    return F.when(~old.eqNullSafe(new), entry)


def repair_log(raw: DataFrame, aliases: DataFrame, fallback: DataFrame) -> DataFrame:
    """One row per line, rule and field that the rule changed, with the old and the new value as text.

    Steps count the rules in the order in which cleaning applies them, the numeric ones first and then
    the three for categories. They start from the parsed values: trimming and parsing are no repairs.
    """
    # Parsed before the shuffle that drops copies: it then carries values, and no text of other fields.
    parsed = parse_fields(normalize_fields(integer_id(raw)))
    lines = first_per_id(parsed.select(*LINE_STATE, "product", "category", *ORDER_FIELDS)).drop(*ORDER_FIELDS)
    changes = []
    for step, rule in enumerate(NUMERIC_RULES, start=1):
        before = f"before_{step}"
        lines = rule(lines.withColumn(before, F.struct(*STATE_FIELDS))).withColumn(f"after_{step}", F.struct(*STATE_FIELDS))
        changes += [_change(step, rule.__name__, f, F.col(f"{before}.{f}"), F.col(f"after_{step}.{f}")) for f in STATE_FIELDS]
    # Written once: the category of a line also depends on the other lines of its product.
    lines = staged(lines.select("id", "product", "category", F.array_compact(F.array(*changes)).alias("changes")), "repair_log")

    aliased = cat.apply_category_aliases(lines.withColumn("landed", F.col("category")), aliases)
    voted = cat.canonicalize_categories(aliased.withColumn("aliased", F.col("category")), staging=True)
    filled = cat.fallback_categories(voted.withColumn("voted", F.col("category")), fallback)
    rules = [("apply_category_aliases", "landed", "aliased"), ("canonicalize_categories", "aliased", "voted"), ("fallback_categories", "voted", "category")]
    more = [_change(step, rule, "category", F.col(old), F.col(new)) for step, (rule, old, new) in enumerate(rules, start=len(NUMERIC_RULES) + 1)]
    every = F.concat("changes", F.array_compact(F.array(*more)))
    return filled.select("id", F.explode(every).alias("change")).select("id", "change.step", "change.field", "change.rule", "change.old_value", "change.new_value")
