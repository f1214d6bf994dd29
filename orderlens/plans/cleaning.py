"""The cleaning job: landed export lines in, one typed and repaired line per id out.

Plan shape, and why:

1. Parsing and the eight numeric rules are projections on the landed rows: they need no shuffle, and
   typed values are much smaller than the texts they come from.
2. ``first_per_id`` is the only shuffle over all these rows.
3. Category repair and price outliers need facts about the product and its category. They come from
   one small aggregate of the lines, which is joined back once, on the product. It is written first, so
   that its size is known and the lines are not shuffled again to meet a small table.

``orderlens.sources.tables`` keeps the written result, so every KPI scans a pruned Parquet table
instead of re-running the pipeline.
"""

from __future__ import annotations

import hashlib
import inspect
import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import measures, parsing
from orderlens.functions.parsing import parse_order_date_strict
from orderlens.operators import categories as cat
from orderlens.operators import dedup, rules
from orderlens.operators.dedup import dedup_by_key, first_per_id, integer_id
from orderlens.operators.rules import apply_rules, normalize_fields, parse_fields
from orderlens.session import staged
from orderlens.sources.raw import ORDER_FIELDS

CLEAN_COLUMNS = [
    "id",
    "customer_name",
    "order_id",
    "order_date",
    "product",
    "category",
    "quantity",
    "price",
    "payment_method",
    "status",
    "total",
    "data_quality_note",
]


def rules_version(*also) -> str:
    """A digest of the code that decides the values of the clean table, and of the modules ``also``, to
    tell tables built by other rules."""
    modules = [sys.modules[__name__], cat, dedup, measures, parsing, rules, *also]
    return hashlib.sha1("".join(inspect.getsource(m) for m in modules).encode()).hexdigest()[:16]


def repaired_lines(raw: DataFrame, date_parser=parse_order_date_strict, until=None) -> DataFrame:
    """De-duplicated, normalized and parsed lines with the numeric rules applied (up to ``until``).

    Every column here depends only on the line itself, never on other lines, which is what makes
    the incremental merge and the streaming status mix possible.
    """
    return first_per_id(typed_lines(raw, date_parser, until))


def typed_lines(raw: DataFrame, date_parser=parse_order_date_strict, until=None) -> DataFrame:
    """The repaired lines before de-duplication: every landed line counts."""
    return apply_rules(parse_fields(normalize_fields(integer_id(raw)), date_parser), until=until)


def undated_lines(raw: DataFrame) -> DataFrame:
    """The repaired lines with their order dates still as exported, from which ``dated_lines`` makes those
    of any date rule: of the numeric rules only the last one looks at the date."""
    return repaired_lines(raw, date_parser=lambda text: text, until=rules.fix_negative_totals)


def dated_lines(undated: DataFrame, date_parser) -> DataFrame:
    return rules.isolate_invalid_dates(undated.withColumn("order_date", date_parser(F.col("order_date"))))


def clean_orders(
    raw: DataFrame,
    aliases: DataFrame,
    fallback: DataFrame,
    date_parser=parse_order_date_strict,
    staging: bool = False,
) -> DataFrame:
    """The clean order-line table. ``date_parser`` picks the order-date rule.

    With ``staging`` the repaired lines are written to the shared work folder first
    and the category steps read them back: the product vote, the fallback and the category price
    means all need the repaired lines, and without the staged copy each of them would re-run the
    dedup shuffle over the raw rows. Without ``staging`` the result is one lazy plan.
    """
    lines = repaired_lines(raw, date_parser)
    if staging:
        lines = staged(lines.drop(*ORDER_FIELDS), "repaired_lines", "zstd")
    return finish_categories(lines, aliases, fallback, staging)


def finish_categories(lines: DataFrame, aliases: DataFrame, fallback: DataFrame, staging: bool = False) -> DataFrame:
    """Category repair and price-outlier notes over repaired lines; returns the clean columns.

    With ``staging`` the facts about the products are written to the shared work folder first.
    """
    facts = cat.product_facts(lines, aliases, fallback)
    if staging:
        facts = staged(facts, "product_facts", "zstd")
    return cat.finish_categories(lines, facts).select(*CLEAN_COLUMNS)


def category_input(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per kept id: product and category, normalized and with aliases applied (before the vote)."""
    kept = normalize_fields(dedup_by_key(raw)).select("id", "product", "category")
    return cat.apply_category_aliases(kept, aliases)


# Reference SQL (DuckDB) for the clean table, over views ``order_lines_raw``, ``category_aliases``
# and ``category_fallback``. It restates the pipeline step by step as CTEs; the tests compare it
# with the Spark job, and the KPI reference SQL builds on it.
CLEANING_STAGES_SQL = r"""
WITH raw AS (
  SELECT coalesce(id, '') AS id_text, coalesce(customer_name, '') AS customer_name,
         coalesce(order_id, '') AS order_id, coalesce(order_date, '') AS order_date,
         coalesce(product, '') AS product, coalesce(category, '') AS category,
         coalesce(quantity, '') AS quantity, coalesce(price, '') AS price,
         coalesce(payment_method, '') AS payment_method, coalesce(status, '') AS status,
         coalesce(total, '') AS total, batch_id, line_no
  FROM order_lines_raw
), keyed AS (
  SELECT *, coalesce(try_cast(regexp_extract(id_text, '^ *([+-]?[0-9]+)', 1) AS BIGINT), 0) AS id
  FROM raw
), kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY batch_id, line_no) AS rn FROM keyed
  ) WHERE rn = 1
), parsed AS (
  SELECT id,
         trim(customer_name, ' ') AS customer_name,
         trim(order_id, ' ') AS order_id,
         upper(replace(trim(product, ' '), 'ß', 'SS')) AS product,
         upper(replace(trim(category, ' '), 'ß', 'SS')) AS category,
         upper(replace(trim(payment_method, ' '), 'ß', 'SS')) AS payment_method,
         upper(replace(trim(status, ' '), 'ß', 'SS')) AS status,
         CASE
           WHEN regexp_matches(order_date, '[A-Za-z]') THEN NULL
           WHEN substr(replace(order_date, '/', '-'), 5, 1) = '-' THEN
             CASE WHEN regexp_full_match(replace(order_date, '/', '-'), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_cast(replace(order_date, '/', '-') AS DATE) END
           WHEN length(order_date) >= 5
                AND substr(replace(order_date, '/', '-'), length(order_date) - 4, 1) = '-' THEN
             CASE WHEN regexp_full_match(replace(order_date, '/', '-'), '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}')
                  THEN try_cast(
                    split_part(replace(order_date, '/', '-'), '-', 3) || '-' ||
                    lpad(split_part(replace(order_date, '/', '-'), '-', 1), 2, '0') || '-' ||
                    lpad(split_part(replace(order_date, '/', '-'), '-', 2), 2, '0') AS DATE) END
         END AS order_date,
         CASE WHEN NOT regexp_matches(trim(quantity, ' '), '[A-Za-z]')
                   AND regexp_matches(replace(trim(quantity, ' '), '-', ''), '^[0-9]')
              THEN coalesce(try_cast(regexp_extract(quantity, '^ *([+-]?[0-9]+)', 1) AS BIGINT), 0)
         END AS quantity,
         CASE WHEN regexp_matches(replace(trim(replace(replace(price, '$', ''), ',', ''), ' '), '-', ''), '^[0-9]')
              THEN coalesce(try_cast(regexp_extract(replace(replace(price, '$', ''), ',', ''),
                     '^ *([+-]?[0-9]+\.?[0-9]*(?:[eE][+-]?[0-9]+)?)', 1) AS DECIMAL(18, 4)), 0)
         END AS price,
         coalesce(try_cast(regexp_extract(total,
           '^ *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DECIMAL(18, 4)), 0) AS total
  FROM kept
), filled AS (
  SELECT * REPLACE (coalesce(quantity, 0) AS quantity, coalesce(price, CAST(0 AS DECIMAL(18, 4))) AS price)
  FROM parsed
), positive AS (
  SELECT * REPLACE (abs(price) AS price) FROM filled
), returns AS (
  SELECT * REPLACE (
    CASE WHEN quantity < 0 THEN coalesce(try_cast(quantity * price AS DECIMAL(18, 4)), 0) ELSE total END AS total,
    CASE WHEN quantity < 0 THEN 'RETURNED' ELSE status END AS status)
  FROM positive
), flagged AS (
  SELECT * REPLACE (CASE WHEN quantity = 0 OR price = 0 THEN 'DATA_ERROR' ELSE status END AS status)
  FROM returns
), reconciled AS (
  SELECT * REPLACE (
    CASE WHEN quantity > 0 AND price > 0 AND abs(total - quantity * price) > 0.01
         THEN coalesce(try_cast(quantity * price AS DECIMAL(18, 4)), 0) ELSE total END AS total)
  FROM flagged
), nonneg AS (
  SELECT * REPLACE (
    CASE WHEN total < 0 AND quantity > 0 THEN coalesce(try_cast(quantity * price AS DECIMAL(18, 4)), 0) ELSE total END AS total)
  FROM reconciled
), dated AS (
  SELECT * REPLACE (
    coalesce(order_date, DATE '1970-01-01') AS order_date,
    CASE WHEN order_date IS NULL THEN 'INVALID_DATE' ELSE status END AS status)
  FROM nonneg
), aliased AS (
  SELECT d.* REPLACE (coalesce(a.category, d.category) AS category)
  FROM dated d LEFT JOIN category_aliases a ON d.category = a.alias
), votes AS (
  SELECT product, category, count(*) AS n
  FROM aliased WHERE trim(category, ' ') <> '' AND category <> 'NAN'
  GROUP BY product, category
), winners AS (
  SELECT product, category AS winner FROM (
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY n DESC, category) AS rk FROM votes
  ) WHERE rk = 1
), voted AS (
  SELECT a.* REPLACE (coalesce(w.winner, a.category) AS category)
  FROM aliased a LEFT JOIN winners w ON a.product = w.product
), categorized AS (
  SELECT v.* REPLACE (
    CASE WHEN trim(v.category, ' ') = '' OR v.category = 'NAN' THEN coalesce(f.category, 'UNASSIGNED')
         ELSE v.category END AS category)
  FROM voted v LEFT JOIN category_fallback f ON v.product = f.product
), means AS (
  SELECT category, CAST(sum(price) * 10000 AS HUGEINT) AS s, count(*) AS n
  FROM categorized WHERE status NOT IN ('DATA_ERROR', 'INVALID_DATE')
  GROUP BY category
), noted AS (
  SELECT c.*,
         CASE WHEN c.status NOT IN ('DATA_ERROR', 'INVALID_DATE')
                   AND CAST(c.price * 10000 AS HUGEINT) * m.n > 3 * m.s
              THEN 'PRICE_OUTLIER_REVIEW: price is '
                   || CAST((CAST(c.price * 10000 AS HUGEINT) * m.n * 20 + m.s) // (m.s * 2) // 10 AS VARCHAR)
                   || '.'
                   || CAST((CAST(c.price * 10000 AS HUGEINT) * m.n * 20 + m.s) // (m.s * 2) % 10 AS VARCHAR)
                   || 'x the category average'
         END AS data_quality_note
  FROM categorized c LEFT JOIN means m ON c.category = m.category
)
"""

CLEAN_ORDERS_SQL = CLEANING_STAGES_SQL + """SELECT id, customer_name, order_id, order_date, product, category, quantity,
       CAST(price AS DECIMAL(18, 4)) AS price, payment_method, status,
       CAST(total AS DECIMAL(18, 4)) AS total, data_quality_note
FROM noted
"""


_LINE_STATE_SQL = "id, order_date, quantity, price, total, status"


def _stage_sql(columns: str, stage: str) -> str:
    return CLEANING_STAGES_SQL + f"SELECT {columns} FROM {stage}\n"


# Reference SQL for each step of the pipeline on its own: the state the clean table has after it.
NORMALIZE_FIELDS_SQL = _stage_sql("id, customer_name, order_id, product, category, payment_method, status", "parsed")
PARSE_ORDER_DATES_SQL = _stage_sql("id, order_date", "parsed")
PARSE_QUANTITY_SQL = _stage_sql("id, quantity", "parsed")
PARSE_PRICE_SQL = _stage_sql("id, price", "parsed")
PARSE_TOTAL_SQL = _stage_sql("id, total", "parsed")
FILL_MISSING_NUMBERS_SQL = _stage_sql(_LINE_STATE_SQL, "filled")
FIX_NEGATIVE_PRICES_SQL = _stage_sql(_LINE_STATE_SQL, "positive")
UNIFY_RETURNS_SQL = _stage_sql(_LINE_STATE_SQL, "returns")
FLAG_DATA_ERRORS_SQL = _stage_sql(_LINE_STATE_SQL, "flagged")
# After zero-filling no total is missing, so filling missing totals leaves the flagged state as is.
FILL_MISSING_TOTALS_SQL = _stage_sql(_LINE_STATE_SQL, "flagged")
RECONCILE_TOTALS_SQL = _stage_sql(_LINE_STATE_SQL, "reconciled")
FIX_NEGATIVE_TOTALS_SQL = _stage_sql(_LINE_STATE_SQL, "nonneg")
ISOLATE_INVALID_DATES_SQL = _stage_sql(_LINE_STATE_SQL, "dated")
APPLY_CATEGORY_ALIASES_SQL = _stage_sql("id, product, category", "aliased")
CANONICALIZE_CATEGORIES_SQL = _stage_sql("id, product, category", "voted")
FALLBACK_CATEGORIES_SQL = _stage_sql("id, product, category", "categorized")
FLAG_PRICE_OUTLIERS_SQL = _stage_sql("id, category, price, status, data_quality_note", "noted")

# Products with two or more distinct usable categories (after aliases) and the vote's winner.
CATEGORY_CONFLICTS_SQL = CLEANING_STAGES_SQL + """SELECT v.product, count(*) AS category_count,
       any_value(w.winner) AS canonical_category
FROM votes v JOIN winners w ON v.product = w.product
GROUP BY v.product
HAVING count(*) > 1
"""
