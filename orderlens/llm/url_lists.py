"""Filter web captures by dated block lists: what counts is the lists' state when a page was fetched.

Entries of a list say from when on a domain is blocked or allowed. The next entry of the same list
for the same domain ends that, so entries become intervals. A capture is joined to the intervals of
its host and of the host's parent domains that hold at its fetch time, and the closest domain
decides; between lists, blocking wins.

Intervals are cut at the ends of periods, and the join is on domain and period, so the captures of a
host that holds much of a crawl are spread over time. Hosts fetched many times at once are looked up
once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK, ALLOW = "block", "allow"
PERIOD_SECONDS = 30 * 24 * 3600
# The host stands between // and the next /, ? or #, after a user and before a port.
HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#\\]*@)?(\[[^\]/?#]*\]|[^/?#\\:]*)"


def host_of(url: str | Column) -> Column:
    """The host of a URL in lower case, null without one. The URL need not be valid: crawls hold many
    with spaces or ``|`` in the path, or with underscores or other letters in the host."""
    host = F.rtrim(F.trim(F.lower(F.regexp_extract(url, HOST, 1))), F.lit("."))
    return F.when(host != "", host)


def list_intervals(entries: DataFrame) -> DataFrame:
    """``domain``, ``action``, ``since`` and ``until`` (null: still holds) from dated list entries.

    ``entries`` has ``list_name``, ``domain``, ``action`` and ``listed_at``. Of entries of one list,
    domain and time, blocking wins. An action other than block and allow ends the interval before it
    without a new one. Entries without a domain or time are left out.
    """
    domain = F.lower(F.trim(F.col("domain"))).alias("domain")
    known = entries.select("list_name", domain, F.col("action"), F.col("listed_at").alias("since")).where("domain <> '' and since is not null")
    known = known.groupBy("list_name", "domain", "since").agg(F.bool_or(F.col("action") == BLOCK).alias("blocks"), F.bool_or(F.col("action") == ALLOW).alias("allows"))
    following = Window.partitionBy("list_name", "domain").orderBy("since")
    action = F.when(F.col("blocks"), BLOCK).when(F.col("allows"), ALLOW)
    return known.select("domain", action.alias("action"), "since", F.lead("since").over(following).alias("until")).where("action is not null")


def filter_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``blocked`` and, where an entry decided, its ``listed_domain`` and
    ``listed_since``.

    Every row comes back once. A row whose URL has no host, or without a fetch time, is not blocked.
    Columns of these names that ``captures`` has already are replaced.
    """
    added = ["blocked", "listed_domain", "listed_since"]
    rows = captures.drop(*added).withColumns({"_host": host_of(F.col(url_col)), "_at": F.col(time_col).cast("timestamp")})

    period = F.floor(F.unix_timestamp("at") / PERIOD_SECONDS)
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.array_join(F.slice(labels, k, F.size(labels)), "."))
    wanted = rows.where("_host is not null and _at is not null").select(F.col("_host").alias("host"), F.col("_at").alias("at")).distinct()
    wanted = wanted.select("host", "at", period.alias("period"), F.explode(parents).alias("domain"))

    intervals = list_intervals(entries)
    last = F.lit(wanted.agg(F.max("period")).first()[0]).cast("bigint")
    first_period = F.floor(F.unix_timestamp("since") / PERIOD_SECONDS)
    last_period = F.least(last, F.floor(F.unix_timestamp("until") / PERIOD_SECONDS))
    intervals = intervals.where(first_period <= last_period).select("domain", "action", "since", "until", F.explode(F.sequence(first_period, last_period)).alias("period"))

    found = wanted.join(intervals, ["domain", "period"]).where("at >= since and (until is null or at < until)")
    rank = F.struct(F.length("domain"), (F.col("action") == BLOCK), "since")
    decided = found.groupBy("host", "at").agg(F.max_by(F.struct("domain", "action", "since"), rank).alias("entry"))
    joined = rows.join(decided, (F.col("_host") == F.col("host")) & (F.col("_at") == F.col("at")), "left")
    return joined.select(
        *(F.col(f"`{c}`") for c in rows.columns if c not in ("_host", "_at")),
        F.coalesce(F.col("entry.action") == BLOCK, F.lit(False)).alias("blocked"),
        F.col("entry.domain").alias("listed_domain"),
        F.col("entry.since").alias("listed_since"),
    )
