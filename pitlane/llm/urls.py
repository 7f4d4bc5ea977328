"""URL screening against dated block lists, as the lists stood at fetch time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the periods that validity intervals are filed under.
PERIOD = "month"
HOST = r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(\[[^\]/?#]*\]|[^/?#:]+)"
ADDRESS = r"^(\[.*|[0-9]+(\.[0-9]+){3})$"


def host_of(url: Column) -> Column:
    """The lower-case host of a URL, without user, port and closing dot; null if there is
    none. IPv6 addresses keep their brackets."""
    host = F.regexp_extract(F.lower(url), HOST, 1)
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def validity_intervals(listings: DataFrame) -> DataFrame:
    """The periods (list_name, domain, listed_from, listed_until) in which a list held a
    domain, each once.

    Domains lose their outer white space, closing dot and capitals. Periods that end
    before they begin, and entries without a list, domain or start, hold nothing.
    """
    domain = F.lower(F.regexp_replace("domain", r"(?U)^\s+|\.?\s*$", ""))
    rows = listings.select("list_name", domain.alias("domain"), "listed_from", "listed_until")
    lasting = F.col("listed_until").isNull() | (F.col("listed_from") < F.col("listed_until"))
    return rows.dropna(subset=["list_name", "domain", "listed_from"]).where((F.col("domain") != "") & lasting).distinct()


def screen_urls(captures: DataFrame, listings: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``host`` and ``block_lists``: the lists that held the host, or a
    domain above it, when it was fetched. Empty if none did, or if URL or time are null.

    Each interval is filed under every month that it touches, and each host and fetch
    time is looked up in its own month: the join sees neither the whole history of a
    listed domain nor one row for each capture of a busy host. IP addresses match only in
    full. Repeated captures keep their rows; columns with the two new names are replaced.
    """
    captures = captures.drop("block_lists").withColumn("host", host_of(F.col(url_col)))
    keys = captures.select("host", F.col(time_col).alias("at")).dropna().distinct()
    parts = F.split("host", r"\.")
    above = F.transform(parts, lambda _, i: F.array_join(F.slice(parts, i + 1, F.size(parts)), "."))
    above = F.when(F.col("host").rlike(ADDRESS), F.array("host")).otherwise(above)
    asked = keys.select("host", "at", F.date_trunc(PERIOD, "at").alias("period"), F.explode(above).alias("domain"))

    last = F.lit(keys.agg(F.max("at")).first()[0])
    listed = validity_intervals(listings).where(F.col("listed_from") <= last)
    periods = F.sequence(
        F.date_trunc(PERIOD, "listed_from"), F.date_trunc(PERIOD, F.least("listed_until", last)), F.expr(f"interval 1 {PERIOD}")
    )
    in_force = (F.col("listed_from") <= F.col("at")) & (F.col("listed_until").isNull() | (F.col("at") < F.col("listed_until")))
    found = asked.join(listed.withColumn("period", F.explode(periods)), ["domain", "period"]).where(in_force)
    found = found.groupBy(F.col("host").alias("of_host"), F.col("at").alias("of_time")).agg(
        F.array_sort(F.collect_set("list_name")).alias("block_lists")
    )
    joined = captures.join(found, (captures["host"] == F.col("of_host")) & (captures[time_col] == F.col("of_time")), "left")
    lists = F.coalesce("block_lists", F.array().cast("array<string>")).alias("block_lists")
    return joined.select(*(captures[c] for c in captures.columns), lists)


#: What :func:`screen_urls` finds, by comparing every capture with every entry (DuckDB).
URL_SCREENING_SQL = rf"""
WITH c AS (
  SELECT capture_id, fetched_at, nullif(regexp_replace(regexp_extract(lower(url), '{HOST}', 1), '\.$', ''), '') AS host
  FROM page_captures
), b AS (
  SELECT list_name, regexp_replace(lower(trim(domain)), '\.$', '') AS domain, listed_from, listed_until FROM block_listings
)
SELECT c.capture_id, c.host, coalesce(list_sort(list(DISTINCT b.list_name) FILTER (WHERE b.list_name IS NOT NULL)), []) AS block_lists
FROM c LEFT JOIN b ON b.domain <> '' AND b.listed_from <= c.fetched_at AND (b.listed_until IS NULL OR c.fetched_at < b.listed_until)
  AND (c.host = b.domain OR (NOT regexp_matches(c.host, '{ADDRESS}') AND ends_with(c.host, '.' || b.domain)))
GROUP BY c.capture_id, c.host
"""
