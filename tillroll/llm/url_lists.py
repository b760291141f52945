"""Filter of fetched pages by dated URL lists, as the lists stood when each page was fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^[a-zA-Z][a-zA-Z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)"


def validity(entries: DataFrame) -> DataFrame:
    """Intervals (list, domain, since, until) in which a domain is on a list.

    entries: list, domain, listed (true: added, false: taken off) and at.  An entry holds until the next
    one of the same domain and list; until is null for the last.  Of entries at one instant the
    removal counts.  Entries with a null are ignored, and repeated ones change nothing.
    """
    domain = F.lower(F.trim("domain")).alias("domain")
    entries = entries.select("list", domain, "listed", "at").dropna().groupBy("list", "domain", "at").agg(F.min("listed").alias("listed"))
    following = F.lead("at").over(Window.partitionBy("list", "domain").orderBy("at"))
    return entries.withColumn("until", following).where("listed").select("list", "domain", F.col("at").alias("since"), "until")


def domains(url: Column) -> Column:
    """The host of a URL and the domains above it, as `a.b.c`, `b.c` and `c`; an empty list if there is no host."""
    parts = F.split(F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit(".")), r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda i: F.array_join(F.slice(parts, i, F.size(parts)), "."))
    return F.filter(above, lambda d: d != "")


def listed_when_fetched(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Captures (page_id, url, fetched_at) with the lists that named their host, or a domain above it, at that time.

    Returns page_id, url, fetched_at, lists (sorted, empty if none) and allowed.  Captures without a host
    or a time are on no list.  Equal domains are looked up once for each instant, so a host with a
    large share of all captures is no heavier than its different fetch times.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    host = F.lower(F.regexp_extract("url", HOST, 1)).alias("host")
    lookups = captures.where("fetched_at is not null").select(host, "fetched_at").where("host <> ''").distinct()
    each = lookups.select("host", "fetched_at", F.explode(domains(F.concat(F.lit("http://"), "host"))).alias("domain"))
    active = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    on = each.join(validity(entries), "domain").where(active).groupBy("host", "fetched_at").agg(F.array_sort(F.collect_set("list")).alias("lists"))
    found = captures.withColumn("host", host).join(on, ["host", "fetched_at"], "left")
    lists = F.coalesce("lists", F.array().cast("array<string>"))
    return found.select("page_id", "url", "fetched_at", lists.alias("lists"), (F.size(lists) == 0).alias("allowed"))
