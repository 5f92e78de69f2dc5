"""Judge captured URLs by the filter lists that were in force when they were fetched.

List entries are dated: a domain is added to a list, perhaps removed, perhaps added again.
They become intervals during which the domain is listed. A capture is blocked when, at
the time of its fetch, its host or a parent domain was on a list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column | str) -> Column:
    """The lower-case host of a URL without user, port and final dot; null if it has none."""
    url = F.col(url) if isinstance(url, str) else url
    host = F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:@]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def domains_of(host: Column) -> Column:
    """The host itself and each parent domain, down to the last label."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``list_name, domain, since, until`` from ``entries(list_name, domain, dated, listed)``.

    An entry holds from ``dated`` until the next entry of its list and domain; ``until`` is
    null while it still does. Entries that repeat the state before them change nothing. Of
    entries with the same date, one that lists wins. Entries without a date or domain
    are left out; a null ``list_name`` is a list like any other.
    """
    entries = entries.filter("dated is not null and domain is not null").select("list_name", F.lower("domain").alias("domain"), "dated", F.coalesce("listed", F.lit(False)).alias("listed"))
    states = entries.groupBy("list_name", "domain", "dated").agg(F.max("listed").alias("listed"))
    order = Window.partitionBy("list_name", "domain").orderBy("dated")
    changed = ~F.col("listed").eqNullSafe(F.lag("listed").over(order))
    changes = states.withColumn("changed", changed).filter("changed")
    spans = changes.withColumn("until", F.lead("dated").over(order)).filter("listed")
    return spans.select("list_name", "domain", F.col("dated").alias("since"), "until")


def filter_captures(captures: DataFrame, entries: DataFrame, id_col: str = "page_id") -> DataFrame:
    """``id_col, url, fetched_at, host, blocked, lists`` for every row of ``captures``.

    ``lists`` names, in order, the lists that held the host or a parent domain at
    ``fetched_at``. A capture without a host or a time is not blocked. Repeated captures
    stay and are judged alike. Each (host, time) is judged once, so a host with very many
    captures meets the lists only as often as it was fetched at different times, and a
    domain's intervals arrive in one array, so no row is multiplied by them.
    """
    named = captures.select(F.col(id_col), "url", "fetched_at", url_host("url").alias("host"))
    fetches = named.select("host", "fetched_at").filter("host is not null and fetched_at is not null").distinct()
    listed = validity_intervals(entries).groupBy("domain").agg(F.collect_list(F.struct("since", "until", F.coalesce("list_name", F.lit("")).alias("name"))).alias("spans"))
    asked = fetches.withColumn("domain", F.explode(domains_of(F.col("host"))))
    in_force = F.filter("spans", lambda s: (s["since"] <= F.col("fetched_at")) & (s["until"].isNull() | (F.col("fetched_at") < s["until"])))
    hits = asked.join(listed, "domain").select("host", "fetched_at", F.explode(F.transform(in_force, lambda s: s["name"])).alias("name"))
    judged = hits.groupBy("host", "fetched_at").agg(F.array_sort(F.collect_set("name")).alias("lists"))
    out = named.join(judged, ["host", "fetched_at"], "left")
    return out.select(id_col, "url", "fetched_at", "host", F.col("lists").isNotNull().alias("blocked"), F.coalesce("lists", F.array().cast("array<string>")).alias("lists"))
