"""URL filters with lists that change over time.

Dated list entries become validity intervals, and each capture is judged by the entries
that were in force when it was fetched, not by today's lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from secondlife.llm.tables import broadcast_if_small


def list_intervals(entries: DataFrame) -> DataFrame:
    """Validity intervals from dated entries (``pattern, verdict, listed_on``).

    A pattern is a host (``example.org``, which covers its subdomains) or a host with a
    leading part of a path (``example.org/shop``).  A verdict ``block`` or ``allow`` holds
    from its date until the pattern's next entry; a null verdict takes the pattern off the
    list.  Of entries of one pattern and day, ``block`` wins over ``allow``, and both over
    null.  Entries without pattern or date are ignored.
    Returns ``pattern, verdict, valid_from, valid_to`` (exclusive; null: still valid).
    """
    by_day = (entries.filter("pattern is not null and listed_on is not null")
              .groupBy(F.lower("pattern").alias("pattern"), "listed_on")
              .agg(F.when(F.max(F.col("verdict") == "block"), "block").when(F.max(F.col("verdict") == "allow"), "allow")
                   .alias("verdict")))
    in_time = Window.partitionBy("pattern").orderBy("listed_on")
    return (by_day.withColumn("before", F.lag("verdict").over(in_time))
            .filter(~F.col("verdict").eqNullSafe(F.col("before")))
            .select("pattern", "verdict", F.col("listed_on").alias("valid_from"),
                    F.lead("listed_on").over(in_time).alias("valid_to"))
            .filter("verdict is not null"))


def url_host(url: Column) -> Column:
    """Lower-case host of a URL, without user, port and final dot; null where there is none."""
    host = F.regexp_extract(F.lower(F.trim(url)), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1)
    return F.nullif(F.regexp_replace(host, r"\.$", ""), F.lit(""))


def url_patterns(url: Column) -> Column:
    """Every list pattern that covers ``url``: its host's suffixes, and the host with each leading part of the path."""
    host = url_host(url)
    labels = F.split(host, r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(F.lower(F.trim(url)), r"^[^/?#]*//[^/?#]*/([^?#]*)", 1)
    parts = F.filter(F.split(path, "/"), lambda p: p != "")
    paths = F.transform(F.filter(F.sequence(F.lit(0), F.size(parts)), lambda i: i > 0),
                        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(parts, F.lit(1), i), "/")))
    return F.when(host.isNotNull(), F.array_distinct(F.concat(hosts, paths)))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` (``url, fetched_on`` and more) with the verdict at fetch time.

    Adds ``host, list_verdict, list_pattern, allowed``.  The longest pattern in force
    decides.  A capture that no entry covers is allowed; so is one without a fetch date or
    with a URL without host, as no entry can cover it.  Existing columns of those names are
    replaced, all others kept.  Each distinct URL and date is looked up once, so repeated captures cost
    nothing.  A list of some million intervals goes to every executor, so that all hosts of one top-level domain needn't meet in one task.
    """
    looked_up = (captures.select("url", "fetched_on").filter("url is not null and fetched_on is not null").distinct()
                 .select("url", "fetched_on", F.explode(url_patterns(F.col("url"))).alias("pattern")))
    in_force = ((F.col("fetched_on") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("fetched_on") < F.col("valid_to"))))
    verdicts = (looked_up.join(broadcast_if_small(list_intervals(entries)), "pattern").filter(in_force).groupBy("url", "fetched_on")
                .agg(F.max(F.struct(F.length("pattern").alias("length"), "pattern", "verdict")).alias("hit"))
                .select(F.col("url").alias("_url"), F.col("fetched_on").alias("_on"), "hit"))
    replaced = {"host", "list_verdict", "list_pattern", "allowed"}
    rows = captures.select(F.struct(*(c for c in captures.columns if c not in replaced)).alias("_row"))
    return (rows.join(verdicts, (F.col("_row.url") == F.col("_url")) & (F.col("_row.fetched_on") == F.col("_on")), "left")
            .select("_row.*", url_host(F.col("_row.url")).alias("host"), F.col("hit.verdict").alias("list_verdict"),
                    F.col("hit.pattern").alias("list_pattern"), F.coalesce(F.col("hit.verdict") != "block", F.lit(True)).alias("allowed")))
