"""URL filter that extends a rule list by templates of paths.

Rules judge the urls they fit.  From these, per host, a tree of path templates
is learned: common segments are branches, all others one wildcard, and branches
whose urls are blocked about equally often are merged.  A template is rejected
if nearly all urls with a verdict in it are blocked.
"""

from __future__ import annotations

from collections.abc import Iterable
from math import log, sqrt
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import broadcast_if_few

_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case; empty
    for null and for other texts."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: Column) -> Column:
    """The path from its first slash up to a ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def with_rules(urls: DataFrame, rules: Iterable[tuple[str, str]]) -> DataFrame:
    """``urls`` with the ``rule`` that fits each row of ``(host, path)`` and
    whether it blocks (``blocked``), both null if none fits.

    A rule ``(verdict, "host/path")`` fits its host and all subdomains where
    the url's path starts with the rule's; the longest wins.  Rules are joined
    to the suffixes of distinct hosts, so long lists do not meet every url.
    """
    table = urls.sparkSession.createDataFrame(
        [(r[:r.index("/")], r[r.index("/"):], r, verdict == "block") for verdict, r in rules],
        "suffix string, start string, rule string, blocked boolean")
    names = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(names)),
                           lambda k: F.array_join(F.slice(names, k, F.size(names)), "."))
    by_host = (urls.select("host").distinct().select("host", F.explode(suffixes).alias("suffix"))
               .join(table, "suffix").groupBy("host")
               .agg(F.sort_array(F.collect_list(F.struct(
                   F.length("rule").alias("size"), "rule", "start", "blocked")), asc=False).alias("rules")))
    first = F.get(F.filter("rules", lambda r: F.startswith("path", r["start"])), F.lit(0))
    return (urls.join(broadcast_if_few(by_host), "host", "left")
            .withColumn("found", first).withColumn("rule", F.col("found.rule"))
            .withColumn("blocked", F.col("found.blocked")).drop("rules", "found"))


def merged_branches(branches: DataFrame, doubt: float = 0.05) -> DataFrame:
    """``(host, node, segment, next)``: the template each branch leads to.

    Sorted by their share of blocked urls, neighbouring branches of a node merge
    unless the shares differ by more than Hoeffding's bound allows for.  A
    branch without any verdict resembles none and stays alone.
    """
    bound = sqrt(log(2 / doubt) / 2)
    share = F.try_divide("bad", "judged")
    order = Window.partitionBy("host", "node").orderBy(share.asc_nulls_first(), "segment")
    last, last_share = F.lag("judged").over(order), F.lag(share).over(order)
    apart = (F.col("judged") == 0) | (last == 0) | last.isNull() | (
        share - last_share > bound * (1 / F.sqrt("judged") + 1 / F.sqrt(last)))
    group = F.sum("apart").over(order)
    names = F.sort_array(F.collect_set("segment").over(Window.partitionBy("host", "node", "group")))
    return (branches.withColumn("apart", F.when(apart, 1).otherwise(0)).withColumn("group", group)
            .select("host", "node", "segment",
                    F.concat("node", F.lit("/"), F.array_join(names, "|")).alias("next")))


def path_templates(urls: DataFrame, depth: int = 4, least_share: float = 0.02, least_urls: int = 5) -> DataFrame:
    """``urls`` with the ``template`` of each row of ``(host, path, blocked)``.

    A segment is a branch if it has at least ``least_urls`` urls and the share
    ``least_share`` of its node's, so a node has at most ``1 / least_share``
    branches; all other segments are ``*``.  What follows ``depth`` segments is
    one ``**``.  Each level counts segments over all urls and joins back the
    branches only.
    """
    segments = F.filter(F.split("path", "/"), lambda s: s != "")
    rows = urls.withColumn("template", F.lit(""))
    judged, bad = F.count("blocked").alias("judged"), F.count(F.when(F.col("blocked"), 1)).alias("bad")
    for level in range(depth):
        here = rows.withColumn("segment", F.get(segments, F.lit(level)))
        counts = (here.filter("segment is not null").groupBy("host", F.col("template").alias("node"), "segment")
                  .agg(F.count("*").alias("n"), judged, bad))
        totals = counts.groupBy("host", "node").agg(F.sum("n").alias("all"))
        branches = (counts.filter(F.col("n") >= least_urls).join(totals, ["host", "node"])
                    .filter(F.col("n") >= least_share * F.col("all")))
        steps = broadcast_if_few(merged_branches(branches).withColumnRenamed("node", "template"))
        rows = (here.join(steps, ["host", "template", "segment"], "left")
                .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(
                    F.coalesce("next", F.concat("template", F.lit("/*"))))).drop("segment", "next"))
    deeper = F.size(segments) > depth
    return rows.withColumn("template", F.when(deeper, F.concat("template", F.lit("/**"))).otherwise(F.col("template")))


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], limit: float = 0.9,
                prior: float = 1.0) -> DataFrame:
    """``(page_id, host, path, rule, template, verdict)`` per row of
    ``pages(page_id, url)``.

    The verdict is that of the rule that fits; else ``block`` if the url's
    template is rejected, else ``allow``.  A template is rejected if at least
    ``limit`` of its urls with a rule are blocked, after adding ``prior``
    blocked and as many allowed ones, so little evidence rejects nothing.

    A null url, or one without ``://``, has an empty host and path and is
    allowed.  Repeated rows are judged alike, other columns are ignored, and an
    empty table gives an empty result.
    """
    urls = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    placed = path_templates(with_rules(urls, rules))
    rejected = (placed.filter("blocked is not null").groupBy("host", "template")
                .agg(((F.count(F.when(F.col("blocked"), 1)) + prior) / (F.count("*") + 2 * prior)).alias("bad"))
                .filter(F.col("bad") >= limit).select("host", "template", F.lit(True).alias("rejected")))
    block = F.coalesce("blocked", "rejected", F.lit(False))
    return (placed.join(broadcast_if_few(rejected), ["host", "template"], "left")
            .select("page_id", "host", "path", "rule", "template",
                    F.when(block, "block").otherwise("allow").alias("verdict")))
