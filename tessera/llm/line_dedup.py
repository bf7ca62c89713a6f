"""Removal of lines that many pages of one site repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Up to so many marked lines in all are sent to every executor (8 bytes each).
BROADCAST_LINES = 1_000_000
#: Lines of so many characters are rarely alike by chance.
LONG_LINE = 200
#: Masks that put hashes into different orders, each read from both ends.
ORDERS = (0x0, 0x35A1C96E0F7B24D8, 0x5C3F18B7A2E46D90, 0x6E92D40B57C8F13A)
KEYS = range(2 * len(ORDERS))


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, ratio: float = 0.01, least_pages: int = 3,
                      long_ratio: float = 0.001) -> DataFrame:
    """``(site, lines, frame)`` of ``pages(site, text)``: per site, hashes of the
    lines that more than ``ratio`` of its pages hold (``long_ratio`` for lines
    of at least ``LONG_LINE`` characters), and at least ``least_pages`` of them.

    A page counts once per line however often it repeats it, and pages with
    the same text count as one, so copies alone mark nothing.  Blank lines
    are never marked.  ``frame`` holds the short ones among them that over
    half of the pages hold.  A site has at most ``lines per page / ratio`` marked
    lines, counted for each kind of line.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    marks = F.transform(lines, lambda x: F.struct(
        _line_hash(x).alias("line"), (F.length(F.trim(x)) >= LONG_LINE).alias("long")))
    pages = (pages.select("site", F.xxhash64("text").alias("page"), F.array_distinct(marks).alias("marks"))
             .dropDuplicates(["site", "page"]))
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    counts = (pages.select("site", F.explode("marks").alias("mark"))
              .groupBy("site", "mark.line", "mark.long").agg(F.count("*").alias("n"))
              .filter(F.col("n") >= least_pages))
    least = F.when(F.col("long"), long_ratio).otherwise(ratio)
    return (counts.join(totals, "site").filter(F.col("n") > least * F.col("pages"))
            .groupBy("site").agg(
                F.collect_list("line").alias("lines"),
                F.collect_list(F.when(~F.col("long") & (2 * F.col("n") > F.col("pages")), F.col("line"))).alias("frame")))


def _once(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used
    inside further lambdas."""
    return F.transform(F.array(value), use)[0]


def _rest_keys(marks: Column, lines: Column) -> Column:
    """``(line, keys)`` for each of a page's ``lines`` that is marked.  The
    keys are the extreme hashes of the word pairs in the page's other lines in
    each of ``ORDERS``, so pages that differ in few words share most keys."""
    pairs = lambda w: F.transform(w, lambda x, i: F.xxhash64(x, F.get(w, i + 1)))
    ends = lambda h: F.array(F.array_min(h), F.bitwise_not(F.array_max(h)))
    least = lambda h: F.concat(*[_once(F.transform(h, lambda x: x.bitwiseXOR(F.lit(c))) if c else h, ends)
                                 for c in ORDERS])
    keys = lambda x: _once(_once(F.split(F.trim(x), r"\s+"), pairs), least)
    sketches = F.transform(lines, lambda x: F.struct(_line_hash(x).alias("line"), keys(x).alias("keys")))
    lowest = lambda rows: F.struct(rows.alias("rows"), F.array(*[F.slice(F.array_sort(F.array_distinct(
        F.transform(rows, lambda r: r["keys"][k]))), 1, 2) for k in KEYS]).alias("low"))

    def others(page):
        key = lambda r, k: F.coalesce(F.get(
            page["low"][k], F.when(r["keys"][k] == page["low"][k][0], 1).otherwise(0)), F.lit(0))
        return F.transform(F.filter(page["rows"], lambda r: F.array_contains(marks, r["line"])), lambda r: F.struct(
            r["line"].alias("line"), F.array(*[key(r, k) for k in KEYS]).alias("keys")))

    return _once(_once(sketches, lowest), others)


def frame_lines(pages: DataFrame, marked: DataFrame, least_other: float = 0.4) -> DataFrame:
    """``(site, lines)`` with the lines of ``marked(site, lines, frame)`` that
    are in ``frame``, or whose pages are otherwise different.

    Edited copies of an article repeat its lines too, and their other lines
    are nearly the same.  Such lines are content and are left out here: of
    the pages that hold a line, at least the share ``least_other`` must differ
    from one another in the rest of their text.
    """
    lines = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    open_lines = F.array_except("lines", "frame").alias("lines")
    rest = (pages.join(marked.select("site", open_lines).filter(F.size("lines") > 0), "site")
            .filter(F.exists(lines, lambda x: F.array_contains("lines", _line_hash(x))))
            .select("site", F.xxhash64("text").alias("page"), F.explode(_rest_keys(F.col("lines"), lines)).alias("rest")))
    counts = rest.groupBy("site", "rest.line").agg(
        F.approx_count_distinct("page").alias("pages"),
        *[F.approx_count_distinct(F.col("rest.keys")[k]).alias(f"k{k}") for k in KEYS])
    other = sum(F.col(f"k{k}") - 1 for k in KEYS) / len(KEYS)
    return (counts.filter(other >= least_other * (F.col("pages") - 1)).select("site", "line")
            .unionByName(marked.select("site", F.explode("frame").alias("line")))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def _broadcast_if_few(marked: DataFrame) -> DataFrame:
    marked = marked.checkpoint()
    size = marked.agg(F.sum(F.size("lines"))).first()[0] or 0
    return F.broadcast(marked) if size <= BROADCAST_LINES else marked


def drop_boilerplate(docs: DataFrame, site_col: str = "source", text_col: str = "text",
                     ratio: float = 0.01, least_pages: int = 3,
                     count_col: str | None = "dropped_lines",
                     long_ratio: float = 0.001) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text_col``, and how many
    in ``count_col`` (left out if None; a column of that name is replaced).

    A line goes where more than ``ratio`` of the site's pages hold it, a long
    one already from ``long_ratio``, unless those pages are edited copies of
    one another (see :func:`frame_lines`).  A page without any line of its own
    is no content in a common frame but made of other pages' lines; it stays
    whole, for document deduplication to judge.

    A null text stays null and counts as a page without lines; rows without
    a site form one site.  Other columns are kept, whatever their names.  The
    marked lines are broadcast if there are at most ``BROADCAST_LINES``, else
    joined by site, where adaptive execution splits a large site.
    """
    site = F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site")
    pages = docs.select(site, F.col(text_col).alias("text"))
    often = _broadcast_if_few(boilerplate_lines(pages, ratio, least_pages, long_ratio))
    marked = _broadcast_if_few(frame_lines(pages, often))
    # The row travels as one struct, so its names cannot clash with those used here.
    text = F.col("row")[text_col]
    lines = F.split(text, "\n")
    common = lambda x: F.array_contains("lines", _line_hash(x)) & (F.trim(x) != "")
    joined = docs.select(site, F.struct("*").alias("row")).join(marked, "site", "left").withColumn(
        "kept", F.when(F.col("lines").isNotNull(), F.filter(lines, lambda x: ~common(x))))
    short = F.array_join("kept", "\n")
    cut = F.exists("kept", lambda x: F.trim(x) != "")
    out = {c: F.col("row")[c].alias(c) for c in docs.columns}
    out[text_col] = F.when(cut, short).otherwise(text).alias(text_col)
    if count_col:
        out[count_col] = F.when(cut, F.size(lines) - F.size("kept")).otherwise(0).alias(count_col)
    return joined.select(*out.values())
