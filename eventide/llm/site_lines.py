"""Line deduplication by how common a line is within its site.

A line that stands on a large share of a site's pages is part of the site's
frame (menus, notices, footers) and goes from all of them; the same line on
another site may stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import cut_lineage
from eventide.sources import read_table

MAX_RATIO = 0.05
MIN_PAGES = 5
BROADCAST_KEYS = 1_000_000  # 8 MB

# As in a browser, a script or comment that never ends takes the rest of the page.
NOT_TEXT = r"(?is)<(script|style)\b.*?(?:</\1>|\z)|<!--.*?(?:-->|\z)"
LINE_TAGS = r"(?i)</?(?:address|article|aside|br|div|dd|dt|footer|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^<>]*>"
BLANKS = " \t\x0b\f\r"


def page_lines(html: Column) -> Column:
    """The text of an HTML page, a line for each block element; blank lines go.

    Every step takes time in proportion to the page, also if it holds long runs of
    blanks or tags that never close.
    """
    text = F.regexp_replace(html, F.lit(NOT_TEXT), F.lit(""))
    text = F.regexp_replace(text, F.lit(LINE_TAGS), F.lit("\n"))
    text = F.regexp_replace(text, F.lit(r"<[^<>]*>"), F.lit(""))
    lines = F.transform(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.array_join(F.filter(lines, lambda line: line != ""), "\n")


def line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def common_lines(
    pages: DataFrame, site: Column, text: Column, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """Per site, the keys of lines that more than ``max_ratio`` of its pages hold.

    Keys are counted once a page.  A line also needs ``min_pages`` pages, so
    that the few pages of a small site don't count as each other's frame.  A
    site has at most (mean lines a page) / ``max_ratio`` such lines, so the
    lists stay short however large the site is.
    """
    keys = F.array_distinct(F.transform(F.filter(F.split(text, "\n"), lambda x: F.trim(x) != ""), line_key))
    # A null key in each page's list counts the pages themselves.
    with_page = F.concat(F.array(F.lit(None).cast("bigint")), F.coalesce(keys, F.array().cast("array<bigint>")))
    counts = (
        pages.select(site.alias("site"), F.explode(with_page).alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
    )
    # Both sides of the join below read these few rows; the pages are parsed once for them.
    counts = cut_lineage(counts.where(F.col("line").isNull() | (F.col("n") >= min_pages)))
    totals = counts.where("line IS NULL").select(F.col("site").alias("total_site"), F.col("n").alias("total"))
    return (
        counts.where("line IS NOT NULL")
        .join(totals, F.col("site").eqNullSafe(F.col("total_site")))
        .where(F.col("n") > max_ratio * F.col("total"))
        .groupBy("site")
        .agg(F.collect_list("line").alias("lines"))
    )


def drop_common_lines(
    pages: DataFrame,
    site: Column,
    text_col: str = "text",
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove the common lines of each page's site from its text; no row goes.

    Pages without a site count as one site.  A null text stays null, and a
    text of common lines alone becomes empty.  Blank lines stay where they are.
    """
    text = F.col(text_col).cast("string")
    common = common_lines(pages, site, text, max_ratio, min_pages)
    common = cut_lineage(common.select(F.struct("site", "lines").alias("__common")))
    if (common.agg(F.sum(F.size("__common.lines"))).first()[0] or 0) <= BROADCAST_KEYS:
        common = F.broadcast(common)
    joined = pages.withColumn("__site", site).join(
        common, F.col("__site").eqNullSafe(F.col("__common.site")), "left"
    )
    lines = F.split(text, "\n")
    found = F.array_intersect(F.transform(lines, line_key), F.col("__common.lines"))
    joined = joined.withColumn("__found", F.coalesce(found, F.array().cast("array<bigint>")))
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains(F.col("__found"), line_key(x)))
    cleaned = F.when(F.size("__found") > 0, F.array_join(kept, "\n")).otherwise(text)
    return joined.withColumn(text_col, cleaned).drop("__site", "__common", "__found")


def page_text_without_frame(spark: SparkSession, folder: str) -> DataFrame:
    """Text of every web page without its host's common lines, with line counts before and after."""
    pages = read_table(spark, folder, "pages")
    pages = pages.select(
        "page_id",
        F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1)).alias("host"),
        page_lines(F.col("html")).alias("text"),
    ).withColumn("n_lines", F.size(F.split("text", "\n")))
    cleaned = drop_common_lines(pages, F.col("host"))
    return cleaned.withColumn("n_kept", F.size(F.split("text", "\n")))
