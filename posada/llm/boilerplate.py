"""Removes the lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from posada.llm.words import BLANKS, with_results
from posada.session import scratch_folder

# Elements that start a line of their own when a browser shows them.
BLOCK_TAGS = ("address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figcaption|figure|footer|form|h[1-6]|head|"
              "header|hr|li|main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul")


def visible_lines(html: Column) -> Column:
    """The text of an HTML page with a line for each block; markup, scripts,
    styles and comments are left out. NULL stays NULL."""
    bare = F.regexp_replace(html, r"(?is)<!--.*?-->|<script\b.*?</script\s*>|<style\b.*?</style\s*>", "")
    blocks = F.regexp_replace(bare, rf"(?i)</?(?:{BLOCK_TAGS})\b[^>]*>", "\n")
    text = F.regexp_replace(blocks, r"<[^>]*>", "")
    for entity, character in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.regexp_replace(text, r"[ \t]*\n\s*", "\n")


def _keys(text: Column) -> Column:
    """A 64-bit hash of each line without its outer blanks; 0 for blank lines."""
    return F.transform(F.split(text, "\n"), lambda line: F.transform(
        F.array(F.btrim(line, F.lit(BLANKS))), lambda x: F.when(x == "", F.lit(0)).otherwise(F.xxhash64(x)))[0])


def _with_neighbour(keys: Column) -> Column:
    """Each distinct line of a page with the least of its other lines (0 if none)."""
    lines = F.array_sort(F.array_distinct(F.filter(keys, lambda key: key != 0)))
    return F.transform(F.array(lines), lambda x: F.transform(x, lambda line: F.struct(line.alias("line"), F.coalesce(
        F.when(line == F.get(x, F.lit(0)), F.get(x, F.lit(1))).otherwise(F.get(x, F.lit(0))), F.lit(0)).alias("beside"))))[0]


def site_boilerplate(pages: DataFrame, site: str, text: str, max_share: float = 0.05, min_pages: int = 5,
                     copies_once: bool = False) -> DataFrame:
    """Lines that more than ``max_share`` of a site's pages contain, and
    ``min_pages`` of them at least: one row per site with such lines, holding
    their hashes in ``lines``.

    With ``copies_once``, pages that also share the least hash of their other
    lines count as one for a line, so that copies of a whole text don't make all
    of it boilerplate.

    A page counts once for each of its lines. The counts are combined before
    the shuffle, so a site with most of the pages is no burden, and a site has
    fewer such lines than 1 / max_share times the lines of its average page."""
    of_site = pages.select(F.coalesce(F.col(site), F.lit("")).alias("site"), F.col(text).alias("text"))
    if copies_once:
        lines = of_site.select("site", F.inline(_with_neighbour(_keys(F.col("text"))))).distinct()
    else:
        lines = of_site.select("site", F.explode(F.array_distinct(_keys(F.col("text")))).alias("line")).filter("line != 0")
    counts = lines.groupBy("site", "line").count().filter(F.col("count") >= min_pages)
    totals = of_site.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    return (counts.join(totals, "site").filter(F.col("count") > max_share * F.col("pages"))
            .groupBy("site").agg(F.collect_list("line").alias("lines")))


def drop_boilerplate(pages: DataFrame, site: str, text: str, max_share: float = 0.05,
                     min_pages: int = 5, copies_once: bool = False) -> DataFrame:
    """Every row of ``pages`` with the boilerplate lines of its site taken out of
    ``text``, and the number of lines taken out in ``dropped_lines``.

    Lines are compared without their outer blanks; blank lines stay. A NULL text
    stays NULL with 0 dropped lines, a NULL site is a site of its own along with
    the empty name, repeated rows count as pages each, and an empty table gives
    no rows. The few lines per site are written to the session's scratch folder
    first, so that the planner knows their size: it broadcasts them if they are
    small, and otherwise joins by site, where it can split a large site."""
    folder = scratch_folder(pages.sparkSession, "boilerplate")
    site_boilerplate(pages, site, text, max_share, min_pages, copies_once).write.parquet(folder)
    lines = pages.sparkSession.read.schema("site string, lines array<bigint>").parquet(folder)
    packed = pages.select(F.struct("*").alias("row"), F.coalesce(F.col(site), F.lit("")).alias("site"))
    joined = packed.join(lines, "site", "left").select("row", F.coalesce("lines", F.array()).alias("lines"))
    content = F.col(f"row.{text}")
    keyed = joined.select("row", "lines", F.when(F.size("lines") > 0, _keys(content)).alias("keys"))
    hit = F.arrays_overlap("keys", "lines")
    kept = F.expr("filter(split(content, '\\n'), (line, i) -> NOT array_contains(lines, keys[i]))")
    cleaned = (keyed.withColumn("content", content)
               .withColumn("kept", F.when(hit, kept))
               .select("row", F.when(hit, F.array_join("kept", "\n")).otherwise(F.col("content")).alias(text),
                       F.when(hit, F.size("keys") - F.size("kept")).otherwise(0).alias("dropped_lines")))
    names = pages.columns
    return with_results(cleaned, [text, "dropped_lines"]).select(
        *(n for n in names if n.lower() != "dropped_lines"), "dropped_lines")
