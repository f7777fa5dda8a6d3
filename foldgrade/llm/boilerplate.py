"""Drop lines that a site repeats on many of its pages.

A line is boilerplate on a site when the pages that contain it, divided by all
pages of the site, exceed a ratio.  Lines are counted per site by hash, with
partial sums before the shuffle, and only the hashes of boilerplate lines
travel back to the pages, as one array for each site.  As each of them is on
more than `ratio` of the site's pages, a site has fewer than (lines of its
average page / ratio) of them, however many pages it has.  A site with more than
a thousandth of all pages is dealt out over several tasks, each with its own copy
of that array.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from foldgrade.llm.documents import table
from foldgrade.llm.urls import with_host_and_path
from foldgrade.session import stored

RATIO = 0.1
LEAST_PAGES = 2
PARTS = 1000
BLOCKS = (r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|html|li|main|nav|ol|p|"
          r"pre|section|table|td|th|title|tr|ul)\b[^>]*>")
HIDDEN = r"(?is)<(?:!--.*?--|script\b.*?</script\s*|style\b.*?</style\s*)>"
LINE_ENDS = r"[\n\x0B\f\r\x85\u2028\u2029]+"
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")]


def html_lines(html: Column) -> Column:
    """The visible lines of a page: text between block elements, trimmed, without empty ones."""
    text = F.regexp_replace(F.coalesce(html, F.lit("")), HIDDEN, "")
    text = F.regexp_replace(F.regexp_replace(text, BLOCKS, "\n"), "<[^>]*>", "")
    for entity, character in ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(character))
    return F.filter(F.transform(F.split(text, LINE_ENDS), lambda line: F.trim(line)), lambda line: line != "")


def without_boilerplate(pages: DataFrame, ratio: float = RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """page_id, site, n_lines, n_dropped and the remaining text of every page.

    Reads page_id, site and lines (array of string).  A line is dropped where
    it is on more than `ratio` of its site's pages and on `least_pages` pages at
    least, so that a site's only page keeps its text.  Every row is a page, repeated
    ones too; null lines count as none, and pages without a site form one site."""
    pages = pages.select("page_id", F.coalesce("site", F.lit("")).alias("site"), F.coalesce("lines", F.array().cast("array<string>")).alias("lines"))
    pages = stored(pages, "page-lines")
    hashes = F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))
    found = pages.select("site", F.explode(hashes).alias("line"))
    totals = stored(pages.groupBy("site").agg(F.count("*").alias("pages")), "site-pages")
    part_pages = -(-(totals.agg(F.sum("pages")).first()[0] or 1) // PARTS)
    # Fewer than a thousand sites have several parts, so this table may be broadcast at any size of the input.
    large = totals.where(F.col("pages") > part_pages).select("site", F.ceil(F.col("pages") / part_pages).alias("parts"))
    repeated = (found.groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= least_pages)
                .join(totals, "site").where(F.col("n") > ratio * F.col("pages"))
                .groupBy("site", "pages").agg(F.collect_list("line").alias("repeated"))
                .select("site", "repeated", F.explode(F.sequence(F.lit(0), F.ceil(F.col("pages") / part_pages) - 1)).alias("part")))
    part = F.pmod(F.xxhash64("page_id", "lines"), F.coalesce("parts", F.lit(1)))
    # Each page looks its lines up among those of its own that are boilerplate; the outer transform finds these once a page.
    dropped = F.array_intersect(hashes, F.coalesce("repeated", F.array().cast("array<bigint>")))
    kept = F.transform(F.array(dropped), lambda own: F.filter("lines", lambda line: ~F.array_contains(own, F.xxhash64(line))))[0]
    return (pages.join(F.broadcast(large), "site", "left").withColumn("part", part).join(repeated, ["site", "part"], "left")
            .select("page_id", "site", F.size("lines").alias("n_lines"), kept.alias("kept"))
            .select("page_id", "site", "n_lines", (F.col("n_lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text")))


def pages_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove each host's boilerplate lines from its pages."""
    pages = table(spark, tables_dir, "pages")
    hosts = with_host_and_path(pages.select("page_id", "url", "html"), "html")
    return without_boilerplate(hosts.select("page_id", F.col("host").alias("site"), html_lines(F.col("html")).alias("lines")))
