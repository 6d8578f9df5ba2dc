"""Boilerplate lines, found by how many of a site's pages carry them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.columns import free_name
from larder.session import stored


#: What may stand at the ends of a line without making it another one.
WHITE_SPACE = " \t\r\v\f\u00a0\u3000"


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line, F.lit(WHITE_SPACE)))


def _line_keys(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), _line_key)


def boilerplate_lines(docs: DataFrame, site: str, text: str, ratio: float, least_pages: int) -> DataFrame:
    """Per site the hashes of lines that more than ``ratio`` of its pages carry: ``site``, ``lines``.

    Pages with the same text count once, so a page's copies do not turn its own lines into
    boilerplate.  A site keeps at most (lines of a mean page / ``ratio``) hashes.
    """
    pages = (
        docs.where(F.col(text).isNotNull())
        .select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), F.array_distinct(_line_keys(F.col(text))).alias("lines"))
        .dropDuplicates(["site", "page"])
    )
    pages = stored(pages.select("site", "lines"), "page-lines")
    totals = pages.groupBy("site").agg(F.count("*").alias("pages"))
    blank = F.xxhash64(F.lit(""))
    counts = pages.select("site", F.explode("lines").alias("line")).where(F.col("line") != blank)
    counts = counts.groupBy("site", "line").agg(F.count("*").alias("with_line")).where(F.col("with_line") >= least_pages)
    frequent = counts.alias("c").join(totals.alias("t"), F.expr("c.site <=> t.site")).where(F.col("with_line") > ratio * F.col("pages"))
    return frequent.groupBy("c.site").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(
    docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.05, least_pages: int = 2
) -> DataFrame:
    """``docs`` with boilerplate lines cut from the text, and ``n_dropped``, how many were cut.

    A line goes if at least ``least_pages`` pages of the site and more than ``ratio`` of them carry
    it, white space at its ends aside.  By default the ratio decides for every line that repeats at all,
    however small the site.

    Pages of a site with exactly the same text count as one page, for the line and for the site.
    Otherwise a page with many copies would make all its own lines boilerplate and end up empty.

    Blank lines stay.  Rows without a site form one site; a null
    text stays null, and a text may end up empty.  Repeated rows each keep a row.  If ``docs`` has a
    column ``n_dropped`` already, the new one gets an underscore.
    """
    found = stored(boilerplate_lines(docs, site, text, ratio, least_pages), "boilerplate")
    key, lines, dropped = free_name(docs, "site_key"), free_name(docs, "site_lines"), free_name(docs, "n_dropped")
    found = found.select(F.col("site").alias(key), F.col("lines").alias(lines))
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.array_contains(lines, _line_key(line)))
    joined = docs.join(found, docs[site].eqNullSafe(found[key]), "left")
    has_lines = F.col(lines).isNotNull() & F.col(text).isNotNull()
    joined = joined.withColumn(key, F.when(has_lines, kept))
    return joined.select(
        *(F.coalesce(F.array_join(key, "\n"), F.col(text)).alias(text) if c == text else F.col(f"`{c}`") for c in docs.columns),
        F.when(has_lines, F.size(F.split(text, "\n")) - F.size(F.col(key))).otherwise(0).alias(dropped),
    )
