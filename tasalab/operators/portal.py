"""Download links found in fetched catalogue pages of a microdata portal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasalab import presets
from tasalab.functions import safe_filename, strip_space

ANCHOR = r"(?is)<a(?:\s[^>]*)?>.*?</a\s*>"
OPEN_TAG = r"(?is)^<a(\s[^>]*)?>"
HREF = r"""(?is)\shref\s*=\s*(?:"([^"]*)"|'([^']*)')"""
TITLE = r"""(?is)\stitle\s*=\s*(?:"([^"]*)"|'([^']*)')"""


def _attr(tag, pattern: str):
    dq, sq = F.regexp_extract(tag, pattern, 1), F.regexp_extract(tag, pattern, 2)
    present = tag.rlike(pattern)
    return F.when(present, F.when(dq != "", dq).otherwise(sq))


def latest_pages(pages: DataFrame) -> DataFrame:
    """One row per page id: the latest fetch (map-side ``max_by``)."""
    return pages.groupBy("page_id").agg(F.max_by("html", "fetched_at").alias("html"))


def anchors(pages: DataFrame) -> DataFrame:
    """Every anchor of each page's latest fetch with its 1-based position, href and label."""
    pg = latest_pages(pages).where(F.col("html").isNotNull())
    a = pg.select("page_id", F.posexplode(F.regexp_extract_all("html", F.lit(ANCHOR), 0)).alias("_i", "_a"))
    a = _once(a, ["page_id", "_i"], tag=F.regexp_extract("_a", OPEN_TAG, 0),
              inner=F.regexp_replace(F.regexp_replace("_a", OPEN_TAG, ""), r"(?is)</a\s*>$", ""))
    a = _once(a, ["page_id", "_i"], text=strip_space(F.regexp_replace("inner", r"(?s)<[^>]*>", "")),
              href=_attr(F.col("tag"), HREF), title=_attr(F.col("tag"), TITLE))
    last = F.regexp_extract(F.coalesce("href", F.lit("")), r"([^/]*)$", 1)
    label = F.when(F.col("text") != "", F.col("text")).when(F.col("title") != "", F.col("title")).otherwise(last)
    return _once(a, [], page_id=F.col("page_id"), posicion=(F.col("_i") + 1).cast("int"), href=F.col("href"),
                 etiqueta=label)


def _once(df: DataFrame, keep: list[str], **columns: Column) -> DataFrame:
    """``df`` with columns that later steps read but don't recompute.

    Plain projections are merged by the optimizer, which copies nested regular
    expressions into every use until the generated code is too long to compile.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def data_links(pages: DataFrame, fragments=presets.LINK_TARGET_FRAGMENTS) -> DataFrame:
    """Anchors whose href names a data file or a download endpoint, with a safe local file name."""
    a = anchors(pages)
    cond = None
    for frag in fragments:
        c = F.col("href").contains(frag)
        cond = c if cond is None else cond | c
    return a.where(cond).withColumn("nombre_archivo", safe_filename(F.col("etiqueta"), F.col("href")))


def module_links(pages: DataFrame, keywords=presets.MODULE_KEYWORDS) -> DataFrame:
    """Data links whose lower-cased label names one of the survey modules to fetch."""
    low = F.lower(F.col("etiqueta"))
    cond = None
    for k in keywords:
        c = low.contains(k)
        cond = c if cond is None else cond | c
    return data_links(pages).where(cond).select("page_id", "posicion", "href", "etiqueta", "nombre_archivo")
