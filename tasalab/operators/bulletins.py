"""Indicators from decoded bulletin pages.

Input rows are pages ``(path, page, text, tables, landed_at)``.  The only
shuffle is one aggregation by path that keeps, for the path's latest landing,
the first five pages with their text and tables (a bounded amount per file).
Prose cue phrases, table rows and the period are then read from that one row
with JVM-side regex and higher-order array functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasalab import presets
from tasalab.functions import last_segment, month_number, month_start

RANGES = presets.RATE_RANGES
TD, TO, TGP = "tasa_desocupacion", "tasa_ocupacion", "tasa_global_participacion"


def _cue_regex(cue: str) -> str:
    """Java regex of a cue phrase: case-insensitive (Unicode), 'ó' or 'o', one or more whitespace per space."""
    body = cue.replace("ó", "[oó]").rstrip(" ").replace(" ", r"\s+")
    return rf"(?iU){body}\s+({presets.RATE_NUMBER})"


def domain_of(path) -> Column:
    """Folder after 'boletines/' (NULL when absent)."""
    d = F.regexp_extract(F.col(path) if isinstance(path, str) else path, r"boletines/([^/]+)/", 1)
    return F.when(d != "", d)


def is_pdf(path) -> Column:
    return F.lower(last_segment(path)).endswith(".pdf")


def bulletin_period(path) -> list[Column]:
    """Columns fuente_archivo, anio, mes, valido from the file name."""
    name = last_segment(path)
    m3 = F.regexp_extract(name, presets.BULLETIN_NAME, 1)
    yr = F.regexp_extract(name, presets.BULLETIN_NAME, 2)
    mes = F.when(name.rlike(presets.BULLETIN_NAME), month_number(F.lower(m3)))
    valid = mes.isNotNull()
    return [name.alias("fuente_archivo"), F.when(valid, yr.cast("int")).alias("anio"),
            F.when(valid, mes).cast("int").alias("mes"), F.coalesce(valid, F.lit(False)).alias("valido")]


def bulletin_periods(pages: DataFrame) -> DataFrame:
    """Month and year of each distinct path, read from its file name."""
    return pages.select("path").distinct().select("path", *bulletin_period(F.col("path")))


def leading_pages(pages: DataFrame, n_pages: int = 5) -> DataFrame:
    """One row per path: its latest landing's pages 0..n-1 (a repeated page once), in page order.

    Two partial aggregates do the work, so a path landed many times never
    gathers its landings in one task: the latest landing per path, and per
    (path, page) of the leading pages the page of its own latest landing.  The
    two path-sized results are joined and a page is kept only when its landing
    is the path's latest.  Paths whose latest landing has no leading page get
    an empty list.

    Columns: path, ``_pages`` ARRAY<STRUCT<page, text, tables>>.
    """
    latest = pages.groupBy("path").agg(F.max("landed_at").alias("_latest"))
    lead = (pages.where(F.col("page").between(0, n_pages - 1))
            .groupBy("path", "page")
            .agg(F.max_by(F.struct(F.coalesce("text", F.lit("")).alias("text"), "tables"), "landed_at").alias("_v"),
                 F.max("landed_at").alias("_t")))
    kept = (lead.join(latest, "path").where(F.col("_t") == F.col("_latest"))
            .groupBy("path")
            .agg(F.array_sort(F.collect_list(F.struct("page", "_v.text", "_v.tables"))).alias("_pages")))
    empty = F.array().cast(kept.schema["_pages"].dataType)
    return (latest.join(kept, "path", "left")
            .select("path", F.coalesce(F.col("_pages"), empty).alias("_pages")))


def leading_text(lead: DataFrame) -> DataFrame:
    """The leading pages' texts joined by newlines, and how many were joined."""
    return lead.select("path", F.array_join(F.transform("_pages", lambda p: p["text"]), "\n").alias("texto"),
                       F.size("_pages").cast("int").alias("n_paginas"))


def _read_number(c: Column) -> Column:
    """A matched figure with comma or point as the decimal mark; NULL when nothing matched."""
    return F.when(c != "", F.translate(c, ",", ".").try_cast("double"))


def prose_values(texto: Column, cues: dict | None = None, ranges: dict | None = None) -> Column:
    """Struct of the three rates found after their cue phrases; all NULL unless all match and lie in range."""
    cues = cues or presets.PROSE_CUES
    ranges = ranges or RANGES

    def figures(text: Column) -> Column:
        return F.struct(*[F.regexp_extract(text, _cue_regex(cues[k]), 2 if "|" in cues[k] else 1).alias(k) for k in (TD, TO, TGP)])

    # arrays of one item: each step reads the result of the one before, which Spark would else repeat for every use
    found = F.transform(F.transform(F.array(texto), figures), lambda v: F.struct(*[_read_number(v[k]).alias(k) for k in (TD, TO, TGP)]))
    return F.try_element_at(F.filter(found, lambda v: reduce(and_, [v[k].between(*ranges[k]) for k in (TD, TO, TGP)])), F.lit(1))


def prose_indicators(lead: DataFrame) -> DataFrame:
    """Rates read from the running text of the leading pages."""
    txt = leading_text(lead)
    return txt.select("path", prose_values(F.col("texto")).alias("_v")).select(
        "path", F.col(f"_v.{TD}").alias(TD), F.col(f"_v.{TO}").alias(TO), F.col(f"_v.{TGP}").alias(TGP))


def table_values(pages_col: Column, ranges: dict | None = None, label: str = presets.TABLE_TOTAL_LABEL) -> Column:
    """Struct of the rates of the first national-total table row with a number in every range, or NULL."""
    ranges = ranges or RANGES
    rows = F.flatten(F.transform(pages_col, lambda p: F.flatten(p["tables"])))
    texts = F.transform(rows, lambda r: F.array_join(F.filter(r, lambda c: c.isNotNull() & (c != "")), " "))

    def numbers(t: Column) -> Column:
        return F.transform(F.regexp_extract_all(t, F.lit(presets.RATE_NUMBER), 0),
                           lambda x: F.translate(x, ",", ".").cast("double"))

    def first_in(nums: Column, key: str) -> Column:
        lo, hi = ranges[key]
        return F.try_element_at(F.filter(nums, lambda x: x.between(lo, hi)), F.lit(1))

    totals = F.transform(F.filter(texts, lambda t: t.rlike(f"(?iU){label}")), numbers)
    rates = F.transform(totals, lambda nums: F.struct(*[first_in(nums, k).alias(k) for k in (TD, TO, TGP)]))
    good = F.filter(rates, lambda c: c[TD].isNotNull() & c[TO].isNotNull() & c[TGP].isNotNull())
    first = F.transform(F.slice(good, 1, 1), lambda c: F.struct(c[TD].alias(TD), c[TO].alias(TO), c[TGP].alias(TGP),
                                                                (c[TO] == c[TGP]).alias("misma_cifra")))
    return F.try_element_at(first, F.lit(1))


def table_indicators(lead: DataFrame) -> DataFrame:
    """Rates from the national total row of the leading pages' tables; paths without one give no row."""
    return (lead.select("path", table_values(F.col("_pages")).alias("_v")).where(F.col("_v").isNotNull())
            .select("path", F.col(f"_v.{TD}").alias(TD), F.col(f"_v.{TO}").alias(TO), F.col(f"_v.{TGP}").alias(TGP),
                    F.col("_v.misma_cifra").alias("misma_cifra")))


def parse_bulletins(lead: DataFrame) -> DataFrame:
    """Per path: period, prose record, table record, and the chosen record with its method.

    Columns: path, domain, fuente_archivo, anio, mes, valido, es_pdf, _prose, _table, metodo and the rates.
    """
    texto = F.array_join(F.transform("_pages", lambda p: p["text"]), "\n")
    found = F.struct(domain_of("path").alias("domain"), *bulletin_period(F.col("path")), is_pdf(F.col("path")).alias("es_pdf"),
                     prose_values(texto).alias("_prose"), table_values(F.col("_pages")).alias("_table"))
    # inline holds back later filters, which would else parse each text once more and the path of every single page
    df = lead.select("path", F.inline(F.array(found)))
    has_prose = F.col("_prose").isNotNull()
    metodo = F.when(has_prose, "texto").when(F.col("_table").isNotNull(), "tabla")
    rates = [F.when(has_prose, F.col(f"_prose.{k}")).otherwise(F.col(f"_table.{k}")).alias(k) for k in (TD, TO, TGP)]
    return df.select("*", metodo.alias("metodo"), *rates)


def accepted_bulletins(parsed: DataFrame) -> DataFrame:
    """Accepted bulletins as records (no annual change yet)."""
    return (parsed.where(F.col("es_pdf") & F.col("valido") & F.col("metodo").isNotNull())
            .select("domain", "fuente_archivo", month_start("anio", "mes").alias("fecha"), "anio", "mes",
                    TD, TO, TGP, "metodo", "path"))


def with_annual_change(records: DataFrame, keys: Sequence[str] = ("domain",)) -> DataFrame:
    """TD minus the TD 12 rows earlier within the domain (rows by anio, mes, file name), rounded to 2."""
    w = Window.partitionBy(*keys).orderBy("anio", "mes", "fuente_archivo")
    return records.withColumn("variacion_anual_td", F.round(F.col(TD) - F.lag(TD, 12).over(w), 2))


def bulletins_to_series(pages: DataFrame) -> DataFrame:
    """One TD, TO and TGP record per accepted bulletin with its method and row-based annual change."""
    parsed = parse_bulletins(leading_pages(pages))
    return with_annual_change(accepted_bulletins(parsed)).select(
        "domain", "fuente_archivo", "fecha", "anio", "mes", TD, TO, TGP, "metodo", "variacion_anual_td")


def rejected_bulletins(parsed: DataFrame) -> DataFrame:
    """PDF paths that gave no record: 'nombre' for an invalid name, else 'sin_datos'."""
    return (parsed.where(F.col("es_pdf") & (~F.col("valido") | F.col("metodo").isNull()))
            .select("path", "fuente_archivo", F.when(~F.col("valido"), "nombre").otherwise("sin_datos").alias("motivo")))


def missing_bulletins(pages: DataFrame, first: str = "2022-01-01", last: str = "2026-02-01") -> DataFrame:
    """Expected monthly bulletin per domain from ``first`` to ``last``, marked present or missing.

    A month is present when the domain has a validly named path for it.  The
    present months are gathered per domain as a set (bounded by the calendar).
    """
    per = bulletin_periods(pages).select(domain_of("path").alias("domain"), "anio", "mes", "valido")
    have = (per.groupBy("domain")
            .agg(F.collect_set(F.when(F.col("valido"), F.col("anio") * 100 + F.col("mes"))).alias("_have")))
    months = have.select("domain", "_have", F.explode(F.sequence(F.to_date(F.lit(first)), F.to_date(F.lit(last)),
                                                                 F.expr("INTERVAL 1 MONTH"))).alias("fecha"))
    abbrev = F.element_at(F.array(*[F.lit(m) for m in presets.MONTH_ABBREVIATIONS]), F.month("fecha"))
    return months.select(
        "domain", "fecha",
        F.concat(F.lit("bol-GEIH-"), abbrev, F.year("fecha").cast("string"), F.lit(".pdf")).alias("archivo_esperado"),
        F.array_contains("_have", F.year("fecha") * 100 + F.month("fecha")).alias("presente"))


def series_report(series: DataFrame, rejected: DataFrame) -> DataFrame:
    """Accepted and rejected counts with the first and last month, as one row."""
    acc = series.agg(F.count(F.lit(1)).alias("aceptados"), F.min("fecha").alias("primer_mes"),
                     F.max("fecha").alias("ultimo_mes"))
    rej = rejected.agg(F.count(F.lit(1)).alias("rechazados"))
    return acc.withColumn("_k", F.lit(1)).join(rej.withColumn("_k", F.lit(1)), "_k").drop("_k")
