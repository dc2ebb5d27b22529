"""Jobs over landed bulletin pages (table ``bulletin_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasalab.functions import in_calendar, month_start, period_id
from tasalab.operators import bulletins as bt
from tasalab.operators import forecasting as fc
from tasalab.operators import regional as rg
from tasalab.operators import workbooks as wb
from tasalab.operators.joins import staged
from tasalab.plans.common import table, work_folder
from tasalab.sources.sinks import write_json

PAGE_COLUMNS = ["path", "page", "text", "tables", "landed_at"]
RATES = ["tasa_desocupacion", "tasa_ocupacion", "tasa_global_participacion"]


def pages(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "bulletin_pages", *PAGE_COLUMNS)


def bulletin_periods(spark: SparkSession, root: str) -> DataFrame:
    """Month and year of each landed bulletin from its file name."""
    return bt.bulletin_periods(table(spark, root, "bulletin_pages", "path"))


def bulletin_leading_text(spark: SparkSession, root: str) -> DataFrame:
    """First five pages of each bulletin's latest landing, joined in page order."""
    return bt.leading_text(bt.leading_pages(pages(spark, root)))


def prose_indicators(spark: SparkSession, root: str) -> DataFrame:
    """TD, TO and TGP from the running text by cue phrases and range checks."""
    return bt.prose_indicators(bt.leading_pages(pages(spark, root)))


def table_indicators(spark: SparkSession, root: str) -> DataFrame:
    """TD, TO and TGP from the national total row of the leading pages' tables."""
    return bt.table_indicators(bt.leading_pages(pages(spark, root)))


def bulletins_to_series(spark: SparkSession, root: str) -> DataFrame:
    """One record per accepted bulletin with its method and annual change."""
    return bt.bulletins_to_series(pages(spark, root))


def rejected_bulletins(spark: SparkSession, root: str) -> DataFrame:
    """PDF bulletins that gave no record, with the reason."""
    return bt.rejected_bulletins(bt.parse_bulletins(bt.leading_pages(pages(spark, root))))


def missing_bulletins(spark: SparkSession, root: str) -> DataFrame:
    """Expected monthly bulletins 2022-01 to 2026-02 per domain, present or missing."""
    return bt.missing_bulletins(table(spark, root, "bulletin_pages", "path"))


def run_bulletin_parse(spark: SparkSession, root: str, out: str | None = None, run_ts=None) -> dict:
    """Parse all bulletins once and write the series (partitioned by domain), the reject log and a summary.

    Returns the output folders.  The parsed pages are persisted so the series,
    rejects and summary come from one parse.  The reject log is one JSON line
    per rejected bulletin, so it never becomes a single huge record.
    """
    out = out or work_folder(spark, "boletines")
    ts = F.lit(run_ts).cast("timestamp") if run_ts is not None else F.current_timestamp()
    parsed = bt.parse_bulletins(bt.leading_pages(pages(spark, root))).persist()
    series = bt.with_annual_change(bt.accepted_bulletins(parsed)).drop("path")
    rejected = bt.rejected_bulletins(parsed)
    series.write.partitionBy("domain").parquet(f"{out}/serie_temporal")
    write_json(rejected.select("path", "fuente_archivo", "motivo", ts.alias("generado")),
               f"{out}/boletines_sin_datos")
    write_json(bt.series_report(series, rejected), f"{out}/resumen")
    parsed.unpersist()
    return {"serie_temporal": f"{out}/serie_temporal", "rechazos": f"{out}/boletines_sin_datos",
            "resumen": f"{out}/resumen"}


def indicator_fact_rows(series: DataFrame) -> DataFrame:
    """Labour-fact rows of the bulletin series: one per domain and month, smallest file name winning."""
    rows = series.withColumn("id_periodo", period_id("anio", "mes").cast("int")).where(in_calendar("id_periodo"))
    value = F.struct(*RATES, "variacion_anual_td")
    best = rows.groupBy("domain", "id_periodo").agg(F.min_by(value, F.col("fuente_archivo")).alias("_v"))
    return best.select("domain", "id_periodo", F.lit("Total").alias("sexo"), F.lit("Total").alias("grupo_edad"),
                       F.lit("Total").alias("zona"), "_v.*", F.lit("DANE_BOLETIN").alias("fuente"))


def load_indicator_fact(spark: SparkSession, root: str) -> DataFrame:
    """The bulletin series as national-total labour-fact rows per domain and month."""
    return indicator_fact_rows(bulletins_to_series(spark, root))


def national_series(spark: SparkSession, root: str) -> DataFrame:
    """Total-row TD by month per domain, read back from the labour fact."""
    return series_from_fact(load_indicator_fact(spark, root))


def series_from_fact(fact: DataFrame) -> DataFrame:
    rows = fact.where((F.col("sexo") == "Total") & (F.col("zona") == "Total") & F.col("tasa_desocupacion").isNotNull())
    return rows.select("domain", month_start(F.floor(F.col("id_periodo") / 100), F.pmod("id_periodo", F.lit(100)))
                       .alias("ds"), F.col("tasa_desocupacion").alias("y"))


def monthly_series_by_domain(spark: SparkSession, root: str) -> DataFrame:
    """The rates of each domain and month with the bulletin they come from, for time-series charts."""
    rows = bulletins_to_series(spark, root).where(in_calendar(period_id("anio", "mes").cast("int")))
    best = rows.groupBy("domain", "anio", "mes").agg(
        F.min_by(F.struct(*RATES), "fuente_archivo").alias("_v"), F.min("fuente_archivo").alias("fuente_archivo"))
    return best.select("domain", month_start("anio", "mes").alias("fecha"), F.col("anio").cast("int").alias("anio"),
                       F.col("mes").cast("int").alias("mes"), "_v.*", "fuente_archivo")


def bulletins_to_fetch(spark: SparkSession, root: str) -> DataFrame:
    """Present and missing months per domain, with the files still to download, oldest first."""
    gap = F.when(~F.col("presente"), F.struct("fecha", "archivo_esperado"))
    return missing_bulletins(spark, root).groupBy("domain").agg(
        F.count_if("presente").alias("presentes"), F.count_if(~F.col("presente")).alias("faltantes"),
        F.array_sort(F.collect_list(gap))["archivo_esperado"].alias("por_descargar"))


def forecast_vs_actual(spark: SparkSession, root: str) -> DataFrame:
    """Error of every six-month forecast per domain once its months are published."""
    return fc.forecast_vs_actual(staged(national_series(spark, root), "serie"), ["domain"], "ds", "y")


def _regional_bulletins(spark: SparkSession, root: str) -> DataFrame:
    return rg.bulletins_with_tables(table(spark, root, "regional_bulletins", "path", "page", "tables", "landed_at"))


def regional_bulletins_to_series(spark: SparkSession, root: str) -> DataFrame:
    """Monthly TD, TO and TGP per region and area from the tables of regional bulletins."""
    return rg.regional_series(rg.regional_rates(_regional_bulletins(spark, root)))


def regional_bulletins_without_rates(spark: SparkSession, root: str) -> DataFrame:
    """Regional bulletins that gave no figures, with the reason."""
    bulletins = _regional_bulletins(spark, root)
    return rg.bulletins_without_rates(bulletins, rg.regional_rates(bulletins))


def city_labour_profile(spark: SparkSession, root: str) -> DataFrame:
    """Unemployment next to informality for each city and year, ranked within the year."""
    cells = table(spark, root, "workbook_cells", "file", "sheet", "row", "col", "value")
    return rg.city_labour_profile(regional_bulletins_to_series(spark, root), wb.informality_fact(cells),
                                  table(spark, root, "cities"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).

BULLETIN_PERIODS_SQL = """
WITH paths AS (SELECT DISTINCT path FROM bulletin_pages),
named AS (
    SELECT path, string_split(path, '/')[-1] AS fuente_archivo,
           regexp_extract(string_split(path, '/')[-1], '^(?i)bol-geih-([a-z]{3})([0-9]{4})\\.pdf', 1) AS mmm,
           regexp_extract(string_split(path, '/')[-1], '^(?i)bol-geih-([a-z]{3})([0-9]{4})\\.pdf', 2) AS yyyy
    FROM paths
),
coded AS (
    SELECT *, list_position(['ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'sep', 'oct', 'nov', 'dic'],
                            lower(mmm)) AS m
    FROM named
)
SELECT path, fuente_archivo,
       CASE WHEN m IS NOT NULL AND m > 0 THEN CAST(yyyy AS INTEGER) END AS anio,
       CASE WHEN m IS NOT NULL AND m > 0 THEN CAST(m AS INTEGER) END AS mes,
       coalesce(m > 0, false) AS valido
FROM coded
"""

BULLETIN_LEADING_TEXT_SQL = """
WITH latest AS (SELECT path, max(landed_at) AS t FROM bulletin_pages GROUP BY path),
lead AS (
    SELECT DISTINCT p.path, p.page, coalesce(p.text, '') AS text
    FROM bulletin_pages p JOIN latest l ON l.path = p.path AND p.landed_at = l.t
    WHERE p.page BETWEEN 0 AND 4
)
SELECT l.path, coalesce(string_agg(d.text, chr(10) ORDER BY d.page), '') AS texto,
       CAST(count(d.page) AS INTEGER) AS n_paginas
FROM latest l LEFT JOIN lead d USING (path)
GROUP BY l.path
"""

MISSING_BULLETINS_SQL = f"""
WITH periods AS ({BULLETIN_PERIODS_SQL}),
domains AS (SELECT DISTINCT string_split(path, '/')[2] AS domain FROM bulletin_pages),
found AS (
    SELECT DISTINCT string_split(path, '/')[2] AS domain, anio, mes FROM periods WHERE valido
),
months AS (
    SELECT CAST(m AS DATE) AS fecha
    FROM unnest(generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2026-02-01', INTERVAL 1 MONTH)) AS t(m)
)
SELECT d.domain, m.fecha,
       'bol-GEIH-' || ['ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'sep', 'oct', 'nov', 'dic'][month(m.fecha)]
           || CAST(year(m.fecha) AS VARCHAR) || '.pdf' AS archivo_esperado,
       f.domain IS NOT NULL AS presente
FROM domains d CROSS JOIN months m
LEFT JOIN found f ON f.domain = d.domain AND f.anio = year(m.fecha) AND f.mes = month(m.fecha)
"""
