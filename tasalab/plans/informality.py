"""Jobs over informality workbooks (table ``workbook_cells``) and the city dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasalab.operators import stats
from tasalab.operators import workbooks as wb
from tasalab.operators.joins import staged
from tasalab.plans.common import table
from tasalab.sources.sinks import merge_insert_only

FACT_KEYS = ["id_periodo", "ciudad", "sexo"]
FACT_COLUMNS = ["id_periodo", "ciudad", "sexo", "tasa_informalidad", "ocupados_total", "ocupados_formal",
                "ocupados_informal"]
TREND_CITIES = ["Aurora", "Dorado", "Marbella", "Zafiro"]
MAP_YEAR = 2025


def cells(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "workbook_cells", "file", "sheet", "row", "col", "value")


def cities(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "cities")


def workbook_periods(spark: SparkSession, root: str) -> DataFrame:
    """Period of each workbook column from the carried year and the moving-quarter label."""
    return wb.workbook_periods(cells(spark, root))


def informality_city_rates(spark: SparkSession, root: str) -> DataFrame:
    """City informality rates as one row per workbook, city and period."""
    return wb.city_rates(cells(spark, root))


def informality_sex_counts(spark: SparkSession, root: str) -> DataFrame:
    """Formal, informal and total employed per sex, geography and period."""
    return wb.sex_counts(cells(spark, root))


def load_informality_fact(spark: SparkSession, root: str) -> DataFrame:
    """City rates and per-sex head counts in one fact, latest edition winning."""
    return wb.informality_fact(cells(spark, root))


def _stored_fact(spark: SparkSession, root: str) -> DataFrame:
    """The fact written once, for jobs that join it with itself or read it more than once."""
    return staged(load_informality_fact(spark, root), "informalidad")


def insert_new_facts(spark: SparkSession, root: str) -> DataFrame:
    """Merge the full load into the fact of editions up to 2024-12, adding only unseen keys."""
    c = cells(spark, root)
    existing = wb.informality_fact(c.where(wb.edition_of("file") <= 202412)).select(*FACT_COLUMNS)
    new = wb.informality_fact(c).select(*FACT_COLUMNS)
    return merge_insert_only(existing, new, FACT_KEYS)


def informality_quarter_change(spark: SparkSession, root: str) -> DataFrame:
    """Each city's informality rate next to that of the same moving quarter a year earlier."""
    rates = (_stored_fact(spark, root).where(F.col("sexo") == "Total")
             .select("ciudad", "id_periodo", "tasa_informalidad"))
    earlier = rates.select("ciudad", (F.col("id_periodo") + 100).alias("id_periodo"),
                           F.col("tasa_informalidad").alias("tasa_anterior"))
    change = F.round(F.col("tasa_informalidad") - F.col("tasa_anterior"), 2)
    return rates.join(earlier, ["ciudad", "id_periodo"], "left").withColumn("variacion", change)


def city_informality_map(spark: SparkSession, root: str) -> DataFrame:
    """Mean informality per real city in the map year, with coordinates and region."""
    return wb.city_map(_stored_fact(spark, root), cities(spark, root), MAP_YEAR)


def city_informality_trend(spark: SparkSession, root: str) -> DataFrame:
    """Yearly informality of the selected cities and the yearly gap between highest and lowest."""
    return wb.city_trend(_stored_fact(spark, root), TREND_CITIES)


def informality_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Informal share per sex, geography and period and the gap between women and men."""
    return wb.informality_by_sex(_stored_fact(spark, root))


def latest_year_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows of the latest year for cities of the dimension, highest rate first."""
    return wb.latest_year_rows(_stored_fact(spark, root), cities(spark, root))


def anova_informality_by_city(spark: SparkSession, root: str) -> DataFrame:
    """One-way ANOVA of informality rates across cities in the latest year with data."""
    rows = wb.anova_input(_stored_fact(spark, root), cities(spark, root))
    moments = stats.group_moments(rows, [], "ciudad", "tasa_informalidad")
    a = stats.anova_from_moments(moments, [], min_n=2)
    a = a.withColumn("p", stats.f_pvalue(F.col("f"), F.col("gl_entre"), F.col("gl_dentro")))
    return a.select("grupos", "n", "ss_entre", "ss_dentro", "gl_entre", "gl_dentro", "f", "p",
                    (F.col("p") < 0.05).alias("significativo"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).

_SPACE = "[\\s\\p{Z}\\x{1C}-\\x{1F}\\x{85}]"


def _strip(x: str) -> str:
    return f"regexp_replace({x}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


def _half_even(x: str, digits: int) -> str:
    """Decimal text rounded half to even on its written digits; NULL when it is not a plain decimal number."""
    t = _strip(x)
    return (f"CASE WHEN regexp_full_match({t}, '-?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
            f"THEN round_even(CAST({t} AS DECIMAL(38, 12)), {digits}) END")


WORKBOOK_PERIODS_SQL = f"""
WITH head AS (SELECT file, sheet, row, col, value FROM workbook_cells WHERE row IN (10, 11) AND col >= 1),
years AS (
    SELECT file, sheet, col AS ycol, TRY_CAST(regexp_extract({_strip("value")}, '^([0-9]+)', 1) AS INTEGER) AS y
    FROM head
    WHERE row = 10 AND regexp_full_match({_strip("value")}, '[0-9]+(\\.0)?')
),
labels AS (SELECT file, sheet, col, lower({_strip("value")}) AS etiqueta FROM head WHERE row = 11),
carried AS (
    SELECT l.file, l.sheet, l.col, l.etiqueta,
           (SELECT y.y FROM years y WHERE y.file = l.file AND y.sheet = l.sheet AND y.ycol <= l.col
              AND y.y IS NOT NULL ORDER BY y.ycol DESC LIMIT 1) AS anio_encabezado
    FROM labels l
),
starts AS (
    SELECT *,
           nullif(list_position(['ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'sep', 'oct', 'nov', 'dic'],
                                substr(etiqueta, 1, 3)), 0) AS m0,
           coalesce(2000 + TRY_CAST(nullif(regexp_extract(etiqueta, '\\b([0-9]{{2}})\\b', 1), '') AS INTEGER),
                    anio_encabezado) AS y0
    FROM carried
),
periods AS (
    SELECT *, CASE WHEN m0 IS NOT NULL AND y0 IS NOT NULL THEN make_date(y0, m0, 1) + INTERVAL 1 MONTH END AS p
    FROM starts
)
SELECT file, sheet, CAST(col AS INTEGER) AS col, CAST(anio_encabezado AS INTEGER) AS anio_encabezado, etiqueta,
       CAST(year(p) AS INTEGER) AS anio, CAST(month(p) AS INTEGER) AS mes
FROM periods
"""

INFORMALITY_CITY_RATES_SQL = f"""
WITH periods AS ({WORKBOOK_PERIODS_SQL}),
sheet AS (SELECT * FROM workbook_cells WHERE sheet = 'Prop informalidad' AND row >= 12),
labels AS (
    SELECT file, row, {_strip("value")} AS ciudad FROM sheet
    WHERE col = 0 AND length({_strip("value")}) > 0
),
vals AS (
    SELECT file, row, col, CAST({_half_even("value", 2)} AS DOUBLE) AS tasa_informalidad
    FROM sheet WHERE col >= 1
)
SELECT v.file, CAST(v.row AS INTEGER) AS row, CAST(v.col AS INTEGER) AS col, l.ciudad, p.anio, p.mes,
       v.tasa_informalidad
FROM vals v
JOIN labels l USING (file, row)
JOIN periods p ON p.file = v.file AND p.sheet = 'Prop informalidad' AND p.col = v.col
WHERE v.tasa_informalidad IS NOT NULL AND p.anio IS NOT NULL
"""

INFORMALITY_SEX_COUNTS_SQL = f"""
WITH periods AS ({WORKBOOK_PERIODS_SQL}),
sheet AS (SELECT * FROM workbook_cells WHERE sheet = 'Sexo' AND row >= 13),
labels AS (
    SELECT file, row, {_strip("value")} AS lab FROM sheet WHERE col = 0
),
geo AS (
    SELECT file, row, lab,
           last_value(CASE WHEN lab NOT IN ('Hombres', 'Mujeres', 'Formal', 'Informal') AND lab <> '' THEN lab END
                      IGNORE NULLS)
               OVER (PARTITION BY file ORDER BY row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS geografia
    FROM labels
),
markers AS (
    SELECT file, row, geografia, CASE lab WHEN 'Hombres' THEN 'Hombre' ELSE 'Mujer' END AS sexo
    FROM geo WHERE lab IN ('Hombres', 'Mujeres')
),
nums AS (
    SELECT file, row, col, {_half_even("value", 1)} AS v FROM sheet WHERE col >= 1
)
SELECT m.file, CAST(m.row AS INTEGER) AS row, CAST(f.col AS INTEGER) AS col, m.geografia, m.sexo, p.anio, p.mes,
       CAST(f.v AS DOUBLE) AS formal, CAST(i.v AS DOUBLE) AS informal,
       CAST(round_even(f.v + i.v, 1) AS DOUBLE) AS total
FROM markers m
JOIN nums f ON f.file = m.file AND f.row = m.row + 1
JOIN nums i ON i.file = m.file AND i.row = m.row + 2 AND i.col = f.col
JOIN periods p ON p.file = m.file AND p.sheet = 'Sexo' AND p.col = f.col
WHERE f.v IS NOT NULL AND i.v IS NOT NULL AND p.anio IS NOT NULL
"""

LOAD_INFORMALITY_FACT_SQL = f"""
WITH rates AS ({INFORMALITY_CITY_RATES_SQL}),
counts AS ({INFORMALITY_SEX_COUNTS_SQL}),
rows AS (
    SELECT file, row, col, ciudad, 'Total' AS sexo, anio * 100 + mes AS id_periodo, tasa_informalidad,
           CAST(NULL AS DOUBLE) AS ocupados_total, CAST(NULL AS DOUBLE) AS ocupados_formal,
           CAST(NULL AS DOUBLE) AS ocupados_informal
    FROM rates
    UNION ALL
    SELECT file, row, col, geografia, sexo, anio * 100 + mes, CAST(NULL AS DOUBLE), total, formal, informal
    FROM counts
),
editions AS (
    SELECT *,
           TRY_CAST(regexp_extract(file, '(?i)-([a-z]{{3}})([0-9]{{4}})-([a-z]{{3}})([0-9]{{4}})', 4) AS INTEGER) * 100
           + nullif(list_position(['ene', 'feb', 'mar', 'abr', 'may', 'jun', 'jul', 'ago', 'sep', 'oct', 'nov', 'dic'],
                                  lower(regexp_extract(file, '(?i)-([a-z]{{3}})([0-9]{{4}})-([a-z]{{3}})([0-9]{{4}})', 3))),
                    0) AS edicion
    FROM rows
    WHERE id_periodo BETWEEN 201001 AND 202612
)
SELECT CAST(id_periodo AS INTEGER) AS id_periodo, ciudad, sexo, tasa_informalidad, ocupados_total, ocupados_formal,
       ocupados_informal, 'DANE_GEIH_EISS' AS fuente
FROM editions
QUALIFY row_number() OVER (PARTITION BY id_periodo, ciudad, sexo
                           ORDER BY edicion DESC NULLS LAST, file DESC, row DESC, col DESC) = 1
"""

INFORMALITY_BY_SEX_SQL = f"""
WITH fact AS ({LOAD_INFORMALITY_FACT_SQL}),
pct AS (
    SELECT ciudad, id_periodo, sexo,
           CASE WHEN ocupados_total <> 0 THEN 100 * ocupados_informal / ocupados_total END AS p
    FROM fact WHERE sexo IN ('Hombre', 'Mujer')
)
SELECT ciudad, id_periodo, max(p) FILTER (WHERE sexo = 'Hombre') AS pct_hombre,
       max(p) FILTER (WHERE sexo = 'Mujer') AS pct_mujer,
       max(p) FILTER (WHERE sexo = 'Mujer') - max(p) FILTER (WHERE sexo = 'Hombre') AS brecha
FROM pct
GROUP BY ciudad, id_periodo
"""

CITY_INFORMALITY_TREND_SQL = f"""
WITH fact AS ({LOAD_INFORMALITY_FACT_SQL}),
yearly AS (
    SELECT ciudad, CAST(id_periodo // 100 AS INTEGER) AS anio, avg(tasa_informalidad) AS tasa_promedio
    FROM fact
    WHERE sexo = 'Total' AND ciudad IN ('Aurora', 'Dorado', 'Marbella', 'Zafiro') AND tasa_informalidad IS NOT NULL
    GROUP BY ciudad, anio
)
SELECT ciudad, anio, tasa_promedio,
       max(tasa_promedio) OVER (PARTITION BY anio) - min(tasa_promedio) OVER (PARTITION BY anio) AS brecha
FROM yearly
"""

LATEST_YEAR_BY_CITY_SQL = f"""
WITH fact AS ({LOAD_INFORMALITY_FACT_SQL}),
latest AS (SELECT max(id_periodo // 100) AS y FROM fact),
rows AS (
    SELECT f.ciudad, f.sexo, f.id_periodo, f.tasa_informalidad
    FROM fact f JOIN cities c ON c.ciudad = f.ciudad, latest
    WHERE f.id_periodo // 100 = latest.y
)
SELECT CAST(row_number() OVER (ORDER BY tasa_informalidad DESC NULLS FIRST, ciudad, sexo, id_periodo) AS INTEGER)
           AS orden,
       ciudad, sexo, id_periodo, tasa_informalidad
FROM rows
"""
