"""Jobs over household-survey microdata (table ``survey_persons``) and the department dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasalab import presets
from tasalab.operators import labour_comparisons as lc
from tasalab.operators import microdata as md
from tasalab.operators import quality, stats
from tasalab.operators import weighted_rates as wr
from tasalab.plans.common import table

PERSON_COLUMNS = ["person_id", "household_id", "source_file", "mes", "p6020", "p6040", "p6210", "dpto", "clase",
                  "rama2d", "p6430", "inglabo", "landed_at"]


def persons(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    return table(spark, root, "survey_persons", *(columns or PERSON_COLUMNS))


def departments(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "departments")


def load_microdata_fact(spark: SparkSession, root: str) -> DataFrame:
    """One decoded labour-fact row per respondent line of the 2024 and 2025 folders."""
    return md.microdata_fact(persons(spark, root), departments(spark, root))


def describe_income_by_department(spark: SparkSession, root: str) -> DataFrame:
    """Income statistics per department; quartiles exact without gathering a department in one task."""
    return stats.describe_large(load_microdata_fact(spark, root), ["id_departamento"], "ingreso_laboral")


def income_by_sex_and_zone(spark: SparkSession, root: str) -> DataFrame:
    """Income statistics per department, sex and zone."""
    return stats.describe_large(load_microdata_fact(spark, root), ["id_departamento", "sexo", "zona"], "ingreso_laboral")


def respondents(spark: SparkSession, root: str) -> DataFrame:
    """One row per surveyed person with groups, labour status, weight and the reason if the person does not count."""
    return wr.respondents(
        persons(spark, root, "person_id", "household_id", "source_file", "mes", "p6020", "p6040", "dpto", "clase"),
        table(spark, root, "survey_labour", "person_id", "condicion", "informal", "fex", "landed_at"),
        departments(spark, root))


def microdata_labour_rates(spark: SparkSession, root: str) -> DataFrame:
    """Weighted population totals and rates per month, overall and per population group."""
    return wr.labour_rates(respondents(spark, root))


def respondents_left_out(spark: SparkSession, root: str) -> DataFrame:
    """Persons that the weighted rates leave out, with the reason."""
    return wr.left_out(respondents(spark, root))


def labour_rate_precision(spark: SparkSession, root: str) -> DataFrame:
    """Sampling error of the unemployment rate per month and department."""
    return wr.rate_precision(respondents(spark, root))


def workers(spark: SparkSession, root: str) -> DataFrame:
    """Employed persons with their income, education and job position."""
    people = wr.respondents(
        persons(spark, root, "person_id", "household_id", "source_file", "mes", "p6020", "p6040", "dpto", "clase",
                *lc.WORK_DETAILS),
        table(spark, root, "survey_labour", "person_id", "condicion", "informal", "fex", "landed_at"),
        departments(spark, root), details=lc.WORK_DETAILS)
    return lc.workers(people)


def income_gap_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Income gap between women and men per year and department, overall and between workers of the same kind."""
    return lc.income_gap(workers(spark, root))


def income_inequality(spark: SparkSession, root: str) -> DataFrame:
    """How unequally labour income is spread within each year and department."""
    return lc.income_inequality(workers(spark, root))


def unemployment_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    """Which population groups moved the unemployment rate between the two survey years."""
    return lc.unemployment_drivers(respondents(spark, root), presets.SURVEY_YEARS)


def income_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of income per department."""
    return stats.box_stats(load_microdata_fact(spark, root), ["id_departamento"], "ingreso_laboral")


def income_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of income per department (rank error below 0.01%)."""
    q = stats.approx_quantiles(load_microdata_fact(spark, root), ["id_departamento"], "ingreso_laboral", [0.5, 0.9])
    return q.select("id_departamento", "n", F.col("p0").alias("mediana_aprox"), F.col("p1").alias("p90_aprox"))


def distinct_households_approx(spark: SparkSession, root: str) -> DataFrame:
    """Rows and approximate distinct households per survey year and department."""
    return md.households_approx(persons(spark, root, "source_file", "dpto", "household_id"))


def respondent_counts_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Respondent rows and rows with income per period, department, sex, age band and zone."""
    return md.respondent_counts(load_microdata_fact(spark, root))


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """NULL (and NaN) profile of every microdata column with the 20% alert."""
    return quality.null_profile(table(spark, root, "survey_persons"))


def duplicate_count(spark: SparkSession, root: str) -> DataFrame:
    """Fully repeated microdata rows."""
    return quality.duplicate_count(table(spark, root, "survey_persons"))


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse's declared constraints checked on the loaded labour fact."""
    return quality.constraint_violations(load_microdata_fact(spark, root), departments(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).

LOAD_MICRODATA_FACT_SQL = """
SELECT p.person_id, p.source_file,
       CAST(CAST(substr(p.source_file, 6, 4) AS INTEGER) * 100 + coalesce(p.mes, 1) AS INTEGER) AS id_periodo,
       d.codigo_dane AS id_departamento,
       CASE p.p6020 WHEN 1 THEN 'Hombre' WHEN 2 THEN 'Mujer' ELSE 'Sin dato' END AS sexo,
       CASE WHEN p.p6040 BETWEEN 15 AND 28 THEN '15-28' WHEN p.p6040 BETWEEN 29 AND 45 THEN '29-45'
            WHEN p.p6040 >= 46 THEN '46-65+' END AS grupo_edad,
       CASE p.clase WHEN 1 THEN 'Cabecera' WHEN 2 THEN 'Resto' ELSE 'Sin dato' END AS zona,
       CAST(p.p6210 AS VARCHAR) AS nivel_educativo, CAST(p.rama2d AS VARCHAR) AS rama_actividad,
       CAST(p.p6430 AS VARCHAR) AS posicion_ocupacional,
       CASE WHEN isnan(p.inglabo) THEN NULL ELSE p.inglabo END AS ingreso_laboral,
       'GEIH' AS fuente
FROM survey_persons p
LEFT JOIN departments d
  ON d.codigo_dane = CASE WHEN length(CAST(p.dpto AS VARCHAR)) >= 2 THEN CAST(p.dpto AS VARCHAR)
                          ELSE lpad(CAST(p.dpto AS VARCHAR), 2, '0') END
WHERE p.source_file LIKE 'geih/2024/%' OR p.source_file LIKE 'geih/2025/%'
"""

RESPONDENT_COUNTS_BY_GROUP_SQL = f"""
WITH fact AS ({LOAD_MICRODATA_FACT_SQL})
SELECT id_periodo, id_departamento, sexo, grupo_edad, zona, count(*) AS filas,
       count(ingreso_laboral) AS con_ingreso
FROM fact
GROUP BY id_periodo, id_departamento, sexo, grupo_edad, zona
"""

DUPLICATE_COUNT_SQL = """
WITH n AS (SELECT count(*) AS filas FROM survey_persons),
d AS (SELECT count(*) AS distintas FROM (SELECT DISTINCT * FROM survey_persons))
SELECT n.filas, n.filas - d.distintas AS duplicados, d.distintas
FROM n, d
"""

DESCRIBE_INCOME_BY_DEPARTMENT_SQL = f"""
WITH fact AS ({LOAD_MICRODATA_FACT_SQL})
SELECT id_departamento, count(ingreso_laboral) AS n,
       round(avg(ingreso_laboral), 2) AS media, round(stddev_samp(ingreso_laboral), 2) AS desviacion,
       round(min(ingreso_laboral), 2) AS minimo,
       round(quantile_cont(ingreso_laboral, 0.25), 2) AS q1,
       round(quantile_cont(ingreso_laboral, 0.5), 2) AS mediana,
       round(quantile_cont(ingreso_laboral, 0.75), 2) AS q3,
       round(max(ingreso_laboral), 2) AS maximo
FROM fact
GROUP BY id_departamento
"""

INCOME_BOX_STATS_SQL = f"""
WITH fact AS ({LOAD_MICRODATA_FACT_SQL}),
vals AS (SELECT id_departamento, ingreso_laboral AS v FROM fact WHERE ingreso_laboral IS NOT NULL),
q AS (
    SELECT id_departamento, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS mediana,
           quantile_cont(v, 0.75) AS q3
    FROM vals GROUP BY id_departamento
),
fences AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.id_departamento, f.q1, f.mediana, f.q3, f.iqr,
       min(v.v) FILTER (WHERE v.v >= f.lo) AS bigote_inferior,
       max(v.v) FILTER (WHERE v.v <= f.hi) AS bigote_superior,
       count(*) FILTER (WHERE v.v < f.lo OR v.v > f.hi) AS atipicos
FROM fences f JOIN vals v ON v.id_departamento IS NOT DISTINCT FROM f.id_departamento
GROUP BY f.id_departamento, f.q1, f.mediana, f.q3, f.iqr
"""

_RESPONDENTS_SQL = """
lines AS (
    SELECT person_id, household_id, CAST(regexp_extract(source_file, '^geih/([0-9]{4})/', 1) AS INTEGER) AS anio,
           mes, p6020, p6040, dpto, clase
    FROM survey_persons WHERE regexp_matches(source_file, '^geih/(2024|2025)/')
),
people AS (
    SELECT person_id, any_value(household_id) AS household_id, count(DISTINCT household_id) AS hogares_distintos,
           first(anio) AS anio, first(mes) AS mes, first(p6020) AS p6020, first(p6040) AS p6040, first(dpto) AS dpto,
           first(clase) AS clase
    FROM lines GROUP BY person_id
    HAVING count(DISTINCT concat_ws('|', anio, coalesce(CAST(mes AS VARCHAR), '-'), coalesce(CAST(p6020 AS VARCHAR), '-'),
                                    coalesce(CAST(p6040 AS VARCHAR), '-'), coalesce(CAST(dpto AS VARCHAR), '-'),
                                    coalesce(CAST(clase AS VARCHAR), '-'))) = 1
),
answers AS (
    SELECT person_id, condicion, informal, fex FROM survey_labour
    QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY landed_at DESC) = 1
),
counted AS (
    SELECT p.person_id, household_id, hogares_distintos, CAST(anio * 100 + coalesce(mes, 1) AS INTEGER) AS id_periodo,
           (SELECT codigo_dane FROM departments WHERE codigo_dane = CASE WHEN dpto BETWEEN 0 AND 9 THEN '0' ELSE '' END || dpto)
               AS departamento,
           CASE p6020 WHEN 1 THEN 'Hombre' WHEN 2 THEN 'Mujer' ELSE 'Sin dato' END AS sexo,
           CASE WHEN p6040 <= 28 THEN '15-28' WHEN p6040 <= 45 THEN '29-45' ELSE '46-65+' END AS grupo_edad,
           CASE clase WHEN 1 THEN 'Cabecera' WHEN 2 THEN 'Resto' ELSE 'Sin dato' END AS zona, condicion, informal, fex
    FROM people p JOIN answers USING (person_id)
    WHERE p6040 >= 15 AND condicion IN (1, 2, 3) AND isfinite(fex) AND fex > 0
)
"""

MICRODATA_LABOUR_RATES_SQL = f"""
WITH {_RESPONDENTS_SQL},
cuts AS (
    SELECT *, 'total' AS corte, 'Total' AS valor FROM counted
    UNION ALL SELECT *, 'departamento', departamento FROM counted
    UNION ALL SELECT *, 'sexo', sexo FROM counted
    UNION ALL SELECT *, 'grupo_edad', grupo_edad FROM counted
    UNION ALL SELECT *, 'zona', zona FROM counted
),
sums AS (
    SELECT id_periodo, corte, valor, sum(fex) AS poblacion, coalesce(sum(fex) FILTER (condicion = 1), 0) AS ocupados,
           coalesce(sum(fex) FILTER (condicion = 2), 0) AS desocupados,
           coalesce(sum(fex) FILTER (condicion = 1 AND informal = 1), 0) AS informales,
           sum(fex) FILTER (condicion = 1 AND informal IN (0, 1)) AS conocidos
    FROM cuts GROUP BY ALL
)
SELECT id_periodo, corte, valor, poblacion, ocupados, desocupados,
       100 * desocupados / nullif(ocupados + desocupados, 0) AS tasa_desocupacion,
       100 * ocupados / poblacion AS tasa_ocupacion,
       100 * (ocupados + desocupados) / poblacion AS tasa_global_participacion,
       100 * informales / conocidos AS tasa_informalidad
FROM sums
"""

LABOUR_RATE_PRECISION_SQL = f"""
WITH {_RESPONDENTS_SQL},
households AS (
    SELECT id_periodo, departamento, household_id, sum(fex) AS a, coalesce(sum(fex) FILTER (condicion = 2), 0) AS d
    FROM counted WHERE condicion IN (1, 2) AND hogares_distintos = 1 GROUP BY ALL
),
shares AS (
    SELECT *, sum(a) OVER g AS total, sum(d) OVER g / sum(a) OVER g AS r FROM households
    WINDOW g AS (PARTITION BY id_periodo, departamento)
),
errors AS (
    SELECT id_periodo, departamento, count(*) AS hogares, 100 * any_value(r) AS td,
           CASE WHEN count(*) > 1 THEN 100 * sqrt(count(*) / (count(*) - 1) * sum(((d - r * a) / total) ** 2)) END AS e
    FROM shares GROUP BY ALL
)
SELECT id_periodo, departamento AS id_departamento, hogares, td AS tasa_desocupacion, round(e, 6) AS error_estandar,
       round(100 * e / nullif(td, 0), 6) AS cv
FROM errors
"""

_WORKERS_SQL = f"""
{_RESPONDENTS_SQL},
details AS (
    SELECT person_id, first(p6210) AS p6210, first(p6430) AS p6430, first(inglabo) AS x
    FROM survey_persons WHERE regexp_matches(source_file, '^geih/(2024|2025)/') GROUP BY person_id
    HAVING count(DISTINCT concat_ws('|', coalesce(CAST(p6210 AS VARCHAR), '-'), coalesce(CAST(p6430 AS VARCHAR), '-'),
                                    coalesce(CAST(inglabo AS VARCHAR), '-'))) = 1
),
workers AS (
    SELECT *, id_periodo // 100 AS anio FROM counted JOIN details USING (person_id)
    WHERE condicion = 1 AND isfinite(x) AND x > 0 AND x <> 999999999
)
"""

INCOME_GAP_BY_SEX_SQL = f"""
WITH {_WORKERS_SQL},
kinds AS (
    SELECT anio, departamento, sum(fex) FILTER (sexo = 'Mujer') AS f,
           sum(fex * x) FILTER (sexo = 'Mujer') / sum(fex) FILTER (sexo = 'Mujer') AS w,
           sum(fex * x) FILTER (sexo = 'Hombre') / sum(fex) FILTER (sexo = 'Hombre') AS m
    FROM workers GROUP BY anio, departamento, grupo_edad, p6210, p6430, zona
),
alike AS (
    SELECT anio, departamento, 100 * (1 - sum(f * w) / sum(f * m)) AS ajustada, sum(f) AS f
    FROM kinds WHERE w IS NOT NULL AND m IS NOT NULL GROUP BY ALL
),
sexes AS (
    SELECT anio, departamento, count(*) FILTER (sexo = 'Mujer') AS mujeres, count(*) FILTER (sexo = 'Hombre') AS hombres,
           sum(fex) FILTER (sexo = 'Mujer') AS f,
           100 * (1 - sum(fex * x) FILTER (sexo = 'Mujer') / sum(fex) FILTER (sexo = 'Mujer')
                      / (sum(fex * x) FILTER (sexo = 'Hombre') / sum(fex) FILTER (sexo = 'Hombre'))) AS brecha
    FROM workers WHERE sexo IN ('Mujer', 'Hombre') GROUP BY ALL
)
SELECT CAST(s.anio AS INTEGER) AS anio, s.departamento AS id_departamento, mujeres, hombres, round(brecha, 6) AS brecha,
       round(ajustada, 6) AS brecha_ajustada, round(100 * coalesce(a.f, 0) / s.f, 6) AS comparables
FROM sexes s LEFT JOIN alike a ON a.anio = s.anio AND a.departamento IS NOT DISTINCT FROM s.departamento
"""

INCOME_INEQUALITY_SQL = f"""
WITH {_WORKERS_SQL},
placed AS (
    SELECT anio, departamento, fex, x, sum(fex) OVER g AS n, sum(fex * x) OVER g AS total,
           sum(fex) OVER o AS p, sum(fex * x) OVER o AS y
    FROM workers
    WINDOW g AS (PARTITION BY anio, departamento),
           o AS (PARTITION BY anio, departamento ORDER BY x, person_id ROWS UNBOUNDED PRECEDING)
),
parts AS (
    SELECT *, greatest(0, least(fex, p - 0.9 * n)) * x AS rico, greatest(0, least(fex, 0.4 * n - (p - fex))) * x AS pobre
    FROM placed
)
SELECT CAST(anio AS INTEGER) AS anio, departamento AS id_departamento, count(*) AS trabajadores, sum(fex) AS ocupados,
       round(greatest(0, 1 - sum(fex * (2 * y - fex * x)) / any_value(n) / any_value(total)), 6) AS gini,
       round(100 * sum(rico) / any_value(total), 6) AS decil_superior, round(sum(rico) / sum(pobre), 6) AS palma
FROM parts GROUP BY anio, departamento
"""

UNEMPLOYMENT_CHANGE_DRIVERS_SQL = f"""
WITH {_RESPONDENTS_SQL},
force AS (SELECT *, id_periodo // 100 AS anio FROM counted WHERE condicion IN (1, 2)),
years AS (SELECT anio, sum(fex) AS a, 100 * coalesce(sum(fex) FILTER (condicion = 2), 0) / sum(fex) AS r FROM force GROUP BY anio),
cuts AS (
    SELECT *, 'departamento' AS corte, departamento AS valor FROM force
    UNION ALL SELECT *, 'sexo', sexo FROM force
    UNION ALL SELECT *, 'grupo_edad', grupo_edad FROM force
    UNION ALL SELECT *, 'zona', zona FROM force
    UNION ALL SELECT *, 'mes', CAST(id_periodo % 100 AS VARCHAR) FROM force
),
parts AS (
    SELECT corte, valor, anio, sum(fex) AS a, 100 * coalesce(sum(fex) FILTER (condicion = 2), 0) / sum(fex) AS t
    FROM cuts GROUP BY ALL
),
pairs AS (
    SELECT corte, valor, coalesce(max(p.a / y.a) FILTER (anio = 2024), 0) AS w0, coalesce(max(p.a / y.a) FILTER (anio = 2025), 0) AS w1,
           coalesce(max(t) FILTER (anio = 2024), max(t)) AS t0, coalesce(max(t) FILTER (anio = 2025), max(t)) AS t1
    FROM parts p JOIN years y USING (anio) GROUP BY corte, valor
)
SELECT corte, valor, w0 AS peso_2024, w1 AS peso_2025, t0 AS tasa_2024, t1 AS tasa_2025,
       round((w0 + w1) / 2 * (t1 - t0), 6) AS efecto_tasa,
       round((w1 - w0) * ((t0 + t1) / 2 - (SELECT avg(r) FROM years)), 6) AS efecto_peso
FROM pairs WHERE (SELECT count(*) FROM years) = 2
"""
