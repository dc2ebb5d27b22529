"""Jobs over the published monthly rate series (table ``rate_series``), one series per area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasalab import presets
from tasalab.operators import enrolment as enr
from tasalab.operators import quality, series, stats
from tasalab.plans.common import table, work_folder
from tasalab.plans.enrolment import CLEAN_ENROLMENT_SQL
from tasalab.sources.sinks import write_json

KEYS = ["area"]
TD = "tasa_desocupacion"
RATES = list(presets.RATE_COLUMNS)
RAW_COLUMNS = ["area", "row_no", "anio", "mes", "fecha", *RATES, "fuente_archivo"]


def raw_series(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "rate_series", *RAW_COLUMNS)


def clean_series(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned series every other job here starts from."""
    return series.clean_rate_series(table(spark, root, "rate_series", "area", "row_no", "anio", "mes", *RATES), KEYS)


def clean_rate_series(spark: SparkSession, root: str) -> DataFrame:
    """One row per area and month: masked, gated-interpolated rates, annual change and calendar parts."""
    return clean_series(spark, root)


def run_clean_rate_series(spark: SparkSession, root: str, out: str) -> dict:
    """Write the clean series and a per-area report of repeated months removed."""
    raw = table(spark, root, "rate_series", "area", "anio", "mes")
    clean_series(spark, root).write.mode("errorifexists").parquet(f"{out}/serie_limpia")
    write_json(series.repeated_months(raw, KEYS), f"{out}/meses_repetidos")
    return {"serie_limpia": f"{out}/serie_limpia", "meses_repetidos": f"{out}/meses_repetidos"}


def annual_change_by_month(spark: SparkSession, root: str) -> DataFrame:
    """TD minus TD of the same calendar month a year earlier, robust to missing months."""
    return series.annual_change_by_month(clean_series(spark, root), KEYS)


def series_lags(spark: SparkSession, root: str) -> DataFrame:
    """TD 1, 2, 3 and 12 rows earlier per area."""
    df = clean_series(spark, root).select(*KEYS, "fecha", TD)
    return series.add_lags(df, TD, [1, 2, 3, 12], KEYS)


def rolling_means(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 3- and 6-month means of TD, current month included."""
    df = clean_series(spark, root).select(*KEYS, "fecha", TD)
    return series.add_rolling_means(df, TD, [3, 6], KEYS).select(*KEYS, "fecha", "td_ma3", "td_ma6")


def interpolate_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Regular monthly TD per area with missing months added and filled linearly."""
    return series.fill_calendar(clean_series(spark, root), KEYS)


def seasonally_adjusted_series(spark: SparkSession, root: str) -> DataFrame:
    """TD per area and month without its seasonal pattern, so that neighbouring months can be compared."""
    return series.seasonally_adjusted(interpolate_gaps(spark, root), KEYS)


def feature_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Lags, trailing means, annual change and month dummies of TD; complete rows only."""
    return series.feature_matrix(clean_series(spark, root), KEYS)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Train and test labels of each month under the ratio and minimum-test rules."""
    return series.holdout_split(clean_series(spark, root), KEYS)


def latest_months(spark: SparkSession, root: str) -> DataFrame:
    """The last six months of each area's clean series, newest last."""
    return series.latest_rows(clean_series(spark, root), 6, KEYS)


def series_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Raw and clean row counts, first and last month and missing months per area."""
    return series.coverage(table(spark, root, "rate_series", "area"), clean_series(spark, root), KEYS)


def describe_rates(spark: SparkSession, root: str) -> DataFrame:
    """n, mean, deviation, min, quartiles and max of each rate per area (series are bounded in size)."""
    long = clean_series(spark, root).unpivot(KEYS, RATES, "indicador", "valor")
    return stats.describe_bounded(long, KEYS + ["indicador"], "valor")


def indicator_summary(spark: SparkSession, root: str) -> DataFrame:
    """Min, max, mean and latest value of each rate per area."""
    return stats.indicator_summary(clean_series(spark, root), KEYS, RATES)


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean TD per calendar month and area."""
    return stats.seasonal_profile(clean_series(spark, root), KEYS, TD)


def rate_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten equal-width bins of each rate over all areas with counts and the overall mean."""
    return stats.histogram(clean_series(spark, root).select(*RATES), RATES, 10)


def rate_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation of each pair of rates within each area."""
    return stats.correlation_pairs(clean_series(spark, root), KEYS, RATES)


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Raw rate values outside their valid ranges."""
    return quality.range_violations(table(spark, root, "rate_series", *RATES))


def series_contract(spark: SparkSession, root: str) -> DataFrame:
    """The data contract of each raw area series."""
    return quality.series_contract(raw_series(spark, root), KEYS)


def period_samples(clean: DataFrame) -> DataFrame:
    """The three period samples of TD per area: A yearly means 2015-2024, B months 2023-2024, C months 2025-2026."""
    td = clean.where(F.col(TD).isNotNull()).select(*KEYS, "anio", TD)
    a = (td.where(F.col("anio").between(2015, 2024)).groupBy(*KEYS, "anio").agg(F.avg(TD).alias("valor"))
         .select(*KEYS, F.lit("A").alias("grupo"), "valor"))
    bc = td.where(F.col("anio").between(2023, 2026)).select(
        *KEYS, F.when(F.col("anio") <= 2024, "B").otherwise("C").alias("grupo"), F.col(TD).alias("valor"))
    return a.unionByName(bc)


def period_group_descriptives(spark: SparkSession, root: str) -> DataFrame:
    """n, mean, deviation, min and max of each period sample per area."""
    return stats.group_moments(period_samples(clean_series(spark, root)), KEYS, "grupo", "valor")


def _period_moments(spark: SparkSession, root: str) -> DataFrame:
    """One row per area whose three samples each have at least two values, with their moments side by side."""
    m = stats.group_moments(period_samples(clean_series(spark, root)), KEYS, "grupo", "valor")
    wide = m.groupBy(*KEYS).agg(*[F.max(F.when(F.col("grupo") == g, F.struct("n", "media", "desviacion"))).alias(g)
                                  for g in "ABC"])
    return wide.where(F.col("A.n") >= 2).where(F.col("B.n") >= 2).where(F.col("C.n") >= 2)


def anova_td_by_period(spark: SparkSession, root: str) -> DataFrame:
    """One-way ANOVA of TD across the three period samples per area, with the exact F tail for 2 groups of freedom."""
    w = _period_moments(spark, root)
    n = F.col("A.n") + F.col("B.n") + F.col("C.n")
    gm = (F.col("A.n") * F.col("A.media") + F.col("B.n") * F.col("B.media") + F.col("C.n") * F.col("C.media")) / n
    ssb = sum(F.col(f"{g}.n") * (F.col(f"{g}.media") - F.col("_gm")) ** 2 for g in "ABC")
    ssw = sum((F.col(f"{g}.n") - 1) * F.col(f"{g}.desviacion") ** 2 for g in "ABC")
    df = w.withColumn("_n", n).withColumn("_gm", gm).withColumn("ss_entre", ssb).withColumn("ss_dentro", ssw)
    df = df.select(*KEYS, "ss_entre", "ss_dentro", (F.col("ss_entre") + F.col("ss_dentro")).alias("ss_total"),
                   F.lit(2).alias("gl_entre"), (F.col("_n") - 3).cast("int").alias("gl_dentro"),
                   (F.col("_n") - 1).cast("int").alias("gl_total"))
    df = df.withColumn("ms_entre", F.col("ss_entre") / 2).withColumn("ms_dentro", F.try_divide("ss_dentro", "gl_dentro"))
    df = df.withColumn("f", F.when(F.col("ms_dentro") != 0, F.col("ms_entre") / F.col("ms_dentro")))
    df = df.withColumn("p", stats.f_pvalue_two_groups_between(F.col("f"), F.col("gl_dentro")))
    return df.withColumn("significativo", F.col("p") < 0.05)


def tukey_td_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Tukey-Kramer comparison of the three period samples per area (studentized range, 3 groups)."""
    w = _period_moments(spark, root)
    n = F.col("A.n") + F.col("B.n") + F.col("C.n")
    ssw = sum((F.col(f"{g}.n") - 1) * F.col(f"{g}.desviacion") ** 2 for g in "ABC")
    w = w.withColumn("_df", n - 3).withColumn("_msw", F.try_divide(ssw, n - 3))
    pairs = F.array(*[F.struct(F.lit(a).alias("grupo_1"), F.lit(b).alias("grupo_2"), F.col(a).alias("g1"),
                               F.col(b).alias("g2")) for a, b in [("A", "B"), ("A", "C"), ("B", "C")]])
    df = w.select(*KEYS, "_df", "_msw", F.inline(pairs))
    diff = F.col("g2.media") - F.col("g1.media")
    spread = F.sqrt(F.col("_msw") / 2 * (F.try_divide(F.lit(1.0), F.col("g1.n")) + F.try_divide(F.lit(1.0), F.col("g2.n"))))
    q = F.try_divide(F.abs(diff), spread)  # NULL where the samples don't vary at all
    df = df.select(*KEYS, "grupo_1", "grupo_2", diff.alias("diferencia"), q.alias("_q"), "_df")
    df = df.withColumn("p", stats.tukey_pvalue(F.col("_q"), F.lit(3), F.col("_df")))
    return df.select(*KEYS, "grupo_1", "grupo_2", "diferencia", "p", (F.col("p") < 0.05).alias("significativo"))


def consolidate_modelling_table(spark: SparkSession, root: str) -> DataFrame:
    """Clean series joined with the yearly enrolment totals of the whole enrolment table."""
    clean = clean_series(spark, root)
    totals = enr.yearly_totals(enr.clean_enrolment(table(spark, root, "enrolment_records")))
    return clean.join(totals, "anio", "left").select(*clean.columns, "total_inscritos_sena")


def run_consolidation(spark: SparkSession, root: str, out: str | None = None) -> dict:
    """Write the cleaned series, the cleaned enrolments and the consolidated modelling table."""
    out = out or work_folder(spark, "consolidacion")
    clean_series(spark, root).write.parquet(f"{out}/serie_limpia")
    enr.clean_enrolment(table(spark, root, "enrolment_records")).drop("_copies").write.parquet(
        f"{out}/inscritos_limpios")
    consolidate_modelling_table(spark, root).write.parquet(f"{out}/tabla_modelado")
    return {k: f"{out}/{k}" for k in ("serie_limpia", "inscritos_limpios", "tabla_modelado")}


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).
# Each statement states what the job of the same name returns; tests compare them.

CLEAN_RATE_SERIES_SQL = """
WITH raw AS (
    SELECT area, row_no, anio, mes,
           CASE WHEN isnan(tasa_desocupacion) THEN NULL ELSE tasa_desocupacion END AS td,
           CASE WHEN isnan(tasa_ocupacion) THEN NULL ELSE tasa_ocupacion END AS tob,
           CASE WHEN isnan(tasa_global_participacion) THEN NULL ELSE tasa_global_participacion END AS tgp
    FROM rate_series
),
dedup AS (
    SELECT * FROM raw
    QUALIFY row_number() OVER (PARTITION BY area, anio, mes ORDER BY row_no) = 1
),
firsts AS (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY anio, mes) AS pos
    FROM dedup
),
masked AS (
    SELECT area, anio, mes, pos,
           CASE WHEN td BETWEEN 5 AND 25 THEN td END AS td,
           CASE WHEN tob BETWEEN 45 AND 70 THEN tob END AS tob,
           CASE WHEN tgp BETWEEN 55 AND 80 THEN tgp END AS tgp,
           bool_or(td IS NOT NULL AND td NOT BETWEEN 5 AND 25) OVER (PARTITION BY area) AS td_gate,
           bool_or(tob IS NOT NULL AND tob NOT BETWEEN 45 AND 70) OVER (PARTITION BY area) AS tob_gate,
           bool_or(tgp IS NOT NULL AND tgp NOT BETWEEN 55 AND 80) OVER (PARTITION BY area) AS tgp_gate
    FROM firsts
),
bounds AS (
    SELECT *,
           last_value(CASE WHEN td IS NOT NULL THEN pos END IGNORE NULLS) OVER w_before AS td_p0,
           last_value(td IGNORE NULLS) OVER w_before AS td_v0,
           first_value(CASE WHEN td IS NOT NULL THEN pos END IGNORE NULLS) OVER w_after AS td_p1,
           first_value(td IGNORE NULLS) OVER w_after AS td_v1,
           last_value(CASE WHEN tob IS NOT NULL THEN pos END IGNORE NULLS) OVER w_before AS tob_p0,
           last_value(tob IGNORE NULLS) OVER w_before AS tob_v0,
           first_value(CASE WHEN tob IS NOT NULL THEN pos END IGNORE NULLS) OVER w_after AS tob_p1,
           first_value(tob IGNORE NULLS) OVER w_after AS tob_v1,
           last_value(CASE WHEN tgp IS NOT NULL THEN pos END IGNORE NULLS) OVER w_before AS tgp_p0,
           last_value(tgp IGNORE NULLS) OVER w_before AS tgp_v0,
           first_value(CASE WHEN tgp IS NOT NULL THEN pos END IGNORE NULLS) OVER w_after AS tgp_p1,
           first_value(tgp IGNORE NULLS) OVER w_after AS tgp_v1
    FROM masked
    WINDOW w_before AS (PARTITION BY area ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           w_after AS (PARTITION BY area ORDER BY pos ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
filled AS (
    SELECT area, anio, mes, pos,
           CASE WHEN td IS NOT NULL OR NOT td_gate THEN td
                WHEN td_p1 IS NULL THEN td_v0
                ELSE td_v0 + (td_v1 - td_v0) * (pos - td_p0) / (td_p1 - td_p0) END AS tasa_desocupacion,
           CASE WHEN tob IS NOT NULL OR NOT tob_gate THEN tob
                WHEN tob_p1 IS NULL THEN tob_v0
                ELSE tob_v0 + (tob_v1 - tob_v0) * (pos - tob_p0) / (tob_p1 - tob_p0) END AS tasa_ocupacion,
           CASE WHEN tgp IS NOT NULL OR NOT tgp_gate THEN tgp
                WHEN tgp_p1 IS NULL THEN tgp_v0
                ELSE tgp_v0 + (tgp_v1 - tgp_v0) * (pos - tgp_p0) / (tgp_p1 - tgp_p0) END AS tasa_global_participacion
    FROM bounds
)
SELECT area, make_date(anio, mes, 1) AS fecha, anio, mes, CAST((mes - 1) // 3 + 1 AS INTEGER) AS trimestre,
       tasa_desocupacion, tasa_ocupacion, tasa_global_participacion,
       round(tasa_desocupacion - lag(tasa_desocupacion, 12) OVER (PARTITION BY area ORDER BY pos), 2)
           AS variacion_anual_td
FROM filled
"""

ANNUAL_CHANGE_BY_MONTH_SQL = f"""
WITH clean AS ({CLEAN_RATE_SERIES_SQL})
SELECT c.area, c.fecha, c.tasa_desocupacion,
       round(c.tasa_desocupacion - p.tasa_desocupacion, 2) AS variacion_anual_mes
FROM clean c
LEFT JOIN clean p ON p.area = c.area AND p.fecha = c.fecha - INTERVAL 12 MONTH
"""

SERIES_LAGS_SQL = f"""
WITH clean AS ({CLEAN_RATE_SERIES_SQL})
SELECT area, fecha, tasa_desocupacion,
       lag(tasa_desocupacion, 1) OVER w AS td_lag1, lag(tasa_desocupacion, 2) OVER w AS td_lag2,
       lag(tasa_desocupacion, 3) OVER w AS td_lag3, lag(tasa_desocupacion, 12) OVER w AS td_lag12
FROM clean
WINDOW w AS (PARTITION BY area ORDER BY fecha)
"""

ROLLING_MEANS_SQL = f"""
WITH clean AS ({CLEAN_RATE_SERIES_SQL})
SELECT area, fecha,
       round(avg(tasa_desocupacion) OVER (PARTITION BY area ORDER BY fecha ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 3)
           AS td_ma3,
       round(avg(tasa_desocupacion) OVER (PARTITION BY area ORDER BY fecha ROWS BETWEEN 5 PRECEDING AND CURRENT ROW), 3)
           AS td_ma6
FROM clean
"""

LATEST_MONTHS_SQL = f"""
WITH clean AS ({CLEAN_RATE_SERIES_SQL}),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY fecha DESC) AS back
    FROM clean
)
SELECT area, CAST(count(*) OVER (PARTITION BY area) - back + 1 AS INTEGER) AS orden, fecha,
       tasa_desocupacion, tasa_ocupacion, tasa_global_participacion
FROM ranked
WHERE back <= 6
"""

SERIES_COVERAGE_SQL = f"""
WITH clean AS ({CLEAN_RATE_SERIES_SQL}),
raw AS (SELECT area, count(*) AS filas_crudas FROM rate_series GROUP BY area),
cov AS (
    SELECT area, count(*) AS filas, min(fecha) AS primera, max(fecha) AS ultima
    FROM clean GROUP BY area
)
SELECT r.area, r.filas_crudas, c.filas, c.primera, c.ultima,
       CAST(date_diff('month', c.primera, c.ultima) + 1 - c.filas AS INTEGER) AS meses_faltantes
FROM raw r LEFT JOIN cov c USING (area)
"""

SEASONAL_PROFILE_SQL = f"""
WITH clean AS ({CLEAN_RATE_SERIES_SQL})
SELECT area, mes, avg(tasa_desocupacion) AS td_promedio, count(tasa_desocupacion) AS n
FROM clean
WHERE tasa_desocupacion IS NOT NULL
GROUP BY area, mes
"""

RANGE_VIOLATIONS_SQL = """
WITH ranges(indicador, minimo, maximo) AS (
    VALUES ('tasa_desocupacion', 5.0, 25.0), ('tasa_ocupacion', 45.0, 70.0), ('tasa_global_participacion', 55.0, 80.0)
),
vals AS (
    SELECT 'tasa_desocupacion' AS indicador, tasa_desocupacion AS v FROM rate_series
    UNION ALL SELECT 'tasa_ocupacion', tasa_ocupacion FROM rate_series
    UNION ALL SELECT 'tasa_global_participacion', tasa_global_participacion FROM rate_series
)
SELECT r.indicador, CAST(r.minimo AS DOUBLE) AS minimo, CAST(r.maximo AS DOUBLE) AS maximo,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v)) AS evaluados,
       count(*) FILTER (WHERE v IS NOT NULL AND NOT isnan(v) AND (v < r.minimo OR v > r.maximo)) AS violaciones
FROM ranges r JOIN vals USING (indicador)
GROUP BY r.indicador, r.minimo, r.maximo
"""

_RATES_LONG = """
    SELECT area, fecha, 'tasa_desocupacion' AS indicador, tasa_desocupacion AS valor FROM clean
    UNION ALL SELECT area, fecha, 'tasa_ocupacion', tasa_ocupacion FROM clean
    UNION ALL SELECT area, fecha, 'tasa_global_participacion', tasa_global_participacion FROM clean
"""

def _mean_half_up(x: str, digits: int = 2) -> str:
    """SQL for the exact mean of DECIMAL(30,12) ``x`` rounded half away from zero (integer arithmetic)."""
    units = f"CAST(sum({x}) * 1000000000000 AS HUGEINT)"
    den = f"(CAST(count({x}) AS HUGEINT) * 1000000000000)"
    scale = 10 ** digits
    return (f"CAST(sign({units}) * ((2 * {scale} * abs({units}) + {den}) // (2 * {den})) AS DOUBLE) / {scale}")


INDICATOR_SUMMARY_SQL = f"""
WITH clean AS ({CLEAN_RATE_SERIES_SQL}),
long AS ({_RATES_LONG}),
last AS (SELECT area, max(fecha) AS fecha FROM clean GROUP BY area)
SELECT l.area, l.indicador, round(min(l.valor), 2) AS minimo, round(max(l.valor), 2) AS maximo,
       {_mean_half_up("CAST(l.valor AS DECIMAL(30, 12))")} AS promedio,
       round(max(CASE WHEN l.fecha = t.fecha THEN l.valor END), 2) AS ultimo
FROM long l JOIN last t USING (area)
GROUP BY l.area, l.indicador
"""

DESCRIBE_RATES_SQL = f"""
WITH clean AS ({CLEAN_RATE_SERIES_SQL}),
long AS ({_RATES_LONG}),
exact AS (SELECT area, indicador, valor, CAST(valor AS DECIMAL(30, 12)) AS x FROM long)
SELECT area, indicador, count(x) AS n, {_mean_half_up("x")} AS media,
       round(stddev_samp(valor), 2) AS desviacion, CAST(round(min(x), 2) AS DOUBLE) AS minimo,
       CAST(round(quantile_cont(x, 0.25), 2) AS DOUBLE) AS q1,
       CAST(round(quantile_cont(x, 0.5), 2) AS DOUBLE) AS mediana,
       CAST(round(quantile_cont(x, 0.75), 2) AS DOUBLE) AS q3, CAST(round(max(x), 2) AS DOUBLE) AS maximo
FROM exact
GROUP BY area, indicador
"""

RATE_CORRELATION_SQL = f"""
WITH clean AS ({CLEAN_RATE_SERIES_SQL}),
pairs AS (
    SELECT area, 'tasa_desocupacion' AS variable_1, 'tasa_ocupacion' AS variable_2,
           tasa_desocupacion AS x, tasa_ocupacion AS y FROM clean
    UNION ALL SELECT area, 'tasa_desocupacion', 'tasa_global_participacion', tasa_desocupacion,
           tasa_global_participacion FROM clean
    UNION ALL SELECT area, 'tasa_ocupacion', 'tasa_global_participacion', tasa_ocupacion,
           tasa_global_participacion FROM clean
),
both_present AS (SELECT * FROM pairs WHERE x IS NOT NULL AND y IS NOT NULL),
grouped AS (
    SELECT area, variable_1, variable_2, count(*) AS n, corr(y, x) AS r,
           min(x) = max(x) OR min(y) = max(y) AS constante
    FROM both_present GROUP BY area, variable_1, variable_2
),
keys AS (SELECT DISTINCT area, variable_1, variable_2 FROM pairs)
SELECT k.area, k.variable_1, k.variable_2, coalesce(g.n, 0) AS n,
       CASE WHEN g.n >= 2 AND NOT g.constante THEN g.r END AS r
FROM keys k LEFT JOIN grouped g USING (area, variable_1, variable_2)
"""

PERIOD_GROUP_DESCRIPTIVES_SQL = f"""
WITH clean AS ({CLEAN_RATE_SERIES_SQL}),
td AS (SELECT area, anio, tasa_desocupacion AS v FROM clean WHERE tasa_desocupacion IS NOT NULL),
samples AS (
    SELECT area, 'A' AS grupo, avg(v) AS valor FROM td WHERE anio BETWEEN 2015 AND 2024 GROUP BY area, anio
    UNION ALL SELECT area, 'B', v FROM td WHERE anio BETWEEN 2023 AND 2024
    UNION ALL SELECT area, 'C', v FROM td WHERE anio BETWEEN 2025 AND 2026
)
SELECT area, grupo, count(*) AS n, avg(valor) AS media, stddev_samp(valor) AS desviacion,
       min(valor) AS minimo, max(valor) AS maximo
FROM samples
GROUP BY area, grupo
"""

HOLDOUT_SPLIT_SQL = f"""
WITH clean AS ({CLEAN_RATE_SERIES_SQL}),
ranked AS (
    SELECT area, fecha, row_number() OVER (PARTITION BY area ORDER BY fecha) AS posicion,
           count(*) OVER (PARTITION BY area) AS n
    FROM clean WHERE tasa_desocupacion IS NOT NULL
)
SELECT area, fecha, CAST(posicion AS INTEGER) AS posicion,
       CASE WHEN posicion <= floor(CAST(0.8 AS DOUBLE) * n) THEN 'train' ELSE 'test' END AS split_ratio,
       CASE WHEN posicion > n - greatest(6, floor(CAST(0.2 AS DOUBLE) * n)) THEN 'test' ELSE 'train' END
           AS split_min_test
FROM ranked
"""

INTERPOLATE_GAPS_SQL = f"""
WITH clean AS ({CLEAN_RATE_SERIES_SQL}),
span AS (SELECT area, min(fecha) AS primera, max(fecha) AS ultima FROM clean GROUP BY area),
months AS (
    SELECT area, CAST(unnest(generate_series(CAST(primera AS TIMESTAMP), CAST(ultima AS TIMESTAMP),
                                             INTERVAL 1 MONTH)) AS DATE) AS fecha
    FROM span
),
grid AS (
    SELECT m.area, m.fecha, c.tasa_desocupacion AS v,
           year(m.fecha) * 12 + month(m.fecha) AS idx
    FROM months m LEFT JOIN clean c USING (area, fecha)
),
bounds AS (
    SELECT *,
           last_value(CASE WHEN v IS NOT NULL THEN idx END IGNORE NULLS) OVER w_before AS p0,
           last_value(v IGNORE NULLS) OVER w_before AS v0,
           first_value(CASE WHEN v IS NOT NULL THEN idx END IGNORE NULLS) OVER w_after AS p1,
           first_value(v IGNORE NULLS) OVER w_after AS v1
    FROM grid
    WINDOW w_before AS (PARTITION BY area ORDER BY idx ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
           w_after AS (PARTITION BY area ORDER BY idx ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT area, fecha,
       CASE WHEN v IS NOT NULL THEN v WHEN v0 IS NULL THEN NULL WHEN v1 IS NULL THEN v0
            ELSE v0 + (v1 - v0) * (idx - p0) / (p1 - p0) END AS td,
       v IS NULL AS imputado
FROM bounds
"""

SEASONALLY_ADJUSTED_SERIES_SQL = f"""
WITH regular AS ({INTERPOLATE_GAPS_SQL}),
trend AS (
    SELECT area, fecha, td, month(fecha) AS mes,
           CASE WHEN count(td) OVER w = 13
                THEN (sum(td) OVER w - 0.5 * (lag(td, 6) OVER s + lead(td, 6) OVER s)) / 12 END AS t
    FROM regular
    WINDOW s AS (PARTITION BY area ORDER BY fecha),
           w AS (PARTITION BY area ORDER BY fecha ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
),
months AS (SELECT area, mes, avg(td - t) AS m FROM trend GROUP BY area, mes HAVING count(td - t) > 0),
levels AS (SELECT area, avg(m) AS nivel FROM months GROUP BY area HAVING count(*) = 12),
adjusted AS (
    SELECT area, fecha, td, t, m - nivel AS e, td - (m - nivel) AS a
    FROM trend LEFT JOIN (months JOIN levels USING (area)) USING (area, mes)
)
SELECT area, fecha, td, CAST(round(CAST(t AS DECIMAL(30, 10)), 6) AS DOUBLE) AS tendencia,
       CAST(round(CAST(e AS DECIMAL(30, 10)), 6) AS DOUBLE) AS estacional,
       CAST(round(CAST(a AS DECIMAL(30, 10)), 6) AS DOUBLE) AS td_ajustada,
       CAST(round(CAST(a - lag(a) OVER (PARTITION BY area ORDER BY fecha) AS DECIMAL(30, 10)), 6) AS DOUBLE) AS cambio_mensual
FROM adjusted
"""

FEATURE_MATRIX_SQL = f"""
WITH clean AS ({CLEAN_RATE_SERIES_SQL}),
feats AS (
    SELECT area, fecha, mes, tasa_desocupacion,
           lag(tasa_desocupacion, 1) OVER w AS td_lag1, lag(tasa_desocupacion, 2) OVER w AS td_lag2,
           lag(tasa_desocupacion, 3) OVER w AS td_lag3, lag(tasa_desocupacion, 12) OVER w AS td_lag12,
           round(avg(tasa_desocupacion) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW), 3) AS td_ma3,
           round(avg(tasa_desocupacion) OVER (w ROWS BETWEEN 5 PRECEDING AND CURRENT ROW), 3) AS td_ma6,
           variacion_anual_td
    FROM clean
    WINDOW w AS (PARTITION BY area ORDER BY fecha)
)
SELECT area, fecha, tasa_desocupacion, td_lag1, td_lag2, td_lag3, td_lag12, td_ma3, td_ma6, variacion_anual_td,
       mes = 2 AS mes_2, mes = 3 AS mes_3, mes = 4 AS mes_4, mes = 5 AS mes_5, mes = 6 AS mes_6, mes = 7 AS mes_7,
       mes = 8 AS mes_8, mes = 9 AS mes_9, mes = 10 AS mes_10, mes = 11 AS mes_11, mes = 12 AS mes_12
FROM feats
WHERE tasa_desocupacion IS NOT NULL AND td_lag1 IS NOT NULL AND td_lag2 IS NOT NULL AND td_lag3 IS NOT NULL
  AND td_lag12 IS NOT NULL AND td_ma3 IS NOT NULL AND td_ma6 IS NOT NULL AND variacion_anual_td IS NOT NULL
"""

CONSOLIDATE_MODELLING_TABLE_SQL = f"""
WITH clean AS ({CLEAN_RATE_SERIES_SQL}),
enrol AS ({CLEAN_ENROLMENT_SQL}),
totals AS (
    SELECT 2019 AS anio, CAST(sum(inscritos_2019) AS BIGINT) AS total_inscritos_sena FROM enrol
    UNION ALL SELECT 2020, CAST(sum(inscritos_2020) AS BIGINT) FROM enrol
)
SELECT c.*, t.total_inscritos_sena FROM clean c LEFT JOIN totals t USING (anio)
"""

_SERIES_CHECKS_SQL = """
WITH rows AS (
    SELECT *, lag(anio * 100 + mes) OVER (PARTITION BY area ORDER BY row_no) AS prev
    FROM rate_series
)
SELECT area, count(*) AS filas, count(*) >= 12 AS minimo_filas,
       count(*) FILTER (WHERE tasa_desocupacion IS NULL OR isnan(tasa_desocupacion) OR tasa_ocupacion IS NULL
                        OR isnan(tasa_ocupacion) OR tasa_global_participacion IS NULL
                        OR isnan(tasa_global_participacion)) = 0 AS sin_nulos,
       count(*) FILTER (WHERE (NOT isnan(tasa_desocupacion) AND tasa_desocupacion NOT BETWEEN 5 AND 25)
                        OR (NOT isnan(tasa_ocupacion) AND tasa_ocupacion NOT BETWEEN 45 AND 70)
                        OR (NOT isnan(tasa_global_participacion)
                            AND tasa_global_participacion NOT BETWEEN 55 AND 80)) = 0 AS en_rango,
       count(*) FILTER (WHERE prev > anio * 100 + mes) = 0 AS ordenada,
       count(DISTINCT (anio, mes)) = count(*) AS sin_duplicados,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(fecha, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                                           AND try_strptime(fecha, '%Y-%m-%d') IS NOT NULL, false)) = 0
           AS fechas_validas
FROM rows
GROUP BY area
"""

SERIES_CONTRACT_SQL = f"""
WITH checks AS ({_SERIES_CHECKS_SQL})
SELECT *, minimo_filas AND sin_nulos AND en_rango AND ordenada AND sin_duplicados AND fechas_validas AS cumple
FROM checks
"""
