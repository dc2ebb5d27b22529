"""Household-survey microdata: decoding to the labour fact and respondent summaries.

The load is a single narrow projection plus one broadcast lookup of the
department dimension, so it runs without a shuffle at any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tasalab import presets
from tasalab.functions import nan_to_null
from tasalab.operators.joins import dimension


def survey_year(source_file) -> Column:
    """Year of the ``geih/<year>/`` folder a file landed in."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, r"^geih/([0-9]{4})/", 1).try_cast("int")


def decode(c: Column, mapping: dict, default: str = presets.UNKNOWN_CODE) -> Column:
    out = None
    for code, label in mapping.items():
        out = F.when(c == code, label) if out is None else out.when(c == code, label)
    return out.otherwise(default)


def age_band(age: Column, bands=presets.AGE_BANDS) -> Column:
    out = None
    for label, lo, hi in bands:
        cond = (age >= lo) if hi is None else age.between(lo, hi)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out


def pad_code(c: Column, width: int = 2) -> Column:
    """Decimal text left-padded with '0' to ``width``; longer codes are kept whole."""
    s = c.cast("string")
    return F.when(F.length(s) >= width, s).otherwise(F.lpad(s, width, "0"))


def microdata_fact(persons: DataFrame, departments: DataFrame, years=presets.SURVEY_YEARS) -> DataFrame:
    """One decoded fact row per respondent line of the given year folders, repeated lines included."""
    yr = survey_year("source_file")
    rows = persons.where(F.col("source_file").rlike("^geih/(" + "|".join(str(y) for y in years) + ")/"))
    mes = F.coalesce(F.col("mes"), F.lit(1))
    rows = rows.select("person_id", "source_file", (yr * 100 + mes).cast("int").alias("id_periodo"),
                       pad_code(F.col("dpto")).alias("codigo_dane"),
                       decode(F.col("p6020"), presets.SEX_CODES).alias("sexo"),
                       age_band(F.col("p6040")).alias("grupo_edad"),
                       decode(F.col("clase"), presets.ZONE_CODES).alias("zona"),
                       F.col("p6210").cast("string").alias("nivel_educativo"),
                       F.col("rama2d").cast("string").alias("rama_actividad"),
                       F.col("p6430").cast("string").alias("posicion_ocupacional"),
                       nan_to_null("inglabo").alias("ingreso_laboral"))
    codes = dimension(departments.select(F.col("codigo_dane").alias("_code")))
    out = rows.join(codes, rows["codigo_dane"] == codes["_code"], "left")
    return out.select("person_id", "source_file", "id_periodo", F.col("_code").alias("id_departamento"), "sexo",
                      "grupo_edad", "zona", "nivel_educativo", "rama_actividad", "posicion_ocupacional",
                      "ingreso_laboral", F.lit("GEIH").alias("fuente"))


def respondent_counts(fact: DataFrame) -> DataFrame:
    """Rows and rows with income per period, department, sex, age band and zone (NULL its own value)."""
    return fact.groupBy("id_periodo", "id_departamento", "sexo", "grupo_edad", "zona").agg(
        F.count(F.lit(1)).alias("filas"), F.count("ingreso_laboral").alias("con_ingreso"))


def households_approx(persons: DataFrame, years=presets.SURVEY_YEARS, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct households per survey year and department."""
    rows = persons.where(F.col("source_file").rlike("^geih/(" + "|".join(str(y) for y in years) + ")/"))
    return rows.groupBy(survey_year("source_file").alias("anio"), "dpto").agg(
        F.count(F.lit(1)).alias("filas"), F.approx_count_distinct("household_id", rsd).cast("long").alias("hogares_aprox"))


def files_per_period(fact: DataFrame) -> DataFrame:
    """Rows per source file and period of the respondent fact."""
    return fact.groupBy("source_file", "id_periodo").agg(F.count(F.lit(1)).alias("filas"))
