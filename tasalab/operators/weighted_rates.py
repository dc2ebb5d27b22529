"""Weighted labour rates of the survey microdata, and how precise they are.

A respondent's survey lines and labour answers are each reduced to one row per
person before they are joined on the person, so no other key is shuffled while
the rows are many.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasalab import presets
from tasalab.functions import period_id
from tasalab.operators.joins import dimension, staged
from tasalab.operators.microdata import age_band, decode, pad_code, survey_year

EMPLOYED, UNEMPLOYED, INACTIVE = 1, 2, 3
MINIMUM_AGE = 15


def respondents(persons: DataFrame, labour: DataFrame, departments: DataFrame, years=presets.SURVEY_YEARS,
                details: Sequence[str] = ()) -> DataFrame:
    """One row per person of the given years with groups, labour status and weight.

    ``motivo`` tells why a person does not count and is NULL for those who do:
    'datos_contradictorios' (the person's lines differ), 'sin_encuesta_laboral',
    'menor_de_edad' (under 15 or of unknown age), 'sin_condicion' or 'sin_factor'.
    ``hogar_unico`` is false when the lines name several households.  The columns
    ``details`` of the survey lines are kept, and ``detalle_unico`` is false when
    the lines differ in one of them.
    """
    facts = F.struct(survey_year("source_file").alias("anio"), "mes", "p6020", "p6040", "dpto", "clase")
    people = (persons.withColumn("_facts", facts).where(F.col("_facts.anio").isin(list(years)))
              .groupBy("person_id").agg(F.min("_facts").alias("_p"), F.max("_facts").alias("_q"),
                                        F.min("household_id").alias("household_id"),
                                        F.max("household_id").alias("_household"),
                                        *([F.min(F.struct(*details)).alias("_d"), F.max(F.struct(*details)).alias("_e")]
                                          if details else [])))
    answers = labour.groupBy("person_id").agg(
        F.max_by(F.struct("condicion", "informal", "fex"), "landed_at").alias("_a"))
    codes = dimension(departments.select(F.col("codigo_dane").alias("id_departamento")))
    fex = F.col("_a.fex")
    reason = (F.when(~F.col("_p").eqNullSafe(F.col("_q")), "datos_contradictorios")
              .when(F.col("_a").isNull(), "sin_encuesta_laboral")
              .when(~F.coalesce(F.col("_p.p6040") >= MINIMUM_AGE, F.lit(False)), "menor_de_edad")
              .when(~F.coalesce(F.col("_a.condicion").isin(EMPLOYED, UNEMPLOYED, INACTIVE), F.lit(False)), "sin_condicion")
              .when(fex.isNull() | F.isnan(fex) | (fex <= 0) | (fex == float("inf")), "sin_factor"))
    rows = people.join(answers, "person_id", "left").select(
        "person_id", "household_id", (F.col("household_id") == F.col("_household")).alias("hogar_unico"),
        period_id("_p.anio", F.coalesce("_p.mes", F.lit(1))).cast("int").alias("id_periodo"),
        pad_code(F.col("_p.dpto")).alias("_code"), decode(F.col("_p.p6020"), presets.SEX_CODES).alias("sexo"),
        age_band(F.col("_p.p6040")).alias("grupo_edad"), decode(F.col("_p.clase"), presets.ZONE_CODES).alias("zona"),
        "_a.condicion", "_a.informal", "_a.fex", reason.alias("motivo"),
        *(["_d.*", F.col("_d").eqNullSafe(F.col("_e")).alias("detalle_unico")] if details else []))
    return rows.join(codes, F.col("_code") == F.col("id_departamento"), "left").drop("_code")


def left_out(people: DataFrame) -> DataFrame:
    """The persons who do not count, with the reason."""
    return people.where("motivo is not null").select("person_id", "motivo")


def labour_rates(people: DataFrame) -> DataFrame:
    """Population totals and rates per month, overall and per department, sex, age band and zone.

    Weights are summed once per combination of groups; the few sums are then added up for each breakdown.
    """
    def weight(condition) -> F.Column:
        return F.coalesce(F.sum(F.when(condition, F.col("fex"))), F.lit(0.0))

    employed = F.col("condicion") == EMPLOYED
    groups = ["id_departamento", "sexo", "grupo_edad", "zona"]
    sums = people.where("motivo is null").groupBy("id_periodo", *groups).agg(
        F.sum("fex").alias("poblacion"), weight(employed).alias("ocupados"),
        weight(F.col("condicion") == UNEMPLOYED).alias("desocupados"),
        weight(employed & (F.col("informal") == 1)).alias("_informal"),
        weight(employed & F.col("informal").isin(0, 1)).alias("_known"))
    cuts = [F.struct(F.lit("total").alias("corte"), F.lit("Total").alias("valor")),
            *[F.struct(F.lit(g.removeprefix("id_")).alias("corte"), F.col(g).alias("valor")) for g in groups]]
    measures = ["poblacion", "ocupados", "desocupados", "_informal", "_known"]
    totals = (sums.select("id_periodo", *measures, F.inline(F.array(*cuts)))
              .groupBy("id_periodo", "corte", "valor").agg(*[F.sum(m).alias(m) for m in measures]))
    active = F.col("ocupados") + F.col("desocupados")

    def percent(part, whole) -> F.Column:
        return F.try_divide(100 * part, whole)

    return totals.select(
        "id_periodo", "corte", "valor", "poblacion", "ocupados", "desocupados",
        percent(F.col("desocupados"), active).alias("tasa_desocupacion"),
        percent(F.col("ocupados"), F.col("poblacion")).alias("tasa_ocupacion"),
        percent(active, F.col("poblacion")).alias("tasa_global_participacion"),
        percent(F.col("_informal"), F.col("_known")).alias("tasa_informalidad"))


def rate_precision(people: DataFrame) -> DataFrame:
    """Unemployment rate per month and department with its sampling error, households being the sampling clusters.

    Household sums are written once and read twice: for the rate and for each household's distance from it.
    """
    group = ["id_periodo", "id_departamento"]
    force = people.where(F.col("motivo").isNull() & F.col("hogar_unico") & F.col("condicion").isin(EMPLOYED, UNEMPLOYED))
    households = staged(force.groupBy(*group, "household_id").agg(
        F.sum("fex").alias("a"), F.sum(F.when(F.col("condicion") == UNEMPLOYED, F.col("fex")).otherwise(0.0)).alias("d")),
        "hogares")
    rates = households.groupBy(*group).agg(F.count(F.lit(1)).alias("hogares"), F.sum("a").alias("total"),
                                           (F.sum("d") / F.sum("a")).alias("r"))
    left, right = households.alias("h"), rates.alias("g")
    same = (F.col("h.id_periodo") == F.col("g.id_periodo")) & F.col("h.id_departamento").eqNullSafe(
        F.col("g.id_departamento"))
    distance = (F.col("d") - F.col("r") * F.col("a")) / F.col("total")
    spread = (left.join(right, same).groupBy("g.id_periodo", "g.id_departamento", "hogares", "r")
              .agg(F.sum(distance * distance).alias("z2")))
    count = F.col("hogares")
    error = F.when(count > 1, 100 * F.sqrt(count / F.nullif(count - 1, F.lit(0)) * F.col("z2")))
    rate = 100 * F.col("r")
    return spread.select(*group, "hogares", rate.alias("tasa_desocupacion"), F.round(error, 6).alias("error_estandar"),
                         F.round(F.try_divide(100 * error, rate), 6).alias("cv"))
