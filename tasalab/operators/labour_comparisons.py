"""Comparisons between population groups and years: income gaps, inequality, and what moved unemployment.

All start from one row per surveyed person (``weighted_rates.respondents``).
People are first summed up by the few codes or incomes that matter, so that a
department with a large part of all rows is only a few more sums.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasalab.operators.joins import staged
from tasalab.operators.stats import join_null_safe
from tasalab.operators.weighted_rates import EMPLOYED, UNEMPLOYED

#: Survey columns that a comparison of incomes needs of each person: education, job position and income.
WORK_DETAILS = ("p6210", "p6430", "inglabo")
UNKNOWN_INCOME = 999_999_999  # the survey's code for an income that was not told
WOMAN, MAN = "Mujer", "Hombre"
GROUP = ["anio", "id_departamento"]
STEPS = 200  # income classes for each factor of e


def workers(people: DataFrame) -> DataFrame:
    """Employed persons with a known income and without contradictory details, with the survey year ``anio``."""
    income = F.col("inglabo")
    known = (income > 0) & ~F.isnan(income) & (income != float("inf")) & (income != UNKNOWN_INCOME)
    return (people.where(F.col("motivo").isNull() & (F.col("condicion") == EMPLOYED) & F.col("detalle_unico") & known)
            .withColumn("anio", F.floor(F.col("id_periodo") / 100).cast("int")))


def income_gap(employed: DataFrame) -> DataFrame:
    """How much less women earn than men, per year and department, in percent of men's mean income.

    ``brecha_ajustada`` compares women only with men of the same age band,
    education, position and zone, weighted by the women of each such kind;
    ``comparables`` is the percentage of women who have such men.
    """
    def total(what: Column, sex: str) -> Column:
        return F.sum(F.when(F.col("sexo") == sex, what).otherwise(0))

    fex, one = F.col("fex"), F.lit(1)
    kinds = employed.groupBy(*GROUP, "grupo_edad", "p6210", "p6430", "zona").agg(
        total(one, WOMAN).alias("mujeres"), total(one, MAN).alias("hombres"),
        total(fex, WOMAN).alias("fw"), total(fex, MAN).alias("fm"),
        total(fex * F.col("inglabo"), WOMAN).alias("yw"), total(fex * F.col("inglabo"), MAN).alias("ym"))
    both = (F.col("mujeres") > 0) & (F.col("hombres") > 0)
    sums = kinds.where("mujeres + hombres > 0").groupBy(*GROUP).agg(
        *[F.sum(c).alias(c) for c in ("mujeres", "hombres", "fw", "fm", "yw", "ym")],
        F.sum(F.when(both, F.col("yw"))).alias("own"), F.sum(F.when(both, F.col("fw") * F.col("ym") / F.col("fm"))).alias("alike"),
        F.sum(F.when(both, F.col("fw")).otherwise(0.0)).alias("compared"))

    def gap(women: Column, men: Column) -> Column:
        return F.round(100 * (1 - F.try_divide(women, men)), 6)

    return sums.select(
        *GROUP, "mujeres", "hombres",
        F.when((F.col("mujeres") > 0) & (F.col("hombres") > 0),
               gap(F.try_divide(F.col("yw"), F.col("fw")), F.try_divide(F.col("ym"), F.col("fm")))).alias("brecha"),
        gap(F.col("own"), F.col("alike")).alias("brecha_ajustada"),
        F.round(100 * F.try_divide(F.col("compared"), F.col("fw")), 6).alias("comparables"))


def income_inequality(employed: DataFrame) -> DataFrame:
    """Gini coefficient, top tenth's share and Palma ratio of labour income per year and department.

    Incomes are summed up by value and put in narrow classes.  The running
    totals of the classes are few, and those within a class start from them, so
    no task sorts a whole department.
    """
    keys = [*GROUP, "_class"]
    values = staged(employed.withColumn("_class", F.floor(F.log("inglabo") * STEPS)).groupBy(*keys, "inglabo")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("fex").alias("w")), "ingresos")
    amount = F.col("w") * F.col("inglabo")
    group = Window.partitionBy(*GROUP)
    before = group.orderBy("_class").rowsBetween(Window.unboundedPreceding, -1)
    classes = values.groupBy(*keys).agg(F.sum("w").alias("cw"), F.sum(amount).alias("cy")).select(
        *keys, F.sum("cw").over(group).alias("people"), F.sum("cy").over(group).alias("income"),
        F.coalesce(F.sum("cw").over(before), F.lit(0.0)).alias("people_before"),
        F.coalesce(F.sum("cy").over(before), F.lit(0.0)).alias("income_before"))
    upto = Window.partitionBy(*keys).orderBy("inglabo").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = join_null_safe(values, classes, keys).select(
        *GROUP, "n", "w", "inglabo", "people", "income", (F.col("people_before") + F.sum("w").over(upto)).alias("p"),
        (F.col("income_before") + F.sum(amount).over(upto)).alias("y"))

    def part(people: Column) -> Column:
        return F.sum(F.greatest(F.lit(0.0), F.least(F.col("w"), people)) * F.col("inglabo"))

    whole = placed.groupBy(*GROUP).agg(
        F.sum("n").alias("trabajadores"), F.sum("w").alias("ocupados"), F.first("income").alias("income"),
        F.sum(F.col("w") / F.col("people") * (2 * F.col("y") - amount) / F.col("income")).alias("under"),
        part(F.col("p") - 0.9 * F.col("people")).alias("top"),
        part(0.4 * F.col("people") - F.col("p") + F.col("w")).alias("bottom"))
    return whole.select(*GROUP, "trabajadores", "ocupados", F.round(F.greatest(F.lit(0.0), 1 - F.col("under")), 6).alias("gini"),
                        F.round(100 * F.col("top") / F.col("income"), 6).alias("decil_superior"),
                        F.round(F.col("top") / F.col("bottom"), 6).alias("palma"))


def unemployment_drivers(people: DataFrame, years: Sequence[int]) -> DataFrame:
    """What each population group added to the change of the unemployment rate between two years.

    A group adds by its own rate (``efecto_tasa``) and by its share of the labour
    force (``efecto_peso``).  Within each breakdown all effects add up to the
    whole change.  A group that one year lacks keeps the other year's rate.
    """
    groups = ["id_departamento", "sexo", "grupo_edad", "zona"]
    sums = (people.where(F.col("motivo").isNull() & F.col("condicion").isin(EMPLOYED, UNEMPLOYED))
            .groupBy("id_periodo", *groups)
            .agg(F.sum("fex").alias("a"), F.sum(F.when(F.col("condicion") == UNEMPLOYED, F.col("fex")).otherwise(0.0)).alias("d")))
    cuts = [F.struct(F.lit(name.removeprefix("id_")).alias("corte"), F.col(name).alias("valor")) for name in groups]
    cuts.append(F.struct(F.lit("mes").alias("corte"), (F.col("id_periodo") % 100).cast("string").alias("valor")))
    year = F.floor(F.col("id_periodo") / 100)
    wide = sums.select("id_periodo", "a", "d", F.inline(F.array(*cuts))).groupBy("corte", "valor").agg(
        *[F.sum(F.when(year == y, F.col(c)).otherwise(0.0)).alias(f"{c}{i}") for i, y in enumerate(years) for c in "ad"])
    cut = Window.partitionBy("corte")  # the few groups of one breakdown
    wide = wide.select("*", *[F.sum(f"{c}{i}").over(cut).alias(f"{c}{i}_all") for i in (0, 1) for c in "ad"])
    wide = wide.where("a0_all > 0 AND a1_all > 0 AND a0 + a1 > 0")
    share = [F.col(f"a{i}") / F.col(f"a{i}_all") for i in (0, 1)]
    own = [F.try_divide(100 * F.col(f"d{i}"), F.col(f"a{i}")) for i in (0, 1)]
    rate = [F.coalesce(own[0], own[1]), F.coalesce(own[1], own[0])]
    overall = [100 * F.col(f"d{i}_all") / F.col(f"a{i}_all") for i in (0, 1)]
    return wide.select(
        "corte", "valor", *[share[i].alias(f"peso_{y}") for i, y in enumerate(years)],
        *[rate[i].alias(f"tasa_{y}") for i, y in enumerate(years)],
        F.round((share[0] + share[1]) / 2 * (rate[1] - rate[0]), 6).alias("efecto_tasa"),
        F.round((share[1] - share[0]) * (rate[0] + rate[1] - overall[0] - overall[1]) / 2, 6).alias("efecto_peso"))
