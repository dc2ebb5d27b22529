"""Informality workbooks as cell tables ``(file, sheet, row, col, value)``, zero-based.

Row 10 carries the year on the first column of each year block, row 11 the
moving-quarter labels, column 0 the row labels.  The sheet of city rates has
data from row 12; the sheet of sex blocks from row 13.  All steps are joins and
windows keyed by workbook, so any number of workbooks is processed at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasalab.functions import in_calendar, month_number, nonblank, period_id, round_text_half_even, strip_space
from tasalab.operators.joins import dimension, staged

RATES_SHEET = "Prop informalidad"
SEX_SHEET = "Sexo"
SEX_MARKERS = {"Hombres": "Hombre", "Mujeres": "Mujer"}
BLOCK_LABELS = ["Hombres", "Mujeres", "Formal", "Informal"]
YEAR_ROW, LABEL_ROW = 10, 11
EDITION = r"(?i)-([a-z]{3})([0-9]{4})-([a-z]{3})([0-9]{4})"


def workbook_periods(cells: DataFrame) -> DataFrame:
    """Period of each column from the carried year header and the moving-quarter label.

    The year is carried rightwards from the nearest row-10 cell (from col 1)
    holding an integer, optionally written with '.0'.  The label's first three
    letters give the start month; its first stand-alone two-digit number gives
    the start year (2000 + n), else the header year.  The period is the month
    after the start.
    """
    head = cells.where((F.col("row").isin(YEAR_ROW, LABEL_ROW)) & (F.col("col") >= 1))
    year_txt = strip_space("value")
    year = F.when((F.col("row") == YEAR_ROW) & year_txt.rlike(r"^[0-9]+(\.0)?$"),
                  F.regexp_extract(year_txt, r"^([0-9]+)", 1).try_cast("int"))
    w = (Window.partitionBy("file", "sheet").orderBy("col", "row")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = head.select("file", "sheet", "row", "col", "value", F.last(year, True).over(w).alias("anio_encabezado"))
    labels = carried.where(F.col("row") == LABEL_ROW)
    etiqueta = F.lower(strip_space("value"))
    start_m = month_number(F.substring(etiqueta, 1, 3))
    yy = F.regexp_extract(etiqueta, r"(?U)\b([0-9]{2})\b", 1)
    start_y = F.coalesce(F.when(yy != "", F.lit(2000) + yy.cast("int")), F.col("anio_encabezado"))
    period = F.when(start_m.isNotNull() & start_y.isNotNull(), F.add_months(F.make_date(start_y, start_m, F.lit(1)), 1))
    return labels.select("file", "sheet", "col", "anio_encabezado", etiqueta.alias("etiqueta"),
                         F.year(period).alias("anio"), F.month(period).alias("mes"))


def _sheet_rows(cells: DataFrame, first_row: int) -> DataFrame:
    """One row per sheet row from ``first_row`` on: its label and the cells to its right. A row has a value per period."""
    right = F.struct("col", "value")
    return (cells.where(F.col("row") >= first_row).groupBy("file", "sheet", "row")
            .agg(F.max(F.when(F.col("col") == 0, F.col("value"))).alias("label"),
                 F.collect_list(F.when(F.col("col") >= 1, right)).alias("cells")))


def _with_period(rows: DataFrame, cells: DataFrame) -> DataFrame:
    """``rows`` with the period of their column; columns without one are dropped."""
    periods = workbook_periods(cells).where(F.col("anio").isNotNull()).select("file", "sheet", "col", "anio", "mes")
    return rows.join(periods, ["file", "sheet", "col"])


def _rate_values(rows: DataFrame) -> DataFrame:
    """The rates of rows with a label, rounded to 2 (halves to even)."""
    labelled = rows.withColumn("ciudad", nonblank("label")).where(F.col("ciudad").isNotNull())
    return (labelled.select("file", "sheet", "row", "ciudad", F.inline("cells"))
            .withColumn("tasa_informalidad", round_text_half_even("value", 2)).drop("value")
            .where(F.col("tasa_informalidad").isNotNull()))


def _sex_values(rows: DataFrame) -> DataFrame:
    """Formal and informal head counts of each marker row, from the two rows below it by row number."""
    below = Window.partitionBy("file", "sheet").orderBy("row")
    label = strip_space("label")
    place = F.when(~label.isin(*BLOCK_LABELS) & (label != ""), label)
    sexes = F.create_map(*[x for k, v in SEX_MARKERS.items() for x in (F.lit(k), F.lit(v))])
    first, second = (F.lead(F.struct("row", "cells"), away).over(below) for away in (1, 2))
    blocks = (rows.select("*", F.last(place, True).over(below.rowsBetween(Window.unboundedPreceding, -1)).alias("geografia"),
                          sexes[label].alias("sexo"), first.alias("first"), second.alias("second"))
              .where(F.col("sexo").isNotNull()))

    def at(away: int) -> Column:
        found = [F.when(F.col(f"{name}.row") == F.col("row") + away, F.col(f"{name}.cells")) for name in ("first", "second")]
        return F.transform(F.coalesce(*found), lambda cell: F.struct(cell["col"].alias("col"), cell["value"].alias("value"), F.lit(away).alias("away")))

    values = (blocks.select("file", "sheet", "row", "geografia", "sexo", F.inline(F.concat(at(1), at(2))))
              .groupBy("file", "sheet", "row", "col", "geografia", "sexo")
              .agg(*[F.max(F.when(F.col("away") == away, round_text_half_even("value", 1))).alias(name)
                     for away, name in ((1, "formal"), (2, "informal"))])
              .where(F.col("formal").isNotNull() & F.col("informal").isNotNull()))
    total = F.bround((F.col("formal").cast("decimal(38,1)") + F.col("informal").cast("decimal(38,1)")), 1)
    return values.withColumn("total", total.cast("double"))


def city_rates(cells: DataFrame, first_row: int = 12, sheet: str = RATES_SHEET) -> DataFrame:
    """One row per workbook, city row and period column with the rate rounded to 2 (halves to even)."""
    cells = cells.where(F.col("sheet") == sheet)
    return (_with_period(_rate_values(_sheet_rows(cells, first_row)), cells)
            .select("file", "row", "col", "ciudad", "anio", "mes", "tasa_informalidad"))


def sex_counts(cells: DataFrame, first_row: int = 13, sheet: str = SEX_SHEET) -> DataFrame:
    """Formal, informal and total employed per sex block, geography and period.

    A marker row ('Hombres' / 'Mujeres' in column 0) is followed by the formal
    row and then the informal row, by row number.  The geography is the nearest
    label above the marker that is not a block label.
    """
    cells = cells.where(F.col("sheet") == sheet)
    return (_with_period(_sex_values(_sheet_rows(cells, first_row)), cells)
            .select("file", "row", "col", "geografia", "sexo", "anio", "mes", "formal", "informal", "total"))


def edition_of(file) -> Column:
    """Edition month of a workbook (its second month-year), as ``anio * 100 + mes``."""
    f = F.col(file) if isinstance(file, str) else file
    mm = month_number(F.lower(F.regexp_extract(f, EDITION, 3)))
    yy = F.regexp_extract(f, EDITION, 4)
    return F.when(mm.isNotNull() & (yy != ""), yy.cast("int") * 100 + mm)


def informality_rows(cells: DataFrame) -> DataFrame:
    """City rates (sexo 'Total') and per-sex head counts in one schema, before choosing editions.

    The cells of both sheets are gathered into rows once.
    """
    cells = cells.where(F.col("sheet").isin(RATES_SHEET, SEX_SHEET))
    rows = staged(_sheet_rows(cells, 12), "sheet-rows")
    none = F.lit(None).cast("double")
    rates = _rate_values(rows.where(F.col("sheet") == RATES_SHEET)).select(
        "file", "sheet", "row", "col", "ciudad", F.lit("Total").alias("sexo"), "tasa_informalidad",
        none.alias("ocupados_total"), none.alias("ocupados_formal"), none.alias("ocupados_informal"))
    counts = _sex_values(rows.where((F.col("sheet") == SEX_SHEET) & (F.col("row") >= 13))).select(
        "file", "sheet", "row", "col", F.col("geografia").alias("ciudad"), "sexo", none.alias("tasa_informalidad"),
        F.col("total").alias("ocupados_total"), F.col("formal").alias("ocupados_formal"), F.col("informal").alias("ocupados_informal"))
    dated = _with_period(rates.unionByName(counts), cells).withColumn("id_periodo", period_id("anio", "mes"))
    return dated.drop("sheet").where(in_calendar("id_periodo"))


def informality_fact(cells: DataFrame) -> DataFrame:
    """One row per (id_periodo, ciudad, sexo); the latest edition wins, ties to the greatest file name.

    A map-side ``max_by`` picks the winner, so many editions of one key never
    gather in a task.
    """
    rows = informality_rows(cells)
    value = F.struct("tasa_informalidad", "ocupados_total", "ocupados_formal", "ocupados_informal")
    order = F.struct(edition_of("file"), F.col("file"), F.col("row"), F.col("col"))
    best = rows.groupBy("id_periodo", "ciudad", "sexo").agg(F.max_by(value, order).alias("_v"))
    return best.select("id_periodo", "ciudad", "sexo", "_v.*", F.lit("DANE_GEIH_EISS").alias("fuente"))


def informality_by_sex(fact: DataFrame) -> DataFrame:
    """100 x informal / total per sex, geography and period, and the gap women minus men."""
    pct = F.try_divide(100 * F.col("ocupados_informal"), F.when(F.col("ocupados_total") != 0, F.col("ocupados_total")))
    rows = fact.where(F.col("sexo").isin("Hombre", "Mujer"))
    agg = rows.groupBy("ciudad", "id_periodo").agg(
        F.max(F.when(F.col("sexo") == "Hombre", pct)).alias("pct_hombre"),
        F.max(F.when(F.col("sexo") == "Mujer", pct)).alias("pct_mujer"))
    return agg.withColumn("brecha", F.col("pct_mujer") - F.col("pct_hombre"))


def city_map(fact: DataFrame, cities: DataFrame, year: int) -> DataFrame:
    """Mean informality per city of the dimension for a year, with coordinates and region."""
    real = cities.where(F.col("latitud").isNotNull())
    rows = fact.where((F.col("sexo") == "Total") & (F.floor(F.col("id_periodo") / 100) == year)
                      & F.col("tasa_informalidad").isNotNull())
    agg = rows.groupBy("ciudad").agg(F.avg("tasa_informalidad").alias("tasa_promedio"),
                                     F.count(F.lit(1)).alias("periodos"))
    return agg.join(dimension(real), "ciudad").select("ciudad", "tasa_promedio", "periodos", "latitud", "longitud",
                                                        "departamento", "region")


def city_trend(fact: DataFrame, names: list[str]) -> DataFrame:
    """Yearly mean informality of the selected cities and the yearly gap between highest and lowest."""
    rows = fact.where((F.col("sexo") == "Total") & F.col("ciudad").isin(*names) & F.col("tasa_informalidad").isNotNull())
    agg = rows.groupBy("ciudad", F.floor(F.col("id_periodo") / 100).cast("int").alias("anio")).agg(
        F.avg("tasa_informalidad").alias("tasa_promedio"))
    w = Window.partitionBy("anio")
    return agg.withColumn("brecha", F.max("tasa_promedio").over(w) - F.min("tasa_promedio").over(w))


def latest_year_rows(fact: DataFrame, cities: DataFrame) -> DataFrame:
    """Fact rows of the latest year with facts, for cities of the dimension, highest rate first (NULLs first)."""
    latest = fact.agg(F.max(F.floor(F.col("id_periodo") / 100)).cast("int").alias("_y"))
    rows = (fact.join(dimension(cities.select("ciudad")), "ciudad")
            .withColumn("_y", F.floor(F.col("id_periodo") / 100).cast("int"))
            .join(F.broadcast(latest), "_y"))
    w = Window.orderBy(F.col("tasa_informalidad").desc_nulls_first(), "ciudad", "sexo", "id_periodo")
    return rows.select(F.row_number().over(w).cast("int").alias("orden"), "ciudad", "sexo", "id_periodo",
                       "tasa_informalidad")


def anova_input(fact: DataFrame, cities: DataFrame) -> DataFrame:
    """City rates ('Total', non-NULL) of real cities in the latest year those rows have."""
    real = cities.where(F.col("latitud").isNotNull()).select("ciudad")
    rows = (fact.where((F.col("sexo") == "Total") & F.col("tasa_informalidad").isNotNull())
            .join(dimension(real), "ciudad").withColumn("_y", F.floor(F.col("id_periodo") / 100).cast("int")))
    latest = rows.agg(F.max("_y").alias("_y"))
    return rows.join(F.broadcast(latest), "_y").select("ciudad", "id_periodo", "tasa_informalidad")

