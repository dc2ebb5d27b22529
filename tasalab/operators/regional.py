"""City rates from the tables of regional bulletins, and cities compared by unemployment and informality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tasalab import presets
from tasalab.functions import month_index, month_start, strip_space
from tasalab.operators.bulletins import TD, TGP, TO, bulletin_period, is_pdf, leading_pages

HEADERS = {TD: "TD", TO: "TO", TGP: "TGP"}
ALL_PAGES = 2**31 - 1


def place_key(name) -> Column:
    """A place name for matching: lower case, trimmed, each run of white space as one space; NULL when empty."""
    key = F.lower(F.regexp_replace(strip_space(name), r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]+", " "))
    return F.when(key != "", key)


def _rate(cells: Column, position: Column, name: str) -> Column:
    """The figure in a header's column, with comma or point decimals; NULL when it is no number or out of range."""
    text = strip_space(F.try_element_at(cells, position.cast("int")))
    value = F.when(text.rlike(r"^[0-9]+([.,][0-9]+)?$"), F.translate(text, ",", ".").try_cast("double"))
    return F.when(value.between(*presets.RATE_RANGES[name]), value)


def _header(cells: Column, row: Column) -> Column:
    labels = F.transform(cells, lambda c: F.upper(strip_space(c)))
    return F.struct(row.alias("fila"), *[F.array_position(labels, text).alias(name) for name, text in HEADERS.items()])


def bulletins_with_tables(pages: DataFrame) -> DataFrame:
    """One row per path with its region, period and the pages of its latest landing."""
    region = F.regexp_extract("path", r"boletines_regionales/([^/]+)/", 1)
    return leading_pages(pages.withColumn("text", F.lit(None).cast("string")), ALL_PAGES).select(
        "path", F.when(region != "", region).alias("region"), *bulletin_period(F.col("path")),
        is_pdf("path").alias("es_pdf"), "_pages")


def regional_rates(bulletins: DataFrame) -> DataFrame:
    """Every row of figures below a TD, TO and TGP header, with the place it names."""
    tables = (bulletins.where("es_pdf and valido").select("*", F.explode("_pages").alias("_page"))
              .select("path", "region", "fuente_archivo", "anio", "mes", F.col("_page.page").alias("pagina"),
                      F.posexplode("_page.tables").alias("tabla", "_rows")))
    headers = F.filter(F.transform("_rows", _header), lambda h: (h[TD] > 0) & (h[TO] > 0) & (h[TGP] > 0))
    rows = (tables.withColumn("_headers", headers).where(F.size("_headers") > 0)
            .select("*", F.posexplode("_rows").alias("fila", "_cells"))
            .withColumn("_header", F.try_element_at(
                F.filter("_headers", lambda h: h["fila"] <= F.col("fila")), F.lit(-1)))
            .where(F.col("_header.fila") < F.col("fila")))
    rates = [_rate(F.col("_cells"), F.col(f"_header.{name}"), name).alias(name) for name in HEADERS]
    return (rows.select("path", "region", "fuente_archivo", "anio", "mes", "pagina", "tabla", "fila",
                        place_key(F.try_element_at("_cells", F.lit(1))).alias("area"), *rates)
            .where(F.col("area").isNotNull() & F.coalesce(*HEADERS).isNotNull()))


def regional_series(rates: DataFrame) -> DataFrame:
    """One row per region, area and month, the first row of the smallest file name winning, with the annual change."""
    place = F.struct("fuente_archivo", "path", "pagina", "tabla", "fila")
    best = rates.groupBy("region", "area", "anio", "mes").agg(
        F.min_by(F.struct(*HEADERS, "fuente_archivo"), place).alias("_v"))
    year_before = (Window.partitionBy("region", "area").orderBy(month_index("anio", "mes")).rangeBetween(-12, -12))
    return best.select("region", "area", "anio", "mes", "_v.*").select(
        "region", "area", month_start("anio", "mes").alias("fecha"), *HEADERS,
        F.round(F.col(TD) - F.max(TD).over(year_before), 2).alias("variacion_anual_td"), "fuente_archivo")


def bulletins_without_rates(bulletins: DataFrame, rates: DataFrame) -> DataFrame:
    """PDF bulletins that gave no figures: 'nombre' for an invalid name, else 'sin_datos'."""
    return (bulletins.where("es_pdf").join(rates.select("path").distinct(), "path", "left_anti")
            .select("path", "fuente_archivo", F.when(F.col("valido"), "sin_datos").otherwise("nombre").alias("motivo")))


def city_labour_profile(series: DataFrame, informality: DataFrame, cities: DataFrame) -> DataFrame:
    """Mean unemployment and informality of each located city and year, each ranked within the year from the highest."""
    unemployment = series.select(place_key("area").alias("_key"), F.year("fecha").alias("anio"), F.col(TD).alias("td"),
                                 F.lit(None).cast("double").alias("informalidad"))
    informal = informality.where("sexo = 'Total'").select(
        place_key("ciudad").alias("_key"), F.floor(F.col("id_periodo") / 100).cast("int").alias("anio"),
        F.lit(None).cast("double").alias("td"), F.col("tasa_informalidad").alias("informalidad"))
    means = (unemployment.unionByName(informal).where(F.coalesce("td", "informalidad").isNotNull())
             .groupBy("_key", "anio").agg(F.round(F.avg("td"), 6).alias("td_promedio"),
                                          F.round(F.avg("informalidad"), 6).alias("informalidad_promedio")))
    located = cities.where("latitud is not null and longitud is not null").select(
        place_key("ciudad").alias("_key"), "ciudad", "region")

    def place_in_year(mean: str) -> Column:
        return F.when(F.col(mean).isNotNull(),
                      F.rank().over(Window.partitionBy("anio").orderBy(F.col(mean).desc_nulls_last())))

    return means.join(located, "_key").select(
        "ciudad", "anio", "region", "td_promedio", "informalidad_promedio",
        place_in_year("td_promedio").alias("puesto_td"), place_in_year("informalidad_promedio").alias("puesto_informalidad"))
