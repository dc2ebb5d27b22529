"""The star-schema warehouse: calendar, seeded dimensions and idempotent fact loads.

Tables live in a :class:`~tasalab.sources.store.TableStore`.  Each load
computes the table's next content as one plan (stored rows plus new keys, or
stored rows with the reloaded source files replaced) and commits it with one
write, so re-running a load with the same inputs changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasalab import presets
from tasalab.operators import bulletins as bt
from tasalab.operators import enrolment as enr
from tasalab.operators import forecasting as fc
from tasalab.operators import microdata as md
from tasalab.operators import workbooks as wb
from tasalab.operators.joins import staged
from tasalab.plans import bulletins as pb
from tasalab.plans.common import table, work_folder
from tasalab.plans.series import clean_series
from tasalab.sources.sinks import anti_join, insert_if_absent, replace_by_key, semi_join, write_json
from tasalab.sources.store import TableStore
from tasalab.sources.tables import with_fallback

S, I, D, L, B = T.StringType(), T.IntegerType(), T.DoubleType(), T.LongType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS = {
    "dim_periodo": _schema(("id_periodo", I), ("anio", I), ("mes", I), ("trimestre", I), ("fecha_inicio", T.DateType())),
    "dim_departamento": _schema(("codigo_dane", S), ("nombre", S), ("region", S), ("es_area_metro", B)),
    "dim_ciudad": _schema(("ciudad", S), ("latitud", T.DecimalType(9, 6)), ("longitud", T.DecimalType(9, 6)),
                          ("departamento", S), ("region", S)),
    "fact_mercado_laboral": _schema(
        ("domain", S), ("person_id", L), ("source_file", S), ("id_periodo", I), ("id_departamento", S), ("sexo", S),
        ("grupo_edad", S), ("zona", S), ("nivel_educativo", S), ("rama_actividad", S), ("posicion_ocupacional", S),
        ("tasa_desocupacion", D), ("tasa_ocupacion", D), ("tasa_global_participacion", D), ("variacion_anual_td", D),
        ("ingreso_laboral", D), ("fuente", S), ("anio", I)),
    "fact_demanda_sena": _schema(("landed_file", S), ("record_no", I), ("id_periodo", I), ("id_departamento", I),
                                 ("ocupacion", S), ("sector_economico", S), ("inscritos", D), ("fuente", S)),
    "fact_informalidad": _schema(("id_periodo", I), ("ciudad", S), ("sexo", S), ("tasa_informalidad", D),
                                 ("ocupados_total", D), ("ocupados_formal", D), ("ocupados_informal", D), ("fuente", S)),
    "prediccion_td": _schema(("area", S), ("fecha", T.DateType()), ("td_predicha", D), ("td_lower", D),
                             ("td_upper", D), ("mae", D), ("rmse", D), ("modelo", S), ("fecha_generado", T.TimestampType())),
}
TABLES = list(SCHEMAS)
PARTITIONS = {"fact_mercado_laboral": ["anio"]}


class FactLoad(NamedTuple):
    """Where a source's rows go, the key that tells stored rows, and whether a reload replaces those."""

    table: str
    keys: list[str]
    replaces: bool


FACT_LOADS = {
    "SENA": FactLoad("fact_demanda_sena", ["landed_file"], True),
    "DANE_BOLETIN": FactLoad("fact_mercado_laboral", ["domain", "id_periodo"], False),
    "GEIH": FactLoad("fact_mercado_laboral", ["source_file"], True),
    "DANE_GEIH_EISS": FactLoad("fact_informalidad", ["id_periodo", "ciudad", "sexo"], False),
}
LOAD_REPORT = _schema(("fuente", S), ("estado", S), ("error", S), ("leidas", L), ("agregadas", L), ("existentes", L),
                      ("total", L))


def _conform(df: DataFrame, name: str) -> DataFrame:
    """Project to the table schema: casts, the year of the period, and typed NULLs for other absent columns."""
    if "id_periodo" in df.columns and "anio" not in df.columns:
        df = df.withColumn("anio", F.floor(F.col("id_periodo") / 100))
    cols = [(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in SCHEMAS[name].fields]
    return df.select(*cols)


def month_calendar(spark: SparkSession, first_year: int = presets.CALENDAR_FIRST_YEAR,
                   last_year: int = presets.CALENDAR_LAST_YEAR) -> DataFrame:
    """One row per month with period key, year, month, quarter and start date."""
    start, end = f"{first_year}-01-01", f"{last_year}-12-01"
    cal = spark.range(1).select(F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)),
                                                     F.expr("INTERVAL 1 MONTH"))).alias("fecha_inicio"))
    return cal.select((F.year("fecha_inicio") * 100 + F.month("fecha_inicio")).cast("int").alias("id_periodo"),
                      F.year("fecha_inicio").alias("anio"), F.month("fecha_inicio").alias("mes"),
                      F.quarter("fecha_inicio").alias("trimestre"), "fecha_inicio")


def create_tables(store: TableStore) -> list[str]:
    """Create every warehouse table that has no committed version; returns the created names."""
    return [n for n, s in SCHEMAS.items() if store.create_if_absent(n, s, PARTITIONS.get(n))]


def _insert(store: TableStore, name: str, new: DataFrame, keys: list[str]) -> str:
    existing = store.read(name, SCHEMAS[name])
    add = insert_if_absent(_conform(new, name), existing, keys)
    return store.write(name, existing.unionByName(add))


def seed(store: TableStore, departments: DataFrame, cities: DataFrame) -> dict:
    """Create missing tables, then seed the calendar and both dimensions with unseen keys only."""
    created = create_tables(store)
    spark = store.spark
    out = {"creadas": created}
    out["dim_periodo"] = _insert(store, "dim_periodo", month_calendar(spark), ["id_periodo"])
    out["dim_departamento"] = _insert(store, "dim_departamento", departments, ["codigo_dane"])
    out["dim_ciudad"] = _insert(store, "dim_ciudad", cities, ["ciudad"])
    return out


def seed_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Seed a fresh warehouse twice and return its department dimension (the second run adds nothing)."""
    store = TableStore(spark, work_folder(spark, "almacen"))
    deps, cities = table(spark, root, "departments"), table(spark, root, "cities")
    seed(store, deps, cities)
    seed(store, deps, cities)
    return store.read("dim_departamento")


def fact_sources(read: Callable[[str], DataFrame]) -> dict[str, Callable[[], DataFrame]]:
    """How to build the fact rows of each source; ``read`` gives a landed table by name."""
    return {
        "SENA": lambda: enr.enrolment_fact(read("enrolment_records")),
        "DANE_BOLETIN": lambda: pb.indicator_fact_rows(bt.bulletins_to_series(read("bulletin_pages"))),
        "GEIH": lambda: md.microdata_fact(read("survey_persons"), read("departments")),
        "DANE_GEIH_EISS": lambda: wb.informality_fact(read("workbook_cells")),
    }


def _read_source(build: Callable[[], DataFrame], name: str) -> tuple[DataFrame | None, int | None, str | None]:
    """The source's fact rows, written once to the shared folder and counted on the way, or the error that this raised."""
    written = Observation()
    try:
        rows = staged(_conform(build(), name).observe(written, F.count(F.lit(1)).alias("n")), "carga")
        return rows, written.get["n"], None
    except (PySparkException, Py4JJavaError) as exc:
        return None, None, str(exc).split("\n", 1)[0]


def load_facts(store: TableStore, sources: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Load sources into their facts, with one write per table, and report each source.

    Every source is read and written to the shared folder first, so a missing or
    damaged file fails there: the source is reported with its error and the
    others still load.  A table is appended to unless a load replaces stored
    files; only then is it rewritten.  Loading the same rows again adds nothing.

    Columns: fuente, estado ('ok' or 'error'), error, leidas (rows read), agregadas
    and existentes (rows read whose key was new or stored), total (rows stored now).
    """
    create_tables(store)
    report, by_table = {}, {}
    for source, build in sources.items():
        load = FACT_LOADS[source]
        rows, read, error = _read_source(build, load.table)
        report[source] = [source, "ok" if error is None else "error", error, None, 0, 0]
        if rows is not None:
            stored = store.read(load.table, SCHEMAS[load.table]).where(F.col("fuente") == source)
            per_key = rows.groupBy(*load.keys).agg(F.count(F.lit(1)).alias("n"))
            known = semi_join(per_key, stored, load.keys).agg(F.sum("n")).first()[0] or 0
            report[source][3:] = [read, read - known, known]
            by_table.setdefault(load.table, []).append((source, rows, stored, known))
    for name, loads in by_table.items():
        _write_loads(store, name, loads)
    totals = {}
    for name in {FACT_LOADS[source].table for source in sources}:
        totals |= {r["fuente"]: r["count"] for r in store.read(name, SCHEMAS[name]).groupBy("fuente").count().collect()}
    return store.spark.createDataFrame([(*row, totals.get(source, 0)) for source, row in report.items()], LOAD_REPORT)


def _write_loads(store: TableStore, name: str, loads: list[tuple[str, DataFrame, DataFrame, int]]) -> None:
    """Append the new rows, or rewrite the table when stored files are replaced."""
    rewrite = any(FACT_LOADS[source].replaces and known for source, _, _, known in loads)
    parts = []
    for source, rows, stored, _ in loads:
        load = FACT_LOADS[source]
        if not load.replaces:
            rows = insert_if_absent(rows, stored, load.keys)
        if rewrite:
            rows = (anti_join(stored, rows, load.keys) if load.replaces else stored).unionByName(rows)
        parts.append(rows)
    if rewrite:
        loaded = F.coalesce(F.col("fuente").isin([source for source, *_ in loads]), F.lit(False))
        parts.append(store.read(name, SCHEMAS[name]).where(~loaded))
    write = store.write if rewrite else store.append
    write(name, reduce(DataFrame.unionByName, parts), PARTITIONS.get(name))


def fact_revisions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Domain-months whose three rates differ between two states of the indicator fact, with both figures."""
    sides = {"antes": before, "despues": after}
    rows = reduce(DataFrame.unionByName, [
        df.select("domain", "id_periodo", F.struct(*pb.RATES).alias("_v"), F.lit(side).alias("_side"))
        for side, df in sides.items()])
    pairs = rows.groupBy("domain", "id_periodo").agg(
        *[F.max(F.when(F.col("_side") == side, F.col("_v"))).alias(side) for side in sides])
    change = F.when(F.col("antes").isNull(), "nuevo").when(F.col("despues").isNull(), "retirado").otherwise("revisado")
    return pairs.where(~F.col("antes").eqNullSafe(F.col("despues"))).select(
        "domain", "id_periodo", change.alias("cambio"),
        *[F.col(f"{side}.{rate}").alias(f"{short}_{side}")
          for rate, short in zip(pb.RATES, ("td", "to", "tgp"), strict=True) for side in sides])


def apply_bulletin_revisions(store: TableStore, pages: DataFrame) -> DataFrame:
    """Bring the stored bulletin indicators up to the latest landing of each bulletin and log every change.

    The annual change is renewed with the rates.  The log table ``revisiones`` keeps the
    earlier figures; it is written first, so a run that stops in between can be repeated.
    Returns the changes of this run; repeating it gives none.
    """
    labour = store.read("fact_mercado_laboral", SCHEMAS["fact_mercado_laboral"])
    bulletin = F.col("fuente").eqNullSafe("DANE_BOLETIN")
    after = staged(_conform(pb.indicator_fact_rows(bt.bulletins_to_series(pages)), "fact_mercado_laboral"), "revision")
    changes = staged(fact_revisions(labour.where(bulletin), after), "revision")
    store.append("revisiones", changes.withColumn("registrado", F.current_timestamp()))
    store.write("fact_mercado_laboral", labour.where(~bulletin).unionByName(after), PARTITIONS["fact_mercado_laboral"])
    return changes


def refresh_forecasts(store: TableStore) -> DataFrame:
    """Forecast each domain of the labour fact and replace its stored rows of the same model; returns all stored rows."""
    fact = store.read("fact_mercado_laboral", SCHEMAS["fact_mercado_laboral"])
    series = pb.series_from_fact(fact).select("domain", F.col("ds").alias("fecha"), F.col("y").alias("tasa_desocupacion"))
    out = fc.forecast_with_fallback(series, ["domain"]).withColumnRenamed("domain", "area")
    new = staged(_conform(out.withColumn("fecha_generado", F.current_timestamp()), "prediccion_td"), "pronostico")
    existing = store.read("prediccion_td", SCHEMAS["prediccion_td"])
    store.write("prediccion_td", replace_by_key(existing, new, ["area", "modelo"]))
    return store.read("prediccion_td", SCHEMAS["prediccion_td"])


def warehouse_load(spark: SparkSession, root: str) -> DataFrame:
    """Build a fresh warehouse in one run and return the row count of every table.

    Loads the calendar, dimensions, enrolments, bulletin indicators and microdata.  The
    report of the sources is written as JSON next to the tables.
    """
    store = TableStore(spark, work_folder(spark, "almacen"))
    seed(store, table(spark, root, "departments"), table(spark, root, "cities"))
    sources = fact_sources(lambda name: table(spark, root, name))
    report = load_facts(store, {name: sources[name] for name in ("SENA", "DANE_BOLETIN", "GEIH")})
    write_json(report, f"{store.root}/informes/carga")
    return reduce(DataFrame.unionByName, [
        store.read(name, SCHEMAS[name]).agg(F.count(F.lit(1)).alias("filas")).select(F.lit(name).alias("tabla"), "filas")
        for name in TABLES])


def yearly_overview(spark: SparkSession, root: str) -> DataFrame:
    """Mean TD, TO and TGP per domain and year next to the year's national informality."""
    fact = pb.load_indicator_fact(spark, root).withColumn("anio", F.floor(F.col("id_periodo") / 100).cast("int"))
    rates = fact.groupBy("domain", "anio").agg(*[F.avg(c).alias(c) for c in pb.RATES])
    inf = wb.informality_fact(table(spark, root, "workbook_cells", "file", "sheet", "row", "col", "value"))
    nat = (inf.where((F.col("ciudad") == "Total nacional") & (F.col("sexo") == "Total"))
           .groupBy(F.floor(F.col("id_periodo") / 100).cast("int").alias("anio"))
           .agg(F.avg("tasa_informalidad").alias("informalidad")))
    return rates.join(nat, "anio", "left").select("domain", "anio", *pb.RATES, "informalidad")


def read_series(spark: SparkSession, warehouse: str, primary_file: str) -> DataFrame:
    """The modelling series from the warehouse's labour fact, else from the primary-layer file.

    ``origen`` records which source was used.
    """
    def from_warehouse():
        return pb.series_from_fact(TableStore(spark, warehouse).read("fact_mercado_laboral")).select(
            F.col("domain").alias("serie"), "ds", "y")

    def from_file():
        return spark.read.parquet(primary_file).select(F.col("area").alias("serie"), F.col("fecha").alias("ds"),
                                                      F.col("tasa_desocupacion").alias("y")).where(
            F.col("y").isNotNull())

    df, used = with_fallback([("almacen", from_warehouse), ("archivo", from_file)])
    return df.withColumn("origen", F.lit(used))


def read_series_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Load the indicator fact into a warehouse, write the primary-layer series file, then read with fallback."""
    folder = work_folder(spark, "lectura")
    store = TableStore(spark, f"{folder}/almacen")
    load_facts(store, {"DANE_BOLETIN": fact_sources(lambda name: table(spark, root, name))["DANE_BOLETIN"]})
    clean_series(spark, root).write.parquet(f"{folder}/serie_limpia")
    return read_series(spark, f"{folder}/almacen", f"{folder}/serie_limpia")


def forecast_from_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Series from the labour fact, trend-seasonal model with Holt-Winters fallback, stored by replacing
    the earlier rows of each series and model.  Returns the stored forecasts."""
    store = TableStore(spark, work_folder(spark, "pronostico"))
    load_facts(store, {"DANE_BOLETIN": fact_sources(lambda name: table(spark, root, name))["DANE_BOLETIN"]})
    return refresh_forecasts(store).select("area", "fecha", "td_predicha", "td_lower", "td_upper", "modelo")
