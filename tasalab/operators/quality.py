"""Data-quality checks that return rows instead of raising.

Each check is one aggregate (partial-aggregated), so the table is scanned once
whatever its size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasalab import presets
from tasalab.functions import in_calendar
from tasalab.operators.joins import dimension


def _is_missing(df: DataFrame, c: str):
    col = F.col(c)
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def null_profile(df: DataFrame, max_pct: float = presets.MAX_NULL_PCT) -> DataFrame:
    """Row count, type and NULL count (NaN counted) per column, with the alert on the worst column."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_filas"), *[F.count_if(_is_missing(df, c)).alias(f"_n{i}")
                                                       for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(i).alias("_pos"), F.lit(c).alias("columna"),
                              F.lit(df.schema[c].dataType.simpleString().lower()).alias("tipo"),
                              F.col(f"_n{i}").alias("nulos")) for i, c in enumerate(cols)])
    long = agg.select("_filas", F.inline(rows))
    long = long.withColumn("pct", F.try_divide(100.0 * F.col("nulos"), F.col("_filas")))
    worst = F.max("pct").over(Window.partitionBy())
    return long.select("columna", "tipo", F.col("_filas").alias("filas"), "nulos", "pct",
                       F.coalesce(worst > max_pct, F.lit(False)).alias("alerta"), "_pos").orderBy("_pos").drop("_pos")


def duplicate_count(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Rows beyond the first of each group of rows equal in every column (NULL equal, NaN equal).

    Rows are counted by a hash, which takes little memory and shuffles little.
    Only rows whose hash comes twice are then compared whole.
    """
    cols = list(subset or df.columns)
    hashed = df.select(*cols, F.xxhash64(*cols).alias("_h"))
    hashes = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_c"))
    filas = hashes.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("filas"))
    again = hashed.join(hashes.where("_c > 1").select("_h"), "_h", "left_semi").groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    repeated = again.agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).alias("duplicados"))
    return filas.crossJoin(repeated).select("filas", "duplicados", (F.col("filas") - F.col("duplicados")).alias("distintas"))


def range_violations(df: DataFrame, ranges: dict | None = None) -> DataFrame:
    """Values outside each inclusive range; NULL and NaN are neither evaluated nor violations."""
    ranges = ranges or presets.RATE_RANGES
    aggs = []
    for i, (c, (lo, hi)) in enumerate(ranges.items()):
        present = F.col(c).isNotNull() & ~F.isnan(F.col(c))
        aggs += [F.count_if(present).alias(f"_e{i}"), F.count_if(present & ~F.col(c).between(lo, hi)).alias(f"_v{i}")]
    agg = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("indicador"), F.lit(float(lo)).alias("minimo"),
                              F.lit(float(hi)).alias("maximo"), F.col(f"_e{i}").alias("evaluados"),
                              F.col(f"_v{i}").alias("violaciones")) for i, (c, (lo, hi)) in enumerate(ranges.items())])
    return agg.select(F.inline(rows))


def series_contract(raw: DataFrame, keys: Sequence[str] = ("area",), order: str = "row_no",
                    ranges: dict | None = None, min_rows: int = 12) -> DataFrame:
    """Per raw series: at least ``min_rows`` rows, no missing rates, rates in range, months
    non-decreasing in ingest order, no month twice, and every date a real 'YYYY-MM-DD'."""
    ranges = ranges or presets.RATE_RANGES
    keys = list(keys)
    w = Window.partitionBy(*keys).orderBy(order)
    month = F.col("anio") * 100 + F.col("mes")
    df = raw.withColumn("_prev", F.lag(month).over(w)).withColumn("_month", month)
    missing = None
    bad_range = None
    for c, (lo, hi) in ranges.items():
        m = F.col(c).isNull() | F.isnan(F.col(c))
        b = ~m & ~F.col(c).between(lo, hi)
        missing = m if missing is None else missing | m
        bad_range = b if bad_range is None else bad_range | b
    good_date = (F.col("fecha").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
                 & F.try_to_date(F.col("fecha"), "yyyy-MM-dd").isNotNull())
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("filas"), F.count_if(missing).alias("_miss"), F.count_if(bad_range).alias("_oor"),
        F.count_if(F.col("_prev") > F.col("_month")).alias("_desc"), F.count_distinct("anio", "mes").alias("_meses"),
        F.count_if(~F.coalesce(good_date, F.lit(False))).alias("_bad_dates"))
    out = agg.select(*keys, "filas", (F.col("filas") >= min_rows).alias("minimo_filas"),
                     (F.col("_miss") == 0).alias("sin_nulos"), (F.col("_oor") == 0).alias("en_rango"),
                     (F.col("_desc") == 0).alias("ordenada"), (F.col("_meses") == F.col("filas")).alias("sin_duplicados"),
                     (F.col("_bad_dates") == 0).alias("fechas_validas"))
    checks = ["minimo_filas", "sin_nulos", "en_rango", "ordenada", "sin_duplicados", "fechas_validas"]
    cumple = F.col(checks[0])
    for c in checks[1:]:
        cumple = cumple & F.col(c)
    return out.withColumn("cumple", cumple)


def forecast_contract(forecast: DataFrame, clean: DataFrame, keys: Sequence[str] = ("area",),
                      horizon: int = presets.HORIZON, lo: float = 3.0, hi: float = 25.0,
                      mae_limit: float = presets.MAE_LIMIT, rmse_limit: float = presets.RMSE_LIMIT) -> DataFrame:
    """Acceptance checks of each series' published forecast against its history and the error limits."""
    keys = list(keys)
    last = clean.groupBy(*keys).agg(F.max("fecha").alias("_last"))
    j = forecast.join(last, keys, "left")
    agg = j.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("filas"),
        F.bool_and(F.coalesce(F.col("td_predicha").between(lo, hi), F.lit(False))).alias("rango"),
        F.bool_and(F.coalesce((F.col("td_lower") <= F.col("td_predicha")) & (F.col("td_predicha") <= F.col("td_upper")),
                              F.lit(False))).alias("banda"),
        F.bool_and(F.coalesce(F.col("fecha") > F.col("_last"), F.lit(False))).alias("futuro"),
        F.max("mae").alias("_mae"), F.max("rmse").alias("_rmse"))
    out = agg.select(*keys, "filas", (F.col("filas") >= horizon).alias("horizonte"), "rango", "banda", "futuro",
                     F.coalesce(F.col("_mae") <= mae_limit, F.lit(False)).alias("mae_ok"),
                     F.coalesce(F.col("_rmse") <= rmse_limit, F.lit(False)).alias("rmse_ok"),
                     F.coalesce(F.col("_mae") <= F.col("_rmse"), F.lit(False)).alias("orden_errores"))
    checks = ["horizonte", "rango", "banda", "futuro", "mae_ok", "rmse_ok", "orden_errores"]
    cumple = F.col(checks[0])
    for c in checks[1:]:
        cumple = cumple & F.col(c)
    return out.withColumn("cumple", cumple)


def constraint_violations(fact: DataFrame, departments: DataFrame) -> DataFrame:
    """The warehouse's declared constraints on the labour fact, one row per check and column."""
    codes = dimension(departments.select(F.col("codigo_dane").alias("_code")))
    j = fact.join(codes, fact["id_departamento"] == codes["_code"], "left")
    checks = [
        ("not_null", "id_periodo", F.col("id_periodo").isNull()),
        ("not_null", "sexo", F.col("sexo").isNull()),
        ("not_null", "fuente", F.col("fuente").isNull()),
        ("month_range", "id_periodo", F.col("id_periodo").isNotNull() & ~F.pmod("id_periodo", F.lit(100)).between(1, 12)),
        ("period_exists", "id_periodo", F.col("id_periodo").isNotNull() & ~in_calendar("id_periodo")),
        ("department_exists", "id_departamento", F.col("id_departamento").isNotNull() & F.col("_code").isNull()),
        ("length", "sexo", F.length("sexo") > 20),
        ("length", "grupo_edad", F.length("grupo_edad") > 20),
        ("length", "zona", F.length("zona") > 20),
        ("length", "rama_actividad", F.length("rama_actividad") > 100),
        ("income_precision", "ingreso_laboral", F.col("ingreso_laboral").isNotNull() & (
            (F.abs("ingreso_laboral") >= 1e12) | (F.round("ingreso_laboral", 2) != F.col("ingreso_laboral")))),
    ]
    agg = j.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_c{i}") for i, (_, _, cond) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(name).alias("check"), F.lit(col).alias("column"),
                              F.col(f"_c{i}").cast("long").alias("violaciones"))
                     for i, (name, col, _) in enumerate(checks)])
    return agg.select(F.inline(rows)).withColumn("cumple", F.col("violaciones") == 0)
