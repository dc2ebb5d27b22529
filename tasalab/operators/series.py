"""Monthly rate-series cleaning and window features.

Every operator takes ``keys`` (the series identifier columns) and works on any
number of series at once: windows are ``partitionBy(*keys)``, so one series is
the unit of work and series are spread over the cluster.  A series holds at
most one row per calendar month, which bounds every window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tasalab import presets
from tasalab.functions import mask_out_of_range, month_index, month_start, nan_to_null

TD = "tasa_desocupacion"


def _w(keys: Sequence[str], *order: str):
    return Window.partitionBy(*keys).orderBy(*order)


def dedupe_months(raw: DataFrame, keys: Sequence[str] = ("area",), order: str = "row_no") -> DataFrame:
    """One row per series and (anio, mes): the one with the smallest ``order``.

    A map-side partial aggregate (``min_by``) does the work, so a series with
    many repeated lines never gathers them in one task.  Adds ``copias``, the
    number of raw lines of that month.
    """
    keys = list(keys)
    others = [c for c in raw.columns if c not in keys + ["anio", "mes"]]
    picked = (raw.groupBy(*keys, "anio", "mes")
              .agg(F.min_by(F.struct(*others), F.col(order)).alias("_r"), F.count(F.lit(1)).alias("copias")))
    return picked.select(*keys, "anio", "mes", "_r.*", "copias")


def interpolate_linear(df: DataFrame, value: str, keys: Sequence[str], order: str, position: str,
                       out: str | None = None) -> DataFrame:
    """Fill NULLs linearly by ``position`` between the nearest non-NULL neighbours.

    Leading NULLs stay NULL; trailing NULLs take the last value.
    """
    out = out or value
    w = _w(keys, order)
    back = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The next known value is the last one in reverse order, which Spark carries along row by row.
    ahead = Window.partitionBy(*keys).orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    v, pos = F.col(value), F.col(position)
    known_pos = F.when(v.isNotNull(), pos)
    prev_v, prev_p = F.last(v, True).over(back), F.last(known_pos, True).over(back)
    next_v, next_p = F.last(v, True).over(ahead), F.last(known_pos, True).over(ahead)
    filled = (F.when(v.isNotNull(), v)
              .when(prev_v.isNull(), F.lit(None).cast("double"))
              .when(next_v.isNull(), prev_v)
              .otherwise(prev_v + (next_v - prev_v) / (next_p - prev_p) * (pos - prev_p)))
    return df.withColumn(out, filled)


def clean_rate_series(raw: DataFrame, keys: Sequence[str] = ("area",), ranges: dict | None = None,
                      order: str = "row_no", with_copies: bool = False) -> DataFrame:
    """Clean each series: one row per month, out-of-range values masked, gated interpolation,
    annual change and calendar parts.

    * NaN is NULL.  A month given twice keeps the row with the smaller ``order``.
    * Each rate outside its inclusive range becomes NULL.  Only in a series and
      column that had an out-of-range value are that column's NULLs then filled
      linearly by row position.
    * ``variacion_anual_td`` is TD minus TD twelve rows earlier, rounded to 2.
    """
    keys = list(keys)
    ranges = ranges or presets.RATE_RANGES
    rates = list(ranges)
    df = raw.select(*keys, order, "anio", "mes", *[nan_to_null(c).alias(c) for c in rates])
    df = dedupe_months(df, keys, order)
    w = _w(keys, "anio", "mes")
    df = df.withColumn("_pos", F.row_number().over(w))
    for c, (lo, hi) in ranges.items():
        df = (df.withColumn(f"_oor_{c}", (F.col(c).isNotNull() & ~F.col(c).between(lo, hi)).cast("int"))
              .withColumn(c, mask_out_of_range(c, lo, hi)))
    whole = Window.partitionBy(*keys)
    for c in rates:
        df = df.withColumn(f"_gate_{c}", F.max(f"_oor_{c}").over(whole) == 1)
    for c in rates:
        df = interpolate_linear(df, c, keys, "_pos", "_pos", out=f"_fill_{c}")
        df = df.withColumn(c, F.when(F.col(f"_gate_{c}"), F.col(f"_fill_{c}")).otherwise(F.col(c)))
    df = df.withColumn("variacion_anual_td", F.round(F.col(TD) - F.lag(TD, 12).over(w), 2))
    cols = [*keys, month_start("anio", "mes").alias("fecha"), "anio", "mes",
            F.quarter(month_start("anio", "mes")).alias("trimestre"), *rates, "variacion_anual_td"]
    if with_copies:
        cols.append((F.col("copias") - 1).alias("meses_repetidos"))
    return df.select(*cols)


def repeated_months(raw: DataFrame, keys: Sequence[str] = ("area",)) -> DataFrame:
    """Per series, the number of raw lines dropped because their month was already given."""
    return (raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("filas"),
                                   F.count_distinct("anio", "mes").alias("meses"))
            .select(*keys, (F.col("filas") - F.col("meses")).alias("meses_repetidos")))


def add_lags(df: DataFrame, value: str, lags: Sequence[int], keys: Sequence[str], ds: str = "fecha",
             prefix: str = "td") -> DataFrame:
    """``<prefix>_lag<k>``: the value k rows earlier in the same series."""
    w = _w(keys, ds)
    return df.select("*", *[F.lag(value, k).over(w).alias(f"{prefix}_lag{k}") for k in lags])


def add_rolling_means(df: DataFrame, value: str, windows: Sequence[int], keys: Sequence[str], ds: str = "fecha",
                      prefix: str = "td") -> DataFrame:
    """``<prefix>_ma<n>``: trailing mean of the current and n - 1 earlier rows, rounded to 3."""
    w = _w(keys, ds)
    return df.select("*", *[F.round(F.avg(value).over(w.rowsBetween(1 - n, 0)), 3).alias(f"{prefix}_ma{n}")
                            for n in windows])


def annual_change_by_month(clean: DataFrame, keys: Sequence[str] = ("area",), value: str = TD) -> DataFrame:
    """Value minus the value of exactly twelve calendar months earlier, rounded to 2.

    A range frame on the month index reaches the same month of the previous
    year, so a missing month never shifts the comparison.
    """
    midx = month_index(F.year("fecha"), F.month("fecha"))
    w = Window.partitionBy(*keys).orderBy(midx).rangeBetween(-12, -12)
    return clean.select(*keys, "fecha", value,
                        F.round(F.col(value) - F.first(value).over(w), 2).alias("variacion_anual_mes"))


def month_dummies(df: DataFrame, ds: str = "fecha", months: Sequence[int] = range(2, 13)) -> DataFrame:
    """Boolean ``mes_<m>`` columns; January is the base and has none."""
    return df.select("*", *[(F.month(ds) == m).alias(f"mes_{m}") for m in months])


def feature_matrix(clean: DataFrame, keys: Sequence[str] = ("area",), value: str = TD) -> DataFrame:
    """Lags 1, 2, 3 and 12, trailing means 3 and 6, annual change and month dummies; complete rows only.

    The trailing means include the current month, so they are not safe predictors of it.
    """
    df = clean.select(*keys, "fecha", value, "variacion_anual_td")
    df = add_lags(df, value, [1, 2, 3, 12], keys)
    df = add_rolling_means(df, value, [3, 6], keys)
    df = month_dummies(df)
    required = [value, "td_lag1", "td_lag2", "td_lag3", "td_lag12", "td_ma3", "td_ma6", "variacion_anual_td"]
    return df.dropna(subset=required).select(
        *keys, "fecha", value, "td_lag1", "td_lag2", "td_lag3", "td_lag12", "td_ma3", "td_ma6",
        "variacion_anual_td", *[f"mes_{m}" for m in range(2, 13)])


def fill_calendar(clean: DataFrame, keys: Sequence[str] = ("area",), value: str = TD, out: str = "td") -> DataFrame:
    """Regular monthly series: every month from first to last, gaps filled linearly by month position.

    ``imputado`` is true when the value did not come from a non-NULL input.  The
    months of one series are gathered as an array (bounded by the calendar), the
    full month range is generated with ``sequence`` and the fill is a window.
    """
    keys = list(keys)
    per = (clean.groupBy(*keys)
           .agg(F.min("fecha").alias("_lo"), F.max("fecha").alias("_hi"),
                F.map_from_entries(F.collect_list(F.struct("fecha", value))).alias("_m")))
    months = per.select(*keys, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("fecha"),
                        "_m")
    months = months.select(*keys, "fecha", F.try_element_at("_m", F.col("fecha")).alias("_v"))
    months = months.withColumn("_pos", month_index(F.year("fecha"), F.month("fecha")))
    filled = interpolate_linear(months, "_v", keys, "_pos", "_pos", out=out)
    return filled.select(*keys, "fecha", out, F.col("_v").isNull().alias("imputado"))


def holdout_split(clean: DataFrame, keys: Sequence[str] = ("area",), value: str = TD, ratio: float = 0.8,
                  min_test: int = 6) -> DataFrame:
    """Chronological split under both rules.

    ``split_ratio``: the first floor(ratio * n) rows train.  ``split_min_test``:
    the last max(min_test, floor((1 - ratio) * n)) rows test.
    """
    df = clean.where(F.col(value).isNotNull()).select(*keys, "fecha")
    w = _w(keys, "fecha")
    df = df.withColumn("posicion", F.row_number().over(w)).withColumn("_n", F.count(F.lit(1)).over(
        Window.partitionBy(*keys)))
    n_train = F.floor(F.col("_n") * ratio)
    n_test = F.greatest(F.lit(min_test), F.floor(F.col("_n") * round(1 - ratio, 10)))
    return df.select(*keys, "fecha", F.col("posicion").cast("int").alias("posicion"),
                     F.when(F.col("posicion") <= n_train, "train").otherwise("test").alias("split_ratio"),
                     F.when(F.col("posicion") > F.col("_n") - n_test, "test").otherwise("train")
                     .alias("split_min_test"))


def latest_rows(clean: DataFrame, n: int = 6, keys: Sequence[str] = ("area",),
                columns: Sequence[str] = presets.RATE_COLUMNS) -> DataFrame:
    """The last ``n`` rows of each series by month; ``orden`` 1 is the oldest kept row."""
    w_desc = Window.partitionBy(*keys).orderBy(F.col("fecha").desc())
    df = clean.select(*keys, "fecha", *columns).withColumn("_rd", F.row_number().over(w_desc)).where(
        F.col("_rd") <= n)
    kept = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return df.select(*keys, (kept - F.col("_rd") + 1).cast("int").alias("orden"), "fecha", *columns)


def coverage(raw: DataFrame, clean: DataFrame, keys: Sequence[str] = ("area",)) -> DataFrame:
    """Raw row count and the cleaned row count, first and last month and missing months per series."""
    keys = list(keys)
    r = raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("filas_crudas"))
    c = (clean.groupBy(*keys).agg(F.count(F.lit(1)).alias("filas"), F.min("fecha").alias("primera"),
                                  F.max("fecha").alias("ultima")))
    span = (F.months_between("ultima", "primera").cast("int") + 1)
    return (r.join(c, keys, "left")
            .select(*keys, "filas_crudas", F.coalesce("filas", F.lit(0)).cast("long").alias("filas"),
                    "primera", "ultima", (span - F.col("filas")).cast("int").alias("meses_faltantes")))


def seasonally_adjusted(regular: DataFrame, keys: Sequence[str] = ("area",), value: str = "td") -> DataFrame:
    """Trend, seasonal part and adjusted value of regular monthly series.

    The trend is a centred mean over a year.  A calendar month's seasonal part
    is its mean distance from the trend, less the mean of all twelve; a series
    that lacks one of them is not adjusted.  Rounding to 10 decimals before the
    last one makes values that end in 5 round half up, whatever the order of sums.
    """
    month = F.month("fecha")
    by_month = Window.partitionBy(*keys).orderBy("_month")
    year, inner = by_month.rangeBetween(-6, 6), by_month.rangeBetween(-5, 5)
    trend = F.when(F.count(value).over(year) == 13, (F.sum(value).over(year) + F.sum(value).over(inner)) / 24)
    rows = (regular.select(*keys, "fecha", value, (12 * F.year("fecha") + month).alias("_month"))
            .withColumn("tendencia", trend))
    distance = F.col(value) - F.col("tendencia")
    whole = Window.partitionBy(*keys)
    means = F.array(*[F.avg(F.when(month == m, distance)).over(whole) for m in range(1, 13)])
    rows = rows.withColumn("_means", means)
    level = sum((F.col("_means")[m] for m in range(1, 12)), F.col("_means")[0]) / 12
    rows = (rows.withColumn("estacional", F.element_at("_means", month) - level)
            .withColumn("td_ajustada", F.col(value) - F.col("estacional")))
    change = F.col("td_ajustada") - F.max("td_ajustada").over(by_month.rangeBetween(-1, -1))
    return (rows.withColumn("cambio_mensual", change)
            .select(*keys, "fecha", value, *[F.round(F.round(c, 10), 6).alias(c)
                                             for c in ("tendencia", "estacional", "td_ajustada", "cambio_mensual")]))
