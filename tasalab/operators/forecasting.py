"""Per-series forecasting: additive Holt-Winters by grid search, hold-out scoring,
forecast bands, and a trend-plus-Fourier model with a Holt-Winters fallback.

Each series is gathered once as a month-ordered array (one value per calendar
month, so its size is bounded by the calendar, never by the data volume); the
gathering is a map-side partial ``collect_list`` followed by one shuffle on the
series key.  The Holt-Winters recursion is then run by ``mapInPandas`` over
those one-row-per-series batches: numpy evaluates every parameter set of the
grid at once as a vector, so a series costs one pass over its months.  No join,
no cross product, and series are spread over all tasks.

The recursion (period m):
    f_t = l_(t-1) + b_(t-1) + s_(t-m)
    l_t = a (y_t - s_(t-m)) + (1 - a) (l_(t-1) + b_(t-1))
    b_t = b (l_t - l_(t-1)) + (1 - b) b_(t-1)
    s_t = g (y_t - l_(t-1) - b_(t-1)) + (1 - g) s_(t-m)
started from l_m = mean of the first season, b_m = (mean of the second season
- l_m) / m and s_i = y_i - l_m.  The chosen parameters have the least squared
error rounded to 8 decimals, ties to the smaller alpha, then beta, then gamma.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasalab import presets
from tasalab.functions import round_clip
from tasalab.operators.joins import staged

TD = "tasa_desocupacion"


def _seq_sum(x: np.ndarray) -> float:
    """Left-to-right sum (as a SQL fold adds), not numpy's pairwise sum."""
    return float(np.cumsum(x)[-1]) if len(x) else 0.0


def holt_winters_states(y: np.ndarray, m: int, alphas: np.ndarray, betas: np.ndarray, gammas: np.ndarray) -> Iterator[tuple]:
    """Run the recursion over ``y`` for every parameter set (a[i], b[i], g[i]) at once; what it knows after each month from m on.

    Gives (sse, level, trend, season, fitted): ``sse`` of shape (G,), level and
    trend (G,), the last ``m`` seasonal terms, the term of month t in column
    t % m, (G, m) and the one-step fitted values of which those up to this
    month are set (G, n-m).  The next month changes both arrays in place.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    a, b, g = (np.asarray(v, dtype=float) for v in (alphas, betas, gammas))
    count = len(a)
    l0 = _seq_sum(y[:m]) / m
    b0 = (_seq_sum(y[m:2 * m]) / m - l0) / m
    level = np.full(count, l0)
    trend = np.full(count, b0)
    season = np.tile(y[:m] - l0, (count, 1))
    sse = np.zeros(count)
    fitted = np.empty((count, max(n - m, 0)))
    yield sse, level, trend, season, fitted
    for t in range(m, n):
        slot = t % m
        s_old = season[:, slot]
        base = level + trend
        f = base + s_old
        fitted[:, t - m] = f
        err = y[t] - f
        sse = sse + err * err
        new_level = a * (y[t] - s_old) + (1.0 - a) * base
        new_trend = b * (new_level - level) + (1.0 - b) * trend
        season[:, slot] = g * (y[t] - level - trend) + (1.0 - g) * s_old
        level, trend = new_level, new_trend
        yield sse, level, trend, season, fitted


def _grid_arrays(alphas, betas, gammas):
    mesh = [(a, b, g) for a in alphas for b in betas for g in gammas]
    return tuple(np.array(v, dtype=float) for v in zip(*mesh))


def _best_of(state: tuple, n: int, m: int, grid) -> dict:
    """The best grid point after ``n`` months (rounded sse, then smaller a, b, g)."""
    a, b, g = grid
    sse, level, trend, season, fitted = state
    sse_r = np.floor(sse * 1e8 + 0.5) / 1e8
    i = int(np.lexsort((g, b, a, sse_r))[0])
    return {"a": float(a[i]), "b": float(b[i]), "g": float(g[i]), "sse": float(sse[i]), "l": float(level[i]),
            "tr": float(trend[i]), "s": np.roll(season[i], -(n % m)).tolist(), "fitted": fitted[i, :max(n - m, 0)].copy()}


def choose_holt_winters(y: np.ndarray, m: int, grid) -> dict:
    """Fit every grid point to ``y`` and keep the best."""
    *_, last = holt_winters_states(y, m, *grid)
    return _best_of(last, len(y), m, grid)


def forecast_path(model: dict, steps: int, m: int) -> np.ndarray:
    """l_n + k b_n + s_(n+k-m) for k = 1..steps."""
    k = np.arange(1, steps + 1, dtype=float)
    s = np.asarray(model["s"], dtype=float)
    return model["l"] + k * model["tr"] + s[(np.arange(steps)) % m]


def _mean_sd(x: np.ndarray, ddof: int) -> float | None:
    if len(x) - ddof <= 0:
        return None
    mean = _seq_sum(x) / len(x)
    return math.sqrt(_seq_sum((x - mean) * (x - mean)) / (len(x) - ddof))


MODEL_FIELDS = [
    T.StructField("n", T.IntegerType()), T.StructField("n_train", T.IntegerType()),
    T.StructField("n_test", T.IntegerType()), T.StructField("estado", T.StringType()),
    *[T.StructField(f"full_{k}", T.DoubleType()) for k in ("a", "b", "g", "sse", "l", "tr")],
    T.StructField("full_s", T.ArrayType(T.DoubleType())),
    T.StructField("full_fitted", T.ArrayType(T.DoubleType())),
    T.StructField("forecast", T.ArrayType(T.DoubleType())),
    T.StructField("test_actual", T.ArrayType(T.DoubleType())),
    T.StructField("test_forecast", T.ArrayType(T.DoubleType())),
    T.StructField("mae_raw", T.DoubleType()), T.StructField("rmse_raw", T.DoubleType()),
    T.StructField("resid_sd", T.DoubleType()), T.StructField("forecast_sd", T.DoubleType()),
]


MODEL_NAMES = [f.name for f in MODEL_FIELDS]


def _model_row(y: np.ndarray, m: int, grid, ratio: float, horizon: int) -> dict:
    n = len(y)
    n_train = int(math.floor(n * ratio))
    row = dict.fromkeys(MODEL_NAMES)
    row |= {"n": n, "n_train": n_train, "n_test": n - n_train, "estado": "ok" if n >= 2 * m else "serie_corta",
           "test_actual": y[n_train:].tolist()}
    if n >= 2 * m:
        full = choose_holt_winters(y, m, grid)
        fc = forecast_path(full, horizon, m)
        resid = y[m:] - full["fitted"]
        row.update({f"full_{k}": full[k] for k in ("a", "b", "g", "sse", "l", "tr")})
        row.update(full_s=full["s"], full_fitted=full["fitted"].tolist(), forecast=fc.tolist(),
                   resid_sd=_mean_sd(resid, 0), forecast_sd=_mean_sd(fc, 1))
    if n_train >= 2 * m:
        train = choose_holt_winters(y[:n_train], m, grid)
        tf = forecast_path(train, n - n_train, m)
        e = y[n_train:] - tf
        row.update(test_forecast=tf.tolist(),
                   mae_raw=_seq_sum(np.abs(e)) / len(e) if len(e) else None,
                   rmse_raw=math.sqrt(_seq_sum(e * e) / len(e)) if len(e) else None)
    return row


def series_arrays(clean: DataFrame, keys: Sequence[str] = ("area",), ds: str = "fecha", value: str = TD) -> DataFrame:
    """One row per series, also if it has no values: its non-NULL values and dates in month order (gaps ignored)."""
    point = F.struct(F.col(ds).alias("ds"), F.col(value).cast("double").alias("y"))
    pts = F.array_sort(F.collect_list(F.when(F.col(value).isNotNull(), point)))
    return (clean.groupBy(*keys).agg(pts.alias("_pts"))
            .select(*keys, F.transform("_pts", lambda p: p["y"]).alias("_y"),
                    F.transform("_pts", lambda p: p["ds"]).alias("_ds")))


def spread(arrays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The same series over a few tasks a core: they are small, so Spark would fit them all in one task."""
    return arrays.repartition(4 * arrays.sparkSession.sparkContext.defaultParallelism, *keys)


def holt_winters_models(clean: DataFrame, keys: Sequence[str] = ("area",), ds: str = "fecha", value: str = TD,
                        period: int = presets.SEASON_LENGTH, grid=None, ratio: float = 0.8,
                        horizon: int = presets.HORIZON) -> DataFrame:
    """The full model row per series: fit on all points and on the training share, with forecasts.

    Columns used by the projections below: ``_y``, ``_ds``, ``n``, ``full_best``,
    ``full_fitted``, ``n_train``, ``n_test``, ``estado``, ``forecast``,
    ``test_forecast``, ``test_actual``, ``mae_raw``, ``rmse_raw``, ``resid_sd``,
    ``forecast_sd``, ``ultima_fecha``.
    """
    return fit_arrays(series_arrays(clean, keys, ds, value), keys, period, grid, ratio, horizon)


def fit_arrays(arrays: DataFrame, keys: Sequence[str], period: int = presets.SEASON_LENGTH, grid=None,
               ratio: float = 0.8, horizon: int = presets.HORIZON) -> DataFrame:
    """The model rows of series given as arrays (``_y`` and ``_ds``); a ``ratio`` of 0 skips the training-share fit."""
    keys = list(keys)
    m = period
    grid = grid or _grid_arrays(presets.HW_ALPHAS, presets.HW_BETAS, presets.HW_GAMMAS)
    schema = T.StructType(list(arrays.schema.fields) + MODEL_FIELDS)

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [_model_row(np.asarray(y, dtype=float), m, grid, ratio, horizon) for y in pdf["_y"]]
            model = pd.DataFrame(rows, columns=MODEL_NAMES, index=pdf.index, dtype=object)
            yield pd.concat([pdf, model], axis=1)

    fitted = spread(arrays, keys).mapInPandas(fit, schema)
    ok = F.col("estado") == "ok"
    best = F.struct(*[F.col(f"full_{k}").alias(k) for k in ("a", "b", "g", "sse", "l", "tr", "s")])
    return fitted.select(*keys, "_y", "_ds", *[f.name for f in MODEL_FIELDS if not f.name.startswith("full_")],
                         F.when(ok, best).alias("full_best"), "full_fitted",
                         F.try_element_at("_ds", F.lit(-1)).alias("ultima_fecha"))


def holt_winters_fit(models: DataFrame, keys: Sequence[str] = ("area",)) -> DataFrame:
    """Chosen parameters and final state per series; short series get ``estado`` 'serie_corta'."""
    ok = F.col("estado") == "ok"
    b = F.col("full_best")
    return models.select(
        *keys, "estado", "n",
        F.when(ok, b["a"]).alias("alpha"), F.when(ok, b["b"]).alias("beta"), F.when(ok, b["g"]).alias("gamma"),
        F.when(ok, b["sse"]).alias("sse"), F.when(ok, b["l"]).alias("nivel"), F.when(ok, b["tr"]).alias("tendencia"),
        F.when(ok, b["s"]).alias("estacional"), F.when(ok, F.col("ultima_fecha")).alias("ultima_fecha"))


def holt_winters_fitted(models: DataFrame, keys: Sequence[str] = ("area",),
                        period: int = presets.SEASON_LENGTH) -> DataFrame:
    """One-step-ahead fitted value and residual for t = m+1..n of each fitted series."""
    m = period
    span = f"{m + 1}, greatest(n - {m}, 0)"
    pts = F.arrays_zip(F.expr(f"slice(_ds, {span})").alias("fecha"), F.expr(f"slice(_y, {span})").alias("y"),
                       F.col("full_fitted").alias("ajustado"))
    return (models.where(F.col("estado") == "ok").select(*keys, F.inline(pts))
            .select(*keys, "fecha", "y", "ajustado", (F.col("y") - F.col("ajustado")).alias("residuo")))


def _forecast_rows(models: DataFrame, keys: Sequence[str], *carry) -> DataFrame:
    """One row per forecast step of each fitted series, carrying per-series columns along (no join)."""
    return (models.where(F.col("estado") == "ok")
            .select(*keys, "ultima_fecha", *carry, F.posexplode("forecast").alias("_i", "td_predicha"))
            .select(*keys, (F.col("_i") + 1).cast("int").alias("paso"),
                    F.add_months("ultima_fecha", F.col("_i") + 1).alias("fecha"), "td_predicha", *carry))


def holt_winters_forecast(models: DataFrame, keys: Sequence[str] = ("area",)) -> DataFrame:
    """Point forecasts for steps 1..h after each series' last month."""
    return _forecast_rows(models, keys)


def forecast_from_models(models: DataFrame, horizon: int, keys: Sequence[str] = ("area",),
                         period: int = presets.SEASON_LENGTH) -> DataFrame:
    """Point forecasts from a stored model table (``nivel``, ``tendencia``, ``estacional``, ``ultima_fecha``)."""
    m = period
    return (models.where(F.col("estado") == "ok")
            .select(*keys, "ultima_fecha", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("paso"),
                    "nivel", "tendencia", "estacional")
            .select(*keys, F.col("paso").cast("int").alias("paso"), F.add_months("ultima_fecha", F.col("paso"))
                    .alias("fecha"),
                    (F.col("nivel") + F.col("paso") * F.col("tendencia")
                     + F.expr(f"estacional[(paso - 1) % {m}]")).alias("td_predicha")))


def future_periods(clean: DataFrame, keys: Sequence[str] = ("area",), horizon: int = presets.HORIZON) -> DataFrame:
    """The ``horizon`` month starts after each series' last month."""
    last = clean.groupBy(*keys).agg(F.max("fecha").alias("_last"))
    return (last.select(*keys, "_last", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("paso"))
            .select(*keys, F.col("paso").cast("int").alias("paso"), F.add_months("_last", F.col("paso")).alias("fecha")))


def forecast_errors(models: DataFrame, keys: Sequence[str] = ("area",), period: int = presets.SEASON_LENGTH,
                    mae_limit: float = presets.MAE_LIMIT, rmse_limit: float = presets.RMSE_LIMIT) -> DataFrame:
    """Hold-out MAE and RMSE of the model fitted on the training share, rounded to 4."""
    return (models.where(F.col("n_train") >= 2 * period)
            .select(*keys, "n_test", F.round("mae_raw", 4).alias("mae"), F.round("rmse_raw", 4).alias("rmse"),
                    (F.col("mae_raw") <= mae_limit).alias("cumple_mae"),
                    (F.col("rmse_raw") <= rmse_limit).alias("cumple_rmse")))


def _band(df: DataFrame, point: str, width, keys: Sequence[str], *carry: str) -> DataFrame:
    return df.select(*keys, "paso", "fecha", F.round(point, 2).alias("td_predicha"),
                     F.round(F.col(point) - width, 2).alias("td_lower"),
                     F.round(F.col(point) + width, 2).alias("td_upper"), *carry)


def interval_residual(models: DataFrame, keys: Sequence[str] = ("area",), z: float = presets.Z_90) -> DataFrame:
    """Point +- z times the population deviation of in-sample residuals (a 90% band for z = 1.645)."""
    return _band(_forecast_rows(models, keys, "resid_sd"), "td_predicha", F.col("resid_sd") * z, keys)


def interval_spread(models: DataFrame, keys: Sequence[str] = ("area",), z: float = presets.Z_90) -> DataFrame:
    """Point +- z times the sample deviation of the forecast values themselves (same width on every step)."""
    return _band(_forecast_rows(models, keys, "forecast_sd"), "td_predicha", F.col("forecast_sd") * z, keys)


def interval_mae(models: DataFrame, keys: Sequence[str] = ("area",), period: int = presets.SEASON_LENGTH,
                 z: float = presets.Z_90) -> DataFrame:
    """Point +- z times the series' hold-out MAE (as reported, rounded to 4); series without a score get none."""
    scored = models.where(F.col("n_train") >= 2 * period).withColumn("_mae", F.round("mae_raw", 4))
    return _band(_forecast_rows(scored, keys, "_mae"), "td_predicha", F.col("_mae") * z, keys)


def publish_forecast(models: DataFrame, run_ts, keys: Sequence[str] = ("area",), z: float = presets.Z_90,
                     modelo: str = "holt_winters", period: int = presets.SEASON_LENGTH) -> DataFrame:
    """The published forecast: residual band limited to 0..100, hold-out metrics, model name and run time.

    Only series with both a full fit and a hold-out score are published.  The
    band, metrics and forecast all come from the same model row, so this is one
    pass over the models.
    """
    scored = (models.where(F.col("n_train") >= 2 * period)
              .withColumn("mae", F.round("mae_raw", 4)).withColumn("rmse", F.round("rmse_raw", 4)))
    band = _band(_forecast_rows(scored, keys, "resid_sd", "mae", "rmse"), "td_predicha",
                 F.col("resid_sd") * z, keys, "mae", "rmse")
    return band.select(*keys, "fecha", round_clip("td_predicha").alias("td_predicha"),
                       round_clip("td_lower").alias("td_lower"), round_clip("td_upper").alias("td_upper"),
                       "mae", "rmse", F.lit(modelo).alias("modelo"),
                       F.lit(run_ts).cast("timestamp").alias("fecha_generado"))


def forecast_vs_actual(series: DataFrame, keys: Sequence[str] = ("area",), ds: str = "fecha", value: str = TD,
                       period: int = presets.SEASON_LENGTH, z: float = presets.Z_90) -> DataFrame:
    """Errors of the forecasts that each month's data would have given, for the months published since.

    Each month that completes two seasons is an origin, and its model sees only the
    months up to it.  One pass over a series gives the models of all its origins,
    since the recursion never looks ahead.
    """
    keys = list(keys)
    arrays = series_arrays(series, keys, ds, value).where(F.size("_y") >= 2 * period)
    grid = _grid_arrays(presets.HW_ALPHAS, presets.HW_BETAS, presets.HW_GAMMAS)

    def at_origins(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 100):
                some, rows = batch.iloc[start:start + 100], []
                for i, (values, dates) in enumerate(zip(some["_y"], some["_ds"], strict=True)):
                    y = np.asarray(values, dtype=float)
                    for n, state in enumerate(holt_winters_states(y, period, *grid), period):
                        if n >= 2 * period:
                            model = _best_of(state, n, period, grid)
                            rows.append((i, dates[n - 1], forecast_path(model, presets.HORIZON, period).tolist(),
                                         _mean_sd(y[period:n] - model["fitted"], 0)))
                made = pd.DataFrame(rows, columns=["i", "origen", "forecast", "resid_sd"])
                yield pd.concat([some[keys].iloc[made.pop("i")].reset_index(drop=True), made], axis=1)

    models = spread(arrays, keys).mapInPandas(at_origins, T.StructType(
        [arrays.schema[k] for k in keys] + [T.StructField("origen", arrays.schema["_ds"].dataType.elementType),
                                            T.StructField("forecast", T.ArrayType(T.DoubleType())), T.StructField("resid_sd", T.DoubleType())]))
    made = _forecast_rows(models.withColumns({"estado": F.lit("ok"), "ultima_fecha": F.col("origen")}), [*keys, "origen"], "resid_sd")
    actual = series.where(F.col(value).isNotNull()).select(*[F.col(k).alias(f"_{k}") for k in keys],
                                                           F.col(ds).alias("_fecha"), F.col(value).alias("td_real"))
    same = F.col("fecha") == F.col("_fecha")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
    error = F.col("td_real") - F.col("td_predicha")
    return made.join(actual, same).select(*keys, "origen", "paso", "fecha", "td_real", "td_predicha", error.alias("error"),
                                          (F.abs(error) <= z * F.col("resid_sd")).alias("en_banda"))


def short_series(models: DataFrame, keys: Sequence[str] = ("area",), period: int = presets.SEASON_LENGTH) -> DataFrame:
    """Series too short for the full fit or for hold-out scoring, with their status."""
    return (models.where((F.col("n") < 2 * period) | (F.col("n_train") < 2 * period))
            .select(*keys, "n", "n_train", F.when(F.col("n") < 2 * period, "serie_corta")
                    .otherwise("sin_validacion").alias("estado")))


# ---------------------------------------------------------------------------
# Trend plus Fourier seasonality, fitted per series in pandas (one series per group).

TREND_SEASONAL_SCHEMA = T.StructType([
    T.StructField("paso", T.IntegerType()), T.StructField("fecha", T.DateType()),
    T.StructField("td_predicha", T.DoubleType()), T.StructField("td_lower", T.DoubleType()),
    T.StructField("td_upper", T.DoubleType()), T.StructField("estado", T.StringType()),
])


def _fourier(t_months: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        ang = 2.0 * np.pi * k * t_months / period
        cols.extend([np.sin(ang), np.cos(ang)])
    return np.column_stack(cols) if cols else np.empty((len(t_months), 0))


def _design(t: np.ndarray, changepoints: np.ndarray, t_scale: float) -> np.ndarray:
    trend = [np.ones_like(t), t / t_scale] + [np.maximum(0.0, t - c) / t_scale for c in changepoints]
    # Of monthly values, the four-month wave is the third harmonic of the year; the two below it complete the season.
    return np.column_stack(trend + [_fourier(t, 12.0, 2), _fourier(t, 4.0, 1)])


def fit_trend_seasonal(y: np.ndarray, horizon: int, months: np.ndarray | None = None, n_changepoints: int = 10,
                       changepoint_prior: float = 0.1, band_z: float = 1.2816, multiplicative: bool = True,
                       min_points: int = 36):
    """Ridge fit of a piecewise-linear trend with yearly and four-month Fourier terms.

    ``months`` numbers the month of each value, so that missing months don't
    shift the season; without it the values follow each other month by month.
    Returns (point, lower, upper) arrays for the ``horizon`` months after the
    last one, and a status.  The
    multiplicative variant fits on log(y).  The band is point +- z times the
    residual deviation (z = 1.2816 gives 80%).  Too-short or non-positive
    series return status instead of a forecast.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < min_points or not np.all(np.isfinite(y)) or (multiplicative and np.any(y <= 0)):
        return None, "no_ajustable"
    target = np.log(y) if multiplicative else y
    t = np.arange(n, dtype=float) if months is None else np.asarray(months, dtype=float) - months[0]
    span = t[-1] + 1
    cps = np.linspace(0, 0.8 * t[-1], n_changepoints + 2)[1:-1]
    X = _design(t, cps, span)
    n_trend = 2 + len(cps)
    penalty = np.zeros(X.shape[1])
    penalty[2:n_trend] = 1.0 / changepoint_prior
    penalty[n_trend:] = 1.0 / 10.0
    A = X.T @ X + np.diag(penalty)
    beta = np.linalg.solve(A, X.T @ target)
    resid = target - X @ beta
    sd = float(np.sqrt(np.mean(resid ** 2)))
    point = _design(t[-1] + np.arange(1.0, horizon + 1), cps, span) @ beta
    lower, upper = point - band_z * sd, point + band_z * sd
    if multiplicative:
        point, lower, upper = np.exp(point), np.exp(lower), np.exp(upper)
    if not np.all(np.isfinite(point)):
        return None, "no_ajustable"
    return (point, lower, upper), "ok"


def trend_seasonal_forecast(clean: DataFrame, keys: Sequence[str] = ("area",), ds: str = "fecha", value: str = TD,
                            horizon: int = presets.HORIZON, multiplicative: bool = True) -> DataFrame:
    """Forecast each series with the trend-plus-Fourier model (``applyInPandas``, one series per group).

    Series that cannot be fitted return one row with ``estado`` 'no_ajustable'
    and NULL values, so a fallback can pick them up.
    """
    keys = list(keys)
    schema = T.StructType([clean.schema[k] for k in keys] + TREND_SEASONAL_SCHEMA.fields)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(ds)
        dates = pd.to_datetime(pdf[ds]).dt
        res, status = fit_trend_seasonal(pdf[value].to_numpy(), horizon, (12 * dates.year + dates.month).to_numpy(),
                                         multiplicative=multiplicative)
        key_vals = {k: pdf[k].iloc[0] for k in keys}
        if res is None:
            return pd.DataFrame([{**key_vals, "paso": None, "fecha": None, "td_predicha": None, "td_lower": None,
                                  "td_upper": None, "estado": status}])
        last = pd.Timestamp(pdf[ds].iloc[-1])
        dates = [(last + pd.DateOffset(months=k)).date() for k in range(1, horizon + 1)]
        return pd.DataFrame({**{k: [v] * horizon for k, v in key_vals.items()}, "paso": list(range(1, horizon + 1)),
                             "fecha": dates, "td_predicha": res[0], "td_lower": res[1], "td_upper": res[2],
                             "estado": [status] * horizon})

    data = clean.where(F.col(value).isNotNull()).select(*keys, ds, F.col(value).cast("double").alias(value))
    return data.groupBy(*keys).applyInPandas(fit, schema)


def forecast_with_fallback(clean: DataFrame, keys: Sequence[str] = ("area",), horizon: int = presets.HORIZON,
                           z: float = presets.Z_90) -> DataFrame:
    """Trend-seasonal forecast per series; series where it fails get Holt-Winters, with ``modelo`` recorded."""
    keys = list(keys)
    # Written once: its rows are read both for the forecasts and for the series without one.
    ts = staged(trend_seasonal_forecast(clean, keys, horizon=horizon), "tendencias")
    ok = ts.where(F.col("estado") == "ok").select(
        *keys, "paso", "fecha", F.round("td_predicha", 2).alias("td_predicha"), F.round("td_lower", 2).alias("td_lower"),
        F.round("td_upper", 2).alias("td_upper"), F.lit("tendencia_estacional").alias("modelo"))
    failed = ts.where(F.col("estado") != "ok").select(*keys).distinct()
    models = holt_winters_models(clean.join(failed, keys, "left_semi"), keys, horizon=horizon)
    hw = interval_residual(models, keys, z).withColumn("modelo", F.lit("holt_winters"))
    return ok.unionByName(hw)


def history_with_forecast(clean: DataFrame, models: DataFrame, keys: Sequence[str] = ("area",),
                          z: float = presets.Z_90, value: str = TD) -> DataFrame:
    """Train, test, test prediction and forecast band on one time axis, for series with a hold-out score."""
    keys = list(keys)
    scored = staged(models.where(F.col("n_train") >= 2 * presets.SEASON_LENGTH), "modelos")
    pts = scored.select(*keys, "n_train", F.posexplode(F.arrays_zip(F.col("_ds").alias("fecha"), F.col("_y").alias("y"))))
    hist = pts.select(*keys, F.col("col.fecha").alias("fecha"),
                      F.when(F.col("pos") < F.col("n_train"), "entrenamiento").otherwise("prueba").alias("tipo"),
                      F.col("col.y").alias("valor"))
    test_pred = scored.select(*keys, F.inline(F.arrays_zip(F.expr("slice(_ds, n_train + 1, n_test)").alias("fecha"),
                                                           F.col("test_forecast").alias("valor"))))
    test_pred = test_pred.select(*keys, "fecha", F.lit("prediccion_prueba").alias("tipo"), "valor")
    null = F.lit(None).cast("double")
    band = interval_residual(scored, keys, z).select(*keys, "fecha", F.lit("pronostico").alias("tipo"),
                                                     F.col("td_predicha").alias("valor"),
                                                     F.col("td_lower").alias("inferior"),
                                                     F.col("td_upper").alias("superior"))
    return (hist.withColumn("inferior", null).withColumn("superior", null)
            .unionByName(test_pred.withColumn("inferior", null).withColumn("superior", null))
            .unionByName(band))
