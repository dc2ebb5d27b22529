"""Forecasting jobs over the clean area series: fit, score, forecast, band, publish and store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tasalab import presets
from tasalab.operators import forecasting as fc
from tasalab.operators import quality, stats
from tasalab.plans.common import work_folder
from tasalab.plans.series import CLEAN_RATE_SERIES_SQL, KEYS, clean_series
from tasalab.sources.sinks import replace_by_key, write_json
from tasalab.sources.store import TableStore

MODEL_COLUMNS = ["area", "estado", "n", "alpha", "beta", "gamma", "sse", "nivel", "tendencia", "estacional",
                 "ultima_fecha"]


def models(spark: SparkSession, root: str) -> DataFrame:
    """The per-area Holt-Winters model rows (full fit and training-share fit)."""
    return fc.holt_winters_models(clean_series(spark, root), KEYS)


def holt_winters_fit(spark: SparkSession, root: str) -> DataFrame:
    """Chosen grid parameters and final state per area; short series get 'serie_corta'."""
    return fc.holt_winters_fit(models(spark, root), KEYS)


def holt_winters_fitted(spark: SparkSession, root: str) -> DataFrame:
    """One-step-ahead fitted values and residuals of each area's chosen model."""
    return fc.holt_winters_fitted(models(spark, root), KEYS)


def holt_winters_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Six point forecasts per fitted area."""
    return fc.holt_winters_forecast(models(spark, root), KEYS)


def future_periods(spark: SparkSession, root: str) -> DataFrame:
    """The six month starts after each area's last month."""
    return fc.future_periods(clean_series(spark, root), KEYS)


def forecast_errors(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out MAE and RMSE per area under the ratio split."""
    return fc.forecast_errors(models(spark, root), KEYS)


def forecast_interval_residual(spark: SparkSession, root: str) -> DataFrame:
    """Forecast +- 1.645 population deviations of in-sample residuals."""
    return fc.interval_residual(models(spark, root), KEYS)


def forecast_interval_spread(spark: SparkSession, root: str) -> DataFrame:
    """Forecast +- 1.645 sample deviations of the six forecast values."""
    return fc.interval_spread(models(spark, root), KEYS)


def forecast_interval_mae(spark: SparkSession, root: str) -> DataFrame:
    """Forecast +- 1.645 hold-out MAE."""
    return fc.interval_mae(models(spark, root), KEYS)


def backtest_and_forecast(spark: SparkSession, root: str, run_ts=None) -> DataFrame:
    """The published six-month forecast per area with band, hold-out metrics, model and run time."""
    ts = run_ts if run_ts is not None else F.current_timestamp()
    return fc.publish_forecast(models(spark, root), ts, KEYS)


def run_forecasting(spark: SparkSession, root: str, warehouse: str, run_ts=None) -> dict:
    """The forecasting job with its writes.

    Scores and refits every area, replaces the earlier 'holt_winters' rows of
    the forecast table area by area, stores the fitted models, lists the areas
    too short to fit and writes the metrics report.
    """
    store = TableStore(spark, warehouse)
    m = models(spark, root).persist()
    ts = run_ts if run_ts is not None else F.current_timestamp()
    new = fc.publish_forecast(m, ts, KEYS)
    existing = store.read("prediccion_td", new.schema) if store.exists("prediccion_td") else None
    merged = new if existing is None else replace_by_key(existing, new, ["area", "modelo"])
    out = {"prediccion_td": store.write("prediccion_td", merged)}
    out["modelos"] = store.write("modelos_hw", fc.holt_winters_fit(m, KEYS))
    out["series_cortas"] = store.write("series_cortas", fc.short_series(m, KEYS))
    report = metrics_report_from(clean_series(spark, root), m)
    out["reporte"] = write_json(report_records(report), f"{warehouse}/reportes/metricas-{_stamp()}")
    m.unpersist()
    return out


def _stamp() -> str:
    import uuid
    return uuid.uuid4().hex[:12]


def forecast_contract(spark: SparkSession, root: str) -> DataFrame:
    """Acceptance checks of each area's published forecast."""
    clean = clean_series(spark, root)
    return quality.forecast_contract(backtest_and_forecast(spark, root), clean, KEYS)


def history_with_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Train, test, test prediction and forecast band on one axis per scored area."""
    clean = clean_series(spark, root)
    return fc.history_with_forecast(clean, fc.holt_winters_models(clean, KEYS), KEYS)


def metrics_report_from(clean: DataFrame, m: DataFrame) -> DataFrame:
    """Coverage, errors, horizon and latest values per area; the areas with errors are those with a forecast."""
    cov = clean.groupBy(*KEYS).agg(F.min("fecha").alias("inicio"), F.max("fecha").alias("fin"),
                                   F.count(F.lit(1)).alias("observaciones"))
    err = fc.forecast_errors(m, KEYS).select(*KEYS, "mae", "rmse", "n_test", F.lit(presets.HORIZON).alias("horizonte"))
    last = stats.indicator_summary(clean, KEYS, list(presets.RATE_COLUMNS)).groupBy(*KEYS).agg(
        *[F.max(F.when(F.col("indicador") == c, F.col("ultimo"))).alias(a)
          for c, a in zip(presets.RATE_COLUMNS, ["ultimo_td", "ultimo_to", "ultimo_tgp"])])
    return (cov.join(err, KEYS, "left").join(last, KEYS, "left")
            .select(*KEYS, "inicio", "fin", "observaciones", "mae", "rmse", "n_test",
                    F.col("horizonte").cast("int").alias("horizonte"), "ultimo_td", "ultimo_to", "ultimo_tgp"))


def report_records(report: DataFrame) -> DataFrame:
    """The metrics report as one nested record per area."""
    return report.select(
        "area", F.struct("inicio", "fin", "observaciones").alias("periodo"),
        F.struct("mae", "rmse", "n_test").alias("modelo"), "horizonte",
        F.struct("ultimo_td", "ultimo_to", "ultimo_tgp").alias("ultimos"))


def metrics_report(spark: SparkSession, root: str) -> DataFrame:
    """One run report row per area of the clean series."""
    clean = clean_series(spark, root)
    m = fc.holt_winters_models(clean, KEYS)
    return metrics_report_from(clean, m)


def replace_model_forecasts(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the full-series forecasts into a table holding an earlier run and another model's rows."""
    clean = clean_series(spark, root)
    early = fc.publish_forecast(fc.holt_winters_models(clean.where(F.col("fecha") <= "2025-08-01"), KEYS),
                                F.current_timestamp(), KEYS)
    existing = early.unionByName(early.withColumn("modelo", F.lit("tendencia_estacional")))
    new = fc.publish_forecast(fc.holt_winters_models(clean, KEYS), F.current_timestamp(), KEYS)
    merged = replace_by_key(existing, new, ["area", "modelo"])
    return merged.select("area", "modelo", "fecha", "td_predicha", "td_lower", "td_upper", "mae", "rmse")


def save_models(m: DataFrame, path: str) -> str:
    """Store the model table as Parquet (parameters, state and season as arrays)."""
    m.select(*MODEL_COLUMNS).write.mode("errorifexists").parquet(path)
    return path


def load_models(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def save_and_reload_models(spark: SparkSession, root: str) -> DataFrame:
    """Write the fitted models, read them back in a new session and forecast from them."""
    path = f"{work_folder(spark, 'modelos')}/modelos_hw"
    save_models(fc.holt_winters_fit(models(spark, root), KEYS), path)
    other = spark.newSession()
    reloaded = load_models(other, path)
    return fc.forecast_from_models(reloaded, presets.HORIZON, KEYS)


def trend_seasonal_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Trend plus yearly and four-month Fourier seasonality on log TD, with an 80% band, per area."""
    return fc.trend_seasonal_forecast(clean_series(spark, root), KEYS)


def forecast_with_fallback(spark: SparkSession, root: str) -> DataFrame:
    """Trend-seasonal forecast per area, Holt-Winters where it cannot be fitted; ``modelo`` says which."""
    return fc.forecast_with_fallback(clean_series(spark, root), KEYS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect, tables registered as views under their names).

FUTURE_PERIODS_SQL = f"""
WITH clean AS ({CLEAN_RATE_SERIES_SQL}),
last AS (SELECT area, max(fecha) AS ultima FROM clean GROUP BY area)
SELECT area, CAST(paso AS INTEGER) AS paso, CAST(ultima + to_months(CAST(paso AS INTEGER)) AS DATE) AS fecha
FROM last, range(1, 7) AS steps(paso)
"""
