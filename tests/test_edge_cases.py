"""Published test values, and series or tables that leave nothing to divide by."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tasalab import presets
from tasalab.operators import forecasting, landing, pvalues, quality
from tasalab.plans import bulletins, informality, series, survey


def months(n: int, start: int = 2015 * 12) -> list[tuple[int, int]]:
    return [((start + i) // 12, (start + i) % 12 + 1) for i in range(n)]


def rate_rows(area: str, values: list[float | None]) -> list[tuple]:
    return [(area, i, year, month, f"{year}-{month:02d}-01", value, 55.0, 62.0, "x")
            for i, ((year, month), value) in enumerate(zip(months(len(values)), values, strict=True))]


RATES = """area string, row_no int, anio int, mes int, fecha string, tasa_desocupacion double, tasa_ocupacion double,
           tasa_global_participacion double, fuente_archivo string"""


def test_tail_probabilities():
    assert pvalues.f_sf(4.4543, 2, 41) == pytest.approx(0.0178, abs=5e-5)
    assert pvalues.f_sf(np.array([0.0, 1.0, 4.96]), 1, 10) == pytest.approx([1.0, 0.34089, 0.05], abs=1e-4)
    # Critical value of the studentized range for 3 groups and 10 degrees of freedom at 5%.
    assert pvalues.ptukey_sf_scalar(3.877, 3, 10) == pytest.approx(0.05, abs=2e-4)


def test_constant_area_and_area_without_values(spark, tmp_path):
    rows = rate_rows("constant", [10.0] * 134) + rate_rows("empty", [None] * 30)
    spark.createDataFrame(rows, RATES).write.parquet(str(tmp_path / "rate_series.parquet"))
    pairs = series.tukey_td_by_period(spark, str(tmp_path)).where("area = 'constant'").collect()
    assert len(pairs) == 3 and all(row["p"] is None for row in pairs)
    clean = series.clean_rate_series(spark, str(tmp_path))
    fits = {row["area"]: row for row in forecasting.holt_winters_fit(forecasting.holt_winters_models(clean)).collect()}
    assert (fits["empty"]["estado"], fits["empty"]["n"], fits["constant"]["estado"]) == ("serie_corta", 0, "ok")


def test_audit_of_an_empty_enrolment_table(spark, small):
    files = spark.read.parquet(f"{small}/landed_files.parquet")
    records = spark.read.parquet(f"{small}/enrolment_records.parquet").limit(0)
    assert landing.source_status(files, records).count() == 4


def test_trend_model_keeps_its_season_over_missing_months():
    t = np.arange(72)
    wave = 10 + 2 * np.sin(2 * np.pi * t / 12)
    there = (t < 50) | (t > 54)  # five months are missing
    (point, low, high), state = forecasting.fit_trend_seasonal(wave[there], 6, t[there])
    assert state == "ok" and (low <= point).all() and (point <= high).all()
    assert point == pytest.approx(10 + 2 * np.sin(2 * np.pi * np.arange(72, 78) / 12), abs=0.4)


def test_short_series_fall_back_to_holt_winters(spark):
    def clean(area: str, n: int) -> list[tuple]:
        return [(area, dt.date(y, m, 1), 10 + m / 10) for y, m in months(n)]

    rows = spark.createDataFrame(clean("long", 60) + clean("short", 30), "area string, fecha date, tasa_desocupacion double")
    used = {(row["area"], row["modelo"]) for row in forecasting.forecast_with_fallback(rows).collect()}
    assert used == {("long", "tendencia_estacional"), ("short", "holt_winters")}


def test_dashboard_tables(spark, small):
    series_rows = bulletins.monthly_series_by_domain(spark, small)
    shared = ["domain", "fecha", "fuente_archivo"]
    assert series_rows.count() == bulletins.load_indicator_fact(spark, small).count()
    assert series_rows.join(bulletins.bulletins_to_series(spark, small), shared, "left_anti").isEmpty()
    fetch = bulletins.bulletins_to_fetch(spark, small).collect()
    assert fetch and all(row["presentes"] + row["faltantes"] == 50 for row in fetch)
    assert all(len(row["por_descargar"]) == row["faltantes"] for row in fetch)
    rates = {(r["ciudad"], r["id_periodo"]): r for r in informality.informality_quarter_change(spark, small).collect()}
    for (city, period), row in rates.items():
        before = rates.get((city, period - 100))
        assert row["tasa_anterior"] == (before and before["tasa_informalidad"])
    by_group = survey.income_by_sex_and_zone(spark, small).groupBy("id_departamento").sum("n").collect()
    by_department = {r["id_departamento"]: r["n"] for r in survey.describe_income_by_department(spark, small).collect()}
    assert {r["id_departamento"]: r["sum(n)"] for r in by_group} == by_department


def test_repeated_rows_are_compared_whole(spark):
    rows = [(None, 5, 0.0), (5, None, 0.0), (5, None, -0.0), (5, None, float("nan")), (5, None, float("nan")), (7, 7, None)]
    counted = quality.duplicate_count(spark.createDataFrame(rows, "a int, b int, c double")).first()
    assert tuple(counted) == (6, 2, 4)
    assert tuple(quality.duplicate_count(spark.createDataFrame([], "a int")).first()) == (0, 0, 0)


def test_each_bulletin_is_parsed_once(spark, small):
    plan = bulletins.bulletins_to_series(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count(presets.TABLE_TOTAL_LABEL) == 1
