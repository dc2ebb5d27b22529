"""Holt-Winters fitting checked against a plain-Python grid search over the same recursion."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from tasalab import presets
from tasalab.operators import forecasting as fc


def _fold(y, m, a, b, g):
    level = sum(y[:m]) / m
    trend = (sum(y[m:2 * m]) / m - level) / m
    season = [v - level for v in y[:m]]
    sse, fitted = 0.0, []
    for t in range(m, len(y)):
        s_old = season[t - m]
        f = level + trend + s_old
        fitted.append(f)
        sse += (y[t] - f) ** 2
        new_level = a * (y[t] - s_old) + (1 - a) * (level + trend)
        new_trend = b * (new_level - level) + (1 - b) * trend
        season.append(g * (y[t] - level - trend) + (1 - g) * s_old)
        level, trend = new_level, new_trend
    return sse, level, trend, season[-m:], fitted


def _best(y, m):
    runs = []
    for a in presets.HW_ALPHAS:
        for b in presets.HW_BETAS:
            for g in presets.HW_GAMMAS:
                sse, level, trend, season, fitted = _fold(y, m, a, b, g)
                runs.append((round(sse, 8), a, b, g, sse, level, trend, season, fitted))
    return min(runs, key=lambda r: r[:4])


def _series(n, start, phase):
    # made-up monthly rates with a trend, a yearly wave and some noise-like wobble
    return [10 + 0.03 * t + 1.5 * math.sin(2 * math.pi * (t + phase) / 12) + 0.4 * math.sin(1.7 * t + start)
            for t in range(n)]


@pytest.fixture(scope="module")
def rows():
    out = []
    for area, n, phase in [("a", 60, 0), ("b", 28, 3), ("c", 20, 1)]:
        y = _series(n, len(area), phase)
        for t, v in enumerate(y):
            out.append((area, dt.date(2015 + t // 12, t % 12 + 1, 1), v))
    # a NULL value inside series b is skipped, not counted as a month
    out.append(("b", dt.date(2030, 1, 1), None))
    return out


def test_grid_search_matches_plain_python(spark, rows):
    clean = spark.createDataFrame(rows, "area string, fecha date, tasa_desocupacion double")
    got = {r["area"]: r for r in fc.holt_winters_fit(fc.holt_winters_models(clean), ["area"]).collect()}
    assert got["c"]["estado"] == "serie_corta" and got["c"]["alpha"] is None
    for area in ("a", "b"):
        y = [v for a, _, v in sorted(rows) if a == area and v is not None]
        _, a, b, g, sse, level, trend, season, _ = _best(y, 12)
        r = got[area]
        assert (r["alpha"], r["beta"], r["gamma"]) == (a, b, g)
        assert r["n"] == len(y) and r["estado"] == "ok"
        assert r["sse"] == pytest.approx(sse, rel=1e-12)
        assert r["nivel"] == pytest.approx(level, rel=1e-12)
        assert r["tendencia"] == pytest.approx(trend, rel=1e-9, abs=1e-12)
        assert r["estacional"] == pytest.approx(season, rel=1e-12)


def test_holdout_scores_and_forecast(spark, rows):
    clean = spark.createDataFrame(rows, "area string, fecha date, tasa_desocupacion double")
    models = fc.holt_winters_models(clean)
    errors = {r["area"]: r for r in fc.forecast_errors(models, ["area"]).collect()}
    assert set(errors) == {"a"}  # b: floor(28 * 0.8) = 22 training months, too few to score
    y = [v for a, _, v in sorted(rows) if a == "a" and v is not None]
    n_train = math.floor(len(y) * 0.8)
    _, _, _, _, _, level, trend, season, _ = _best(y[:n_train], 12)
    pred = [level + k * trend + season[(k - 1) % 12] for k in range(1, len(y) - n_train + 1)]
    e = [act - p for act, p in zip(y[n_train:], pred)]
    assert errors["a"]["n_test"] == len(e)
    assert errors["a"]["mae"] == pytest.approx(round(sum(abs(x) for x in e) / len(e), 4), abs=1e-12)
    assert errors["a"]["rmse"] == pytest.approx(round(math.sqrt(sum(x * x for x in e) / len(e)), 4), abs=1e-12)
    fcst = fc.holt_winters_forecast(models, ["area"]).where("area = 'a'").orderBy("paso").collect()
    _, _, _, _, _, level, trend, season, _ = _best(y, 12)
    assert [r["td_predicha"] for r in fcst] == pytest.approx(
        [level + k * trend + season[k - 1] for k in range(1, 7)], rel=1e-12)
    assert [r["fecha"] for r in fcst] == [dt.date(2020, k, 1) for k in range(1, 7)]


def test_one_pass_gives_the_model_of_every_month():
    y = 10 + np.sin(np.arange(50)) + np.arange(50) % 7 / 10
    grid = fc._grid_arrays((0.2, 0.6), (0.1, 0.3), (0.1, 0.5))
    for n, state in enumerate(fc.holt_winters_states(y, 12, *grid), 12):
        if n >= 24:
            now, alone = fc._best_of(state, n, 12, grid), fc.choose_holt_winters(y[:n], 12, grid)
            assert now.pop("fitted").tolist() == alone.pop("fitted").tolist() and now == alone
