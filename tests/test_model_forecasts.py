"""Estimated Holt-Winters and sparse trends against plain searches over the same models."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from tasalab.operators import trend_breaks as tb


def _errors(y, a, b, g, level, trend, season):
    season, errors = list(season), []
    for t, value in enumerate(y):
        old = season[t]
        errors.append(value - level - trend - old)
        after = a * (value - old) + (1 - a) * (level + trend)
        season.append(g * (value - level - trend) + (1 - g) * old)
        level, trend = after, b * (after - level) + (1 - b) * trend
    return np.array(errors), [level + k * trend + season[len(y) + k - 1] for k in range(1, 7)]


def _least(y, a, b, g):
    """Least squared error over all starting states, from the errors' dependence on each part of the state."""
    def run(state):
        return _errors(y, a, b, g, state[0], state[1], [*state[2:], -sum(state[2:])])[0]
    base = run([0.0] * 13)
    effect = np.column_stack([base - run([float(i == j) for i in range(13)]) for j in range(13)])
    start = np.linalg.lstsq(effect, base, rcond=None)[0]
    return float(((base - effect @ start) ** 2).sum())


def _wave(n, seed):
    # made-up monthly rates with a season and a slow drift
    random = np.random.default_rng(seed)
    return 11 + np.cumsum(random.normal(0, 0.2, n)) + np.sin(np.arange(n) * math.pi / 6) + random.normal(0, 0.3, n)


def test_sparse_fit_cannot_be_improved():
    random = np.random.default_rng(5)
    for _ in range(30):
        columns, target = np.cumsum(random.normal(size=(40, 12)), axis=0), random.normal(size=40)
        sizes = tb.sparse_fit(columns, target, 2.0)
        rest = target - columns @ sizes
        dual = 2 * rest * min(1.0, 2.0 / np.abs(2 * columns.T @ rest).max())  # any such point bounds the objective from below
        objective = rest @ rest + 2.0 * np.abs(sizes).sum()
        assert objective - (dual @ target - dual @ dual / 4) <= 1e-6 * objective


def test_one_break_gives_one_clear_change_near_it():
    months = np.arange(120)
    y = np.exp(2.4 + 0.3 * months / 119 - 1.2 * np.maximum(0, (months - 60) / 119) + 0.05 * np.sin(months * math.pi / 6))
    model = tb.fit(y, months)
    clear = np.flatnonzero(np.abs(model["sizes"]) > 0.3)
    assert len(clear) == 1 and abs(int(model["places"][clear[0]]) - 60) <= 4
    assert (model["sizes"] == 0).sum() >= 20


def test_band_widens_and_allows_for_changes():
    model = tb.fit(_wave(100, 7), np.arange(100))
    point, factor = tb.forecast(model, 24)
    again = tb.forecast(model, 24)
    assert (np.diff(factor) >= 0).all() and factor[-1] > factor[0] > 1 and (again[0] == point).all() and (again[1] == factor).all()


def _rows(area, y, skip=()):
    return [(area, dt.date(2015 + t // 12, t % 12 + 1, 1), float(v)) for t, v in enumerate(y) if t not in skip]


def test_series_of_equal_length_share_their_simulated_futures():
    tb._futures.cache_clear()
    for seed in (4, 5):
        tb.forecast(tb.fit(_wave(80, seed), np.arange(80)), 6)
    assert tb._futures.cache_info().misses == 1
