"""A trend that changes direction at few points, and forecasts that allow for further changes.

The logarithm of a series is a value per calendar month plus a line whose slope
may change at up to 25 places.  Each change costs its absolute size, so
needless ones come out as exactly 0 and a clear break stays one clear change.

Fitting is exact: the months and the line are taken out first, as they cost
nothing.  Then changes enter, leave or keep their sign until no move
lowers the objective.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tasalab import presets
from tasalab.operators.forecasting import TD, series_arrays, spread

CANDIDATES = 25
SHARE = 0.8  # of the months, from the first on, in which the trend may change
PENALTY = 0.05
FUTURES = 20_000


def sparse_fit(columns: np.ndarray, target: np.ndarray, penalty: float) -> np.ndarray:
    """The coefficients with the least squared error plus ``penalty`` times the sum of their absolute values."""
    gram, match = columns.T @ columns, columns.T @ target
    size, sign = np.zeros(len(match)), np.zeros(len(match))

    def cost(at: np.ndarray) -> float:
        return float(at @ gram @ at - 2 * match @ at + penalty * np.abs(at).sum())

    for _ in range(40 * len(match) + 40):
        slope = 2 * (gram @ size - match)
        idle = np.where(size == 0, np.abs(slope), 0.0)
        settled = np.abs(slope + penalty * sign)[size != 0].max(initial=0.0) <= 1e-9 * (1 + np.abs(match).max(initial=0.0))
        if settled:
            if idle.max(initial=0.0) <= penalty * (1 + 1e-9):
                break
            entering = int(idle.argmax())
            sign[entering] = -np.sign(slope[entering])
        used = np.flatnonzero(sign)
        goal = np.zeros(len(match))
        goal[used] = np.linalg.lstsq(gram[np.ix_(used, used)], match[used] - penalty / 2 * sign[used], rcond=1e-12)[0]
        # on the way there, coefficients may reach 0; the best of these places and the goal is next
        change = goal - size
        with np.errstate(divide="ignore", invalid="ignore"):
            zeros = np.where((size != 0) & (change != 0), -size / change, 0.0)
        stops = [1.0, *zeros[(zeros > 0) & (zeros < 1)]]
        places = [np.where((zeros == stop) & (stop < 1), 0.0, size + stop * change) for stop in stops]
        after = min(places, key=cost)
        if cost(after) >= cost(size) - 1e-15 * (1 + abs(cost(size))):
            break
        size, sign = after, np.sign(after)
    return size


def fit(y: np.ndarray, months: np.ndarray, penalty: float = PENALTY) -> dict:
    """The model of one series; ``months`` counts the months of its values from any January on."""
    n, target = len(y), np.log(y)
    span = months[-1] - months[0]
    x = (months - months[0]) / span
    reach = int(SHARE * n + 1e-9)
    number = min(CANDIDATES, reach - 1)
    places = np.floor(np.arange(1, number + 1) * (reach - 1) / number + 0.5).astype(int)
    hinges = np.maximum(0.0, x[:, None] - x[places])
    free = np.column_stack([months[:, None] % 12 == np.arange(12), x]).astype(float)
    free = free[:, free.any(axis=0)]
    basis = np.linalg.svd(free, full_matrices=False)
    basis = basis[0][:, basis[1] > 1e-10 * basis[1][0]]
    sizes = sparse_fit(hinges - basis @ (basis.T @ hinges), target - basis @ (basis.T @ target), penalty)
    rest = target - hinges @ sizes
    values = np.linalg.lstsq(free, rest, rcond=None)[0]
    season = np.full(12, np.nan)
    season[np.unique(months % 12)] = values[:-1]
    errors = rest - free @ values
    return {"places": places, "sizes": sizes, "slope": float(values[-1]), "season": np.where(np.isnan(season), np.nanmean(season), season),
            "deviation": float(np.sqrt((errors ** 2).mean())), "objective": float(errors @ errors + penalty * np.abs(sizes).sum()),
            "starts": x[places], "span": float(span), "last": int(months[-1])}


@lru_cache(maxsize=8)
def _futures(changes: int, span: float, steps: int, futures: int) -> tuple[np.ndarray, np.ndarray]:
    """Simulated bends of the trend for changes of mean size 1, by month ahead and future, and noise of deviation 1.

    They are the same for all series of equal length.
    """
    x = 1 + np.arange(1, steps + 1) / span
    random = np.random.default_rng(12)
    reach = steps / span
    times = random.poisson(changes * reach, futures)
    starts = 1 + reach * random.random(times.sum())
    sizes = random.laplace(0.0, 1.0, len(starts))
    # a change adds its size times the distance from its start to each month after it
    place = np.searchsorted(x, starts).clip(max=steps - 1) * futures + np.repeat(np.arange(futures), times)
    slope, offset = (np.bincount(place, weights, steps * futures).reshape(steps, futures).cumsum(axis=0) for weights in (sizes, sizes * starts))
    return x[:, None] * slope - offset, random.normal(0.0, 1.0, futures)


def forecast(model: dict, steps: int, share: float = 0.8, futures: int = FUTURES) -> tuple[np.ndarray, np.ndarray]:
    """The next ``steps`` months, and by what factor the band that holds ``share`` of simulated futures is wider.

    Futures add changes of slope as frequent and as large as those of the
    candidates so far, and noise.  All series use the same random numbers, so
    equal input gives equal bands.
    """
    ahead = np.arange(1, steps + 1)
    x = 1 + ahead / model["span"]
    trend = model["slope"] * x + np.maximum(0.0, x[:, None] - model["starts"]) @ model["sizes"]
    bends, noise = _futures(len(model["sizes"]), model["span"], steps, futures)
    moved = bends * np.abs(model["sizes"]).mean() + noise * model["deviation"]
    width = np.maximum.accumulate(np.quantile(np.abs(moved), share, axis=1))
    return np.exp(trend + model["season"][(model["last"] + ahead) % 12]), np.exp(width)


MODEL = T.StructType([
    T.StructField("estado", T.StringType()), T.StructField("n", T.IntegerType()),
    T.StructField("fechas", T.ArrayType(T.DateType())), T.StructField("cambios", T.ArrayType(T.DoubleType())),
    *[T.StructField(name, T.DoubleType()) for name in ("pendiente", "desviacion", "objetivo")],
    T.StructField("pronostico", T.ArrayType(T.DoubleType())), T.StructField("factor", T.ArrayType(T.DoubleType())),
    T.StructField("n_prueba", T.IntegerType()), T.StructField("en_banda", T.IntegerType())])


def _row(y: np.ndarray, dates: list, season: int, ratio: float, horizon: int) -> dict:
    row = dict.fromkeys(MODEL.names) | {"n": len(y), "estado": "ok"}
    if len(y) < 2 * season:
        return row | {"estado": "serie_corta"}
    if (y <= 0).any():
        return row | {"estado": "no_positiva"}
    months = np.array([12 * date.year + date.month - 1 for date in dates])
    model = fit(y, months)
    point, factor = forecast(model, horizon)
    row |= {"fechas": [dates[place] for place in model["places"]], "cambios": model["sizes"].tolist(), "pendiente": model["slope"],
            "desviacion": model["deviation"], "objetivo": model["objective"], "pronostico": point.tolist(), "factor": factor.tolist()}
    train = int(len(y) * ratio + 1e-9)
    if train >= 2 * season:
        ahead = months[train:] - months[train - 1]
        point, factor = (values[ahead - 1] for values in forecast(fit(y[:train], months[:train]), int(ahead[-1])))
        row |= {"n_prueba": len(ahead), "en_banda": int(((y[train:] >= point / factor) & (y[train:] <= point * factor)).sum())}
    return row


def trend_models(clean: DataFrame, keys: Sequence[str] = ("area",), value: str = TD, season: int = presets.SEASON_LENGTH,
                 ratio: float = 0.8, horizon: int = presets.HORIZON) -> DataFrame:
    """One row per series with its changes of trend, its forecast and how many held-out months fell into the band.

    ``estado`` is 'serie_corta' for series of fewer than two seasons and
    'no_positiva' for those without a logarithm; they have no model.
    """
    arrays = series_arrays(clean, keys, value=value).withColumn("ultima_fecha", F.try_element_at("_ds", F.lit(-1)))

    def per_task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.iloc[np.argsort(batch["_y"].map(len), kind="stable")]  # those of equal length share their simulated futures
            rows = [_row(np.asarray(y, dtype=float), list(dates), season, ratio, horizon)
                    for y, dates in zip(batch["_y"], batch["_ds"], strict=True)]
            yield pd.concat([batch.drop(columns=["_y", "_ds"]), pd.DataFrame(rows, batch.index, MODEL.names, object)], axis=1)

    kept = [field for field in arrays.schema if field.name not in ("_y", "_ds")]
    return spread(arrays, keys).mapInPandas(per_task, T.StructType(kept + MODEL.fields))


def forecast_rows(models: DataFrame, keys: Sequence[str] = ("area",)) -> DataFrame:
    """One row per fitted series and month ahead, with the bounds of its band."""
    steps = F.arrays_zip(F.col("pronostico").alias("td_predicha"), "factor")
    return (models.where("estado = 'ok'").select(*keys, "ultima_fecha", F.posexplode(steps).alias("i", "at"))
            .select(*keys, (F.col("i") + 1).alias("paso"), F.add_months("ultima_fecha", F.col("i") + 1).alias("fecha"), "at.td_predicha",
                    (F.col("at.td_predicha") / F.col("at.factor")).alias("td_inferior"),
                    (F.col("at.td_predicha") * F.col("at.factor")).alias("td_superior")))
