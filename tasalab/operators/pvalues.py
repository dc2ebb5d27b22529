"""Upper-tail probabilities of the F and studentized-range distributions.

Spark SQL has neither distribution, so these run as vectorised pandas UDFs over
rows that are already aggregated (one row per group comparison).  The F tail
uses the regularised incomplete beta function by its power series;
the studentized range uses Gauss-Legendre quadrature of its defining double
integral (Copenhaver and Holland 1988).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

_lgamma = np.frompyfunc(math.lgamma, 1, 1)
_erf = np.frompyfunc(math.erf, 1, 1)


def _beta_series(a, b, x):
    """I_x(a, b) by its power series, whose terms are all positive; quick while x is below the distribution's mean.

    I_x(a, b) = x^a (1 - x)^b / (a B(a, b)) * (1 + sum of the products of (a + b + i) x / (a + 1 + i), i from 0).
    """
    term, total, i = np.ones_like(x), np.ones_like(x), 0
    while (term > 1e-17 * total).any() and i < 100_000:
        term = term * x * (a + b + i) / (a + 1 + i)
        total = total + term
        i += 1
    log_beta = (_lgamma(a) + _lgamma(b) - _lgamma(a + b)).astype(float)
    return total * np.exp(a * np.log(x) + b * np.log1p(-x) - log_beta) / a


def betainc_reg(a, b, x):
    """Regularised incomplete beta I_x(a, b), elementwise; NaN where it is not defined."""
    a, b, x = np.broadcast_arrays(*(np.asarray(v, dtype=float) for v in (a, b, x)))
    valid = np.isfinite(a) & np.isfinite(b) & (a > 0) & (b > 0) & np.isfinite(x)
    out = np.where(valid, np.clip(x, 0, 1).round(), np.nan)
    below = valid & (x > 0) & (x < 1) & (x * (a + b) <= a)
    above = valid & (x > 0) & (x < 1) & ~below
    out[below] = _beta_series(a[below], b[below], x[below])
    out[above] = 1 - _beta_series(b[above], a[above], 1 - x[above])
    return out


def f_sf(f, df1, df2):
    """P(F > f) for the F distribution with (df1, df2) degrees of freedom."""
    f, df1, df2 = (np.asarray(v, dtype=float) for v in (f, df1, df2))
    x = df2 / (df2 + df1 * f)
    out = betainc_reg(df2 / 2.0, df1 / 2.0, x)
    return np.where(np.isfinite(f) & (f >= 0), out, np.nan)


def _norm_cdf(z):
    """Standard normal distribution function."""
    return 0.5 + 0.5 * _erf(z / math.sqrt(2)).astype(float)


_GL_Z = np.polynomial.legendre.leggauss(160)
_GL_S = np.polynomial.legendre.leggauss(200)


def _range_cdf(w, k):
    """P(range of k standard normals <= w), w an array."""
    nodes, weights = _GL_Z
    lo, hi = -8.5, 8.5
    z = 0.5 * (hi - lo) * nodes + 0.5 * (hi + lo)
    wz = 0.5 * (hi - lo) * weights
    phi = np.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    inner = _norm_cdf(z[None, :]) - _norm_cdf(z[None, :] - w[:, None])
    inner = np.clip(inner, 0.0, 1.0) ** (k - 1)
    return k * (inner * (phi * wz)[None, :]).sum(axis=1)


def ptukey_sf_scalar(q: float, k: int, df: float) -> float:
    """P(Q > q) for the studentized range of k groups with df error degrees of freedom."""
    if not (np.isfinite(q) and np.isfinite(df)) or df <= 0 or k < 2:
        return float("nan")
    if q <= 0:
        return 1.0
    half = 12.0 / math.sqrt(2.0 * df)
    lo, hi = max(1e-9, 1.0 - half), 1.0 + max(half, 8.0 / math.sqrt(df))
    nodes, weights = _GL_S
    s = 0.5 * (hi - lo) * nodes + 0.5 * (hi + lo)
    ws = 0.5 * (hi - lo) * weights
    log_g = (0.5 * df * math.log(df) - math.lgamma(0.5 * df) - (0.5 * df - 1.0) * math.log(2.0)
             + (df - 1.0) * np.log(s) - 0.5 * df * s * s)
    cdf = float(np.sum(ws * np.exp(log_g) * _range_cdf(q * s, k)))
    return float(min(1.0, max(0.0, 1.0 - cdf)))


@F.pandas_udf(DoubleType())
def f_upper_tail(f: pd.Series, df1: pd.Series, df2: pd.Series) -> pd.Series:
    """Vectorised P(F > f)."""
    return pd.Series(f_sf(f.to_numpy(dtype=float, na_value=np.nan), df1.to_numpy(dtype=float, na_value=np.nan),
                          df2.to_numpy(dtype=float, na_value=np.nan)))


@F.pandas_udf(DoubleType())
def tukey_upper_tail(q: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    """Vectorised P(Q > q) of the studentized range."""
    out = [ptukey_sf_scalar(float(a), int(b), float(c)) if pd.notna(a) and pd.notna(b) and pd.notna(c)
           else float("nan") for a, b, c in zip(q, k, df)]
    return pd.Series(out, dtype=float)
