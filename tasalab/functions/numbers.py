"""Numeric column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE_UNITS = ["B", "KB", "MB", "GB", "TB"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; other values pass through."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def mask_out_of_range(c, lo: float, hi: float) -> Column:
    """The value when inside the inclusive range, else NULL."""
    c = _col(c)
    return F.when(c.between(lo, hi), c)


def round_clip(c, digits: int = 2, lo: float = 0.0, hi: float = 100.0) -> Column:
    """Round, then limit to ``lo..hi``; NULL stays NULL."""
    r = F.round(_col(c), digits)
    return F.when(r < lo, F.lit(lo)).when(r > hi, F.lit(hi)).otherwise(r)


def human_size(c) -> Column:
    """Bytes as 'B', 'KB', 'MB', 'GB' or 'TB' (base 1024) with one decimal, exact halves to even.

    Worked in integer arithmetic so the tenths are exact: 1023 gives '1023.0 B', 1024 '1.0 KB'.
    """
    b = _col(c).cast("long")
    k = (F.when(b < 1024, 0).when(b < 1024 ** 2, 1).when(b < 1024 ** 3, 2)
         .when(b < 1024 ** 4, 3).otherwise(4))
    d = F.element_at(F.array(*[F.lit(1024 ** i).cast("long") for i in range(len(SIZE_UNITS))]), k + 1)
    num = b * 10
    r = F.pmod(num, d)
    q = ((num - r) / d).cast("long")
    up = (r * 2 > d) | ((r * 2 == d) & (F.pmod(q, F.lit(2)) == 1))
    tenths = q + F.when(up, 1).otherwise(0)
    units = F.array(*[F.lit(u) for u in SIZE_UNITS])
    return F.when(b.isNotNull(), F.format_string(
        "%d.%d %s", F.floor(tenths / 10).cast("long"), F.pmod(tenths, F.lit(10)), F.element_at(units, k + 1)))


def safe_corr(x, y) -> Column:
    """Pearson correlation over rows where both are present; NULL when n < 2 or a side is constant."""
    x, y = _col(x), _col(y)
    r = F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))
    return F.when(F.regr_count(y, x) >= 2, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
