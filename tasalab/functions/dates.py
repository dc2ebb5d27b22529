"""Calendar column functions for monthly series."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tasalab import presets


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(anio, mes) -> Column:
    """First day of the month; NULL when year or month is out of range."""
    anio, mes = _col(anio), _col(mes)
    return F.when(mes.between(1, 12) & anio.between(1, 9999), F.make_date(anio, mes, F.lit(1)))


def month_index(anio, mes) -> Column:
    """Months since year 0, so that consecutive months differ by one."""
    return _col(anio) * 12 + _col(mes) - 1


def period_id(anio, mes) -> Column:
    """Warehouse period key ``anio * 100 + mes``."""
    return _col(anio) * 100 + _col(mes)


def month_number(abbrev, names=presets.MONTH_ABBREVIATIONS) -> Column:
    """Month 1..12 from a lower-cased Spanish abbreviation; NULL when unknown."""
    lookup = F.create_map(*[x for i, n in enumerate(names, start=1) for x in (F.lit(n), F.lit(i))])
    return F.try_element_at(lookup, F.lower(_col(abbrev)))


def month_abbrev(mes, names=presets.MONTH_ABBREVIATIONS) -> Column:
    """Lower-case Spanish abbreviation of month 1..12."""
    return F.try_element_at(F.array(*[F.lit(n) for n in names]), _col(mes))


def in_calendar(id_periodo, first_year=presets.CALENDAR_FIRST_YEAR, last_year=presets.CALENDAR_LAST_YEAR) -> Column:
    """True when a period key names a real month inside the warehouse calendar."""
    p = _col(id_periodo)
    return p.between(first_year * 100 + 1, last_year * 100 + 12) & F.pmod(p, F.lit(100)).between(1, 12)
