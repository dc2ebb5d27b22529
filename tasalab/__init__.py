"""tasalab: Spark DataFrame operators for periodic labour-market indicators.

The library turns landed raw inputs (bulletin pages, workbook cells, survey
microdata, enrolment records, rate series and landing-area listings) into a
star schema, descriptive statistics, group comparisons and per-series
Holt-Winters forecasts.  Every operator is a lazy ``DataFrame -> DataFrame``
function; nothing is collected to the driver.
"""

from tasalab.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
