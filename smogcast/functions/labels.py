"""Air-quality classes, freshness states and advisories as column expressions.

Breakpoint lists are data: each preset is a list of (inclusive upper
bound, label) pairs, and :func:`classify` turns any list into a ``CASE``
expression, so a new scale is a new list, not new code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Dashboard status of the current PM2.5 level, in µg/m³ (inclusive upper bounds).
STATUS_BREAKPOINTS = [(12.0, "Good"), (35.0, "Moderate")]
STATUS_ABOVE = "Unhealthy"

#: Background bands of the forecast chart, in µg/m³ (inclusive upper bounds); levels above the
#: last band are left unbanded.
CHART_BREAKPOINTS = [(12.0, "Healthy"), (35.4, "Moderate"), (150.0, "Unhealthy")]

#: Six-band air-quality scale for PM2.5 in µg/m³ (inclusive upper bounds).
SIX_BAND_BREAKPOINTS = [
    (50.0, "Good"),
    (100.0, "Satisfactory"),
    (200.0, "Moderately polluted"),
    (300.0, "Poor"),
    (400.0, "Very Poor"),
]
SIX_BAND_ABOVE = "Severe"

#: Data freshness by age of the latest hour, in hours (exclusive upper bounds).
FRESHNESS_LIMITS = [(1.5, "Active"), (3.0, "Delayed")]
FRESHNESS_ABOVE = "Offline"

#: A forecast peak above this level (µg/m³) raises a health advisory.
ADVISORY_THRESHOLD = 35.0
ADVISORY_LABEL = "Health Advisory"
CLEAR_LABEL = "Clear Air Outlook"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify(value, breakpoints, above: str, inclusive: bool = True) -> Column:
    """Label ``value`` by the first bound it does not exceed; NULL stays NULL."""
    v = _col(value)
    expr = None
    for bound, label in breakpoints:
        cond = v <= F.lit(bound) if inclusive else v < F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(v.isNull(), F.lit(None).cast("string")).otherwise(expr.otherwise(F.lit(above)))


def aqi_status(pm25) -> Column:
    """Good / Moderate / Unhealthy from an already rounded PM2.5 level."""
    return classify(pm25, STATUS_BREAKPOINTS, STATUS_ABOVE)


def chart_band(pm25) -> Column:
    """Forecast-chart band of a level; NULL above the highest band."""
    v = _col(pm25)
    expr = None
    for bound, label in CHART_BREAKPOINTS:
        cond = v <= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def six_band(pm25) -> Column:
    """Band of a PM2.5 level on the six-band scale."""
    return classify(pm25, SIX_BAND_BREAKPOINTS, SIX_BAND_ABOVE)


def freshness(age_hours) -> Column:
    """Active / Delayed / Offline from the age of the latest hour (negative ages are Active)."""
    return classify(age_hours, FRESHNESS_LIMITS, FRESHNESS_ABOVE, inclusive=False)


def advisory(peak) -> Column:
    """Health advisory when the rounded forecast peak exceeds the threshold."""
    return F.when(_col(peak) > F.lit(ADVISORY_THRESHOLD), F.lit(ADVISORY_LABEL)).otherwise(F.lit(CLEAR_LABEL))


def exact_mean_rounded(value, places: int = 2) -> Column:
    """Mean of doubles computed exactly in decimal, rounded half-to-even.

    Each double is read in its shortest decimal form, so the mean of
    12.345 and 12.355 is exactly 12.35, not a binary neighbour that
    rounds the other way.  Use inside ``agg``.
    """
    dec = _col(value).cast("decimal(38,20)")
    return F.bround(F.avg(dec), places).cast("double")
