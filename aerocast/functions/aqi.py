"""Air-quality bands of a daily PM2.5 mean (US EPA PM2.5 breakpoints)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# EPA PM2.5 bands: (inclusive upper limit in µg/m³, name, badge colour,
# health advice, unhealthy flag). A value lands in the first band whose upper
# limit it does not exceed; the last band is open.
BANDS = (
    (12.0, "Good", "#009966",
     "Clean air: no precautions needed.", False),
    (35.4, "Moderate", "#ffde33",
     "Fine for most; anyone who reacts strongly to dust should watch for symptoms.", False),
    (55.4, "Unhealthy for Sensitive Groups", "#ff9933",
     "Children, the elderly and patients with asthma or heart disease: keep sport outside short.", True),
    (150.4, "Unhealthy", "#cc0033",
     "Move sport indoors. Those at risk should not exert themselves outside at all.", True),
    (250.4, "Very Unhealthy", "#660099",
     "Stay inside with windows shut, and wear a filter mask on necessary trips.", True),
    (float("inf"), "Hazardous", "#7e0023",
     "Do not go out. Run an air purifier if there is one, and rest.", True),
)

BAND_NAMES = tuple(b[1] for b in BANDS)

# Daily means are sums of many readings; summation order (which differs
# between partitions and engines) can leave a mean that equals a band edge
# in exact arithmetic a few ulps above it. Edges absorb that noise.
EDGE_TOLERANCE = 1e-9


def _band_field(value: Column, index: int) -> Column:
    """Chained CASE over the bands returning field ``index`` of the band.

    Negative values count as 0; a null or NaN value has no band (null).
    """
    v = F.greatest(F.lit(0.0), value)
    expr = None
    for upper, *fields in BANDS:
        out = F.lit(fields[index])
        cond = v <= F.lit(upper + EDGE_TOLERANCE) if upper != float("inf") else F.lit(True)
        expr = F.when(cond, out) if expr is None else expr.when(cond, out)
    return F.when(value.isNull() | F.isnan(value), F.lit(None)).otherwise(expr)


def category(value: Column) -> Column:
    return _band_field(value, 0)


def color(value: Column) -> Column:
    return _band_field(value, 1)


def advice(value: Column) -> Column:
    return _band_field(value, 2)


def unhealthy(value: Column) -> Column:
    return _band_field(value, 3).cast("boolean")
