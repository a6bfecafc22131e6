"""Reusable column expressions: guarded ratios, banding, distances, labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Flat-earth distance constants: miles per degree of latitude, and degrees
# per radian as written in the original reports.
MILES_PER_DEGREE = 69.1
DEGREES_PER_RADIAN = 57.3


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def safe_div(num: Column | str, den: Column | str) -> Column:
    """``num / den`` with null instead of an error when ``den`` is 0 or null."""
    return _c(num) / F.nullif(_c(den), F.lit(0))


def flat_miles(lat_from: Column | str, lon_from: Column | str,
               lat_to: Column | str, lon_to: Column | str) -> Column:
    """Flat-earth miles between two points; longitude is scaled by the cosine
    of the ``to`` point's latitude."""
    dlat = MILES_PER_DEGREE * (_c(lat_to) - _c(lat_from))
    dlon = MILES_PER_DEGREE * (_c(lon_to) - _c(lon_from)) * F.cos(_c(lat_to) / DEGREES_PER_RADIAN)
    return F.sqrt(dlat * dlat + dlon * dlon)


Bound = float | tuple[str, float] | None


def _bound_test(v: Column, bound: Bound, side: str) -> Column:
    if bound is None:
        return F.lit(True)
    if isinstance(bound, tuple):
        op, x = bound
        return v > F.lit(x) if op == ">" else v < F.lit(x)
    return v >= F.lit(bound) if side == "lo" else v <= F.lit(bound)


def band(value: Column | str, bands: Sequence[tuple[Bound, Bound, str, float]],
         otherwise: tuple[str | None, float | None]) -> tuple[Column, Column]:
    """Bands to (label, score).

    A plain number bound is closed (``lo <= x``, ``x <= hi``); ``(">", x)`` and
    ``("<", x)`` are open bounds and None is no bound.  Bands are tested in
    order; a value falling in a gap between two bands (the literal limits of
    the reports leave such gaps) or a null value gets ``otherwise``.
    """
    v = _c(value)
    label = None
    score = None
    for lo, hi, name, pts in bands:
        cond = _bound_test(v, lo, "lo") & _bound_test(v, hi, "hi")
        label = (F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name)))
        score = (F.when(cond, F.lit(float(pts))) if score is None else score.when(cond, F.lit(float(pts))))
    return (label.otherwise(F.lit(otherwise[0]).cast("string")),
            score.otherwise(F.lit(otherwise[1]).cast("double")))


def unit_type(bedrooms: Column | str, bathrooms: Column | str) -> Column:
    """``'<beds>BR/<baths>BA'``; a double prints with one decimal at least."""
    return F.concat(_c(bedrooms).cast("string"), F.lit("BR/"), _c(bathrooms).cast("double").cast("string"),
                    F.lit("BA"))


def digits_year(text: Column | str) -> Column:
    """Integer year of a trimmed all-digit text, else 0 (null, 'n/a' and numbers too long give 0)."""
    t = F.trim(_c(text))
    return F.when(t.rlike("^[0-9]+$"), F.coalesce(t.try_cast("int"), F.lit(0))).otherwise(F.lit(0))


def zscore(x: Column | str, mean: Column | str, sd: Column | str) -> Column:
    """``(x - mean) / sd``, null when sd is 0 or null."""
    return (_c(x) - _c(mean)) / F.nullif(_c(sd), F.lit(0))
