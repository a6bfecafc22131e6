"""Date and time expressions.

Warehouse date keys are integers ``yyyymmdd`` with ``99991231`` standing for
"unknown"; time-of-day keys are seconds after midnight.  All conversions are
arithmetic on the key so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_DATE_KEY = 99991231
ACADEMIC_YEAR_START_MONTH = 8  # academic years start on 1 August


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _idiv(c: Column, n: int) -> Column:
    """Integer division of a non-negative integer column."""
    return F.floor(c / F.lit(n)).cast("int")


def date_from_key(key: Column | str) -> Column:
    """``yyyymmdd`` integer to a date; the unknown key and impossible dates give null."""
    k = _c(key).cast("int")
    ts = F.try_make_timestamp(_idiv(k, 10000), _idiv(k, 100) % 100, k % 100, F.lit(0), F.lit(0), F.lit(0))
    return F.when(k != UNKNOWN_DATE_KEY, ts.cast("date"))


def milestone_at(date_key: Column | str, tod_key: Column | str) -> Column:
    """Timestamp of a milestone: its date key plus its time-of-day seconds,
    which may reach into the next day."""
    k = _c(date_key).cast("int")
    midnight = F.try_make_timestamp(_idiv(k, 10000), _idiv(k, 100) % 100, k % 100, F.lit(0), F.lit(0), F.lit(0))
    return F.when(k != UNKNOWN_DATE_KEY, midnight + F.make_dt_interval(secs=_c(tod_key)))


def week_begin(d: Column | str) -> Column:
    """Monday of the ISO week holding date ``d``."""
    d = _c(d)
    return F.date_sub(d, F.pmod(F.dayofweek(d) + 5, 7))


def week_end(d: Column | str) -> Column:
    """Sunday closing the ISO week holding ``d``."""
    return F.date_add(week_begin(d), 6)


def academic_year_start(d: Column | str) -> Column:
    """1 August on or before ``d``."""
    d = _c(d)
    y = F.year(d) - F.when(F.month(d) < ACADEMIC_YEAR_START_MONTH, 1).otherwise(0)
    return F.make_date(y, F.lit(ACADEMIC_YEAR_START_MONTH), F.lit(1))


def academic_year_label(d: Column | str) -> Column:
    """Academic year text ``'YYYY/YYYY+1'`` for the year starting 1 August."""
    y = F.year(academic_year_start(d))
    return F.concat(y.cast("string"), F.lit("/"), (y + 1).cast("string"))


def academic_week(d: Column | str) -> Column:
    """Whole weeks since the academic year start, modulo 52."""
    d = _c(d)
    return F.pmod(F.floor(F.datediff(d, academic_year_start(d)) / 7), F.lit(52)).cast("int")


def iso_weekday(d: Column | str) -> Column:
    """ISO weekday, Monday = 1 .. Sunday = 7."""
    return F.pmod(F.dayofweek(_c(d)) + 5, 7) + 1


def iso_week_year(d: Column | str) -> Column:
    """Year that owns the ISO week of ``d`` (the year of that week's Thursday)."""
    return F.year(F.date_add(week_begin(d), 3))


def semester(d: Column | str) -> Column:
    """Spring for January-May, Summer for June-August, else Fall."""
    m = F.month(_c(d))
    return F.when(m < 6, "Spring").when(m < 9, "Summer").otherwise("Fall")


def month_start(d: Column | str) -> Column:
    return F.trunc(_c(d), "month")
