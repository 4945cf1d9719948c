"""Column expressions shared by the reports.

Rounding is exact: ratios are computed with integral division on integers or
decimals, never through floating point, so 23 of 160 is 14.38 (half away from
zero) rather than the 14.37 that a double division would give.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelens.schema import APPOINTMENT_STATUSES, PAYMENT_STATUSES, SCORE_MAX, SCORE_MIN

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_quotient(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den rounded to the nearest integer, halves away from zero, as bigint.

    Exact for integer and decimal inputs; NULL when either side is NULL or den is 0.
    """
    n, d = _col(num), _col(den)
    q = F.call_function("div", F.abs(n) * 2 + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, F.when((n < 0) == (d < 0), q).otherwise(-q))


def percent(num: ColumnOrName, den: ColumnOrName, places: int = 2) -> Column:
    """100 * num / den rounded half-up to ``places`` decimals, as double; NULL on a 0 or NULL den."""
    scale = 10 ** places
    return half_up_quotient(_col(num) * (100 * scale), den) / F.lit(scale)


def rounded_mean(total: ColumnOrName, count: ColumnOrName, places: int = 2) -> Column:
    """total / count rounded half-up to ``places`` decimals, as double; NULL when count is 0."""
    scale = 10 ** places
    return half_up_quotient(_col(total) * scale, count) / F.lit(scale)


def rounded_mean_decimal(total: ColumnOrName, count: ColumnOrName, precision: int, places: int = 2) -> Column:
    """total / count rounded half-up to ``places`` decimals, as decimal(precision, places)."""
    scale = 10 ** places
    k = half_up_quotient(_col(total) * scale, count).cast("decimal(38,0)")
    return (k / F.lit(scale)).cast(f"decimal({precision},{places})")


def canonical(c: ColumnOrName, spellings: Iterable[str]) -> Column:
    """Trim, then map a case-insensitive match to its canonical spelling; others stay trimmed."""
    trimmed = F.trim(_col(c))
    lowered = F.lower(trimmed)
    expr = None
    for s in spellings:
        cond = lowered == F.lit(s.lower())
        expr = F.when(cond, F.lit(s)) if expr is None else expr.when(cond, F.lit(s))
    return expr.otherwise(trimmed)


def canonical_status(c: ColumnOrName = "status") -> Column:
    """Appointment status in canonical spelling (Completed, Canceled, No-show, Scheduled, Rescheduled)."""
    return canonical(c, APPOINTMENT_STATUSES)


def canonical_payment_status(c: ColumnOrName = "payment_status") -> Column:
    """Payment status in canonical spelling (Paid, Denied, Pending)."""
    return canonical(c, PAYMENT_STATUSES)


def valid_score(c: ColumnOrName = "progress_score") -> Column:
    """The progress score when it lies in 1-10, else NULL."""
    s = _col(c)
    return F.when(s.between(SCORE_MIN, SCORE_MAX), s)


def month_label(c: ColumnOrName) -> Column:
    """Calendar month as 'yyyy-MM'."""
    return F.date_format(_col(c), "yyyy-MM")


def weekday_name(c: ColumnOrName) -> Column:
    """Full English weekday name (Monday ... Sunday)."""
    return F.date_format(_col(c), "EEEE")


def year_week(c: ColumnOrName) -> Column:
    """Calendar year, '-', and a two-digit week number within that calendar year.

    Weeks start on Monday; week 01 is the first week with four days in the year, and
    days before it fall in week 00, so the range is 00-53 and never crosses the year:
    week = floor((day_of_year - weekday + 9) / 7) with Monday = 0.
    """
    d = _col(c)
    week = F.call_function("div", F.dayofyear(d) - F.weekday(d) + 9, F.lit(7))
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.lpad(week.cast("string"), 2, "0"))


# Day number given to a NULL date, below any real one so NULL dates sort first.
NULL_DAY = -(2 ** 62)


def day_number(c: ColumnOrName) -> Column:
    """Days since 1970-01-01 of the column's calendar date as bigint; NULL becomes NULL_DAY."""
    return F.coalesce(F.unix_date(F.to_date(_col(c))).cast("long"), F.lit(NULL_DAY))


def list_position(c: ColumnOrName, values: Iterable[str]) -> Column:
    """1-based position of the value in a fixed list; 0 when absent or NULL."""
    return F.coalesce(F.array_position(F.array(*[F.lit(v) for v in values]), _col(c)), F.lit(0))
