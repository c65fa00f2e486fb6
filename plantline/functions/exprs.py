"""Column expressions used by the planning and reporting jobs.

All of them are built from ``pyspark.sql.functions``; none is a Python UDF, so they run inside
whole-stage generated code.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Dictionary lookup; a key missing from ``mapping`` (or NULL) gives NULL."""
    if not mapping:
        return F.lit(None)
    pairs = chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items())
    return F.try_element_at(F.create_map(*pairs), _c(c))


def hourly_rate(qty: ColumnOrName, weight: ColumnOrName, factor: ColumnOrName, time: ColumnOrName) -> Column:
    """``qty * weight / (factor * time)``.

    NULL when any input is NULL, when the quotient is 0/0, and when a nonzero amount is divided
    by zero time (an infinite rate is not a rate).
    """
    num = _c(qty) * _c(weight)
    den = _c(factor) * _c(time)
    return F.when(den != 0, num / den)


def at_least(c: ColumnOrName, floor: float) -> Column:
    """Raise values below ``floor`` to it; NULL stays NULL (unlike ``greatest``)."""
    col = _c(c)
    return F.when(col < floor, F.lit(floor)).otherwise(col)


def round_even(c: ColumnOrName, n: int = 0) -> Column:
    """Round half to even at ``n`` decimal places, on the binary value (as NumPy does)."""
    col = _c(c).cast("double")
    if n == 0:
        return F.rint(col)
    scale = float(10 ** n)
    return F.rint(col * scale) / scale


def truncate(c: ColumnOrName) -> Column:
    """Toward zero, to a whole number (bigint)."""
    return _c(c).cast("double").cast("long")


def upper_or_zero(c: ColumnOrName) -> Column:
    """Upper case, or the text '0' when the value is NULL."""
    return F.upper(F.coalesce(_c(c), F.lit("0")))


def text_date(c: ColumnOrName) -> Column:
    """The calendar date written before the first space or ``T`` of a text; NULL if unparseable."""
    head = F.substring_index(F.substring_index(_c(c).cast("string"), " ", 1), "T", 1)
    return head.try_cast("date")


def minus_days(ts: ColumnOrName, n: int) -> Column:
    """Timestamp less ``n`` whole days, time of day kept."""
    return _c(ts) - F.make_dt_interval(F.lit(n))


def week_start(c: ColumnOrName) -> Column:
    """The Monday on or before the value's calendar date."""
    return F.trunc(F.to_date(_c(c)), "week")


def hour_text(ts: ColumnOrName) -> Column:
    return F.date_format(_c(ts), "HH:mm:ss")


def seconds_between(a: ColumnOrName, b: ColumnOrName) -> Column:
    return F.timestamp_diff("SECOND", _c(a), _c(b))


def hours_wrapped(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Hours from ``a`` to ``b`` as seconds modulo one day, half-even to 2 places."""
    return round_even(F.pmod(seconds_between(a, b), F.lit(86400)) / 3600.0, 2)


def week_label(d: ColumnOrName, offset: int = 3) -> Column:
    """``'Week N'``, N the ISO-8601 week number plus ``offset`` (no wrap at year end)."""
    return F.concat(F.lit("Week "), (F.weekofyear(_c(d)) + F.lit(offset)).cast("string"))


def tolerance_label(actual: ColumnOrName, target: ColumnOrName, band: tuple[float, float] = (95.0, 105.0)) -> Column:
    """'Close' when actual / target * 100 lies in ``band`` (inclusive), else 'Distant'."""
    pct = F.try_divide(_c(actual).cast("double"), _c(target).cast("double")) * 100.0
    return F.when(pct.between(band[0], band[1]), F.lit("Close")).otherwise(F.lit("Distant"))


def format_total(c: ColumnOrName) -> Column:
    """Comma thousands separators and exactly two decimals, e.g. ``1,234,567.50``."""
    return F.format_number(_c(c), 2)
