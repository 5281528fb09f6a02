"""Date handling for the raw extracts.

Dates arrive as text. A value counts as a date only when, after trimming
spaces, it is a real calendar date written ``yyyy-mm-dd``; anything else
(``yyyy/mm/dd``, ``2023-02-30``, month 13, empty) becomes NULL instead of
failing the job. Everything here is a built-in Spark expression, so it stays
inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Evaluation date used by the processed zone unless a run states another.
AS_OF = dt.date(2025, 1, 1)

# Shape a date text must have before it is parsed.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_lit(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def parse_date_text(text: Column | str) -> Column:
    """Strictly parse ``yyyy-mm-dd`` text (spaces trimmed) to a date, else NULL."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(_DATE_TEXT), F.try_to_date(trimmed, "yyyy-MM-dd"))


def age_in_years(dob: Column, as_of: dt.date | str | Column = AS_OF) -> Column:
    """Whole 365-day periods from ``dob`` to ``as_of``, truncated toward zero.

    This is the project's definition of age, not calendar age: it turns over
    one day early for each leap day lived and is negative for future dates.
    ``dob`` must already be a date column; NULL stays NULL.
    """
    days = F.datediff(_date_lit(as_of), dob)
    return (days / F.lit(365)).cast("int")


def duration_months(start: Column, end: Column) -> Column:
    """Whole months from ``start`` to ``end`` (both date columns).

    Twelve times the year difference plus the month difference; when the days
    of month differ and the two dates are not both month ends, the day
    difference over 31 is added before truncating toward zero. This equals
    Spark's ``months_between`` truncated to an int, computed in integer
    arithmetic so no time zone or rounding enters.
    """
    months = (F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))
    whole = (F.dayofmonth(end) == F.dayofmonth(start)) | (
        (end == F.last_day(end)) & (start == F.last_day(start))
    )
    in_31sts = months * 31 + (F.dayofmonth(end) - F.dayofmonth(start))
    partial = (in_31sts / F.lit(31)).cast("int")
    return F.when(start.isNull() | end.isNull(), F.lit(None).cast("int")).when(
        whole, months.cast("int")
    ).otherwise(partial)


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))
