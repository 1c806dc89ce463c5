"""Date and time rules."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions._cols import col

# A time of day written exactly as HH:mm:ss with hours 00-23.
TIME_OF_DAY_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _date_lit(d) -> Column:
    if isinstance(d, Column):
        return d
    if isinstance(d, str):
        d = dt.date.fromisoformat(d)
    return F.lit(d)


def calculate_age(date_of_birth, as_of, completed_years: bool = False) -> Column:
    """Age as a difference of calendar years; birthdays are ignored.

    Someone born on 2006-12-31 is 18 on 2024-01-01. With ``completed_years``
    the age counts only birthdays already reached (17 in that example).
    NULL when the birth date is NULL.
    """
    dob, day = col(date_of_birth), _date_lit(as_of)
    years = F.year(day) - F.year(dob)
    if completed_years:
        before_birthday = (F.month(day) < F.month(dob)) | (
            (F.month(day) == F.month(dob)) & (F.dayofmonth(day) < F.dayofmonth(dob))
        )
        years = years - F.when(before_birthday, 1).otherwise(0)
    return years.cast("bigint")


def days_between(start, end) -> Column:
    """Signed number of days from ``start`` to ``end``."""
    return F.datediff(col(end), col(start)).cast("bigint")


def days_since(d, as_of) -> Column:
    """Days from ``d`` to ``as_of``; negative for a date after ``as_of``."""
    return F.datediff(_date_lit(as_of), col(d)).cast("bigint")


def quarter_label(d) -> Column:
    """Quarter label such as 'Q3 2021'."""
    c = col(d)
    return F.concat(
        F.lit("Q"),
        F.quarter(c).cast("string"),
        F.lit(" "),
        F.lpad(F.year(c).cast("string"), 4, "0"),
    )


def combine_datetime(d, t) -> Column:
    """Date plus an 'HH:mm:ss' time of day as a zone-free timestamp.

    NULL when either part is NULL or the time is not exactly HH:mm:ss with
    hours 00-23 (so '9:05' or '24:00:00' give NULL, never midnight). The
    timestamp is assembled from the parts, with no per-row text parsing.
    """
    date_c, time_c = col(d), col(t)
    return F.when(
        date_c.isNotNull() & time_c.rlike(TIME_OF_DAY_PATTERN),
        F.make_timestamp_ntz(
            F.year(date_c),
            F.month(date_c),
            F.dayofmonth(date_c),
            F.substring(time_c, 1, 2).cast("int"),
            F.substring(time_c, 4, 2).cast("int"),
            F.substring(time_c, 7, 2).cast("decimal(8,6)"),
        ),
    )


def date_bucket(d, unit: str = "day") -> Column:
    """The day itself, or the first day of its month or year, as a DATE."""
    c = col(d)
    if unit == "day":
        return F.to_date(c)
    if unit in ("month", "year", "quarter"):
        return F.trunc(c, unit)
    raise ValueError(f"unsupported date bucket: {unit}")


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col(ts)) / 86400).cast("int"))


def utc_instant(ntz) -> Column:
    """Read a zone-free timestamp (whole seconds) as UTC wall-clock time: an instant."""
    c = col(ntz)
    return F.make_timestamp(
        F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), F.second(c).cast("decimal(8,6)"), F.lit("UTC")
    )


def seconds_between(earlier, later) -> Column:
    """Seconds from one zone-free timestamp to another, whatever the session time zone; negative if ``later`` is earlier."""
    return F.unix_seconds(utc_instant(later)) - F.unix_seconds(utc_instant(earlier))
