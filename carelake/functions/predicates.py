"""Boolean validity rules. All but ``is_abnormal`` are false, never NULL, on NULL input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions._cols import col
from carelake.functions.text import normalize_phone


def _false_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def is_valid_email(email) -> Column:
    """The email contains an at sign."""
    return _false_if_null(col(email).contains("@"))


def has_valid_phone(phone) -> Column:
    """Staging rule: at least 10 characters once every '-' and ' ' is removed."""
    return _false_if_null(F.length(F.translate(col(phone), "- ", "")) >= 10)


def is_valid_phone(phone) -> Column:
    """Shared rule: at least 10 characters after ``normalize_phone``.

    Both phone rules count characters, not digits, and strip different sets.
    """
    return _false_if_null(F.length(normalize_phone(phone)) >= 10)


def has_insurance_coverage(cost, coverage) -> Column:
    """Both the visit cost and the insurance coverage are above zero."""
    return _false_if_null((col(cost) > 0) & (col(coverage) > 0))


def has_scheduled_followup(required, followup_date) -> Column:
    """A follow-up is required and has a date."""
    return _false_if_null((col(required) == F.lit(True)) & col(followup_date).isNotNull())


def is_abnormal(value, low, high) -> Column:
    """Outside the inclusive reference range.

    NULL unless the value and both bounds exist; with the minimum above the
    maximum every value is abnormal.
    """
    v, lo, hi = col(value), col(low), col(high)
    return F.when(v.isNotNull() & lo.isNotNull() & hi.isNotNull(), (v < lo) | (v > hi))
