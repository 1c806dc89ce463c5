"""Arithmetic rules: rounding, ratios, parsing and money labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions._cols import col

# A whole decimal number: optional sign, digits and/or a fraction, optional
# exponent. No spaces, grouping commas, units, NaN or infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def round2(x) -> Column:
    """Round a double to 2 places, halves away from zero.

    The decimal digits of the number are rounded: 1.025 gives 1.03, although the
    nearest double lies slightly below it.
    """
    return F.round(col(x).cast("double"), 2)


def safe_ratio(numerator, denominator, scale: float = 1.0) -> Column:
    """``numerator * scale / denominator`` rounded to 2 places; NULL for a 0 or NULL divisor."""
    num = col(numerator).cast("double") * F.lit(float(scale))
    return round2(F.try_divide(num, col(denominator).cast("double")))


def percentage(part, whole) -> Column:
    """100 * part / whole, rounded to 2 places; NULL when ``whole`` is 0 or NULL."""
    return safe_ratio(part, whole, 100.0)


def abnormal_percentage(abnormal, total) -> Column:
    """Percentage of abnormal results to 2 places; 0 (not NULL) when untested."""
    t = col(total)
    return F.when(t > 0, percentage(abnormal, t)).otherwise(F.lit(0.0))


def format_currency(amount) -> Column:
    """'$' and the amount to two decimals, no grouping: '$1234.00', '$-12.50'."""
    a = col(amount)
    return F.when(a.isNotNull(), F.concat(F.lit("$"), F.format_string("%.2f", round2(a))))


def numeric_result_value(test_type, result_value) -> Column:
    """The result as a number when the test is 'Numeric' and the text is a plain decimal.

    Text that is not a whole decimal number ('140/90', '<0.5', '1,200', '98.6F',
    'nan', ' 7.2') gives NULL, as do numbers too large for a double and every
    non-'Numeric' test type.
    """
    v = col(result_value)
    number = v.try_cast("double")
    return F.when((col(test_type) == "Numeric") & v.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
