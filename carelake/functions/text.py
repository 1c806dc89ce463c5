"""String cleaning rules."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions._cols import col

# Java regex with Unicode classes: \s then matches every Unicode white space
# character, including tab and the no-break space, which plain trim() keeps.
_OUTER_WHITESPACE = r"(?U)^\s+|\s+$"


def trim_unicode(c) -> Column:
    """Remove Unicode white space at both ends."""
    return F.regexp_replace(col(c), _OUTER_WHITESPACE, "")


def normalize_name(c) -> Column:
    """Upper-case (Unicode rules), then trim white space at both ends."""
    return trim_unicode(F.upper(col(c)))


def normalize_email(c) -> Column:
    """Lower-case (Unicode rules), then trim white space at both ends."""
    return trim_unicode(F.lower(col(c)))


def normalize_phone(c) -> Column:
    """Remove every '(', ')' and '-'; spaces are kept. NULL stays NULL."""
    return F.translate(col(c), "()-", "")
