"""Column -> Column rules shared by the staging models, marts and reports.

Each rule is defined once here and is built only from Spark SQL expressions,
so it runs inside whole-stage code generation with no Python evaluation.
"""

from carelake.functions.classify import (
    age_group,
    care_category,
    efficiency_category,
    emergency_category,
    lab_status,
    result_category,
    result_status,
    utilization_category,
    visit_length_category,
)
from carelake.functions.dates import (
    calculate_age,
    combine_datetime,
    date_bucket,
    days_between,
    days_since,
    quarter_label,
    seconds_between,
    utc_date,
    utc_instant,
)
from carelake.functions.numbers import (
    abnormal_percentage,
    format_currency,
    numeric_result_value,
    percentage,
    round2,
    safe_ratio,
)
from carelake.functions.predicates import (
    has_insurance_coverage,
    has_scheduled_followup,
    has_valid_phone,
    is_abnormal,
    is_valid_email,
    is_valid_phone,
)
from carelake.functions.text import (
    normalize_email,
    normalize_name,
    normalize_phone,
    trim_unicode,
)

__all__ = [
    "abnormal_percentage",
    "age_group",
    "calculate_age",
    "care_category",
    "combine_datetime",
    "date_bucket",
    "days_between",
    "days_since",
    "efficiency_category",
    "emergency_category",
    "format_currency",
    "has_insurance_coverage",
    "has_scheduled_followup",
    "has_valid_phone",
    "is_abnormal",
    "is_valid_email",
    "is_valid_phone",
    "lab_status",
    "normalize_email",
    "normalize_name",
    "normalize_phone",
    "numeric_result_value",
    "percentage",
    "quarter_label",
    "result_category",
    "result_status",
    "round2",
    "safe_ratio",
    "seconds_between",
    "trim_unicode",
    "utc_date",
    "utc_instant",
    "utilization_category",
    "visit_length_category",
]
