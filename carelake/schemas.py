"""Declared schemas of the raw extracts.

Every column is declared so that nothing is inferred: inference would read ZIP
codes as numbers (losing leading zeros) and times of day as timestamps.
"""

from pyspark.sql import types as T

PATIENT_COLUMNS = [
    "patient_id",
    "first_name",
    "last_name",
    "date_of_birth",
    "email",
    "phone",
    "address",
    "city",
    "state",
    "zip_code",
    "gender",
    "blood_type",
    "insurance_provider",
    "emergency_contact_name",
    "emergency_contact_phone",
]


def _fields(spec):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in spec])


_S, _D, _L, _F, _B = T.StringType(), T.DateType(), T.LongType(), T.DoubleType(), T.BooleanType()

PATIENTS = _fields([(c, _D if c == "date_of_birth" else _S) for c in PATIENT_COLUMNS])

VISITS = _fields(
    [
        ("visit_id", _S),
        ("patient_id", _S),
        ("visit_date", _D),
        ("visit_time", _S),
        ("department", _S),
        ("doctor_name", _S),
        ("doctor_specialty", _S),
        ("visit_type", _S),
        ("chief_complaint", _S),
        ("diagnosis", _S),
        ("diagnosis_code", _S),
        ("treatment_plan", _S),
        ("duration_minutes", _L),
        ("visit_cost", _F),
        ("insurance_coverage", _F),
        ("patient_payment", _F),
        ("visit_status", _S),
        ("follow_up_required", _B),
        ("follow_up_date", _D),
    ]
)

LAB_RESULTS = _fields(
    [
        ("lab_result_id", _S),
        ("patient_id", _S),
        ("visit_id", _S),
        ("test_name", _S),
        ("test_type", _S),
        ("test_category", _S),
        ("test_date", _D),
        ("test_time", _S),
        ("result_value", _S),
        ("result_unit", _S),
        ("reference_range_min", _F),
        ("reference_range_max", _F),
        ("result_interpretation", _S),
        ("lab_name", _S),
        ("lab_location", _S),
        ("technician_name", _S),
        ("quality_control_passed", _B),
        ("retest_required", _B),
    ]
)

PATIENT_UPDATES = T.StructType(
    [T.StructField("change_seq", _L, True)]
    + list(PATIENTS.fields)
    + [
        T.StructField("updated_date", T.TimestampNTZType(), True),
        T.StructField("received_at", T.TimestampType(), True),
    ]
)

VISIT_SURVEYS = _fields(
    [
        ("survey_id", _L),
        ("visit_id", _S),
        ("satisfaction_score", _F),
        ("submitted_at", T.TimestampType()),
        ("channel", _S),
        ("comments", _S),
    ]
)

ADMISSIONS = _fields(
    [
        ("admission_id", _L),
        ("visit_id", _S),
        ("patient_id", _S),
        ("department", _S),
        ("admitted_at", T.TimestampNTZType()),
        ("discharged_at", T.TimestampNTZType()),
    ]
)

LAB_REPORTS = _fields(
    [("report_id", _L), ("lab_result_id", _S), ("report_status", _S), ("reported_at", T.TimestampNTZType())]
)

INSURANCE_PERIODS = _fields(
    [("period_id", _L), ("patient_id", _S), ("insurance_type", _S), ("valid_from", _D), ("valid_to", _D)]
)

RAW_SCHEMAS = {
    "patients": PATIENTS,
    "visits": VISITS,
    "lab_results": LAB_RESULTS,
    "patient_updates": PATIENT_UPDATES,
    "visit_surveys": VISIT_SURVEYS,
    "clinic_patients": PATIENTS,
    "clinic_visits": VISITS,
    "clinic_lab_results": LAB_RESULTS,
    "admissions": ADMISSIONS,
    "lab_reports": LAB_REPORTS,
    "insurance_periods": INSURANCE_PERIODS,
}
