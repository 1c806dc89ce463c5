"""Label rules (CASE projections).

String matches are exact and case-sensitive. The last label of each rule is the
fallback, and it also receives NULL input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions._cols import col

# Interpretation synonyms mapped onto result categories.
HIGH_INTERPRETATIONS = ["High", "Elevated", "Above Normal"]
LOW_INTERPRETATIONS = ["Low", "Decreased", "Below Normal"]
NORMAL_INTERPRETATIONS = ["Normal", "Within Range"]


def age_group(age) -> Column:
    """Below 18 'Pediatric'; 18-64 'Adult'; otherwise (NULL too) 'Senior'."""
    a = col(age)
    return F.when(a < 18, "Pediatric").when(a.between(18, 64), "Adult").otherwise("Senior")


def care_category(visit_type) -> Column:
    """Emergency or Urgent: 'Urgent Care'; Routine or Follow-up: 'Routine Care'; else 'Other'."""
    t = col(visit_type)
    return (
        F.when(t.isin("Emergency", "Urgent"), "Urgent Care")
        .when(t.isin("Routine", "Follow-up"), "Routine Care")
        .otherwise("Other")
    )


def visit_length_category(minutes) -> Column:
    """Below 30 'Short'; 30-60 'Standard'; otherwise (NULL too) 'Extended'."""
    m = col(minutes)
    return F.when(m < 30, "Short").when(m.between(30, 60), "Standard").otherwise("Extended")


def result_category(interpretation) -> Column:
    """Map interpretation synonyms to 'High', 'Low', 'Normal' or 'Unknown'."""
    i = col(interpretation)
    return (
        F.when(i.isin(*HIGH_INTERPRETATIONS), "High")
        .when(i.isin(*LOW_INTERPRETATIONS), "Low")
        .when(i.isin(*NORMAL_INTERPRETATIONS), "Normal")
        .otherwise("Unknown")
    )


def result_status(abnormal) -> Column:
    """True 'Abnormal', false 'Normal', NULL 'Unknown'."""
    a = col(abnormal)
    return F.when(a, "Abnormal").when(~a, "Normal").otherwise("Unknown")


def utilization_category(total_visits) -> Column:
    """Above 10 'High Utilizer'; 5-10 'Moderate'; 1-4 'Low'; otherwise 'No Visits'."""
    n = col(total_visits)
    return (
        F.when(n > 10, "High Utilizer")
        .when(n.between(5, 10), "Moderate Utilizer")
        .when(n.between(1, 4), "Low Utilizer")
        .otherwise("No Visits")
    )


def lab_status(abnormal_results, total_lab_tests) -> Column:
    """Any abnormal result, else any test, else none.

    A patient whose results are all unassessed is 'All Normal Results'.
    """
    return (
        F.when(col(abnormal_results) > 0, "Has Abnormal Results")
        .when(col(total_lab_tests) > 0, "All Normal Results")
        .otherwise("No Lab Tests")
    )


def efficiency_category(avg_minutes) -> Column:
    """Mean visit length below 30 'Efficient'; 30-60 'Standard'; otherwise 'Extended'."""
    m = col(avg_minutes)
    return F.when(m < 30, "Efficient").when(m.between(30, 60), "Standard").otherwise("Extended")


def emergency_category(emergency_visits, total_visits) -> Column:
    """On the unrounded emergency share: above 20% 'High', 10-20% 'Moderate', else 'Low'."""
    pct = F.try_divide(col(emergency_visits).cast("double") * 100.0, col(total_visits).cast("double"))
    return (
        F.when(pct > 20, "High Emergency")
        .when(pct.between(10, 20), "Moderate Emergency")
        .otherwise("Low Emergency")
    )
