"""Cholesterol testing measure, built from shared criteria. Use it as a template for new measures.

Adults aged 40 to 75 with an outpatient visit should have an LDL result in the measurement period,
unless they were in hospice or spent more than 90 days in long-term care.
"""

from pyspark.sql import functions as F

from cohortflow.criteria import hospice, long_term_care
from cohortflow.criteria.encounters import HAS_VISIT, OUTPATIENT_SETS
from cohortflow.criteria.results import ISSUED, ldl_results
from cohortflow.plans.definitions import Evidence, Items, Measure, Value, age_at_start

MEASURE = Measure(
    "cholesterol-testing",
    "1.0.0",
    definitions=(
        HAS_VISIT,
        *hospice.DEFINITIONS,
        *long_term_care.DEFINITIONS,
        Items(
            "ldl",
            Evidence(ldl_results, lambda period: period.contains(ISSUED)),
            title="LDL Tests",
        ),
        Value(
            "denominator",
            lambda _, period: age_at_start(period).between(40, 75) & F.col("has_visit"),
            title="Denominator",
        ),
        Value(
            "denominator_exclusion",
            "has_hospice OR over_90_days IS TRUE",
            title="Denominator Exclusion",
        ),
        Value("numerator", "ldl_count > 0", title="Numerator"),
    ),
    valuesets=(*OUTPATIENT_SETS, *hospice.VALUESETS, *long_term_care.VALUESETS, "ldl"),
)
