"""Frailty and long-term care criteria, wrapped as a measure to run alongside other measures."""

from cohortflow.criteria import frailty, long_term_care
from cohortflow.plans.definitions import Evidence, Items, Measure
from cohortflow.sources.charts import ChartSelection

MEASURE = Measure(
    "frailty",
    "1.0.0",
    definitions=(
        Items(
            "diagnosis",
            Evidence(frailty.advanced_illnesses),
            title="Advanced Illnesses",
        ),
        *frailty.DEFINITIONS,
        long_term_care.CARE_PERIODS,
        *long_term_care.DEFINITIONS,
    ),
    valuesets=(*frailty.VALUESETS, *long_term_care.VALUESETS),
    selection=ChartSelection(
        resource_types=(
            "Patient",
            "Encounter",
            "Observation",
            "Condition",
            "MedicationDispense",
            "DeviceUseStatement",
            "DeviceRequest",
            "Device",
        ),
        observation_sets=("frailty-symptom",),
        unread=("abatement", "locations", "recorded_date", "value"),
        json_types=("Encounter", "Condition", "MedicationDispense"),
    ),
)
