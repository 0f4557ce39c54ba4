"""Clinical cohorts and quality measures over FHIR R4 data, as Spark jobs."""

from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod, Moment, Span
from cohortflow.plans.definitions import (
    Aggregate,
    Evidence,
    Exists,
    Items,
    Measure,
    Value,
    age_at_start,
)
from cohortflow.plans.evaluation import evaluate, evaluate_periods
from cohortflow.session import build_session
from cohortflow.sources.store import ClinicalStore, open_store

__all__ = [
    "CALENDAR_2019",
    "Aggregate",
    "ClinicalStore",
    "Evidence",
    "Exists",
    "Items",
    "Measure",
    "MeasurementPeriod",
    "Moment",
    "Span",
    "Value",
    "age_at_start",
    "build_session",
    "evaluate",
    "evaluate_periods",
    "open_store",
]
