"""Days spent in residential or nursing care."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.criteria.encounters import VISIT, encounters
from cohortflow.functions.moments import MeasurementPeriod
from cohortflow.functions.time_text import format_utc
from cohortflow.operators.intervals import collapse_intervals
from cohortflow.plans.definitions import Aggregate, Value
from cohortflow.sources.store import ClinicalStore

VALUESETS = ("residential-care", "nursing-facility")


def care_stays(store: ClinicalStore, period: MeasurementPeriod) -> DataFrame:
    """Return the `start` and `end` of each stay, regardless of status, clipped to the period."""
    stays = encounters(store, *VALUESETS).where(VISIT.overlaps(period))
    clipped = store.once(stays, VISIT.clipped_to(period).alias("clipped"))
    return clipped.select("subject_key", "clipped.*")


def care_spells(store: ClinicalStore, period: MeasurementPeriod) -> DataFrame:
    """Merge long-term care stays into continuous intervals."""
    return collapse_intervals(care_stays(store, period))


# Distinct stays as "start/end" in UTC. Collects an array per patient, so use with patient files only.
CARE_PERIODS = Aggregate(
    "care_periods",
    care_stays,
    lambda period_strings: F.sort_array(F.collect_set(period_strings)),
    f"concat({format_utc('start')}, '/', {format_utc('end')})",
    title="Long-Term Care Periods",
)
DEFINITIONS = (
    Aggregate(
        "care_days", care_spells, F.sum, "whole_days", title="Long-Term Care Days"
    ),
    Value("over_90_days", "care_days > 90", title="Over 90 Days in Long-Term Care"),
)
