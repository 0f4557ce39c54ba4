"""Insurance coverage and continuous enrollment periods."""

from pyspark.sql import DataFrame

from cohortflow.functions.moments import MeasurementPeriod, Span
from cohortflow.operators.intervals import collapse_intervals
from cohortflow.operators.times import with_period
from cohortflow.sources.store import ClinicalStore

COVERAGE_PERIOD = Span.column("cover")


def coverages(store: ClinicalStore) -> DataFrame:
    """Return coverages in the payer value set, with the period parsed into `cover`."""
    return with_period(store.retrieve("Coverage", "payer"), "cover", "cover_period")


def enrollment_spells(store: ClinicalStore, period: MeasurementPeriod) -> DataFrame:
    """Return continuous enrollment intervals within the period, merged across payers."""
    overlapping_coverages = coverages(store).where(COVERAGE_PERIOD.overlaps(period))
    clipped = store.once(
        overlapping_coverages, COVERAGE_PERIOD.clipped_to(period).alias("clipped")
    )
    return collapse_intervals(clipped.select("subject_key", "clipped.*"))
