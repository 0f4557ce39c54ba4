"""Hospital stay queries: admissions, patient locations and observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.criteria import locations, stays
from cohortflow.criteria.encounters import VISIT
from cohortflow.criteria.results import summarize_stay_observations
from cohortflow.criteria.stays import HOSPITALIZATION
from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod
from cohortflow.queries.layout import RESOURCE_ID_COLUMNS
from cohortflow.sources.store import open_store


def inpatient_encounters(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return the finished inpatient stays of at most 120 days that end in the period."""
    return stays.inpatient_stays(open_store(spark, data_dir), period).select(
        *RESOURCE_ID_COLUMNS,
        *VISIT.timestamps(),
        VISIT.length_days.alias("length_days"),
    )


def hospitalizations(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return each inpatient stay's interval from the originating emergency visit to discharge."""
    return stays.hospitalizations(open_store(spark, data_dir), period).select(
        *RESOURCE_ID_COLUMNS,
        "ed_count",
        F.expr("ed.resource_id AS ed_id"),
        *HOSPITALIZATION.timestamps("admitted_at", "discharged_at"),
        HOSPITALIZATION.length_days.alias("length_days"),
    )


def hospitalization_locations(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return the patient's locations during each hospitalization, emergency locations first."""
    entries = locations.get_hospitalization_locations(
        open_store(spark, data_dir), period
    )
    return entries.where("position IS NOT NULL").drop("resource_key")


def hospital_arrival_times(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return the first arrival time and location for each hospitalization."""
    return locations.get_arrival_locations(open_store(spark, data_dir), period).drop(
        "resource_key"
    )


def hospitalizations_with_observation(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Extend each inpatient stay to include the preceding observation stay and emergency visit."""
    return stays.get_extended_inpatient_stays(
        open_store(spark, data_dir), period
    ).select(
        *RESOURCE_ID_COLUMNS,
        F.expr("observation.resource_id AS observation_id"),
        F.expr("ed.resource_id AS ed_id"),
        *HOSPITALIZATION.timestamps(),
        HOSPITALIZATION.length_days.alias("length_days"),
    )


def first_icu_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ICU stay for each encounter that has one."""
    return locations.get_first_icu_stays(open_store(spark, data_dir)).select(
        *RESOURCE_ID_COLUMNS,
        "location_id",
        *locations.ICU_PERIOD.timestamps("icu_start", "icu_end"),
        "icu_entry_count",
    )


def admission_day_windows(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return the calendar windows that define timely care for each inpatient stay."""
    return locations.get_admission_day_windows(
        open_store(spark, data_dir), period
    ).drop("resource_key")


def observations_during_stays(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Count the results and vital signs in each inpatient stay, with first and last timestamps."""
    summary = summarize_stay_observations(open_store(spark, data_dir), period)
    return summary.select(
        *RESOURCE_ID_COLUMNS, "observation_count", "first_at", "last_at"
    )


def encounter_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each hospital encounter to the first encounter in its episode."""
    return stays.link_encounter_episodes(open_store(spark, data_dir))


def encounter_facilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each encounter's first known location to the root facility of its hierarchy."""
    return locations.get_encounter_facilities(open_store(spark, data_dir)).drop(
        "resource_key"
    )
