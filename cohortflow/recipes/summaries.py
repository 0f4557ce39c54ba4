"""Recipes for aggregating, merging, ranking and unioning a subject's resources and their arrays."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.criteria import coverage, hospice
from cohortflow.criteria.encounters import (
    ENCOUNTER_TYPE,
    VISIT,
    encounters,
    qualifying_visits,
)
from cohortflow.criteria.locations import LOCATION_PERIOD, explode_locations
from cohortflow.criteria.results import EFFECTIVE, get_final_results
from cohortflow.criteria.stays import inpatient_stays
from cohortflow.functions.extensions import Extensions
from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod
from cohortflow.functions.quantities import value_in_unit
from cohortflow.functions.references import (
    extract_reference_id,
    classify_reference_format,
)
from cohortflow.operators.range_join import RangeLookup, aggregate_within
from cohortflow.operators.relational import (
    get_last_row_per_key,
    get_single_row_per_key,
    union_all,
)
from cohortflow.operators.times import with_interval, with_period
from cohortflow.plans.definitions import Aggregate, Items
from cohortflow.plans.evaluation import evaluate
from cohortflow.queries.layout import RESOURCE_ID_COLUMNS, select_distinct_resources
from cohortflow.sources.store import open_store
from cohortflow.storage import materialize


def visit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's number of qualifying visits, 0 without any."""
    return evaluate(open_store(spark, data_dir), [Items("visit", qualifying_visits)])


def peak_glucose_per_stay(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return the max final or amended glucose in mg/dL per inpatient stay, or null if none."""
    store = open_store(spark, data_dir)
    glucose = with_interval(get_final_results(store, "glucose"), "effective")
    aggregations = {"peak_glucose": (F.max, value_in_unit("value_quantity", "mg/dL"))}
    stays = materialize(inpatient_stays(store, period))
    return aggregate_within(
        stays, RangeLookup(glucose, EFFECTIVE, VISIT, aggregations)
    ).select(*RESOURCE_ID_COLUMNS, *aggregations)


def enrollment_spells(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return each subject's continuous enrollment intervals within the period."""
    return coverage.enrollment_spells(open_store(spark, data_dir), period).selectExpr(
        "subject_key",
        "timestamp_millis(start) AS start_at",
        "timestamp_millis(end) AS end_at",
        "interval_count AS coverage_count",
    )


def enrolled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum whole enrolled days per patient, counting overlaps once; null if there is no coverage."""
    total_days = Aggregate(
        "enrolled_days", coverage.enrollment_spells, F.sum, "whole_days"
    )
    return evaluate(open_store(spark, data_dir), [total_days])


def year_end_coverage(
    spark: SparkSession, data_dir: str, period: MeasurementPeriod = CALENDAR_2019
) -> DataFrame:
    """Return each insured subject's coverage count at period end, and the coverage if unique."""
    coverages = coverage.coverages(open_store(spark, data_dir))
    active_coverages = select_distinct_resources(
        coverages.where(coverage.COVERAGE_PERIOD.contains(period.end))
    )
    return get_single_row_per_key(active_coverages, ["subject_key"], "coverage_count")


def last_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subject's latest encounter by end time, breaking ties by greatest id."""
    end_times = encounters(open_store(spark, data_dir)).select(
        *RESOURCE_ID_COLUMNS, VISIT.end.latest.alias("end_at")
    )
    return get_last_row_per_key(
        end_times.where("end_at IS NOT NULL"),
        ["subject_key"],
        ["end_at", "resource_id"],
    )


def first_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encounter's location entry with the earliest non-null start time."""
    entries = explode_locations(open_store(spark, data_dir).retrieve("Encounter"))
    start_at = LOCATION_PERIOD.start.earliest
    entry = F.struct(start_at.alias("start_at"), "position", "entry.reference")
    first_entry = F.min(entry).alias("first")
    dated_entries = with_period(entries, "at_location", "entry.period").where(
        start_at.isNotNull()
    )
    return (
        dated_entries.groupBy(*RESOURCE_ID_COLUMNS)
        .agg(first_entry)
        .select(*RESOURCE_ID_COLUMNS, "first.*")
    )


def unplanned_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return emergency and observation visits, deduplicated across value sets."""
    valuesets = ("ed-visit", "ed-care", "observation-services", "observation-care")
    return select_distinct_resources(
        open_store(spark, data_dir).retrieve("Encounter", *valuesets)
    )


def hospice_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all evidence of hospice care. Columns missing from a resource type are null."""
    store = open_store(spark, data_dir)
    common_columns = [*RESOURCE_ID_COLUMNS, "resource_type"]
    evidence_dfs = [
        hospice.hospice_discharges(store).selectExpr(
            *common_columns, "visit_period.end AS discharged"
        ),
        hospice.hospice_orders(store).select(*common_columns, "authored_on"),
        hospice.hospice_procedures(store).select(
            *common_columns, "performed_date_time"
        ),
    ]
    return union_all(evidence_dfs).distinct()


def location_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count encounter location entries by location id and reference format."""
    entries = explode_locations(open_store(spark, data_dir).retrieve("Encounter"))
    references = select_distinct_resources(
        entries.where("entry.reference IS NOT NULL"), "position", "entry.reference"
    )
    group_keys = extract_reference_id("reference").alias(
        "location_id"
    ), classify_reference_format("reference").alias("style")
    return references.groupBy(*group_keys).agg(F.count("*").alias("entry_count"))


def care_program_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient and care-program extension."""
    store = open_store(spark, data_dir)
    programs = Extensions().named(
        "care-program", prefix=store.vocabulary.quality_extension_prefix
    )
    program = F.explode(programs.column["value_string"]).alias("program")
    return store.patients.select("subject_key", program)


def patients_by_birth_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per birth place, grouping those with zero or multiple values under null."""
    store = open_store(spark, data_dir)
    birth_places = Extensions().named(
        "birth-place", prefix=store.vocabulary.base_extension_prefix
    )
    birth_place = birth_places.single()["value_string"].alias("birth_place")
    return store.patients.groupBy(birth_place).agg(F.count("*").alias("patient_count"))


def encounter_type_codings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each encounter's type codings, numbering positions across all its type concepts."""
    codings = F.expr(f"posexplode({ENCOUNTER_TYPE.codings}) AS (position, coding)")
    exploded = (
        open_store(spark, data_dir)
        .retrieve("Encounter")
        .select(*RESOURCE_ID_COLUMNS, codings)
    )
    return select_distinct_resources(
        exploded, "position", F.expr("coding.system AS code_system"), "coding.code"
    )
