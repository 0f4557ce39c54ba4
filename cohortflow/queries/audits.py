"""Store-wide audits: value set coverage, data quality and cohort size estimates."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod
from cohortflow.reports import coding, quality
from cohortflow.sources.store import open_store
from cohortflow.storage import publish


def valueset_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each coded resource to its matching value sets, as an index for building cohorts."""
    return coding.get_valueset_memberships(open_store(spark, data_dir)).select(
        "subject_key", "source_table", "resource_type", "resource_id", "valueset_url"
    )


def unmapped_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resource codes that match no value set, flagging near matches."""
    return coding.unmapped_codes(open_store(spark, data_dir))


def approx_patients_per_valueset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct subject count per value set, by storage year and overall."""
    return coding.estimate_cohort_sizes(open_store(spark, data_dir))


def approx_result_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of numeric results per value set and unit."""
    return coding.estimate_percentiles(open_store(spark, data_dir))


def reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity: the reference formats used and how many references resolve."""
    return quality.check_reference_integrity(open_store(spark, data_dir))


def time_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the precision and parseability of the time fields that the measures depend on."""
    return quality.profile_time_fields(open_store(spark, data_dir))


def evaluation_errors(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write a table of resource errors for senders to correct. If `strict`, fail on any error."""
    errors = quality.evaluation_errors(open_store(spark, data_dir), period)
    published_errors = publish(
        errors.select(
            "subject_key", "source_table", "resource_type", "resource_id", "problem"
        ),
        output,
    )
    if strict:
        quality.require_no_errors(published_errors)
    return published_errors
