"""Streaming queries that process all available input in a data directory and then stop."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod
from cohortflow.queries.layout import (
    observations_path,
    resolve_output_dir,
    patient_files_path,
    load_terminology,
)
from cohortflow.streaming.patient_files import BundleIngest, ScreeningStream
from cohortflow.streaming.result_feed import (
    CotestDetector,
    DailyResultCounts,
    LastPapTests,
)


def stream_bundle_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest incoming patient files and aggregate volumes by sender, day and resource type."""
    ingest = BundleIngest(spark, resolve_output_dir(spark, output))
    ingest.start(patient_files_path(data_dir)).awaitTermination()
    return ingest.daily_volumes()


def stream_screening_results(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
) -> DataFrame:
    """Evaluate the screening measure for each patient file as it arrives."""
    stream = ScreeningStream(spark, resolve_output_dir(spark, output))
    terminology = load_terminology(spark, data_dir)
    stream.start(patient_files_path(data_dir), terminology, period).awaitTermination()
    return stream.results()


def stream_pap_hpv_cotests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect Pap tests in the result feed that have an HPV test within one day before or after."""
    stream = CotestDetector(spark, resolve_output_dir(spark, output))
    stream.start(
        observations_path(data_dir), load_terminology(spark, data_dir)
    ).awaitTermination()
    return stream.results()


def stream_last_pap_test(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each subject's latest Pap test and next due date from the result feed."""
    stream = LastPapTests(spark, resolve_output_dir(spark, output))
    stream.start(
        observations_path(data_dir), load_terminology(spark, data_dir)
    ).awaitTermination()
    return stream.results()


def stream_daily_result_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count the total, duplicate and late-arriving results per day in the result feed."""
    stream = DailyResultCounts(spark, resolve_output_dir(spark, output))
    stream.start(
        observations_path(data_dir), load_terminology(spark, data_dir)
    ).awaitTermination()
    return stream.results()
