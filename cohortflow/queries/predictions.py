"""Model scoring queries. Each trained model and its metrics are saved alongside the scores."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod
from cohortflow.models.length_of_stay import run_length_of_stay_model
from cohortflow.models.screening_gap import run_gap_model
from cohortflow.queries.layout import resolve_output_dir
from cohortflow.sources.store import open_store


def screening_gap_model(
    spark: SparkSession, data_dir: str, year: int = 2019, output: str | None = None
) -> DataFrame:
    """Predict each eligible patient's probability of a year-end screening gap, to rank outreach."""
    return run_gap_model(
        open_store(spark, data_dir), year, resolve_output_dir(spark, output)
    ).scores


def length_of_stay_model(
    spark: SparkSession,
    data_dir: str,
    period: MeasurementPeriod = CALENDAR_2019,
    output: str | None = None,
) -> DataFrame:
    """Return each inpatient stay's observed length and its expected length based on case mix."""
    store = open_store(spark, data_dir)
    return run_length_of_stay_model(
        store, period, resolve_output_dir(spark, output)
    ).scores
