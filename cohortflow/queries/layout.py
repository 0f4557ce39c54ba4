"""Data directory paths and the output columns shared by resource-level queries."""

from pyspark.sql import Column, DataFrame, SparkSession

from cohortflow.operators.terminology import Terminology
from cohortflow.sources.valuesets import read_terminology
from cohortflow.storage import create_scratch_dir

RESOURCE_ID_COLUMNS = ("subject_key", "resource_id")


def select_distinct_resources(
    resources: DataFrame, *columns: Column | str
) -> DataFrame:
    """Select the subject key, resource ID and `columns`, deduplicating repeated deliveries."""
    return resources.select(*RESOURCE_ID_COLUMNS, *columns).distinct()


def patient_files_path(data_dir: str) -> str:
    return f"{data_dir}/bundle_files.parquet"


def valuesets_path(data_dir: str) -> str:
    return f"{data_dir}/valueset_files.parquet"


def partner_files_path(data_dir: str) -> str:
    return f"{data_dir}/partner_files.parquet"


def libraries_path(data_dir: str) -> str:
    return f"{data_dir}/library_files.parquet"


def all_valueset_paths(data_dir: str) -> list[str]:
    """Return the paths of the shared value sets and the library-specific value sets."""
    return [valuesets_path(data_dir), f"{data_dir}/library_valueset_files.parquet"]


def observations_path(data_dir: str) -> str:
    return f"{data_dir}/observations.parquet"


def load_terminology(spark: SparkSession, data_dir: str) -> Terminology:
    return read_terminology(spark, valuesets_path(data_dir))


def resolve_output_dir(spark: SparkSession, output: str | None) -> str:
    return output or create_scratch_dir(spark)
