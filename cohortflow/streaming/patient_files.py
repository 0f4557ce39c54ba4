"""Streaming jobs for incoming patient files. Both are stateless, as each file is self-contained."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortflow.functions.moments import CALENDAR_2019, MeasurementPeriod, Moment
from cohortflow.jobs.ingest import get_rejected_files
from cohortflow.jobs.measure_run import evaluate_files
from cohortflow.measures import screening
from cohortflow.operators.terminology import Terminology
from cohortflow.session import run_concurrently
from cohortflow.sources.bundles import REJECTED_CONDITION
from cohortflow.sources.charts import (
    FILE_COLUMNS,
    FULL_CHART_SELECTION,
    build_section_rows,
)
from cohortflow.storage import OutputTable
from cohortflow.streaming.inbox import start_document_stream
from cohortflow.streaming.runner import AVAILABLE_NOW, TriggerConfig, format_batch_label


class BundleIngest:
    """Ingest each incoming chart's resources exactly once, partitioned by resource type.

    Rejected files go to the `quarantine` partition of the same table, so a batch's resources and
    rejected files are committed atomically.
    """

    SCHEMA = (
        "file_path string, sender string, modified_at timestamp, patient_id string, position int,"
        " resource_type string, resource_id string, full_url string, reason string,"
        " json_text string"
    )

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.table = OutputTable(spark, f"{output}/resources")

    def start(
        self, input_path: str, pace: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        return start_document_stream(
            self.spark, input_path, self.output, pace, self._land
        )

    def resources(self) -> DataFrame:
        return self.table.everything(self.SCHEMA).where("reason IS NULL").drop("reason")

    def quarantine(self) -> DataFrame:
        rejected = self.table.everything(self.SCHEMA).where("reason IS NOT NULL")
        return rejected.select(
            "file_path", "sender", "modified_at", "reason", "json_text"
        )

    def daily_volumes(self) -> DataFrame:
        """Count ingested resources and files by sender, UTC arrival date and resource type."""
        arrival_day = Moment.of_timestamp("modified_at").date.alias("arrival_day")
        return (
            self.resources()
            .groupBy("sender", arrival_day, "resource_type")
            .agg(
                F.expr("count(*) AS resource_count"),
                F.expr("count(DISTINCT file_path) AS file_count"),
            )
        )

    def _land(self, documents: DataFrame, batch_id: int) -> None:
        section_rows = build_section_rows(documents, FULL_CHART_SELECTION).where(
            f"in_chart OR {REJECTED_CONDITION}"
        )
        output_df = section_rows.selectExpr(
            *FILE_COLUMNS,
            "position",
            "resource_type",
            "resource_id",
            "full_url",
            "IF(in_chart, NULL, outcome) AS reason",
            "coalesce(resource_json, rejected_text) AS json_text",
            "coalesce(resource_type, 'quarantine') AS section",
        )
        self.table.append_once(
            output_df, format_batch_label(batch_id), partition_by=["section"]
        )


class ScreeningStream:
    """Append each new file's screening result to `results`, and rejected files to `quarantine`."""

    SCHEMA = (
        "file_path string, sender string, modified_at timestamp, patient_id string,"
        " initial_population boolean, denominator_exclusion boolean, numerator boolean,"
        " pap_count bigint, cotest_count bigint"
    )

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.table = OutputTable(spark, f"{output}/results")
        self.quarantine = OutputTable(spark, f"{output}/quarantine")

    def start(
        self,
        input_path: str,
        terminology: Terminology,
        period: MeasurementPeriod = CALENDAR_2019,
        pace: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        measure = screening.OUTCOME_ONLY
        terminology.require(*measure.valuesets)
        schema = StructType.fromDDL(self.SCHEMA)

        def process_batch(documents: DataFrame, batch_id: int) -> None:
            files, results = evaluate_files(documents, measure, terminology, period)
            label = format_batch_label(batch_id)
            writes = [
                lambda: self.quarantine.append_once(get_rejected_files(files), label),
                lambda: self.table.append_once(results.to(schema), label),
            ]
            run_concurrently(self.spark, writes)

        return start_document_stream(
            self.spark, input_path, self.output, pace, process_batch
        )

    def results(self) -> DataFrame:
        return self.table.everything(self.SCHEMA)
