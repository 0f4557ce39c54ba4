"""Streaming jobs for a live observation feed. Only the few relevant tests are kept in state."""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.criteria.results import EFFECTIVE, ISSUED, with_issued_time
from cohortflow.functions.moments import DAY, Moment
from cohortflow.measures import screening
from cohortflow.operators.asof import flag_within_tolerance
from cohortflow.operators.batch_log import BatchLog
from cohortflow.operators.relational import join_aggregate, union_all
from cohortflow.operators.terminology import Terminology
from cohortflow.operators.upsert import MergeOnReadTable
from cohortflow.sources.documents import read_parquet_stream
from cohortflow.sources.store import get_table_schema, with_identity_columns
from cohortflow.storage import OutputTable, materialize
from cohortflow.streaming.runner import AVAILABLE_NOW, TriggerConfig, format_batch_label

SCREENING_INTERVAL_YEARS = 3
LATENESS_THRESHOLD = 30 * DAY
MONITORED_VALUESETS = ("pap-test", "hpv-test", "ldl")

_OBSERVATION_KEY = ["subject_key", "resource_id"]


def stream_observations(
    spark: SparkSession, path: str, pace: TriggerConfig
) -> DataFrame:
    observations = read_parquet_stream(
        spark, path, get_table_schema("observations"), pace.files_per_batch
    )
    return with_identity_columns(observations, "observations")


def _get_reported_tests(observations: DataFrame, terminology: Terminology) -> DataFrame:
    tests = terminology.matches(observations, "code", **screening.TEST_FLAGS)
    return screening.filter_tests_with_results(tests)


class CotestDetector:
    """Append each Pap test to `cotests` once an HPV test within a day of it has also arrived.

    Without a watermark, a stream-stream join would emit every pair of tests that are close in time.
    Instead, state is kept in the `tests` log, bucketed into cells by subject hash and test month.
    Each batch reads only the affected cells from a few compacted commits, and runs the sort-based
    proximity join on the days around its own tests.
    """

    SCHEMA = "subject_key bigint, resource_id string, start_at timestamp"
    CELL_DAYS = 32
    SUBJECT_BUCKETS = 64

    _TESTS = (
        "cell bigint, subject_key bigint, resource_id string, lo bigint, hi bigint,"
        " is_pap boolean, is_hpv boolean, reported boolean"
    )

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        self.tests = BatchLog(
            spark, f"{output}/tests", self._TESTS, ["cell", *_OBSERVATION_KEY]
        )
        self.cotests = OutputTable(spark, f"{output}/cotests")

    def start(
        self,
        input_path: str,
        terminology: Terminology,
        pace: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        tests = _get_reported_tests(
            stream_observations(self.spark, input_path, pace), terminology
        )
        start = EFFECTIVE.start
        dated_tests = tests.where(start.earliest.isNotNull()).selectExpr(
            *_OBSERVATION_KEY,
            f"{start.lo} AS lo",
            f"{start.hi} AS hi",
            "is_pap",
            "is_hpv",
        )
        return pace.for_each_batch(dated_tests, self.output, self._match)

    def results(self) -> DataFrame:
        return self.cotests.everything(self.SCHEMA)

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= self.tests.last_batch():
            return
        # A new pair has one test in this batch and the other on the same or an adjacent day.
        new_tests = materialize(batch_df)
        day_expr = f"floor(lo / {DAY})"
        candidate_days = new_tests.selectExpr(
            "subject_key", f"explode(sequence({day_expr} - 1, {day_expr} + 1)) AS day"
        )
        affected_cells = [
            row.cell
            for row in candidate_days.select(self._cell("day")).distinct().collect()
        ]
        stored_tests = (
            self.tests.read()
            .where(F.col("cell").isin(affected_cells))
            .withColumn("day", F.expr(day_expr))
        )
        candidate_tests = join_aggregate(
            stored_tests, candidate_days.distinct(), ["subject_key", "day"], "semi"
        )

        flagged_tests = flag_within_tolerance(
            new_tests.unionByName(
                candidate_tests.select(*new_tests.columns)
            ).distinct(),
            "cotested",
            keep=F.col("is_pap"),
            partner=F.col("is_hpv"),
            time=Moment("lo", "hi"),
            tolerance=screening.COTEST_TOLERANCE,
        )
        new_cotests = (
            flagged_tests.where("cotested")
            .selectExpr(*_OBSERVATION_KEY, "timestamp_millis(lo) AS start_at")
            .join(
                candidate_tests.where("reported").select(*_OBSERVATION_KEY),
                _OBSERVATION_KEY,
                "anti",
            )
            .distinct()
        )
        commit_path = self.cotests.append_once(
            new_cotests, format_batch_label(batch_id)
        )
        reported_tests = self.cotests.read([commit_path], self.SCHEMA).selectExpr(
            *_OBSERVATION_KEY, "unix_millis(start_at) AS lo", "true AS reported"
        )
        state_updates = union_all([new_tests, reported_tests]).select(
            "*", self._cell(day_expr)
        )
        self.tests.append_once(state_updates, batch_id)

    def _cell(self, day_expr: str) -> Column:
        month = F.expr(f"floor({day_expr} / {self.CELL_DAYS})")
        bucket = F.pmod(F.xxhash64("subject_key"), self.SUBJECT_BUCKETS)
        return (month * self.SUBJECT_BUCKETS + bucket).alias("cell")


class StreamingAggregate(ABC):
    """A streaming aggregation that upserts updated groups into the `current` table."""

    SCHEMA: str
    KEY: tuple[str, ...]

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output
        schema = f"{self.SCHEMA}, batch_id bigint"
        self.table = MergeOnReadTable(
            spark, f"{output}/current", schema, self.KEY, ["batch_id"]
        )

    @abstractmethod
    def totals(self, observations: DataFrame, terminology: Terminology) -> DataFrame:
        """Aggregate observations into one row per `KEY`, with the columns in `SCHEMA`."""

    def start(
        self,
        input_path: str,
        terminology: Terminology,
        pace: TriggerConfig = AVAILABLE_NOW,
    ) -> StreamingQuery:
        totals = self.totals(
            stream_observations(self.spark, input_path, pace), terminology
        )
        return pace.for_each_batch(totals, self.output, self._upsert, mode="update")

    def results(self) -> DataFrame:
        return self.table.read().drop("batch_id")

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        label = format_batch_label(batch_id)
        if self.table.has_load(label):
            # The batch is already written, but must be consumed for the state store to commit.
            updates.write.format("noop").mode("append").save()
        else:
            self.table.upsert(updates.withColumn("batch_id", F.lit(batch_id)), label)


class LastPapTests(StreamingAggregate):
    """Track each subject's Pap test count, latest test and next due date."""

    SCHEMA = (
        "subject_key bigint, pap_count bigint, last_pap_id string, last_pap_at timestamp,"
        " due_on date"
    )
    KEY = ("subject_key",)

    def totals(self, observations: DataFrame, terminology: Terminology) -> DataFrame:
        pap_tests = _get_reported_tests(observations, terminology).where("is_pap")
        test_end_times = pap_tests.select(
            *_OBSERVATION_KEY, EFFECTIVE.end.latest.alias("end_at")
        )
        next_due = Moment.of_timestamp("last.end_at").plus_years(
            SCREENING_INTERVAL_YEARS
        )
        return (
            test_end_times.where("end_at IS NOT NULL")
            .dropDuplicates(_OBSERVATION_KEY)
            .groupBy("subject_key")
            .agg(
                F.expr("count(*) AS pap_count"),
                F.expr("max(struct(end_at, resource_id)) AS last"),
            )
            .select(
                "subject_key",
                "pap_count",
                F.expr("last.resource_id AS last_pap_id"),
                F.expr("last.end_at AS last_pap_at"),
                next_due.date.alias("due_on"),
            )
        )


class DailyResultCounts(StreamingAggregate):
    """Count deliveries, distinct results and late results by value set and UTC issue date."""

    SCHEMA = (
        "set_name string, issued_day date, delivery_count bigint, result_count bigint,"
        " late_count bigint"
    )
    KEY = ("set_name", "issued_day")

    def totals(self, observations: DataFrame, terminology: Terminology) -> DataFrame:
        tagged_results = with_issued_time(
            terminology.tag(observations, "code", *MONITORED_VALUESETS)
        )
        deliveries = tagged_results.where("issued_time IS NOT NULL").select(
            *_OBSERVATION_KEY,
            "set_name",
            Moment.at(ISSUED.lo).date.alias("issued_day"),
            (F.col("last_updated") > ISSUED.plus(LATENESS_THRESHOLD).earliest).alias(
                "late"
            ),
        )
        deduplicated = deliveries.dropDuplicates([*_OBSERVATION_KEY, "set_name"])
        return (
            union_all([deliveries, deduplicated.withColumn("first", F.lit(True))])
            .groupBy(*self.KEY)
            .agg(
                F.expr("count_if(first IS NULL) AS delivery_count"),
                F.expr("count_if(first) AS result_count"),
                F.expr("count_if(first AND late) AS late_count"),
            )
        )
