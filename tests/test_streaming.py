"""Tests that streaming results are independent of micro-batch boundaries and restarts."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cohortflow.operators.terminology import Terminology, UndefinedValueSetError
from cohortflow.queries.layout import (
    observations_path,
    load_terminology,
    valuesets_path,
)
from cohortflow.sources.valuesets import read_terminology
from cohortflow.streaming.patient_files import BundleIngest, ScreeningStream
from cohortflow.streaming.result_feed import (
    CotestDetector,
    DailyResultCounts,
    LastPapTests,
)
from cohortflow.streaming.runner import TriggerConfig
from tests.brute_force import EXPECTED
from tests.support import assert_same_rows

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


class FailAfterWrite(TriggerConfig):
    """Trigger config that fails after a micro-batch is written but before its checkpoint commit."""

    def for_each_batch(self, stream, output, process_batch, mode="append"):
        def process_batch_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return super().for_each_batch(stream, output, process_batch_and_fail, mode)


class IncrementalTableSource:
    """File source that delivers a table in three parts, spreading duplicate rows across them."""

    def __init__(self, source, base_dir):
        self.rows = pq.read_table(source)
        self.folder = base_dir / "feed.parquet"
        self.folder.mkdir()

    def deliver(self, *parts):
        for part in parts:
            rows = self.rows.take(list(range(part, len(self.rows), 3)))
            pq.write_table(rows, self.folder / f"{part}.parquet")
        return str(self.folder)


@pytest.mark.parametrize(
    ("kind", "table", "query"),
    [
        (CotestDetector, "observations", "stream_pap_hpv_cotests"),
        (LastPapTests, "observations", "stream_last_pap_test"),
        (DailyResultCounts, "observations", "stream_daily_result_counts"),
        (ScreeningStream, "bundle_files", "stream_screening_results"),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, odd_dir, brute_force, tmp_path, kind, table, query
):
    feed = IncrementalTableSource(f"{odd_dir}/{table}.parquet", tmp_path)
    terminology = load_terminology(spark, odd_dir)

    def run_stream(source, trigger_config):
        stream = kind(spark, str(tmp_path / "out"))
        stream.start(source, terminology, pace=trigger_config).awaitTermination()
        return stream.results()

    run_stream(feed.deliver(2), ONE_FILE_PER_BATCH)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream(feed.deliver(0, 1), FailAfterWrite(files_per_batch=1))
    assert_same_rows(
        run_stream(feed.deliver(), ONE_FILE_PER_BATCH),
        EXPECTED[query](brute_force(odd_dir)),
    )


def test_table_ingest_processes_each_file_exactly_once_across_restarts(
    spark, odd_dir, brute_force, tmp_path
):
    feed = IncrementalTableSource(f"{odd_dir}/bundle_files.parquet", tmp_path)
    data = brute_force(odd_dir)
    ingest = BundleIngest(spark, str(tmp_path / "out"))
    for parts in ([1], [2, 0], []):
        ingest.start(feed.deliver(*parts), ONE_FILE_PER_BATCH).awaitTermination()
    assert_same_rows(ingest.daily_volumes(), EXPECTED["stream_bundle_ingest"](data))
    rejected = [
        (file.file_path, file.json_text) for file in data.files if not file.record
    ]
    assert_same_rows(ingest.quarantine().select("file_path", "json_text"), rejected)


def test_directory_ingest_processes_each_file_exactly_once_across_restarts(
    spark, tmp_path
):
    sender_dir = tmp_path / "inbox" / "north"
    sender_dir.mkdir(parents=True)
    (sender_dir / "a.json").write_text('{"resourceType": "Patient", "id": "p"}')
    ingest = BundleIngest(spark, str(tmp_path / "out"))
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        ingest.start(str(sender_dir.parent), FailAfterWrite()).awaitTermination()
    (sender_dir / "_b.json").write_text('{"resourceType": "Patient", "id": "q"}')
    ingest.start(str(sender_dir.parent), ONE_FILE_PER_BATCH).awaitTermination()
    (sender_dir / "empty.json").write_text("")
    ingest.start(str(sender_dir.parent)).awaitTermination()
    ingested_df = ingest.resources().select("sender", "patient_id", "resource_type")
    assert_same_rows(
        ingested_df, [("north", "p", "Patient"), ("north", "q", "Patient")]
    )
    assert_same_rows(
        ingest.quarantine().select("reason", "json_text"), [("unreadable", "")]
    )


@pytest.mark.parametrize(
    ("kind", "query"),
    [
        (CotestDetector, "stream_pap_hpv_cotests"),
        (LastPapTests, "stream_last_pap_test"),
        (DailyResultCounts, "stream_daily_result_counts"),
    ],
)
def test_feed_streams_join_value_sets_above_inline_limit(
    spark, odd_dir, brute_force, tmp_path, kind, query
):
    terminology = read_terminology(spark, valuesets_path(odd_dir), inline_limit=0)
    stream = kind(spark, str(tmp_path))
    stream.start(observations_path(odd_dir), terminology).awaitTermination()
    assert_same_rows(stream.results(), EXPECTED[query](brute_force(odd_dir)))


def test_screening_stream_fails_to_start_with_missing_value_set(
    spark, odd_dir, tmp_path
):
    entries_df = load_terminology(spark, odd_dir).entries.where(
        "valueset_url NOT LIKE '%/hpv-test'"
    )
    with pytest.raises(UndefinedValueSetError, match="hpv-test"):
        ScreeningStream(spark, str(tmp_path)).start(
            f"{odd_dir}/bundle_files.parquet", Terminology(entries_df)
        )
