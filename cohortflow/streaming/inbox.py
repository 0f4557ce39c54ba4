"""Stream incoming JSON documents from a directory or a table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cohortflow.operators.batch_log import BatchLog
from cohortflow.sources.documents import (
    DOCUMENT_SCHEMA,
    read_listed_documents,
    is_parquet_path,
    ensure_min_partitions,
    read_parquet_stream,
)
from cohortflow.sources.folders import LISTING_SCHEMA, list_files
from cohortflow.storage import scratch_scope
from cohortflow.streaming.runner import TriggerConfig

BatchHandler = Callable[[DataFrame, int], None]


def start_document_stream(
    spark: SparkSession,
    path: str,
    output: str,
    trigger: TriggerConfig,
    handler: BatchHandler,
) -> StreamingQuery:
    """Pass each document to `handler` in one micro-batch, which is replayed if interrupted.

    A table is read as a file stream. A directory is instead listed on the executors at each
    trigger, since a file stream would miss empty files and those whose name starts with "_".
    """
    if is_parquet_path(path):
        documents = read_parquet_stream(
            spark, path, DOCUMENT_SCHEMA, trigger.files_per_batch
        )
        return trigger.for_each_batch(
            documents,
            output,
            lambda batch_df, batch_id: handler(
                ensure_min_partitions(batch_df), batch_id
            ),
        )
    rate_stream = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    source = _FolderSource(spark, path, output, trigger.files_per_batch, handler)
    return trigger.for_each_batch(
        rate_stream, output, lambda *_: source.take_new_files()
    )


class _FolderSource:
    """Poll a directory for new files, recording each batch in the `files_taken` write-ahead log."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: str,
        limit: int | None,
        handler: BatchHandler,
    ):
        self.spark = spark
        self.folder = folder
        self.limit = limit
        self.handle = handler
        self.taken = BatchLog(
            spark, f"{output}/files_taken", LISTING_SCHEMA, ["file_path"]
        )
        self.is_resuming = True

    def take_new_files(self) -> None:
        batch_id = self.taken.last_batch()
        if self.is_resuming and batch_id >= 0:
            self._handle(batch_id)
        self.is_resuming = False
        listing = list_files(self.spark, self.folder)
        while not (
            new_files := listing.join(self.taken.read(), "file_path", "anti")
        ).isEmpty():
            batch_id += 1
            batch_files = (
                new_files.sort("modified_at", "file_path").limit(self.limit)
                if self.limit
                else new_files
            )
            self.taken.append_once(batch_files, batch_id)
            self._handle(batch_id)

    def _handle(self, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.handle(
                read_listed_documents(
                    self.taken.read().where(f"batch_id = {batch_id}")
                ),
                batch_id,
            )
