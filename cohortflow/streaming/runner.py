"""Shared streaming utilities: triggers, checkpoints and idempotent batch writes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cohortflow.storage import scratch_scope


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger interval and batch size. Without an interval, the stream stops once caught up."""

    interval: str | None = None
    files_per_batch: int | None = None

    def start(self, writer: DataStreamWriter, output: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{output}/checkpoint"
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        output: str,
        handler: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `handler` per micro-batch. Interrupted batches are replayed."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(batch_df.sparkSession):
                handler(batch_df, batch_id)

        return self.start(
            stream.writeStream.outputMode(mode).foreachBatch(process_batch), output
        )


AVAILABLE_NOW = TriggerConfig()


def format_batch_label(batch_id: int) -> str:
    """Return the commit label for a batch, used to detect replays."""
    return f"batch-{batch_id}"
