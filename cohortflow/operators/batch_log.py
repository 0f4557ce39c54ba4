"""A log of a job's per-batch state, compacted to keep the number of directories small."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.storage import Commit, OutputTable


class BatchLog:
    """An append-only table whose rows are tagged with the `batch_id` that added them.

    Compaction is size-tiered: a new commit merges in each earlier commit that covers no more
    batches than it has accumulated. After n batches, at most log2(n) + 1 commits are live, and each
    row has been written at most that many times. Rows are sorted, so a filter on `sorted_by` skips
    files and row groups. Superseded commits are never read again, and retention may remove them.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, sorted_by: Sequence[str]
    ):
        self.table = OutputTable(spark, path)
        self.schema = StructType.fromDDL(f"{schema}, batch_id bigint")
        self.sorted_by = list(sorted_by)

    def last_batch(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        last_commit = self.table.last()
        return _parse_batch_range(last_commit)[-1] if last_commit else -1

    def read(self) -> DataFrame:
        return self.table.read(
            [commit.path for commit in self.live_commits()], self.schema
        )

    def append_once(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping it if it or a later batch is already committed."""
        if batch_id <= self.last_batch():
            return
        first_batch_id, paths_to_compact = batch_id, []
        for commit in self.live_commits():
            if len(_parse_batch_range(commit)) > batch_id + 1 - first_batch_id:
                break
            first_batch_id = _parse_batch_range(commit).start
            paths_to_compact.append(commit.path)
        new_rows = df.withColumn("batch_id", F.lit(batch_id)).to(self.schema)
        merged = new_rows.unionByName(self.table.read(paths_to_compact, self.schema))
        self.table.commit(
            merged.sort(*self.sorted_by), f"batches-{first_batch_id}-{batch_id}"
        )

    def live_commits(self) -> list[Commit]:
        """Return the commits that together contain every row exactly once, newest first."""
        live = []
        for commit in reversed(self.table.begun()):
            is_superseded = (
                live
                and _parse_batch_range(commit).stop > _parse_batch_range(live[-1]).start
            )
            if not is_superseded and self.table.is_finished(commit):
                live.append(commit)
        return live


def _parse_batch_range(commit: Commit) -> range:
    _, first_batch_id, last_batch_id = commit.label.split("-")
    return range(int(first_batch_id), int(last_batch_id) + 1)
