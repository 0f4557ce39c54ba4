"""A merge-on-read table that keeps the latest row for each key."""

import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortflow.operators.relational import get_last_row_per_key
from cohortflow.storage import OutputTable, get_total_bytes

MAX_DELTAS = 50


class MergeOnReadTable:
    """A table that writes each load as a delta and merges the deltas at read time.

    Once the deltas reach the size of the last full snapshot, or their count reaches `max_deltas`,
    the next load compacts the table into a new snapshot. A load's amortized cost therefore scales
    with its own size rather than the table's. Each load is one atomic `OutputTable` commit. Keys
    must not be null. Ties on `newest_by` are resolved in favor of the later load.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        newest_by: Sequence[str],
        max_deltas: int = MAX_DELTAS,
    ):
        self.table = OutputTable(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.key = list(key)
        self.newest_by = [*newest_by, "_commit"]
        self.max_deltas = max_deltas

    def loads(self) -> list[str]:
        """Return the IDs of committed loads, in commit order."""
        return [commit.label.rpartition(".")[0] for commit in self.table.commits()]

    def has_load(self, load_id: str) -> bool:
        return self.table.find(f"{load_id}.delta", f"{load_id}.full") is not None

    def read(self) -> DataFrame:
        snapshot_paths, delta_paths = self._current_folders()
        snapshot_df = self._rows_in(snapshot_paths)
        return (
            self._merged(snapshot_df, self._rows_in(delta_paths))
            if delta_paths
            else snapshot_df
        ).drop("_commit")

    def upsert(self, df: DataFrame, load_id: str) -> None:
        """Insert new keys and replace older rows. Do nothing if the load is already committed."""
        if self.has_load(load_id):
            return
        snapshot_paths, delta_paths = self._current_folders()
        updates_df = df.to(self.schema).withColumn("_commit", F.lit(sys.maxsize))
        commit_type = "delta"
        if self._needs_full_copy(snapshot_paths, delta_paths):
            updates_df = updates_df.unionByName(
                self._rows_in(snapshot_paths + delta_paths)
            )
            commit_type = "full"
        latest_df = get_last_row_per_key(updates_df, self.key, self.newest_by).drop(
            "_commit"
        )
        self.table.commit(latest_df, f"{load_id}.{commit_type}")

    def superseded(self) -> list[str]:
        """Return paths of commits before the last snapshot, whose data files can be cleaned up."""
        snapshot_paths, delta_paths = self._current_folders()
        return [
            commit.path
            for commit in self.table.commits()
            if commit.path not in snapshot_paths + delta_paths
        ]

    def _current_folders(self) -> tuple[list[str], list[str]]:
        """Return the paths of the last full snapshot, if any, and of all subsequent deltas."""
        delta_paths = []
        for commit in self.table.newest_first():
            if commit.label.endswith(".full"):
                return [commit.path], delta_paths
            delta_paths.append(commit.path)
        return [], delta_paths

    def _rows_in(self, paths: list[str]) -> DataFrame:
        relative_path = "substring_index(_metadata.file_path, '/', -2)"
        commit_number = F.expr(f"bigint(substring_index({relative_path}, '-', 1))")
        return self.table.read(paths, self.schema).withColumn("_commit", commit_number)

    def _needs_full_copy(
        self, snapshot_paths: list[str], delta_paths: list[str]
    ) -> bool:
        spark = self.table.spark
        return len(delta_paths) >= self.max_deltas or get_total_bytes(
            spark, delta_paths
        ) >= get_total_bytes(spark, snapshot_paths)

    def _merged(self, snapshot_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
        """Merge with anti joins so Spark can broadcast small deltas and not shuffle full rows."""
        old = snapshot_df.alias("old")
        new = get_last_row_per_key(deltas_df, self.key, self.newest_by).alias("new")
        keys_match = F.expr(
            " AND ".join(f"old.{name} = new.{name}" for name in self.key)
        )
        old_version, new_version = (
            F.struct(*(f"{side}.{name}" for name in self.newest_by))
            for side in ("old", "new")
        )
        unchanged_df = old.join(new, keys_match & (new_version >= old_version), "anti")
        return unchanged_df.unionByName(
            new.join(old, keys_match & (old_version > new_version), "anti")
        )
