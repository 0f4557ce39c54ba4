"""Storage for jobs: scratch directories and output tables that are safe to rerun.

An output table is a directory of numbered commits, such as `000003-load-2021-07`. A commit becomes
visible once it has a `_SUCCESS` marker. Commits are never overwritten or deleted, so a failed run
leaves the table unchanged and earlier results stay readable. For readers without this library, the
text file `LATEST` in the table directory names the latest completed commit. Concurrent writes to a
table are not supported.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import NamedTuple

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_LABEL_PATTERN = r"[A-Za-z0-9][A-Za-z0-9._-]*"

_scoped_folders: ContextVar[list[str]] = ContextVar("scoped_folders")


def create_scratch_dir(spark: SparkSession) -> str:
    """A new folder under `spark.checkpoint.dir` that is removed when the application ends."""
    filesystem, scratch_dir = _resolve_hadoop_path(
        spark, f"{_get_checkpoint_root(spark)}/work-{uuid.uuid4().hex}"
    )
    filesystem.mkdirs(scratch_dir)
    filesystem.deleteOnExit(scratch_dir)
    _scoped_folders.get([]).append(scratch_dir.toString())
    return scratch_dir.toString()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside the block when it exits.

    This stops them from accumulating during a stream or a long backfill. DataFrames that read them
    must not be used after the block.
    """
    created_dirs: list[str] = []
    token = _scoped_folders.set(created_dirs)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for path in created_dirs:
            filesystem, scratch_dir = _resolve_hadoop_path(spark, path)
            filesystem.delete(scratch_dir, True)
            filesystem.cancelDeleteOnExit(scratch_dir)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it survives executor loss.

    Unlike a cache or checkpoint, Parquet also gives downstream plans column pruning and accurate
    size statistics. `compression` defaults to the session's codec.
    """
    path = f"{create_scratch_dir(df.sparkSession)}/rows"
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def expand_glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories matching a glob, on any file system that Spark can read."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    if not (statuses := filesystem.globStatus(path)):
        return []
    return _java_array_to_strings(
        spark, spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )


def get_file_signatures(spark: SparkSession, pattern: str) -> tuple[str, ...]:
    """Return the path, size and modification time of everything matching a glob, recursively."""
    filesystem, path = _resolve_hadoop_path(spark, pattern)
    if not (statuses := filesystem.globStatus(path)):
        return ()
    signatures = (
        re.sub(r"access_time=\d+", "", status)
        for status in _java_array_to_strings(spark, statuses)
    )
    return *signatures, *get_file_signatures(spark, f"{pattern}/*")


def get_arrow_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to an Arrow file system and path, for use in Python tasks."""
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.S
    ).groups("")
    filesystem, root = _get_arrow_root(re.sub("^s3[an]$", "s3", scheme), authority)
    return filesystem, root.rstrip("/") + path


@cache
def _get_arrow_root(scheme: str, authority: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(f"{scheme}://{authority}/")


def get_total_bytes(spark: SparkSession, directories: Sequence[str]) -> int:
    """Return the total size in bytes of all files under the directories."""
    resolved_paths = (
        _resolve_hadoop_path(spark, directory) for directory in directories
    )
    return sum(
        filesystem.getContentSummary(path).getLength()
        for filesystem, path in resolved_paths
    )


class Commit(NamedTuple):
    number: int
    label: str
    path: str


class OutputTable:
    """A directory of commits. Read the latest as a snapshot, or all as an append-only log."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.spark = spark
        self.path = path
        self.file_format = file_format

    def commits(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        markers = expand_glob(self.spark, f"{self.path}/*/_SUCCESS")
        return _parse_commits([marker.removesuffix("/_SUCCESS") for marker in markers])

    def begun(self) -> list[Commit]:
        """List all commits, complete or not, oldest first, in one listing without opening any."""
        return _parse_commits(expand_glob(self.spark, f"{self.path}/*"))

    def is_finished(self, commit: Commit) -> bool:
        filesystem, marker = _resolve_hadoop_path(self.spark, f"{commit.path}/_SUCCESS")
        return filesystem.exists(marker)

    def newest_first(self) -> Iterator[Commit]:
        """Iterate over the completed commits, newest first, checking each marker lazily."""
        return filter(self.is_finished, reversed(self.begun()))

    def last(self) -> Commit | None:
        return next(self.newest_first(), None)

    def find(self, *labels: str) -> str | None:
        """Return the path of the latest completed commit with any of these labels, or None."""
        candidates = (
            commit for commit in reversed(self.begun()) if commit.label in labels
        )
        return next(
            (commit.path for commit in candidates if self.is_finished(commit)), None
        )

    def next_folder(self, label: str) -> str:
        """Return the next commit path, numbered after all existing commits, complete or not."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a label may hold letters, digits, '.', '_' and '-' only: {label!r}"
            )
        all_commits = self.begun()
        return f"{self.path}/{all_commits[-1].number + 1 if all_commits else 1:06d}-{label}"

    def commit(
        self,
        df: DataFrame,
        label: str = "run",
        partition_by: Sequence[str] = (),
        **options: str,
    ) -> str:
        """Write the rows as a new commit with the given writer options, and return its path."""
        path = self.next_folder(label)
        (
            df.write.format(self.file_format)
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
            .option("ignoreNullFields", False)
            .options(**options)
            .partitionBy(*partition_by)
            .save(path)
        )
        return self._point_to(path)

    @contextmanager
    def committing(self, label: str = "run") -> Iterator[str]:
        """Yield a new commit path for multiple writes, and mark it complete on successful exit."""
        path = self.next_folder(label)
        yield path
        _write_text(self.spark, f"{path}/_SUCCESS", "")
        self._point_to(path)

    def commit_joined(
        self, text_df: DataFrame, file_name: str, header: str, footer: str
    ) -> None:
        """Commit a string column as a single comma-separated file of any size, preserving order.

        Tasks write part files, which are then streamed sequentially into the output file.
        """
        parts_dir = f"{create_scratch_dir(self.spark)}/parts"
        text_df.write.text(parts_dir, compression="none", lineSep=",")
        copy = self.spark._jvm.org.apache.commons.io.IOUtils.copyLarge
        with self.committing() as commit_path:
            filesystem, file = _resolve_hadoop_path(
                self.spark, f"{commit_path}/{file_name}"
            )
            with closing(filesystem.create(file, False)) as output_stream:
                output_stream.write(header.encode())
                separator = b""
                for part in sorted(
                    expand_glob(self.spark, f"{parts_dir}/part-*"), key=len
                ):
                    source_fs, path = _resolve_hadoop_path(self.spark, part)
                    if size := source_fs.getFileStatus(path).getLen():
                        output_stream.write(separator)
                        with closing(source_fs.open(path)) as input_stream:
                            copy(input_stream, output_stream, 0, size - 1)
                        separator = b","
                output_stream.write(footer.encode())

    def _point_to(self, path: str) -> str:
        _write_text(self.spark, f"{self.path}/LATEST", path.rpartition("/")[2])
        return path

    def publish(
        self, df: DataFrame, label: str = "run", partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Commit the rows as the table's latest snapshot and read them back."""
        return self.read([self.commit(df, label, partition_by)], df.schema)

    def append_once(
        self, df: DataFrame, label: str, partition_by: Sequence[str] = ()
    ) -> str:
        """Append the rows idempotently, keyed by label, and return the commit's path."""
        return self.find(label) or self.commit(df, label, partition_by)

    def latest(self, schema: StructType | str | None = None) -> DataFrame:
        last_commit = self.last()
        return self.read([last_commit.path] if last_commit else [], schema)

    def everything(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all completed commits, excluding their partition columns."""
        paths = [commit.path for commit in self.commits()]
        return self.read(paths, schema, recursiveFileLookup=True)

    def read(
        self,
        paths: Sequence[str],
        schema: StructType | str | None = None,
        **options: bool,
    ) -> DataFrame:
        """Read the given table paths. With none, require `schema` and return an empty DataFrame."""
        if not paths and schema is None:
            raise FileNotFoundError(f"{self.path} has no finished commit")
        reader = self.spark.read.format(self.file_format).options(**options)
        return (reader if schema is None else reader.schema(schema)).load(list(paths))


def publish(
    df: DataFrame, path: str | None = None, file_format: str = "parquet"
) -> DataFrame:
    """Write results to an output table (in a scratch directory by default) and read them back."""
    spark = df.sparkSession
    return OutputTable(spark, path or create_scratch_dir(spark), file_format).publish(
        df
    )


def _parse_commits(paths: list[str]) -> list[Commit]:
    matches = (
        (path, re.search(rf"/(\d+)-({_LABEL_PATTERN})$", path)) for path in paths
    )
    return sorted(
        Commit(int(match[1]), match[2], path) for path, match in matches if match
    )


def _java_array_to_strings(spark: SparkSession, java_array) -> list[str]:
    """Convert a Java array to sorted strings, joining in the JVM to fetch them in one Py4J call."""
    return sorted(
        spark._jvm.scala.Predef.genericWrapArray(java_array).mkString("\0").split("\0")
    )


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    filesystem, file = _resolve_hadoop_path(spark, path)
    with closing(filesystem.create(file)) as stream:
        stream.write(text.encode())


def _get_checkpoint_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="cohortflow-"))
    return context.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
