"""List and read folders of many small files on the executors.

Spark's built-in file sources hold every path in one process, and skip files that are empty or whose
name starts with "_". Here the listing is a regular DataFrame. Any file system supported by Arrow
can be used.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.relational import union_all
from cohortflow.session import add_library_to_worker_path
from cohortflow.storage import get_arrow_filesystem, expand_glob, materialize

LISTING_SCHEMA = "file_path string, modified_at timestamp, size bigint"

_ENTRIES_PER_TASK = 10_000
_BYTES_PER_TASK = 64 << 20
_BYTES_PER_BATCH = 16 << 20
_FILE_OPEN_COST_BYTES = 64 << 10
_LISTING_ARROW_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size": pa.int64(),
    }
)


def list_files(
    spark: SparkSession, path: str, entries_per_task: int = _ENTRIES_PER_TASK
) -> DataFrame:
    """Recursively list the files at a path or glob pattern as `LISTING_SCHEMA` rows.

    Each task recurses until it has listed `entries_per_task` entries. Any unvisited folders are
    then redistributed to new tasks. Hidden files and Hadoop's marker and temp files are skipped.
    """
    add_library_to_worker_path(spark)
    if not (roots := expand_glob(spark, path)):
        raise FileNotFoundError(path)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_count = 0
        for root in (
            location for batch in batches for location in batch[0].to_pylist()
        ):
            unvisited = [root]
            while unvisited:
                entries = _list_entries(unvisited.pop())
                entry_count += len(entries)
                if entry_count < entries_per_task:
                    unvisited += [
                        entry["file_path"] for entry in entries if entry["size"] is None
                    ]
                    entries = [entry for entry in entries if entry["size"] is not None]
                else:
                    entries += [{"file_path": folder} for folder in unvisited]
                    unvisited = []
                yield pa.RecordBatch.from_pylist(entries, _LISTING_ARROW_SCHEMA)

    pending = spark.createDataFrame(pa.table({"file_path": roots}))
    file_listings = []
    while True:
        listing = materialize(pending.mapInArrow(list_folders, LISTING_SCHEMA))
        file_listings.append(listing.where("size IS NOT NULL"))
        pending = listing.where("size IS NULL").select("file_path")
        if pending.isEmpty():
            return union_all(file_listings)
        pending = pending.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )


def read_files(listing: DataFrame) -> DataFrame:
    """Add each listed file's `content`. Files are opened only if the query plan needs the column."""
    spark = listing.sparkSession
    add_library_to_worker_path(spark)

    @F.arrow_udf("binary")
    def read_file_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for location in batch.to_pylist():
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.array(contents, pa.binary())
                    contents, buffered_bytes = [], 0
                filesystem, path = get_arrow_filesystem(location)
                with filesystem.open_input_file(path) as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
            yield pa.array(contents, pa.binary())

    cost_bytes = (
        listing.select(F.sum(F.col("size") + _FILE_OPEN_COST_BYTES)).first()[0] or 0
    )
    num_partitions = max(
        cost_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return listing.repartition(num_partitions, "file_path").withColumn(
        "content", read_file_contents("file_path")
    )


def _list_entries(location: str) -> list[dict]:
    """List a folder's direct children, or the file itself if given one. A folder's size is None."""

    def build_entry(file_path: str, info: FileInfo) -> dict:
        return {"file_path": file_path, "modified_at": info.mtime, "size": info.size}

    filesystem, path = get_arrow_filesystem(location)
    if (path_info := filesystem.get_file_info(path)).is_file:
        return [build_entry(location, path_info)]
    return [
        build_entry(f"{location}/{info.base_name}", info)
        for info in filesystem.get_file_info(FileSelector(path))
        if info.type in (FileType.File, FileType.Directory)
        and not _is_hidden(info.base_name)
    ]


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or name.endswith("._COPYING_")
        or name in ("_SUCCESS", "_temporary")
    )
