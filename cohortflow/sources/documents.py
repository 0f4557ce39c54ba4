"""Read JSON documents, one per file, from a folder or from a Parquet table of file contents."""

from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources.folders import list_files, read_files

DOCUMENT_SCHEMA = (
    "file_path string, sender string, modified_at timestamp, json_text string"
)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read one `DOCUMENT_SCHEMA` row per file. A path ending in `.parquet` is read as a table.

    Folders are read recursively, and each file's sender is the name of its parent folder.
    """
    if is_parquet_path(path):
        return spark.read.schema(DOCUMENT_SCHEMA).parquet(path)
    return read_listed_documents(list_files(spark, path))


def read_listed_documents(listing: DataFrame) -> DataFrame:
    """Read the files listed by `folders.list_files` as documents."""
    return read_files(listing).selectExpr(
        "file_path",
        "substring_index(substring_index(file_path, '/', -2), '/', 1) AS sender",
        "modified_at",
        "make_valid_utf8(string(content)) AS json_text",
    )


def read_patient_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read documents into enough partitions to parse them on all cores."""
    return ensure_min_partitions(read_documents(spark, path))


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a plain file path but accepts a glob that matches it.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def ensure_min_partitions(documents: DataFrame) -> DataFrame:
    """Repartition documents only if there are fewer partitions than cores.

    Compressed JSON is small on disk but costly to parse, so size-based splits create too few tasks.
    """
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    if documents.rdd.getNumPartitions() >= parallelism:
        return documents
    return documents.repartition(parallelism, "file_path")
