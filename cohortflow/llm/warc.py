"""Write pages to WARC archives and read them back with per-record validation.

Tasks stream archives to and from shared storage one record at a time. Directories can be on any
file system supported by both Spark and Arrow.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortflow.llm.columns import unique_column_name
from cohortflow.llm.warc_format import encode_record, read_records
from cohortflow.operators.relational import join_aggregate
from cohortflow.session import add_library_to_worker_path, enable_skew_join_optimization
from cohortflow.storage import get_arrow_filesystem, expand_glob, materialize

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_ROW_BYTES = 1 << 10
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HEADER_COLUMNS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "date": "warc-date",
    "url": "warc-target-uri",
    "page_id": "page-id",
    "refers_to": "warc-refers-to",
    "declared_digest": "warc-payload-digest",
}
_RECORD_SCHEMA = ", ".join(
    [
        "archive string, offset long",
        *(f"{name} string" for name in _HEADER_COLUMNS),
        "payload binary, problem string",
    ]
)


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    compression_level: int = 4,
    page_id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per page to `output_dir`, which must not already contain archives.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID is
    written as a response and the rest as revisits of it. Each task rolls over to a new archive once
    the current one reaches `archive_bytes`. Archives are renamed into place only when complete and
    task retries are idempotent, so executor loss leaves no partial or duplicate records. Returns a
    manifest listing each `archive` with its `records` and `bytes`.

    Null HTML becomes an empty payload. A null ID or URL omits that header, and null IDs sort last.
    Ties on ID are broken by the record ID, a hash of the page. Duplicate rows produce duplicate
    records. Spaces and control characters in IDs and URLs are percent-encoded. Empty input produces
    no archives.
    """
    spark = pages_df.sparkSession
    add_library_to_worker_path(spark)
    if expand_glob(spark, f"{output_dir}/*.warc.gz"):
        raise FileExistsError(f"{output_dir} already holds archives")
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    output_uri = _create_directory(spark, output_dir)
    records_df = (
        _with_originals(
            pages_df.select(page_id_col, url_col, html_col), min_revisit_bytes
        )
        .sortWithinPartitions("record_id")
        .withColumn("part", F.spark_partition_id())
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = get_arrow_filesystem(output_uri)
        rows = (
            row
            for batch in batches
            for start in range(0, len(batch), 256)
            for row in batch.slice(start, 256).to_pylist()
        )
        for archive_index, first_row in enumerate(rows):
            filename = f"part-{first_row['part']:06d}-{archive_index:04d}.warc.gz"
            temp_path = f"{root}/_{uuid.uuid4().hex}.open"
            count = 0
            size = 0
            with filesystem.open_output_stream(
                temp_path, None, _BUFFER_BYTES
            ) as stream:
                for row in chain([first_row], rows):
                    size += stream.write(
                        _encode_gzip_member(row, warc_date, compression_level)
                    )
                    count += 1
                    if size >= archive_bytes:
                        break
            filesystem.move(temp_path, f"{root}/{filename}")
            manifest_row = {
                "archive": f"{output_uri}/{filename}",
                "records": count,
                "bytes": size,
            }
            yield pa.RecordBatch.from_pylist([manifest_row])

    return materialize(
        records_df.mapInArrow(
            write_partition, "archive string, records long, bytes long"
        )
    )


def read_archives(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read the `.warc.gz` files under `path` into a DataFrame with one row per record.

    Each archive is read sequentially by a single task. Rows contain `archive`, `offset`, the header
    columns `record_id`, `record_type`, `date`, `url`, `page_id`, `refers_to` and `declared_digest`,
    and `payload`, which is null for revisits.

    `problem` is null if the framing and digests are valid, and otherwise holds the error code from
    `read_records`. With `strict`, an invalid record fails the job instead. An empty archive or
    directory produces no rows.
    """
    add_library_to_worker_path(spark)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))
    files_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive_uri in (uri for batch in batches for uri in batch[0].to_pylist()):
            filesystem, file_path = get_arrow_filesystem(archive_uri)
            with io.BufferedReader(
                filesystem.open_input_file(file_path), _BUFFER_BYTES
            ) as stream:
                for offset, headers, payload, problem in read_records(stream):
                    if strict and problem:
                        raise ValueError(f"{problem} at byte {offset} of {archive_uri}")
                    header_values = map(headers.get, _HEADER_COLUMNS.values())
                    rows.append((archive_uri, offset, *header_values, payload, problem))
                    buffered_bytes += _ROW_BYTES + len(payload or b"")
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema=schema)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    return files_df.select("path").mapInArrow(read_partition, _RECORD_SCHEMA)


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct holding `columns` from the response that each revisit refers to.

    The struct is null for non-revisit records and for revisits whose response is not in the input.
    """
    enable_skew_join_optimization(records_df.sparkSession)
    join_key = unique_column_name(records_df, "original_id")
    referenced_ids_df = records_df.selectExpr("refers_to AS record_id").distinct()
    originals_df = (
        records_df.where("record_type = 'response'")
        .join(referenced_ids_df, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias(join_key))
        .agg(F.min(F.struct(*columns)).alias("original"))
    )
    # Non-revisit records join on their own ID to avoid skew from null keys in a single partition.
    keyed_df = records_df.drop("original").withColumn(
        join_key, F.coalesce("refers_to", "record_id")
    )
    resolved_df = join_aggregate(keyed_df, originals_df, [join_key], "left").drop(
        join_key
    )
    return resolved_df.withColumn(
        "original", F.expr("IF(record_type = 'revisit', original, NULL)")
    )


def _with_originals(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Compute each page's record ID, payload and digest, and the `original` it revisits, if any."""
    enable_skew_join_optimization(pages_df.sparkSession)
    page_hash = F.md5(F.to_json(F.struct("page_id", "url", "digest")))
    record_id = F.regexp_replace(
        page_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    records_df = (
        pages_df.toDF("page_id", "url", "html")
        .selectExpr(
            "page_id",
            "make_valid_utf8(url) AS url",
            "coalesce(CAST(html AS binary), X'') AS payload",
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("record_id", record_id)
    )
    first_page = F.min(
        F.struct(F.isnull("page_id").alias("unnamed"), "page_id", "record_id", "url")
    )
    originals_df = materialize(
        records_df.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(first_page.alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )
    return records_df.join(originals_df, "digest", "left").withColumns(
        {
            "page_id": F.col("page_id").cast("string"),
            "original": F.expr("IF(original.record_id != record_id, original, NULL)"),
        }
    )


def _encode_gzip_member(page: dict, warc_date: str, compression_level: int) -> bytes:
    payload = page["payload"]
    original = page["original"]
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": warc_date,
        "WARC-Target-URI": _escape_header_value(page["url"]),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": _escape_header_value(page["page_id"]),
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": _escape_header_value(original["url"]),
            "WARC-Refers-To-Date": warc_date,
        }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    return encode_record(
        headers, http_headers if original else http_headers + payload, compression_level
    )


def _escape_header_value(value: str | None) -> str | None:
    return value and _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), value)


def _create_directory(spark: SparkSession, directory: str) -> str:
    """Create a directory and return its fully qualified URI, using Spark's Hadoop configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    filesystem.mkdirs(path)
    return filesystem.resolvePath(path).toString()
