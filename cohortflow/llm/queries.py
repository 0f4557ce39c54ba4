"""Corpus operators with production parameters, exposed as `(spark, data_dir)` query functions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import (
    licenses,
    line_dedup,
    mixing,
    packing,
    pii,
    quality,
    simhash,
    toxicity,
    warc,
)
from cohortflow.storage import materialize, create_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels to evaluate accuracy."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    train_labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    return toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, train_labels)
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        F.size("clauses").alias("n_clauses"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    return build_piece_index(packing.pack_documents(read_documents(spark, data_dir)))


def build_piece_index(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Select each packed piece's position and the CRC-32 of its token ids, plus `extra_cols`."""
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ("doc_tokens", "sequence_id", "offset")
    return pieces.select(
        "doc_id", "start", "length", checksum, *position_cols, *extra_cols
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document PII counts by kind, a hash of entity spans, and all spans to sanitise."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    return pii.sanitise(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in pii.ENTITY_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.ENTITY_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.sha2("sanitised_text", 256).alias("sanitised_sha256"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines that appear in five or more sources."""
    cleaned = line_dedup.remove_boilerplate(read_documents(spark, data_dir))
    return cleaned.select("doc_id", "text", "n_lines", "n_removed_lines")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license family (or "unknown"), all confirmed families and notices."""
    docs = read_documents(spark, data_dir)
    return licenses.scan_licenses(docs, licenses.fit_license_model(docs)).select(
        "doc_id",
        "license",
        F.array_join("licenses", ",").alias("licenses"),
        F.to_json("notices").alias("notices"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count per document, cycling source weights through 5, 2 and 1."""
    docs = read_documents(spark, data_dir)
    mix_plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality filter result and underlying distances."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    verdict_cols = (
        "base_failed",
        "kept",
        "rejection",
        "class_distance",
        "word_distance",
    )
    assessed = quality.assess_quality(read_documents(spark, data_dir))
    return assessed.select("doc_id", *count_cols, *verdict_cols)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, read them back, and summarise each record and its full payload."""
    archive_dir = output_dir or create_scratch_dir(spark)
    warc.write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), archive_dir)
    records = materialize(
        warc.read_archives(spark, archive_dir, strict=True).selectExpr(
            "record_id",
            "record_type",
            "refers_to",
            "CAST(page_id AS long) AS page_id",
            "CAST(length(payload) AS long) AS payload_bytes",
            "sha2(payload, 256) AS payload_digest",
        )
    )
    return warc.resolve_revisits(
        records, "page_id", "payload_bytes", "payload_digest"
    ).selectExpr(
        "page_id",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "coalesce(payload_digest, original.payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )
