"""Pipeline that transforms raw documents into packed training sequences.

Each stage consumes the full output of the previous one. Results are checkpointed as Parquet under
`spark.checkpoint.dir` and read back, so no stage is recomputed, even if executors are lost.
Stages preserve extra columns and inherit null and duplicate handling from their operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.llm import line_dedup, mixing, packing, quality, simhash
from cohortflow.llm.columns import WORD
from cohortflow.llm.queries import SOURCE_WEIGHTS, build_piece_index, read_documents
from cohortflow.storage import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive or non-prose documents. Null text counts as too short."""
    return quality.filter_by_quality(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, drop documents this empties, and update `n_chars`.

    Each such line is kept in its first document; otherwise a widely copied article would be
    removed entirely.
    """
    metadata_cols = [name for name in docs.columns if name != "text"]
    nested_df = docs.select(
        "doc_id", "text", "source", F.struct(*metadata_cols).alias("row")
    )
    return (
        line_dedup.remove_boilerplate(nested_df, keep_first=True)
        .where((F.col("n_removed_lines") == 0) | F.col("text").rlike(WORD))
        .select("text", "row.*")
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*docs.columns)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their ID."""
    return mixing.mix_sources(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row into sequences of 1,024 tokens. Each piece includes its token IDs."""
    return build_piece_index(packing.pack_documents(docs), "row_id", "ids")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the `documents` table in `sf_dir` and return the packed pieces."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
