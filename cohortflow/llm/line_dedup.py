"""Remove boilerplate: lines that appear on many distinct sites.

Raw line frequency is a poor signal, since a single site may repeat a line millions of times.
Instead, distinct sites per line hash are estimated with a HyperLogLog sketch. Each task builds
partial sketches that the aggregation merges, so even the most frequent line shuffles only one small
row per task. Lines whose estimate is within the error margin of the threshold are counted exactly.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.columns import (
    bind,
    document_key,
    probably_among,
    unique_column_name,
    stripped,
    with_struct_fields,
)
from cohortflow.session import enable_skew_join_optimization
from cohortflow.storage import materialize

_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    keep_first: bool = False,
    log2_registers: int = 12,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """Remove lines that appear on at least `min_sites` distinct sites.

    Keeps all rows and adds `n_lines` (the count before removal) and `n_removed_lines`. With
    `keep_first`, each such line is retained in the lowest-ID document that contains it, so one copy
    of a widely duplicated article is preserved.

    Lines are split on line feeds and matched exactly after trimming whitespace. Blank lines are
    always kept. Null text stays null and has zero lines. Null sites count as a single site, and
    null IDs sort last. Duplicate rows get identical results and do not affect site counts. Empty
    input produces empty output.
    """
    enable_skew_join_optimization(docs.sparkSession)
    occurrences_df = materialize(_get_line_occurrences(docs, doc_id, text, site))
    matches_df = occurrences_df.join(
        _find_frequent_lines(occurrences_df, min_sites, log2_registers), "line_hash"
    )
    if keep_first:
        matches_df = matches_df.where("document != first_document")
    join_key = unique_column_name(docs, "document")
    removals_col = unique_column_name(docs, "unwanted")
    removals_df = materialize(
        matches_df.groupBy(F.col("document").alias(join_key)).agg(
            F.collect_set("position").alias(removals_col)
        )
    )
    joined_df = docs.withColumn(join_key, document_key(doc_id, text)).join(
        removals_df, join_key, "left"
    )

    def remove_lines(lines: Column) -> Column:
        kept_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), F.col(removals_col)
        )
        cleaned_text = F.array_join(
            F.transform(kept_positions, lambda position: lines[position]), "\n"
        )
        return F.struct(
            F.coalesce(cleaned_text, text).alias(text),
            F.coalesce(F.array_size(lines), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.array_size(removals_col), F.lit(0))
            .cast("long")
            .alias("n_removed_lines"),
        )

    return with_struct_fields(joined_df, bind(F.split(text, "\n"), remove_lines)).drop(
        join_key, removals_col
    )


def find_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = 5,
    log2_registers: int = 12,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
) -> DataFrame:
    """Return the lines that `remove_boilerplate` would remove, for review.

    The columns are `line_hash` (MD5), `sites` (distinct site count), `exact` (false if the count is
    an estimate) and `first_doc_id` (the first document containing the line).
    """
    occurrences_df = materialize(_get_line_occurrences(docs, doc_id, text, site))
    lines_df = _find_frequent_lines(occurrences_df, min_sites, log2_registers)
    return lines_df.selectExpr(
        "line_hash", "sites", "exact", "first_document.id AS first_doc_id"
    )


def _get_line_occurrences(
    docs: DataFrame, doc_id: str, text: str, site: str
) -> DataFrame:
    lines_df = docs.select(
        document_key(doc_id, text).alias("document"),
        F.xxhash64(site).alias("site"),
        F.transform(F.split(text, "\n"), stripped).alias("lines"),
    ).select("document", "site", F.posexplode_outer("lines").alias("position", "line"))
    hashed_df = lines_df.where("line != ''").withColumn(
        "line_hash", F.unhex(F.md5("line"))
    )
    return hashed_df.drop("line")


def _find_frequent_lines(
    occurrences_df: DataFrame, min_sites: int, log2_registers: int
) -> DataFrame:
    margin = max(
        1.0, min_sites * _STANDARD_ERRORS * 1.04 / math.sqrt(2**log2_registers)
    )
    estimates_df = materialize(
        occurrences_df.groupBy("line_hash")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", log2_registers)).alias(
                "sites"
            ),
            F.min("document").alias("first_document"),
        )
        .where(F.col("sites") >= min_sites - margin)
        .withColumn("exact", F.col("sites") <= min_sites + margin)
    )
    borderline_df = estimates_df.where("exact").drop("sites")
    # Aggregate before the join to avoid shuffling every occurrence of a frequent line.
    exact_counts_df = (
        probably_among(occurrences_df, borderline_df, "line_hash")
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
        .join(borderline_df, "line_hash")
    )
    return materialize(estimates_df.where("NOT exact").unionByName(exact_counts_df))
