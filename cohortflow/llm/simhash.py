"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Two fingerprints within distance 2k share a variant within distance k of both. Each fingerprint is
therefore exploded into its Hamming ball of half the maximum distance, and a single shuffle on the
variant co-locates all neighbours. Fingerprints are deduplicated first, so the number of rows per
variant is bounded by the size of the ball (65 by default), regardless of data skew.
"""

from itertools import batched, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.columns import document_key, unique_column_name
from cohortflow.llm.components import connected_components
from cohortflow.operators.relational import join_aggregate
from cohortflow.session import add_library_to_worker_path, enable_skew_join_optimization
from cohortflow.storage import materialize

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for each input row.

    Fingerprints are linked if they differ in at most `max_distance` bits. The component id is the
    smallest document id in the connected component, including the document's own.

    Null or blank text has fingerprint 0, which is linked like any other. Text is never truncated.
    Null ids are ignored when choosing the component id, so it is null only if all ids in the group
    are null. Duplicate rows get identical results. Empty input returns an empty DataFrame.
    """
    members = _assign_components(docs, shingle_words, max_distance, doc_id, text)
    component_ids = members.groupBy("root").agg(
        F.min("document.id").alias("component_id")
    )
    labelled = join_aggregate(members, component_ids, ["root"])
    return labelled.selectExpr("document.id AS doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, preserving the schema.

    The row with the smallest id is kept (nulls last). Ties are broken by a hash of the text, and
    exact duplicates are reduced to one row.
    """
    key_col = unique_column_name(docs, "document")
    row_num_col = unique_column_name(docs, "copy")
    members = _assign_components(docs, shingle_words, max_distance, doc_id, text)
    canonical_keys = members.groupBy("root").agg(F.min("document").alias(key_col))
    canonical_docs = docs.withColumn(key_col, document_key(doc_id, text)).join(
        canonical_keys, key_col, "left_semi"
    )
    numbered = canonical_docs.withColumn(
        row_num_col, F.row_number().over(Window.partitionBy(key_col).orderBy(key_col))
    )
    return numbered.where(F.col(row_num_col) == 1).drop(key_col, row_num_col)


def find_near_duplicate_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified (`fingerprint`, `hub`) edges with the same components as all-pairs matching.

    Fingerprints sharing a variant are paired only with the hub, the one closest to that variant.
    Any two within `max_distance` share a midpoint variant whose hub is within range of both.
    """
    flip_mask = F.explode(F.lit(_hamming_ball_masks((max_distance + 1) // 2))).alias(
        "flip"
    )
    variants = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(
            int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        .select("fingerprint", flip_mask)
        .selectExpr("fingerprint", "fingerprint ^ flip AS variant")
    )
    distance_window = (
        Window.partitionBy("variant")
        .orderBy(F.expr("bit_count(fingerprint ^ variant)"), "fingerprint")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        variants.select(
            "fingerprint", F.first("fingerprint").over(distance_window).alias("hub")
        )
        .where(F.expr("bit_count(fingerprint ^ hub)").between(1, max_distance))
        .distinct()
    )


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as the strict bitwise majority of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle counts. Text with fewer
    than `shingle_words` words forms a single shingle, and text with no words hashes to 0.
    """

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprint(value.as_py() or b"", shingle_words) for value in texts
        ]
        return pa.array(fingerprints, pa.int64())

    return fingerprint_udf(F.coalesce(text).cast("binary"))


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, zip(*shifted)), repeat(_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for batch in batched(hashes, _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(np.frombuffer(b"".join(batch), np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all 64-bit masks with at most `radius` bits set."""
    bit_positions = (
        bits for size in range(radius + 1) for bits in combinations(range(_BITS), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_positions], np.uint64
    ).view(np.int64)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, doc_id: str, text: str
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and its component's `root` fingerprint."""
    add_library_to_worker_path(docs.sparkSession)
    enable_skew_join_optimization(docs.sparkSession)
    fingerprints = materialize(
        docs.select(
            document_key(doc_id, text).alias("document"),
            simhash(text, shingle_words).alias("fingerprint"),
        )
    )
    roots = connected_components(
        find_near_duplicate_links(fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    members = fingerprints.join(roots, "fingerprint", "left")
    return members.withColumn("root", F.coalesce("root", "fingerprint"))
