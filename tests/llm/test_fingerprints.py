import random

import pytest
import xxhash

from cohortflow.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    with_fingerprint,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    collect_sorted,
    with_conflicting_columns,
)


def compute_digests(text):
    paragraphs = {line.strip(" \t\x0b\x0c\r") for line in (text or "").split("\n")} - {
        ""
    }
    hashes = (xxhash.xxh64_digest(paragraph.encode(), 42) for paragraph in paragraphs)
    return {int.from_bytes(digest, signed=True) for digest in hashes}


def compute_expected_diff(old_text, new_text):
    before = compute_digests(old_text)
    after = compute_digests(new_text)
    similarity = len(before & after) / len(before | after) if before | after else 1.0
    return sorted(before - after), sorted(after - before), similarity


def make_paragraphs(numbers):
    return "\n".join(f"paragraph {number}" for number in numbers)


def create_pairs_df(spark, pairs):
    rows = [(doc_id, *pair) for doc_id, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "doc_id long, old string, new string").coalesce(
        2
    )


def test_compare_versions_returns_exact_paragraph_diff(spark):
    rng = random.Random(0)
    edge_texts = [text for _, text, *_ in EDGE_CASE_ROWS]
    pairs = [
        *zip(edge_texts, edge_texts),
        *zip(edge_texts, edge_texts[1:]),
        *(
            [make_paragraphs(rng.choices(range(n), k=n)) for _ in range(2)]
            for n in range(1, 300)
        ),
    ]
    docs = with_conflicting_columns(create_pairs_df(spark, pairs), "likeness", "_old")
    actual = collect_sorted(compare_versions(docs, "old", "new"))
    assert [(r.removed, r.added, r.likeness) for r in actual] == [
        compute_expected_diff(*p) for p in pairs
    ]
    assert {r["_old"] for r in actual} == {"mine"}


def test_cell_count_scales_with_diff_size_not_text_length(spark):
    long_text = make_paragraphs(range(20_000))
    pairs = [
        (long_text, make_paragraphs(range(2, 20_001))),
        (long_text, make_paragraphs(range(1000, 20_000))),
    ]
    small_diff, large_diff = collect_sorted(
        compare_versions(create_pairs_df(spark, pairs), "old", "new")
    )
    assert (small_diff.cells, len(small_diff.removed), len(small_diff.added)) == (
        24,
        2,
        1,
    )
    assert 1000 < large_diff.cells <= 4000 and len(large_diff.removed) == 1000


def test_small_diffs_are_decoded_from_stored_fingerprints(spark):
    similar_pair = make_paragraphs(range(500)), make_paragraphs(range(1, 502))
    pairs_df = create_pairs_df(
        spark,
        [similar_pair, (similar_pair[0], make_paragraphs(range(100))), similar_pair],
    )
    fingerprints_df = compare_versions(pairs_df, "old", "new").selectExpr(
        "doc_id",
        "IF(doc_id = 0, NULL, old_fingerprint) AS old",
        "new_fingerprint AS new",
    )
    actual = collect_sorted(compare_fingerprints(fingerprints_df, "old", "new"))
    null_diff = (None, None, None)
    assert [r[3:6] for r in actual] == [
        null_diff,
        null_diff,
        compute_expected_diff(*similar_pair),
    ]


def test_fingerprints_match_iff_paragraph_sets_match(spark):
    actual = with_fingerprint(
        with_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS), "fingerprint")
    ).collect()
    pairs = {(frozenset(compute_digests(r.text)), bytes(r.fingerprint)) for r in actual}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert dict(pairs)[frozenset()] == bytes(24 * 16)


def test_empty_input_returns_no_rows_and_invalid_cell_count_raises(spark):
    assert compare_versions(create_pairs_df(spark, []), "old", "new").isEmpty()
    with pytest.raises(ValueError, match="multiple of 3"):
        with_fingerprint(create_docs_df(spark, []), cells=10)
