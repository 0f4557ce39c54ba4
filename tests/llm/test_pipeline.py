from collections import Counter

import pytest

import corpus_pipeline
from cohortflow.storage import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD,
    create_docs_df,
    generate_text,
    row,
    with_conflicting_columns,
)
from tests.llm.test_packing import ids_of, check_sequence_lengths

FOOTER = "Subscribe to the newsletter."


@pytest.fixture(scope="module")
def outputs(spark):
    """Return the input followed by each stage's output, for a corpus that exercises every stage."""
    rows = [
        *(
            row(100 + i, f"{generate_text(i, 60 + i)}\n{FOOTER}", f"site{i % 6}")
            for i in range(120)
        ),
        *(row(300 + i, generate_text("syndicated"), f"site{i}") for i in range(6)),
        *(
            row(400 + i, generate_text("reposted", 2000) + " " * i, "site0")
            for i in range(3)
        ),
        row(500, generate_text("shouted").upper(), "site0"),
        *(edge_row for edge_row in EDGE_CASE_ROWS if edge_row[0] != 8),
    ]
    results = [
        with_conflicting_columns(
            create_docs_df(spark, rows), "kept", "n_lines", "fingerprint", "size", "ids"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    return results


def ids(docs):
    return Counter(r.doc_id for r in docs.select("doc_id").collect())


def test_intermediate_stages_preserve_input_columns(outputs):
    for docs in outputs[1:-1]:
        assert docs.dtypes == outputs[0].dtypes
        assert docs.where("kept != 'mine' OR n_chars != length(text)").isEmpty()


def test_each_filter_drops_only_expected_documents(outputs):
    input_ids, filtered_ids, trimmed_ids, deduplicated_ids = map(ids, outputs[:4])
    assert input_ids - filtered_ids == Counter([1, 2, 3, 4, 5, 6, None, 500])
    assert filtered_ids - trimmed_ids == Counter(range(301, 306))
    assert trimmed_ids - deduplicated_ids == Counter([7, 7, 401, 402])
    assert [r.doc_id for r in outputs[2].collect() if FOOTER in r.text] == [100]


def test_source_word_counts_are_proportional_to_weights(outputs):
    word_counts = Counter()
    for doc in outputs[4].collect():
        word_counts[doc.source] += len(WORD.findall(doc.text))
    assert word_counts["site1"] / word_counts["site3"] == pytest.approx(5, rel=0.02)
    assert word_counts["site2"] / word_counts["site3"] == pytest.approx(2, rel=0.02)


def test_packs_all_mixed_rows_including_repeats(outputs):
    packed_counts = Counter()
    expected_counts = Counter()
    for doc in outputs[4].collect():
        expected_counts[doc.doc_id] += len(ids_of(doc.text)) + 1
    pieces = outputs[5].collect()
    for piece in pieces:
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == expected_counts
    check_sequence_lengths(pieces, 1024)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_in_isolation(spark, name, stage):
    assert ids(stage(spark, create_docs_df(spark, EDGE_CASE_ROWS), ""))[8] > 0


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_docs_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
