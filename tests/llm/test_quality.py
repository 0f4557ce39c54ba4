import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import queries
from cohortflow.llm.quality import (
    assess_quality,
    fit_references,
    jensen_shannon_distance,
    filter_by_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORD,
    create_docs_df,
    collect_sorted,
    generate_text,
    row,
    read_table_rows,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_formatted_plan

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_metrics(text):
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def test_base_metrics_match_brute_force_on_edge_cases(spark):
    unique_words = [f"w{i}" for i in range(60)]
    edge_texts = [
        "a a a",
        "a a a a",
        "x\n x\nx\n\n\n<#>\n \n \nx",
        " ".join(unique_words[:49]),
        " ".join(unique_words[:50]),
        " ".join(unique_words[:45] + unique_words[:15]),
        " ".join(unique_words[:44] + unique_words[:15]),
        "spam and eggs " * 30_000,
    ]
    rows = [*EDGE_CASE_ROWS, *(row(100 + i, text) for i, text in enumerate(edge_texts))]
    assessed_df = assess_quality(
        with_conflicting_columns(create_docs_df(spark, rows), "kept", "n_words")
    )
    expected = [
        (doc_id, "mine", *compute_base_metrics(text)) for doc_id, text, *_ in rows
    ]
    assert_same_rows(
        assessed_df.select("doc_id", "_fields", *BASE_METRIC_COLUMNS), expected
    )


def test_query_matches_brute_force_and_labels(spark, sample_dir):
    verdicts = {
        r.doc_id: r for r in queries.quality_verdicts(spark, sample_dir).collect()
    }
    for doc_id, text, *_ in read_table_rows(sample_dir):
        assert tuple(
            verdicts[doc_id][name] for name in BASE_METRIC_COLUMNS
        ) == compute_base_metrics(text)
    label_matches = [
        verdicts[doc_id].kept == bool(quality_label)
        for doc_id, quality_label, _ in read_table_rows(sample_dir, "labels")
        if not verdicts[doc_id].base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)
    assert not any(
        verdict.kept and verdict.base_failed for verdict in verdicts.values()
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    distance_to_uniform = math.sqrt(
        (math.log2(4 / 3) + 0.5 * math.log2(2 / 3) + 0.5) / 2
    )
    cases = [
        ([3, 1], [0.75, 0.25]),
        ([5, 0], [0, 1]),
        ([2, 0], [0.5, 0.5]),
        ([0, 0], [0.5, 0.5]),
    ]
    distances_df = spark.range(1).select(
        *(jensen_shannon_distance(F.lit(counts), probs) for counts, probs in cases)
    )
    assert list(distances_df.first()) == [
        0,
        1,
        pytest.approx(distance_to_uniform),
        None,
    ]


def test_rejects_low_quality_text_as_divergent_and_accepts_prose(spark):
    prose = generate_text(1, 300)
    keywords = " ".join(word for word in prose.split() if len(word) > 5)
    low_quality_texts = [
        prose.upper(),
        prose.replace(" ", "### "),
        keywords,
        " ".join(map(str, range(200))),
    ]
    actual = collect_sorted(assess_quality(texts(spark, prose, *low_quality_texts)))
    assert [r.rejection for r in actual] == [
        None,
        *["divergent"] * len(low_quality_texts),
    ]


def test_references_can_be_fitted_for_another_language(spark):
    def make_foreign_text(seed):
        return " ".join("q" + word for word in generate_text(seed, 300).lower().split())

    docs = create_docs_df(
        spark, [row(seed, make_foreign_text(seed), lang="xx") for seed in range(5)]
    )
    assert {(r.kept, r.word_distance) for r in assess_quality(docs).collect()} == {
        (True, None)
    }
    references = fit_references(docs, ["xx", "absent"])
    assert list(references) == ["xx"]
    assert next(iter(references["xx"].word_shares)) == "qthe"
    mixed_df = create_docs_df(
        spark,
        [
            row(0, make_foreign_text(9), lang="xx"),
            row(1, generate_text(9, 300), lang="xx"),
        ],
    )
    assert [
        r.kept for r in collect_sorted(assess_quality(mixed_df, references=references))
    ] == [True, False]


def test_filter_returns_rows_unchanged_without_shuffle_or_python_udfs(spark):
    docs = with_conflicting_columns(create_docs_df(spark, EDGE_CASE_ROWS), "kept")
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id", "kept"),
        [(i, "mine") for i in (None, 7, 7, 7, 8, -9)],
    )
    assert not any(
        node in get_formatted_plan(filtered_df) for node in ("Exchange", "EvalPython")
    )


def test_empty_input_returns_no_rows(spark):
    assert assess_quality(create_docs_df(spark, [])).isEmpty()
