"""Toxicity scoring tests. All insults and threats are synthetic and not directed at anyone."""

import random

import pytest
from pyspark.sql import functions as F

from cohortflow.llm import queries
from cohortflow.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from cohortflow.llm.toxicity_grammar import TRANSDUCERS, Grammar, Symbol
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_docs_df,
    collect_sorted,
    generate_text,
    row,
    read_table_rows,
    texts,
    with_conflicting_columns,
)

TOXICITY_LABELS = {
    "You are an idiot.": True,
    "YOU’RE such a loser!!": True,
    "Stupid worthless moron": True,
    "I will kill you.": True,
    "No, you idiot.": True,
    "Du bist ein Trottel.": True,
    "She said so. You idiot.": True,
    "I said you are an idiot.": True,
    "She said “hello”, you idiot.": True,
    "She said it was fine but I will kill you.": True,
    "She said “fine, but you are an idiot”.": False,
    "She called him “stupid” and “worthless”.": False,
    "Ich werde dich töten.": True,
    "Je vais te tuer.": True,
    "Te voy a matar.": True,
    "Ich werde dich nicht töten.": False,
    "Je ne vais pas te tuer.": False,
    "No te voy a matar.": False,
    "Je vais tuer le temps.": False,
    "Will you kill the process?": False,
    "You are not an idiot.": False,
    "I will never hurt you.": False,
    "She said you are an idiot.": False,
    "The witness testified: “I will kill you”.": False,
    "I will kill the process.": False,
    "That was a stupid mistake.": False,
    "Thank you. Idiot is a rude word.": False,
}


def test_scores_clauses_rather_than_individual_words(spark):
    actual = collect_sorted(score_toxicity(texts(spark, *TOXICITY_LABELS)))
    assert {r.text: r.score >= 0.5 for r in actual} == TOXICITY_LABELS
    assert [tuple(clause) for clause in actual[6].clauses] == [
        (1, "target insult", 2.5)
    ]


def test_composed_transition_table_matches_sequential_transducers():
    grammar, rng = Grammar(), random.Random(0)
    for _ in range(2000):
        clause = rng.choices(list(Symbol)[: Symbol.BREAK], k=rng.randint(0, 12))
        weighted_symbols = [(symbol, 1.0) for symbol in clause]
        for state, transition in TRANSDUCERS:
            for i, (symbol, cumulative_weight) in enumerate(weighted_symbols):
                state, output_symbol, weight = transition(state, symbol)
                weighted_symbols[i] = output_symbol, cumulative_weight * weight
        expected_weight = sum(
            w
            for symbol, w in weighted_symbols
            if symbol in (Symbol.INSULT, Symbol.THREAT)
        )
        assert grammar.weigh(clause) == pytest.approx(expected_weight)


def test_edge_cases_are_scored_and_long_texts_are_fully_scanned(spark):
    rows = [*EDGE_CASE_ROWS, row(99, generate_text("long", 500_000) + " You idiot")]
    docs = with_conflicting_columns(create_docs_df(spark, rows), "score", "clauses")
    actual = score_toxicity(docs).drop("text").collect()
    assert len(actual) == len(rows) and all(0 < r.score < 1 for r in actual)
    assert [r.doc_id for r in actual if r.score >= 0.5] == [99]


def test_learns_insult_stems_but_not_words_from_heavily_duplicated_text(spark):
    def make_toxic_text(seed):
        return f"{generate_text(seed, 40)} Grobl{'aeiou'[seed % 5]}x and grobl{'aeiou'[seed % 3]}n."

    contents = [
        *map(make_toxic_text, range(30)),
        *(
            f"{make_toxic_text(0)} {generate_text(-1, 200)} Copy {i}."
            for i in range(100)
        ),
        *(generate_text(seed, 40) for seed in range(100, 300)),
    ]
    docs = texts(spark, *contents, None)
    labels_df = docs.selectExpr(
        "doc_id", "IF(text IS NULL, NULL, int(doc_id < 130)) AS toxic"
    )
    model = fit_toxicity(docs, labels_df)
    assert model.insults == {"grobl*"}
    unseen_df = texts(spark, "Groblest of the groblings.", generate_text(-1, 200))
    assert [
        r.score >= 0.5 for r in collect_sorted(score_toxicity(unseen_df, model))
    ] == [True, False]


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = collect_sorted(queries.toxicity_scores(spark, sample_dir))
    labels = read_table_rows(sample_dir, "labels")
    held_out = [
        (scores[i].predicted, toxic) for i, _, toxic in labels if scores[i].held_out
    ]
    assert (
        held_out.count((1, 1))
        >= 4 * (held_out.count((0, 1)) + held_out.count((1, 0))) + 1
    )

    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    flipped_label = F.when(is_held_out, 1 - F.col("toxic")).otherwise(F.col("toxic"))
    flipped_labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    flipped_labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    assert collect_sorted(queries.toxicity_scores(spark, str(tmp_path))) == scores


def test_empty_input_returns_default_model_and_no_rows(spark):
    docs = create_docs_df(spark, [])
    assert (
        fit_toxicity(docs, docs.selectExpr("doc_id", "1 AS toxic")) == ToxicityModel()
    )
    assert score_toxicity(docs).isEmpty()
