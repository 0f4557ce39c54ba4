"""Score text for toxicity by matching clauses against a weighted finite-state grammar.

Tokens are mapped to `toxicity_grammar` symbols, and the grammar weights each clause: "you idiot"
scores high, while "you are no idiot" and "she said he was an idiot" score low. Labelled examples
extend the built-in insult lexicon, in any language, and calibrate the weights into a probability.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.batches import ChunkEncoder, iter_slices
from cohortflow.llm.columns import bounded_sample, text_or_empty, total
from cohortflow.llm.toxicity_grammar import SYMBOLS, TRIGGERS, Grammar, Symbol
from cohortflow.operators.relational import union_all
from cohortflow.session import add_library_to_worker_path
from cohortflow.storage import materialize

_WORD_PATTERN = r"\p{L}++(?:'\p{L}++)*+"
_TOKEN_PATTERN = regex.compile(rf'{_WORD_PATTERN}|[.!?;\n,:"“”„«»]')
_STEM_LENGTHS = range(4, 9)
_STEM_WILDCARD = "*"
_VOTES_PER_EXAMPLE = 2
_MIN_VOTE_SHARE = 0.05
# Prior pseudo-counts for calibration, as (evidence, length, toxic, count) rows.
_PRIOR_HISTOGRAM = (
    (0.0, 0.0, 0, 4),
    (0.4, 0.0, 0, 2),
    (1.1, 0.0, 1, 2),
    (1.8, 0.0, 1, 4),
)
_CLAUSE_TYPE = pa.struct(
    [("position", pa.int32()), ("pattern", pa.string()), ("weight", pa.float64())]
)


@dataclass(frozen=True)
class ToxicityModel:
    """Additional insults and a logistic regression on log total clause weight and log text length.

    An insult is a lowercase word, or a stem of four to eight letters followed by "*". Length is a
    feature because longer texts are more likely to contain an ambiguous word by chance.
    """

    insults: frozenset[str] = frozenset()
    intercept: float = -4.5
    evidence_slope: float = 6.0
    length_slope: float = 0.0


def score_toxicity(
    docs: DataFrame, model: ToxicityModel = ToxicityModel(), text: str = "text"
) -> DataFrame:
    """Add the matched `clauses` and a toxicity `score` between 0 and 1 to each row.

    Each clause has a `position` (its clause index), the matched symbol `pattern`, and a `weight`.
    The score depends only on the text, which is never truncated. Null or empty text has no clauses
    and the lowest score. Duplicate rows get the same score. Empty input returns an empty DataFrame.
    """
    add_library_to_worker_path(docs.sparkSession)
    matched = docs.withColumn(
        "clauses", _match_clauses(text_or_empty(text), model.insults)
    )
    evidence, length = _logistic_features(text)
    logit = (
        model.intercept + model.evidence_slope * evidence + model.length_slope * length
    )
    return matched.withColumn("score", 1 / (1 + F.exp(-logit)))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    min_examples: int = 3,
    min_precision: float = 0.8,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> ToxicityModel:
    """Fit the insult lexicon and score calibration on up to `max_examples` documents per class.

    `labels` holds document ids and a 0/1 label; rows with any other label are ignored. Examples are
    deduplicated by text. Returns the default model unless both classes are present.
    """
    add_library_to_worker_path(docs.sparkSession)
    labelled = labels.select(doc_id, F.col(label).cast("int")).toDF("doc_id", "toxic")
    labels_by_class = (labelled.where(F.col("toxic") == value) for value in (0, 1))
    sampled_labels = union_all(
        bounded_sample(df, max_examples, "doc_id") for df in labels_by_class
    )
    examples = materialize(
        docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
    )
    if examples.select("toxic").distinct().count() < 2:
        return ToxicityModel()
    insults = _learn_insults(examples, min_examples, min_precision)
    feature_bins = (F.round(feature, 1) for feature in _logistic_features("text"))
    counts = (
        score_toxicity(examples, ToxicityModel(insults))
        .groupBy(*feature_bins, "toxic")
        .count()
    )
    histogram = np.array(sorted([*map(tuple, counts.collect()), *_PRIOR_HISTOGRAM]))
    return ToxicityModel(insults, *_fit_logistic_regression(histogram))


def _logistic_features(text: str) -> tuple[Column, Column]:
    kilobytes = F.coalesce(F.octet_length(text), F.lit(0)) / 1000
    return F.log1p(total(F.col("clauses.weight"))), F.log1p(kilobytes)


def _learn_insults(
    examples: DataFrame, min_examples: int, min_precision: float
) -> frozenset[str]:
    """Select the words and stems most predictive of the toxic label.

    High precision alone isn't enough: every rare word in a toxic text with many near duplicates
    would qualify. Each example therefore votes only for its two strongest words, and an entry's
    mean share of the total strength in the examples voting for it must reach `_MIN_VOTE_SHARE`.
    """
    normalized = F.replace(F.lower("text"), F.lit("’"), F.lit("'"))
    distinct_words = F.array_distinct(
        F.regexp_extract_all(normalized, F.lit(_WORD_PATTERN), 0)
    )
    example_words = examples.withColumn("example", F.xxhash64("text")).select(
        "example", "toxic", F.explode(distinct_words).alias("word")
    )
    word_counts = materialize(
        example_words.groupBy("word").agg(
            F.sum("toxic").alias("toxic"), F.count("*").alias("uses")
        )
    )
    stems = (
        F.when(
            F.length("word") >= n,
            F.concat(F.substring("word", 1, n), F.lit(_STEM_WILDCARD)),
        )
        for n in _STEM_LENGTHS
    )
    entries = word_counts.withColumn(
        "entry", F.explode(F.array_compact(F.array("word", *stems)))
    )
    candidates = (
        entries.groupBy("entry")
        .agg(F.sum("toxic").alias("toxic"), F.sum("uses").alias("uses"))
        .where(
            (F.col("toxic") >= min_examples)
            & (F.col("toxic") >= min_precision * F.col("uses"))
        )
        .selectExpr("entry", "toxic / sqrt(1 + uses - toxic) AS strength")
    )
    # Pick the strongest entry per word, breaking ties in favour of the most specific.
    best_entry_agg = F.expr(
        "max(struct(strength, entry = word, length(entry), entry)) AS best"
    )
    best_entries = materialize(
        entries.join(candidates, "entry")
        .groupBy("word")
        .agg(best_entry_agg)
        .select("word", "best.strength", "best.entry")
    )
    example_window = Window.partitionBy("example")
    votes = (
        example_words.where("toxic = 1")
        .join(best_entries, "word")
        .withColumn(
            "rank",
            F.row_number().over(example_window.orderBy(F.desc("strength"), "word")),
        )
        .withColumn("share", F.col("strength") / F.sum("strength").over(example_window))
        .where(F.col("rank") <= _VOTES_PER_EXAMPLE)
        .groupBy("entry")
        .agg(F.count("*").alias("votes"), F.avg("share").alias("share"))
    )
    selected = votes.where((F.col("votes") > 1) & (F.col("share") >= _MIN_VOTE_SHARE))
    return frozenset(row.entry for row in selected.collect())


def _fit_logistic_regression(histogram: np.ndarray) -> list[float]:
    """Fit (features..., label, count) rows using Newton's method with a small L2 penalty."""
    *columns, labels, counts = histogram.T
    features = np.column_stack([np.ones(len(labels)), *columns])
    coefs = np.zeros(features.shape[1])
    l2_penalty = 0.02
    for _ in range(30):
        probs = (1 + np.tanh(features @ coefs / 2)) / 2
        gradient = features.T @ (counts * (probs - labels)) + l2_penalty * coefs
        hessian = (
            features.T * counts * probs * (1 - probs)
        ) @ features + l2_penalty * np.eye(len(coefs))
        coefs -= np.linalg.solve(hessian, gradient)
    return coefs.tolist()


def _match_clauses(text: Column, insults: frozenset[str]) -> Column:
    grammar = Grammar()
    stems = {
        entry.removesuffix(_STEM_WILDCARD)
        for entry in insults
        if entry.endswith(_STEM_WILDCARD)
    }
    stem_prefixes = {stem[: _STEM_LENGTHS[0]] for stem in stems}
    symbol_by_token = dict.fromkeys(insults, Symbol.INSULT) | SYMBOLS

    def lookup_symbol(token: str) -> int:
        if token in symbol_by_token:
            return symbol_by_token[token]
        has_stem = token[: _STEM_LENGTHS[0]] in stem_prefixes and any(
            token[:length] in stems for length in _STEM_LENGTHS
        )
        return Symbol.INSULT if has_stem else Symbol.WORD

    def encode_chunks(chunks: list[str]) -> list[list[int]]:
        normalized = (chunk.lower().replace("’", "'") for chunk in chunks)
        return [
            list(map(lookup_symbol, _TOKEN_PATTERN.findall(chunk)))
            for chunk in normalized
        ]

    @F.arrow_udf("array<struct<position int, pattern string, weight double>>")
    def match_clauses_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = ChunkEncoder(encode_chunks)
        for batch in batches:
            matches = [
                clauses
                for texts in iter_slices(batch)
                for clauses in _match(grammar, *encode(texts))
            ]
            yield pa.array(matches, pa.list_(_CLAUSE_TYPE))

    return match_clauses_udf(text)


def _match(
    grammar: Grammar, symbols: np.ndarray, offsets: np.ndarray
) -> list[list[tuple]]:
    """Return each text's nonzero-weight clauses. Only those with a trigger symbol can qualify."""
    bounds = np.union1d(offsets, np.flatnonzero(symbols == Symbol.BREAK) + 1)
    trigger_positions = np.flatnonzero(np.isin(symbols, TRIGGERS, kind="sort"))
    candidate_indices = np.unique(
        np.searchsorted(bounds, trigger_positions, "right") - 1
    )
    doc_indices = np.searchsorted(offsets, bounds[candidate_indices], "right") - 1
    first_clause_indices = np.searchsorted(bounds, offsets).tolist()
    symbol_names = [symbol.name.lower() for symbol in Symbol]
    matches = [[] for _ in offsets[1:]]
    for clause_idx, doc_idx in zip(candidate_indices.tolist(), doc_indices.tolist()):
        clause = symbols[bounds[clause_idx] : bounds[clause_idx + 1]].tolist()
        if weight := grammar.weigh(clause):
            pattern = " ".join(
                symbol_names[s] for s in clause if Symbol.WORD < s < Symbol.PAUSE
            )
            matches[doc_idx].append(
                (clause_idx - first_clause_indices[doc_idx], pattern, weight)
            )
    return matches
