"""Filter out documents whose character or common-word distributions diverge from natural language.

Each document gets two histograms: character classes and a language's most frequent words. Both are
compared with reference distributions by Jensen-Shannon distance. Everything is computed per row
with built-in functions, so there is no shuffle and no result depends on another document.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.llm.columns import (
    WORD,
    bind,
    text_or_empty,
    total,
    with_struct_fields,
    with_column_evaluated_once,
    words,
)

CHARACTER_CLASSES = ("space", "lower", "upper", "digit", "punctuation", "symbol")

# Letters in caseless scripts count as lowercase.
_LOWER_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+"
_UPPER_PATTERN = r"[\p{Lu}\p{Lt}]"
_DIGIT_PATTERN = r"\p{N}"
_PUNCTUATION_PATTERN = r"[.,;:!?'\"()\p{Pd}\p{Pi}\p{Pf}¡¿„…、。，！？]"
_LETTERS_PATTERN = r"[\p{L}\p{M}]+"


@dataclass(frozen=True)
class LanguageReference:
    """Relative frequencies of `CHARACTER_CLASSES` and common words in a language."""

    class_shares: Sequence[float]
    word_shares: Mapping[str, float]


def _build_prose_reference(common_words: str) -> LanguageReference:
    """Build a reference for Latin-script prose, with word frequencies following Zipf's law."""
    ranked_words = enumerate(common_words.split(), start=1)
    return LanguageReference(
        class_shares=(0.16, 0.78, 0.024, 0.01, 0.025, 0.001),
        word_shares={word: 0.06 / rank**0.85 for rank, word in ranked_words},
    )


# The 16 most frequent words in each language, in descending order of frequency.
REFERENCES = {
    "de": _build_prose_reference(
        "der die und in den von zu das mit sich des auf für ist im dem"
    ),
    "en": _build_prose_reference(
        "the of and to a in is that it for was on with as be by"
    ),
    "es": _build_prose_reference(
        "de la que el en y a los del se las por un con no una"
    ),
    "fr": _build_prose_reference(
        "de la le et les des en un du une que est pour qui dans au"
    ),
}


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Distances range from 0 (identical distributions) to 1.

    `min_words` and `max_repeat_percent` are the base rules. `min_words` also excludes texts too
    short for reliable histograms. For longer texts, the word distance is still corrected for the
    sampling noise expected at that length. A text is divergent if either distance exceeds its own
    threshold, or if both exceed `max_joint_distance`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_class_distance: float = 0.3
    max_word_distance: float = 0.3
    max_joint_distance: float = 0.17


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: Mapping[str, LanguageReference] = REFERENCES,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Add text statistics, distances to the nearest reference, and the filter result to each row.

    - `n_words`, `word_chars` and `n_symbols` (the number of characters in `#*$%&|<>`).
    - `n_dup_lines`: the number of lines that contain a word and duplicate an earlier line.
    - `n_repeat_words`: the number of words covered by a word trigram that occurs more than once.
    - `class_distance` and `word_distance`.
    - `base_failed`, `kept`, and `rejection` (null, too_short, repetitive or divergent).

    Null text is treated as empty: counts are 0, distances are null, and it is rejected as too
    short. The nearest reference is used, so a mislabelled or null language is harmless. A language
    with no reference gets a null word distance and is checked on character classes instead.
    A distance equal to its threshold passes. Each row is evaluated independently on its full text,
    including duplicate rows. Empty input returns an empty DataFrame.
    """
    text_col = text_or_empty(text)
    has_reference = F.isnull(lang) | F.col(lang).isin(*references)
    profile = bind(
        text_col,
        lambda content: bind(
            words(content), lambda tokens: _build_text_profile(content, tokens)
        ),
    )
    metrics = bind(profile, lambda p: _with_distances(p, references, has_reference))
    return with_struct_fields(docs, bind(metrics, lambda m: _with_verdict(m, rules)))


def filter_by_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass `assess_quality` with the given options, preserving the schema."""
    input_cols = (options.pop("text", "text"), options.pop("lang", "lang"))
    packed = docs.select(*input_cols, F.struct("*")).toDF("text", "lang", "row")
    return assess_quality(packed, **options).where("kept").select("row.*")


def fit_references(
    trusted_docs: DataFrame,
    languages: Sequence[str],
    num_common_words: int = 16,
    text: str = "text",
    lang: str = "lang",
) -> dict[str, LanguageReference]:
    """Fit reference distributions for the given languages from all trusted documents.

    Don't fit on the corpus being filtered, since mass-produced spam would skew the baseline.
    Languages with no words are omitted. Ties in word frequency are broken alphabetically.
    """
    texts = trusted_docs.select(
        F.col(lang).alias("lang"), text_or_empty(text).alias("text")
    )
    texts = with_column_evaluated_once(
        texts.where(F.col("lang").isin(*languages)), "words", words(F.col("text"))
    )
    texts = with_column_evaluated_once(
        texts, "classes", _count_character_classes(F.col("text"), F.col("words"))
    )
    class_totals = (F.sum(F.col("classes")[i]) for i in range(len(CHARACTER_CLASSES)))
    language_totals = texts.groupBy("lang").agg(
        F.array(*class_totals).alias("classes"), F.sum(F.size("words")).alias("n_words")
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top_words = (
        texts.select(
            "lang", F.explode(_extract_lowercase_words(F.col("text"))).alias("word")
        )
        .groupBy("lang", "word")
        .count()
        .withColumn("rank", F.row_number().over(frequency_window))
        .where(F.col("rank") <= num_common_words)
        .groupBy("lang")
        .agg(
            F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias(
                "common"
            )
        )
    )
    return {
        row.lang: LanguageReference(
            class_shares=tuple(count / sum(row.classes) for count in row.classes),
            word_shares={word: count / row.n_words for _, word, count in row.common},
        )
        for row in language_totals.join(top_words, "lang").collect()
    }


def jensen_shannon_distance(counts: Column, shares: Sequence[float]) -> Column:
    """Return the base-2 Jensen-Shannon distance to `shares`, or null if all counts are zero."""
    reference = F.lit([share / sum(shares) for share in shares])

    def kl_term_to_mixture(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    def compute_distance(histogram: Column, sample_size: Column) -> Column:
        observed = F.transform(histogram, lambda count: count / sample_size)
        terms = F.zip_with(
            observed,
            reference,
            lambda p, q: kl_term_to_mixture(p, q) + kl_term_to_mixture(q, p),
        )
        return F.when(sample_size > 0, F.sqrt(F.greatest(total(terms) / 2, F.lit(0.0))))

    return bind(
        counts, lambda hist: bind(total(hist), lambda n: compute_distance(hist, n))
    )


def _build_text_profile(text: Column, tokens: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = {
        "n_words": F.size(tokens),
        "word_chars": F.length(F.concat_ws("", tokens)),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": bind(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": _count_repeated_words(tokens),
    }
    return F.struct(
        *(count.cast("long").alias(name) for name, count in counts.items()),
        _count_character_classes(text, tokens).alias("classes"),
        _extract_lowercase_words(text).alias("folded"),
    )


def _count_repeated_words(tokens: Column) -> Column:
    """Count words in repeated trigrams. Sorting to find duplicates keeps this O(n log n)."""
    trigrams = F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 2, F.lit(0))),
        lambda word, i: F.struct(
            F.concat_ws(" ", word, tokens[i + 1], tokens[i + 2]).alias("text"),
            i.alias("start"),
        ),
    )

    def find_duplicate_starts(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, i: Column) -> Column:
            previous = F.get(sorted_trigrams, i - 1)
            following = F.get(sorted_trigrams, i + 1)
            return (trigram["text"] == previous["text"]) | (
                trigram["text"] == following["text"]
            )

        return F.sort_array(F.filter(sorted_trigrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(3))
        )
        return total(increments)

    return bind(
        bind(F.sort_array(trigrams), find_duplicate_starts), count_covered_words
    )


def _count_character_classes(text: Column, tokens: Column) -> Column:
    def build_histogram(non_space: Column, remainder: Column) -> Column:
        class_counts = [
            F.regexp_count(remainder, F.lit(pattern))
            for pattern in (_UPPER_PATTERN, _DIGIT_PATTERN, _PUNCTUATION_PATTERN)
        ]
        n_spaces = F.length(text) - F.length(non_space)
        n_lower = F.length(non_space) - F.length(remainder)
        return F.array(
            n_spaces, n_lower, *class_counts, F.length(remainder) - sum(class_counts)
        )

    # Most characters are whitespace or lowercase, so strip those before counting the other classes.
    return bind(
        F.concat_ws("", tokens),
        lambda non_space: bind(
            F.regexp_replace(non_space, _LOWER_PATTERN, ""),
            lambda r: build_histogram(non_space, r),
        ),
    )


def _extract_lowercase_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_LETTERS_PATTERN), 0)


def _with_distances(
    profile: Column, references: Mapping[str, LanguageReference], has_reference: Column
) -> Column:
    def append_other_bin(counts: Column) -> Column:
        return F.array_append(
            counts, F.greatest(profile["n_words"] - total(counts), F.lit(0.0))
        )

    def compute_word_distance(tokens: Column, shares: Mapping[str, float]) -> Column:
        word_counts = F.transform(
            F.lit(list(shares)),
            lambda word: F.size(tokens) - F.size(F.array_remove(tokens, word)),
        ).cast("array<double>")
        counts = bind(word_counts, append_other_bin)
        return jensen_shannon_distance(
            counts, [*shares.values(), max(1 - sum(shares.values()), 0.0)]
        )

    language_refs = references.values()
    vocabulary = sorted({word for ref in language_refs for word in ref.word_shares})
    class_shares = sorted({tuple(ref.class_shares) for ref in language_refs})
    class_distances = F.array(
        *(
            jensen_shannon_distance(profile["classes"], shares)
            for shares in class_shares
        )
    )
    word_distances = bind(
        F.filter(profile["folded"], lambda word: word.isin(vocabulary)),
        lambda tokens: F.array(
            *(compute_word_distance(tokens, ref.word_shares) for ref in language_refs)
        ),
    )
    return (
        profile.withField("class_distance", F.array_min(class_distances))
        .withField("word_distance", F.when(has_reference, F.array_min(word_distances)))
        .withField(
            "word_bins", F.lit(max(len(ref.word_shares) for ref in language_refs))
        )
        .dropFields("classes", "folded")
    )


def _with_verdict(metrics: Column, rules: QualityRules) -> Column:
    n_words = metrics["n_words"]
    class_distance = metrics["class_distance"]
    too_short = n_words < rules.min_words
    repetitive = 100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    # A sample of size n over k + 1 bins has an expected divergence of k / (8 n) nats from its source.
    sampling_bias = metrics["word_bins"] / (
        8 * math.log(2) * F.greatest(n_words, F.lit(1))
    )
    adjusted_word_distance = F.sqrt(
        F.greatest(metrics["word_distance"] ** 2 - sampling_bias, F.lit(0.0))
    )
    divergent = (
        (class_distance > rules.max_class_distance)
        | (adjusted_word_distance > rules.max_word_distance)
        | (F.least(class_distance, adjusted_word_distance) > rules.max_joint_distance)
    )
    rejection_reason = (
        F.when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(divergent, "divergent")
    )
    return (
        metrics.withField("base_failed", too_short | repetitive)
        .withField("kept", rejection_reason.isNull())
        .withField("rejection", rejection_reason)
        .dropFields("word_bins")
    )
