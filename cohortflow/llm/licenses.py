"""Detect license notices with a trained paragraph classifier.

A multinomial logistic regression over sparse word unigrams and bigrams predicts each paragraph's
license family, or "unknown". It is trained on noisy copies of the templates inserted into corpus
paragraphs. Probabilities are calibrated on held-out examples, and low-confidence predictions are
treated as unknown. A prediction is confirmed only if the paragraph also contains most of the
n-grams of a template from that family.

A notice may span several lines or share a line with another notice. Passages that match most of a
template are therefore classified first and masked, and paragraphs are classified on what remains.
"""

import random
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.batches import ChunkEncoder, lengths_to_offsets, iter_slices
from cohortflow.llm.columns import bind, bounded_sample, text_or_empty
from cohortflow.llm.license_templates import HARD_NEGATIVES, TEMPLATES
from cohortflow.session import add_library_to_worker_path

UNKNOWN = "unknown"

_WORD_PATTERN = re.compile(r"[^\W_]+")
_BACKGROUND_CHARS = 1000
_NOTICE_TYPE = pa.struct(
    [
        ("paragraph", pa.int32()),
        ("family", pa.string()),
        ("probability", pa.float64()),
        ("template_share", pa.float64()),
    ]
)


def _tokenize(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.lower().replace("licenc", "licens"))


class NgramVocabulary:
    """Maps unigrams and bigrams to feature indices. Out-of-vocabulary n-grams are ignored."""

    def __init__(self, texts: Iterable[str]):
        tokenized = [_tokenize(text) for text in texts]
        vocabulary = sorted({token for tokens in tokenized for token in tokens})
        self._ids = {
            token: token_id for token_id, token in enumerate(vocabulary, start=1)
        }
        self._base = len(vocabulary) + 1
        bigrams = {
            self._ids[first] * self._base + self._ids[second]
            for tokens in tokenized
            for first, second in zip(tokens, tokens[1:])
        }
        self._keys = np.array([*self._ids.values(), *sorted(bigrams)])
        self._pairs = {
            key: index
            for index, key in enumerate(sorted(bigrams), start=len(vocabulary))
        }

    def __len__(self) -> int:
        return len(self._keys)

    def pair(self, first: int, second: int) -> int | None:
        """Return the bigram feature index for two token IDs, or None if out of vocabulary."""
        return self._pairs.get(first * self._base + second)

    def encoder(self) -> ChunkEncoder:
        get_id = self._ids.get
        return ChunkEncoder(
            lambda chunks: [[get_id(w, 0) for w in _tokenize(c)] for c in chunks]
        )

    def features(
        self, token_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each encoded text's distinct n-gram features, as a flat array and its offsets."""
        positions = np.flatnonzero(token_ids)
        text_indices = np.searchsorted(offsets, positions, "right") - 1
        known_ids = token_ids[positions].astype(np.int64)
        is_adjacent = (np.diff(positions) == 1) & (np.diff(text_indices) == 0)
        bigrams = (known_ids[:-1] * self._base + known_ids[1:])[is_adjacent]
        bigram_indices = np.searchsorted(self._keys, bigrams) % len(self)
        flat_indices = np.concatenate(
            [
                text_indices * len(self) + known_ids - 1,
                (text_indices[1:][is_adjacent] * len(self) + bigram_indices)[
                    self._keys[bigram_indices] == bigrams
                ],
            ]
        )
        flat_indices.sort()
        text_indices, features = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(self)
        )
        return features, np.searchsorted(text_indices, np.arange(len(offsets)))

    def feature_lists(self, texts: Sequence[str]) -> list[np.ndarray]:
        features, offsets = self.features(*self.encoder()(pa.array(texts, pa.string())))
        return [features[start:end] for start, end in zip(offsets, offsets[1:])]


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated weights per n-gram and class, and each class's templates. Class 0 is unknown."""

    space: NgramVocabulary
    classes: Sequence[str]
    weights: np.ndarray
    intercepts: np.ndarray
    templates: Sequence[Sequence[frozenset[int]]]

    def notices(
        self, features: np.ndarray, offsets: np.ndarray, min_probability: float
    ) -> Iterator[tuple[int, str, float, float]]:
        """Yield (index, family, probability, template share) for texts of a known family."""
        rows = np.flatnonzero(np.diff(offsets))
        logits = (
            np.add.reduceat(self.weights[features], offsets[rows]) + self.intercepts
        )
        class_probabilities = _softmax(logits)
        predictions = class_probabilities.argmax(axis=1)
        probabilities = class_probabilities.max(axis=1)
        for i in np.flatnonzero((predictions > 0) & (probabilities >= min_probability)):
            text_features = set(
                features[offsets[rows[i]] : offsets[rows[i] + 1]].tolist()
            )
            share = max(
                len(template & text_features) / len(template)
                for template in self.templates[predictions[i]]
            )
            yield int(rows[i]), self.classes[predictions[i]], float(
                probabilities[i]
            ), share

    def scan(
        self,
        token_ids: np.ndarray,
        offsets: np.ndarray,
        doc_offsets: np.ndarray,
        min_probability: float,
        min_share: float,
    ) -> list[tuple[int, str, float, float]]:
        """Return the sorted notices in encoded paragraphs, which `doc_offsets` groups by document."""
        token_ids, doc_token_offsets, notices, masked_paragraphs = (
            token_ids.copy(),
            offsets[doc_offsets],
            [],
            set(),
        )
        for doc_index, templates in self._templates_within(
            token_ids, doc_token_offsets, min_share
        ):
            doc_tokens = token_ids[
                doc_token_offsets[doc_index] : doc_token_offsets[doc_index + 1]
            ]
            for span, *notice in self._take_passages(
                doc_tokens, templates, min_probability, min_share
            ):
                first, last = (
                    np.searchsorted(
                        offsets, doc_token_offsets[doc_index] + span, "right"
                    )
                    - 1
                )
                notices.append((int(first), *notice))
                masked_paragraphs.update(range(first, last + 1))
        remaining = self.notices(
            *self.space.features(token_ids, offsets), min_probability
        )
        notices += [
            notice
            for notice in remaining
            if notice[0] not in masked_paragraphs or notice[3] >= min_share
        ]
        deduplicated = {
            notice[:2]: notice
            for notice in sorted(notices, key=lambda notice: notice[3])
        }
        return sorted(deduplicated.values())

    def _templates_within(
        self, token_ids: np.ndarray, doc_token_offsets: np.ndarray, min_share: float
    ) -> Iterator[tuple[int, list[tuple[str, frozenset[int]]]]]:
        """Yield (document index, candidate templates) for documents with any candidates.

        A candidate is a (family, template) pair that reaches `min_share` over the whole document.
        """
        labeled_templates = [
            (family, template)
            for family, templates in zip(self.classes, self.templates)
            for template in templates
        ]
        membership = np.zeros((len(self.space), len(labeled_templates)), bool)
        for column, (_, template) in enumerate(labeled_templates):
            membership[list(template), column] = True
        features, offsets = self.space.features(token_ids, doc_token_offsets)
        rows = np.flatnonzero(np.diff(offsets))
        match_counts = np.add.reduceat(
            membership[features], offsets[rows], dtype=np.int32
        )
        is_candidate = match_counts / membership.sum(axis=0) >= min_share
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            yield int(rows[i]), [
                labeled_templates[column] for column in np.flatnonzero(is_candidate[i])
            ]

    def _take_passages(
        self,
        token_ids: np.ndarray,
        templates: Sequence[tuple[str, frozenset[int]]],
        min_probability: float,
        min_share: float,
    ) -> Iterator[tuple[np.ndarray, str, float, float]]:
        """Mask a document's notices in place, yielding ([first, last], family, probability, share).

        The best match is processed first, since related licenses share most of their wording.
        """
        has_changed = True
        while has_changed:
            has_changed = False
            passages = [
                (*passage, family)
                for family, template in templates
                for passage in self._passages(token_ids, template, min_share)
            ]
            is_masked = np.zeros(len(token_ids), bool)
            for _, first, last, share, family in sorted(passages):
                span = slice(first, last + 1)
                if is_masked[span].any():
                    continue
                features = self.space.features(
                    token_ids[span], np.array([0, last + 1 - first])
                )
                for _, predicted, probability, _ in self.notices(
                    *features, min_probability
                ):
                    if predicted == family:
                        token_ids[span], is_masked[span], has_changed = 0, True, True
                        yield np.array([first, last]), family, probability, share

    def _passages(
        self, token_ids: np.ndarray, template: frozenset[int], min_share: float
    ) -> Iterator[tuple[int, int, int, float]]:
        """Yield (cost, first position, last position, share) for the best match at each start.

        A passage is limited to one token per template n-gram, or about twice the template's length.
        """
        num_ngrams = len(template)
        positions = np.flatnonzero(
            np.isin(token_ids, [feature + 1 for feature in template])
        )
        ends = np.searchsorted(positions, positions + num_ngrams)
        # Each token contributes at most one unigram and one bigram.
        starts = np.flatnonzero(
            2 * (ends - np.arange(len(positions))) / num_ngrams >= min_share
        )
        tokens = token_ids[positions].tolist()
        positions = positions.tolist()
        for start in starts:
            matched, candidates = set(), []
            for i in range(start, ends[start]):
                matched.add(tokens[i] - 1)
                if i > start and positions[i] == positions[i - 1] + 1:
                    matched |= template & {self.space.pair(tokens[i - 1], tokens[i])}
                if len(matched) / num_ngrams >= min_share:
                    # Cost is +1 per token, +1 per missing n-gram and -2 per matched n-gram.
                    cost = (
                        positions[i]
                        - positions[start]
                        + (num_ngrams - len(matched))
                        - 2 * len(matched)
                    )
                    candidates.append(
                        (
                            cost,
                            positions[start],
                            positions[i],
                            len(matched) / num_ngrams,
                        )
                    )
            if candidates:
                yield min(candidates)


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = 0.6,
    min_template_share: float = 0.65,
    separator: str = "\n",
    text: str = "text",
) -> DataFrame:
    """Split each text on the regex `separator`, classify its paragraphs and add these columns.

    - `notices`: the paragraphs assigned to a known family, with the zero-based `paragraph` index,
      `family`, `probability`, `template_share` and `confirmed` (whether the share reaches
      `min_template_share`). A paragraph has at most one notice per family, and a notice spanning
      several paragraphs is attributed to the first.
    - `licenses`: the distinct confirmed families, in alphabetical order.
    - `license`: the most probable confirmed family (the earliest on a tie), or "unknown".

    Null or empty text has no notices. Duplicate rows get identical results. Empty input produces
    empty output.
    """
    add_library_to_worker_path(docs.sparkSession)

    @F.arrow_udf(
        "array<struct<paragraph int, family string, probability double, template_share double>>"
    )
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = model.space.encoder()
        for batch in batches:
            doc_offsets = lengths_to_offsets(pc.list_value_length(batch).to_numpy())
            notices_by_doc = [[] for _ in range(len(batch))]
            slice_offsets = lengths_to_offsets(
                [len(paragraphs) for paragraphs in iter_slices(batch.flatten())]
            )
            for start, end in pairwise(
                np.unique(np.searchsorted(doc_offsets, slice_offsets)).tolist()
            ):
                local_offsets = doc_offsets[start : end + 1] - doc_offsets[start]
                encoded = encode(batch[start:end].flatten())
                for index, *notice in model.scan(
                    *encoded, local_offsets, min_probability, min_template_share
                ):
                    doc_index = np.searchsorted(local_offsets, index, "right") - 1
                    notices_by_doc[start + doc_index].append(
                        (index - int(local_offsets[doc_index]), *notice)
                    )
            yield pa.array(notices_by_doc, pa.list_(_NOTICE_TYPE))

    notices = F.transform(
        "notices",
        lambda n: n.withField("confirmed", n["template_share"] >= min_template_share),
    )
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    sort_keys = F.transform(
        confirmed,
        lambda n: F.struct(
            -n["probability"], n["paragraph"], n["family"].alias("family")
        ),
    )
    return (
        docs.withColumn("notices", classify(F.split(text_or_empty(text), separator)))
        .withColumn("notices", notices)
        .withColumn("licenses", F.sort_array(F.array_distinct(confirmed["family"])))
        .withColumn(
            "license", F.coalesce(F.array_min(sort_keys)["family"], F.lit(UNKNOWN))
        )
    )


def fit_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_background: int = 1000,
    examples_per_family: int = 200,
    seed: int = 0,
    text: str = "text",
) -> LicenseModel:
    """Train on the templates and one paragraph from each of up to `max_background` documents.

    The sampled paragraphs are labeled unknown, and are excluded if they contain at least half of a
    template's n-grams. If the corpus is empty, the unknown class uses only `HARD_NEGATIVES`.
    """
    vocabulary = NgramVocabulary(
        [
            *(
                template
                for family_templates in templates.values()
                for template in family_templates
            ),
            *HARD_NEGATIVES,
        ]
    )
    template_features = [
        [frozenset(f.tolist()) for f in vocabulary.feature_lists(t)]
        for t in templates.values()
    ]
    paragraphs = _sample_paragraphs(docs, text, max_background, seed)
    background = [
        paragraph
        for paragraph, paragraph_features in zip(
            paragraphs, map(set, vocabulary.feature_lists(paragraphs))
        )
        if all(
            2 * len(template & paragraph_features) < len(template)
            for family in template_features
            for template in family
        )
    ]
    rng = random.Random(seed)
    examples = [(paragraph, 0) for paragraph in background]
    for label, originals in enumerate([HARD_NEGATIVES, *templates.values()]):
        sampled = rng.choices(originals, k=examples_per_family * (1 if label else 3))
        examples += [
            (_augment_with_noise(original, background, rng), label)
            for original in sampled
        ]
    rng.shuffle(examples)
    features = vocabulary.feature_lists([example for example, _ in examples])
    labels = np.array([label for _, label in examples])
    holdout_size = len(examples) // 5
    rows = [
        (Vectors.sparse(len(vocabulary), indices, np.ones(len(indices))), float(label))
        for indices, label in zip(features[holdout_size:], labels[holdout_size:])
    ]
    # Use a single partition so gradients are summed in a fixed order and training is deterministic.
    train_df = docs.sparkSession.createDataFrame(rows, ["features", "label"]).coalesce(
        1
    )
    lr_model = LogisticRegression(
        family="multinomial", regParam=1e-3, standardization=False, maxIter=40
    ).fit(train_df)
    weights = lr_model.coefficientMatrix.toArray().T
    intercepts = lr_model.interceptVector.toArray()
    logits = np.array(
        [
            weights[indices].sum(axis=0) + intercepts
            for indices in features[:holdout_size]
        ]
    )
    temperature = _fit_temperature(logits, labels[:holdout_size])
    return LicenseModel(
        vocabulary,
        [UNKNOWN, *templates],
        np.ascontiguousarray(weights / temperature, np.float32),
        intercepts / temperature,
        [[], *template_features],
    )


def _sample_paragraphs(docs: DataFrame, text: str, size: int, seed: int) -> list[str]:
    texts_df = docs.select(text_or_empty(text).alias("text"))
    texts_df = bounded_sample(texts_df, size, F.lit(seed), "text")
    paragraph = bind(
        F.split("text", "\n"),
        lambda paragraphs: paragraphs[F.pmod(F.hash("text"), F.size(paragraphs))],
    ).substr(1, _BACKGROUND_CHARS)
    return sorted({row[0] for row in texts_df.select(paragraph).collect()})


def _augment_with_noise(
    original: str, background: Sequence[str], rng: random.Random
) -> str:
    """Drop or replace about 1 in 15 tokens and, half the time, add surrounding background text."""
    noisy_tokens = [
        token if rng.random() > 1 / 15 else rng.choice(["", "x"])
        for token in _tokenize(original)
    ]
    context = (
        rng.choice(background).split() if background and rng.random() < 0.5 else []
    )
    position = rng.randint(0, len(context))
    return " ".join([*context[:position], *noisy_tokens, *context[position:]])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the softmax temperature that maximizes held-out likelihood (Guo et al., 2017)."""

    def negative_log_likelihood(temperature: float) -> float:
        probabilities = _softmax(logits / temperature)[np.arange(len(labels)), labels]
        return -np.log(probabilities + 1e-12).sum()

    return float(min(np.geomspace(0.25, 4, 41), key=negative_log_likelihood))
