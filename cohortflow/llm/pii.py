"""Mask personal data, and the terms from which the corpus would give it away.

Patterns find the protected entities: e-mail and IP addresses, card and phone numbers. Masking only
those is not enough if a name always stands beside the same address. Following C-sanitisation
(Sánchez and Batet, 2016), the disclosure of an entity c by a term t is PMI(c; t) / IC(c): the
share of the entity's information content that the term carries. It is 1 if the term never occurs
without the entity. Probabilities are shares of all distinct texts. Everything runs in built-in
functions.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.columns import (
    bind,
    count_less_than,
    document_key,
    probably_among,
    prefix_scan,
    unique_column_name,
    split_by_bitmap,
    text_or_empty,
    total,
    with_struct_fields,
    with_column_evaluated_once,
)
from cohortflow.session import enable_skew_join_optimization
from cohortflow.storage import materialize

_TERM_PATTERN = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}]*+"
_LONG_ALNUM_PATTERN = r"[a-z0-9]{16,}+"
_IDENTIFIER_PATTERN = rf"^(?=[a-z]*+[0-9])(?=[0-9]*+[a-z]){_LONG_ALNUM_PATTERN}$"
_ENTITY_COLUMNS = ["entity_kind", "entity"]
_BLOCK_CHARS = 256


@dataclass(frozen=True)
class DisclosurePolicy:
    """When a term says too much.

    A term co-occurs with an entity if it stands anywhere in the same text. It is generalised
    from a disclosure of `generalise_at`, and removed from `remove_at`. It must first have been seen
    with the entity in `min_contexts` different contexts. Each text is one, however many copies it
    has. A near copy, which shares `near_copy_share` of its word triples with shorter texts, joins
    its original's group. A group is one context, or more as far as its texts have the entity
    between different words. No group takes anything from the evidence of another.

    A run of 16 or more letters and digits, such as a key or an account number, identifies by
    itself. It is removed however many documents have it.
    """

    generalise_at: float = 0.75
    remove_at: float = 0.9
    min_contexts: float = 3.0
    near_copy_share: float = 0.6


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda part: part.cast("double") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def luhn(digit: Column, place: Column) -> Column:
        return (
            F.when(place % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    from_right = F.split(F.reverse(_extract_digits(value)), "").cast("array<int>")
    checked = total(F.transform(from_right, luhn)) % 10 == 0
    return F.when(F.length(_extract_digits(value)).between(14, 19), checked).otherwise(
        False
    )


@dataclass(frozen=True)
class _EntityPattern:
    """Every match holds `sign`, so a text without that needn't be searched."""

    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column]
    sign: str = ""


# Possessive repeats keep Java's matcher from recursing on long runs, and the look-behinds keep it
# from starting again at each character of a run that has failed. Neither changes what matches.
_ENTITY_PATTERNS = {
    "email": _EntityPattern(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        F.lower,
        sign="@",
    ),
    "ip": _EntityPattern(
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_valid_ipv4, F.lower
    ),
    "card": _EntityPattern(
        r"[0-9](?:[\x20-]?[0-9])++", _is_valid_card_number, _extract_digits
    ),
    "phone": _EntityPattern(
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
        _extract_digits,
        sign="+",
    ),
}
ENTITY_KINDS = tuple(_ENTITY_PATTERNS)


def sanitise(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add the `spans` of personal data in each text, and the `sanitised_text` without them.

    A span has `start` and `end` in code points, end exclusive, a `kind` and a `replacement`.
    Entities have one of `ENTITY_KINDS` and become a tag such as [EMAIL]. Terms have the kind
    "revealing" or "identifier"; they become a tag such as [EMAIL-RELATED], or nothing. A revealing
    term goes wherever it stands, even in a text without the entity, unless an entity covers it.

    Spans are ordered by start, and then by kind as listed here. Those of different kinds may
    overlap, and are then all masked. A null text is empty, and long ones are read whole. Null ids
    are fine. Repeated rows get equal results and count as copies. No rows give no rows.
    """
    # An identifier is known by its shape, so only revealing terms have to be joined to the texts.
    revealing = find_revealing_terms(docs, policy, text, doc_id).where(
        "kind = 'revealing'"
    )
    terms = materialize(revealing.select("term", "kind", "replacement"))
    key = unique_column_name(docs, "document")
    flagged = unique_column_name(docs, "flagged")
    postings = docs.select(document_key(doc_id, text).alias(key), text).select(
        key, F.explode(_extract_distinct_terms(text_or_empty(text))).alias("term")
    )
    by_document = materialize(
        probably_among(postings, terms, "term")
        .join(terms, "term")
        .groupBy(key)
        .agg(F.sort_array(F.collect_set(F.struct(*terms.columns))).alias(flagged))
    )
    # The join shuffles whole texts, so those that surely have no revealing term go past it.
    keyed = docs.withColumn(key, document_key(doc_id, text))
    suspects, others = split_by_bitmap(keyed, by_document, key)
    marked = suspects.join(by_document, key, "left").unionByName(
        others, allowMissingColumns=True
    )

    def result(content: Column) -> Column:
        entities = F.transform(_extract_entities(content), lambda found: found["span"])
        revealed = bind(
            _merge_identifiers(F.coalesce(flagged, F.array()), content),
            lambda found: F.when(F.size(found) > 0, _find_term_spans(content, found)),
        )
        spans = bind(
            entities, lambda own: F.coalesce(_merge_uncovered_spans(own, revealed), own)
        )
        return bind(
            spans,
            lambda own: F.struct(
                F.transform(own, lambda span: span.dropFields("order")).alias("spans"),
                _mask_spans(content, own).alias("sanitised_text"),
            ),
        )

    return with_struct_fields(marked, bind(text_or_empty(text), result)).drop(
        key, flagged
    )


def find_revealing_terms(
    docs: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    text: str = "text",
    doc_id: str | None = None,
) -> DataFrame:
    """The lower-cased terms to sanitise: `term`, `disclosure`, `kind` and `replacement`.

    A term that reveals several entities is judged by the one that it reveals most. Naming a
    `doc_id` column changes no result, but saves shuffling every copy of a text.
    """
    enable_skew_join_optimization(docs.sparkSession)
    texts = docs.select(
        text_or_empty(text).alias("text"), F.hash(doc_id or F.lit(0)).alias("copy")
    ).withColumn("document", F.xxhash64("text"))
    copies = materialize(
        texts.groupBy("document").agg(
            F.count("*").alias("count"), F.min("copy").alias("copy")
        )
    )
    corpus_size = max(copies.count(), 1)
    corpus = _deduplicate_texts(texts, copies)

    def disclosed(together: Column) -> Column:
        bits = F.log2(corpus_size / F.col("with_entity"))
        mutual_information = bits + F.log2(together / F.col("with_term"))
        return F.coalesce(F.try_divide(mutual_information, bits), F.lit(0.0))

    # A term and an entity can't be together more often than the rarer of them occurs.
    can_reveal = disclosed(F.least("with_term", "with_entity")) >= policy.generalise_at
    pairs = _count_co_occurrences(texts.drop("copy"), corpus, can_reveal, policy)
    disclosure = disclosed(F.col("together"))
    related = F.concat(F.lit("["), F.upper("entity_kind"), F.lit("-RELATED]"))
    judged = pairs.select(
        "term",
        F.least(disclosure, F.lit(1.0)).alias("disclosure"),
        F.when(disclosure >= policy.remove_at, "")
        .otherwise(related)
        .alias("replacement"),
    )
    is_identifier = F.col("term").rlike(_IDENTIFIER_PATTERN)
    revealing = (
        judged.where(F.col("disclosure") >= policy.generalise_at)
        .where(~is_identifier | (F.col("disclosure") == 1))
        .groupBy("term")
        .agg(F.max(F.struct("disclosure", "replacement")).alias("worst"))
        .selectExpr(
            "term", "worst.disclosure", "'revealing' AS kind", "worst.replacement"
        )
    )
    identifiers = (
        _build_postings(corpus.where(F.col("text").rlike("[0-9]")))
        .where(is_identifier)
        .distinct()
        .join(revealing, "term", "left_anti")
        .selectExpr(
            "term", "1D AS disclosure", "'identifier' AS kind", "'' AS replacement"
        )
    )
    return revealing.unionByName(identifiers)


def _deduplicate_texts(texts: DataFrame, copies: DataFrame) -> DataFrame:
    """Each text once. Only those that may have copies are shuffled, and mostly just one of each."""
    copied = copies.where("count > 1")
    repeated, single = split_by_bitmap(texts, copied, "document")
    row = F.struct("document", "copy")
    chosen = probably_among(copies, copied, "document").withColumn("row", row)
    likely = probably_among(repeated.withColumn("row", row), chosen, "row")
    return single.select("text").union(likely.select("text").distinct())


def _count_co_occurrences(
    texts: DataFrame, corpus: DataFrame, can_reveal: Column, policy: DisclosurePolicy
) -> DataFrame:
    """Terms and entities with enough evidence: the texts `together`, `with_entity`, `with_term`."""
    mentions = materialize(
        texts.select("document", F.inline(bind(F.col("text"), _extract_entities)))
        .selectExpr("document", "span.kind AS entity_kind", "entity")
        .distinct()
    )
    counts = mentions.groupBy(*_ENTITY_COLUMNS).agg(F.count("*").alias("with_entity"))
    frequent = materialize(counts.where(F.col("with_entity") >= policy.min_contexts))
    contexts = _select_texts_by_document(
        texts, mentions.join(frequent, _ENTITY_COLUMNS)
    )
    # Only a term that stands beside a frequent entity can reveal one, so no others are counted.
    frequencies = materialize(
        probably_among(_build_postings(corpus), _build_postings(contexts), "term")
        .groupBy("term")
        .agg(F.count("*").alias("with_term"))
    )
    placed = materialize(
        contexts.select("document", F.inline(bind(F.col("text"), _entity_contexts)))
        .groupBy("document", *_ENTITY_COLUMNS)
        .agg(F.min("place").alias("place"))
        .join(_map_to_originals(contexts, policy.near_copy_share), "document")
    )
    # No term has more contexts with an entity than the entity has places in all of its groups.
    varied = materialize(
        placed.groupBy(*_ENTITY_COLUMNS, "original", "place")
        .count()
        .groupBy(*_ENTITY_COLUMNS)
        .agg(F.sum("count").alias("with_entity"), F.count("*").alias("places"))
        .where(F.col("places") >= policy.min_contexts)
        .drop("places")
    )
    recurring = materialize(placed.join(varied, _ENTITY_COLUMNS))
    # A group's effective number of places is their inverse Simpson index, which is at least 1.
    places = F.pow(F.sum("count"), 2) / F.sum(F.pow("count", 2))
    pair = [*_ENTITY_COLUMNS, "with_entity", "term", "with_term"]
    return (
        _build_postings(_select_texts_by_document(contexts, recurring))
        .join(frequencies.where(F.col("with_term") >= policy.min_contexts), "term")
        .join(recurring, "document")
        .where(can_reveal)
        .groupBy(*pair, "original", "place")
        .count()
        .groupBy(*pair, "original")
        .agg(F.sum("count").alias("together"), places.alias("places"))
        .groupBy(*pair)
        .agg(F.sum("together").alias("together"), F.sum("places").alias("contexts"))
        .where(F.col("contexts") >= policy.min_contexts)
    )


def _select_texts_by_document(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """One copy of each text whose `document` is wanted."""
    documents = materialize(wanted.select("document").distinct())
    likely = probably_among(texts, documents, "document").distinct()
    return materialize(likely.join(documents, "document", "left_semi"))


def _entity_contexts(text: Column) -> Column:
    """Each entity of a text with its `place`, a hash of the terms on either side of it."""

    def among(terms: Column, ends: Column) -> Column:
        def placed(found: Column) -> Column:
            before = F.get(
                terms, count_less_than(ends, found["span"]["start"] + 1) - 1
            )["value"]
            after = F.get(terms, count_less_than(ends, found["span"]["end"] + 1))[
                "value"
            ]
            return F.struct(
                found["span"]["kind"].alias("entity_kind"),
                found["entity"].alias("entity"),
                F.xxhash64(F.lower(before), F.lit("|"), F.lower(after)).alias("place"),
            )

        return F.transform(_extract_entities(text), placed)

    return bind(
        _find_matches(text, _TERM_PATTERN),
        lambda terms: bind(terms["end"], lambda ends: among(terms, ends)),
    )


def _map_to_originals(texts: DataFrame, near_copy_share: float) -> DataFrame:
    """Each distinct `document` with its `original`, which is itself unless it is a near copy.

    A word triple belongs to the shortest text that has it, on a tie to that of the lowest hash. A
    near copy's original is the text from which it has the most triples.
    """

    def triples(terms: Column) -> Column:
        def hashed(start: Column) -> Column:
            return F.xxhash64(*(F.get(terms, start + step) for step in range(3)))

        starts = F.sequence(F.lit(0), F.greatest(F.size(terms) - 3, F.lit(0)))
        return F.array_distinct(F.transform(starts, hashed))

    postings = with_column_evaluated_once(
        texts, "triples", bind(_extract_terms(F.col("text")), triples)
    ).selectExpr("document", "size(triples) AS size", "triples")
    postings = postings.select("document", "size", F.explode("triples").alias("triple"))
    owners = materialize(
        postings.groupBy("triple")
        .agg(
            F.min(F.struct("size", "document")).alias("first"),
            F.count("*").alias("texts"),
        )
        .where("texts > 1")
        .selectExpr("triple", "first.document AS owner")
    )
    near_copies = (
        postings.join(owners, "triple")
        .where("owner != document")
        .groupBy("document", "size", "owner")
        .count()
        .groupBy("document", "size")
        .agg(
            F.sum("count").alias("shared"),
            F.max(F.struct("count", "owner")).alias("most"),
        )
        .where(F.col("shared") >= near_copy_share * F.col("size"))
    )
    return texts.join(near_copies, "document", "left").selectExpr(
        "document", "coalesce(most.owner, document) AS original"
    )


def _build_postings(texts: DataFrame) -> DataFrame:
    """A row for each distinct `term` of each text, in place of the text."""
    return texts.withColumn(
        "term", F.explode(_extract_distinct_terms(F.col("text")))
    ).drop("text")


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_TERM_PATTERN), 0)


def _extract_distinct_terms(text: Column) -> Column:
    return F.array_distinct(_extract_terms(text))


def _find_matches(
    text: Column, pattern: str, keep: Callable[[Column], Column] = F.isnotnull
) -> Column:
    """Each match to `keep` as `value`, with its `end`. The others are only stepped over."""

    def located(values: Column, kept: Column, gaps: Column) -> Column:
        def step(index: Column, i: Column) -> Column:
            passed = F.sequence(F.coalesce(F.get(kept, i - 1) + 1, F.lit(0)), index)
            return F.aggregate(
                passed,
                F.lit(0),
                lambda size, at: size + F.length(gaps[at]) + F.length(values[at]),
            )

        return F.transform(
            prefix_scan(F.transform(kept, step), operator.add),
            lambda end, i: F.struct(values[kept[i]].alias("value"), end.alias("end")),
        )

    def among(values: Column) -> Column:
        def if_any(kept: Column) -> Column:
            found = bind(
                F.split(text, pattern), lambda gaps: located(values, kept, gaps)
            )
            return F.when(F.size(kept) > 0, found).otherwise(F.array())

        indexes = F.transform(values, lambda value, index: F.when(keep(value), index))
        return bind(F.array_compact(indexes), if_any)

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), among)


def _build_span(match: Column, order: int, kind: Column, replacement: Column) -> Column:
    return F.struct(
        (match["end"] - F.length(match["value"])).alias("start"),
        F.lit(order).alias("order"),
        match["end"].alias("end"),
        kind.alias("kind"),
        replacement.alias("replacement"),
    )


def _extract_entities(text: Column) -> Column:
    """The valid matches in order: their `span`, and the `entity` as a hash."""

    def of_kind(order: int, name: str) -> Column:
        kind = _ENTITY_PATTERNS[name]
        tag = f"[{name.upper()}]"
        valid = F.when(
            text.contains(kind.sign), _find_matches(text, kind.pattern, kind.is_valid)
        )
        return F.transform(
            valid.otherwise(F.array()),
            lambda match: F.struct(
                _build_span(match, order, F.lit(name), F.lit(tag)).alias("span"),
                F.xxhash64(kind.canonical(match["value"])).alias("entity"),
            ),
        )

    found = F.sort_array(
        F.concat(*(of_kind(*each) for each in enumerate(ENTITY_KINDS)))
    )
    return F.when(text.rlike("[0-9@]"), found).otherwise(F.array())


def _merge_identifiers(flagged: Column, text: Column) -> Column:
    """A text's revealing terms in order with those of its identifiers that aren't among them."""

    def removed(term: Column) -> Column:
        return F.struct(
            term.alias("term"),
            F.lit("identifier").alias("kind"),
            F.lit("").alias("replacement"),
        )

    identifiers = F.filter(
        _extract_distinct_terms(text), lambda term: term.rlike(_IDENTIFIER_PATTERN)
    )
    added = F.transform(F.array_except(identifiers, flagged["term"]), removed)
    may_have_any = text.rlike("[0-9]") & F.lower(text).rlike(_LONG_ALNUM_PATTERN)
    return F.when(may_have_any, F.sort_array(F.concat(flagged, added))).otherwise(
        flagged
    )


def _find_term_spans(text: Column, flagged: Column) -> Column:
    """Where a document's flagged terms stand. They are sorted, and may be all of its terms."""

    def among(terms: Column) -> Column:
        def is_flagged(folded: Column) -> Column:
            in_range = folded.between(F.get(terms, 0), F.get(terms, F.size(terms) - 1))
            return in_range & (F.get(terms, count_less_than(terms, folded)) == folded)

        def span(match: Column) -> Column:
            return bind(
                flagged[count_less_than(terms, F.lower(match["value"]))],
                lambda term: _build_span(
                    match, len(_ENTITY_PATTERNS), term["kind"], term["replacement"]
                ),
            )

        found = _find_matches(
            text, _TERM_PATTERN, lambda value: bind(F.lower(value), is_flagged)
        )
        return F.transform(found, span)

    return bind(flagged["term"], among)


def _merge_uncovered_spans(entities: Column, terms: Column) -> Column:
    """The entities' spans in order with those of the terms that they don't cover."""

    def uncovered(spans: Column, reached: Column) -> Column:
        def stays(span: Column, i: Column) -> Column:
            return (span["order"] < len(_ENTITY_PATTERNS)) | (span["end"] > reached[i])

        return F.filter(spans, stays)

    return bind(
        F.sort_array(F.concat(entities, terms)),
        lambda spans: bind(
            _running_max_end(spans), lambda reached: uncovered(spans, reached)
        ),
    )


def _running_max_end(spans: Column) -> Column:
    """How far into the text the spans before each one reach, and then how far all do."""
    return prefix_scan(F.array_prepend(spans["end"], 0), F.greatest)


def _substring_from_blocks(blocks: Column, start: Column, end: Column) -> Column:
    """The part of a text, given in blocks, that lies from `start` to before `end`.

    Unlike a substring of the whole or a slice, this takes no longer for a part of a long text than
    for one of a short text.
    """
    first, last = ((place / _BLOCK_CHARS).cast("int") for place in (start, end))
    around = F.concat_ws(
        "", F.transform(F.sequence(first, last), lambda i: F.get(blocks, i))
    )
    return F.when(
        start < end, around.substr(start % _BLOCK_CHARS + 1, end - start)
    ).otherwise("")


def _mask_spans(text: Column, spans: Column) -> Column:
    """The text with its spans replaced."""

    def pieces(blocks: Column, reached: Column) -> Column:
        def gap_and_tag(start: Column, i: Column) -> Column:
            span = F.get(spans, i)
            gap = _substring_from_blocks(
                blocks, start, F.coalesce(span["start"], F.length(text))
            )
            return F.concat_ws(
                "", gap, F.when(span["end"] > start, span["replacement"])
            )

        return F.concat_ws("", F.transform(reached, gap_and_tag))

    in_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}+"), 0)
    replaced = bind(in_blocks, lambda blocks: pieces(blocks, _running_max_end(spans)))
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
