"""PII detection and redaction tests. All names, addresses, numbers and keys are synthetic."""

import hashlib
import math
import random
import re
import string
from functools import partial

import pytest

from cohortflow.llm import pii, queries
from cohortflow.llm.columns import probably_among, split_by_bitmap
from cohortflow.llm.pii import find_revealing_terms, sanitise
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
from tests.support import (
    assert_same_rows,
    get_formatted_plan,
    collect_rows,
    settings,
    measure_shuffle_write_bytes,
)


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_digits = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    ]
    return 14 <= len(luhn_digits) <= 19 and sum(luhn_digits) % 10 == 0


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(float, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_entity_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_entities_match_reference_regexes_on_edge_cases_and_random_texts(spark):
    rng = random.Random(0)
    fragments = [
        *"@.-+ ()_a😀\n",
        "a@b.c",
        "1",
        "25",
        "256",
        "007",
        "1.2.3.",
        "4111 1111 1111 1111",
    ]
    contents = [
        "a@b.c_d@e.f and x@1.2.3.4 +4111111111111111 +30569309025904 0001.2.3.255.6.7.8.9",
        "7" * 5000 + " " + "1 " * 20_000 + "x@y" + ".z" * 20_000,
        "😀 me@x.example " * 3000,
        *("".join(rng.choices(fragments, k=40)) for _ in range(300)),
    ]
    rows = [*EDGE_CASE_ROWS, *(row(100 + i, text) for i, text in enumerate(contents))]
    sanitised_df = sanitise(
        with_conflicting_columns(
            create_docs_df(spark, rows), "spans", "term", "_flagged"
        )
    )
    expr_prefix = "transform(filter(spans, s -> s.kind IN ('email', 'ip', 'card', 'phone')), s -> "
    spans_df = sanitised_df.selectExpr(
        "doc_id", "term", f"{expr_prefix}concat(s.kind, s.start, ':', s.end))"
    )
    expected = [
        (
            doc_id,
            "mine",
            [f"{kind}{start}:{end}" for kind, start, end in find_entity_spans(text)],
        )
        for doc_id, text, *_ in rows
    ]
    assert_same_rows(spans_df, expected)


def test_query_detects_all_entities_and_preserves_clean_documents(spark, sample_dir):
    result_df = queries.personal_data_spans(spark, sample_dir)
    assert "Python" not in get_formatted_plan(result_df)
    for actual, (_, text, *_) in zip(
        collect_sorted(result_df), sorted(read_table_rows(sample_dir)), strict=True
    ):
        spans = find_entity_spans(text)
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert actual[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in PII_RULES
        )
        assert (
            actual.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(actual.spans.split(","))
        if not re.search("[0-9@]", text):
            assert actual.sanitised_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where Quillon nearly always co-occurs with one email, and Harbour about half the time."""
    return texts(
        spark,
        "Ask QUILLON at the Harbour: quillon@x.example, or +1 (555) 010-0199.",
        "Quillon was here.",
        "key=0a1b2c3d4e5f6a7b8c9d and x@10.0.0.1 too",
        *(
            f"Quillon of Harbour said{i} quillon@x.example then{i} the end"
            for i in range(11)
        ),
        *(f"The harbour at dawn {i}" for i in range(8)),
        *(f"Copied {i} zebra wrote other@x.example today" for i in range(30)),
        *(generate_text(seed, 20) for seed in range(348)),
    )


def test_disclosure_is_pmi_normalised_by_entity_information_content(corpus):
    def compute_disclosure(doc_frequency):
        return math.log2((12 / 400) / (12 / 400 * doc_frequency / 400)) / -math.log2(
            12 / 400
        )

    actual = {r.term: r.disclosure for r in find_revealing_terms(corpus).collect()}
    assert actual.pop("end") == pytest.approx(1)
    expected = {
        "quillon": compute_disclosure(13),
        "harbour": compute_disclosure(20),
        "0a1b2c3d4e5f6a7b8c9d": 1,
    }
    assert actual == pytest.approx(expected)


def test_removes_or_generalises_terms_and_ignores_evidence_from_duplicates(corpus):
    actual = collect_sorted(sanitise(corpus))
    assert [r.sanitised_text for r in actual[:3]] == [
        "Ask  at the [EMAIL-RELATED]: [EMAIL], or [PHONE].",
        " was here.",
        "key= and [EMAIL] too",
    ]
    assert [tuple(span)[:3] for span in actual[2].spans] == [
        (4, 24, "identifier"),
        (29, 39, "email"),
        (31, 39, "ip"),
    ]
    assert actual[22].sanitised_text == "Copied 0 zebra wrote [EMAIL] today"
    assert all(r.sanitised_text == r.text for r in actual[52:])


def collect_disclosures(docs):
    return {r.term: r.disclosure for r in find_revealing_terms(docs).collect()}


def test_exact_duplicates_do_not_change_disclosure(spark, corpus):
    duplicates = [
        "Quillon of Harbour said0 quillon@x.example then0 the end",
        "Quillon was here.",
    ]
    assert collect_disclosures(
        corpus.union(texts(spark, *duplicates * 3000))
    ) == collect_disclosures(corpus)


def test_near_duplicates_neither_add_nor_suppress_revealing_terms(spark):
    def make_message(name, seed):
        return f"{name} <{name}@x.example> wrote: {generate_text(seed, 40)}"

    def make_near_duplicates(text):
        words = text.split()
        insertions = [(i, i % len(words)) for i in range(1000)]
        return [
            " ".join([*words[:pos], f"edit{i}", *words[pos:]]) for i, pos in insertions
        ]

    messages = [make_message("Quillon", f"letter {i}") for i in range(3)]
    other_texts = [
        *make_near_duplicates(make_message("Zebra", "once")),
        *(generate_text(seed, 20) for seed in range(40)),
    ]
    disclosures = collect_disclosures(
        texts(spark, *messages, *make_near_duplicates(messages[0]), *other_texts)
    )
    assert "quillon" in disclosures and "zebra" not in disclosures


def test_context_covers_full_text_despite_intervening_numbers(spark):
    def make_card_text(i):
        sentence = (
            f"Quillon, aged 42, paid{i}: 4111 1111 1111 1111 then{i} in 2019 at Harbour"
        )
        return f"Earlier{' ' * 100}{sentence}{' ' * 100}later"

    docs = texts(
        spark,
        *map(make_card_text, range(5)),
        *(generate_text(seed, 20) for seed in range(40)),
    )
    terms = {r.term for r in find_revealing_terms(docs).collect()}
    assert terms >= {"quillon", "harbour", "earlier", "later"}


def test_name_in_heading_discloses_email_in_signature(spark):
    def make_message(i):
        heading, closing = ("Quillon", "Harbour") if i < 4 else ("Quillon Harbour", "")
        return f"{heading}\n{generate_text(f'letter {i}', 2000)}\n{closing} bye{i} desk@x.example"

    disclosures = collect_disclosures(
        texts(
            spark,
            *map(make_message, range(12)),
            *(generate_text(i, 20) for i in range(388)),
        )
    )
    assert [disclosures.get("quillon"), disclosures.get("harbour")] == pytest.approx(
        [1, 1]
    )


@pytest.mark.parametrize("ending", ["", " copy {}"])
def test_redacts_key_duplicated_in_one_third_of_rows(spark, ending):
    # The key is synthetic test data.
    duplicates = [f"key=0a1b2c3d4e5f6a7b8c9d{ending.format(i)}" for i in range(100)]
    actual = collect_sorted(
        sanitise(
            texts(spark, *duplicates, *(generate_text(seed, 20) for seed in range(200)))
        )
    )
    assert sum("0a1b" in r.sanitised_text for r in actual) == 0
    assert [len(r.spans) for r in actual] == [1] * 100 + [0] * 200


def test_redacts_all_identifiers_in_identifier_heavy_text(spark):
    keys = " ".join(f"k{i:020d}" for i in range(50_000))
    result_df = sanitise(texts(spark, f"a {keys} zone")).selectExpr(
        "size(spans)", "sanitised_text"
    )
    assert tuple(result_df.first()) == (50_000, f"a{' ' * 50_001}zone")


def test_masks_at_any_offset_without_splitting_text_into_characters(spark):
    rng = random.Random(0)
    replacements = {"me@x.example": "[EMAIL]", "K0a1b2c3d4e5f6a7b8": "", "z9" * 300: ""}
    fragments = [
        *replacements,
        "😀",
        "\r\n",
        "é",
        "İ",
        "apple",
        "m",
        "w" * 255,
        "😀" * 600,
    ]
    samples = [rng.choices(fragments, k=size) for size in range(80)]
    docs = create_docs_df(
        spark,
        [
            row(-1, None),
            *(row(i, " ".join(sample)) for i, sample in enumerate(samples)),
        ],
    )
    sanitised_df = sanitise(docs, pii.DisclosurePolicy(min_contexts=1000))
    expected = [
        "",
        *(
            " ".join(replacements.get(fragment, fragment) for fragment in sample)
            for sample in samples
        ),
    ]
    assert [r.sanitised_text for r in collect_sorted(sanitised_df)] == expected
    assert not re.search(r"split\([^,]*, , ", get_formatted_plan(sanitised_df))


def test_texts_without_duplicates_or_revealing_terms_are_not_shuffled(spark, tmp_path):
    rng = random.Random(0)
    vocabulary = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(30)]
    clean_texts = [" ".join(rng.choices(vocabulary, k=3000)) for _ in range(200)]
    # The keys are synthetic. The key shared by the messages also discloses their email address.
    texts_with_keys = [f"{text} k{i:020d}" for i, text in enumerate(clean_texts[:100])]
    messages = [
        f"0a1b2c3d4e5f6a7b8c9d a{i} desk@x.example b{i} m{i:020d}" for i in range(3)
    ]
    docs = texts(spark, *clean_texts, clean_texts[0], *texts_with_keys, *messages)
    expected_kinds = (
        [[]] * 201 + [["identifier"]] * 100 + [["revealing", "email", "identifier"]] * 3
    )

    def run():
        assert_same_rows(sanitise(docs).select("spans.kind"), zip(expected_kinds))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            0
            < measure_shuffle_write_bytes(spark, run, tmp_path)
            < sum(map(len, clean_texts)) / 10
        )


def generate_random_words(rng, count):
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(count)
    )


@pytest.mark.parametrize(("distinct", "copies"), [(200, 1), (10, 20)])
def test_unrelated_terms_and_extra_duplicates_are_not_shuffled(
    spark, tmp_path, distinct, copies
):
    rng = random.Random(0)
    clean_texts = [generate_random_words(rng, 2000) for _ in range(distinct)] * copies
    messages = [f"Quillon a{i} desk@x.example b{i}" for i in range(3)]
    rdd = spark.sparkContext.parallelize(list(enumerate(clean_texts + messages)), 20)
    rdd.toDF("doc_id long, text string").write.parquet(f"{tmp_path}/docs")

    def run():
        kinds_df = sanitise(spark.read.parquet(f"{tmp_path}/docs")).select("spans.kind")
        assert_same_rows(kinds_df, zip([[]] * 200 + [["revealing", "email"]] * 3))

    file_per_task_conf = {"spark.sql.files.maxPartitionBytes": "1m"}
    with settings(
        spark, file_per_task_conf | {"spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert (
            0
            < measure_shuffle_write_bytes(spark, run, tmp_path)
            < sum(map(len, clean_texts)) / 10
        )


@pytest.mark.parametrize("log2_bits", [7, 26])
def test_duplicates_count_once_with_null_and_repeated_ids(
    spark, monkeypatch, log2_bits
):
    for helper in (split_by_bitmap, probably_among):
        monkeypatch.setattr(pii, helper.__name__, partial(helper, log2_bits=log2_bits))
    messages = [f"Quillon a{i} desk@x.example b{i}" for i in range(12)]
    contents = [*messages, "Quillon", None, *(f"note {i}" for i in range(186))]
    rows = [row(i % 150, text) for i, text in enumerate(contents)]
    rows += [row(doc_id, text) for doc_id in (None, None, 7) for text in contents[6:50]]
    actual = find_revealing_terms(
        create_docs_df(spark, [*rows, row(1, "")]), doc_id="doc_id"
    ).collect()
    expected = {
        "quillon": math.log(200 / 13, 200 / 12),
        "desk": 1,
        "x": 1,
        "example": 1,
    }
    assert {r.term: r.disclosure for r in actual} == pytest.approx(expected)


def test_bitmap_split_with_collisions_keeps_each_row_once_without_false_negatives(
    spark,
):
    keys_df = spark.range(500).selectExpr("nullif(id, 0) AS key")
    splits = split_by_bitmap(keys_df, keys_df.where("key <= 50"), "key", log2_bits=7)
    candidate_keys, unmatched_keys = (
        [r.key or 0 for r in df.collect()] for df in splits
    )
    assert sorted(candidate_keys + unmatched_keys) == list(range(500))
    assert unmatched_keys and set(candidate_keys) > set(range(1, 51))


def test_empty_input_returns_no_rows(spark):
    assert sanitise(create_docs_df(spark, [])).isEmpty()
