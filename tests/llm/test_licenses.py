import textwrap
from itertools import permutations

import pytest

from cohortflow.llm import queries
from cohortflow.llm.license_templates import TEMPLATES
from cohortflow.llm.licenses import UNKNOWN, fit_license_model, scan_licenses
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

# Phrasings that do not appear in any template.
HELD_OUT_EXAMPLES = {
    "This library is released under the MIT licence.": "MIT",
    "Code licensed under the Apache License, Version 2.0": "Apache",
    "It is licensed under the GNU General Public License, version 3 or later.": "GPL",
    "Licensed under the GNU Lesser General Public License v2.1": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "Photo by the author, licensed under CC BY-SA 2.0.": "CC-BY-SA",
    "Content is licensed under a Creative Commons Attribution 4.0 International License": "CC-BY",
    "Slides licensed under CC BY-NC-SA 3.0": "CC-BY-NC",
    "© 2020 Example Press. ALL RIGHTS RESERVED": "proprietary",
    "He lost his fishing license in the lake.": UNKNOWN,
    "Researchers at MIT released a study under embargo.": UNKNOWN,
    "The general was reserved about all civil rights.": UNKNOWN,
    "Licensed under the Example Community License, Version 7.": UNKNOWN,
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_license_model(
        create_docs_df(
            spark, [*EDGE_CASE_ROWS, *(row(i, generate_text(i)) for i in range(200))]
        )
    )


def test_classifies_held_out_examples(spark, model):
    actual = scan_licenses(texts(spark, *HELD_OUT_EXAMPLES), model).collect()
    assert {r.text: r.license for r in actual} == HELD_OUT_EXAMPLES


def test_detects_every_template_inside_long_paragraph(spark, model):
    filler = generate_text("filler", 300).replace("\n", " ")
    cases = [
        (family, template)
        for family, templates in TEMPLATES.items()
        for template in templates
    ]
    docs = texts(spark, *(f"{filler} {template} {filler}" for _, template in cases))
    actual = collect_sorted(scan_licenses(docs, model))
    assert [r.license for r in actual] == [family for family, _ in cases]


@pytest.mark.parametrize("width, margin", [(80, ""), (40, " * "), (12, "# ")])
def test_detects_every_template_when_line_wrapped(spark, model, width, margin):
    def wrap_template(template):
        lines = textwrap.wrap(
            template, width, break_long_words=False, break_on_hyphens=False
        )
        return "\n".join(
            [
                generate_text("above"),
                *(margin + line for line in lines),
                generate_text("below"),
            ]
        )

    cases = [
        (family, template)
        for family, templates in TEMPLATES.items()
        for template in templates
    ]
    actual = collect_sorted(
        scan_licenses(
            texts(spark, *(wrap_template(template) for _, template in cases)), model
        )
    )
    mismatches = [
        (*case, r.licenses) for case, r in zip(cases, actual) if r.licenses != [case[0]]
    ]
    assert not mismatches, f"{len(mismatches)} of {len(cases)}: {mismatches}"


@pytest.mark.parametrize("between", [" ", "\n"])
def test_detects_both_adjacent_notices(spark, model, between):
    pairs = list(permutations(TEMPLATES, 2))
    docs = texts(
        spark,
        *(between.join(TEMPLATES[family][0] for family in pair) for pair in pairs),
    )
    actual = [r.licenses for r in collect_sorted(scan_licenses(docs, model))]
    mismatches = [
        (pair, licenses)
        for pair, licenses in zip(pairs, actual)
        if licenses != sorted(pair)
    ]
    assert not mismatches, f"{len(mismatches)} of {len(pairs)}: {mismatches}"


def test_prediction_requires_min_probability_and_template_match(spark, model):
    docs = texts(spark, "Released under the MIT License.")
    assert scan_licenses(docs, model, min_probability=1.01).first().notices == []
    unconfirmed = scan_licenses(docs, model, min_template_share=1).first()
    assert [(notice.family, notice.confirmed) for notice in unconfirmed.notices] == [
        ("MIT", False)
    ]
    assert unconfirmed.license == UNKNOWN


def test_edge_cases_are_unknown_and_long_texts_are_fully_scanned(spark, model):
    long_text = f"All rights reserved.\n{generate_text('long', 450_000)}\n\nDistributed under the MIT License."
    docs = with_conflicting_columns(
        create_docs_df(spark, [*EDGE_CASE_ROWS, row(99, long_text)]),
        "license",
        "notices",
    )
    actual = scan_licenses(docs, model).drop("text").collect()
    [licensed_doc] = [r for r in actual if r.license != UNKNOWN]
    assert len(actual) == len(EDGE_CASE_ROWS) + 1
    assert licensed_doc.licenses == ["MIT", "proprietary"]
    assert [notice.paragraph for notice in licensed_doc.notices] == [
        0,
        long_text.count("\n"),
    ]


def test_query_matches_notices_in_sample_data(spark, sample_dir):
    markers = {
        "Apache": "Apache License",
        "CC-BY-NC": "CC BY-NC",
        "GPL": "GNU General Public",
        "MIT": "MIT License",
        "proprietary": "All rights reserved",
    }
    expected = [
        ",".join(family for family, marker in markers.items() if marker in text)
        for _, text, *_ in sorted(read_table_rows(sample_dir))
    ]
    assert any(expected)
    assert [
        r.licenses for r in collect_sorted(queries.document_licenses(spark, sample_dir))
    ] == expected


def test_fits_usable_model_on_empty_corpus(spark):
    model = fit_license_model(create_docs_df(spark, []))
    assert scan_licenses(create_docs_df(spark, []), model).isEmpty()
    actual = collect_sorted(
        scan_licenses(texts(spark, "All rights reserved.", None), model)
    )
    assert [r.license for r in actual] == ["proprietary", UNKNOWN]
