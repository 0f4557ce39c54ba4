"""Schema validation tests using synthetic, deliberately invalid resources."""

import json
from collections import Counter

from cohortflow.queries.catalog import QUERIES
from cohortflow.validation.elements import (
    PRIMITIVES,
    load_builtin_elements,
    read_elements,
)
from cohortflow.validation.resources import schema_problems
from tests.brute_force.dataset import member
from tests.brute_force.libraries import resolved_sets, load_resources
from tests.support import assert_same_rows, create_documents_df

VALID_OBSERVATION = {
    "resourceType": "Observation",
    "id": "o-1.a",
    "status": "final",
    "_status": {"extension": [{"url": "http://x.example", "valueCode": "a b"}]},
    "code": {
        "coding": [{"system": "http://x.example", "code": "1", "userSelected": False}]
    },
    "effectiveDateTime": "2019-03",
    "issued": "2019-03-04T09:00:00.123-05:00",
    "valueQuantity": {"value": 1.5, "comparator": "<="},
    "component": [{"code": {"text": "x"}, "referenceRange": [{"text": "x"}]}],
    "contained": [
        {"resourceType": "Patient", "name": [{"given": ["A"], "_given": [None]}]}
    ],
}
# Each case is (overrides for VALID_OBSERVATION, expected path, expected problem).
INVALID_CASES = [
    ({"colour": "red"}, "colour", "unknown_member"),
    ({"status": "FINAL"}, "status", "invalid_code"),
    ({"status": 1}, "status", "wrong_type"),
    ({"code": "text"}, "code", "wrong_type"),
    ({"code": [{"text": "x"}]}, "code", "unexpected_list"),
    ({"category": {"text": "x"}}, "category", "expected_list"),
    ({"category": []}, "category", "empty_value"),
    ({"category": [{"text": "x"}, None]}, "category[1]", "empty_value"),
    ({"method": {}}, "method", "empty_value"),
    ({"method": {"text": ""}}, "method.text", "empty_value"),
    ({"method": None}, "method", "empty_value"),
    ({"method": {"resourceType": "Patient"}}, "method.resourceType", "unknown_member"),
    ({"valueString": "both"}, "value", "several_choices"),
    ({"valueQuantity": {"value": "1.5"}}, "valueQuantity.value", "wrong_type"),
    ({"id": "has space"}, "id", "invalid_value"),
    ({"effectiveDateTime": "2019-02-30"}, "effectiveDateTime", "invalid_value"),
    ({"issued": "2019-03-04T09:00:00"}, "issued", "invalid_value"),
    ({"component": [{"valueInteger": 1}]}, "component[0].code", "missing_member"),
    (
        {"contained": [{"resourceType": "Patient", "active": "yes"}]},
        "contained[0].active",
        "wrong_type",
    ),
    ({"contained": [{"resourceType": "Spaceship"}]}, "contained[0]", "unknown_type"),
]


def test_each_schema_violation_is_reported_once_with_its_path(spark):
    nested_extension = {"url": "http://x.example", "valueInteger": 1.5}
    for _ in range(9):
        nested_extension = {"url": "http://x.example", "extension": [nested_extension]}
    cases = [
        *INVALID_CASES,
        (
            {"extension": [nested_extension]},
            "extension[0]." * 10 + "valueInteger",
            "invalid_value",
        ),
    ]
    resources = [
        *(VALID_OBSERVATION | overrides for overrides, _, _ in cases),
        "cut off {",
        VALID_OBSERVATION,
    ]
    expected = [
        (str(i), f"Observation.{path}", problem)
        for i, (_, path, problem) in enumerate(cases)
    ]

    problems_df = schema_problems(
        create_documents_df(spark, resources), load_builtin_elements(spark)
    )
    unreadable_row = (str(len(cases)), None, "unreadable")
    assert_same_rows(
        problems_df.select("file_path", "path", "problem"), [*expected, unreadable_row]
    )


def test_builtin_elements_reference_only_defined_types(spark):
    elements = load_builtin_elements(spark).collect()
    referenced_types = {name for element in elements for name in element.types}
    assert referenced_types <= {element.owner for element in elements} | {
        *PRIMITIVES,
        "Resource",
    }
    assert len({(element.owner, element.name) for element in elements}) == len(elements)


def test_reads_elements_from_structure_definitions(spark, tmp_path):
    def build_element(path, min_occurs, max_occurs, *types, **extra_fields):
        codes = [{"code": name} for name in types]
        return {
            "path": path,
            "min": min_occurs,
            "max": max_occurs,
            "type": codes,
        } | extra_fields

    snapshot = [
        build_element("Note", 0, "*"),
        build_element("Note.id", 0, "1", "http://hl7.org/fhirpath/System.String"),
        build_element("Note.part", 1, "*", "BackboneElement"),
        build_element("Note.part.value[x]", 1, "1", "string", "boolean"),
        build_element("Note.part.part", 0, "*", contentReference="#Note.part"),
    ]
    definition = {
        "resourceType": "StructureDefinition",
        "snapshot": {"element": snapshot},
    }
    (tmp_path / "note.json").write_text(json.dumps(definition))
    notes = [
        {
            "resourceType": "Note",
            "id": "n",
            "part": [{"valueString": "x", "part": [{"valueBoolean": 1}]}],
        },
        {"resourceType": "Note"},
    ]
    problems_df = schema_problems(
        create_documents_df(spark, notes), read_elements(spark, str(tmp_path))
    )
    assert_same_rows(
        problems_df.select("path", "problem", "found"),
        [
            ("Note.part[0].part[0].valueBoolean", "wrong_type", "1"),
            ("Note.part", "missing_member", None),
        ],
    )


def test_plain_text_codes_in_sample_are_reported_as_wrong_type(
    spark, sample_dir, brute_force
):
    expected = [
        (file.file_path, position)
        for file in brute_force(sample_dir).files
        for position, (_, _, resource) in enumerate(file.entries)
        if isinstance(resource.get("code"), str)
    ]
    problems_df = QUERIES["validate_resource_schemas"](spark, sample_dir)
    assert expected
    wrong_type_df = problems_df.where(
        "problem = 'wrong_type' AND resource_type != 'Bundle'"
    )
    assert_same_rows(wrong_type_df.select("file_path", "position"), expected)


def test_validates_bundle_envelopes(spark):
    entries = [{"resource": VALID_OBSERVATION}, {"resource": 7}]
    inner = {"resourceType": "Bundle", "id": "inner", "entry": entries}
    outer = {
        "resourceType": "Bundle",
        "type": "pile",
        "entry": [{"url": "x", "resource": inner}],
    }
    duplicate_key_json = json.dumps(outer).replace('"pile"', '"batch", "type": "pile"')
    problems_df = schema_problems(
        create_documents_df(spark, [outer, duplicate_key_json]),
        load_builtin_elements(spark),
    )
    expected = [
        (None, None, "Bundle.type", "invalid_code"),
        (None, None, "Bundle.entry[0].url", "unknown_member"),
        (None, "inner", "Bundle.type", "missing_member"),
        (None, "inner", "Bundle.entry[1].resource", "wrong_type"),
    ]
    assert_same_rows(
        problems_df.select("position", "resource_id", "path", "problem"), expected * 2
    )


def test_validates_partner_files_against_profile_types_and_bindings(
    spark, sample_dir, brute_force
):
    data = brute_force(sample_dir)
    definitions = load_resources(data, "structure_files")
    types = {definition.get("type") for definition in definitions}
    valid_genders = {
        code
        for _, code in resolved_sets(definitions)["http://profiles.example/vs/gender"]
    }
    resources = load_resources(data, "partner_files")
    problem_counts = Counter(
        (row.path, row.problem)
        for row in QUERIES["validate_partner_files"](spark, sample_dir).collect()
    )
    unknown_types = Counter(
        r["resourceType"] for r in resources if r["resourceType"] not in types
    )
    assert unknown_types and all(
        problem_counts[name, "unknown_type"] == n for name, n in unknown_types.items()
    )
    patient_genders = [
        member(r, "gender", str) for r in resources if r["resourceType"] == "Patient"
    ]
    assert problem_counts["Patient.gender", "invalid_code"] == sum(
        g not in valid_genders for g in patient_genders if g
    )
    assert any(problem == "invalid_code" for _, problem in problem_counts)
