"""Tests of value set imports and measures from Library documents, using synthetic definitions."""

import json

import pytest

from cohortflow.cli import main
from cohortflow.jobs.valuesets import load_valuesets, resolve_valuesets
from cohortflow.measures.libraries import LibraryRepository, LibraryError
from cohortflow.operators.terminology import (
    UndefinedValueSetError,
    UnresolvedValueSetError,
)
from cohortflow.queries.layout import libraries_path, patient_files_path, valuesets_path
from cohortflow.sources.valuesets import read_terminology
from cohortflow.storage import OutputTable
from tests.brute_force.libraries import evaluate_library
from tests.brute_force.values import VALUESET_PREFIX
from tests.support import assert_same_rows, create_documents_df


def clause(codes="", imports=(), **overrides):
    concepts = [{"code": code} for code in codes]
    return {
        "system": "s",
        "concept": concepts,
        "valueSet": [f"x:{n}" for n in imports],
    } | overrides


def valueset(name, *include, exclude=(), **overrides):
    compose = {"include": include, "exclude": exclude}
    return {
        "resourceType": "ValueSet",
        "url": f"x:{name}",
        "compose": compose,
    } | overrides


ABSTRACT_CONCEPT = {"system": "s", "code": "h", "abstract": True}
EXPANSION = {
    "contains": [
        ABSTRACT_CONCEPT | {"contains": [{"contains": [{"system": "s", "code": "z"}]}]}
    ]
}
VALUESETS = [
    valueset("plain", clause("abc"), clause("n", system=None)),
    valueset("common", clause("bcd", ["plain", "plain"])),
    valueset("less", clause(imports=["plain"]), exclude=[clause("c", ["common"])]),
    valueset("twice", clause("ab"), exclude=[clause("b")]),
    valueset("twice", clause("b"), exclude=[clause("a")]),
    valueset("expanded", clause("q", ["expanded"]), expansion=EXPANSION),
    valueset("nothing", clause(imports=["plain", "expanded"])),
    valueset("blank"),
    valueset("filtered", clause("a", filter=[{"op": "is-a"}])),
    valueset("whole-system", clause()),
    valueset("dangling", clause("a"), exclude=[clause(imports=["absent"])]),
    valueset("loop", clause("a"), clause(imports=["loop"])),
    valueset("dependent", clause(imports=["filtered"])),
]


@pytest.fixture(scope="module")
def set_files(spark, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('sets')}/sets.parquet"
    create_documents_df(spark, [*VALUESETS, "cut off {"]).write.parquet(path)
    return path


def test_valueset_resolution_outcomes_are_reported_and_enforced(
    spark, set_files, tmp_path
):
    expected_codes = {
        "plain": "abc",
        "common": "bc",
        "less": "ab",
        "twice": "ab",
        "expanded": "z",
    }
    unresolved_reasons = {
        "filtered": "filter",
        "whole-system": "empty_clause",
        "dangling": "undefined_import",
        "loop": "circular_or_unresolved_import",
        "dependent": "circular_or_unresolved_import",
    }
    resolved_df = resolve_valuesets(spark, set_files, str(tmp_path))
    assert_same_rows(
        resolved_df.selectExpr("substr(valueset_url, 3)", "outcome", "code", "reason"),
        [
            *(
                (name, "resolved", code, None)
                for name, codes in expected_codes.items()
                for code in codes
            ),
            *((name, "empty", None, None) for name in ("nothing", "blank")),
            *(
                (name, "unresolved", None, reason)
                for name, reason in unresolved_reasons.items()
            ),
        ],
    )
    assert (
        OutputTable(spark, f"{tmp_path}/problems").latest().first().problem
        == "unreadable"
    )
    for inline_limit in (0, 100):
        terminology = read_terminology(spark, str(tmp_path), inline_limit=inline_limit)
        terminology.require("x:less", "x:nothing")
        with pytest.raises(UnresolvedValueSetError, match="x:loop"):
            terminology.require("x:loop")
        with pytest.raises(UndefinedValueSetError, match="x:absent"):
            terminology.require("x:absent")


def test_terminology_is_cached_until_valueset_table_changes(spark, tmp_path):
    path = f"{tmp_path}/sets.parquet"
    create_documents_df(spark, [valueset("first", clause("a"))]).write.parquet(path)
    assert read_terminology(spark, path) is read_terminology(spark, path)
    create_documents_df(spark, [valueset("second", clause("b"))]).write.parquet(
        path, mode="append"
    )
    read_terminology(spark, path).require("x:first", "x:second")


def test_load_valuesets_keeps_empty_sets_and_flags_unresolved_sets(
    spark, set_files, tmp_path
):
    load_valuesets(spark, set_files, str(tmp_path))
    terminology = read_terminology(spark, str(tmp_path))
    terminology.require("x:plain", "x:blank")
    with pytest.raises(UnresolvedValueSetError, match="x:expanded, x:less"):
        terminology.require("x:expanded", "x:less")


@pytest.mark.parametrize(
    ("version", "message"),
    [
        ("0.3.0", "no library shared-criteria"),
        ("0.4.0", "depends on itself"),
        ("9", "no library"),
    ],
)
def test_invalid_or_missing_library_raises_error(spark, tiny_dir, version, message):
    with pytest.raises(LibraryError, match=message):
        LibraryRepository(spark, libraries_path(tiny_dir)).measure(
            "kidney-care", version
        )


def retrieve(kind, *names):
    valueset_filter = (
        {"sets": [VALUESET_PREFIX + name for name in names]} if names else {}
    )
    return {"op": "retrieve", "type": kind} | valueset_filter


RETRIEVED_TYPES = (
    "Encounter Condition Procedure ServiceRequest Coverage Location Patient".split()
)
ANY_RESOURCE_EXPR = {
    "op": "union",
    "args": [retrieve("Observation", "ldl"), *map(retrieve, RETRIEVED_TYPES)],
}
DEFINITIONS = {
    "Current": {"op": "overlaps", "of": ANY_RESOURCE_EXPR},
    "Recent": {"op": "during", "of": ANY_RESOURCE_EXPR, "bound": "end", "years": 2},
    "Done": {
        "op": "status",
        "of": ANY_RESOURCE_EXPR,
        "values": ["finished", "final", "active"],
    },
    "Low": {
        "op": "count",
        "of": {"op": "below", "of": ANY_RESOURCE_EXPR, "value": 70, "unit": "mg/dL"},
    },
    "Close": {
        "op": "with",
        "of": ANY_RESOURCE_EXPR,
        "other": ANY_RESOURCE_EXPR,
        "bound": "end",
        "min": -1,
        "max": 48,
    },
    "Other": {
        "op": "or",
        "args": [
            {"op": "not", "of": {"op": "gender", "value": "female"}},
            {"op": "age", "min": 0, "max": 29},
        ],
    },
}


@pytest.fixture
def libraries(tmp_path):
    v2_definitions = {
        "Current": DEFINITIONS["Current"],
        "Low": ANY_RESOURCE_EXPR,
        "New": ANY_RESOURCE_EXPR,
    }
    libraries_by_key = {}
    (tmp_path / "libraries").mkdir()
    for version, definitions in {"1": DEFINITIONS, "2": v2_definitions}.items():
        entries = [
            {"name": name, "expression": expr} for name, expr in definitions.items()
        ]
        library = {
            "resourceType": "Library",
            "name": "mine",
            "version": version,
            "define": entries,
        }
        (tmp_path / "libraries" / f"{version}.json").write_text(json.dumps(library))
        libraries_by_key["mine", version] = library
    return libraries_by_key


def run(command, data_dir, work_dir, *options):
    input_args = [
        "--valuesets",
        valuesets_path(data_dir),
        "--library-files",
        f"{work_dir}/libraries",
    ]
    main(
        [
            command,
            patient_files_path(data_dir),
            f"{work_dir}/out",
            *input_args,
            *options,
        ]
    )


def test_all_expression_types_match_brute_force(
    spark, odd_dir, brute_force, libraries, tmp_path
):
    run("measure", odd_dir, tmp_path, "--measure", "mine@1")
    data, expected = brute_force(odd_dir), []
    for file in data.charts:
        values = evaluate_library(
            libraries, ("mine", "1"), data.valuesets, file.record
        ).values()
        expected.append(
            (file.file_path, *(sorted(v) if type(v) is set else v for v in values))
        )
    results_df = OutputTable(spark, f"{tmp_path}/out/mine/results").latest()
    list_columns = [
        f"d{i}_{name}_positions" for i, name in enumerate(["current", "recent", "done"])
    ]
    columns = ["file_path", *list_columns, "d3_low", "d4_close_positions", "d5_other"]
    assert_same_rows(results_df.select(*columns), expected)


def test_compare_reports_added_removed_and_retyped_definitions(
    spark, tiny_dir, libraries, tmp_path
):
    run("compare", tiny_dir, tmp_path, "--old", "mine@1", "--new", "mine@2")
    assert OutputTable(spark, f"{tmp_path}/out/changes").latest().isEmpty()
    removed = [(name, "removed") for name in ("Recent", "Done", "Close", "Other")]
    assert_same_rows(
        OutputTable(spark, f"{tmp_path}/out/definition_changes").latest(),
        [*removed, ("Low", "became_list"), ("New", "added")],
    )
