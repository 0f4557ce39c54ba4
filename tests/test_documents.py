"""Tests for parsing and listing JSON files, using synthetic edge-case and malformed inputs."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortflow.queries.catalog import QUERIES
from cohortflow.sources import exact_json, extensions
from cohortflow.sources.bundles import (
    explode_resources,
    parse_documents,
    parse_patient_files,
    resource_text,
)
from cohortflow.sources.documents import DOCUMENT_SCHEMA, read_documents
from cohortflow.sources.extensions import (
    extract_extensions,
    filter_extensions,
    filter_single_extensions,
)
from cohortflow.sources.folders import list_files
from tests.support import assert_same_rows, create_documents_df, nested, written_as

PATIENT_TEMPLATE = '{"resourceType":"Patient","id":"p"%s}'
JSON_FRAGMENTS = [*'[]{},: \n"\\', '"a"', '"a":', "0", "-1.5e3", "null"]


@pytest.mark.parametrize("depths", [[1, 7, 8, 9, 64, 65, 66, 332], [333, 400, 5000]])
def test_bundles_are_flattened_at_any_depth(spark, depths):
    documents_df = create_documents_df(
        spark, [nested(PATIENT_TEMPLATE % "", depth) for depth in depths]
    )
    resources_df = explode_resources(parse_documents(documents_df))
    expected = [(depth, "Patient", "entry[0].resource." * depth) for depth in depths]
    assert_same_rows(resources_df.select("depth", "resource_type", "path"), expected)


def test_files_rejected_by_spark_parser_still_produce_results(
    spark, tiny_dir, tmp_path
):
    female_template = PATIENT_TEMPLATE % ',"gender":"female"%s'
    texts = [
        female_template % f',"photo":[{{"data":"{"A" * 21_000_000}"}}]',
        nested(female_template % "", 400),
        PATIENT_TEMPLATE % ',"gender":"male","x":1,"x":1,"gender":"female"',
        female_template
        % f',"x":{"[" * 3000}{"]" * 3000},"{"n" * 60_000}":{"9" * 2000}',
    ]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/bundle_files.parquet")
    (tmp_path / "valueset_files.parquet").symlink_to(
        f"{tiny_dir}/valueset_files.parquet"
    )
    results_df = QUERIES["screening_measure_job"](spark, str(tmp_path))
    assert_same_rows(
        results_df.select("file_path", "sex"), [(str(n), "F") for n in range(4)]
    )


def test_resource_over_variant_size_limit_preserves_columns_and_source(monkeypatch):
    monkeypatch.setattr(exact_json, "_VARIANT_BYTES", 100_000)
    text = (
        PATIENT_TEMPLATE % f',"photo":[{{"data":"{"A" * 200_000}"}}],"gender":"female"'
    )
    [resource] = exact_json.split_document(text)["resources"]
    assert resource["source"] == text and len(resource["entry"]) < 100_000
    assert json.loads(resource["entry"])["resource"]["gender"] == "female"


def test_rejects_trailing_content_after_root_object(spark):
    suffixes = [',"end-of-document"', ',"x"]', "]", ",1", "{}", " x", "\x00"]
    texts = [
        root + suffix
        for root in (PATIENT_TEMPLATE % "", nested(PATIENT_TEMPLATE % "", 1))
        for suffix in suffixes
    ]
    outcomes_df = parse_patient_files(create_documents_df(spark, texts)).select(
        "outcome"
    )
    assert_same_rows(outcomes_df, [["unreadable"]] * len(texts))


def test_json_values_round_trip_losslessly(spark):
    values = [
        *(
            "70.0",
            "-0.50 ",
            "100",
            "0.00000001",
            "1e400",
            "1.2345678901234567890e3",
            "9" * 60,
        ),
        *(
            "[1.0, 2.50]",
            '{"value":1.10,"valueX":2.0,"value2":3}',
            '"\\ud800"',
            '"\\udc00a"',
        ),
        *('"\\ud83d\\ude00"', '"a,\\"b\\":1.0,"', '{"a":1,"a\\u0000":"2.0"}'),
    ]
    resources = [PATIENT_TEMPLATE % f',"x": {value}' for value in values]
    documents_df = create_documents_df(
        spark, [*resources, *(nested(resource, 2) for resource in resources)]
    )
    resources_df = explode_resources(parse_documents(documents_df), "file_path")
    rows = sorted(resources_df.selectExpr("int(file_path)", resource_text()).collect())
    assert [written_as(text) for _, text in rows] == list(
        map(written_as, resources * 2)
    )


@settings(deadline=None, database=None, max_examples=2000)
@given(st.lists(st.sampled_from(JSON_FRAGMENTS), max_size=12))
def test_exact_json_matches_stdlib_parser(fragments):
    def try_parse(parser):
        try:
            return [parser("".join(fragments))]
        except ValueError:
            return []

    assert try_parse(
        lambda text: json.loads(exact_json.serialize_json(exact_json.load(text)))
    ) == try_parse(json.loads)


def test_reads_all_non_hidden_files_in_directory(spark, tmp_path):
    contents = {"a b/_first.json": "é", "a b/empty.json": "", "_c/d/e/100%?.json": "{}"}
    for name, text in (contents | {".hidden": "x", "a b/_SUCCESS": ""}).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    expected = [
        (f"file:{tmp_path}/{n}", n.split("/")[-2], text) for n, text in contents.items()
    ]
    documents_df = read_documents(spark, str(tmp_path))
    assert documents_df.dtypes == spark.createDataFrame([], DOCUMENT_SCHEMA).dtypes
    assert_same_rows(documents_df.dropna().drop("modified_at"), expected)
    distributed_listing_df = list_files(spark, str(tmp_path), entries_per_task=1)
    assert_same_rows(
        distributed_listing_df.select("file_path"), [row[:1] for row in expected]
    )
    with pytest.raises(FileNotFoundError):
        read_documents(spark, f"{tmp_path}/missing")


def test_extensions_are_extracted_from_any_element_and_filtered_by_url(spark):
    nested_extension = (
        '{"url":"deep","extension":[' * 600 + '{"url":"last"}' + "]}" * 600
    )
    fields = (
        ',"extension":[7,{"url":"a","valueZ":1,"valueA":null,"valueB":2.50},{"url":"a"},{"url":1}]'
        ',"name":[{},{"_family":{"\\u0065xtension":[{"url":"a","valueString":"x"}]}}]'
    )
    texts = [
        nested(PATIENT_TEMPLATE % fields, 1),
        PATIENT_TEMPLATE % f',"extension":[{nested_extension}]',
    ]
    extensions_df = extract_extensions(
        create_documents_df(spark, texts), "file_path"
    ).cache()
    assert extensions_df.count() == 605
    assert_same_rows(
        filter_extensions(extensions_df, "a").select(
            "path", "url_count", "value_member", "value_json"
        ),
        [
            ("entry[0].resource.extension[1]", 2, "valueB", 2.5),
            ("entry[0].resource.extension[2]", 2, None, None),
            ("entry[0].resource.name[1]._family.extension[0]", 1, "valueString", "x"),
        ],
    )
    assert filter_extensions(extensions_df, "a", element="").count() == 2
    single_extension_df = filter_single_extensions(
        extensions_df, "a", "name._family", strict=True
    )
    assert (
        single_extension_df.collect()
        == filter_single_extensions(extensions_df, "a").collect()
        != []
    )
    extensions_df.unpersist()


def make_bundle_json(*entries):
    return '{"resourceType":"Bundle","entry":[%s]}' % ",".join(entries)


PLAIN_ENTRY = '{"resource":{"resourceType":"Device"}}'
PATIENT_WITH_EXTENSION = PATIENT_TEMPLATE % ',"extension":[{"url":"a"}]'
ENTRY_WITH_EXTENSION = '{"resource":%s}' % PATIENT_WITH_EXTENSION


def test_entries_without_extensions_are_not_serialized(spark, monkeypatch):
    guarded_expr = (
        f"IF(resource_type = 'Device', raise_error('printed'), {resource_text()})"
    )
    monkeypatch.setattr(extensions, "resource_text", lambda: guarded_expr)
    documents_df = create_documents_df(
        spark, [make_bundle_json(PLAIN_ENTRY, ENTRY_WITH_EXTENSION, PLAIN_ENTRY)]
    )
    assert_same_rows(
        extract_extensions(documents_df).select("position", "url"), [(1, "a")]
    )


def test_extension_positions_are_preserved_with_malformed_entries(spark):
    bundle_entry = '{"resource":%s}' % make_bundle_json(
        PLAIN_ENTRY, ENTRY_WITH_EXTENSION
    )
    malformed_entries = [
        "null",
        "7",
        '"x"',
        "[]",
        "{}",
        '{"resource":{"extension":[{}]}}',
    ]
    positions_by_text = {
        make_bundle_json(
            *malformed_entries, *[PLAIN_ENTRY] * 10, bundle_entry, ENTRY_WITH_EXTENSION
        ): [11, 12],
        make_bundle_json(
            PLAIN_ENTRY, ENTRY_WITH_EXTENSION.replace("ext", "\\u0065xt")
        ): [1],
        make_bundle_json(PLAIN_ENTRY)[:-1]
        + f',"entry":[{ENTRY_WITH_EXTENSION}]}}': [0],
        make_bundle_json(ENTRY_WITH_EXTENSION)[:-1]
        + f',"Entry":[{PLAIN_ENTRY}]}}': [0],
        PATIENT_WITH_EXTENSION[:-1] + f',"entry":[{PLAIN_ENTRY}]}}': [0],
        make_bundle_json(ENTRY_WITH_EXTENSION)[:-1]: [],
        "": [],
    }
    rows = [
        (str(text), "sender", None, text) for text in [*positions_by_text, None] * 2
    ]
    extensions_df = extract_extensions(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), "file_path"
    )
    expected = [
        (text, position)
        for text, positions in positions_by_text.items()
        for position in positions
    ]
    assert_same_rows(extensions_df.select("file_path", "position"), expected * 2)
