"""Tests of batch job outputs and rerun behavior."""

import gzip
import json
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException

from cohortflow import CALENDAR_2019, Measure, Value, evaluate, open_store
from cohortflow.functions.moments import DAY
from cohortflow.jobs import ingest
from cohortflow.jobs.export import export_bundles
from cohortflow.jobs.incremental import CurrentScreeningResults, ResourceStore
from cohortflow.jobs.linkage import link_records
from cohortflow.jobs.measure_run import MeasureRun
from cohortflow.jobs.restatement import restate_screening
from cohortflow.jobs.valuesets import load_valuesets
from cohortflow.measures import screening
from cohortflow.operators.relational import union_all
from cohortflow.operators.terminology import UndefinedValueSetError
from cohortflow.queries.catalog import QUERIES
from cohortflow.queries.layout import (
    patient_files_path,
    load_terminology,
    valuesets_path,
)
from cohortflow.queries.screening import SCREENING_COLUMNS
from cohortflow.reports.quality import EvaluationError
from cohortflow.sources.charts import (
    FULL_CHART_SELECTION,
    LandedCharts,
    ChartSelection,
    land_charts,
    resource_extensions,
)
from cohortflow.sources.documents import DOCUMENT_SCHEMA, read_documents
from cohortflow.sources.resources import RESOURCE_TYPES
from cohortflow.sources.valuesets import read_terminology
from cohortflow.storage import OutputTable
from tests.brute_force import EXPECTED
from tests.brute_force.dataset import resource_to_columns
from tests.brute_force.from_tables import compute_cholesterol_flags
from tests.brute_force.libraries import load_resources
from tests.brute_force.record import YEAR_2019
from tests.support import (
    assert_same_rows,
    parse_json_text,
    collect_rows,
    settings,
    measure_shuffle_write_bytes,
)

SEX_MEASURE = Measure("sexes", "1", (Value("sex", "gender", title="Sex"),))


def written(spark, output_dir, table_name, file_format="parquet"):
    return OutputTable(spark, f"{output_dir}/{table_name}", file_format).latest()


def normalize_nulls(value, field_name=None):
    """Recursively drop null fields and null event times; map null structs in lists to `{}`."""
    if isinstance(value, dict):
        return {
            name: normalize_nulls(v, name) for name, v in value.items() if v is not None
        }
    if field_name == "event":
        return [time for time in value if time is not None]
    if isinstance(value, list):
        return [{} if item is None else normalize_nulls(item) for item in value]
    return value


def format_scalar(value):
    return value if isinstance(value, str) else json.dumps(value)


def assert_report(entries_df, charts, get_scalars, get_lists):
    """Assert the report has exactly each chart's scalars, resource lists and supplemental data."""
    unmatched_rows = {
        (row.file_path, row.definition): row for row in entries_df.collect()
    }
    for file in charts:
        record = file.record
        for title, value in (
            get_scalars(record) | {"SDE Sex": record.supplemental()[0]}
        ).items():
            row = unmatched_rows.pop((file.file_path, title))
            assert row[2:] == (
                format_scalar(value),
                None,
                f"{title}: {format_scalar(value)}",
            )
        for title, items in get_lists(record).items():
            row = unmatched_rows.pop((file.file_path, title))
            expected_resources = [
                item["json"] for item in sorted(items, key=lambda item: item["order"])
            ]
            assert (row.scalar_text, row.item_count) == (None, len(items))
            assert (
                parse_json_text(row.line.removeprefix(f"{title}: "))
                == expected_resources
            )
            assert row.line.count(",\n") == max(len(items) - 1, 0)
        for category in ("Race", "Ethnicity"):
            row = unmatched_rows.pop((file.file_path, f"SDE {category}"))
            assert row.item_count == len(record.category_codings(category.lower()))
    assert not unmatched_rows


def test_screening_run_writes_results_report_quarantine_and_warnings(
    spark, odd_dir, brute_force, tmp_path, caplog
):
    def get_scalars(record):
        result = record.screening()
        titles = (
            "Initial Population",
            "Denominator",
            "Denominator Exclusion",
            "Numerator",
        )
        return dict(zip(titles, (result.eligible, *result.flags)))

    data = brute_force(odd_dir)
    entries_df = QUERIES["screening_text_report"](spark, odd_dir, output=str(tmp_path))
    assert_report(
        entries_df, data.charts, get_scalars, lambda record: record.screening_lists()
    )

    text = "".join(
        path.read_text() for path in tmp_path.glob("cervical-screening/report/*/part-*")
    )
    blocks = dict(block.split("\n", 1) for block in text.strip().split("\n\n"))
    assert len(blocks) == len(data.charts)
    assert all(row.line in blocks[row.file_path] for row in entries_df.collect())

    rejected_files = [f for f in data.files if not f.record]
    assert_same_rows(
        written(spark, tmp_path, "quarantine").select(
            "file_path", "reason", "json_text"
        ),
        [
            (f.file_path, "no_patient" if f.root else "unreadable", f.json_text)
            for f in rejected_files
        ],
    )
    multi_patient_files = [(f.file_path,) for f in data.files if f.patient_count > 1]
    assert_same_rows(
        written(spark, tmp_path, "warnings").select("file_path"), multi_patient_files
    )
    assert f"{len(multi_patient_files)} files hold several Patients" in caplog.text


def test_statin_report_lists_all_definitions(spark, odd_dir, brute_force):
    assert_report(
        QUERIES["statin_text_report"](spark, odd_dir),
        brute_force(odd_dir).charts,
        lambda record: {"Initial Population": record.statin_population()},
        lambda record: record.statin_lists(),
    )


def test_statin_run_reports_stays_with_multiple_principal_diagnoses(
    spark, odd_dir, brute_force, tmp_path
):
    QUERIES["statin_measure_job"](spark, odd_dir, output=str(tmp_path))
    expected = [
        (file.file_path, stay["order"])
        for file in brute_force(odd_dir).charts
        for stay in file.record.short_stays("non-elective-inpatient")
        if file.record.principal(stay)[0] > 1
    ]
    reported_df = written(spark, tmp_path, "stroke-statin/several_principal_diagnoses")
    assert expected
    assert_same_rows(reported_df.select("file_path", "resource_key.position"), expected)


def test_user_supplied_library_is_evaluated_for_every_file(spark, odd_dir, brute_force):
    titles = ("Denominator", "Denominator Exclusion", "Numerator")
    entries_df = QUERIES["user_supplied_measures"](spark, odd_dir)
    expected = [
        (file.file_path, title, format_scalar(flag))
        for file in brute_force(odd_dir).charts
        for title, flag in zip(
            titles, compute_cholesterol_flags(file.record, YEAR_2019)
        )
    ]
    flags_df = entries_df.where(entries_df.definition.isin(*titles))
    assert_same_rows(
        flags_df.select("file_path", "definition", "scalar_text"), expected
    )


@pytest.fixture
def run(spark, tiny_dir, tmp_path):
    return MeasureRun(
        spark, patient_files_path(tiny_dir), valuesets_path(tiny_dir), str(tmp_path)
    )


def test_run_fails_before_writing_if_valueset_is_undefined(run, tmp_path):
    with pytest.raises(UndefinedValueSetError):
        run.evaluate_all(
            [
                SEX_MEASURE,
                replace(SEX_MEASURE, name="other", valuesets=("no-such-set",)),
            ]
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    ("selection", "message"),
    [
        (ChartSelection(("Patient",)), "leaves out"),
        (ChartSelection(observation_sets=("ldl",)), "has only"),
    ],
)
def test_measure_fails_if_selection_omits_required_data(run, selection, message):
    with pytest.raises(LookupError, match=message):
        run.evaluate(Measure("tests", "1", screening.NUMERATOR, selection=selection))


def test_resumed_run_skips_completed_measures(run, tiny_dir, brute_force, tmp_path):
    second_measure = replace(SEX_MEASURE, name="second")
    failing_measure = replace(
        second_measure, definitions=(Value("sex", "string(raise_error('stopped'))"),)
    )
    with pytest.raises(PySparkException, match="stopped"):
        run.evaluate_all([SEX_MEASURE, failing_measure])
    results = replace(run, resume=True).evaluate_all([SEX_MEASURE, second_measure])

    assert [df.count() for df in results.values()] == [
        len(brute_force(tiny_dir).charts)
    ] * 2
    write_counts = Counter(
        path.parts[-4] for path in tmp_path.glob("*/results/*/_SUCCESS")
    )
    assert write_counts == {"sexes": 1, "second": 1}


def test_rerun_does_not_duplicate_results(spark, run, tiny_dir, brute_force, tmp_path):
    run.evaluate(SEX_MEASURE)
    run.evaluate(SEX_MEASURE)
    paths = [(file.file_path,) for file in brute_force(tiny_dir).charts]
    assert_same_rows(
        written(spark, tmp_path, "sexes/results").select("file_path"), paths
    )


def test_latest_report_is_readable_with_plain_spark_after_rerun(spark, run, tmp_path):
    for title in ("Before", "After"):
        measure = replace(
            SEX_MEASURE, definitions=(Value("sex", "gender", title=title),)
        )
        replace(run, text_report=True).evaluate(measure)
    report_dir = f"{tmp_path}/sexes/report"
    latest_version = spark.read.text(f"{report_dir}/LATEST").first().value
    text = "".join(
        row.value for row in spark.read.text(f"{report_dir}/{latest_version}").collect()
    )
    assert "After: " in text and "Before: " not in text


def test_strict_run_reports_invalid_file_and_publishes_no_results(
    spark, odd_dir, brute_force, tmp_path
):
    inputs = patient_files_path(odd_dir), valuesets_path(odd_dir)
    errors = list(EXPECTED["file_evaluation_errors"](brute_force(odd_dir)))
    with pytest.raises(EvaluationError, match=min(path for path, *_ in errors)):
        MeasureRun(spark, *inputs, str(tmp_path), strict=True).evaluate(
            screening.MEASURE
        )
    assert_same_rows(written(spark, tmp_path, "errors"), errors)
    assert not (tmp_path / screening.MEASURE.name).exists()


def test_landed_tables_contain_all_clinical_columns(
    spark, odd_dir, brute_force, tmp_path
):
    charts = {file.file_path: file for file in brute_force(odd_dir).charts}
    landed = ingest.land_files(spark, patient_files_path(odd_dir), str(tmp_path))
    for resource_type in RESOURCE_TYPES:
        rows = landed.resources(resource_type).toArrow().to_pylist()
        assert rows
        for row in rows:
            expected = resource_to_columns(
                charts[row["file_path"]].chart[row["position"]]["json"]
            )
            assert {column: row[column] for column in expected} == expected
        [partition_dir] = tmp_path.glob(f"resources/*/section={resource_type}")
        assert spark.read.parquet(str(partition_dir)).columns == list(rows[0])

    excluded_entries = [
        (p, i)
        for p, f in charts.items()
        for i in range(len(f.entries))
        if i not in f.chart
    ]
    assert_same_rows(
        landed.outside_chart.select("file_path", "position"), excluded_entries
    )


def test_measure_runs_on_landed_tables_and_merged_codes(
    spark, odd_dir, brute_force, tmp_path
):
    ingest.land_files(spark, patient_files_path(odd_dir), str(tmp_path))
    load_valuesets(spark, valuesets_path(odd_dir), str(tmp_path))
    landed = LandedCharts.open(spark, f"{tmp_path}/resources")
    store = landed.as_store(read_terminology(spark, str(tmp_path)))
    results_df = evaluate(
        store, screening.MEASURE.definitions, keep=["file_path", "patient_id"]
    )
    expected = EXPECTED["screening_measure_job"](brute_force(odd_dir))
    assert_same_rows(
        results_df.select("file_path", "patient_id", *SCREENING_COLUMNS), expected
    )


def test_extensions_are_readable_from_any_landed_resource(spark, tiny_dir):
    wing_extension = {"url": "http://x.example/wing", "valueString": "east"}
    resources = [
        {"resourceType": "Patient"},
        {"resourceType": "Location", "extension": [wing_extension, 7]},
    ]
    bundle = {"resourceType": "Bundle", "entry": [{"resource": r} for r in resources]}
    documents_df = spark.createDataFrame(
        [("a", None, None, json.dumps(bundle))], DOCUMENT_SCHEMA
    )
    store = land_charts(documents_df, FULL_CHART_SELECTION).as_store(
        load_terminology(spark, tiny_dir)
    )
    extension_col = (
        resource_extensions().named("wing", prefix="http://x.example/").single()
    )
    assert_same_rows(
        store.retrieve("Location").select(extension_col["value_string"]), [("east",)]
    )


def test_normalization_is_idempotent(spark, odd_dir, tmp_path):
    first_pass_df = ingest.normalize_files(
        spark, patient_files_path(odd_dir), str(tmp_path)
    )
    first_pass_df.selectExpr("file_path", "bundle_json AS json_text").write.parquet(
        f"{tmp_path}/flat.parquet"
    )
    second_pass_df = ingest.normalize_files(
        spark, f"{tmp_path}/flat.parquet", str(tmp_path)
    )
    assert sorted(second_pass_df.collect()) == sorted(first_pass_df.collect())


def test_load_valuesets_writes_problems_and_one_sorted_bundle_from_multiple_partitions(
    spark, odd_dir, brute_force, tmp_path
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        load_valuesets(spark, valuesets_path(odd_dir), str(tmp_path))
    assert_same_rows(
        written(spark, tmp_path, "problems").select("problem"),
        [["no_url"], ["unreadable"]],
    )
    [bundle] = [
        parse_json_text(row.value)
        for row in written(spark, tmp_path, "bundle", "text").collect()
    ]
    expected = load_resources(brute_force(odd_dir), "valueset_files")
    assert [entry["resource"] for entry in bundle["entry"]] == expected


def test_incremental_loads_are_idempotent_and_order_independent(
    spark, odd_dir, brute_force, tmp_path
):
    data = brute_force(odd_dir)
    documents_df = read_documents(spark, patient_files_path(odd_dir))
    load_filters = {"late": "day(modified_at) > 2", "early": "day(modified_at) <= 3"}
    results = CurrentScreeningResults(
        spark, str(tmp_path), load_terminology(spark, odd_dir)
    )
    store = ResourceStore(spark, str(tmp_path))
    for name in ("late", "early", "late"):
        results.apply(documents_df.where(load_filters[name]))
        store.apply(documents_df.where(load_filters[name]))

    assert len(results.table.loads()) == len(store.table.loads()) == 2
    assert_same_rows(results.table.read(), EXPECTED["upsert_screening_results"](data))
    assert_same_rows(store.table.read(), EXPECTED["upsert_resource_store"](data))
    invalid_files = [
        (file.file_path,) for file in data.files if file.patient_id is None
    ]
    assert_same_rows(results.quarantine.everything().select("file_path"), invalid_files)
    reasons = {
        row.reason for row in store.set_aside.everything().select("reason").collect()
    }
    assert reasons == {"unreadable", "no_patient", "no_patient_id", "no_resource_id"}


def test_restatement_rerun_processes_only_new_data(
    spark, odd_dir, brute_force, tmp_path
):
    store = open_store(spark, odd_dir)
    restate_screening(
        store.stored_before(CALENDAR_2019.end.plus(10 * DAY)), str(tmp_path)
    )
    restate_screening(store, str(tmp_path))
    restated_df = restate_screening(store, str(tmp_path))
    assert_same_rows(
        restated_df, EXPECTED["late_data_restatement"](brute_force(odd_dir))
    )
    assert len(list(tmp_path.glob("*/*/_SUCCESS"))) == 3


def test_linkage_writes_person_key_for_every_record(
    spark, odd_dir, brute_force, tmp_path
):
    link_records(open_store(spark, odd_dir), str(tmp_path))
    expected_counts = [
        row[:2] for row in EXPECTED["linked_patient_screening"](brute_force(odd_dir))
    ]
    assert_same_rows(
        written(spark, tmp_path, "person_keys").groupBy("person_key").count(),
        expected_counts,
    )


@pytest.mark.parametrize(
    ("folder", "page_size"), [("odd_dir", 43), ("sample_dir", 1000)]
)
def test_exported_bundles_round_trip_to_source_tables(
    spark, request, brute_force, tmp_path, folder, page_size
):
    data_dir = request.getfixturevalue(folder)
    data = brute_force(data_dir)
    exported_rows = collect_rows(
        export_bundles(open_store(spark, data_dir), str(tmp_path), page_size)
    )
    pages = {(key, page): rest for key, page, *rest in exported_rows}
    assert (
        written(spark, tmp_path, "bundles", "text").count()
        == len(exported_rows)
        == len(pages)
    )

    for record in data.patients:
        sorted_resources = sorted(
            record.resources, key=lambda r: (r["resource_type"], r["resource_id"])
        )
        patient = record.patient | {
            "resource_type": "Patient",
            "resource_id": str(record.key),
        }
        for page, start in enumerate(
            range(0, max(len(sorted_resources), 1), page_size)
        ):
            rows = [patient, *sorted_resources[start : start + page_size]]
            references = [
                f"{row['resource_type']}/{row['resource_id']}" for row in rows[1:]
            ] or [None]
            *summary, bundle = pages.pop((record.key, page))
            assert summary == [len(rows), references[0], references[-1]]
            for row, entry in zip(rows, bundle["entry"], strict=True):
                columns = resource_to_columns(entry["resource"])
                assert normalize_nulls(columns) == normalize_nulls(
                    {c: row.get(c) for c in columns}
                )
                assert entry == normalize_nulls(entry)
                references_patient = {"reference": f"Patient/{record.key}"} in entry[
                    "resource"
                ].values()
                assert references_patient == (
                    row["resource_type"] not in ("Patient", "Provenance")
                )
    assert not pages
    orphan_count = sum(
        len(record.resources) for record in data.subjects if not record.patient
    )
    assert written(spark, tmp_path, "orphans").count() == orphan_count


def test_export_writes_gzip_compressed_bundles(spark, tiny_dir, tmp_path):
    pages = export_bundles(open_store(spark, tiny_dir), str(tmp_path)).collect()
    bundles = sorted(page.bundle_json.encode() for page in pages)
    compressed_parts = [file.read_bytes() for file in tmp_path.glob("bundles/*/part-*")]
    assert sum(map(len, compressed_parts)) < sum(map(len, bundles)) / 4
    assert (
        sorted(
            line
            for part in compressed_parts
            for line in gzip.decompress(part).splitlines()
        )
        == bundles
    )


def test_export_shuffles_single_page_records_once(spark, tiny_dir, tmp_path):
    # Build synthetic notes from hashes so that shuffle compression can't shrink them.
    note_expr = "concat_ws('', transform(sequence(1, 100), i -> sha2(concat(subject_key, id, i), 512)))"
    store = open_store(spark, tiny_dir)
    subjects_df = store.patients.select("subject_key").distinct()
    min_subject_key = min(row.subject_key for row in subjects_df.collect())
    subject_count = subjects_df.count()
    key_exprs = ("string(id) AS resource_id", "'Observation' AS resource_type")
    notes_df = subjects_df.selectExpr(
        "subject_key", "explode(sequence(10, 29)) AS id"
    ).selectExpr("subject_key", *key_exprs, f"{note_expr} AS value_string")
    multi_page_df = spark.range(1001).selectExpr(
        f"{min_subject_key}L AS subject_key", *key_exprs
    )
    store = store.with_resources(
        lambda df: (
            union_all([df, notes_df, multi_page_df]) if "issued" in df.columns else df
        )
    )

    def run_export():
        export_bundles(store, str(tmp_path), compression="none")

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        shuffle_bytes = measure_shuffle_write_bytes(spark, run_export, tmp_path)
    output_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("bundles/*/part-*.txt")
    )
    assert (
        subject_count * 20 * 100 * 128 < output_bytes
        and 0 < shuffle_bytes < 1.3 * output_bytes
    )


def test_strict_audit_fails_after_writing_errors(spark, odd_dir, tmp_path):
    with pytest.raises(EvaluationError, match="reversed_period"):
        QUERIES["evaluation_errors"](spark, odd_dir, output=str(tmp_path), strict=True)
    assert list(tmp_path.glob("*/_SUCCESS"))
