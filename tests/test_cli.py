"""Tests for running the CLI on directories of JSON files. The patient data is synthetic."""

import json
from datetime import date

import pytest

from cohortflow import Measure, MeasurementPeriod
from cohortflow.cli import main, parse_period
from cohortflow.measures import screening
from cohortflow.measures.registry import BUILT_IN_MEASURES, MeasureRegistry
from cohortflow.storage import OutputTable
from cohortflow.vocabulary import EXAMPLE_VOCABULARY, US_VOCABULARY
from tests.support import assert_same_rows

CODINGS = {
    "office-visit": {"system": "http://www.ama-assn.org/go/cpt", "code": "99201"},
    "pap-test": {"system": "http://loinc.org", "code": "10524-7"},
}
SUBJECT = {"subject": {"reference": "Patient/p1"}}
CHART_RESOURCES = [
    {
        "resourceType": "Patient",
        "id": "p1",
        "gender": "female",
        "birthDate": "1980-05-17",
    },
    SUBJECT
    | {
        "resourceType": "Encounter",
        "status": "finished",
        "type": [{"coding": [CODINGS["office-visit"]]}],
        "period": {"start": "2019-03-04T09:00:00Z", "end": "2019-03-04T09:30:00Z"},
    },
    SUBJECT
    | {
        "resourceType": "Observation",
        "status": "final",
        "code": {"coding": [CODINGS["pap-test"]]},
        "effectiveDateTime": "2018-06-01T10:00:00Z",
        "valueString": "negative",
    },
]
LIBRARY_SOURCE = """
from cohortflow import Evidence, Items, Measure

tests = Evidence(lambda store: store.retrieve("Observation", "pap-test"))
OLD = Measure("tests", "1.9", ())
NEW = Measure("tests", "1.10", (Items("test", tests, title="Tests"),))
"""


@pytest.fixture
def folders(spark, tmp_path):
    """Create a directory with patient files in `inbox` and value sets in `sets`."""
    sender_dir = tmp_path / "inbox" / "north clinic"
    sender_dir.mkdir(parents=True)
    bundle = {
        "resourceType": "Bundle",
        "entry": [{"resource": resource} for resource in CHART_RESOURCES],
    }
    (sender_dir / "p1 100%.json").write_text(json.dumps(bundle, indent=2))
    (sender_dir / "empty.json").write_text("")
    (tmp_path / "sets").mkdir()
    for name in screening.MEASURE.valuesets:
        coding = CODINGS.get(name, {})
        include = {"system": coding.get("system"), "concept": [coding]}
        valueset = {
            "url": US_VOCABULARY.valueset_url(name),
            "compose": {"include": [include]},
        }
        (tmp_path / "sets" / f"{name}.json").write_text(
            json.dumps(valueset | {"resourceType": "ValueSet"})
        )
    return tmp_path


def run(base_dir, command, *options, coded=True):
    terminology_args = (
        ["--valuesets", f"{base_dir}/sets", "--vocabulary", "us"] if coded else []
    )
    main([command, f"{base_dir}/inbox", f"{base_dir}/out", *terminology_args, *options])


def test_screening_measure_runs_with_us_vocabulary(spark, folders):
    run(folders, "measure", "--format", "json", "--text-report")
    results_table = OutputTable(
        spark, f"{folders}/out/cervical-screening/results", "json"
    )
    [result] = results_table.latest().collect()
    assert (result.sender, result.patient_id, result.sex) == ("north clinic", "p1", "F")
    flags = result.denominator, result.denominator_exclusion, result.numerator
    assert flags == (True, False, True)
    assert [json.loads(item) for item in result.pap_3y_items] == CHART_RESOURCES[2:]

    [rejected] = OutputTable(spark, f"{folders}/out/quarantine").latest().collect()
    assert rejected.file_path.endswith("north clinic/empty.json")
    assert (rejected.reason, rejected.json_text) == ("unreadable", "")


def test_library_file_registers_measures_and_defaults_to_highest_version(
    spark, folders
):
    (folders / "mine.py").write_text(LIBRARY_SOURCE)
    run(folders, "measure", "--library", f"{folders}/mine.py", "--measure", "tests")
    assert (
        OutputTable(spark, f"{folders}/out/tests/results").latest().first().test_count
        == 1
    )


@pytest.mark.parametrize(
    ("command", "table"),
    [
        ("validate", "files"),
        ("normalize", "bundles"),
        ("land", "resources"),
        ("check-schemas", "schema_problems"),
        ("merge-resources", "resources"),
        ("merge-results", "results"),
        ("stream-screening", "results"),
    ],
)
def test_command_writes_output_table(spark, folders, command, table):
    run(folders, command, coded=table == "results")
    assert OutputTable(spark, f"{folders}/out/{table}").latest().count() > 0


def test_queries_are_listed_and_run_by_name(
    spark, tiny_dir, brute_force, tmp_path, capsys
):
    main(["list"])
    assert (
        "visit_counts: Each patient's number of qualifying visits"
        in capsys.readouterr().out
    )
    main(["query", tiny_dir, str(tmp_path), "--name", "visit_counts"])
    expected = [
        (r.key, len(r.qualifying_visits())) for r in brute_force(tiny_dir).patients
    ]
    assert_same_rows(spark.read.parquet(capsys.readouterr().out.strip()), expected)


def test_parse_period_accepts_year_or_date_range():
    assert parse_period("2020") == MeasurementPeriod.of_year(2020)
    assert parse_period("2018-07-01..2019-06-30").last_day == date(2019, 6, 30)


def test_registry_rejects_unknown_and_duplicate_measures():
    with pytest.raises(LookupError, match="cervical-screening@1.0.0"):
        MeasureRegistry().get("cervical-screening", "0.1")
    with pytest.raises(ValueError, match="twice"):
        MeasureRegistry().add(Measure("frailty", "1.0.0", ()))


def test_us_vocabulary_defines_all_required_valuesets_and_codes():
    assert {name for measure in BUILT_IN_MEASURES for name in measure.valuesets} <= {
        *US_VOCABULARY.valueset_ids
    }
    assert US_VOCABULARY.codes.keys() == EXAMPLE_VOCABULARY.codes.keys()
