"""Compare every query and recipe that has an exact result with a pure Python reference."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cohortflow.queries.catalog import QUERIES
from tests.brute_force import EXPECTED
from tests.brute_force.expected import SAMPLES_ONLY
from tests.support import assert_same_rows, assert_scalable_plan, before_each_write

# These queries have no exact expected rows, so they are covered by dedicated tests.
TESTED_ELSEWHERE = {
    "approx_patients_per_valueset",
    "approx_result_percentiles",
    "export_patient_bundles",
    "length_of_stay_model",
    "screening_gap_model",
    "screening_text_report",
    "statin_text_report",
    "user_supplied_measures",
    "validate_partner_files",
    "validate_resource_schemas",
}


def test_all_queries_have_tests():
    assert set(QUERIES) == set(EXPECTED) | TESTED_ELSEWHERE


@pytest.fixture(scope="module")
def comparisons(spark, brute_force, request):
    """Run the selected comparisons concurrently, since each leaves most cores idle."""

    def compare(name, data_dir):
        expected = list(EXPECTED[name](brute_force(data_dir)))
        assert expected, "the data gives this query nothing to find"
        result_df = QUERIES[name](spark, data_dir)
        assert_same_rows(result_df, expected)
        assert_scalable_plan(result_df)

    selected = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    cases = [
        (item.callspec.params["name"], item.callspec.params["folder"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    with before_each_write(assert_scalable_plan):
        yield {
            (name, dir_fixture): pool.submit(
                compare, name, request.getfixturevalue(dir_fixture)
            )
            for name, dir_fixture in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "folder"),
    [(name, "sample_dir") for name in EXPECTED]
    + [(name, "odd_dir") for name in EXPECTED if name not in SAMPLES_ONLY],
)
def test_query_matches_brute_force(comparisons, name, folder):
    comparisons[name, folder].result()
