"""Tests that rerunning a job against the same output is incremental and idempotent."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from cohortflow import MeasurementPeriod
from cohortflow.queries.catalog import QUERIES
from tests.brute_force import EXPECTED
from tests.support import assert_same_rows, collect_rows


def without_middle_files(files):
    sorted_files = files.sort_by("modified_at")
    return pa.concat_tables([sorted_files[:2], sorted_files[-2:]])


def without_old_deliveries(observations):
    cutoff = pa.scalar(
        datetime(2019, 6, 1, tzinfo=UTC), observations["last_updated"].type
    )
    return observations.filter(pc.greater(observations["last_updated"], cutoff))


INITIAL_LOAD_FILTERS = {
    "bundle_files": without_middle_files,
    "patients": lambda patients: patients[:20],
    "observations": without_old_deliveries,
}


@pytest.mark.parametrize(
    "name",
    [
        "upsert_resource_store",
        "upsert_screening_results",
        "multi_measure_job",
        "late_data_restatement",
    ],
)
def test_rerun_matches_fresh_run(spark, tiny_dir, brute_force, tmp_path, name):
    def run_query(table_filters):
        for path in Path(tiny_dir).glob("*.parquet"):
            filter_fn = table_filters.get(path.stem, lambda table: table)
            pq.write_table(filter_fn(pq.read_table(path)), tmp_path / path.name)
        return QUERIES[name](spark, str(tmp_path), output=f"{tmp_path}/out")

    expected = list(EXPECTED[name](brute_force(tiny_dir)))
    assert run_query(INITIAL_LOAD_FILTERS).count() < len(expected)
    assert_same_rows(run_query({}), expected)
    output_paths = sorted((tmp_path / "out").rglob("*"))
    assert_same_rows(run_query({}), expected)
    assert sorted((tmp_path / "out").rglob("*")) == output_paths


def test_results_update_when_measurement_period_changes(
    spark, tiny_dir, brute_force, tmp_path
):
    query = QUERIES["upsert_screening_results"]
    output = str(tmp_path)
    previous_rows = collect_rows(
        query(spark, tiny_dir, MeasurementPeriod.of_year(2010), output, loads=1)
    )
    current_df = query(spark, tiny_dir, output=output, loads=1)
    assert_same_rows(
        current_df, EXPECTED["upsert_screening_results"](brute_force(tiny_dir))
    )
    assert set(previous_rows) != set(collect_rows(current_df))
