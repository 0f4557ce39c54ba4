import pytest
from pyspark.errors import PySparkException

from cohortflow.operators.batch_log import BatchLog
from cohortflow.operators.upsert import MergeOnReadTable
from cohortflow.session import run_concurrently
from cohortflow.storage import (
    OutputTable,
    expand_glob,
    materialize,
    create_scratch_dir,
    scratch_scope,
)
from tests.support import assert_same_rows

SCHEMA = "key int, version int, value string"


def with_runtime_failure(df):
    return df.where("assert_true(rand() > 2) IS NULL")


def test_scratch_tables_are_written_under_shared_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert all(checkpoint_dir.removeprefix("file:") in path for path in files)


def test_scratch_scope_removes_only_dirs_created_in_scope(spark):
    unscoped_dir = create_scratch_dir(spark)
    with scratch_scope(spark):
        [scoped_dir] = run_concurrently(spark, [lambda: create_scratch_dir(spark)])
        assert expand_glob(spark, scoped_dir)
    assert expand_glob(spark, unscoped_dir)
    assert not expand_glob(spark, scoped_dir)


def test_failed_write_preserves_previous_results(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path))
    table.publish(spark.range(2))
    with pytest.raises(PySparkException):
        table.publish(with_runtime_failure(spark.range(5)))
    assert table.latest().count() == 2
    table.publish(spark.range(3))
    assert table.latest().count() == 3


def test_append_once_is_idempotent_per_label(spark, tmp_path):
    log = OutputTable(spark, str(tmp_path))
    for label in ("a", "b", "a"):
        log.append_once(spark.range(2), label)
    assert log.everything().count() == 4


def test_batch_log_compacts_commits_as_batches_accumulate(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint", ["id"])
    for batch_id in range(11):
        for _ in range(2):
            log.append_once(
                spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
            )
        assert len(log.live_commits()) == (batch_id + 1).bit_count()
    with pytest.raises(PySparkException):
        log.append_once(with_runtime_failure(spark.range(1)), 11)
    assert_same_rows(log.read(), [(i, i) for i in range(11)])


def test_reading_table_without_commits_requires_schema(spark, tmp_path):
    table = OutputTable(spark, str(tmp_path / "missing"))
    assert table.latest("id int").count() == 0
    with pytest.raises(FileNotFoundError):
        table.latest()


def test_commit_rejects_path_traversal_in_label(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        OutputTable(spark, str(tmp_path)).commit(spark.range(1), "../elsewhere")


@pytest.fixture
def keyed(spark, tmp_path):
    return MergeOnReadTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["version"], max_deltas=3
    )


def test_upsert_keeps_latest_version_and_writes_only_deltas(spark, keyed):
    def create_df(*rows):
        return spark.createDataFrame(rows, SCHEMA)

    initial_rows = [(key, 1, f"first {key}") for key in range(5000)]
    keyed.upsert(create_df(*initial_rows), "first")
    keyed.upsert(
        create_df((0, 2, "newer"), (0, 3, "newest"), initial_rows[4]), "second"
    )
    keyed.upsert(create_df((1, 0, "older"), (5000, 0, "new")), "third")
    assert keyed.table.latest().count() == 2
    keyed.upsert(create_df((2, 9, "same load again")), "third")
    keyed.upsert(create_df(), "empty")
    with pytest.raises(PySparkException):
        keyed.upsert(with_runtime_failure(create_df((3, 9, "lost"))), "failed")

    expected = [(0, 3, "newest"), *initial_rows[1:], (5000, 0, "new")]
    assert_same_rows(keyed.read(), expected)
    assert keyed.loads() == ["first", "second", "third", "empty"]
    assert not keyed.superseded()

    keyed.upsert(create_df((0, None, "undated")), "one-too-many")
    assert_same_rows(keyed.table.latest(), expected)
    assert len(keyed.superseded()) == 4


def test_deltas_as_large_as_base_table_trigger_compaction(spark, keyed):
    for load_id, num_rows in enumerate([10, 5000, 10]):
        df = spark.range(num_rows).selectExpr(
            "int(id) AS key", f"{load_id} AS version", "'' AS value"
        )
        keyed.upsert(df, str(load_id))
    assert len(keyed.superseded()) == 2
    assert_same_rows(keyed.read().groupBy("version").count(), [(1, 4990), (2, 10)])
