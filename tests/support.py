"""Test helpers for building inputs, comparing results and inspecting Spark execution."""

import json
import re
from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from unittest.mock import patch

from pyspark.sql import DataFrameWriter

from cohortflow.sources.documents import DOCUMENT_SCHEMA

JSON_COLUMNS = ("resource_json", "bundle_json", "value_json")
# The only Python UDFs allowed in a plan: both parse JSON nested too deeply for Spark SQL.
PYTHON_UDF_NAMES = {"split_refused_documents", "extensions_within"}


def create_documents_df(spark, contents):
    """Create one document row per string or JSON value, using its index as the file path."""
    texts = [
        content if isinstance(content, str) else json.dumps(content)
        for content in contents
    ]
    rows = [(str(index), "sender", None, text) for index, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).coalesce(2)


def nested(resource_json, depth):
    """Wrap a resource's JSON text in `depth` nested Bundles."""
    return (
        '{"resourceType":"Bundle","entry":[{"resource":' * depth
        + resource_json
        + "}]}" * depth
    )


def collect_rows(df):
    """Collect rows as tuples, with timestamps in UTC and JSON columns parsed."""
    table = df.toArrow()
    columns = [
        (
            [parse_json_text(text) for text in table[name].to_pylist()]
            if name in JSON_COLUMNS
            else table[name].to_pylist()
        )
        for name in df.columns
    ]
    return list(zip(*columns))


def parse_json_text(text):
    return text and json.loads(text, parse_float=Decimal)


def written_as(text):
    """Parse JSON, representing each number as a list of characters to preserve its formatting."""
    return json.loads(text, parse_float=list, parse_int=list)


def frozen(value):
    """Recursively convert a value to a hashable form that ignores dict key order."""
    if isinstance(value, dict):
        return frozenset((key, frozen(item)) for key, item in value.items())
    return tuple(map(frozen, value)) if isinstance(value, list | tuple) else value


def assert_same_rows(df, expected_rows):
    actual = Counter(map(frozen, collect_rows(df)))
    expected = Counter(map(frozen, expected_rows))
    missing, extra = (
        sorted(diff, key=repr)[:3] for diff in (expected - actual, actual - expected)
    )
    assert (
        not missing and not extra
    ), f"{df.columns}\nmissing: {missing}\nunexpected: {extra}"


def get_formatted_plan(df):
    """Return the `explain("formatted")` output. Capturing stdout would not be thread-safe."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def assert_scalable_plan(df):
    """Assert that the query plan has no operators that scale poorly.

    Rejects Cartesian and nested loop joins, single-partition shuffles, and any Python execution
    other than the Arrow UDFs in `PYTHON_UDF_NAMES`.
    """
    plan = get_formatted_plan(df)
    assert not re.findall(
        r"BatchEval|Pandas|InArrow|Cartesian|NestedLoop|SinglePartition", plan
    )
    udf_names = re.findall(r"\) ArrowEvalPython\nInput.*\nArguments: \[(\w*)", plan)
    assert set(udf_names) <= PYTHON_UDF_NAMES and bool(udf_names) == ("Python" in plan)


@contextmanager
def before_each_write(inspect):
    """Within the context, call `inspect` on each DataFrame before any thread writes it."""

    def wrap_write(write):
        def inspect_and_write(writer, *args, **options):
            inspect(writer._df)
            return write(writer, *args, **options)

        return inspect_and_write

    wrappers = {
        name: wrap_write(getattr(DataFrameWriter, name))
        for name in ("save", "parquet", "text")
    }
    with patch.multiple(DataFrameWriter, **wrappers):
        yield


def measure_max_shuffle_read_rows(spark, action, log_dir):
    """Run `action` and return the maximum shuffle rows read by any task, from the event log."""
    return max(_collect_task_metrics(spark, action, log_dir, "Total Records Read"))


def measure_shuffle_write_bytes(spark, action, log_dir):
    """Run `action` and return the total shuffle bytes written by its tasks, from the event log."""
    return sum(_collect_task_metrics(spark, action, log_dir, "Shuffle Bytes Written"))


def _collect_task_metrics(spark, action, log_dir, metric_name):
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "action",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(log_dir.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        action()
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    return map(
        int, re.findall(rf'"{metric_name}":(\d+)', (log_dir / "action").read_text())
    )


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
