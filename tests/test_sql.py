"""Compare queries that have a SQL equivalent with the result of running that SQL in DuckDB."""

from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pytest

from cohortflow.queries import sql
from cohortflow.queries.catalog import QUERIES
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def database(sample_dir):
    with duckdb.connect() as connection:
        for table_path in Path(sample_dir).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        yield connection


def in_utc(value):
    return value.replace(tzinfo=UTC) if isinstance(value, datetime) else value


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_sql_equivalent(spark, database, sample_dir, name):
    expected = database.sql(sql.build_statement(name))
    result_df = QUERIES[name](spark, sample_dir)
    assert result_df.columns == expected.columns
    assert_same_rows(
        result_df, [tuple(map(in_utc, row)) for row in expected.fetchall()]
    )
