"""Compare each named query that has reference SQL against the result of running that SQL in DuckDB."""

import re
from functools import partial

import pytest

from castmart.catalog import named_queries
from castmart.runtime import run_concurrently
from castmart.sqlfiles import read_sql, sql_names
from tests.support import assert_same_rows, duckdb_rows, get_physical_plan

QUERIES = named_queries()
QUERY_NAMES_WITH_SQL = sorted(QUERIES.keys() & sql_names())


@pytest.mark.parametrize("name", QUERY_NAMES_WITH_SQL)
def test_query_matches_reference_sql(
    spark, sample_data, awkward_data, empty_data, name
):
    def run_and_compare(data_dir: str):
        columns, expected = duckdb_rows(read_sql(name), data_dir)
        result_df = QUERIES[name](spark, data_dir)
        assert result_df.columns == columns
        assert_same_rows(result_df.collect(), expected)
        assert expected or data_dir == empty_data
        return result_df

    for result_df in run_concurrently(
        spark,
        *(
            partial(run_and_compare, data)
            for data in (sample_data, awkward_data, empty_data)
        )
    ):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython",
            get_physical_plan(result_df),
        )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - sql_names()))
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_data, name
):
    assert QUERIES[name](spark, empty_data).collect() == []
