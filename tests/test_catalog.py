"""Tests for the partition listing reports."""

import pytest

from gridtriage.catalog import queries, sql
from tests.support import assert_matches_sql, make_query_sql_params


@pytest.mark.parametrize("query, expected", make_query_sql_params(queries, sql))
def test_report_matches_reference_sql(spark, data_dir, query, expected):
    assert_matches_sql(query(spark, data_dir), expected, data_dir)
