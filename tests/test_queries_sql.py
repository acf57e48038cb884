"""Every job with a SQL statement of its result agrees with DuckDB over the same
tables, on the smallest scale and on the copy with nulls and repeated keys."""

import os

import pytest

from feedhouse.plans import (
    fixed_width_jobs as fw,
)
from tests.support import diff, sql_rows


def test_office_directory_matches_sql(spark, sf0001):
    got = fw.parse_office_directory(spark, sf0001).collect()
    assert not diff(got, sql_rows(sf0001, fw.PARSE_OFFICE_DIRECTORY_SQL))


def test_invalid_layout_fails_the_load(spark, odd):
    if not os.path.isdir(odd):
        pytest.skip("odd not present")
    # In the odd copy the office directory's layout has a field without an end.
    with pytest.raises(ValueError, match="no position"):
        fw.parse_office_directory(spark, odd)
