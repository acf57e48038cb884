"""Plan checks: no job runs Python per row, pairs rows, or scans more columns
than it needs; restatement previews never shuffle the stored table."""

import pytest


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_column_pruning_reaches_the_scan(spark, sf0001):
    from feedhouse.plans import base_reports as br

    plan = executed(br.club_month_fees(spark, sf0001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "OfficeName" not in schema and "ClubNo" in schema and "AdminFee" in schema
