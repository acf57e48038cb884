"""Membership counts on a small made-up table with expected rows."""

import datetime as dt

from feedhouse.plans.base_reports import members_in_force_by_month


def test_members_in_force(spark, workdir):
    rows = [
        ("a", "2023-11-02", "NEW"), ("a", "2023-11-02", "NEW"),  # a repeated row
        ("a", "2024-02-01", "CANCEL"), ("a", "2024-02-01", "NEW"),  # a cancellation wins its day
        ("b", "2024-02-03", "CANCEL"), ("b", "2024-02-20", None),  # back within the month
        ("c", "2024-02-28", "CANCEL"),  # never in force
        (None, "2022-01-01", "NEW"), ("d", None, "NEW"),
    ]
    rows = [(m, d and dt.date.fromisoformat(d), t) for m, d, t in rows]
    df = spark.createDataFrame(rows, "MemberNo string, TransactionDate date, TransType string")
    df.write.parquet(f"{workdir}/base_transactions.parquet")
    got = sorted(map(tuple, members_in_force_by_month(spark, workdir).collect()))
    assert got == [("202311", 1, 1, 0), ("202312", 1, 0, 0), ("202401", 1, 0, 0), ("202402", 1, 1, 1)]
    df.limit(0).write.mode("overwrite").parquet(f"{workdir}/base_transactions.parquet")
    assert members_in_force_by_month(spark, workdir).count() == 0
