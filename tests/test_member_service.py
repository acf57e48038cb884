"""Calls and notices joined to members, on small made-up files with expected rows."""

import datetime as dt
from decimal import Decimal

import pytest

from feedhouse.plans.context import FeedContext
from feedhouse.plans.member_service import member_service_history, repeat_breakdowns

A, B, C = "000000001", "000000002", "000000003"


def roster(member, status, plan):
    return member + " " * 46 + status + " " * 4 + plan


def call(number, member, ts, service="TOW ", club="004"):
    return f"{number:012d}{member}{ts}{service}" + " " * 31 + club


FILES = {
    1: ("member_roster", [roster(C, "A", "GOLD")]),  # an older extract
    2: ("member_roster", ["HDR", roster(B, "L", "PLUS"), roster(A, "C", "GOLD"), roster(A, "A", "PLUS"), ""]),
    3: ("roadside_calls", [
        call(1, A, "20240131235959"), call(2, A, "20240207235959"), call(3, A, "20240215000000", "FUEL"),
        call(3, A, "20240215000000", "TIRE"), call(4, C, "20240101000000"), call(4, C, "20240101000001"),
        call(5, A, "20240230000000"), call(6, "12345678 ", "20240101000000"),
    ]),
    5: ("renewal_notices", [
        A + "20240301" + "0000001250", A + "20240301" + "0000001300", A + "20240301" + "-000009999",
        A + "20240201" + "0000099999", A + "20240399" + "0000000001", A + "20240401" + "      1300",
    ]),
}
FILES[4] = FILES[3]  # the same calls land again


@pytest.fixture(scope="module")
def root(spark, sf0001, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("tables"))
    tables = FeedContext(spark, sf0001).tables
    for name in ("column_mappings", "layout_fields"):
        getattr(tables, name).write.parquet(f"{out}/{name}.parquet")
    start = dt.datetime(2024, 6, 1)
    listing = [(f, feed, f"landing/{feed}/{f}.txt", 9, start + dt.timedelta(days=f), None) for f, (feed, _) in FILES.items()]
    spark.createDataFrame(listing, tables.feed_files.schema).write.parquet(f"{out}/feed_files.parquet")
    lines = [(f, n, text) for f, (_, texts) in FILES.items() for n, text in enumerate(texts, 1)]
    spark.createDataFrame(lines, tables.fixed_lines.schema).write.parquet(f"{out}/fixed_lines.parquet")
    return out


def test_member_service_history(spark, root):
    got = {r.member_no: tuple(r)[1:] for r in member_service_history(spark, root).collect()}
    assert got == {
        A: ("A", "PLUS", 3, dt.date(2024, 2, 15), 4, dt.date(2024, 3, 1), Decimal("13.00")),
        B: ("L", "PLUS", 0, None, 0, None, None),
    }


def test_repeat_breakdowns(spark, root):
    def repeated(days):
        return {(r.dispatch_club, r.service): (r.n_calls, r.n_repeated) for r in repeat_breakdowns(spark, root, days).collect()}

    # the second call comes exactly 7 days after the first, the next pair a second more than 7 days later
    assert repeated(7) == {("004", "TOW"): (4, 2), ("004", "FUEL"): (1, 0), ("004", "TIRE"): (1, 0)}
    assert repeated(8)["004", "TOW"] == (4, 3)
    assert repeated(1)["004", "TOW"] == (4, 1)
