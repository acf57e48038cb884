"""The command line runs the loads in the current Spark session."""

import os

from feedhouse.__main__ import main
from feedhouse.sinks.warehouse import Warehouse
from tests.test_delimited import HEADERS, ROWS, TARGETS


def write(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_load_fixed_and_restate(spark, workdir):
    layout = write(f"{workdir}/layout.csv", ["Field_Name,Start,End", "id,1,4", "name,5,10"])
    src = write(f"{workdir}/landing/roster/a.txt", ["0001Ann", "0002Bo"])
    wh_dir = f"{workdir}/wh"
    assert main(["load-fixed", "--file", src, "--layout", layout, "--warehouse", wh_dir, "--table", "roster"]) == 0
    assert sorted(tuple(r) for r in Warehouse(spark, wh_dir).read_table("roster").collect()) == [
        ("0001", "Ann"), ("0002", "Bo")
    ]
    rows = ["feed,position,source_header,target_column,target_type"]
    for i, (h, t) in enumerate(zip(HEADERS, TARGETS), start=1):
        typ = "date" if t == "TransactionDate" else '"decimal(18,2)"' if t == "AdminFee" else "string"
        rows.append(f"tx,{i},{h},{t},{typ}")
    rows.append("tx,29,,Extract_T,timestamp")
    mapping = write(f"{workdir}/mapping.csv", rows)
    feed = write(f"{workdir}/landing/tx/a.K5520D00", [",".join(HEADERS)] + ROWS)
    assert main(["restate", "--file", feed, "--mapping", mapping, "--feed", "tx", "--warehouse", wh_dir,
                 "--table", "tx"]) == 0
    assert Warehouse(spark, wh_dir).read_table("tx").count() == 3
