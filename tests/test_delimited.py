"""Delimited feeds: header checks, mapping and lenient or strict typing."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from feedhouse.operators.delimited import Mapping, MappingColumn, header_check, typed_records

# The transaction feed's source headers and, below, the stored columns they fill,
# both in stored-column order.
HEADERS = [
    "CLUB NAME", "CLUB NO", "CLUB REGION", "GROUP", "SUB GROUP", "AGENT", "CAMPAIGN", "CAMPAIGN TYPE", "TRAN DATE",
    "ADMIN FEE", "PRIMARY", "ADULT", "DEPENDENT", "IND PLUS", "FAM PLUS", "IND-PREMIER", "FAM PREMIER", "RV/CYL", "A/R",
    "MEMBER #", "SALES REGION", "DO", "DO NAME", "EMPLOYEE #", "AGENT ID", "JOB", "ROLE", "TRANS",
]
TARGETS = [
    "ClubName", "ClubNo", "RegionNo", "GroupCode", "SubGroupCode", "AgentType", "CampaignCode", "CampaignType",
    "TransactionDate", "AdminFee", "PrimaryIndicator", "AdultIndicator", "DependantIndicator", "PlusProductIndicator",
    "FamilyPlusIndicator", "PremierProductIndicator", "FamilyPremierIndicator", "RVCyIIndicator", "ARIndicator",
    "MemberNo", "SalesRegion", "OfficeNo", "OfficeName", "EmployeeNo", "AgentID", "JobCode", "Rolecode", "TransType",
]


def mapping() -> Mapping:
    cols = []
    for i, (h, t) in enumerate(zip(HEADERS, TARGETS), start=1):
        typ = "date" if t == "TransactionDate" else "decimal(18,2)" if t == "AdminFee" else "string"
        cols.append(MappingColumn(i, h, t, typ))
    cols.append(MappingColumn(29, None, "Extract_T", "timestamp"))
    return Mapping(tuple(cols))


# Invented member transactions.
ROWS = [
    "  North  ,007,01,G1,S1,A,C01,WEB,2024-02-10,12.345,Y,N,N,Y,N,N,N,N,Y,000101,R1,10,Main,0042,A42,J1,R1,NEW",
    '"South, East",008,02,G2,S2,B,C02,MAIL,2024-4-1,-5,Y,Y,N,N,Y,N,N,N,N,000102,R2,11,Annex,0043,A43,J2,R2,RENEW',
    ",009,03,G3,S3,C,C03,WEB,03/05/2024,$5.00,N,N,Y,N,N,Y,N,Y,N,000103,R3,12,Depot,0044,A44,J3,R3,NEW",
]
EXPECTED = [
    ("000101", "North", "007", dt.date(2024, 2, 10), Decimal("12.35")),
    ("000102", "South, East", "008", dt.date(2024, 4, 1), Decimal("-5.00")),
    ("000103", None, "009", None, None),
]


def _pick(rows):
    return sorted((r.MemberNo, r.ClubName, r.ClubNo, r.TransactionDate, r.AdminFee) for r in rows)


def write(workdir, name, lines):
    p = os.path.join(workdir, name)
    with open(p, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    return p


def test_lines_header_check_and_records(spark):
    m = mapping()
    lines = [
        (1, 1, ",".join(HEADERS) + ","), (1, 2, ROWS[0] + ","), (1, 3, ""), (1, 4, ROWS[1] + ","), (1, 5, ROWS[2] + ","),
        (2, 1, ",".join(["SEQ"] + HEADERS)), (2, 2, "1," + ROWS[0]),
        (3, 1, ",".join(HEADERS[:27])),
        (4, 1, ",".join(HEADERS)),
        (5, 1, ",".join(HEADERS)), (5, 2, "only,three,cells"),
    ]
    ldf = spark.createDataFrame(lines, "file_id bigint, line_no int, line string")
    files = spark.createDataFrame([(i,) for i in (1, 2, 3, 4, 5, 6)], "file_id bigint")
    hc = {r.file_id: (r.n_columns, r.dropped, r.missing, r.ok) for r in header_check(ldf, files, m).collect()}
    assert hc[1] == (29, "", [], True)
    assert hc[2] == (29, "TRANS", ["TRANS"], False)
    assert hc[3] == (27, None, ["TRANS"], False)
    assert hc[4] == (28, None, [], True)
    assert hc[6][0] == 0 and not hc[6][3]
    recs = typed_records(ldf, header_check(ldf, files, m), m).collect()
    assert sorted((r.file_id, r.line_no) for r in recs) == [(1, 2), (1, 4), (1, 5), (5, 2)]
    assert _pick([r for r in recs if r.file_id == 1]) == EXPECTED
    short = [r for r in recs if r.file_id == 5][0]
    assert (short.ClubName, short.ClubNo, short.RegionNo, short.GroupCode) == ("only", "three", "cells", None)
