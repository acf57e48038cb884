"""Layout inference recovers the fields of lines rendered from a known layout."""

import random
import string

from feedhouse.plans.layout_inference import position_profile, propose_layout

# A layout whose fields are either separated by padding or run from digits
# straight into letters; values are made up for the test.
LAYOUT = [("id", 1, 6), ("name", 7, 20), ("city", 21, 35), ("amount", 36, 45)]


def render(rnd: random.Random) -> str:
    id_ = "".join(rnd.choice(string.digits) for _ in range(6))
    name = "".join(rnd.choice(string.ascii_letters) for _ in range(rnd.randint(3, 10)))
    city = "".join(rnd.choice(string.ascii_letters) for _ in range(rnd.randint(3, 12)))
    amount = "".join(rnd.choice(string.digits) for _ in range(rnd.randint(2, 8)))
    return id_ + name.ljust(14) + city.ljust(15) + amount.ljust(10)


def test_recovers_field_starts(spark):
    rnd = random.Random(11)
    lines = [render(rnd) for _ in range(400)] + ["", "HDR20240101", "TRL00000400"]
    df = spark.createDataFrame([("f", v) for v in lines], "feed string, value string")
    got = propose_layout(position_profile(df)).orderBy("field_no").collect()
    assert [r.start_pos for r in got] == [s for _, s, _ in LAYOUT]
    assert got[-1].end_pos <= 45
    assert [r.end_pos for r in got[:-1]] == [e for _, _, e in LAYOUT[:-1]]


def test_profile_counts_characters(spark):
    df = spark.createDataFrame([("f", "ab 1"), ("f", "é"), ("f", "   ")], "feed string, value string")
    prof = {r.pos: (r.filled, r.digit, r.alpha, r.n_lines) for r in position_profile(df).collect()}
    assert prof[1] == (2, 0, 2, 2) and prof[3] == (0, 0, 0, 2) and prof[4] == (1, 1, 0, 2)
