"""The audit of filter orders against a plain replay of every order."""

import random
import re
from collections import Counter
from itertools import permutations

from feedhouse.llm import filter_audit

WORD = re.compile("[^ \t-\r]+")


def plain(rows, labels):
    first = {}
    for i, text, _ in rows:
        if i is not None:
            first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = ({i for i, *flags in labels if i is not None and flags[k] == 1} for k in (0, 1))
    want, shapley = {}, Counter()
    for part in {lang or "" for _, _, lang in rows}:
        fails = []
        for i, text, lang in rows:
            if (lang or "") != part:
                continue
            text = text or ""
            words = WORD.findall(text)
            of = {"A"} if len(words) < 100 else set()
            of |= {"B"} if 100 * len(set(words)) < 80 * len(words) else set()
            of |= {"C"} if 100 * len(re.findall("[A-Z]", text)) > 10 * len(text) else set()
            of |= {"D"} if re.search("[#$%&*|]", text) else set()
            of |= {"E"} if i is not None and i > first[text] else set()
            fails.append((of, i in good, i in toxic))
        for order in map("".join, permutations("ABCDE")):
            left = fails
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                all_failing = sum(f in d[0] for d in fails)
                want[part, order, step] = (
                    len(left), len(gone), all_failing - len(gone), sum(d[0] == {f} for d in fails),
                    sum(d[1] for d in gone), sum(d[2] for d in gone),
                )
                shapley[part, f] += len(gone)
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in want.items()}


def test_every_order_is_replayed(spark):
    rng = random.Random(6)

    def text():
        words = [f"w{rng.randrange(rng.choice([40, 900]))}" for _ in range(rng.choice([20, 120, 300]))]
        words = [w.upper() if rng.random() < 0.1 else w for w in words] * rng.choice([1, 1, 2])
        return " ".join(words + ["a|b"] * (rng.random() < 0.3) + ["NAMES"] * rng.choice([0, 90]))

    rows = [(i, text(), rng.choice(["en", "de", None, ""])) for i in range(120)]
    rows += [(200 + i, rng.choice(rows[:40])[1], "en") for i in range(60)] + [(300 + i, rows[0][1], "fr") for i in range(200)]
    rows += [(400, None, "en"), (401, "", "en"), (402, " \n", "fr"), (None, rows[1][1], "en"), (None, rows[1][1], "en")]
    rows += [rows[0], rows[0], (403, "é" * 50_000 + " x" * 20_000, "en")]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 320, 2)] + [(2, 1, 1), (2, 0, 0), (None, 1, 1)]
    docs = spark.createDataFrame([(*r, 5, "x") for r in rows], "doc_id bigint, text string, lang string, mask int, part string")
    got = filter_audit.audit(docs, spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")).collect()
    columns = (*filter_audit.COUNTS, "shapley")
    assert len(got) == 4 * 600 - 600 * (len({r[2] or "" for r in rows}) == 3)
    assert {(r.part, r.filter_order, r.step): tuple(r[c] for c in columns) for r in got} == plain(rows, labels)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, lang string")
    assert filter_audit.audit(docs, spark.createDataFrame([], "doc_id bigint, quality int, toxic int")).count() == 0
