"""Corpus operations against plain Python over small made-up texts.

The texts are invented for these tests, odd rows included: NULL and empty texts, repeated
rows, a NULL id, one very long text, and columns named like the operations' own.
"""

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedhouse.llm import chat, decontamination, language_model, licenses, near_duplicates, packing
from feedhouse.llm import passage_dedup, quality, repeats, suffix_dedup, tables, token_counts

WORD = re.compile("[^ \t-\r]+")


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["alpha", "beta", "Gamma", "délta", "x" + str(rng.randrange(900))]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    shared, base = prose(rng, 70), prose(rng, 120)
    out = [None, "", " \n\t ", "one", "two words", base, base, base.replace("Gamma", "gamma", 1)]
    out += [prose(rng, 40) + "\n" + shared + "\n" + prose(rng, 30) for _ in range(4)]
    out += [prose(rng, 9_000), "la " * 400, "Licensed under the Apache License, Version 2.0.\n" + prose(rng, 80)]
    return [*enumerate(out), (None, "a text without an id")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, 1, "x") for i, t in texts]
    return spark.createDataFrame(rows, "doc_id bigint, text string, kept int, row string")


def test_repeated_strings(docs, texts):
    raw = [(t or "").encode() for _, t in texts]
    seen = Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    want = Counter()
    for (doc, _), b in zip(texts, raw):
        gone = np.zeros(len(b), bool)
        for i in range(len(b) - 199):
            if seen[b[i : i + 200]] > 1:
                gone[i : i + 200] = True
        want[doc, np.frombuffer(b, np.uint8)[~gone].tobytes(), int(gone.sum())] += 1
    got = suffix_dedup.remove_repeated_strings(docs).select("doc_id", "kept", "n_removed").collect()
    assert Counter((r[0], bytes(r[1]), r[2]) for r in got) == want


def test_broadcasts_are_bounded_by_memory(spark):
    # a million equal numbers: some KB in a file
    rows = spark.range(10).select("id", F.array_repeat(F.lit(7), 1_000_000).alias("many"))
    stored = tables.keep(rows, "compressible")
    plans = [spark.range(99).join(tables.broadcast_if_small(df), "id") for df in (stored, stored.select("id"))]
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in plans]
    assert "SortMergeJoin" in plans[0] and "BroadcastHashJoin" in plans[1]


def test_suffix_order():
    text = np.frombuffer(b"banana bandana banana band" + bytes(20), np.uint8)
    at = np.arange(26)
    order, shared = suffix_dedup.sort_suffixes(text, at, np.zeros(26, int), 12)
    cut = [text[i : i + 12].tobytes() for i in order]
    assert cut == sorted(cut)
    assert shared.tolist() == [0, *(len(os.path.commonprefix(p)) for p in zip(cut, cut[1:]))]


def test_repeated_passages(docs, texts):
    seen, want = set(), Counter()
    for doc, text in sorted(texts, key=lambda r: -1 if r[0] is None else r[0]):
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                keep[i : i + 20] = [False] * 20
            seen.add(window)
        want[doc, b" ".join(w for w, k in zip(words, keep) if k).decode(), keep.count(False)] += 1
    got = passage_dedup.remove_repeated_passages(docs, joined=True)
    assert Counter((r.doc_id, r.kept, r.n_removed) for r in got.collect()) == want


@pytest.fixture(scope="module")
def odd_ids(spark):
    """Rows without an id, rows that repeat one, and empty texts among both."""
    rng = random.Random(11)
    shared = prose(rng, 60)
    texts = [shared, prose(rng, 9) + " " + shared, "", None, prose(rng, 50), shared, prose(rng, 80), shared + " " + prose(rng, 50)]
    rows = [(i, t) for i, t in zip([None, None, None, 7, 7, 7, 3, 7], texts)] + [(None, texts[4]), (7, ""), (3, "a few words")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    ordered = df.orderBy("doc_id", F.xxhash64(F.col("text").cast("binary"))).collect()
    return df, [(r.doc_id, r.text) for r in ordered]


def test_rows_without_own_id_are_cut_by_themselves(odd_ids):
    docs, rows = odd_ids
    raw = [(t or "").encode() for _, t in rows]
    seen = Counter(b[i : i + 200] for b in raw for i in range(len(b) - 199))
    want = Counter()
    for (doc, _), b in zip(rows, raw):
        gone = {k for i in range(len(b) - 199) if seen[b[i : i + 200]] > 1 for k in range(i, i + 200)}
        want[doc, bytes(c for k, c in enumerate(b) if k not in gone)] += 1
    got = suffix_dedup.remove_repeated_strings(docs).collect()
    assert Counter((r.doc_id, bytes(r.kept)) for r in got) == want

    seen, want = set(), Counter()
    for doc, text in rows:
        words, gone = (text or "").split(), set()
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            gone |= {*range(i, i + 20)} if window in seen else set()
            seen.add(window)
        want[doc, " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    got = passage_dedup.remove_repeated_passages(docs, joined=True).collect()
    assert Counter((r.doc_id, r.kept) for r in got) == want


def test_near_duplicate_groups(docs, texts):
    rows = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, width=2).collect()}
    sets = {}
    for doc, text in texts:
        words = WORD.findall((text or "").lower())
        sets[doc] = set(zip(words, words[1:])) or {*map(tuple, [words] if words else [])}
        assert rows[doc].n_shingles == len(sets[doc])
    assert [rows[i].component_id for i in range(9)] == [0, 1, 2, 3, 4, 5, 5, 5, 8]
    assert rows[None].component_id is None and rows[None].kept


def test_large_groups_are_dealt_to_several_tasks(docs, texts, monkeypatch):
    monkeypatch.setattr(repeats, "GROUP_ROWS", 2)
    test_repeated_strings(docs, texts)
    test_repeated_passages(docs, texts)
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 100)  # less than one of the copies has
    test_near_duplicate_groups(docs, texts)


def test_bigram_scores(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, 30)) for i in range(40)] + [(40, None)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = language_model.train(df.where("doc_id >= 8"), shard_bits=2)
    got = {r.doc_id: r for r in language_model.score_texts(df, model, F.col("doc_id") < 8).collect()}

    def tokens(text):
        low = "".join(c.lower() if c.isascii() else c for c in text or "")
        return [None, *WORD.findall(low), ""]

    pairs = Counter(p for i, t in rows if i >= 8 for p in zip(tokens(t), tokens(t)[1:]))
    count, kinds, total, after = Counter(), Counter(), Counter(), {}
    for (a, b), n in pairs.items():
        count[b] += n
        kinds[b] += 1
        total[a] += n
        after.setdefault(a, Counter())[min(n, 3)] += 1

    def discounts(values):
        return language_model.discounts(*(sum(v == k for v in values) for k in (1, 2, 3, 4)))

    d2, d1 = discounts(pairs.values()), discounts(kinds.values())
    spare = sum(d1[min(k, 3)] for k in kinds.values()) / len(pairs)
    for i, text in rows:
        score = base = 0.0
        for a, b in zip(tokens(text), tokens(text)[1:]):
            low = max(kinds[b] - d1[min(kinds[b], 3)], 0) / len(pairs) + spare / (len(count) + 1)
            left = sum(d2[k] * n for k, n in after[a].items()) / total[a] if a in after else 1
            score += math.log10(max(pairs[a, b] - d2[min(pairs[a, b], 3)], 0) / max(total[a], 1) + left * low)
            base += math.log10((count[b] + 1) / (count.total() + len(count) + 1))
        assert got[i].score == pytest.approx(score) and got[i].base_score == pytest.approx(base)


def test_shards_grow_with_the_texts(spark, monkeypatch):
    df = spark.createDataFrame([("x" * 1000,)] * 8 + [(None,)], "text string")
    found = []
    for size in (1 << 20, 125, 62, 10, 1):
        monkeypatch.setattr(language_model, "SHARD_BYTES", size)
        found.append(language_model.shard_bits_for(df))
    assert found == [6, 6, 8, 10, 12]
    assert language_model.shard_bits_for(df.limit(0)) == 6


def test_prefix_token_counts(docs, texts):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no folder with the vocabulary")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = token_counts.count_tokens(docs, path, limit=50)
    assert Counter((r.doc_id, r.n_tokens) for r in got.collect()) == Counter((i, len(model.encode(t or ""))) for i, t in texts)
    counter = token_counts.PrefixCounts(path)
    for text in ("", " ", "  a  b ", "\n\n a", "a▁b", "</s>[INST] ok", "été a   "):
        for limit in range(len(model.encode(text)) + 1):
            best = max(i for i in range(len(text) + 1) if len(model.encode(text[:i])) <= limit)
            assert counter.longest_prefix(text, limit, counter.table(text)) == best
    rng = random.Random(4)
    letters = ["abcdeinorst", "ABCxyz019+/=", "的一是不了人我在有他", "\n\tab", "éüß😀\x00▁", "aaab", "</s>_."]
    for _ in range(150):
        text = "".join(rng.choice(rng.choice(letters)) for _ in range(60)) + "international" * 3
        want = [len(model.encode(text[:end])) if end else 1 for end in range(len(text) + 1)]
        assert counter.prefixes(text) == want
    text = "".join(rng.choice(rng.choice(letters[:4])) for _ in range(100_000))
    end = counter.longest_prefix(text, 4096, counter.table(text))
    assert [len(model.encode(text[:e])) <= 4096 for e in range(end, end + 30)] == [True] + [False] * 29
    assert max(map(len, counter)) <= token_counts.MAX_CHUNK


def test_token_counts_of_chosen_prefixes(spark):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
    if not os.path.exists(path):
        pytest.skip("TOKENIZER_DIR names no folder with the vocabulary")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = ["", " ", "  a  b ", "\n\n a", "a▁b", "▁", "</s>[INST] ok", "été a   ", "An  unbelievable\tstory 的一是 2024-01-05. "]
    rows = [(t, [*range(-1, len(t) + 3), None]) for t in texts] + [(None, [5]), ("no lengths", None), ("none asked", [])]
    got = token_counts.count_prefix_tokens(spark.createDataFrame(rows, "text string, ends array<int>"), path, "ends", id_col="text")
    want = [
        (t, ends, ends and [None if e is None else len(model.encode((t or "")[: max(e, 0)])) for e in ends]) for t, ends in rows
    ]
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_quality_measures(docs, texts):
    weights = quality.bucket_weights(docs, F.lit(True), "text")
    got = quality.judge(docs, weights).select("row.doc_id", "n_words", "n_repeat_words", "kept").collect()
    want = Counter()
    for doc, text in texts:
        words = WORD.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        want[doc, len(words), len(again), len(words) >= 50 and 100 * len(again) <= 50 * len(words)] += 1
    assert Counter(map(tuple, got)) == want


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_quality_of_documents_without_label(spark, size):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], size)
    docs, labels = (tables.read_table(spark, folder, name) for name in ("documents", "labels"))
    hidden = F.col("doc_id") % 4 == 1
    judged = quality.judge_by_labels(docs, labels.where(~hidden)).where("not base_failed")
    judged = judged.join(labels.where(hidden & (F.coalesce("toxic", F.lit(0)) == 0)), "doc_id").join(docs, "doc_id")
    wrong = F.sum((F.col("kept") != (F.col("quality") == 1)).cast("int"))
    rows = judged.groupBy("lang", "quality").agg(wrong.alias("wrong"), F.count("*").alias("n")).collect()
    # two, as the smaller corpus has a dozen labelled documents in some languages
    assert rows and all(r.wrong <= max(2, 0.02 * r.n) for r in rows), rows


def test_quality_threshold():
    steps = np.array([-900, -700, -300, -299])
    assert quality.best_cut(steps, np.array([0, 0, 5, 1]), np.array([2, 1, 0, 0])) == pytest.approx(-0.4995)
    assert quality.best_cut(steps, np.array([1, 1, 5, 1]), np.zeros(4, int)) == -0.9
    assert quality.best_cut(steps, np.zeros(4, int), np.ones(4, int)) == -math.inf


def test_license_statements(spark):
    rows = [
        (1, "Licensed under the Apache License,\nVersion 2.0."),
        (2, "mit license; MIT-LICENSE and cc by"),
        (3, None),
        (4, "SPDX-License-Identifier: MPL-1.1 is not a name, the Mozilla Public License 1.1 is"),
    ]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.labels) for r in got] == [
        (8, 1, 3, 3, "apache,apache-2.0"),
        (7, 3, 0, 5, "cc-by,mit"),
        (0, 0, None, None, ""),
        (17, 0, None, None, "mpl-1.1"),
    ]


def spellings(expression: str) -> list[str]:
    """All texts that an expression of groups, options and alternatives matches."""
    group = re.search(r"\(\?:([^()]*)\)(\??)|\[([^]]*)\](\??)|(.)(\?)", expression)
    if not group:
        return expression.split("|")
    inner, letters = group[1], group[3]
    chosen = inner.split("|") if inner is not None else [letters[0], letters[-1]] if letters else [group[5]]
    chosen += [""] if group[2] or group[4] or group[6] else []
    return [t for c in chosen for t in spellings(expression[: group.start()] + c + expression[group.end() :])]


def test_every_license_name_is_found(spark):
    alone = {t for _, _, name in licenses.LICENSES for t in spellings(name)}
    short = {t for _, _, name in licenses.short_names() for t in spellings(name)}
    around = ("SPDX-License-Identifier: {}", "released\nunder {}", "covered by the {}", "License: {}")
    texts = sorted(alone | {a.format(t.upper()) for t in short for a in around})
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(8)
    missed = licenses.scan_licenses(df).where("labels = ''").collect()
    assert len(texts) > 1000 and [texts[r.doc_id] for r in missed] == []


def test_short_license_names(spark):
    want = {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2.1",
        "SPDX-License-Identifier: BSL-1.0": "bsl-1.0", "licensed under the GPL": "gpl", "AGPL v3": "agpl-3.0",
        "FreeBSD License": "bsd-2-clause", "released under the New BSD terms": "bsd-3-clause",
        "Released under MIT": "mit", "Er kam mit dem Zug": "", "Ruby and Python": "",
    }
    df = spark.createDataFrame(list(enumerate(want)), "doc_id bigint, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(df).collect()}
    assert {text: got[i] for i, text in enumerate(want)} == want


def test_conversations_read_back(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\s>", " </s>\n[OUT] x", "a [/INST", "", None, "$1 \\$2"]
    roles = ["user", "assistant", "sys]%5D", None]
    rows = [(i, j, r, t) for i, t in enumerate(texts) for j, r in enumerate(roles)]
    talks = chat.format_conversations(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"))
    for r in talks.collect():
        assert [tuple(t) for t in r.turns] == [(role or "", texts[r.conv_id] or "") for role in roles]


def test_benchmark_items(spark):
    rng = random.Random(8)
    items = [prose(rng, 40), prose(rng, 25), "too short", None]
    near = items[0].split()
    near[1] = "changed"
    rows = [(1, prose(rng, 50) + " " + items[0].upper()), (2, " ".join(near)), (3, prose(rng, 90)), (4, None), (5, items[1])]
    got = decontamination.find_items(
        spark.createDataFrame(rows, "doc_id bigint, text string"),
        spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string"),
    )
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 0), (2, 0), (5, 1)}


def test_benchmark_items_at_the_threshold(spark):
    """All pairs, with the words of each item changed until the similarity is just about 0.8."""
    rng = random.Random(12)
    items = [[f"w{rng.randrange(5000)}" for _ in range(rng.choice([30, 31, 44]))] for _ in range(150)]
    rows = []
    for words in items:
        near, at = list(words), rng.sample(range(len(words)), 2)
        for k in at[: rng.choice([1, 1, 2])]:
            near[k] = "new"
        rows.append(near[rng.randrange(3) :] + items[0][:6] * rng.choice([0, 1]))

    def shingles(words):
        return Counter(zip(*(words[k:] for k in range(5))))

    want = {}
    for d, text in enumerate(rows):
        for i, words in enumerate(items):
            size = min(len(words), len(text))
            for start in range(len(text) - size + 1):
                a, b = shingles(text[start : start + size]), shingles(words)
                if (alike := (a & b).total() / (a | b).total()) >= 0.8:
                    want[d, i] = max(alike, want.get((d, i), 0))
    as_table = [(i, " ".join(words)) for i, words in enumerate(rows)], [(i, " ".join(words)) for i, words in enumerate(items)]
    got = decontamination.find_items(
        spark.createDataFrame(as_table[0], "doc_id bigint, text string"), spark.createDataFrame(as_table[1], "item_id bigint, text string")
    ).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in got} == pytest.approx(want)
    assert sum(alike < 0.83 for alike in want.values()) >= 5 and len(want) < len(rows)


def test_no_other_boundaries_pad_less():
    rng = random.Random(8)

    def padded(bounds, sizes):
        return sum(n * min(b for b in bounds if b >= size) for size, n in sizes)

    for _ in range(300):
        lengths = sorted(rng.sample(range(40), rng.randint(1, 9)))
        counts = [rng.choice([1, 1, 2, 50]) for _ in lengths]
        buckets, sizes = rng.randint(1, 5), [*zip(lengths, counts)]
        got = packing.best_boundaries(lengths, counts, buckets)
        assert len(got) <= buckets
        others = (
            [*some, lengths[-1]] for k in range(buckets) for some in itertools.combinations(lengths[:-1], k)
        )
        assert padded(got, sizes) == min(padded(o, sizes) for o in others)
    assert packing.best_boundaries([], [], 4) == []


def test_batches(docs, spark):
    assert packing.best_boundaries([1, 2, 5, 6, 20], [9, 9, 9, 9, 1], 3) == [2, 6, 20]
    rows = packing.pack(docs, packing.word_tokens(F.col("text")), batch_tokens=500).collect()
    assert len(rows) == docs.count()
    padded = Counter()
    for r in rows:
        padded[r.padded_to, r.batch] += r.padded_to
    assert all(total <= max(500, bound) for (bound, _), total in padded.items())
    assert all(r.padded_to == r.n_tokens for r in rows if r.n_tokens > 500)
    assert packing.pack(docs.limit(0), F.lit(1)).count() == 0
    long = packing.pack(spark.createDataFrame([(1, 9), (2, 9), (None, 8)], "doc_id int, n int"), F.col("n"), batch_tokens=5)
    assert sorted((r.padded_to, r.batch) for r in long.collect()) == [(8, 0), (9, 0), (9, 1)]
