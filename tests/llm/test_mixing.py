"""Mixes of made-up sources: targets, whole passes over the blocks, and equal reruns."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedhouse.llm import mixing


def test_targets():
    assert mixing.share_out([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    # the second stops at three times its size, and the rest is shared 1 to 3
    assert mixing.share_out([500, 10, 490], [1, 2, 3]) == [242.5, 30, 727.5]
    assert mixing.share_out([0, 0], [1, 2]) == [0, 0] and mixing.share_out([], []) == []


def test_permutations():
    for size in (1, 2, 3, 64, 65, 1000):
        for key in (0, 7):
            to = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
            assert sorted(to) == list(range(size))
    assert to.tolist() != sorted(to)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    rows = [(i, " ".join(["w"] * rng.randrange(400)), rng.choice(["a", "a", "a", "é", "z", None])) for i in range(900)]
    rows += [(1000, "w " * 30_000, "z"), (1001, "just these", "tiny"), (1002, None, "none"), (1003, " \n", "a")]
    return rows + [(None, "no id", "a"), (None, "no id", "a"), (5, "same id", "a"), (5, "same id", "a")]


def frame(spark, rows):
    return spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, text string, source string, size int, row string")


def test_sources_reach_their_targets(spark, rows):
    weights = {"a": 1, "é": 9, "z": 2, None: 3, "tiny": 1, "none": 4}
    docs, mixed = mixing.mix_sources(frame(spark, rows), weights, block_words=64, shard_slots=50)
    docs = {tuple(r.row): r for r in docs.collect()}
    assert Counter((r.id, r.source, r.size) for r in docs.values()) == Counter((i, s, len((t or "").split())) for i, t, s in rows)

    taken, times, slots = Counter(), defaultdict(Counter), Counter()
    for r in mixed.collect():
        taken[docs[tuple(r.row)].source] += r.n_words
        slots[r.shard, r.slot] += r.n_words
        for word in (r.from_word, r.from_word + r.n_words - 1):
            times[tuple(r.row)][word] += 1
    total = sum(r.size for r in docs.values())
    assert sum(taken.values()) == pytest.approx(total, rel=0.01) and max(slots.values()) == 64
    for source, r in {r.source: r for r in docs.values()}.items():
        assert r.target <= 3 * r.source_size and abs(taken[source] - r.target) <= 64
    assert taken["é"] == 3 * sum(r.size for r in docs.values() if r.source == "é")
    for row, words in times.items():
        assert max(words) < docs[row].size and max(words.values()) <= 6  # a stretch of one word counts twice


def test_reruns_agree(spark, rows):
    one = mixing.mixed_documents(frame(spark, rows), {"a": 2}).collect()
    two = mixing.mixed_documents(frame(spark, rows[::-1]).repartition(7), {"a": 2}).collect()
    assert Counter(one) == Counter(two) and all(r.taken <= 3 * r.size for r in one)


def test_nothing_to_mix(spark, rows):
    assert mixing.mixed_documents(frame(spark, rows).limit(0), {}).count() == 0
    empty = mixing.mixed_documents(frame(spark, [(1, None, None), (2, "", "a")]), {})
    assert sorted((r.doc_id, r.taken, r.target) for r in empty.collect()) == [(1, 0, 0.0), (2, 0, 0.0)]
