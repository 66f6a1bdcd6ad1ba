"""Targets of a mix against plain filling, and which documents it takes (all texts made up)."""

import random
from collections import Counter

import pytest

from wardstat.llm.mixing import MOST_EPOCHS, SOURCE_WEIGHTS, mix, mixed_documents, source_targets
from wardstat.llm.quality import train


def _filled(sizes):
    """Share all words by weight; hold sources at their limit and share the rest, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: SOURCE_WEIGHTS[i % 3] for i, s in enumerate(order)}
    held, total = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in held]
        left, weight = total - sum(held.values()), sum(weights[s] for s in free)
        share = {s: left * weights[s] / weight for s in free}
        over = [s for s in free if share[s] > MOST_EPOCHS * sizes[s]]
        if not over:
            return held | share
        held |= {s: MOST_EPOCHS * sizes[s] for s in over}


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {s: int(10 ** rng.uniform(0, 6)) for s in [None, "b", "a", "é", "Z", "c", "d"]}
    found = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: pytest.approx(r.target) for r in found} == _filled(sizes)


def test_good_documents_are_taken_more_often(spark):
    rng = random.Random(5)
    prose = lambda: " ".join("".join(rng.choice("aeiorst") for _ in range(rng.randint(2, 8))) for _ in range(40)) + "."
    junk = lambda: " ".join(rng.choice(["$$", "!!", "BUY", "#1"]) for _ in range(40))
    rows = [(i, prose() if i % 3 else junk(), "ab"[i % 2], int(i % 3 > 0)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality int")
    found = mix(docs, train(docs.where("doc_id < 600"), docs.where("doc_id < 600"))).where("doc_id >= 600").collect()
    for target in {r.target for r in found}:
        copies = {good: [r.copies for r in found if r.target == target and (r.doc_id % 3 > 0) == good] for good in (True, False)}
        mean = {good: sum(n) / len(n) for good, n in copies.items()}
        assert mean[True] > mean[False] + 0.3


def test_documents_without_words(spark):
    # The small source is taken three times in full; the last one has no words at all.
    rows = [(i, "w " * 50, "a") for i in range(50)] + [(100 + i, "w" if i else "", "b") for i in range(5)] + [(200, None, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    copies = Counter(r.doc_id for r in mixed_documents(docs).collect())
    assert {copies[100 + i] for i in range(5)} == {3} and copies[200] == 1
