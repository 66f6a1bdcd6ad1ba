"""Spelling variants against a comparison of all pairs (made-up words)."""

from collections import Counter

import numpy as np
import pytest

from wardstat.llm import spelling
from wardstat.llm.spelling import document_words, spelling_forms


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(n: dict[str, int], times: int) -> set[tuple]:
    near = {a: [b for b in n if _near(a, b)] for a in n}
    best = {a: min(bs, key=lambda b: (-n[b], b)) for a, bs in near.items() if bs}
    form = {a: b for a, b in best.items() if n[b] >= times * n[a]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(a, form.get(a), root(a), n[a], len(near[a]), n.get(form.get(a))) for a in n}


@pytest.mark.parametrize("shard", [spelling.SHARD, 40])
def test_matches_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(spelling, "SHARD", shard)
    random = np.random.default_rng(shard)
    words = {"".join(random.choice(list("abé"), random.integers(4, 9))) for _ in range(500)} | {"a" * k for k in range(4, 40)} | {"ab" * k for k in range(2, 15)}
    counts = {w: int(4 ** random.integers(0, 6)) for w in words}
    rows = spark.createDataFrame([(w, c, 0, "") for w, c in counts.items()], "word string, times int, n int, near string")
    found = spelling_forms(rows.selectExpr("explode(array_repeat(word, times)) as word", "n", "near"), times=4).collect()
    assert {tuple(r) for r in found} == _expected({w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}, 4)


def test_words_of_odd_texts(spark):
    docs = spark.createDataFrame([(1, "École, ÉCOLE x2y"), (2, None), (3, ""), (None, "Aa-b"), (1, "École")], "doc_id long, text string")
    found = Counter((r.doc_id, r.word) for r in document_words(docs).collect())
    # Only A-Z are lower-cased, so both spellings begin with a capital accent.
    assert found == {(1, "École"): 3, (1, "x"): 1, (1, "y"): 1, (None, "aa"): 1, (None, "b"): 1}
    assert spelling_forms(document_words(docs)).collect() == []
