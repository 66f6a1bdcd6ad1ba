"""Near-duplicate groups whose documents share bands (all texts made up)."""

import random

from wardstat.llm import near_dedup


def _words(rng, n):
    return ["".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n)]


def test_half_similar_texts_do_not_chain_into_a_group(spark, monkeypatch):
    # Each text shares half of its shingles with the next one: they meet in bands, but none is a near copy.
    words = _words(random.Random(1), 1_400)
    texts = [(i, " ".join(words[40 * i : 40 * i + 120])) for i in range(30)]
    kept = {}

    def stored(df, name, original=near_dedup.stored):
        kept[name] = original(df, name)
        return kept[name]

    monkeypatch.setattr(near_dedup, "stored", stored)
    found = near_dedup.near_duplicate_groups(spark.createDataFrame(texts, "doc_id long, text string"), words=4).collect()
    assert {(r.doc_id, r.component_id) for r in found} == {(i, i) for i in range(30)}
    assert kept["band_members"].count() > 0 and kept["open_groups"].count() == 0


def test_groups_dealt_over_many_blocks_and_tiles_keep_every_link(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 3)
    monkeypatch.setattr(near_dedup, "TILE", 4)
    rng = random.Random(2)
    base = _words(rng, 150)
    texts = []
    for _ in range(60):
        text = list(base)
        for at in rng.sample(range(150), rng.randint(0, 6)):
            text[at] = _words(rng, 1)[0]
        texts.append(text)
    sets = [{tuple(t[i : i + 4]) for i in range(147)} for t in texts]
    component = list(range(60))
    for _ in sets:
        for i, a in enumerate(sets):
            for k, b in enumerate(sets):
                if 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = min(component[i], component[k])
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicate_groups(docs, words=4).collect()}
    assert [found[i] for i in range(60)] == component
