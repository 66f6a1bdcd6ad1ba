"""Each operator against a brute-force answer, on small rows that include odd ones (all texts made up)."""

import hashlib
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from wardstat.llm.bpe import PATTERN, default_ranks, encode_documents
from wardstat.llm.exact_dedup import drop_exact_duplicates, duplicate_groups
from wardstat.llm.mixing import mix, mixed_documents
from wardstat.llm.near_dedup import near_duplicate_groups
from wardstat.llm.substring_dedup import FILTER_BITS, LENGTH, _runs, remove_repeats
from wardstat.llm.surrogates import replace_entities
from wardstat.llm.toxicity import score, train
from pyspark.sql import functions as F

SCHEMA = "doc_id long, text string, source string, kept string, digest string, size string"


def _texts() -> list[str | None]:
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdé") for _ in range(rng.randint(2, 7)))
    base = [word() for _ in range(120)]
    near = list(base)
    near[60] = "changed"
    far = [w if i % 4 else word() for i, w in enumerate(base)]
    passage = " ".join(word() for _ in range(40))
    made = [None, "", " \t\n", "x", "x" * 3000, "Two words", "two WORDS", "ÉCOLE", "école", "a b\n\n  c 🙂 it's 42!"]
    return [*made, " ".join(base), " ".join(near), " ".join(far), " ".join(base).upper(), f"one {passage}", f"other {passage} end", passage + passage]


@pytest.fixture(scope="module")
def texts():
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, [None, "a", "b"][i % 3], "k", None, "s") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _by_id(df):
    rows = df.collect()
    assert len({r.doc_id for r in rows}) == len(rows)
    return {r.doc_id: r for r in rows}


def test_exact_duplicates(docs, texts):
    normal = [(t or "").encode().lower() for t in texts]
    found = _by_id(duplicate_groups(docs))
    for i, t in enumerate(normal):
        same = [k for k, other in enumerate(normal) if other == t]
        row = found[i]
        assert (row.keep_id, row.group_size, row.kept) == (max(same), len(same), max(same) == i)
        assert row.text_sha256 == hashlib.sha256(t).hexdigest()
    rest = drop_exact_duplicates(docs)
    assert rest.columns == docs.columns and rest.count() == len(set(normal))


def test_near_duplicates(docs, texts):
    sets = []
    for t in texts:
        words = (t or "").encode().lower().split()
        sets.append({tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    component = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for k, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = min(component[i], component[k])
    found = _by_id(near_duplicate_groups(docs, words=4))
    assert [found[i].component_id for i in range(len(sets))] == component
    assert [found[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]


def test_repeated_passages(docs, texts):
    seen, found = set(), _by_id(remove_repeats(docs))
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = set()
        for at in range(len(data) - LENGTH + 1):
            part = data[at : at + LENGTH]
            if part in seen:
                covered.update(range(at, at + LENGTH))
            seen.add(part)
        rest = bytes(b for k, b in enumerate(data) if k not in covered)
        assert bytes(found[i].kept_bytes) == rest and found[i].n_removed == len(covered)


def test_exchanged_passages_are_small():
    # Made-up prose in which everything occurs twice.
    rng = random.Random(5)
    words = ["".join(rng.choices("aeiorstnlm", k=rng.randint(2, 9))) for _ in range(2_000)]
    texts = [" ".join(rng.choices(words, k=300)) for _ in range(300)]
    rows = pa.RecordBatch.from_pydict({"doc_id": list(range(600)), "text": [*texts, *texts]})
    all_repeat = SimpleNamespace(value=np.full(1 << (FILTER_BITS - 3), 255, np.uint8))
    sent = sum(len(x) for b in _runs(all_repeat, 8)([rows]) for c in b.columns[2:] for x in c.to_pylist())
    assert sent < 2.5 * sum(map(len, texts))


def test_tokens_match_tiktoken_and_decode(docs, texts):
    ranks = default_ranks()
    other = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for i, row in _by_id(encode_documents(docs, ranks)).items():
        assert row.tokens == other.encode_ordinary(texts[i] or "")
        assert row.decoded_sha256 == hashlib.sha256((texts[i] or "").encode()).hexdigest()


def test_mix_meets_targets(spark):
    rows = [(i, "w " * (i % 7), ["a", "b", "c", None][min(3, i % 9)]) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix(docs).collect()
    assert len(found) == 4000 and found and sorted(mix(docs).collect()) == sorted(found)
    targets = {r.source_size: r.target for r in found}
    total = sum(r.size for r in found)
    assert abs(sum(targets.values()) - total) < 1e-6 * total
    for size, target in targets.items():
        assert target <= 3 * size
        assert abs(sum(r.taken for r in found if r.source_size == size) - target) <= 6
    assert all(r.taken <= 3 * r.size for r in found)
    assert mixed_documents(docs).count() == sum(r.copies for r in found)


def test_toxic_words_are_learnt(spark):
    rng = random.Random(1)
    plain = lambda: " ".join(f"word{rng.randint(0, 200)}" for _ in range(30))
    rows = [(i, plain() + (" Dreadful! " if i % 8 == 0 else ""), int(i % 8 == 0) if i % 2 == 0 else None) for i in range(800)]
    docs = spark.createDataFrame([*rows, (800, None, None), (801, "", 0)], "doc_id long, text string, toxic int")
    model = train(docs, docs, F.col("doc_id") % 4 == 0)
    assert {r.doc_id for r in score(docs, model).where("predicted = 1").collect()} == set(range(0, 800, 8))


def test_toxic_stems_are_learnt_in_each_language(spark):
    # Made-up languages; in the last two, the toxic words are forms of one stem that are rare one by one.
    rng = random.Random(3)
    forms = [a + b for a in "bcdfghklmnprst" for b in ("a", "en", "io", "ur", "yst")]
    toxic = {"one": lambda: "dreadful", "two": lambda: "schrumm" + rng.choice(forms), "three": lambda: "ñoñéz" + rng.choice(forms)}
    rows = []
    for i in range(3000):
        language, bad = rng.choices(list(toxic), (8, 1, 1))[0], rng.random() < 0.15
        text = [f"{language}{rng.choice(forms)}" for _ in range(30)] + [toxic[language]() for _ in range(3 * bad)]
        rows.append((i, " ".join(text), int(bad), language))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, language string")
    held_out = F.col("doc_id") % 4 == 0
    found = _by_id(score(docs.where(held_out), train(docs, docs, ~held_out)))
    for language in toxic:
        bad = [found[i].predicted for i, _, t, own in rows if i % 4 == 0 and t and own == language]
        assert len(bad) >= 5 and sum(bad) >= 0.9 * len(bad), language
    assert sum(found[i].predicted for i, _, t, _ in rows if i % 4 == 0 and not t) <= 5


def test_surrogates_keep_form_and_identity(spark):
    rows = [(1, "Ask Ann.Lee9@mail.test, +1 (017) 555-7713 or Mrs. Jane Roe."), (2, "ann Ann.Lee9@mail.test"), (3, None), (4, "none")]
    found = _by_id(replace_entities(spark.createDataFrame(rows, "doc_id long, text string"), "key"))
    assert (found[1].n_replaced, found[2].n_replaced, found[3].text, found[4].text) == (3, 1, None, "none")
    address = found[2].text.removeprefix("ann ")
    assert address != "Ann.Lee9@mail.test" and address in found[1].text
    assert "555-7713" not in found[1].text and "Mrs. " in found[1].text and "Roe" not in found[1].text


@pytest.mark.parametrize(
    "operator",
    [duplicate_groups, near_duplicate_groups, remove_repeats, mix,
     lambda d: encode_documents(d, default_ranks()), lambda d: replace_entities(d, "key")],
)
def test_empty_table(docs, operator):
    assert operator(docs.where("false")).count() == 0
