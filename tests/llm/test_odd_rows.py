"""Missing and repeated ids, repeated rows and clashing column names (all texts made up)."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from wardstat.llm.exact_dedup import drop_exact_duplicates
from wardstat.llm.licences import file_licences
from wardstat.llm.mixing import mix, mixed_documents
from wardstat.llm.near_dedup import drop_near_duplicates
from wardstat.llm.neighbours import nearest
from wardstat.llm.substring_dedup import remove_repeats
from wardstat.llm.surrogates import replace_entities
from wardstat.llm.toxicity import drop_toxic

LONG = " ".join(f"w{i}" for i in range(60))
MAIL = "Mail a.b@mail.test now"
TEXTS = [
    (None, MAIL), (None, None), (None, LONG), (1, MAIL), (1, MAIL), (1, "write to x@mail.test"), (2, LONG), (2, LONG),
    (3, LONG + " more"), (4, ""), (5, None), (6, LONG.upper()), (7, "unique words only"), (7, LONG),
]
EXTRA = ["_copy", "kept", "digest", "size", "score", "band", "component_id"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "a", *[0] * len(EXTRA)) for i, t in TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{c} int" for c in EXTRA)).repartition(3)


def _rows(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_exact_duplicates_keep_one_row_per_text(docs):
    rest = drop_exact_duplicates(docs)
    assert rest.columns == docs.columns
    kept = _rows(rest)
    assert len(kept) == sum(kept.values()) == 6
    assert {(1, MAIL), (7, LONG), (3, LONG + " more"), (7, "unique words only"), (1, "write to x@mail.test"), (5, None)} == set(kept)


def test_near_duplicates_keep_other_texts_of_a_repeated_id(docs):
    rest = drop_near_duplicates(docs)
    assert rest.columns == docs.columns
    assert _rows(rest) == Counter([(None, MAIL), (None, None), (None, LONG), (1, "write to x@mail.test"), (4, ""), (5, None), (7, "unique words only")])


def test_mix_counts_each_row_once_per_copy(docs):
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    # One source is its own target, so the mix is the table itself.
    assert _rows(mixed) == _rows(docs) == Counter(TEXTS)
    assert mix(docs).count() == len(TEXTS)


def test_repeated_passages_leave_other_texts_of_a_repeated_id(docs):
    found = Counter((r.doc_id, r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect())
    n = len(LONG)
    assert found[(None, n, 0)] == 1 and found[(2, n, n)] == 2 and found[(7, n, n)] == 1 and found[(7, 17, 0)] == 1
    assert found[(3, n + 5, n)] == 1 and found[(6, n, 0)] == 1


def test_surrogates_reach_every_row(docs):
    found = replace_entities(docs, "key").collect()
    assert len(found) == len(TEXTS) and not any("@mail.test" in (r.text or "") for r in found)
    assert len({r.text for r in found if (r.text or "").startswith("Mail ")}) == 1


def test_toxicity_keeps_everything_without_usable_labels(spark, docs):
    labels = spark.createDataFrame([(1, 1), (1, 1), (None, 1), (2, None)], "doc_id long, toxic int")
    assert _rows(drop_toxic(docs, labels)) == Counter(TEXTS)
    assert _rows(drop_toxic(docs, labels.where("false"))) == Counter(TEXTS)


def test_toxicity_judges_each_row_by_its_text(spark):
    rows = [(i, f"word{i % 7} plain text {i}" + (" Dreadful!" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, "so Dreadful!", None), (5, "plain text", 0), (None, None, None)], "doc_id long, text string, toxic int")
    rest = drop_toxic(docs, docs.where("doc_id != 5"))
    assert rest.where(F.col("text").contains("Dreadful")).count() == 0 and rest.count() == 480 + 2


def test_licences_with_repeated_ids(spark):
    rows = [(1, "p/a.txt", "Released under the MIT License"), (1, "p/b.txt", "text"), (None, "p/c.txt", "Released under the MIT License"), (None, "p/d.txt", None)]
    found = file_licences(spark.createDataFrame(rows, "doc_id long, path string, text string")).collect()
    assert {r.path: r.licence for r in found} == {"p/a.txt": "MIT", "p/b.txt": None, "p/c.txt": "MIT", "p/d.txt": None}


def test_repeated_vectors_count_once(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, [3.0, 0.0]), (2, [2.0, 0.0])]
    found = nearest(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") == 0, 2).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in found) == [(1, 1, 1.0), (2, 2, 1.0)]
