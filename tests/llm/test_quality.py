"""Quality rules: statistics by hand, compiled rules, and labels held out (made-up texts)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from wardstat.llm.quality import STATISTICS, QualityModel, Rule, fit, score, train, with_statistics

SCHEMA = "doc_id long, text string, _stats int, score string, words int"


def _text(i: int) -> str:
    words = [f"word{(i * 7 + j * j) % 97}" for j in range(20 + i % 30)]
    if i % 3:
        return " ".join(words) + "."
    return " | ".join(words) if i % 2 else " ".join(w + " " + w + " " + w for w in words)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, _text(i), 0, "", 0) for i in range(600)]
    return spark.createDataFrame([*rows, (600, None, 0, "", 0), (601, "", 0, "", 0), (602, "a " * 200_000, 0, "", 0), (None, "x", 0, "", 0), (5, _text(5), 0, "", 0)], SCHEMA)


def test_statistics(spark):
    texts = [(1, "Aa b, b\tb!\nAa 12", 0, "", 0), (2, None, 0, "", 0), (3, " \n ", 0, "", 0)]
    found = {r.doc_id: [round(r[s], 6) for s in STATISTICS] for r in with_statistics(spark.createDataFrame(texts, SCHEMA)).select("doc_id", "_stats.*").collect()}
    one = [16, 6, 11 / 6, 2 / 16, 2 / 16, 1 / 16, 1 / 6, 3, np.log(6) / np.log(7), 1, 0]
    assert found[1] == [round(float(v), 6) for v in one]
    assert found[2] == [0.0] * 9 + [1.0, 0.0] and found[3] == [3.0] + [0.0] * 8 + [0.5, 0.0]


def test_rules_mean_the_same_in_spark_and_numpy(docs):
    rules = (Rule(((1, True, 25.0), (5, False, 0.05)), 1.5), Rule(((10, True, 0.2),), -2.0))
    rows = with_statistics(docs).select("_stats.*", QualityModel(rules, 0.25).score(F.col("_stats")).alias("s")).collect()
    x = np.array([r[:-1] for r in rows])
    total = 0.25 + sum(rule.weight * rule.holds(x) for rule in rules)
    assert np.allclose(1 / (1 + np.exp(-total)), [r.s for r in rows])


def test_held_out_labels(spark, docs):
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(600, None), (None, 1), (5, 1)], "doc_id long, quality int")
    model = train(docs, labels, F.col("doc_id") % 4 != 2)
    found = {r.doc_id: r for r in score(docs, model).collect()}
    assert len(found) == 604 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found.values())
    assert all(found[i].predicted == (i % 3 > 0) for i in range(2, 600, 4))
    assert found[600].score == found[601].score


def test_without_labels_of_both_kinds(spark, docs):
    labels = spark.createDataFrame([(1, 1), (2, 1)], "doc_id long, quality int")
    assert train(docs, labels).rules == () and train(docs, labels.where("false")).bias == 0
    assert fit(np.zeros((20, len(STATISTICS))), np.arange(20) % 2).rules == ()
    assert score(docs.where("false"), train(docs.where("false"), labels)).collect() == []
