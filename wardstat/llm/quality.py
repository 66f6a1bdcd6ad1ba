"""Document quality from a sparse ensemble of rules over text statistics.

Small boosted trees are grown on the statistics of labelled texts. Every path
from a root to a node is a conjunction of thresholds, such as "over 3% of the
characters are symbols and under half of the words are distinct". A logistic
model with a lasso penalty weighs these rules and drops most of them. The rest
become one Spark column expression, so scoring is a single projection over the
texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.tables import read_documents

# Bound of the labelled sample that the rules are learnt from.
SAMPLE = 20_000
TREES = 30
DEPTH = 3
# Fewest sampled texts on either side of a threshold.
LEAST = 10
PENALTY = 5e-4

WORD = r"[^\x20\x09-\x0D]+"
# ASCII marks other than full stops and commas.
SYMBOL = r"[!-+\-/:-@\[-`{-~]"
STATISTICS = [
    "characters", "words", "word_length", "capitals", "digits", "symbols", "stops",
    "words_per_line", "distinct_words", "distinct_lines", "repeated_words",
]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``_stats`` of the ``STATISTICS`` of its whole ``text``.

    Missing text counts as empty. Shares are 0 where there is nothing to share.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # One struct for each step, so that no column of ``docs`` can clash.
    parts = docs.withColumn(
        "_stats",
        F.struct(
            F.char_length(text).alias("n"),
            F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
            F.split(text, "\n").alias("lines"),
            F.regexp_count(text, F.lit("[A-Z]")).alias("capitals"),
            F.regexp_count(text, F.lit("[0-9]")).alias("digits"),
            F.regexp_count(text, F.lit(SYMBOL)).alias("symbols"),
            F.regexp_count(text, F.lit("[.,]")).alias("stops"),
        ),
    )
    s = F.col("_stats")
    counted = parts.withColumn(
        "_stats",
        F.struct(
            s.n, s.capitals, s.digits, s.symbols, s.stops,
            F.size(s.words).alias("words"),
            F.size(s.lines).alias("lines"),
            F.size(F.array_distinct(s.words)).alias("distinct_words"),
            F.size(F.array_distinct(s.lines)).alias("distinct_lines"),
            F.size(F.filter(F.zip_with(s.words, F.slice(s.words, F.lit(2), F.size(s.words)), lambda a, b: a == b), lambda x: x)).alias("repeated"),
            F.aggregate(s.words, F.lit(0), lambda n, w: n + F.char_length(w)).alias("letters"),
        ),
    )

    def share(part: Column, whole: Column) -> Column:
        return F.when(whole > 0, part / whole).otherwise(0.0)

    values = {
        "characters": s.n.cast("double"), "words": s.words.cast("double"), "word_length": share(s.letters, s.words),
        "capitals": share(s.capitals, s.n), "digits": share(s.digits, s.n), "symbols": share(s.symbols, s.n),
        "stops": share(s.stops, s.words), "words_per_line": share(s.words, s.lines),
        # Texts repeat words the more the longer they are; logarithms make lengths comparable.
        "distinct_words": share(F.log1p(s.distinct_words), F.log1p(s.words)),
        "distinct_lines": share(s.distinct_lines, s.lines), "repeated_words": share(s.repeated, s.words),
    }
    return counted.withColumn("_stats", F.struct(*[values[name].alias(name) for name in STATISTICS]))


@dataclass(frozen=True)
class Rule:
    """Thresholds that must all hold, each (position in ``STATISTICS``, above it or not, threshold)."""

    conditions: tuple[tuple[int, bool, float], ...]
    weight: float = 0.0

    def holds(self, x: np.ndarray) -> np.ndarray:
        return np.all([(x[:, i] > at) == above for i, above, at in self.conditions], axis=0)

    def column(self, stats: Column) -> Column:
        tests = [stats[STATISTICS[i]] > at if above else stats[STATISTICS[i]] <= at for i, above, at in self.conditions]
        return F.when(reduce(Column.__and__, tests), F.lit(self.weight)).otherwise(0.0)


@dataclass(frozen=True)
class QualityModel:
    rules: tuple[Rule, ...]
    bias: float

    def score(self, stats: Column) -> Column:
        """Probability of good quality as a column expression over a struct of ``STATISTICS``."""
        total = reduce(Column.__add__, [rule.column(stats) for rule in self.rules], F.lit(self.bias))
        return 1 / (1 + F.exp(-total))


def _split(x: np.ndarray, slope: np.ndarray, bend: np.ndarray) -> tuple[float, int, float]:
    """The gain, statistic and threshold of the best cut; a gain of 0 if there is none."""
    best = (0.0, 0, 0.0)
    whole = slope.sum() ** 2 / (bend.sum() + 1)
    for i, values in enumerate(x.T):
        order = np.argsort(values, kind="stable")
        ordered = values[order]
        cuts = np.flatnonzero(ordered[1:] > ordered[:-1]) + 1
        cuts = cuts[(cuts >= LEAST) & (cuts <= len(values) - LEAST)]
        if not len(cuts):
            continue
        s, b = np.cumsum(slope[order]), np.cumsum(bend[order])
        left, left_bend = s[cuts - 1], b[cuts - 1]
        gain = left**2 / (left_bend + 1) + (s[-1] - left) ** 2 / (b[-1] - left_bend + 1) - whole
        k = int(np.argmax(gain))
        if gain[k] > best[0] + 1e-9:
            best = (float(gain[k]), i, float((ordered[cuts[k] - 1] + ordered[cuts[k]]) / 2))
    return best


def _grow(x: np.ndarray, slope: np.ndarray, bend: np.ndarray, rows: np.ndarray, path: tuple, found: list[Rule], values: np.ndarray) -> None:
    """Grow a tree below ``path``, adding each node's rule to ``found`` and each leaf's step to ``values``."""
    gain, i, at = _split(x[rows], slope[rows], bend[rows]) if len(path) < DEPTH else (0.0, 0, 0.0)
    if gain <= 0:
        values[rows] += slope[rows].sum() / (bend[rows].sum() + 1)
        return
    for above in (False, True):
        branch = (*path, (i, above, at))
        found.append(Rule(branch))
        _grow(x, slope, bend, rows[(x[rows, i] > at) == above], branch, found, values)


def _lasso(x: np.ndarray, y: np.ndarray, steps: int = 2_000) -> tuple[np.ndarray, float]:
    """Logistic weights under a lasso penalty, by accelerated proximal gradient steps."""
    n, width = x.shape
    x = np.column_stack([x, np.ones(n)])
    rate = 4 * n / np.linalg.norm(x, 2) ** 2
    share = np.clip(y.mean(), 0.001, 0.999)
    w = np.append(np.zeros(width), np.log(share / (1 - share)))
    ahead, t = w, 1.0
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ ahead, -50, 50)))
        new = ahead - rate * (x.T @ (p - y)) / n
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * PENALTY, 0)
        t, before = (1 + np.sqrt(1 + 4 * t * t)) / 2, t
        ahead, moved = new + (before - 1) / t * (new - w), np.abs(new - w).max()
        w = new
        if moved < 1e-6:
            break
    return w[:-1], float(w[-1])


def fit(x: np.ndarray, y: np.ndarray) -> QualityModel:
    """Learn rules from statistics ``x`` (one row a text) and labels ``y`` (1: good)."""
    share = float(np.clip(y.mean(), 0.001, 0.999)) if len(y) else 0.5
    margin = np.full(len(y), np.log(share / (1 - share)))
    found: list[Rule] = []
    if 0 < y.sum() < len(y):
        random = np.random.default_rng(3)
        for _ in range(TREES):
            p = 1 / (1 + np.exp(-margin))
            # Each tree sees half of the texts, so that the rules differ.
            chosen = (random.random(len(y)) < 0.5).astype(float)
            step = np.zeros(len(y))
            _grow(x, (y - p) * chosen, p * (1 - p) * chosen, np.arange(len(y)), (), found, step)
            margin += 0.3 * step
    rules, columns = [], {}
    for rule in found:
        holds = rule.holds(x)
        # Rules that hold for the same texts, or for all others, say the same.
        if holds.tobytes() not in columns and (~holds).tobytes() not in columns:
            columns[holds.tobytes()] = holds
            rules.append(rule)
    if not rules:
        return QualityModel((), float(np.log(share / (1 - share))))
    weights, bias = _lasso(np.column_stack(list(columns.values())).astype(float), y)
    return QualityModel(tuple(Rule(r.conditions, float(w)) for r, w in zip(rules, weights, strict=True) if w), bias)


def train(docs: DataFrame, labels: DataFrame, training: Column | None = None) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, quality 0, 1 or null).

    ``training`` selects the rows that may be learnt from (default: all). At
    most ``SAMPLE`` labelled documents are used, the same ones on every run;
    only their statistics reach the driver. Without labels of both kinds every
    text scores the share of good ones, or 0.5 if there are no labels.
    """
    training = F.lit(True) if training is None else training
    marked = labels.where(training & F.col("quality").isNotNull()).groupBy("doc_id").agg(F.max("quality").alias("_good"))
    chosen = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE)
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = with_statistics(texts).select("doc_id", "_good", "_stats.*").toPandas()
    sample = sample.sort_values(["doc_id", *STATISTICS]).drop_duplicates()
    return fit(sample[STATISTICS].to_numpy(float), sample["_good"].to_numpy(float))


def score(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """One row per document: doc_id, score (0 to 1), predicted (1 if the score reaches ``threshold``).

    Null and empty texts get the score of a text whose statistics are all 0.
    """
    scored = with_statistics(docs.select("doc_id", "text")).select("doc_id", model.score(F.col("_stats")).alias("score"))
    return scored.select(F.col("doc_id").cast("long").alias("doc_id"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learnt from three quarters of the labelled ones.

    ``held_out`` marks the quarter whose labels the model never sees.
    """
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
