"""Toxicity scores from non-negative positive-unlabelled learning.

Only some toxic documents are confirmed, and an unconfirmed one may be toxic
too. The classifier therefore learns from confirmed toxic texts and from a
sample of all texts with their labels withheld. The risk of calling a clean
text toxic is the risk over all texts less the share that toxic ones
contribute, given the class prior; where that difference would turn negative,
which only overfitting can cause, it is taken as zero and the step is reversed.

Features are words (A-Z lower-cased, split at ASCII marks) and the stems they
begin with, each by whether it occurs at all, repeatedly, or often in a text.
Stems gather inflected forms that are rare one by one. A word or stem is used if
the two samples differ in it beyond chance, however small its share of documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.tables import read_documents, stored
from wardstat.llm.text_bytes import MARKS, SpanHashes, lower_ascii, mix, slices, words

# Bounds of the samples that the classifier is fitted on.
TOXIC_SAMPLE = 4_000
TEXT_SAMPLE = 12_000
# Lengths of stems in characters.
STEMS = (4, 6)
# Occurrences in one text from which a term counts once more.
TIMES = (1, 2, 4)
# Log-likelihood ratio from which a difference between the samples is beyond chance,
# even among millions of terms.
EVIDENCE = 20


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """62-bit hashes of all words and stems in a byte buffer, and the number of the text that each is in."""
    data = lower_ascii(data)
    starts, ends, first = words(data, offsets, MARKS)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    spans = SpanHashes(data)
    hashes, texts = [spans(starts, ends)], [text]
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    at = np.searchsorted(characters, starts)
    for length in STEMS:
        stop = characters[np.minimum(at + length, len(characters) - 1)]
        long = (stop <= ends) & (at + length < len(characters))
        hashes.append(mix(spans(starts[long], stop[long]) + np.uint64(length)))
        texts.append(text[long])
    return np.concatenate(hashes) >> np.uint64(2), np.concatenate(texts)


def _levels(times: np.ndarray) -> np.ndarray:
    """The last entry of ``TIMES`` that each number of occurrences reaches."""
    return np.searchsorted(TIMES, times, "right") - 1


@dataclass(frozen=True)
class ToxicityModel:
    """Term hashes in ascending order, a weight of each for every entry of ``TIMES``, and the constant term."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of being toxic for each text of a byte buffer."""
        total = np.full(len(offsets) - 1, self.bias)
        if len(self.features):
            hashes, text = _terms(data, offsets)
            place = np.minimum(np.searchsorted(self.features, hashes), len(self.features) - 1)
            hit = self.features[place] == hashes
            seen, times = np.unique(text[hit] * len(self.features) + place[hit], return_counts=True)
            weights = self.weights.reshape(-1, len(TIMES)).cumsum(axis=1)
            np.add.at(total, seen // len(self.features), weights[seen % len(self.features), _levels(times)])
        return 1 / (1 + np.exp(-total))


def _distinct_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct terms in ascending order; the two lowest bits hold the level of their number."""
    for rows, data, offsets in slices(batches, text=1):
        hashes, text = _terms(data, offsets)
        order = np.argsort(text, kind="stable")
        found = []
        for own in np.split(hashes[order], np.searchsorted(text[order], np.arange(1, len(rows)))):
            term, times = np.unique(own, return_counts=True)
            found.append((term << np.uint64(2) | _levels(times).astype(np.uint64)).view(np.int64))
        yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(found, pa.list_(pa.int64()))], ["toxic", "terms"])


def _known_terms(features: np.ndarray):
    """Replace each text's terms by the positions of their weights."""

    def positions(terms: np.ndarray) -> np.ndarray:
        terms = terms[np.isin(terms >> np.uint64(2), features)]
        first = np.searchsorted(features, terms >> np.uint64(2)) * len(TIMES)
        level = terms & np.uint64(3)
        return np.concatenate([first[level >= k] + k for k in range(len(TIMES))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = batch.column(1).flatten().to_numpy().view(np.uint64)
            ends = np.cumsum(batch.column(1).value_lengths().to_numpy())[:-1]
            found = [positions(t) for t in np.split(terms, ends)] if len(batch) else []
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int64()))], ["toxic", "known"])

    return run


def _evidence(in_toxic: Column, in_others: Column, n: int, m: int) -> Column:
    """Log-likelihood ratio of two shares, of ``n`` and of ``m`` texts, against one common share."""
    share = (in_toxic + in_others) / (n + m)

    def part(seen: Column, expected: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen / expected)).otherwise(0.0)

    return 2 * (
        part(in_toxic, n * share) + part(n - in_toxic, n * (1 - share))
        + part(in_others, m * share) + part(m - in_others, m * (1 - share))
    )


def _telling_terms(sample: DataFrame, n: int, m: int) -> np.ndarray:
    """Hashes of the terms that occur clearly more or less often in the ``n`` toxic texts than in the ``m`` others."""
    level = F.col("term").bitwiseAND(3)
    counts = sample.select("toxic", F.explode("terms").alias("term")).groupBy(F.shiftrightunsigned("term", 2).alias("hash")).agg(
        *[F.count_if(F.col("toxic") & (level >= k)).alias(f"toxic_{k}") for k in range(len(TIMES))],
        *[F.count_if(~F.col("toxic") & (level >= k)).alias(f"others_{k}") for k in range(len(TIMES))],
    )
    pairs = [(F.col(f"toxic_{k}"), F.col(f"others_{k}")) for k in range(len(TIMES))]
    clear = F.greatest(*[F.when(a + b >= 3, _evidence(a, b, n, m)).otherwise(0.0) for a, b in pairs]) > EVIDENCE
    return np.sort(counts.where(clear).select("hash").toPandas().hash.to_numpy(np.int64).view(np.uint64))


def _sample(docs: DataFrame, size: int) -> DataFrame:
    """The ids of ``size`` documents, the same ones on every run."""
    return docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def train(docs: DataFrame, labels: DataFrame, training: Column | None = None, prior: float | None = None) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic 0, 1 or null).

    ``training`` selects the rows that may be learnt from (default: all). The
    class ``prior``, the share of toxic texts, defaults to their share among
    labelled rows. At most ``TOXIC_SAMPLE`` confirmed toxic texts and
    ``TEXT_SAMPLE`` others are used, copies once. Without any confirmed toxic
    text, all scores are the prior (0.01 if there are no labels). Terms are counted
    on the executors; only the telling ones reach the driver.
    """
    training = F.lit(True) if training is None else training
    marked = labels.where(training & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    counts = marked.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    if prior is None:
        prior = (counts.toxic or 0) / counts.n if counts.n else 0.01
    prior = min(max(prior, 0.001), 0.9)
    texts = docs.select("doc_id", "text").where(training)
    chosen = (
        _sample(marked.where("toxic = 1"), TOXIC_SAMPLE).withColumn("toxic", F.lit(True))
        .unionByName(_sample(texts, TEXT_SAMPLE).withColumn("toxic", F.lit(False)))
    )
    sample = stored(
        texts.join(F.broadcast(chosen), "doc_id").select("toxic", F.col("text").cast("string"))
        .mapInArrow(_distinct_terms, "toxic boolean, terms array<long>").distinct(),
        "toxicity_sample",
    )
    sizes = sample.agg(F.count_if("toxic").alias("n"), F.count_if(~F.col("toxic")).alias("m")).first()
    features = _telling_terms(sample, sizes.n, sizes.m) if sizes.n and sizes.m else np.zeros(0, np.uint64)
    if not len(features):
        return ToxicityModel(features, np.zeros(0), float(np.log(prior / (1 - prior))))
    rows = sample.mapInArrow(_known_terms(features), "toxic boolean, known array<long>").toPandas()
    return fit(features, list(rows.known[rows.toxic]), list(rows.known[~rows.toxic]), prior)


def fit(
    features: np.ndarray, toxic: list[np.ndarray], others: list[np.ndarray], prior: float, steps: int = 200
) -> ToxicityModel:
    """Minimise the non-negative risk over texts given as positions of weights, ``TIMES`` for each feature.

    The loss is the sigmoid, whose bounds keep a few surely toxic texts from
    outweighing all others.
    """
    n, m = len(toxic), len(others)
    sizes = np.array([len(w) for w in toxic + others])
    text, index = np.repeat(np.arange(n + m), sizes), np.concatenate(toxic + others).astype(np.int64)

    weights, bias = np.zeros(len(features) * len(TIMES)), 0.0
    moments = np.zeros((2, len(weights) + 1))
    for step in range(1, steps + 1):
        margin = bias + np.bincount(text, weights[index], len(sizes))
        p = 1 / (1 + np.exp(-margin))
        steep = p * (1 - p)
        clean_risk = p[n:].mean() - prior * p[:n].mean()
        if clean_risk >= 0:
            slope = np.append(-2 * prior * steep[:n] / n, steep[n:] / m)
        else:
            slope = np.append(prior * steep[:n] / n, -steep[n:] / m)
        gradient = np.append(np.bincount(index, slope[text], len(weights)) + 1e-4 * weights, slope.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient**2
        move = 0.1 * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return ToxicityModel(features, weights, float(bias))


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """One row per document: doc_id, score (0 to 1), predicted (1 if the score reaches ``threshold``).

    Whole texts are scored; null and empty texts get the score of a text
    without known terms.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, text=1):
            scores = shared.value.scores(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))],
                ["doc_id", "score", "predicted"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, score double, predicted int"
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without those that a model learnt from ``labels`` calls toxic; columns unchanged.

    Each row is judged by its own text as it passes, so ids may be missing or
    repeated. If the labels tell no term from another, all documents stay.
    """
    learnt = train(docs, labels)
    if not len(learnt.features):
        return docs
    model = docs.sparkSession.sparkContext.broadcast(learnt)
    text = docs.columns.index("text")

    def clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in slices(batches, text=text):
            yield rows.filter(pa.array(model.value.scores(data, offsets) < threshold))

    return docs.mapInArrow(clean, docs.schema)


def toxicity_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learnt from three quarters of the labelled ones.

    ``held_out`` marks the quarter whose labels the model never sees.
    """
    docs = read_documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = train(docs, spark.read.parquet(f"{folder}/labels.parquet"), ~held_out)
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
