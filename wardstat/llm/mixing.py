"""Mix documents from several sources to target shares of all words.

Every document draws an exponential key divided by its quality weight
(Efraimidis-Spirakis sampling): taking documents in key order samples them
without replacement, better ones likelier. The weight is the probability of good
quality under a model learnt from labelled documents. Within a source, documents are taken
in that order until its target is met. A target beyond the source's own size
first takes complete copies of the source, and only the remainder is selected.

No source is sorted whole. Keys fall into ranges, word counts are summed by
range, and only the one range in which a source's budget ends is sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.quality import QualityModel, train, with_statistics
from wardstat.llm.tables import TEXT_ID, read_documents, stored, with_text_ids

WORD = r"[^\x20\x09-\x0D]+"
# Weights of sources in name order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
# Copies of a source that a mix may hold at most.
MOST_EPOCHS = 3
# Ranges that the keys of a source are dealt into.
KEY_RANGES = 1 << 12
# Weight of the poorest documents; the best weigh 1.
LEAST_WEIGHT = 0.05


def with_weights(docs: DataFrame, quality: QualityModel | None) -> DataFrame:
    """``docs`` with each document's sampling weight in ``_weight``; without a model all weigh the same."""
    if quality is None:
        return docs.withColumn("_weight", F.lit(1.0))
    return with_statistics(docs).withColumn("_weight", F.greatest(quality.score(F.col("_stats")), F.lit(LEAST_WEIGHT))).drop("_stats")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS) -> DataFrame:
    """Target words per source from ``sizes`` (source, source_size), one row per source.

    Sources in code-point order, null last, have the given weights in turn and
    share the sum of all sizes. No target exceeds ``MOST_EPOCHS`` times its
    source; the excess is shared among the others by weight. With sources
    ordered by size over weight, those held back are the first ones, so running
    sums give the final shares at once.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    limit = MOST_EPOCHS * F.col("source_size")
    weighed = sizes.withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").isNull(), "source")
    before, whole = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / weight_left)
    unbound = F.when(F.col("weight") * F.col("level") <= limit, F.struct(limit / F.col("weight"), "level"))
    share = F.col("weight") * F.min(unbound).over(whole)["level"]
    return levels.select("source", "source_size", F.least(limit.cast("double"), share).alias("target"))


def mix(docs: DataFrame, quality: QualityModel | None = None, weights: tuple[float, ...] = SOURCE_WEIGHTS, seed: int = 17) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken, copies.

    ``size`` counts words separated by ASCII white space (null text: 0), and
    ``taken`` those that enter the mix, repeats counted; ``copies`` is how often
    the document does. Documents with a null source form a source of their own.
    Those without words are taken once for each complete copy of their source,
    and where a selection passes them; in a source without any words, once.
    The same ``seed`` gives the same mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = with_weights(docs.select("doc_id", F.col("source").cast("string"), F.col("text").cast("string")), quality)
    # Even where many documents weigh little, no range holds more than about 1 in 500 of a source.
    rows = stored(
        weighed.select("doc_id", "source", size.alias("size"), (-F.log(uniform) / F.col("_weight")).alias("key")), "mix_keys"
    ).withColumn("range", (F.col("key") / (1 + F.col("key")) * KEY_RANGES).cast("int"))

    ranges = stored(rows.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix_ranges")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    targets = stored(
        source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights)
        .withColumn("epochs", epochs)
        .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")),
        "mix_targets",
    ).withColumnRenamed("source", "of")

    # The range in which each source's budget ends, and the words in the ranges before it.
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
    of_source = F.col("source").eqNullSafe(F.col("of"))
    plan = (
        targets.join(sums, of_source)
        .where("before <= budget")
        .groupBy("of", "source_size", "target", "epochs", "budget")
        .agg(F.max("range").alias("last_range"), F.max("before").alias("last_before"))
    )
    planned = rows.join(plan, of_source)
    at_end = F.col("range") == F.col("last_range")
    in_order = Window.partitionBy("source").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    ending = planned.where(at_end).withColumn(
        "chosen",
        F.col("last_before") + F.coalesce(F.sum("size").over(in_order), F.lit(0)) + F.col("size") / 2 <= F.col("budget"),
    )
    others = planned.where(~at_end).withColumn("chosen", F.col("range") < F.col("last_range"))
    copies = (F.col("epochs") + (F.col("chosen") & (F.col("budget") > 0)).cast("int")).cast("long")
    return ending.unionByName(others).select(
        "doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), copies.alias("copies")
    )


def mixed_documents(docs: DataFrame, quality: QualityModel | None = None) -> DataFrame:
    """The documents of the mix, each once per copy taken; columns unchanged.

    Ids may be missing or repeated: every row counts as a document of its own.
    """
    rows = with_text_ids(docs)
    mixed = mix(rows.select(F.col(TEXT_ID).alias("doc_id"), "source", "text"), quality).where("copies > 0")
    taken = mixed.select(F.col("doc_id").alias(TEXT_ID), F.explode(F.sequence(F.lit(1), F.col("copies")))).select(TEXT_ID)
    return rows.join(taken, TEXT_ID).select(*docs.columns)


def source_mix_job(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents in ``folder``, better ones likelier by what its labels call good."""
    docs = read_documents(spark, folder)
    return mix(docs, train(docs, spark.read.parquet(f"{folder}/labels.parquet")))
