"""From raw documents to token digests of a clean, balanced training corpus.

Each stage takes (spark, docs, folder) and returns a DataFrame; ``run`` writes
every stage's result as Parquet in the shared work folder and reads it back as
the next one's input. All stages but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardstat.llm.bpe import default_ranks, encode_documents
from wardstat.llm.exact_dedup import drop_exact_duplicates
from wardstat.llm.mixing import mixed_documents
from wardstat.llm.near_dedup import drop_near_duplicates
from wardstat.llm.quality import train as train_quality
from wardstat.llm.tables import read_documents, stored
from wardstat.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a classifier learnt from the ``labels`` table rejects."""
    return drop_toxic(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each distinct text."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word shingles."""
    return drop_near_duplicates(docs)


def balanced(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take each source's share of words, good documents first; those taken repeatedly become repeated rows."""
    return mixed_documents(docs, train_quality(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def tokenized(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of each document in the mix."""
    return encode_documents(docs, default_ranks())


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("source_mix", balanced),
    ("tokens", tokenized),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
