"""Reading the text tables, and storing intermediate results in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.operators.numbering import number_in_order
from wardstat.sources.sinks import new_run_dir

# Column that tells the rows of a text table apart.
TEXT_ID = "_text_id"


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps then start from shared, durable files: a lost executor repeats
    only its own tasks, and several uses compute ``df`` once.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_text_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``TEXT_ID`` of its own for every row, in the order of ``doc_id``.

    Where ``doc_id`` is complete and unique, it serves as the id. Otherwise all
    rows are numbered by ``doc_id`` (missing ones first) and then by text.
    """
    given = F.col("doc_id").cast("long")
    odd = docs.groupBy(given.alias("id")).agg(F.count("*").alias("rows")).where("rows > 1 or id is null")
    if odd.isEmpty():
        return docs.withColumn(TEXT_ID, given)
    return stored(number_in_order(docs, [given, F.col("text")], TEXT_ID), "numbered_texts")


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """Give each of ``rows`` the columns of its group, whatever the size of a group.

    Groups holding over a thousandth of ``total`` rows number under a thousand,
    so they are broadcast and their rows stay where they are. All other groups
    are joined by a shuffle, in which no key is large. ``rows`` are read twice
    and should be stored.
    """
    bound = max(1, total // 1000)
    large = F.broadcast(groups.where(F.col(size) > bound))
    small = groups.where(F.col(size) <= bound)
    return rows.join(large, key).unionByName(rows.join(large, key, "left_anti").join(small, key))
