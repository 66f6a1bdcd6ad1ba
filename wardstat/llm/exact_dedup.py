"""Exact deduplication: a Bloom filter finds hashes that may repeat, and only those rows shuffle.

The first pass hashes every whole text (A-Z lower-cased, null as empty) with
SHA-256 and marks the hashes in a fixed-size filter. In the second pass, rows
whose hash is certainly unique go straight to the result. The others are
grouped by hash; the largest ``doc_id`` of a group stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardstat.llm.repeat_filter import may_repeat, repeated_cells
from wardstat.llm.tables import TEXT_ID, join_groups, read_documents, stored, with_text_ids


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1).cast(pa.binary())
        digests = [hashlib.sha256((t.as_py() or b"").lower()).digest() for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(digests, pa.binary())], ["doc_id", "digest"])


def _short(digests: pa.Array) -> np.ndarray:
    """The first 64 bits of each digest."""
    joined = b"".join(digests.to_pylist())
    return np.frombuffer(joined, np.uint64)[::4].copy()


def _hashes(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        yield _short(batch.column(1))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read. Null and
    empty texts are equal to each other. An empty table gives an empty result.
    Rows that repeat both id and text are kept or dropped together, and a row
    without id is kept only if no equal text has one.
    """
    digests = stored(
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
            _digests, "doc_id long, digest binary"
        ),
        "digests",
    )
    table = repeated_cells(digests, _hashes)

    def flag(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            again = may_repeat(table.value, _short(batch.column(1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(again)], ["doc_id", "digest", "again"])

    flagged = stored(digests.mapInArrow(flag, "doc_id long, digest binary, again boolean"), "flagged_digests")
    suspects = flagged.where("again").select("doc_id", "digest")
    groups = suspects.groupBy("digest").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    grouped = join_groups(suspects, groups, "digest", "group_size", flagged.count())
    alone = flagged.where("not again").select(
        "doc_id", "digest", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    return grouped.unionByName(alone).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged.

    The row with the largest ``doc_id`` stays. Ids may be missing or repeated.
    """
    rows = with_text_ids(docs)
    groups = duplicate_groups(rows.select(F.col(TEXT_ID).alias("doc_id"), "text"))
    dropped = groups.where("not kept").select(F.col("doc_id").alias(TEXT_ID))
    return rows.join(dropped, TEXT_ID, "left_anti").select(*docs.columns)


def exact_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups of all documents in ``folder``."""
    return duplicate_groups(read_documents(spark, folder))
