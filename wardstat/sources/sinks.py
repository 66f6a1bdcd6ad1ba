"""Writers: Parquet tables, catalog tables and JDBC, with row counts.

Row counts come from ``DataFrame.observe`` on the write itself, so counting
adds no second pass over the data.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared work folder, from ``spark.checkpoint.dir``.

    Jobs that must write intermediate tables or streaming progress put them
    here, never in a machine-local temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; the job needs a shared folder")
    return folder.rstrip("/")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` (local, HDFS, object store), and the path."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty if it does not exist)."""
    fs, hadoop_path = _file_system(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared work folder."""
    return f"{shared_dir(spark)}/wardstat/{job}/{uuid.uuid4().hex}"


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write a DataFrame as Parquet and return the number of rows written."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(obs.get["rows"])


def write_jdbc(
    df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 2000
) -> int:
    """Replace a JDBC table's rows (truncate, then batched inserts); returns rows written."""
    obs = Observation()
    (
        df.observe(obs, F.count(F.lit(1)).alias("rows"))
        .write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties)
    )
    return int(obs.get["rows"])


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that readers see whole or not at all.

    Raises ``FileExistsError`` if ``path`` is taken, so that two writers cannot
    both publish under one name.
    """
    fs, target = _file_system(spark, path)
    if fs.exists(target):
        raise FileExistsError(path)
    _, draft = _file_system(spark, f"{path}.{uuid.uuid4().hex}.draft")
    out = fs.create(draft, False)
    out.write(bytearray(text, "utf-8"))
    out.close()
    if not fs.rename(draft, target):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """The whole text of a small file."""
    fs, source = _file_system(spark, path)
    stream = fs.open(source)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
