"""Session settings for running the jobs on one machine (tests, benchmarks).

On a cluster the platform supplies the session; the jobs only read
``spark.checkpoint.dir`` from it for their shared work folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def split_bytes_for(total_bytes: int, cores: int, tasks_per_core: int = 2) -> int:
    """Scan split size giving every core work: input / (cores x tasks), 1-128 MiB.

    Cleaning parses many text columns per row, so it is CPU-bound; small
    inputs are split finer than the 128 MiB default to use all cores.
    """
    mib = 1 << 20
    return max(mib, min(128 * mib, total_bytes // max(1, cores * tasks_per_core)))


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "wardstat",
    max_partition_bytes: int = 128 << 20,
) -> SparkSession:
    """A local session with adaptive execution on and the web UI off.

    ``checkpoint_dir`` is applied only when the session has none yet.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.files.maxPartitionBytes", str(max_partition_bytes))
        .config("spark.sql.files.openCostInBytes", str(min(max_partition_bytes, 4 << 20)))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    has_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if checkpoint_dir and not has_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
