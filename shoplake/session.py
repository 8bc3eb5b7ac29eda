"""Session settings suited to the warehouse jobs on a cluster.

The library never changes a caller's session; these are the settings a job
submitter would pass (``spark-submit --conf`` or the builder) for large loads.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shoplake.streaming.landing import ROCKSDB_PROVIDER

# Target bytes per shuffle partition and per input split.
PARTITION_BYTES = 256 * 1024 * 1024


def recommended_conf(total_cores: int, checkpoint_dir: str | None = None) -> dict[str, str]:
    """Settings for a cluster with ``total_cores`` executor cores.

    * Adaptive execution re-plans at every shuffle: small partitions are
      coalesced to about ``PARTITION_BYTES``, a join side measured small is
      broadcast, and a skewed partition (a crawler's user-day, the zero-spend
      rank group) is split across tasks.
    * The initial shuffle width is a few waves of the cores; adaptive
      coalescing trims it to the measured data.
    * Input splits of ``PARTITION_BYTES`` keep each scan task's memory bounded.
    * Streaming state lives in RocksDB, off the JVM heap, so per user-day
      state can grow past executor memory.
    """
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": str(PARTITION_BYTES),
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB_PROVIDER,
        "spark.sql.parquet.compression.codec": "zstd",
    }
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    return conf


def build_session(
    app_name: str = "shoplake",
    total_cores: int = 8,
    checkpoint_dir: str | None = None,
    master: str | None = None,
) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in recommended_conf(total_cores, checkpoint_dir).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
