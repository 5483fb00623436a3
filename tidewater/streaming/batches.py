"""Replay-safe per-batch output, and session settings for folders of very many small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def session_for_small_files(spark: SparkSession, *more: str) -> SparkSession:
    """Another session of the application with the settings of ``spark``, to start streams in.

    It lists files in one task per core. Spark's default is up to 10,000 tasks, which for very many small files take
    far longer than the listing itself. Settings named in ``more`` are set to the number of cores too.
    """
    own = spark.newSession()
    for name, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(name):
            own.conf.set(name, value)
    for name in (LISTING_TASKS, *more):
        own.conf.set(name, spark.sparkContext.defaultParallelism)
    return own


def read_small_files(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The Parquet table in ``folder``, whose files are listed in one task per core."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, spark.sparkContext.defaultParallelism)
    try:
        return spark.read.schema(schema).parquet(folder)
    finally:
        spark.conf.set(LISTING_TASKS, before)


def write_batch_partition(df: DataFrame, output_dir: str, batch_id: int) -> None:
    """Write ``df`` as partition ``batch_id=<id>`` of a Parquet folder, replacing only that partition."""
    (
        df.withColumn("batch_id", F.lit(int(batch_id)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(output_dir)
    )
