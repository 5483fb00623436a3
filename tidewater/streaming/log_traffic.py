"""The access traffic report maintained continuously as landed log lines arrive.

Lines arrive as Parquet files of the landed line table, in any order and batch size. Redelivered
lines are dropped by their (server, log_file, line_no) key in checkpointed de-duplication state, and
the per-group totals are running aggregates in checkpointed state, so a restart neither loses nor
repeats a line. After every batch the changed groups are written to that batch's output partition;
the report is each group's row from its latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators.access_logs import LINE_KEY, traffic_rows
from tidewater.streaming.batches import write_batch_partition

ACCESS_LINE_SCHEMA = T.StructType(
    [
        T.StructField("server", T.StringType()),
        T.StructField("log_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)
GROUP = ("ip", "user", "request")


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def log_file_date(log_file):
    """The date in a log file name such as ``access-20261014.log``, as a timestamp."""
    return F.to_timestamp(F.regexp_extract(log_file, r"(\d{8})", 1), "yyyyMMdd")


def start_traffic_stream(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    processing_time: str | None = None,
    redelivery_horizon: str | None = None,
    rocksdb_state: bool = False,
) -> StreamingQuery:
    """Start maintaining the traffic report from the line files in ``source_dir``.

    By default every line key ever seen stays in the de-duplication state, so a redelivery is dropped
    however late it comes. ``redelivery_horizon`` (for example ``"7 days"``) instead keeps keys only
    until the log files' dates pass that horizon, which bounds the state; a copy delivered later than
    that would be counted again. ``rocksdb_state`` keeps state in RocksDB (off-heap, spilling to local
    disk and checkpointed incrementally) instead of the JVM heap; it sets the session's state store
    provider before the query starts.
    """
    if rocksdb_state:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    reader = spark.readStream.schema(ACCESS_LINE_SCHEMA).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    rows = traffic_rows(reader.parquet(source_dir))
    if redelivery_horizon:
        rows = (
            rows.withColumn("_file_date", log_file_date(F.col("log_file")))
            .withWatermark("_file_date", redelivery_horizon)
            .dropDuplicatesWithinWatermark(list(LINE_KEY))
            .drop("_file_date")
        )
    else:
        rows = rows.dropDuplicates(list(LINE_KEY))
    totals = rows.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("total_bytes")
    )
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda changed, batch_id: write_batch_partition(changed, output_dir, batch_id))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def read_traffic(spark: SparkSession, output_dir: str) -> DataFrame:
    """The current report: for each group, the totals of the latest batch that changed it."""
    latest = F.max_by(F.struct("requests", "total_bytes"), F.col("batch_id"))
    return (
        spark.read.parquet(output_dir)
        .groupBy(*GROUP)
        .agg(latest.alias("t"))
        .select(*GROUP, F.col("t.requests").alias("requests"), F.col("t.total_bytes").alias("total_bytes"))
    )
