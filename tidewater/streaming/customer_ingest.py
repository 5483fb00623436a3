"""Continuous customer ingestion: merge each batch of landed export files into the keyed customers table.

Export files land as Parquet files of the landed line table (``export_file, line_no, landed_at,
value``), named after the export and picked up by the load glob. Each micro-batch:

1. writes its invalid lines to the batch's quarantine partition;
2. reduces its ok records to the newest per username;
3. merges them into the current rows of the hash buckets those usernames fall in, and writes those
   buckets only, as new versions ``v=<batch_id>/bucket=<b>``;
4. appends (batch, bucket) rows to the table's commit log.

A bucket's current rows are its latest committed version, so a batch rewrites only the buckets it
touches, not the whole table. A replayed batch rebuilds the same bucket versions from versions
committed before it, so a restart neither loses nor repeats a batch's effect. The merge keeps the
newest record by export date (then landing time, file and line), so the table does not depend on the
order in which exports land.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.operators import customers
from tidewater.streaming.batches import session_for_small_files, write_batch_partition

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("export_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)
STORED_COLUMNS = (*customers.KEYED_COLUMNS, "landed_at", "line_no")
COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType()), T.StructField("bucket", T.IntegerType())])
# Hash buckets of the keyed table; size it so one bucket is a comfortable task (it grows with the table).
DEFAULT_BUCKETS = 16


def _commits(table_dir: str) -> str:
    return f"{table_dir}/_commits"


def bucket_of(username, buckets: int):
    """The hash bucket of a username."""
    return F.pmod(F.hash(username), F.lit(buckets)).cast("int")


def committed_layout(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[int, int]:
    """Latest committed version of every bucket (only versions below ``before`` when given). One row
    per bucket reaches the driver."""
    try:
        log = spark.read.schema(COMMIT_SCHEMA).parquet(_commits(table_dir))
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return {}
        raise
    if before is not None:
        log = log.where(F.col("version") < before)
    return {int(r["bucket"]): int(r["v"]) for r in log.groupBy("bucket").agg(F.max("version").alias("v")).collect()}


def _bucket_paths(table_dir: str, layout: dict[int, int], buckets) -> list[str]:
    return [f"{table_dir}/v={layout[b]}/bucket={b}" for b in sorted(buckets) if b in layout]


class UpsertWriter:
    """The ``foreachBatch`` function that merges one batch of export lines into the keyed table.

    The batch's distinct lines are parsed once and kept for its two uses (quarantine and records).
    The bucket layout is read from the commit log when the query (re)starts and then kept in memory,
    since micro-batches run one after another.
    """

    def __init__(self, table_dir: str, quarantine_dir: str, glob: str = customers.EXPORT_GLOB, buckets: int = DEFAULT_BUCKETS):
        self.table_dir, self.quarantine_dir, self.glob, self.buckets = table_dir, quarantine_dir, glob, buckets
        self.layout: dict[int, int] | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if self.layout is None:
            self.layout = committed_layout(spark, self.table_dir, before=batch_id)
        prepared = customers.prepared_lines(batch, self.glob).persist()
        try:
            write_batch_partition(customers.quarantine_prepared(prepared), self.quarantine_dir, batch_id)
            updates = (
                customers.newest_per_username(customers.records_from_prepared(prepared))
                .select(*STORED_COLUMNS)
                .withColumn("bucket", bucket_of(F.col("username"), self.buckets))
                .persist()
            )
            touched = [int(r["bucket"]) for r in updates.select("bucket").distinct().collect()]
            paths = _bucket_paths(self.table_dir, self.layout, touched)
            if paths:
                current = spark.read.parquet(*paths).select(*STORED_COLUMNS)
            else:
                current = spark.createDataFrame([], updates.drop("bucket").schema)
            merged = customers.merge_newest(current, updates.drop("bucket")).select(*STORED_COLUMNS)
            (
                merged.withColumn("bucket", bucket_of(F.col("username"), self.buckets))
                .write.mode("overwrite")
                .partitionBy("bucket")
                .parquet(f"{self.table_dir}/v={batch_id}")
            )
            updates.unpersist()
        finally:
            prepared.unpersist()
        if touched:
            rows = [(int(batch_id), b) for b in touched]
            spark.createDataFrame(rows, COMMIT_SCHEMA).write.mode("append").parquet(_commits(self.table_dir))
            for b in touched:
                self.layout[b] = int(batch_id)


def upsert_writer(table_dir: str, quarantine_dir: str, glob: str = customers.EXPORT_GLOB, buckets: int = DEFAULT_BUCKETS) -> UpsertWriter:
    return UpsertWriter(table_dir, quarantine_dir, glob, buckets)


def start_customer_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    quarantine_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = None,
    glob: str = customers.EXPORT_GLOB,
    processing_time: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start merging newly landed export files (those matching ``glob``) into the keyed table."""
    reader = (
        session_for_small_files(spark).readStream.schema(EXPORT_LINE_SCHEMA)
        .option("pathGlobFilter", glob)
        .option("maxFileAge", "36500d")
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return (
        reader.parquet(source_dir)
        .writeStream.foreachBatch(upsert_writer(table_dir, quarantine_dir, glob, buckets))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )


def read_keyed_customers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The keyed table: every bucket's latest committed version, one row per username."""
    layout = committed_layout(spark, table_dir)
    if not layout:
        raise LookupError(f"no committed version under {table_dir}")
    return spark.read.parquet(*_bucket_paths(table_dir, layout, layout)).select(*customers.KEYED_COLUMNS)
