"""Format round trips over the base tables: write in a named format, read back by format name.

These exercise the readers and writers every load uses: JSON Lines with schema inference, CSV with a
header (every column read as a string, then cast back), text lines, Snappy Parquet, and a single-file
write for small outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import new_work_dir
from tidewater.sources.landed import read_table
from tidewater.sources.sinks import write_csv, write_format, write_parquet, write_text


def customers_json_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the customer table as JSON Lines and read it back with inferred types, in table order of
    columns."""
    customer = read_table(spark, root, "customer")
    target = f"{new_work_dir(spark, 'json')}/customer"
    write_format(customer, target, "json")
    return spark.read.json(target).select(*[F.col(c).cast(customer.schema[c].dataType) for c in customer.columns])


def orders_csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write orders as CSV with a header (failing if the folder exists); read it back, where every
    column is a string, and cast the columns back to their types."""
    orders = read_table(spark, root, "orders")
    target = f"{new_work_dir(spark, 'csv')}/orders"
    write_csv(orders, target)
    back = spark.read.option("header", True).option("multiLine", True).csv(target)
    return back.select(*[F.col(c).cast(orders.schema[c].dataType).alias(c) for c in orders.columns])


def orders_parquet_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Overwrite a Snappy Parquet folder with orders and read it back with its stored schema."""
    target = f"{new_work_dir(spark, 'parquet')}/orders"
    write_parquet(read_table(spark, root, "orders"), target)
    return spark.read.parquet(target)


def customer_names_text_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write customer names as a text folder, one per line, and read the lines back."""
    target = f"{new_work_dir(spark, 'text')}/names"
    write_text(read_table(spark, root, "customer").select("c_name"), target)
    return spark.read.text(target).withColumnRenamed("value", "c_name")


def nation_single_file(spark: SparkSession, root: str) -> DataFrame:
    """Write the nation table collapsed to one partition and return the rows with the data file each
    came from; one file name appears."""
    target = f"{new_work_dir(spark, 'single')}/nation"
    write_format(read_table(spark, root, "nation"), target, "parquet", single_file=True)
    return spark.read.parquet(target).select("*", F.col("_metadata.file_name").alias("data_file"))


def orders_per_status(spark: SparkSession, root: str) -> DataFrame:
    """Rows per key: orders counted per order status."""
    return read_table(spark, root, "orders").groupBy("o_orderstatus").agg(F.count(F.lit(1)).alias("count"))


# Expected-result SQL (DuckDB dialect, landed tables as views of the same names) for these jobs.
CUSTOMER_SQL = "SELECT * FROM customer"
ORDERS_SQL = "SELECT * FROM orders"
CUSTOMER_NAMES_SQL = "SELECT c_name FROM customer"
ORDERS_PER_STATUS_SQL = "SELECT o_orderstatus, count(*) AS count FROM orders GROUP BY 1"
