"""Customer history with one very busy username."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.customers import VALUE_FIELDS, history


def test_history_of_a_hot_username_equals_a_plain_walk(spark):
    n = 220_000
    i = F.col("id")
    records = spark.range(0, n, 1, 8).select(
        F.when(i % 11 == 0, F.concat(F.lit("user"), i % 97)).otherwise("hot").alias("username"),
        F.when(i % 5 == 0, None).otherwise(F.floor(F.pmod(F.xxhash64(i), F.lit(3))).cast("string")).alias("name"),
        *(F.lit(c).alias(c) for c in VALUE_FIELDS[1:]),
        F.date_add(F.lit("2026-09-01").cast("date"), F.pmod(F.xxhash64(i, F.lit(1)), F.lit(30)).cast("int")).alias("export_date"),
        F.timestamp_seconds(F.pmod(F.xxhash64(i, F.lit(2)), F.lit(1000))).alias("landed_at"),
        F.lit("customers.json").alias("export_file"), i.alias("line_no"),
    )
    order = Window.partitionBy("username").orderBy("export_date", "landed_at", "export_file", "line_no")
    opens = F.lag("line_no").over(order).isNull() | ~F.col("name").eqNullSafe(F.lag("name").over(order))
    starts = records.withColumn("opens", opens).where("opens")
    expected = starts.select(
        "username", F.row_number().over(order).alias("version"), "name", F.col("export_date").alias("day"),
        F.lead("export_date").over(order).alias("next_day"),
    )
    got = history(records).select(
        "username", "version", "name", F.to_date("valid_from").alias("day"),
        F.when(~F.col("is_current"), F.to_date("valid_to")).alias("next_day"),
    )
    assert got.count() == expected.count() > 100_000
    assert got.exceptAll(expected).isEmpty()
