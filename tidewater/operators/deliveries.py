"""Days on which a daily source delivered no file."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def date_in_name(name: Column, pattern: str, group: int) -> Column:
    """The date that ``group`` of ``pattern`` finds as eight digits, or null."""
    return F.try_to_timestamp(F.regexp_extract(name, pattern, group), F.lit("yyyyMMdd")).cast("date")


def delivery_gaps(deliveries: DataFrame) -> DataFrame:
    """Unbroken runs of days without a delivery: ``feed, source, first_day, last_day, days``.

    ``deliveries`` has ``feed``, ``source`` and ``day``, where rows may repeat and a null ``day`` is no delivery. A
    source is due daily from its own first delivery to the last one of any source of its feed. The work after
    the first step is on one row per source and day, however large the files are.
    """
    days = deliveries.where(F.col("day").isNotNull()).select("feed", "source", "day").distinct()
    last = days.groupBy("feed").agg(F.date_add(F.max("day"), 1).alias("end"))
    following = F.lead("day").over(Window.partitionBy("feed", "source").orderBy("day"))
    runs = days.withColumn("next", following).join(last, "feed").select(
        "feed", "source", F.date_add("day", 1).alias("first_day"), F.date_sub(F.coalesce("next", "end"), 1).alias("last_day")
    )
    return runs.where("first_day <= last_day").withColumn("days", (F.datediff("last_day", "first_day") + 1).cast("bigint"))
