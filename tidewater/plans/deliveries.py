"""Missing deliveries of the landed customer exports and access logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.deliveries import date_in_name, delivery_gaps
from tidewater.sources.landed import read_table

EXPORT_NAME = r"(?s)^customers-([0-9]{8})-(.+)\.json\z"
LOG_NAME = r"^access-([0-9]{8})\.log\z"


def missing_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per source of the daily exports and logs, the runs of days on which no file came, to fetch them again."""
    exports, logs = read_table(spark, root, "customer_exports"), read_table(spark, root, "access_lines")
    export, log = F.col("export_file"), F.col("log_file")
    return delivery_gaps(
        exports.select(F.lit("customers").alias("feed"), F.regexp_extract(export, EXPORT_NAME, 2).alias("source"), date_in_name(export, EXPORT_NAME, 1).alias("day"))
        .union(logs.select(F.lit("access"), "server", date_in_name(log, LOG_NAME, 1)))
    )


# Expected-result SQL (DuckDB dialect, landed tables as views of the same names).
MISSING_DELIVERIES_SQL = r"""
WITH named AS (
    SELECT DISTINCT 'customers' AS feed, regexp_extract(export_file, '^customers-([0-9]{8})-(.+)\.json$', 2) AS source,
        regexp_extract(export_file, '^customers-([0-9]{8})-(.+)\.json$', 1) AS digits FROM customer_exports
    UNION SELECT DISTINCT 'access', server, regexp_extract(log_file, '^access-([0-9]{8})\.log$', 1) FROM access_lines
), days AS (
    SELECT DISTINCT feed, source, CAST(try_strptime(digits, '%Y%m%d') AS DATE) AS day FROM named WHERE digits <> ''
), due AS (
    SELECT feed, source, CAST(unnest(generate_series(min(day), (SELECT max(day) FROM days l WHERE l.feed = d.feed), INTERVAL 1 DAY)) AS DATE) AS day
    FROM days d WHERE day IS NOT NULL GROUP BY feed, source
), missing AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY feed, source ORDER BY day) AS INTEGER) AS run
    FROM due ANTI JOIN days USING (feed, source, day)
)
SELECT feed, source, min(day) AS first_day, max(day) AS last_day, count(*) AS days FROM missing GROUP BY feed, source, run
"""
