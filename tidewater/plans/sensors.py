"""Sensor CSV jobs over the landed ``hvac_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import sensor_lines
from tidewater.session import new_work_dir
from tidewater.sources.landed import read_table
from tidewater.sources.sinks import write_text


def sensor_lines_with_short_field(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Keep lines whose seventh field is one character, write them as a text folder (failing if it
    exists) and return the kept lines with their keys."""
    kept = sensor_lines.keep_lines_by_field_length(read_table(spark, root, "hvac_lines"), 7, 1)
    target = out_dir or f"{new_work_dir(spark, 'hvac-filter')}/lines"
    write_text(kept.select("value"), target)
    return kept


def sensor_lines_too_short(spark: SparkSession, root: str) -> DataFrame:
    """Sensor lines with fewer than seven comma-separated fields, with their field count."""
    return sensor_lines.short_lines(read_table(spark, root, "hvac_lines"), 7)


def ingest_sensor_readings(spark: SparkSession, root: str, run=None) -> DataFrame:
    """Load the sensor CSV exports into the published readings table and return it.

    The seven header columns are checked before anything is written; the done marker follows the data.
    """
    from tidewater.operators.contracts import HVAC_CONTRACT
    from tidewater.plans.ingestion import IngestionRun

    run = run or IngestionRun.fresh(spark)
    lines = read_table(spark, root, "hvac_lines")
    run.ingest("hvac", "raw.hvac_readings", lambda: sensor_lines.parse_csv_lines(lines, HVAC_CONTRACT), HVAC_CONTRACT)
    return run.reuse("hvac")


def temperature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per building and day, how far the measured temperatures strayed from their set points."""
    return sensor_lines.building_drift(sensor_lines.parse_csv_lines(read_table(spark, root, "hvac_lines")))


# Expected-result SQL (DuckDB dialect, landed tables as views of the same names) for these jobs.
SENSOR_FIELDS_SQL = r"""
WITH l AS (
    SELECT source_file, line_no, value, regexp_replace(value, '\r$', '') AS v FROM hvac_lines
), f AS (
    SELECT *, CASE WHEN v = '' THEN [''] WHEN regexp_replace(v, ',+$', '') = '' THEN []::VARCHAR[]
                   ELSE string_split(regexp_replace(v, ',+$', ''), ',') END AS fs
    FROM l
)
"""
SHORT_FIELD_LINES_SQL = SENSOR_FIELDS_SQL + "SELECT source_file, line_no, v AS value FROM f WHERE len(fs) >= 7 AND length(fs[7]) = 1"
SHORT_LINES_SQL = SENSOR_FIELDS_SQL + "SELECT source_file, line_no, CAST(len(fs) AS INTEGER) AS fields, value FROM f WHERE len(fs) < 7"
TEMPERATURE_DRIFT_SQL = r"""
WITH cells AS (
    SELECT [trim(x, ' "' || chr(9)) FOR x IN string_split(regexp_replace(regexp_replace(value, '\r$', ''), '"[^"]*,[^"]*"', 'quoted'), ',')] AS c
    FROM hvac_lines WHERE line_no > 1
), readings AS (
    SELECT TRY_CAST(c[7] AS BIGINT) AS building_id, CAST(try_strptime(c[1], '%m/%d/%y') AS DATE) AS read_date,
        TRY_CAST(c[4] AS BIGINT) - TRY_CAST(c[3] AS BIGINT) AS d
    FROM cells
)
SELECT building_id, read_date, count(*) AS readings, avg(d) AS mean_deviation, avg(abs(d)) AS mean_abs_deviation, max(abs(d)) AS max_abs_deviation
FROM readings WHERE building_id IS NOT NULL AND read_date IS NOT NULL AND d IS NOT NULL GROUP BY ALL
"""
