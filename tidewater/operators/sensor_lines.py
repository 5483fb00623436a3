"""Sensor CSV exports landed as line tables: ``source_file, line_no, value``.

Two readings of the same lines. The raw-line filter splits on every comma without quote handling and,
like a Java string split, drops empty fields at the end of the line. The table load parses each line
as CSV: quoted fields may hold commas, empty fields are null, and the header of each file names the
columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.contracts import HVAC_CONTRACT, Contract, ContractError

LINE_KEY = ("source_file", "line_no")


def without_cr(value: Column) -> Column:
    """The line without a carriage return at its end."""
    return F.regexp_replace(value, r"\r\z", "")


def comma_fields(line: Column) -> Column:
    """Split on commas, dropping trailing empty fields; an empty line has one empty field."""
    trimmed = F.regexp_replace(line, r",+\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, ",", -1))
    )


def keep_lines_by_field_length(lines: DataFrame, position: int = 7, length: int = 1) -> DataFrame:
    """Lines whose ``position``-th comma-separated field has exactly ``length`` characters; lines too
    short to have that field are dropped. ``value`` is the line without a trailing carriage return."""
    line = without_cr(F.col("value"))
    fields = comma_fields(line)
    keep = (F.size(fields) >= position) & (F.length(F.get(fields, position - 1)) == length)
    return lines.where(keep).select(*LINE_KEY, line.alias("value"))


def short_lines(lines: DataFrame, position: int = 7) -> DataFrame:
    """Lines with fewer than ``position`` fields, empty lines included, with their field count."""
    n = F.size(comma_fields(without_cr(F.col("value"))))
    return lines.where(n < position).select(*LINE_KEY, n.cast("int").alias("fields"), "value")


def building_drift(readings: DataFrame) -> DataFrame:
    """Per building and date, how far the measured temperatures strayed from their set points:
    ``building_id, read_date, readings, mean_deviation, mean_abs_deviation, max_abs_deviation``.

    ``readings`` has the columns of the CSV files as text. Spaces and tabs around a value don't count. Readings
    without a whole building number, set point and temperature and a valid month/day/year are left out.
    """

    def trimmed(name: str) -> Column:
        return F.regexp_replace(name, r"^[ \t]+|[ \t]+\z", "")

    def whole(name: str) -> Column:
        return F.when(trimmed(name).rlike(r"^[+-]?[0-9]+\z"), trimmed(name).try_cast("bigint"))

    parts = F.regexp_replace(trimmed("ReadDate"), r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})\z", "20$3-$1-$2")
    read_date = F.try_to_timestamp(parts, F.lit("yyyy-M-d")).cast("date")
    cleaned = readings.select(
        whole("BuildingId").alias("building_id"),
        F.when(trimmed("ReadDate").rlike(r"^[0-9/]+\z"), read_date).alias("read_date"),
        # Decimals hold the difference of any two 64-bit numbers.
        (whole("MeasuredF").cast("decimal(20,0)") - whole("SetpointF").cast("decimal(20,0)")).alias("deviation"),
    ).dropna()
    return cleaned.groupBy("building_id", "read_date").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.col("deviation").cast("double")).alias("mean_deviation"),
        F.avg(F.abs("deviation").cast("double")).alias("mean_abs_deviation"),
        F.max(F.abs("deviation")).try_cast("bigint").alias("max_abs_deviation"),
    )


def header_columns(lines: DataFrame) -> list[list[str]]:
    """The distinct header lines (line 1 of each file), split into column names.

    Only distinct header texts reach the driver: one per export layout, not one per file.
    """
    headers = lines.where(F.col("line_no") == 1).select(without_cr(F.col("value")).alias("h")).distinct().collect()
    return [r["h"].split(",") for r in headers]


def parse_csv_lines(lines: DataFrame, contract: Contract = HVAC_CONTRACT) -> DataFrame:
    """Load the CSV files as a table: every non-empty line after each file's header is a row.

    The header columns are checked against ``contract`` before any data is parsed; every file must
    share one header. Columns are the header names, all strings; a short line gets nulls, and fields
    past the header's width are dropped.
    """
    headers = header_columns(lines)
    if not headers:
        raise ContractError(f"{contract.name} contract: no header line found")
    if len({tuple(h) for h in headers}) > 1:
        raise ContractError(f"{contract.name} contract: files disagree on the header: {headers}")
    names = headers[0]
    missing = [c for c in contract.columns if c not in names]
    if missing:
        raise ContractError(f"{contract.name} contract: " + "; ".join(f"column '{c}' is missing" for c in missing))
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    line = without_cr(F.col("value"))
    rows = lines.where((F.col("line_no") > 1) & (line != "")).select(
        *LINE_KEY, F.from_csv(line, schema.simpleString(), {"mode": "PERMISSIVE"}).alias("r")
    )
    return rows.select(*LINE_KEY, *[F.col("r")[n].alias(n) for n in names])
