"""Lines that end in unusual ways, and numbers at the edge of what a column can hold."""

from pyspark.sql import functions as F

from tidewater.functions.numbers import finite_double_or_null, int32_or_null
from tidewater.operators.sensor_lines import building_drift, without_cr
from tidewater.sources.sinks import write_csv


def one(spark, text, function):
    return spark.createDataFrame([(text,)], "t string").select(function(F.col("t"))).first()[0]


def test_one_carriage_return_is_removed(spark):
    assert one(spark, "a,b\r\r", without_cr) == "a,b\r"
    assert one(spark, "a,b\r", without_cr) == "a,b"


def test_numbers_must_be_whole_texts_and_finite(spark):
    assert one(spark, "12\r", int32_or_null) is None
    assert one(spark, "12", int32_or_null) == 12
    assert one(spark, "1e999", finite_double_or_null) is None
    assert one(spark, "-1e999", finite_double_or_null) is None
    assert one(spark, "3.5\n", finite_double_or_null) is None
    assert one(spark, "3.5", finite_double_or_null) == 3.5


def test_csv_keeps_padding_and_line_feeds(spark, scratch):
    rows = [(1, "  padded  "), (2, "two\nlines"), (3, 'a "quoted" comma, here')]
    path = write_csv(spark.createDataFrame(rows, "k int, v string"), f"{scratch}/csv")
    read = spark.read.csv(path, header=True, schema="k int, v string", multiLine=True, escape="\\")
    assert sorted(map(tuple, read.collect())) == rows


def test_padded_and_quoted_readings_count_for_one_building(spark):
    rows = [("1", "10/9/26", "70", "65"), (" 1\t", " 10/09/26", "+70 ", "80"), ("1", "13/09/26", "70", "70"), ("1x", "10/09/26", "70", "70"),
            ("1", "10/09/2026", "70", "70"), ("1", "10/09/26", None, "70"), ("1", "10/09/26", "70.0", "70"), ("-2", "02/29/28", str(-(2**63)), str(2**63 - 1))]
    got = building_drift(spark.createDataFrame(rows, "BuildingId string, ReadDate string, SetpointF string, MeasuredF string")).collect()
    assert {(r["building_id"], str(r["read_date"]), r["readings"], r["mean_deviation"], r["mean_abs_deviation"], r["max_abs_deviation"]) for r in got} == {
        (1, "2026-10-09", 2, 2.5, 7.5, 10), (-2, "2028-02-29", 1, 2.0**64, 2.0**64, None)
    }
