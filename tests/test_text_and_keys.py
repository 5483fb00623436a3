"""Word splitting, sensor line fields, surrogate keys and audit stamps."""

import datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tidewater.functions.keys import register_surrogate_key_function, surrogate_key
from tidewater.operators import sensor_lines, words
from tidewater.operators.contracts import HVAC_CONTRACT
from tidewater.plans.customers import add_audit_columns


def test_word_count_and_positions(spark):
    df = spark.createDataFrame([("f", 1, "x y x"), ("f", 2, "y z"), ("f", 3, "  ")], "file_name string, line_no int, value string")
    assert dict(words.word_count(df).collect()) == {"x": 2, "y": 2, "z": 1}
    pos = [(r["line_no"], r["pos"], r["word"]) for r in words.words_of_lines(df).orderBy("line_no", "pos").collect()]
    assert pos == [(1, 1, "x"), (1, 2, "y"), (1, 3, "x"), (2, 1, "y"), (2, 2, "z")]


def sensor(spark, values):
    return spark.createDataFrame([("h.csv", i + 1, v) for i, v in enumerate(values)], "source_file string, line_no long, value string")


def test_seventh_field_filter_and_short_lines(spark):
    # Made-up sensor lines for the test, some deliberately short or padded.
    values = ["1,2,3,4,5,6,7", "1,2,3,4,5,6,x", "1,2,3,4,5,6,12", "1,2,3,4,5,6,", "1,2,3,4,5", "", "1,2,3,4,5,6,é\r", "1,2,3,4,5,6,7,8"]
    kept = [(r["line_no"], r["value"]) for r in sensor_lines.keep_lines_by_field_length(sensor(spark, values)).orderBy("line_no").collect()]
    assert kept == [(1, "1,2,3,4,5,6,7"), (2, "1,2,3,4,5,6,x"), (7, "1,2,3,4,5,6,é"), (8, "1,2,3,4,5,6,7,8")]
    short = [(r["line_no"], r["fields"]) for r in sensor_lines.short_lines(sensor(spark, values)).orderBy("line_no").collect()]
    assert short == [(4, 6), (5, 5), (6, 1)]


def test_csv_load_uses_header_and_quotes(spark):
    values = [",".join(HVAC_CONTRACT.columns), 'd,t,1,2,"7,8",3,4', "d,t,1,2,3", "", "d,t,1,2,3,4,,ok\r"]
    rows = sensor_lines.parse_csv_lines(sensor(spark, values)).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [2, 3, 5]
    assert rows[0]["UnitId"] == "7,8" and rows[1]["UnitAgeYears"] is None and rows[2]["BuildingId"] is None


def test_surrogate_key_bounds_and_sql_function(spark):
    df = spark.createDataFrame([(0,), (1,), (None,), (-(2**63),), (2**63 - 1,)], "k long")
    got = [r[0] for r in df.select(surrogate_key(F.col("k"))).collect()]
    assert got == [Decimal("27670116110564327421"), Decimal("27670116110564327422"), None, Decimal("18446744073709551613"), Decimal("36893488147419103228")]
    fn = register_surrogate_key_function(spark)
    df.createOrReplaceTempView("keys")
    assert [r[0] for r in spark.sql(f"SELECT {fn}(k) FROM keys").collect()] == got


def test_audit_columns_do_not_depend_on_session_time_zone(spark):
    df = spark.createDataFrame([("a",)], "x string")
    loaded = datetime.datetime(2026, 12, 1, 6, tzinfo=datetime.timezone.utc)
    rows = []
    for tz in ("UTC", "America/Los_Angeles"):
        spark.conf.set("spark.sql.session.timeZone", tz)
        rows.append(add_audit_columns(df, loaded).select(F.unix_micros("loaded_at"), F.col("valid_from").cast("string"), F.col("valid_to").cast("string")).first())
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert rows[0] == rows[1]
    assert rows[0][1] == "1900-01-01 00:00:00" and rows[0][2] == "2999-01-01 00:00:00"
