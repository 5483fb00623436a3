"""Landed-line helpers, glob matching and contract conforming."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators.contracts import CUSTOMER_CONTRACT, ContractError, check_contract
from tidewater.operators.customers import glob_matches
from tidewater.sources.landed import distinct_lines, spread_for_parsing
from tidewater.sources.sinks import publish_table


def test_glob_matching_is_exact_and_case_sensitive(spark):
    names = ["customers-20261001-s0.json", "customers-20261001-s0.json.tmp", "customer_backup-20261001-s0.json", "Customers-1.json", "customers-.json"]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = [r["f"] for r in df.where(glob_matches(F.col("f"), "customers-*.json")).collect()]
    assert sorted(got) == ["customers-.json", "customers-20261001-s0.json"]


def test_narrow_scans_are_spread_by_the_line_key(spark):
    df = spark.createDataFrame([("f", i, "x") for i in range(100)], "file string, line_no long, value string").coalesce(1)
    spread = spread_for_parsing(df, ("file", "line_no"))
    plan = spread._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(file#" in plan and "line_no#" in plan
    assert sorted(map(tuple, spread.collect())) == sorted(map(tuple, df.collect()))
    wide = df.repartition(64)
    assert spread_for_parsing(wide, ("file", "line_no")) is wide


def test_copies_of_a_line_collapse_to_one(spark):
    rows = [("f", 1, "a"), ("f", 1, "a"), ("f", 2, "b"), ("g", 1, "a")]
    df = spark.createDataFrame(rows, "file string, line_no long, value string")
    assert distinct_lines(df, ("file", "line_no")).count() == 3


def test_conform_projects_casts_and_renders_nested_values_as_json(spark):
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in CUSTOMER_CONTRACT.columns if c != "accounts"]
        + [T.StructField("accounts", T.ArrayType(T.LongType())), T.StructField("extra", T.LongType())]
    )
    df = spark.createDataFrame([("b", "a", "n", "u", "e", [1, 2], 7)], schema)
    with pytest.raises(ContractError, match="accounts"):
        check_contract(df, CUSTOMER_CONTRACT)
    conformed = check_contract(df, CUSTOMER_CONTRACT, conform=True)
    assert conformed.columns == CUSTOMER_CONTRACT.columns
    assert conformed.first()["accounts"] == "[1,2]"


def test_publish_refuses_names_that_are_not_identifiers(spark, scratch):
    with pytest.raises(ValueError):
        publish_table(spark, spark.range(1), "raw.x; DROP", scratch)
