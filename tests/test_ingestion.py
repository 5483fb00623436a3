"""Publishing, done markers, resuming runs and the run plan."""

import pytest
from pyspark.sql import functions as F

from tidewater.operators import manifests
from tidewater.operators.contracts import Contract, ContractError, check_contract
from tidewater.plans.ingestion import IngestionRun
from tidewater.sources.sinks import publish_table


def test_failed_write_leaves_previous_version_readable(spark, scratch):
    publish_table(spark, spark.range(3).toDF("id"), "it.versions", scratch)
    failing = spark.range(5).select((F.col("id") / F.lit(0)).cast("int").alias("id")).select(
        F.assert_true(F.col("id").isNull() & F.lit(False)).alias("id")
    )
    with pytest.raises(Exception):
        publish_table(spark, failing, "it.versions", scratch)
    assert sorted(r["id"] for r in spark.table("it.versions").collect()) == [0, 1, 2]
    publish_table(spark, spark.range(10, 12).toDF("id"), "it.versions", scratch)
    assert sorted(r["id"] for r in spark.table("it.versions").collect()) == [10, 11]


def test_contract_checks_without_projecting(spark):
    contract = Contract("c", (("a", spark.range(1).schema["id"].dataType),))
    df = spark.range(2).toDF("a").withColumn("extra", F.lit("x"))
    assert check_contract(df, contract).columns == ["a", "extra"]
    with pytest.raises(ContractError, match="'b' is missing"):
        check_contract(df, Contract("c", (("b", df.schema["a"].dataType),)))


def test_run_resumes_after_a_failure_and_skips_finished_tables(spark, scratch):
    run = IngestionRun(spark, "run-1", scratch + "/wh", scratch + "/markers")
    loads = {"first": 0, "third": 0}

    def load(name):
        def f():
            if name in loads:
                loads[name] += 1
            return spark.range(2).toDF("id")

        return f

    def broken():
        raise ContractError("second contract: column 'x' is missing")

    assert run.ingest("first", "it.first", load("first")) == "loaded"
    with pytest.raises(ContractError):
        run.ingest("second", "it.second", broken)
    assert not run.is_done("second")
    rerun = IngestionRun(spark, "run-1", scratch + "/wh", scratch + "/markers")
    assert rerun.ingest("first", "it.first", load("first")) == "skipped"
    assert rerun.ingest("second", "it.second", load("second")) == "loaded"
    assert rerun.ingest("third", "it.third", load("third")) == "loaded"
    assert loads == {"first": 1, "third": 1}
    fresh = IngestionRun(spark, "run-2", scratch + "/wh", scratch + "/markers")
    assert fresh.ingest("first", "it.first", load("first")) == "loaded"


def test_reuse_serves_only_tables_written_in_this_run(spark, scratch):
    run = IngestionRun(spark, "run-r", scratch + "/wh", scratch + "/markers")
    with pytest.raises(LookupError):
        run.reuse("t")
    assert run.reuse("t", lambda: spark.range(1).toDF("id")).count() == 1
    run.ingest("t", "it.reused", lambda: spark.range(4).toDF("id"))
    assert run.reuse("t").count() == 4


def test_run_plan_rules(spark):
    manifest = spark.createDataFrame(
        [
            ("r1", 1, " customers "), ("r1", 2, "# note"), ("r1", 3, ""), ("r1", 4, "hvac"), ("r1", 5, "customers"),
            ("r2", 1, "customers"), ("r2", 2, "Customers"),
            ("r3", 1, "hvac"),
        ],
        "run_id string, line_no int, value string",
    )
    markers = spark.createDataFrame(
        [("m1", "r1", "hvac", 1), ("m2", "r3", "hvac", 0), ("m3", "r3", "customers", 1)],
        "marker_path string, run_id string, table_name string, marker_rows long",
    )
    registry = spark.createDataFrame([("customers", "raw.customers"), ("hvac", "raw.hvac")], "table_name string, target_table string")
    plan = {(r["run_id"], r["line_no"]): (r["table_name"], r["status"], r["target_table"]) for r in manifests.run_plan(manifest, markers, registry).collect()}
    assert plan == {
        ("r1", 1): ("customers", "load", "raw.customers"),
        ("r1", 4): ("hvac", "skip", "raw.hvac"),
        ("r1", 5): ("customers", "skip", "raw.customers"),
        ("r2", 1): ("customers", "rejected", None),
        ("r2", 2): ("Customers", "rejected", None),
        ("r3", 1): ("hvac", "load", "raw.hvac"),
    }


def test_rerunning_the_manifests_skips_what_finished(spark, data_root, scratch):
    import os

    from tidewater.plans.ingestion import execute_runs

    root = os.path.join(data_root, "sf0.001")
    first = {(r["run_id"], r["line_no"]): r["outcome"] for r in execute_runs(spark, root, scratch + "/wh", scratch + "/mk").collect()}
    second = {(r["run_id"], r["line_no"]): r["outcome"] for r in execute_runs(spark, root, scratch + "/wh", scratch + "/mk").collect()}
    assert any(o == "loaded" for o in first.values())
    for key, outcome in first.items():
        if outcome == "loaded":
            assert second[key] == "skipped"
        else:
            assert second[key] == outcome


def test_runs_are_executed_together(spark, scratch):
    """More runs take no more Spark jobs; each stops at its first failure, and a resumed run finds its markers."""
    from tidewater.plans.ingestion import execute_runs

    def execute(n_runs):
        root = f"{scratch}/{n_runs}"
        names = [["ratings", "gone", "access"], ["access", "ratings"], ["ratings", "unknown"]]
        manifest = [(f"r{i}", line, name) for i in range(n_runs) for line, name in enumerate(names[i % 3], 1)]
        registry = [("ratings", "text", "ratings-*", "it.ratings"), ("gone", "text", "gone-*", "it.gone"), ("access", "text", "access-*", "it.access")]
        tables = {
            "manifest_lines": spark.createDataFrame(manifest, "run_id string, line_no int, value string"),
            "done_markers": spark.createDataFrame([], "marker_path string, run_id string, table_name string, marker_rows long"),
            "dataset_registry": spark.createDataFrame(registry, "table_name string, source_format string, source_glob string, target_table string"),
            "customer_exports": spark.createDataFrame([], "export_file string, line_no int, value string"),
            "hvac_lines": spark.createDataFrame([], "source_file string, line_no int, value string"),
            "rating_lines": spark.createDataFrame([("ratings-1", 1, "a")], "source_file string, line_no int, value string"),
            "access_lines": spark.createDataFrame([("access-1", 1, "b")], "log_file string, line_no int, value string"),
        }
        for name, table in tables.items():
            table.write.parquet(f"{root}/{name}.parquet")
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup
        before = max(jobs())
        rows = execute_runs(spark, root, f"{root}/wh", f"{root}/mk").collect()
        return max(jobs()) - before, {(r["run_id"], r["line_no"]): r["outcome"] for r in rows}

    few, _ = execute(3)
    many, outcomes = execute(60)
    assert many <= few + 5
    expected = [["loaded", "failed", "not_run"], ["loaded", "loaded"], ["rejected", "rejected"]]
    assert outcomes == {(f"r{i}", line): o for i in range(60) for line, o in enumerate(expected[i % 3], 1)}
    resumed = IngestionRun(spark, "r0", f"{scratch}/60/wh", f"{scratch}/60/mk")
    assert resumed.is_done("ratings") and not resumed.is_done("gone") and not resumed.is_done("access")
