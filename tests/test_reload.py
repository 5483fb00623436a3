"""Runs that reload published tables, on built manifests."""

from tidewater.operators.manifests import reload_plan


def test_a_table_in_both_lists_or_an_unknown_one_refuses_the_run(spark):
    manifest = spark.createDataFrame(
        [("good", 1, " a "), ("done", 1, "a"), ("both", 1, "a"), ("both", 2, "b"), ("unknown", 1, "x"), ("empty", 1, "# a")],
        "run_id string, line_no int, value string",
    )
    markers = spark.createDataFrame([("done", "a", 3), ("done", "b", 3)], "run_id string, table_name string, marker_rows long")
    registry = spark.createDataFrame([("a", "raw.a"), ("b", "raw.b")], "table_name string, target_table string")

    def plan(reload, served):
        rows = reload_plan(manifest, markers, registry, reload, served).collect()
        return {(r["run_id"], r["list_name"], r["position"]): (r["table_name"], r["status"], r["served_rows"]) for r in rows}

    assert plan(["b"], {"b": 5}) == {
        ("good", "load", 1): ("a", "load", None),
        ("good", "reload", 1): ("b", "reloaded", 5),
        ("done", "load", 1): ("a", "skip", None),
        ("done", "reload", 1): ("b", "reloaded", 5),
        ("both", "load", 1): ("a", "rejected", None),
        ("both", "load", 2): ("b", "rejected", None),
        ("both", "reload", 1): ("b", "rejected", None),
        ("unknown", "load", 1): ("x", "rejected", None),
        ("unknown", "reload", 1): ("b", "rejected", None),
        ("empty", "reload", 1): ("b", "reloaded", 5),
    }
    assert {status for _, status, _ in plan(["b", "c"], {"b": 5}).values()} == {"rejected"}
