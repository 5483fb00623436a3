"""Physical plans: filters and projections reach the Parquet scan, and no Python runs in the hot path."""

from tidewater.operators import access_logs
from tidewater.plans import catalog, ratings
from tidewater.sources.landed import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(catalog.titles_released_after(spark, sf001, 2000))
    assert "PushedFilters: [IsNotNull(released), GreaterThan(released,2000)]" in text


def test_projection_prunes_columns(spark, sf001):
    text = plan_text(catalog.inventory_names_and_sizes(spark, sf001))
    assert "ReadSchema: struct<bucket:string,name:string,size_bytes:bigint>" in text


def test_log_and_rating_jobs_stay_in_the_jvm(spark, sf001):
    for df in (
        access_logs.traffic_report(read_table(spark, sf001, "access_lines")),
        ratings.item_mean_precision_at_k(spark, sf001),
        ratings.top10_item_mean(spark, sf001),
    ):
        text = plan_text(df)
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text


def test_traffic_report_shuffles_once_per_key(spark, sf001):
    text = plan_text(access_logs.traffic_report(read_table(spark, sf001, "access_lines")))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2
    assert any("server" in e and "line_no" in e for e in exchanges)
    assert any("ip" in e and "request" in e for e in exchanges)


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    text = plan_text(ratings.top10_item_mean(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_retention_broadcasts_the_rule_arrays(spark, sf001):
    from tidewater.plans import inventory

    text = plan_text(inventory.object_retention_plan(spark, sf001))
    assert "BroadcastHashJoin [bucket" in text
