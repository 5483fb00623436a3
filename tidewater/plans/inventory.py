"""Object inventory jobs: retention plans and a format round trip."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import retention
from tidewater.session import new_work_dir
from tidewater.sources.landed import read_table
from tidewater.sources.sinks import write_format


def object_retention_plan(spark: SparkSession, root: str, as_of: datetime = retention.DEFAULT_AS_OF) -> DataFrame:
    """Every distinct inventoried object labelled delete, set_storage_class or keep by its bucket's rules."""
    plan = retention.retention_plan(read_table(spark, root, "bucket_objects"), read_table(spark, root, "lifecycle_rules"), as_of)
    return plan.drop("size_bytes")


def object_retention_summary(spark: SparkSession, root: str, as_of: datetime = retention.DEFAULT_AS_OF) -> DataFrame:
    """Objects and bytes per bucket, retention action and target class."""
    plan = retention.retention_plan(read_table(spark, root, "bucket_objects"), read_table(spark, root, "lifecycle_rules"), as_of)
    return retention.retention_summary(plan)


def inventory_round_trip(spark: SparkSession, root: str, fmt: str = "orc", out_dir: str | None = None) -> DataFrame:
    """Write the inventory to a new folder in the named format and read it back by that name."""
    target = out_dir or f"{new_work_dir(spark, 'inventory-' + fmt)}/objects"
    write_format(read_table(spark, root, "bucket_objects"), target, fmt)
    return spark.read.format(fmt).load(target)


# Expected-result SQL (DuckDB dialect, landed tables as views of the same names) for these jobs.
RETENTION_PLAN_BASE_SQL = """
WITH obj AS (
    SELECT DISTINCT ON (bucket, name) bucket, name, created_at, size_bytes FROM bucket_objects
), matched AS (
    SELECT o.bucket, o.name, r.rule_no, r.action_type, r.storage_class,
           CASE r.storage_class WHEN 'ARCHIVE' THEN 3 WHEN 'COLDLINE' THEN 2 WHEN 'NEARLINE' THEN 1 ELSE 0 END AS coldness
    FROM obj o JOIN lifecycle_rules r ON o.bucket = r.bucket
    WHERE epoch_us(TIMESTAMPTZ '2026-12-01 00:00:00+00') - epoch_us(o.created_at) >= CAST(r.age_days AS BIGINT) * 86400000000
      AND (r.matches_prefix IS NULL OR len(list_filter(r.matches_prefix, lambda p: starts_with(o.name, p))) > 0)
), best AS (
    SELECT bucket, name,
        min(rule_no) FILTER (WHERE action_type = 'Delete') AS delete_rule,
        arg_min(storage_class, (-coldness, rule_no)) FILTER (WHERE action_type = 'SetStorageClass') AS cls,
        arg_min(rule_no, (-coldness, rule_no)) FILTER (WHERE action_type = 'SetStorageClass') AS cls_rule
    FROM matched GROUP BY bucket, name
), plan AS (
    SELECT o.bucket, o.name,
        CASE WHEN b.delete_rule IS NOT NULL THEN 'delete' WHEN b.cls_rule IS NOT NULL THEN 'set_storage_class' ELSE 'keep' END AS action,
        CASE WHEN b.delete_rule IS NULL THEN b.cls END AS target_class,
        CAST(coalesce(b.delete_rule, b.cls_rule) AS INTEGER) AS rule_no, o.size_bytes
    FROM obj o LEFT JOIN best b USING (bucket, name)
)
"""
RETENTION_PLAN_SQL = RETENTION_PLAN_BASE_SQL + "SELECT bucket, name, action, target_class, rule_no FROM plan"
RETENTION_SUMMARY_SQL = RETENTION_PLAN_BASE_SQL + (
    "SELECT bucket, action, target_class, count(*) AS objects, CAST(sum(size_bytes) AS BIGINT) AS total_bytes FROM plan GROUP BY ALL"
)
