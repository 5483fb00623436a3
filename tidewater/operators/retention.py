"""Retention planning: label every inventoried object by its bucket's lifecycle rules. No object is
touched; the plan is a table.

A rule matches when the object is at least ``age_days`` x 24 hours old at ``as_of`` and its name starts
with one of the rule's prefixes (any name when the rule has none). A matching Delete rule wins;
otherwise the coldest matching storage class (ARCHIVE, then COLDLINE, then NEARLINE); otherwise keep.
Among equal winners the lowest rule number is reported.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Storage classes from warmest to coldest.
STORAGE_CLASS_ORDER = ("NEARLINE", "COLDLINE", "ARCHIVE")
DEFAULT_AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)
# Rule tables are per-bucket configuration; above this many rules they are joined without broadcast.
MAX_BROADCAST_RULES = 100_000
MICROS_PER_DAY = 86_400_000_000


def _coldness(storage_class):
    expr = F.lit(0)
    for i, name in enumerate(STORAGE_CLASS_ORDER, start=1):
        expr = F.when(storage_class == name, F.lit(i)).otherwise(expr)
    return expr


def rules_per_bucket(rules: DataFrame) -> DataFrame:
    """One row per bucket with its rules as an array."""
    return rules.groupBy("bucket").agg(
        F.collect_list(F.struct("rule_no", "action_type", "storage_class", "age_days", "matches_prefix")).alias("rules")
    )


def retention_plan(objects: DataFrame, rules: DataFrame, as_of: datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per distinct (bucket, name): ``action``, ``target_class``, ``rule_no``, and ``size_bytes``.

    The rules are folded into one array per bucket and joined to the objects; each object's rules are
    then evaluated in place with array functions, so no (object, rule) pairs are materialised. With
    only a few buckets a shuffle join on bucket would put a whole bucket in one task, so the rule
    array is broadcast once its size is checked; a rule table beyond the bound falls back to a
    regular join.
    """
    distinct_objects = objects.select("bucket", "name", "created_at", "size_bytes").dropDuplicates(["bucket", "name"])
    per_bucket = rules_per_bucket(rules)
    if rules.count() <= MAX_BROADCAST_RULES:
        per_bucket = F.broadcast(per_bucket)
    joined = distinct_objects.join(per_bucket, "bucket", "left")

    age = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros(F.col("created_at"))
    name = F.col("name")
    matched = F.filter(
        F.coalesce(F.col("rules"), F.array().cast(per_bucket.schema["rules"].dataType)),
        lambda r: (age >= r["age_days"].cast("bigint") * MICROS_PER_DAY)
        & (r["matches_prefix"].isNull() | F.exists(r["matches_prefix"], lambda p: F.startswith(name, p))),
    )
    delete_rule = F.array_min(
        F.transform(F.filter(matched, lambda r: r["action_type"] == "Delete"), lambda r: r["rule_no"])
    )
    coldest = F.array_min(
        F.transform(
            F.filter(matched, lambda r: r["action_type"] == "SetStorageClass"),
            lambda r: F.struct((-_coldness(r["storage_class"])).alias("c"), r["rule_no"].alias("rule_no"), r["storage_class"].alias("cls")),
        )
    )
    return joined.select(
        "bucket",
        "name",
        F.when(delete_rule.isNotNull(), "delete").when(coldest.isNotNull(), "set_storage_class").otherwise("keep").alias("action"),
        F.when(delete_rule.isNull(), coldest["cls"]).alias("target_class"),
        F.coalesce(delete_rule, coldest["rule_no"]).cast("int").alias("rule_no"),
        "size_bytes",
    )


def retention_summary(plan: DataFrame) -> DataFrame:
    """Objects and bytes per bucket, action and target class (null bytes are skipped)."""
    return plan.groupBy("bucket", "action", "target_class").agg(
        F.count(F.lit(1)).alias("objects"), F.sum("size_bytes").alias("total_bytes")
    )
