"""Retention rules at the age and prefix boundaries."""

import datetime

from tidewater.operators.retention import DEFAULT_AS_OF, retention_plan, retention_summary

DAY = datetime.timedelta(days=1)
SEC = datetime.timedelta(seconds=1)


def test_boundaries_and_precedence(spark):
    objects = spark.createDataFrame(
        [
            ("land", "mongo/a", DEFAULT_AS_OF - 2 * DAY, 10),
            ("land", "mongo/b", DEFAULT_AS_OF - 2 * DAY + SEC, 20),
            ("land", "kafka/c", DEFAULT_AS_OF - 2 * DAY, 30),
            ("land", "mongo/d", DEFAULT_AS_OF - 180 * DAY, None),
            ("land", "mongo/d", DEFAULT_AS_OF - 180 * DAY, None),
            ("land", "mongo/e", DEFAULT_AS_OF + DAY, 1),
            ("nobucketrules", "mongo/f", DEFAULT_AS_OF - 900 * DAY, 1),
            ("land", "MONGO/g", DEFAULT_AS_OF - 3 * DAY, 1),
        ],
        "bucket string, name string, created_at timestamp, size_bytes long",
    )
    rules = spark.createDataFrame(
        [
            ("land", 1, "SetStorageClass", "NEARLINE", 2, ["mongo"]),
            ("land", 2, "SetStorageClass", "ARCHIVE", 2, ["mongo/"]),
            ("land", 3, "Delete", None, 180, None),
        ],
        "bucket string, rule_no int, action_type string, storage_class string, age_days int, matches_prefix array<string>",
    )
    plan = {r["name"]: (r["action"], r["target_class"], r["rule_no"]) for r in retention_plan(objects, rules).collect()}
    assert plan == {
        "mongo/a": ("set_storage_class", "ARCHIVE", 2),
        "mongo/b": ("keep", None, None),
        "kafka/c": ("keep", None, None),
        "mongo/d": ("delete", None, 3),
        "mongo/e": ("keep", None, None),
        "mongo/f": ("keep", None, None),
        "MONGO/g": ("keep", None, None),
    }
    summary = {(r["bucket"], r["action"]): (r["objects"], r["total_bytes"]) for r in retention_summary(retention_plan(objects, rules)).collect()}
    assert summary[("land", "delete")] == (1, None)
    assert summary[("land", "keep")] == (4, 52)
