"""Run plans for manifest-driven loads: which tables each run loads, skips or rejects."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_BROADCAST_REGISTRY_ROWS = 100_000


def manifest_entries(manifest: DataFrame) -> DataFrame:
    """Manifest lines as table names: surrounding white space stripped, blank and ``#`` lines dropped."""
    name = F.regexp_replace(F.col("value"), r"^\s+|\s+$", "")
    return (
        manifest.select("run_id", "line_no", name.alias("table_name"))
        .where((F.col("table_name") != "") & ~F.col("table_name").startswith("#"))
    )


def run_plan(manifest: DataFrame, markers: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per manifest entry: ``run_id, line_no, table_name, status, target_table``.

    Every name must be registered (exact, case-sensitive); one unknown name rejects the whole run
    before anything is written. Otherwise an entry is 'skip' when the run already has a marker with at
    least one row for that table, or the name appeared on an earlier line of the run, and 'load' when
    not. Markers of tables the manifest does not list are ignored.
    """
    entries = manifest_entries(manifest)
    reg = registry.select("table_name", "target_table")
    if registry.count() <= MAX_BROADCAST_REGISTRY_ROWS:
        reg = F.broadcast(reg)
    done = markers.groupBy("run_id", "table_name").agg(
        F.max(F.coalesce(F.col("marker_rows"), F.lit(0)) >= 1).alias("done")
    )
    known = entries.join(reg, "table_name", "left").join(done, ["run_id", "table_name"], "left")
    per_run = Window.partitionBy("run_id")
    first_use = Window.partitionBy("run_id", "table_name").orderBy("line_no")
    rejected = F.max(F.col("target_table").isNull().cast("int")).over(per_run) == 1
    repeated = F.row_number().over(first_use) > 1
    status = (
        F.when(rejected, "rejected")
        .when(F.coalesce(F.col("done"), F.lit(False)) | repeated, "skip")
        .otherwise("load")
    )
    return known.select(
        "run_id",
        "line_no",
        "table_name",
        status.alias("status"),
        F.when(~rejected, F.col("target_table")).alias("target_table"),
    )


def reload_plan(manifest: DataFrame, markers: DataFrame, registry: DataFrame, reload: Sequence[str], served: Mapping[str, int]) -> DataFrame:
    """What each run loads, and what it takes from published copies instead:
    ``run_id, list_name, position, table_name, status, served_rows``.

    Every run has its manifest (``load``, see ``run_plan``) and the same list of tables to ``reload``, with
    the rows of their published copies in ``served``. A run that names a table in both lists, or an
    unregistered one in either, is rejected as a whole.
    """
    plan = run_plan(manifest, markers, registry).select(
        "run_id", F.lit("load").alias("list_name"), F.col("line_no").cast("int").alias("position"), "table_name", "status",
        F.lit(None).cast("bigint").alias("served_rows"),
    )
    if not reload:
        return plan
    known = {r["table_name"] for r in registry.where(F.col("table_name").isin(*reload)).select("table_name").collect()}
    entries = F.array(*(
        F.struct(
            F.lit("reload").alias("list_name"), F.lit(i).alias("position"), F.lit(name).alias("table_name"),
            F.lit("reloaded").alias("status"), F.lit(served.get(name)).cast("bigint").alias("served_rows"),
        )
        for i, name in enumerate(reload, 1)
    ))
    both = plan.unionByName(manifest.select("run_id").distinct().select("run_id", F.explode(entries).alias("e")).select("run_id", "e.*"))
    clash = (F.col("list_name") == "load") & F.col("table_name").isin(*reload)
    refused = clash | (F.col("status") == "rejected") | F.lit(not known.issuperset(reload))
    rejected = F.max(refused).over(Window.partitionBy("run_id"))
    return both.withColumn("rejected", rejected).select(
        "run_id", "list_name", "position", "table_name",
        F.when(F.col("rejected"), "rejected").otherwise(F.col("status")).alias("status"),
        F.when(~F.col("rejected"), F.col("served_rows")).alias("served_rows"),
    )
