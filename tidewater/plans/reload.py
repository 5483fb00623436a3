"""Runs that take some tables from their published copies instead of loading them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import manifests
from tidewater.plans.ingestion import IngestionRun
from tidewater.plans.sensors import ingest_sensor_readings
from tidewater.sources.landed import read_table


def runs_with_published_readings(spark: SparkSession, root: str) -> DataFrame:
    """The plan of every run where the sensor readings, published first, are served from their copy."""
    run = IngestionRun.fresh(spark)
    ingest_sensor_readings(spark, root, run)
    return manifests.reload_plan(
        read_table(spark, root, "manifest_lines"),
        read_table(spark, root, "done_markers"),
        read_table(spark, root, "dataset_registry"),
        reload=["hvac"],
        served={"hvac": run.reuse("hvac").count()},
    )
