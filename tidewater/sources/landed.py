"""Landed tables: one Parquet table per landed dataset, and the line tables of landed text files.

A landed line table holds one row per line of a landed text file: the file's name, its 1-based line
number and the line text. When a file lands twice its lines appear twice; ``distinct_lines`` keeps one
copy of each (file, line) so every line counts once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table, ``<root>/<name>.parquet``."""
    return spark.read.parquet(table_path(root, name))


def read_files(
    spark: SparkSession,
    folder: str,
    glob: str,
    source_format: str,
    options: Mapping[str, str] | None = None,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read the files in ``folder`` whose names match ``glob``, in any format that Spark reads.

    Without a ``schema`` the format's own, or an inferred one, is used. Fails when no file matches.
    """
    reader = spark.read.format(source_format).options(**(options or {}))
    return (reader.schema(schema) if schema else reader).load(f"{folder.rstrip('/')}/{glob}")


def distinct_lines(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per line key; copies of a line landed twice collapse to one.

    Copies are identical, so any copy will do. Spark plans this as an aggregation on the line key
    with a map-side partial step, so a file landed many times shrinks before the shuffle. The key is a
    (file, line) pair, which no hot client or user can skew. Callers project to the columns they need
    first, so the shuffle carries only those.
    """
    return lines.dropDuplicates(list(keys))


def spread_for_parsing(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition ``lines`` by the line key when the scan gives fewer partitions than the cluster
    has cores; otherwise leave them as scanned.

    Parsing is the CPU-heavy part of the line jobs. A few large input files would confine it to a few
    tasks; the exchange added here spreads it over the cluster, and because it is on the line key the
    de-duplication after parsing reuses it instead of shuffling again. Well-split input keeps the
    cheaper plan: parse in the scan tasks and shuffle only the parsed fields. Streams are left as
    they are.
    """
    if lines.isStreaming:
        return lines
    cores = lines.sparkSession.sparkContext.defaultParallelism
    if lines.rdd.getNumPartitions() < cores:
        return lines.repartition(*keys)
    return lines
