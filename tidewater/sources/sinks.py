"""Sinks: write a DataFrame in any Spark format, and publish tables so a failed write never hides the
previous version.

Spark's plain overwrite deletes the old files before the new ones are complete, so a failure midway
leaves nothing readable. ``publish_table`` writes every version to its own new folder and only then
repoints the table name (a catalog view) at it; readers see either the old or the new version.
"""

from __future__ import annotations

import re
import threading
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

# Catalog changes from concurrent publishers in one application are applied one at a time.
_CATALOG_LOCK = threading.Lock()
_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def write_format(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    mode: str = "errorifexists",
    options: Mapping[str, str] | None = None,
    single_file: bool = False,
    partition_by: Sequence[str] | None = None,
) -> str:
    """Write ``df`` to ``path`` in the named format, passing options through; raise on failure.

    ``single_file`` collapses the output to one partition first: for small outputs such as markers,
    never for tables that grow with the data.
    """
    out = df.repartition(1) if single_file else df
    writer = out.write.format(fmt).mode(mode).options(**dict(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_text(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> str:
    """One line per row of a single string column; by default fails if ``path`` exists."""
    return write_format(df, path, "text", mode, single_file=single_file)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "snappy") -> str:
    """Write a Parquet folder with the given codec; by default fails if ``path`` exists (pass
    ``mode="overwrite"`` to replace a folder you own)."""
    return write_format(df, path, "parquet", mode, {"compression": compression})


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", header: bool = True, single_file: bool = False) -> str:
    """CSV with a header line, spaces around values kept; by default fails if ``path`` exists. Values with
    a line feed are quoted, so read the files with ``multiLine``."""
    keep_spaces = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return write_format(df, path, "csv", mode, {"header": str(header).lower(), **keep_spaces}, single_file)


def _check_name(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a table name: {name!r}")
    return name


def publish_table(
    spark: SparkSession,
    df: DataFrame,
    target: str,
    warehouse: str,
    fmt: str = "parquet",
    options: Mapping[str, str] | None = None,
) -> str:
    """Replace the whole table ``target`` (``db.name`` or ``name``) with ``df``.

    The data goes to a new version folder under ``warehouse``; the name is repointed only after the
    write has succeeded, so a failed write leaves the previous version readable. Returns the folder.
    """
    _check_name(target)
    path = f"{warehouse.rstrip('/')}/{target}/v-{uuid.uuid4().hex}"
    write_format(df, path, fmt, "errorifexists", options)
    point_table(spark, target, path, fmt)
    return path


def point_table(spark: SparkSession, target: str, path: str, fmt: str = "parquet") -> None:
    """Make the name ``target`` read the version written to ``path``."""
    _check_name(target)
    with _CATALOG_LOCK:
        if "." in target:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS {target.split('.')[0]}")
        spark.sql(f"CREATE OR REPLACE VIEW {target} AS SELECT * FROM {fmt}.`{path}`")
