"""Manifest-driven ingestion: publish landed datasets as tables, with done markers.

A run loads the tables of its manifest in order. Each load reads the landed files of the dataset,
checks its record contract, publishes the table (a failed write leaves the old version readable) and
only then appends the run's done marker for it to the marker table. A table with a marker for the run
is skipped, so a rerun with the same run id resumes after the last finished table. The first failure stops the run;
earlier markers stay.
"""

from __future__ import annotations

import uuid
import warnings
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.operators import manifests
from tidewater.operators.contracts import CUSTOMER_CONTRACT, HVAC_CONTRACT, Contract, check_contract
from tidewater.operators.customers import glob_matches, load_customers
from tidewater.operators.sensor_lines import parse_csv_lines
from tidewater.session import new_work_dir
from tidewater.sources.landed import distinct_lines, read_table
from tidewater.sources.sinks import point_table, publish_table, write_format


class SourceNotFound(FileNotFoundError):
    """No landed file matches a dataset's glob."""


@dataclass(frozen=True)
class DatasetSpec:
    """A registered dataset: where its files land, their format, and the table it is published as."""

    table_name: str
    source_format: str
    source_glob: str
    target_table: str
    contract: Contract | None = None


# Contracts of the registered datasets that have one.
CONTRACTS = {"customers": CUSTOMER_CONTRACT, "hvac": HVAC_CONTRACT}

# Landed line tables and the column naming each line's file.
LINE_TABLES = {
    "customer_exports": "export_file",
    "hvac_lines": "source_file",
    "rating_lines": "source_file",
    "access_lines": "log_file",
}
# Landed Parquet datasets by glob.
PARQUET_TABLES = {"inventory/*.parquet": "bucket_objects"}

MARKER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("marker_path", T.StringType()),
        T.StructField("rows", T.LongType()),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("version_path", T.StringType()),
    ]
)
# Begins the names of the marker table's folders that hold the markers of many runs.
JOINT_MARKERS = "runs-"


def read_registry(spark: SparkSession, root: str) -> dict[str, DatasetSpec]:
    """The dataset registry as specs. It is configuration (one row per dataset), so it is collected."""
    rows = read_table(spark, root, "dataset_registry").collect()
    return {
        r["table_name"]: DatasetSpec(r["table_name"], r["source_format"], r["source_glob"], r["target_table"], CONTRACTS.get(r["table_name"]))
        for r in rows
    }


def landed_lines(spark: SparkSession, root: str, glob: str, distinct: bool = True) -> DataFrame:
    """``file, line_no, value`` for the landed lines of every file matching ``glob``, each line once
    (``distinct=False`` leaves copies for a loader that removes them itself).

    Raises ``SourceNotFound`` when no file matches, as a Hadoop glob read does.
    """
    parts = []
    for table, file_col in LINE_TABLES.items():
        lines = read_table(spark, root, table).where(glob_matches(F.col(file_col), glob))
        if lines.limit(1).count():
            parts.append(lines.select(F.col(file_col).alias("file"), "line_no", "value"))
    if not parts:
        raise SourceNotFound(f"no landed file matches {glob!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return distinct_lines(out, ("file", "line_no")) if distinct else out


def load_dataset(spark: SparkSession, root: str, spec: DatasetSpec) -> DataFrame:
    """Read a registered dataset from its landed files in its format and check its contract."""
    fmt = spec.source_format.lower()
    if fmt == "parquet":
        if spec.source_glob not in PARQUET_TABLES:
            raise SourceNotFound(f"no landed file matches {spec.source_glob!r}")
        df = read_table(spark, root, PARQUET_TABLES[spec.source_glob])
    elif fmt == "json":
        lines = landed_lines(spark, root, spec.source_glob, distinct=False)
        df = load_customers(
            spark,
            lines.withColumnRenamed("file", "export_file"),
            spec.source_glob,
            spec.contract or Contract(spec.table_name, ()),
        )
    elif fmt == "csv":
        lines = landed_lines(spark, root, spec.source_glob).withColumnRenamed("file", "source_file")
        df = parse_csv_lines(lines, spec.contract or Contract(spec.table_name, ()))
    elif fmt == "text":
        df = landed_lines(spark, root, spec.source_glob).select("value")
    else:
        raise ValueError(f"unsupported source format {spec.source_format!r}")
    return check_contract(df, spec.contract) if spec.contract else df


@dataclass
class IngestionRun:
    """One run of the ingestion job: its id, where tables and markers go, and what it published."""

    spark: SparkSession
    run_id: str
    warehouse: str
    marker_root: str
    published: dict[str, tuple[str, Contract | None]] = field(default_factory=dict)
    _marker_table_ready: bool = False
    # The folders of the table versions that this object itself has written, by table.
    _written: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def fresh(cls, spark: SparkSession, run_id: str | None = None) -> IngestionRun:
        base = new_work_dir(spark, "ingestion")
        return cls(spark, run_id or f"run-{uuid.uuid4().hex[:12]}", f"{base}/warehouse", f"{base}/markers")

    def marker_path(self, table: str) -> str:
        """Where this run's marker for ``table`` is recorded (a column of the marker table)."""
        return f"{self.marker_root}/{self.run_id}/{table}.done"

    def _markers(self) -> DataFrame:
        """The marker table: one row per finished (run, table), appended after each table's data.

        Each run appends to its own folder of the table, so concurrent runs never share a write
        location; markers of runs that were executed together are read too. Appending zero rows creates
        the folder on first use, so reading it never fails for want of a folder and a missing marker is
        simply a missing row.
        """
        path = self._marker_folder()
        if not self._marker_table_ready:
            self.spark.createDataFrame([], MARKER_SCHEMA).write.mode("append").parquet(path)
            self._marker_table_ready = True
        return self.spark.read.schema(MARKER_SCHEMA).parquet(f"{self.marker_root}/markers/{{run={self.run_id},{JOINT_MARKERS}*}}")

    def marker(self, table: str) -> Row | None:
        """This run's newest marker row for ``table``, if it has one; other read errors propagate."""
        of_table = self._markers().where((F.col("run_id") == self.run_id) & (F.col("table_name") == table))
        return of_table.orderBy(F.desc("written_at")).first()

    def is_done(self, table: str) -> bool:
        return self.marker(table) is not None

    def _write_marker(self, table: str, target: str, rows: int, version_path: str) -> None:
        """Append this run's marker row for ``table``. Appending never removes an earlier marker."""
        row = [(self.run_id, table, target, self.marker_path(table), rows, datetime.now(timezone.utc), version_path)]
        self.spark.createDataFrame(row, MARKER_SCHEMA).coalesce(1).write.mode("append").parquet(self._marker_folder())

    def _marker_folder(self) -> str:
        return f"{self.marker_root}/markers/run={self.run_id}"

    def ingest(self, table: str, target: str, load: Callable[[], DataFrame], contract: Contract | None = None) -> str:
        """Load, check, publish and mark one table; 'skipped' when this run already finished it, in which
        case the version it published is served from now on."""
        if done := self.marker(table):
            if not self.spark.catalog.tableExists(done["target_table"]):
                point_table(self.spark, done["target_table"], done["version_path"])
            self.published[table] = (done["target_table"], contract)
            return "skipped"
        self._publish(table, target, load(), contract)
        return "loaded"

    def replace(self, table: str, target: str, load: Callable[[], DataFrame], contract: Contract | None = None) -> None:
        """Publish ``table`` anew, finished or not, and delete the versions that this object wrote before.

        Other versions of the table in the warehouse stay, and a warning names them.
        """
        fs = self.spark._jvm.org.apache.hadoop.fs
        self._publish(table, target, load(), contract)
        *outdated, current = self._written[table]
        folder = fs.Path(f"{self.warehouse.rstrip('/')}/{target}")
        files = folder.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf())
        for version in outdated:
            files.delete(fs.Path(version), True)
        self._written[table] = [current]
        if left := sorted({status.getPath().getName() for status in files.listStatus(folder)} - {fs.Path(current).getName()}):
            warnings.warn(f"older versions of {target} are left in {folder}: {', '.join(left)}", stacklevel=2)

    def _publish(self, table: str, target: str, df: DataFrame, contract: Contract | None) -> None:
        if contract is not None:
            df = check_contract(df, contract)
        counter = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        path = publish_table(self.spark, df.observe(counter, F.count(F.lit(1)).alias("rows")), target, self.warehouse)
        self.published[table] = (target, contract)
        self._written.setdefault(table, []).append(path)
        self._write_marker(table, target, int(counter.get["rows"]), path)

    def reuse(self, table: str, recompute: Callable[[], DataFrame] | None = None) -> DataFrame:
        """Serve ``table`` from its published copy once this run has written it, re-checking the contract
        on read; otherwise recompute it, or fail when no recipe is given. A table from an earlier
        failed attempt is never served."""
        if table in self.published:
            target, contract = self.published[table]
            df = self.spark.table(target)
            return check_contract(df, contract) if contract else df
        if recompute is None:
            raise LookupError(f"table {table!r} was not published in run {self.run_id}")
        return recompute()


RUN_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("planned", T.StringType()),
        T.StructField("outcome", T.StringType()),
        T.StructField("target_table", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def plan_runs(spark: SparkSession, root: str) -> DataFrame:
    """The run plan of every manifest against the landed markers and the registry."""
    return manifests.run_plan(
        read_table(spark, root, "manifest_lines"),
        read_table(spark, root, "done_markers"),
        read_table(spark, root, "dataset_registry"),
    )


def execute_runs(
    spark: SparkSession,
    root: str,
    warehouse: str | None = None,
    marker_root: str | None = None,
    concurrent_loads: int = 4,
) -> DataFrame:
    """Execute every run's manifest and return what happened to each entry.

    Within a run, tables load one at a time in manifest order and the first failure stops the run. All runs
    go forward together: a step loads the datasets that some run needs next, ``concurrent_loads`` at once,
    and then appends the markers of all entries that are finished by that. Each dataset is read, checked and
    written once, and serves every run that loads it. So there are no more steps than registered datasets,
    however many runs there are, and manifests and markers stay in Spark. Results go to a table.
    """
    base = new_work_dir(spark, "manifest-runs")
    warehouse = warehouse or f"{base}/warehouse"
    marker_root = marker_root or f"{base}/markers"
    specs = read_registry(spark, root)
    # Runs that are executed together share a folder of the marker table, which no other execution writes to.
    markers = f"{marker_root}/markers/{JOINT_MARKERS}{uuid.uuid4().hex}"
    spark.createDataFrame([], MARKER_SCHEMA).write.parquet(markers)
    finished = (
        spark.read.schema(MARKER_SCHEMA).parquet(f"{marker_root}/markers/*")
        .select("run_id", "table_name").distinct().withColumn("finished", F.lit(True))
    )
    to_load = (F.col("status") == "load") & F.col("finished").isNull()
    planned = plan_runs(spark, root).join(finished, ["run_id", "table_name"], "left").withColumn("to_load", to_load)
    entries = spark.read.parquet(write_format(planned, f"{base}/entries"))
    until_here = Window.partitionBy("run_id").orderBy("line_no")
    loaded: dict[str, tuple[str, int]] = {}
    failed: dict[str, str] = {}

    def load(name: str) -> None:
        try:
            path = publish_table(spark, load_dataset(spark, root, specs[name]), specs[name].target_table, warehouse)
            loaded[name] = path, spark.read.parquet(path).count()
        except Exception as err:
            failed[name] = str(err).splitlines()[0]

    def with_versions() -> DataFrame:
        """The entries with their datasets' versions; ``reached`` if the run has loaded all up to this one."""
        known = [(name, path, rows, None) for name, (path, rows) in loaded.items()] + [(name, None, None, e) for name, e in failed.items()]
        versions = spark.createDataFrame(known, "table_name string, version_path string, rows long, error string")
        missing = F.col("to_load") & F.col("version_path").isNull()
        return entries.join(F.broadcast(versions), "table_name", "left").withColumn("reached", ~F.max(missing).over(until_here))

    while True:
        waiting = with_versions().where("to_load and not reached").groupBy("run_id").agg(F.min_by("table_name", "line_no").alias("table_name"))
        needed = {r["table_name"] for r in waiting.select("table_name").distinct().collect()} - failed.keys()
        if not needed:
            break
        with ThreadPoolExecutor(max_workers=concurrent_loads) as pool:
            list(pool.map(load, sorted(needed)))
        marked = spark.read.schema(MARKER_SCHEMA).parquet(markers).select("run_id", "table_name")
        marker_path = F.concat(F.lit(f"{marker_root}/"), "run_id", F.lit("/"), "table_name", F.lit(".done"))
        new = with_versions().where("to_load and reached").join(marked, ["run_id", "table_name"], "left_anti").select(
            "run_id", "table_name", "target_table", marker_path.alias("marker_path"), "rows",
            F.current_timestamp().alias("written_at"), "version_path",
        )
        new.write.mode("append").parquet(markers)

    stopped = F.max(F.col("to_load") & F.col("error").isNotNull()).over(until_here.rowsBetween(Window.unboundedPreceding, -1))
    outcome = (
        F.when(F.col("status") != "load", F.col("status")).when(stopped, "not_run").when(~F.col("to_load"), "skipped")
        .when(F.col("error").isNotNull(), "failed").otherwise("loaded")
    )
    results = with_versions().withColumn("outcome", outcome).select(
        "run_id", F.col("line_no").cast("int").alias("line_no"), "table_name", F.col("status").alias("planned"), "outcome", "target_table",
        F.when(F.col("outcome") == "failed", F.col("error")).alias("error"),
    )
    return spark.read.schema(RUN_RESULT_SCHEMA).parquet(write_format(results, f"{base}/results"))


# Expected-result SQL (DuckDB dialect, landed tables as views of the same names) for the run plan.
RUN_PLAN_SQL = r"""
WITH entries AS (
    SELECT run_id, line_no, regexp_replace(value, '^\s+|\s+$', '', 'g') AS table_name FROM manifest_lines
), kept AS (
    SELECT * FROM entries WHERE table_name <> '' AND NOT starts_with(table_name, '#')
), done AS (
    SELECT run_id, table_name, bool_or(coalesce(marker_rows, 0) >= 1) AS done FROM done_markers GROUP BY ALL
), joined AS (
    SELECT k.run_id, k.line_no, k.table_name, r.target_table, d.done,
        max(CASE WHEN r.table_name IS NULL THEN 1 ELSE 0 END) OVER (PARTITION BY k.run_id) AS rejected,
        row_number() OVER (PARTITION BY k.run_id, k.table_name ORDER BY k.line_no) AS nth
    FROM kept k LEFT JOIN dataset_registry r ON k.table_name = r.table_name
    LEFT JOIN done d ON d.run_id = k.run_id AND d.table_name = k.table_name
)
SELECT run_id, line_no, table_name,
    CASE WHEN rejected = 1 THEN 'rejected' WHEN coalesce(done, false) OR nth > 1 THEN 'skip' ELSE 'load' END AS status,
    CASE WHEN rejected = 1 THEN NULL ELSE target_table END AS target_table
FROM joined
"""
