"""Customer export jobs over the landed ``customer_exports`` table: validation, quarantine, the
full-refresh load with audit columns and in-run reuse, the keyed upsert and the versioned history."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import customers
from tidewater.operators.contracts import CUSTOMER_CONTRACT
from tidewater.plans.ingestion import IngestionRun
from tidewater.session import new_work_dir
from tidewater.sources.landed import read_files, read_table
from tidewater.sources.sinks import write_format

CUSTOMERS_TARGET = "raw.customers"
HISTORY_SCHEMA = (
    "username string, version int, name string, address string, birthdate string, email string, "
    "accounts string, valid_from timestamp, valid_to timestamp, is_current boolean"
)
DEFAULT_LOAD_TIME = datetime(2026, 12, 1, 6, 0, 0, tzinfo=timezone.utc)
# Fixed validity bounds stamped on every published row (no time zone).
VALID_FROM = "1900-01-01 00:00:00"
VALID_TO = "2999-01-01 00:00:00"


def _exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_exports")


def customer_line_status(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct line of the matching exports with its validation status and first offending field."""
    return customers.validate_records(_exports(spark, root))


def customer_quarantine(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the lines that fail validation to a quarantine folder and return them."""
    bad = customers.quarantine_lines(_exports(spark, root))
    target = out_dir or f"{new_work_dir(spark, 'customer-quarantine')}/lines"
    write_format(bad, target, "parquet")
    return spark.read.parquet(target)


def customer_export_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per landed export file: whether the load glob takes it, its lines, and its blank, ok and bad lines."""
    return customers.export_file_stats(_exports(spark, root))


def ingest_customers(spark: SparkSession, root: str, run: IngestionRun | None = None) -> DataFrame:
    """Full refresh of the customers table from the matching exports; returns the published table."""
    run = run or IngestionRun.fresh(spark)
    run.ingest("customers", CUSTOMERS_TARGET, lambda: customers.load_customers(spark, _exports(spark, root)), CUSTOMER_CONTRACT)
    return run.reuse("customers")


def ingest_customer_files(
    spark: SparkSession, folder: str, glob: str = customers.EXPORT_GLOB, run: IngestionRun | None = None
) -> DataFrame:
    """Full refresh of the customers table from the JSON Lines files in ``folder`` that match ``glob``.

    Lines end at a line feed only. Fails, writing nothing, when no file matches or a contract field is in no line.
    """
    run = run or IngestionRun.fresh(spark)

    def load() -> DataFrame:
        return customers.read_records(spark, read_files(spark, folder, glob, "text", {"lineSep": "\n"}))

    run.ingest("customers", CUSTOMERS_TARGET, load, CUSTOMER_CONTRACT)
    return run.reuse("customers")


def add_audit_columns(df: DataFrame, loaded_at: datetime = DEFAULT_LOAD_TIME, after: str | None = None) -> DataFrame:
    """Stamp rows with one load time (an instant) and the fixed validity bounds (no time zone).

    The three columns follow column ``after`` when given (other columns keep their order around
    them), else they come last.
    """
    stamps = [
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        F.lit(VALID_FROM).cast("timestamp_ntz").alias("valid_from"),
        F.lit(VALID_TO).cast("timestamp_ntz").alias("valid_to"),
    ]
    if after is None or after not in df.columns:
        return df.select("*", *stamps)
    cut = df.columns.index(after) + 1
    return df.select(*df.columns[:cut], *stamps, *df.columns[cut:])


def audited_customers(spark: SparkSession, root: str, loaded_at: datetime = DEFAULT_LOAD_TIME) -> DataFrame:
    """The published customers table stamped with the load time and the fixed validity bounds."""
    return add_audit_columns(ingest_customers(spark, root), loaded_at, after="_corrupt_record")


def reused_customers(spark: SparkSession, root: str) -> DataFrame:
    """Publish the customers table, then serve a second request from the published copy."""
    run = IngestionRun.fresh(spark)
    ingest_customers(spark, root, run)
    return run.reuse("customers", lambda: customers.load_customers(spark, _exports(spark, root)))


def newest_customers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Merge every export into the keyed customers table (empty at first) and return it.

    Failed lines are written to a quarantine folder beside the table.
    """
    base = out_dir or new_work_dir(spark, "customers-keyed")
    # The parsed lines feed both the quarantine and the records; checkpointing them parses once.
    prepared = customers.prepared_lines(_exports(spark, root)).checkpoint()
    write_format(customers.quarantine_prepared(prepared), f"{base}/quarantine", "parquet")
    keyed = customers.newest_per_username(customers.records_from_prepared(prepared))
    write_format(keyed, f"{base}/table", "parquet")
    return spark.read.parquet(f"{base}/table").select(*customers.KEYED_COLUMNS)


def customer_versions(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fold the exports into the versioned customer history table and return it.

    The table starts empty here; a daily run passes the previous table and the records it was built
    from, and only usernames with new records are rebuilt.
    """
    base = out_dir or new_work_dir(spark, "customers-history")
    records = customers.customer_records(_exports(spark, root))
    empty_history = spark.createDataFrame([], HISTORY_SCHEMA)
    no_records = spark.createDataFrame([], records.schema)
    table = customers.update_history(empty_history, no_records, records)
    write_format(table, f"{base}/table", "parquet")
    return spark.read.parquet(f"{base}/table")


def customer_versions_with_late_day(spark: SparkSession, root: str, day: str = "2026-10-15", out_dir: str | None = None) -> DataFrame:
    """Fold the exports of one ``day`` into the history of all other days, later ones included, and return
    the new table. It equals the history built from all exports at once.

    The history and the records it was built from are kept as tables, and both are written anew.
    """
    base = out_dir or new_work_dir(spark, "customers-history")
    records = customers.customer_records(_exports(spark, root))
    others, of_day = records.where(F.col("export_date") != F.lit(day).cast("date")), records.where(F.col("export_date") == F.lit(day).cast("date"))
    write_format(others, f"{base}/before/records", "parquet")
    kept = spark.read.parquet(f"{base}/before/records")
    write_format(customers.history(kept), f"{base}/before/table", "parquet")
    fold_into_history(spark, f"{base}/before", f"{base}/after", of_day)
    return spark.read.parquet(f"{base}/after/table")


def fold_into_history(spark: SparkSession, before: str, after: str, new_records: DataFrame) -> None:
    """Fold records into the history kept in the folder ``before``, and write table and records to ``after``."""
    records, table = (spark.read.parquet(f"{before}/{part}") for part in ("records", "table"))
    write_format(customers.update_history(table, records, new_records), f"{after}/table", "parquet")
    write_format(customers.merge_records(records, new_records), f"{after}/records", "parquet")


def typed_customers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write one typed row per customer, with mixed forms of birth dates and accounts repaired, and return them."""
    target = out_dir or f"{new_work_dir(spark, 'customers-typed')}/table"
    write_format(customers.conform_customers(_exports(spark, root)), target, "parquet")
    return spark.read.parquet(target)


def linked_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every customer's group: those who share accounts, directly or through others, such as a household or a fraud ring."""
    return customers.customer_groups(typed_customers(spark, root))


def export_fields(spark: SparkSession, root: str) -> DataFrame:
    """Which fields of which JSON types the exports carry, and since when, to notice a changed source early."""
    return customers.field_profile(_exports(spark, root))


def erase_customers(spark: SparkSession, exports: DataFrame, usernames: DataFrame, run: IngestionRun, out_dir: str | None = None) -> DataFrame:
    """Erase the customers in ``usernames`` from the landed ``exports`` and from the customers table of ``run``.

    Writes the cleaned exports to a new folder, publishes the table from them, and then deletes the versions of
    the table that ``run`` published before. Versions of earlier runs and the raw exports stay, for their owner to
    delete. Returns the cleaned exports; erasing the same customers from them again changes nothing.
    """
    target = out_dir or f"{new_work_dir(spark, 'customers-erased')}/exports"
    write_format(customers.without_customers(exports, usernames), target, "parquet")
    cleaned = spark.read.parquet(target)
    run.replace("customers", CUSTOMERS_TARGET, lambda: customers.load_customers(spark, cleaned), CUSTOMER_CONTRACT)
    return cleaned


# Expected-result SQL (DuckDB dialect, landed tables as views of the same names) for these jobs.
CUSTOMER_LINES_SQL = r"""
WITH lines AS (
    SELECT DISTINCT export_file, line_no, landed_at, value FROM customer_exports
), classified AS (
    SELECT *, regexp_full_match(export_file, 'customers-.*\.json') AS matches_glob,
        CASE
            WHEN regexp_full_match(value, '\s*') THEN 'blank'
            WHEN NOT json_valid(value) OR json_type(value) <> 'OBJECT' THEN 'malformed'
            WHEN NOT (json_exists(value, '$.birthdate') AND json_exists(value, '$.accounts') AND json_exists(value, '$.address')
                      AND json_exists(value, '$.name') AND json_exists(value, '$.username') AND json_exists(value, '$.email')) THEN 'missing_field'
            WHEN json_type(value, '$.birthdate') IN ('ARRAY', 'OBJECT') OR json_type(value, '$.accounts') IN ('ARRAY', 'OBJECT')
                 OR json_type(value, '$.address') IN ('ARRAY', 'OBJECT') OR json_type(value, '$.name') IN ('ARRAY', 'OBJECT')
                 OR json_type(value, '$.username') IN ('ARRAY', 'OBJECT') OR json_type(value, '$.email') IN ('ARRAY', 'OBJECT') THEN 'not_scalar'
            ELSE 'ok'
        END AS status
    FROM lines
), fielded AS (
    SELECT *, CASE
        WHEN status = 'missing_field' THEN CASE
            WHEN NOT json_exists(value, '$.birthdate') THEN 'birthdate' WHEN NOT json_exists(value, '$.accounts') THEN 'accounts'
            WHEN NOT json_exists(value, '$.address') THEN 'address' WHEN NOT json_exists(value, '$.name') THEN 'name'
            WHEN NOT json_exists(value, '$.username') THEN 'username' ELSE 'email' END
        WHEN status = 'not_scalar' THEN CASE
            WHEN json_type(value, '$.birthdate') IN ('ARRAY', 'OBJECT') THEN 'birthdate'
            WHEN json_type(value, '$.accounts') IN ('ARRAY', 'OBJECT') THEN 'accounts'
            WHEN json_type(value, '$.address') IN ('ARRAY', 'OBJECT') THEN 'address'
            WHEN json_type(value, '$.name') IN ('ARRAY', 'OBJECT') THEN 'name'
            WHEN json_type(value, '$.username') IN ('ARRAY', 'OBJECT') THEN 'username' ELSE 'email' END
        END AS field
    FROM classified
), records AS (
    SELECT json_extract_string(value, '$.username') AS username, json_extract_string(value, '$.name') AS name,
        json_extract_string(value, '$.address') AS address, json_extract_string(value, '$.birthdate') AS birthdate,
        json_extract_string(value, '$.email') AS email, json_extract_string(value, '$.accounts') AS accounts,
        export_file, line_no, landed_at, CAST(strptime(substr(export_file, 11, 8), '%Y%m%d') AS DATE) AS export_date
    FROM fielded WHERE matches_glob AND status = 'ok' AND json_extract_string(value, '$.username') IS NOT NULL
)
"""

LINE_STATUS_SQL = CUSTOMER_LINES_SQL + "SELECT export_file, line_no, status, field FROM fielded WHERE matches_glob"
QUARANTINED_LINES_SQL = CUSTOMER_LINES_SQL + (
    "SELECT export_file, line_no, status, field, value FROM fielded "
    "WHERE matches_glob AND status IN ('malformed', 'missing_field', 'not_scalar')"
)
EXPORT_FILE_STATS_SQL = CUSTOMER_LINES_SQL + """
SELECT export_file, bool_or(matches_glob) AS matches_glob, count(*) AS lines,
    count(*) FILTER (WHERE status = 'blank') AS blank_lines, count(*) FILTER (WHERE status = 'ok') AS ok_lines,
    count(*) FILTER (WHERE status IN ('malformed', 'missing_field', 'not_scalar')) AS bad_lines, max(landed_at) AS landed_at
FROM fielded GROUP BY export_file
"""
NEWEST_CUSTOMERS_SQL = CUSTOMER_LINES_SQL + """
SELECT username, r.name, r.address, r.birthdate, r.email, r.accounts, r.export_file, r.export_date FROM (
    SELECT username, arg_max({name: name, address: address, birthdate: birthdate, email: email, accounts: accounts,
                              export_file: export_file, export_date: export_date},
                             (export_date, landed_at, export_file, line_no)) AS r
    FROM records GROUP BY username
)
"""
CUSTOMER_HISTORY_SQL = CUSTOMER_LINES_SQL + """
, ordered AS (
    SELECT *, lag(username) OVER w IS NULL
        OR name IS DISTINCT FROM lag(name) OVER w OR address IS DISTINCT FROM lag(address) OVER w
        OR birthdate IS DISTINCT FROM lag(birthdate) OVER w OR email IS DISTINCT FROM lag(email) OVER w
        OR accounts IS DISTINCT FROM lag(accounts) OVER w AS starts
    FROM records WINDOW w AS (PARTITION BY username ORDER BY export_date, landed_at, export_file, line_no)
), versions AS (
    SELECT username, CAST(row_number() OVER (PARTITION BY username ORDER BY export_date, landed_at, export_file, line_no) AS INTEGER) AS version,
        name, address, birthdate, email, accounts, CAST(export_date AS TIMESTAMPTZ) AS valid_from
    FROM ordered WHERE starts
)
SELECT username, version, name, address, birthdate, email, accounts, valid_from,
    coalesce(lead(valid_from) OVER (PARTITION BY username ORDER BY version), TIMESTAMPTZ '2999-01-01 00:00:00+00') AS valid_to,
    lead(valid_from) OVER (PARTITION BY username ORDER BY version) IS NULL AS is_current
FROM versions
"""
