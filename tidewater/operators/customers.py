"""Customer exports: JSON Lines snapshots of customer records landed as line tables.

Input is ``export_file, line_no, landed_at, value``: one row per landed line. Only files matching the
load glob (``customers-*.json``) are read, and a line landed twice counts once. Each line is classified
as ok, blank, malformed, missing a contract field or holding a non-scalar contract field. The ok lines
feed the full-refresh load, the keyed upsert of each customer's newest record and the versioned history.
"""

from __future__ import annotations

import fnmatch
import json
from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.functions import json_records as J
from tidewater.operators.components import smallest_reachable
from tidewater.operators.contracts import CUSTOMER_CONTRACT, Contract, ContractError
from tidewater.session import work_root
from tidewater.sources.landed import distinct_lines

EXPORT_GLOB = "customers-*.json"
LINE_KEY = ("export_file", "line_no")
# Contract values compared for changes, and kept per customer, in this order.
VALUE_FIELDS = ("name", "address", "birthdate", "email", "accounts")
# The end of every open validity interval: 2999-01-01 00:00 UTC, in seconds since the epoch.
OPEN_END_EPOCH_SECONDS = 32472144000


def glob_matches(name: Column, glob: str) -> Column:
    """Whether a file name matches a shell glob (``*``, ``?``, ``[...]``), case-sensitively."""
    return name.rlike("^" + fnmatch.translate(glob))


def matching_lines(exports: DataFrame, glob: str = EXPORT_GLOB) -> DataFrame:
    """Distinct lines of the files the load glob takes. The glob filter runs before the de-duplicating
    shuffle, so ignored files cost only the scan."""
    return distinct_lines(exports.where(glob_matches(F.col("export_file"), glob)), LINE_KEY)


def with_variant(lines: DataFrame) -> DataFrame:
    """Add ``_v``, the line parsed once as VARIANT, as its own column so every check reads it instead
    of parsing the line again."""
    return lines.select("*", J.as_variant(F.col("value")).alias("_v"))


def line_status(value: Column, v: Column | None = None, contract: Contract = CUSTOMER_CONTRACT) -> tuple[Column, Column]:
    """(status, field) of a line whose VARIANT form is ``v``: the first of blank, malformed,
    missing_field, not_scalar, else ok; ``field`` is the first offending contract field, in contract
    order. ``v`` defaults to the ``_v`` column that ``with_variant`` adds."""
    v = F.col("_v") if v is None else v
    missing = F.coalesce(*[F.when(~J.has_key(v, c), F.lit(c)) for c in contract.columns])
    nested = F.coalesce(*[F.when(J.is_nested(v, c), F.lit(c)) for c in contract.columns])
    blank = value.rlike(r"^\s*$")
    status = (
        F.when(blank, "blank")
        .when(~J.is_object(v), "malformed")
        .when(missing.isNotNull(), "missing_field")
        .when(nested.isNotNull(), "not_scalar")
        .otherwise("ok")
    )
    field = F.when(~blank & J.is_object(v), F.coalesce(missing, nested))
    return status, field


def prepared_lines(exports: DataFrame, glob: str = EXPORT_GLOB) -> DataFrame:
    """Distinct lines of the matching files, each with its VARIANT form ``_v``."""
    return with_variant(matching_lines(exports, glob))


def validate_records(exports: DataFrame, glob: str = EXPORT_GLOB) -> DataFrame:
    """Every distinct line of the matching files with ``status`` and ``field``."""
    status, field = line_status(F.col("value"))
    return prepared_lines(exports, glob).select(*LINE_KEY, status.alias("status"), field.alias("field"))


def quarantine_prepared(prepared: DataFrame) -> DataFrame:
    """Lines of ``prepared_lines`` that can't be merged by username (blank lines are dropped silently), with
    status, field and raw text. Besides those that fail validation, a good line of a file without a date in
    its name is ``undated``: it has no place in the order of records."""
    status, field = line_status(F.col("value"))
    status = F.when((status == "ok") & export_date(F.col("export_file")).isNull(), "undated").otherwise(status)
    flagged = prepared.select(*LINE_KEY, status.alias("status"), field.alias("field"), "value")
    return flagged.where(~F.col("status").isin("ok", "blank"))


def quarantine_lines(exports: DataFrame, glob: str = EXPORT_GLOB) -> DataFrame:
    """Lines of the matching files that fail validation, with status, field and raw text."""
    return quarantine_prepared(prepared_lines(exports, glob)).where(F.col("status") != "undated")


def export_date(export_file: Column) -> Column:
    """The export date: the eight digits after ``customers-`` in the file name, or null."""
    digits = F.regexp_extract(export_file, r"^customers-(\d{8})", 1)
    return F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")


def customer_records(exports: DataFrame, glob: str = EXPORT_GLOB) -> DataFrame:
    """The ok lines with a non-null username, with their contract values and ordering keys:
    ``username, name, address, birthdate, email, accounts, export_file, line_no, landed_at,
    export_date``."""
    return records_from_prepared(prepared_lines(exports, glob))


def records_from_prepared(prepared: DataFrame) -> DataFrame:
    """The ok records with a non-null username from the dated files of ``prepared_lines``."""
    status, _ = line_status(F.col("value"))
    ok = prepared.where(status == "ok")
    rec = J.parse_records(F.col("value"), CUSTOMER_CONTRACT.schema(), CUSTOMER_CONTRACT.columns)
    parsed = ok.select(
        *LINE_KEY, "landed_at", export_date(F.col("export_file")).alias("export_date"), rec.alias("r")
    )
    return parsed.where("r.username is not null and export_date is not null").select(
        F.col("r.username").alias("username"),
        *[F.col(f"r.{c}").alias(c) for c in VALUE_FIELDS],
        "export_file",
        "line_no",
        "landed_at",
        "export_date",
    )


def _recency(prefix: str = "") -> Column:
    """Ordering key of a record: export date, then landed time, file name and line number."""
    return F.struct(*[F.col(prefix + c) for c in ("export_date", "landed_at", "export_file", "line_no")])


KEYED_COLUMNS = ("username", *VALUE_FIELDS, "export_file", "export_date")


def newest_per_username(records: DataFrame) -> DataFrame:
    """One row per username with its newest record (by export date, landed time, file, line).

    ``max_by`` is a partial aggregation: each task keeps one candidate per username before the
    shuffle, so a username repeated across many exports costs one row per task.
    """
    latest = F.max_by(F.struct(*[F.col(c) for c in (*VALUE_FIELDS, "export_file", "export_date", "landed_at", "line_no")]), _recency())
    return records.groupBy("username").agg(latest.alias("r")).select(
        "username", *[F.col(f"r.{c}").alias(c) for c in (*VALUE_FIELDS, "export_file", "export_date", "landed_at", "line_no")]
    )


def merge_newest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into the keyed table ``current``: new usernames are inserted, and a username
    is updated only by a newer record. An older late export never replaces a newer record, and
    merging the same records again changes nothing.

    Both inputs carry the ordering columns (``landed_at`` and ``line_no`` besides the output columns),
    so the merge is order-insensitive and can run per batch.
    """
    return newest_per_username(current.unionByName(updates))


RECORD_ORDER = ("landed_at", "export_file", "line_no")


def history(records: DataFrame) -> DataFrame:
    """Every version of each customer with its validity interval.

    Records of a username are walked in recency order; a record opens a new version when any contract
    value differs from the previous record (null equals null). ``valid_from`` is midnight UTC of the
    export date of the version's first record and ``valid_to`` the next version's ``valid_from``, or
    2999-01-01 for the current version.

    The walk runs per username and export date, so a username with very many records is spread over its
    dates. What crosses from one date to the next, the last record and the number of versions, is a
    table with one row per username and date.
    """
    work_root(records.sparkSession)
    day = ["username", "export_date"]
    values = F.struct(*VALUE_FIELDS)
    recs = records.select(*day, *RECORD_ORDER, values.alias("values")).checkpoint()
    in_day, days = Window.partitionBy(*day).orderBy(*RECORD_ORDER), Window.partitionBy("username").orderBy("export_date")

    last = recs.groupBy(*day).agg(F.max_by("values", F.struct(*RECORD_ORDER)).alias("last"))
    before = last.select(*day, F.lag("last").over(days).alias("day_before"))
    walked = recs.withColumn("previous", F.lag("values").over(in_day))
    later = walked.where(F.col("previous").isNotNull() & (F.col("values") != F.col("previous")))
    first = walked.where(F.col("previous").isNull()).join(before, day)
    opened = first.where(F.col("day_before").isNull() | (F.col("values") != F.col("day_before")))
    columns = [*day, *RECORD_ORDER, "values"]
    starts = later.select(*columns).unionByName(opened.select(*columns)).checkpoint()

    per_day = starts.groupBy(*day).agg(F.count(F.lit(1)).alias("n"))
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    placed = per_day.select(
        *day, "n", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_before"), F.lead("export_date").over(days).alias("next_day")
    )
    numbered = starts.withColumn("nth", F.row_number().over(in_day)).join(placed, day)
    # Within a date the next version starts on the same date.
    next_day = F.when(F.col("nth") < F.col("n"), F.col("export_date")).otherwise(F.col("next_day"))
    return numbered.select(
        "username",
        (F.col("n_before") + F.col("nth")).cast("int").alias("version"),
        "values.*",
        _midnight(F.col("export_date")).alias("valid_from"),
        F.coalesce(_midnight(next_day), F.timestamp_seconds(F.lit(OPEN_END_EPOCH_SECONDS))).alias("valid_to"),
        next_day.isNull().alias("is_current"),
    )


def _midnight(date: Column) -> Column:
    """Midnight UTC at the start of a date."""
    return F.timestamp_seconds(F.unix_date(date).cast("bigint") * 86400)


def update_history(history_table: DataFrame, records_table: DataFrame, new_records: DataFrame) -> DataFrame:
    """Fold newly landed records into an existing history table.

    Usernames without new records keep their rows untouched. For each username with new records the
    versions are rebuilt from its stored records plus the new ones, which appends the new versions and
    closes the previous current version, and also places a late export with an older date correctly.
    ``records_table`` holds the records of earlier loads (as ``customer_records`` returns them). New records
    that it holds already change nothing.
    """
    work_root(new_records.sparkSession)
    new_records = new_records.checkpoint()  # read twice below; parse the exports once
    affected = new_records.select("username").distinct()
    kept = history_table.join(affected, "username", "left_anti")
    redo_records = merge_records(records_table.join(affected, "username", "left_semi"), new_records)
    return kept.unionByName(history(redo_records))


def merge_records(records_table: DataFrame, new_records: DataFrame) -> DataFrame:
    """The records of both tables, each line once."""
    return records_table.unionByName(new_records.select(*records_table.columns)).dropDuplicates(list(LINE_KEY))


def conform_customers(exports: DataFrame, glob: str = EXPORT_GLOB) -> DataFrame:
    """One typed row per customer, from the newest record: ``username, name, address, birthdate timestamp,
    email, accounts array<bigint>``.

    A record is a JSON object whose ``username`` is a string; other fields may be missing or of any type.

    - Name, address and e-mail are strings, without spaces, tabs and line breaks around them.
    - A birth date is a string ``yyyy-MM-ddTHH:mm:ss`` in UTC, or whole milliseconds since 1970.
    - Accounts are the entries of an array or of a comma-joined string that are whole 64-bit numbers of digits
      only, in their order. An array or string without such an entry gives an empty array.

    Anything else is null. A file without a date in its name is older than all dated ones.
    """
    typed = prepared_lines(exports, glob).where(J.is_object(F.col("_v"))).select(
        "export_file", "line_no", "landed_at", export_date(F.col("export_file")).alias("export_date"),
        J.string_value(F.col("_v"), "username").alias("username"),
        *(F.regexp_replace(J.string_value(F.col("_v"), c), r"^[ \t\r\n]+|[ \t\r\n]+\z", "").alias(c) for c in ("name", "address", "email")),
        J.time_value(F.col("_v"), "birthdate").alias("birthdate"),
        J.whole_numbers(F.col("_v"), "accounts").alias("accounts"),
    )
    columns = ("name", "address", "birthdate", "email", "accounts")
    newest = typed.where("username is not null").groupBy("username").agg(F.max_by(F.struct(*columns), _recency()).alias("r"))
    return newest.select("username", *(f"r.{c}" for c in columns))


def customer_groups(customers: DataFrame) -> DataFrame:
    """The group of every customer, where customers who hold an account in common belong together, directly or
    through others: ``username, group_id, members, accounts``.

    ``customers`` has one row per ``username`` with its ``accounts`` array. ``group_id`` is the smallest username
    of the group, ``members`` its customers and ``accounts`` the distinct accounts that they hold. A customer
    without accounts (null or empty) is a group of one with 0 accounts.

    Each account links its holders to the smallest username among them, so an account gives no more links than
    it has holders, and nothing is gathered per account or per group.
    """
    work_root(customers.sparkSession)
    held = customers.select("username", F.explode(F.array_distinct("accounts")).alias("account")).where("account is not null")
    accounts = held.groupBy("account").agg(F.min("username").alias("first_holder"), F.count(F.lit(1)).alias("holders")).checkpoint()
    links = held.join(accounts.where("holders > 1"), "account").select(F.col("first_holder").alias("a"), F.col("username").alias("b"))
    nodes = customers.select(F.col("username").alias("node"), F.col("username").alias("name"))
    grouped = smallest_reachable(nodes, links).toDF("username", "group_id").checkpoint()
    members = grouped.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    of_group = accounts.join(grouped, F.col("first_holder") == F.col("username")).groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts"))
    return grouped.join(members, "group_id").join(of_group, "group_id", "left").select(
        "username", "group_id", "members", F.coalesce("accounts", F.lit(0)).cast("bigint").alias("accounts")
    )


def username_of(value: Column) -> Column:
    """The username of a line as the customers table shows it; null when the line is not one JSON object."""
    username = J.parse_records(value, T.StructType([CUSTOMER_CONTRACT.schema()["username"]]), ["username"])["username"]
    return F.when(J.is_object(J.as_variant(value)), username)


def without_customers(exports: DataFrame, usernames: DataFrame) -> DataFrame:
    """The distinct lines of all exports, matching the load glob or not, without those of the customers in
    ``usernames`` (column ``username``, compared exactly).

    Blank lines stay. Any other line without a username goes too, since nobody can tell whose data it holds.
    """
    lines = distinct_lines(exports, LINE_KEY)
    blank = F.col("value").rlike(r"^\s*$")
    named = lines.select("*", F.when(~blank, username_of(F.col("value"))).alias("_username"))
    known = named.where(blank | F.col("_username").isNotNull())
    return known.join(usernames.select(F.col("username").alias("_username")), "_username", "left_anti").select(*exports.columns)


def field_profile(exports: DataFrame, glob: str = EXPORT_GLOB) -> DataFrame:
    """Every field of the records in the matching files with its JSON types: ``field, json_type, lines,
    first_date, last_date``.

    A field is the path of a value: its keys from the outside in, each after ``/``, with ``~`` in a key written
    ``~0`` and ``/`` written ``~1``. All elements of an array share the path of the array plus ``/[]``. ``lines``
    counts the records that hold the field with that type, and the dates are their first and last export date, or
    null where no file has a date in its name. Lines that are not one JSON object do not count; of a key that an
    object repeats, the last value does.

    Records nest to any depth, for which Spark's functions have no form, so a Python function opens each record
    once. It adds up its batch, and only those counts are shuffled.
    """

    def count(batches):
        names = {str: "string", bool: "boolean", float: "number", type(None): "null", dict: "object", list: "array"}

        def refuse(constant):
            raise ValueError(f"{constant} is not JSON")

        def kinds(text):
            try:
                record = json.loads(text, parse_int=float, parse_constant=refuse)
            except (ValueError, RecursionError):
                return set()
            found, open_values = set(), [("", record)] if isinstance(record, dict) else []
            while open_values:
                path, value = open_values.pop()
                if isinstance(value, dict):
                    inner = [(path + "/" + key.replace("~", "~0").replace("/", "~1"), v) for key, v in value.items()]
                else:
                    inner = [(path + "/[]", v) for v in value]
                found.update((p, names[type(v)]) for p, v in inner)
                open_values += [(p, v) for p, v in inner if isinstance(v, (dict, list))]
            return found

        for batch in batches:
            counts = Counter((*kind, day) for day, text in zip(batch["day"], batch["value"]) for kind in kinds(text))
            # Half of a surrogate pair, which an escape can spell, has no UTF-8 form.
            rows = [(path.encode("utf-8", "replace").decode(), kind, day, n) for (path, kind, day), n in counts.items()]
            yield pd.DataFrame(rows, columns=["field", "json_type", "day", "n"])

    lines = matching_lines(exports, glob).select(export_date(F.col("export_file")).alias("day"), "value")
    counted = lines.mapInPandas(count, "field string, json_type string, day date, n long")
    return counted.groupBy("field", "json_type").agg(
        F.sum("n").alias("lines"), F.min("day").alias("first_date"), F.max("day").alias("last_date")
    )


def export_file_stats(exports: DataFrame, glob: str = EXPORT_GLOB) -> DataFrame:
    """Per landed export file, matching the glob or not: distinct lines, blank, ok and bad lines, and
    the file's latest landing time."""
    status, _ = line_status(F.col("value"))
    # One row per line; a line landed twice keeps its latest landing time.
    distinct = exports.groupBy(*LINE_KEY).agg(F.max("landed_at").alias("landed_at"), F.first("value").alias("value"))
    lines = with_variant(distinct).select("export_file", "landed_at", status.alias("status"))
    return lines.groupBy("export_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("status") == "blank").alias("blank_lines"),
        F.count_if(F.col("status") == "ok").alias("ok_lines"),
        F.count_if(F.col("status").isin("malformed", "missing_field", "not_scalar")).alias("bad_lines"),
        F.max("landed_at").alias("landed_at"),
    ).select(
        "export_file",
        glob_matches(F.col("export_file"), glob).alias("matches_glob"),
        "lines",
        "blank_lines",
        "ok_lines",
        "bad_lines",
        "landed_at",
    )


def load_customers(spark: SparkSession, exports: DataFrame, glob: str = EXPORT_GLOB, contract: Contract = CUSTOMER_CONTRACT) -> DataFrame:
    """The full-refresh customers table read from the landed JSON Lines exports.

    One row per non-blank line of the matching files, repeats across exports kept. Contract fields
    come first, in contract order, then ``_corrupt_record`` (the line when it is not a JSON object),
    then every other top-level key with its inferred type. Schema inference is one distributed pass;
    it raises ``ContractError`` before anything is written when a contract key is absent from every
    line. An array or object in a contract field loads as its compact JSON text.
    """
    # Copies of a line do not change the schema, so inference reads the matching lines as landed and
    # needs no de-duplicating shuffle.
    landed = exports.where(glob_matches(F.col("export_file"), glob))
    return read_records(spark, matching_lines(exports, glob), contract, landed)


def read_records(spark: SparkSession, lines: DataFrame, contract: Contract = CUSTOMER_CONTRACT, landed: DataFrame | None = None) -> DataFrame:
    """The customers table, as ``load_customers`` returns it, from JSON lines in ``value``.

    The schema is inferred from ``landed``, which may hold lines more than once, or else from ``lines``.
    """
    not_blank = ~F.col("value").rlike(r"^\s*$")
    inferred = J.infer_top_level_types(spark, (lines if landed is None else landed).where(not_blank))
    problems = [f"column '{c}' is missing" for c in contract.columns if c not in inferred]
    if problems:
        raise ContractError(f"{contract.name} contract: " + "; ".join(problems))
    extras = sorted(k for k in inferred if k not in contract.columns and k != J.CORRUPT_RECORD)
    schema = T.StructType(
        [T.StructField(c, T.StringType(), True) for c in contract.columns]
        + [T.StructField(J.CORRUPT_RECORD, T.StringType(), True)]
        + [T.StructField(k, J.ddl_type(spark, inferred[k]), True) for k in extras]
    )
    # The JSON reader takes more than validation does, such as single quotes, NaN and text behind the record.
    whole = J.is_object(J.as_variant(F.col("value")))
    corrupt = F.struct(*((F.col("value") if f.name == J.CORRUPT_RECORD else F.lit(None).cast(f.dataType)).alias(f.name) for f in schema))
    record = F.when(whole, J.parse_records(F.col("value"), schema, contract.columns)).otherwise(corrupt)
    return lines.where(not_blank).select(record.alias("r")).select("r.*")
