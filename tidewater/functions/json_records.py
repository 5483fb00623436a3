"""JSON Lines records as columns: parsing, key presence and JSON-type checks, and schema inference.

Values are read with Spark's JSON reader into string fields, so a JSON string gives its decoded text, a
boolean its JSON text and an array or object its compact JSON text. Numbers keep their JSON text where
the caller names the field. Key presence and value
kinds come from the VARIANT form of the line, which tells an absent key (SQL NULL) from a JSON null.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT_RECORD = "_corrupt_record"


def as_variant(line: Column) -> Column:
    """The line as VARIANT; SQL NULL unless the whole line is one valid JSON value.

    Spark's parser stops after the first value and takes no notice of what follows it. The line is therefore
    parsed as the first element of an array whose second is a digest of the line: text behind the value then
    breaks the array or moves the digest. An object that repeats a key has no certain meaning and is not valid.
    """
    digest = F.xxhash64(line)
    whole = F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), digest.cast("string"), F.lit("]")))

    def checked(v: Column) -> Column:
        return F.when(F.try_variant_get(v, "$[1]", "bigint") == digest, F.variant_get(v, "$[0]", "variant"))

    # As an element of an array the line is parsed once for all tests.
    return F.transform(F.array(whole), checked)[0]


def is_object(v: Column) -> Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


def _path(key: str) -> str:
    return "$." + key if re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", key) else "$['" + key.replace("'", "\\'") + "']"


def has_key(v: Column, key: str) -> Column:
    """True when the object has ``key``, even with a JSON null value."""
    return F.variant_get(v, _path(key), "variant").isNotNull()


def is_nested(v: Column, key: str) -> Column:
    """True when the value under ``key`` is an array or an object."""
    kind = F.schema_of_variant(F.variant_get(v, _path(key), "variant"))
    return F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(False))


def _typed_value(v: Column, key: str, kind: str, spark_type: str) -> Column:
    """The value under ``key`` if its VARIANT type begins with ``kind``, else null."""
    value = F.variant_get(v, _path(key), "variant")
    return F.when(F.schema_of_variant(value).startswith(kind), F.try_variant_get(value, "$", spark_type))


def string_value(v: Column, key: str) -> Column:
    """The JSON string under ``key``; null for any other value."""
    return _typed_value(v, key, "STRING", "string")


def time_value(v: Column, key: str) -> Column:
    """The time under ``key``: a string ``yyyy-MM-ddTHH:mm:ss`` in UTC, or whole milliseconds since 1970 from
    the year 1 to 9999; null for any other value."""
    text = string_value(v, key)
    written = F.when(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
        F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )
    millis = _typed_value(v, key, "BIGINT", "bigint")
    return F.coalesce(written, F.when(millis.between(-62_135_596_800_000, 253_402_300_799_999), F.timestamp_millis(millis)))


def whole_numbers(v: Column, key: str) -> Column:
    """The whole 64-bit numbers, written in digits only, of the array or comma-joined string under ``key``;
    other entries drop out, and any other value gives null."""
    entries = F.transform(
        _typed_value(v, key, "ARRAY", "array<variant>"),
        lambda e: F.when(F.schema_of_variant(e).isin("BIGINT", "STRING"), F.try_variant_get(e, "$", "string")),
    )
    texts = F.coalesce(entries, F.split(string_value(v, key), ",", -1))
    numbers = F.transform(texts, lambda t: F.when(F.trim(t).rlike(r"^[0-9]+\z"), F.trim(t).try_cast("bigint")))
    return F.filter(numbers, lambda n: n.isNotNull())


def parse_records(line: Column, schema: T.StructType, as_written: Sequence[str] = ()) -> Column:
    """Spark's JSON reader in permissive mode: a line that is not a JSON object gives a struct of
    nulls with the line in ``_corrupt_record`` (when the schema has that field).

    Numbers in the string fields ``as_written`` keep their text, so ``1.50`` is not shortened to ``1.5``.
    """
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_RECORD}
    record = F.from_json(line, schema, options)
    if not as_written:
        return record
    # Quoting a number makes it a string, which is read as it stands. Inside a JSON string quotes are
    # escaped, so the pattern finds keys only; keys of nested values are found too, and those values stay.
    number = r'("(?:' + "|".join(map(re.escape, as_written)) + r')"\s*:\s*)(-?[0-9][0-9.eE+-]*)(?=\s*[,}])'
    texts = F.from_json(F.regexp_replace(line, number, '$1"$2"'), T.StructType([schema[c] for c in as_written]), options)

    def exact(both: Column) -> Column:
        def field(name: str) -> Column:
            value = both["record"][name]
            return F.when(value.rlike("^-?[0-9]"), both["texts"][name]).otherwise(value) if name in as_written else value

        return F.struct(*(field(f.name).alias(f.name) for f in schema))

    # As an element of an array the line is parsed once for all fields.
    both = F.array(F.struct(record.alias("record"), texts.alias("texts")))
    return F.when(line.rlike(number), F.transform(both, exact)[0]).otherwise(record)


def _variant_type_to_ddl(text: str) -> str:
    """A VARIANT schema string as a Spark DDL type, as JSON schema inference would type it: objects
    become structs, mixed or all-null values strings, and decimals doubles."""
    text = re.sub(r"(?<=<)([^:<>,`]+): |(?<=, )([^:<>,`]+): ", lambda m: f"`{m.group(1) or m.group(2)}`: ", text)
    text = text.replace("OBJECT<", "STRUCT<")
    text = re.sub(r"\bDECIMAL\(\d+,\s*\d+\)", "DOUBLE", text)
    text = re.sub(r"\b(VARIANT|VOID)\b", "STRING", text)
    return text


#: A table has no more columns than this; records with more keys use data as keys.
MAX_COLUMNS = 10_000


def infer_top_level_types(spark: SparkSession, lines: DataFrame, value_col: str = "value") -> dict[str, str]:
    """Each top-level key of the JSON objects in ``lines`` with its inferred Spark DDL type.

    One distributed pass: every object is exploded into (key, value) pairs and the value schemas are
    merged per key with a partial aggregation, so only one small row per key reaches the driver. Fails when
    there are more than ``MAX_COLUMNS`` keys.
    """
    view = f"json_lines_{uuid.uuid4().hex[:10]}"
    lines.select(as_variant(F.col(value_col)).alias("v")).where(is_object(F.col("v"))).createOrReplaceTempView(view)
    try:
        rows = spark.sql(
            f"SELECT e.key AS key, schema_of_variant_agg(e.value) AS t "
            f"FROM {view}, LATERAL variant_explode({view}.v) e GROUP BY e.key"
        ).limit(MAX_COLUMNS + 1).collect()
    finally:
        spark.catalog.dropTempView(view)
    if len(rows) > MAX_COLUMNS:
        raise ValueError(f"the records have more than {MAX_COLUMNS} different keys")
    return {r["key"]: r["t"] for r in rows}


def ddl_type(spark: SparkSession, variant_type: str) -> T.DataType:
    """Spark type for a VARIANT schema string; string when it cannot be expressed."""
    try:
        return T.DataType.fromDDL(_variant_type_to_ddl(variant_type))
    except Exception:
        return T.StringType()
