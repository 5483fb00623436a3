"""Groups of customers who share accounts, erased customers and the fields of the exports."""

import datetime
import json
import os
import random
import warnings

from tidewater.operators import customers
from tidewater.plans.customers import erase_customers, export_fields, ingest_customers, linked_customers, typed_customers
from tidewater.plans.ingestion import IngestionRun

T0 = datetime.datetime(2026, 10, 2, 2, 0, tzinfo=datetime.timezone.utc)
EXPORTS = "export_file string, line_no long, landed_at timestamp, value string"


def groups_by_hand(rows):
    """Merges the groups of an account's holders one account at a time."""
    group = {name: {name} for name, _ in rows}
    held = {}
    for name, accounts in rows:
        for account in accounts or []:
            held.setdefault(account, []).append(name)
    for names in held.values():
        merged = set().union(*(group[name] for name in names))
        group.update(dict.fromkeys(merged, merged))
    accounts = {name: set(accounts or []) for name, accounts in rows}
    return {name: (min(g), len(g), len(set().union(*(accounts[n] for n in g)))) for name, g in group.items()}


def grouped(df):
    return {r["username"]: (r["group_id"], r["members"], r["accounts"]) for r in df.collect()}


def test_groups_equal_those_merged_by_hand(spark):
    draw = random.Random(5)
    chain = [(f"c{i:03}", [i, i + 1]) for i in range(300)]
    crowd = [(f"k{i:04}", [10_000, 20_000 + i]) for i in range(1_000)]
    pairs = [(f"p{i}", [30_000 + draw.randrange(250) for _ in range(draw.randrange(3))]) for i in range(300)]
    odd = [("", [77, 77]), ("é", [77]), ("é", None), ("A", []), ("a", [78])]
    rows = chain + crowd + pairs + odd
    assert grouped(customers.customer_groups(spark.createDataFrame(rows, "username string, accounts array<bigint>"))) == groups_by_hand(rows)


def test_groups_of_no_customers(spark):
    assert customers.customer_groups(spark.createDataFrame([], "username string, accounts array<bigint>")).count() == 0


def test_groups_of_the_landed_exports(spark, sf001):
    rows = [(r["username"], r["accounts"]) for r in typed_customers(spark, sf001).collect()]
    assert grouped(linked_customers(spark, sf001)) == groups_by_hand(rows)


def test_erasure_cleans_exports_and_table_and_deletes_the_older_version(spark, scratch):
    # Made-up export lines for the test, some deliberately broken.
    def record(username, **more):
        return json.dumps({"birthdate": None, "accounts": "1", "address": "a", "name": "n", "username": username, "email": "e", **more})

    lines = ["gone", "stays", "Gone", "gone "]
    rows = [("customers-20261001-s0.json", n, T0, record(name)) for n, name in enumerate(lines)]
    rows += [rows[0], rows[1]]
    rows += [("other.txt", n, T0, value) for n, value in enumerate([record("gone"), record(12.50), " ", "", record(None), "{}", '{"username": "stays"', record("stays", x={"username": "gone"})])]
    exports = spark.createDataFrame(rows, EXPORTS)
    run = IngestionRun(spark, "r", f"{scratch}/warehouse", f"{scratch}/markers")
    run.ingest("customers", "raw.customers", lambda: customers.load_customers(spark, exports), customers.CUSTOMER_CONTRACT)
    usernames = spark.createDataFrame([("gone",), ("12.5",), (None,), ("gone",)], "username string")
    with warnings.catch_warnings():
        warnings.simplefilter("error")
        cleaned = erase_customers(spark, exports, usernames, run, f"{scratch}/once")
    assert sorted((r["export_file"], r["line_no"]) for r in cleaned.collect()) == [
        ("customers-20261001-s0.json", 1), ("customers-20261001-s0.json", 2), ("customers-20261001-s0.json", 3),
        ("other.txt", 2), ("other.txt", 3), ("other.txt", 7),
    ]
    assert sorted(r["username"] for r in run.reuse("customers").collect()) == ["Gone", "gone ", "stays"]
    assert len(os.listdir(f"{scratch}/warehouse/raw.customers")) == 1
    again = erase_customers(spark, cleaned, usernames, run, f"{scratch}/twice")
    assert sorted(again.collect()) == sorted(cleaned.collect())


def fields_by_hand(rows):
    out = {}

    def walk(path, value, found):
        inner = value.items() if isinstance(value, dict) else [(None, v) for v in value]
        for key, v in inner:
            p = path + "/" + ("[]" if key is None else key.replace("~", "~0").replace("/", "~1"))
            kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(v), "number")
            found.add((p, kind))
            if kind in ("object", "array"):
                walk(p, v, found)

    for day, text in rows:
        try:
            record = json.loads(text)
        except ValueError:
            continue
        if isinstance(record, dict):
            found = set()
            walk("", record, found)
            for kind in found:
                out.setdefault(kind, []).append(day)
    return {k: (len(days), min((d for d in days if d), default=None), max((d for d in days if d), default=None)) for k, days in out.items()}


def profiled(df):
    return {(r["field"], r["json_type"]): (r["lines"], r["first_date"], r["last_date"]) for r in df.collect()}


def test_fields_of_odd_records(spark):
    # Made-up export lines for the test, some deliberately broken.
    deep = '{"d": ' * 200 + "1" + "}" * 200
    values = [
        '{"a/b": {"~": [1, "x", [null], {"k": true}, 2]}, "": 1.5, "[]": []}', '{"a": 1, "a": "x"}', '{"a": NaN}', "[1]", "", "{}", '{"a": 1} {"b": 2}',
        '{"n": ' + "9" * 5000 + "}", deep,
    ]
    files = ["customers-20261001-s0.json", "customers-20261003-s0.json", "customers-late.json", "customers-20261001-s0.json.tmp"]
    rows = [(f, n, T0, value) for f in files for n, value in enumerate(values)]
    got = profiled(customers.field_profile(spark.createDataFrame(rows + rows[:3], EXPORTS)))
    first, last = datetime.date(2026, 10, 1), datetime.date(2026, 10, 3)
    assert set(got.values()) == {(3, first, last)}
    assert {k for k in got if not k[0].startswith("/d")} == {
        ("/a~1b", "object"), ("/a~1b/~0", "array"), ("/a~1b/~0/[]", "number"), ("/a~1b/~0/[]", "string"), ("/a~1b/~0/[]", "array"),
        ("/a~1b/~0/[]/[]", "null"), ("/a~1b/~0/[]", "object"), ("/a~1b/~0/[]/k", "boolean"), ("/", "number"), ("/[]", "array"), ("/a", "string"), ("/n", "number"),
    }
    assert ("/d" * 200, "number") in got


def test_half_of_a_surrogate_pair_in_a_key(spark):
    rows = [("customers-late.json", 1, T0, '{"\\ud83d": 1}')]
    assert profiled(customers.field_profile(spark.createDataFrame(rows, EXPORTS))) == {("/?", "number"): (1, None, None)}


def test_fields_of_the_landed_exports(spark, sf001):
    lines = customers.matching_lines(spark.read.parquet(f"{sf001}/customer_exports.parquet"))
    rows = lines.select(customers.export_date(lines["export_file"]).alias("day"), "value").collect()
    assert profiled(export_fields(spark, sf001)) == fields_by_hand([tuple(r) for r in rows])
