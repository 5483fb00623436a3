"""Customer export validation, loading, upsert and history on built export lines."""

import datetime

import pytest
from pyspark.errors import AnalysisException

from tidewater.operators import customers
from tidewater.operators.contracts import ContractError
from tidewater.plans.customers import ingest_customer_files

T0 = datetime.datetime(2026, 10, 2, 2, 0, tzinfo=datetime.timezone.utc)


def rec(username, name="N", **extra):
    import json

    base = {"birthdate": "1990-01-01", "accounts": "1,2", "address": "A\\nB", "name": name, "username": username, "email": "e"}
    base.update(extra)
    return json.dumps(base)


def exports(spark, rows):
    return spark.createDataFrame(rows, "export_file string, line_no long, landed_at timestamp, value string")


def test_line_status_and_field(spark):
    # Made-up export lines for the test, some deliberately broken.
    rows = [
        ("customers-20261001-s0.json", 1, T0, rec("a")),
        ("customers-20261001-s0.json", 2, T0, "  "),
        ("customers-20261001-s0.json", 3, T0, '{"username": "b", "name": tru'),
        ("customers-20261001-s0.json", 4, T0, '{"birthdate": "x", "accounts": "1", "address": "a", "name": "n", "username": "u"}'),
        ("customers-20261001-s0.json", 5, T0, rec("c", accounts=[1, 2])),
        ("customers-20261001-s0.json", 6, T0, rec("d", email=None)),
        ("customers-20261001-s0.json", 7, T0, "[1, 2]"),
        ("customers-20261001-s0.json", 7, T0, "[1, 2]"),
        ("customer_backup-20261001-s0.json", 1, T0, rec("z")),
    ]
    got = {r["line_no"]: (r["status"], r["field"]) for r in customers.validate_records(exports(spark, rows)).collect()}
    assert got == {
        1: ("ok", None),
        2: ("blank", None),
        3: ("malformed", None),
        4: ("missing_field", "email"),
        5: ("not_scalar", "accounts"),
        6: ("ok", None),
        7: ("malformed", None),
    }


def test_load_keeps_extras_and_corrupt_lines(spark):
    # Made-up export lines for the test, one deliberately truncated.
    rows = [
        ("customers-20261001-s0.json", 1, T0, rec("a", active=True, birthdate=631152000000)),
        ("customers-20261002-s0.json", 1, T0, rec("a", accounts=["x", "y"])),
        ("customers-20261002-s0.json", 2, T0, '{"username": "b", "name": tru'),
        ("customers-20261002-s0.json.tmp", 1, T0, rec("skip")),
    ]
    df = customers.load_customers(spark, exports(spark, rows))
    assert df.columns[:7] == ["birthdate", "accounts", "address", "name", "username", "email", "_corrupt_record"]
    assert "active" in df.columns
    got = sorted(((r["username"], r["birthdate"], r["accounts"], r["_corrupt_record"]) for r in df.collect()), key=repr)
    assert got == sorted(
        [
            (None, None, None, '{"username": "b", "name": tru'),
            ("a", "1990-01-01", '["x","y"]', None),
            ("a", "631152000000", "1,2", None),
        ],
        key=repr,
    )


def test_load_refuses_a_contract_field_absent_everywhere(spark):
    rows = [("customers-20261001-s0.json", 1, T0, '{"birthdate": "x", "accounts": "1", "address": "a", "name": "n", "username": "u"}')]
    with pytest.raises(ContractError, match="email"):
        customers.load_customers(spark, exports(spark, rows))


def test_load_keeps_a_contract_field_that_is_always_an_array_as_json_text(spark):
    rows = [("customers-20261001-s0.json", 1, T0, rec("a", accounts=[1, 2]))]
    assert customers.load_customers(spark, exports(spark, rows)).first()["accounts"] == "[1,2]"


def test_newest_record_wins_whatever_the_landing_order(spark):
    late = datetime.datetime(2026, 11, 30, tzinfo=datetime.timezone.utc)
    rows = [
        ("customers-20261005-s0.json", 1, T0, rec("a", name="new")),
        ("customers-20261001-s0.json", 1, late, rec("a", name="old but landed late")),
        ("customers-20261003-s0.json", 1, T0, rec("b", name="only")),
    ]
    recs = customers.customer_records(exports(spark, rows))
    newest = {r["username"]: r["name"] for r in customers.newest_per_username(recs).collect()}
    assert newest == {"a": "new", "b": "only"}
    once = customers.newest_per_username(recs)
    twice = customers.merge_newest(once, once)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_history_versions_close_on_change(spark):
    rows = [
        ("customers-20261001-s0.json", 1, T0, rec("a", name="v1")),
        ("customers-20261002-s0.json", 1, T0, rec("a", name="v1")),
        ("customers-20261003-s0.json", 1, T0, rec("a", name="v2")),
        ("customers-20261004-s0.json", 1, T0, rec("a", name="v1")),
    ]
    hist = customers.history(customers.customer_records(exports(spark, rows))).orderBy("version").collect()
    assert [(h["version"], h["name"], h["valid_from"].day, h["is_current"]) for h in hist] == [
        (1, "v1", 1, False),
        (2, "v2", 3, False),
        (3, "v1", 4, True),
    ]
    assert hist[0]["valid_to"] == hist[1]["valid_from"] and hist[2]["valid_to"].year == 2999


def test_history_updates_in_waves_equal_one_rebuild(spark):
    rows = [
        ("customers-20261001-s0.json", 1, T0, rec("a", name="v1")),
        ("customers-20261001-s0.json", 2, T0, rec("b", name="w1")),
        ("customers-20261003-s0.json", 1, T0, rec("a", name="v2")),
        ("customers-20261005-s0.json", 1, T0, rec("c", name="x1")),
        ("customers-20261002-s0.json", 1, T0, rec("a", name="late")),
    ]
    all_recs = customers.customer_records(exports(spark, rows[:4] + rows[4:]))
    first = customers.customer_records(exports(spark, rows[:2]))
    later = customers.customer_records(exports(spark, rows[2:]))
    hist1 = customers.history(first)
    hist2 = customers.update_history(hist1, first, later)
    assert sorted(map(tuple, hist2.collect()), key=repr) == sorted(map(tuple, customers.history(all_recs).collect()), key=repr)
    assert [r["name"] for r in hist2.where("username = 'a'").orderBy("version").collect()] == ["v1", "late", "v2"]
    assert hist2.where("username = 'b'").count() == 1


def test_numbers_in_contract_fields_keep_their_text(spark):
    # Made-up export lines for the test.
    lines = [
        '{"birthdate": 1.50, "accounts": [{"name": 2.50}], "address": "\\"name\\": 3.50,", "name": 1234567890123456789012.10, "username": "7.0", "email": -1E5, "more": {"name": 4.5}}',
        '{"birthdate": true, "accounts": 12, "address": null, "name": "n", "username": "u", "email": "e"}',
        '{"birthdate": 1.50, "accounts": ',
    ]
    df = customers.read_records(spark, spark.createDataFrame([(x,) for x in lines], "value string"))
    assert [tuple(r)[:7] for r in df.collect()] == [
        ("1.50", '[{"name":2.5}]', '"name": 3.50,', "1234567890123456789012.10", "7.0", "-1E5", None),
        ("true", "12", None, "n", "u", "e", None),
        (None, None, None, None, None, None, lines[2]),
    ]
    assert df.first()["more"]["name"] == 4.5


def test_customer_files_load_by_glob(spark, tmp_path):
    # Made-up export files for the test.
    (tmp_path / "customers-20261001.json").write_bytes((rec("a") + "\n \n" + rec("a") + "\r\n").encode())
    (tmp_path / "customers-20261001.json.tmp").write_text(rec("b") + "\n")
    assert [r["username"] for r in ingest_customer_files(spark, str(tmp_path)).collect()] == ["a", "a"]
    with pytest.raises(AnalysisException):
        ingest_customer_files(spark, str(tmp_path), "orders-*.json")
