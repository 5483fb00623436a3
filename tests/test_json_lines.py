"""Lines that are one JSON object, lines that only begin with one, and customer fields of mixed forms."""

import datetime
import json

import pytest

from tidewater.operators import customers

T0 = datetime.datetime(2026, 10, 2, 2, 0, tzinfo=datetime.timezone.utc)
WHOLE = '{"birthdate": "b", "accounts": "1", "address": "a", "name": "n", "username": "u", "email": "e"}'
# Deliberately broken variants of a made-up record.
BROKEN = [
    WHOLE + WHOLE, WHOLE + ",", WHOLE + " text", WHOLE + ', "x": ' + WHOLE, "[" + WHOLE + "]", WHOLE.replace('"', "'"),
    WHOLE.replace('"1"', "NaN"), WHOLE[:-1], WHOLE[:-1] + ', "name": "again"}', '{},"end":0} {', '"text"', "1", "null", "}", "{} {}",
]


def exports(spark, lines, file="customers-20261001-s0.json"):
    rows = [(file, i, T0, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "export_file string, line_no long, landed_at timestamp, value string")


def test_validation_and_loading_agree_on_what_is_one_object(spark):
    table = exports(spark, [WHOLE, " " + WHOLE + "\r", *BROKEN])
    status = {r["line_no"]: r["status"] for r in customers.validate_records(table).collect()}
    assert [status[i] for i in range(len(status))] == ["ok", "ok"] + ["malformed"] * len(BROKEN)
    loaded = customers.load_customers(spark, table).select("username", "name", "_corrupt_record").collect()
    assert sorted(map(tuple, loaded), key=str) == sorted([("u", "n", None)] * 2 + [(None, None, line) for line in BROKEN], key=str)


def test_only_lines_that_fail_validation_are_quarantined(spark):
    table = exports(spark, [WHOLE, "{", ""], "customers-undated.json")
    assert [r["status"] for r in customers.quarantine_lines(table).collect()] == ["malformed"]
    merged = customers.quarantine_prepared(customers.prepared_lines(table)).collect()
    assert sorted(r["status"] for r in merged) == ["malformed", "undated"]


def utc(*parts):
    return datetime.datetime(*parts)


@pytest.fixture(scope="module")
def conformed(spark):
    forms = {
        "birthdate": ["1990-02-28T01:02:03", "1990-02-30T01:02:03", "1990-02-28", " 1990-02-28T01:02:03", 0, -1000, 1.5, True, None, [1], 10**17, 10**30],
        "accounts": ["1, 2,2 ,x,,-3,4.0", [3, " 4 ", "x", 5.5, None, [6], 2**63, 2**63 - 1, True, -7], [], "", "none", 12, None, {"a": 1}],
        "name": ["  Ann\t\r\n", "B  c", " ", 7, None, ["x"]],
    }
    lines = []
    for field, values in forms.items():
        for i, value in enumerate(values):
            lines.append(json.dumps({"username": f"{field}{i}", field: value}))
    lines += ['{"username": 5}', '{"name": "no user"}', '["username"]', '{"username": null}']
    return {r["username"]: r for r in customers.conform_customers(exports(spark, lines)).collect()}


def test_birth_dates_of_all_forms(conformed):
    got = [conformed[f"birthdate{i}"]["birthdate"] for i in range(12)]
    expected = [utc(1990, 2, 28, 1, 2, 3), None, None, None, utc(1970, 1, 1), utc(1969, 12, 31, 23, 59, 59)] + [None] * 6
    assert [g and g.astimezone(datetime.timezone.utc).replace(tzinfo=None) for g in got] == expected


def test_account_lists_of_all_forms(conformed):
    got = [conformed[f"accounts{i}"]["accounts"] for i in range(8)]
    assert got == [[1, 2, 2], [3, 4, 2**63 - 1], [], [], [], None, None, None]


def test_names_of_all_forms(conformed):
    assert [conformed[f"name{i}"]["name"] for i in range(6)] == ["Ann", "B  c", "", None, None, None]
    assert len(conformed) == 12 + 8 + 6 and conformed["name0"]["accounts"] is None


def test_days_folded_in_any_order_or_twice_give_one_history(spark, tmp_path):
    from tidewater.plans.customers import fold_into_history
    from tidewater.sources.sinks import write_format

    days = []
    for day, names in ((1, "abc"), (2, "aXc"), (3, "abY"), (4, "aXY")):
        lines = [json.dumps({**json.loads(WHOLE), "username": f"u{i}", "name": n}) for i, n in enumerate(names)]
        days.append(exports(spark, lines, f"customers-2026100{day}-s0.json"))
    records = [customers.customer_records(d) for d in days]
    everything = records[0].union(records[1]).union(records[2]).union(records[3])
    expected = sorted(map(str, customers.history(everything).collect()))
    for order in ((3, 1, 0, 2), (0, 2, 2, 1, 3, 0)):
        at = str(tmp_path / "".join(map(str, order)))
        write_format(records[0].limit(0), f"{at}/records")
        write_format(customers.history(records[0].limit(0)), f"{at}/table")
        for step, day in enumerate(order):
            fold_into_history(spark, at, f"{at}-{step}", records[day])
            at = f"{at}-{step}"
        assert sorted(map(str, spark.read.parquet(f"{at}/table").collect())) == expected
