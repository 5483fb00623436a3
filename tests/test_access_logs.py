"""Access-log parsing and the traffic report on built lines covering each case of the line layout."""

from tidewater.operators import access_logs

# Made-up log lines for the test.
NAMED = '10.1.1.1 - "FRED" [28/Oct/2026:13:43:58 -0500] "GET /a HTTP/1.1" 200 315 "-" "curl/8" extra "fields"'
NAMED_AGAIN = '10.1.1.1 - "FRED" [28/Oct/2026:14:43:58 -0500] "GET /a HTTP/1.1" 200 306 "-" "curl/8"'
ANON = '10.1.1.2 - "-" [28/Oct/2026:13:43:58 +0000] "GET /b HTTP/1.1" 200 100 "-" "curl/8"'
BARE = '10.1.1.3 - - [28/Oct/2026:13:43:58 +0530] "GET /c HTTP/1.1" 200 50 "-" "curl/8"'
DASH_BYTES = '10.1.1.4 - "ANA" [28/Oct/2026:13:43:58 +0000] "GET /d HTTP/1.1" 304 - "-" "curl/8"'
BIG = '10.1.1.5 - "BIG" [28/Oct/2026:13:43:58 +0000] "GET /e HTTP/1.1" 200 3000000000 "-" "curl/8"'
HOST = 'example.org - "-" [28/Oct/2026:13:43:58 +0000] "GET / HTTP/1.1" 200 1 "-" "curl/8"'
EMPTY_REFERER = '10.1.1.6 - "X" [28/Oct/2026:13:43:58 +0000] "GET /f HTTP/1.1" 200 1 "" "curl/8"'


def log_lines(spark, values, copies=()):
    rows = [("s1", "access-20261028.log", i + 1, v) for i, v in enumerate(values)]
    rows += [rows[i] for i in copies]
    return spark.createDataFrame(rows, "server string, log_file string, line_no long, value string")


def test_traffic_report_groups(spark):
    df = log_lines(spark, [NAMED, NAMED_AGAIN, ANON, BARE, DASH_BYTES, BIG, BIG, HOST, "", EMPTY_REFERER], copies=[0])
    got = {(r["ip"], r["user"], r["request"]): (r["requests"], r["total_bytes"]) for r in access_logs.traffic_report(df).collect()}
    assert got[("10.1.1.1", '"FRED"', "GET /a HTTP/1.1")] == (2, 621)
    assert got[("10.1.1.3", "-", "GET /c HTTP/1.1")] == (1, 50)
    assert got[("10.1.1.4", '"ANA"', "GET /d HTTP/1.1")] == (1, 0)
    assert got[("10.1.1.5", '"BIG"', "GET /e HTTP/1.1")] == (2, 6000000000)
    # anonymous, host name, empty line and empty referer fall in the pooled group
    assert got[(None, None, None)] == (4, 100)


def test_parse_fields_and_flag(spark):
    rows = {r["line_no"]: r for r in access_logs.parse_access_log(log_lines(spark, [NAMED, DASH_BYTES, HOST])).collect()}
    assert rows[1]["matched"] and rows[1]["user"] == '"FRED"' and rows[1]["status"] == 200 and rows[1]["bytes"] == 315
    assert rows[1]["agent"] == "curl/8" and rows[1]["time"] == "28/Oct/2026:13:43:58 -0500"
    assert rows[2]["bytes"] is None
    assert not rows[3]["matched"] and rows[3]["ip"] is None


def test_hourly_traffic_uses_utc(spark):
    rows = access_logs.traffic_by_hour(log_lines(spark, [NAMED, NAMED_AGAIN, BARE])).orderBy("hour_utc").collect()
    hours = [(r["hour_utc"].hour, r["requests"]) for r in rows]
    assert hours == [(8, 1), (18, 1), (19, 1)]


def test_parse_failures_counts_empty_and_unmatched(spark):
    row = access_logs.parse_failures(log_lines(spark, [NAMED, HOST, "", ANON], copies=[2])).first()
    assert (row["lines"], row["unmatched"], row["empty"]) == (4, 2, 1)


def test_format_lines(spark):
    df = spark.createDataFrame([("1.2.3.4", '"A"', "GET / HTTP/1.1", 2, 10), (None, None, None, 3, 0)], "ip string, user string, request string, requests long, total_bytes long")
    lines = sorted(r["line"] for r in access_logs.format_traffic_lines(df).collect())
    assert lines == ['(1.2.3.4,"A",GET / HTTP/1.1)\tbytes=10\tn=2', "(null,null,null)\tbytes=0\tn=3"]


def test_heavy_hitters_rank_by_count_then_address(spark):
    values = []
    for ip, n in (("10.0.0.9", 5), ("10.0.0.1", 3), ("10.0.0.2", 3), ("10.0.0.3", 1)):
        values += [NAMED.replace("10.1.1.1", ip)] * n
    values.append(HOST)
    rows = [(r["rank"], r["ip"], r["approx_requests"]) for r in access_logs.heavy_hitters(log_lines(spark, values), 3).orderBy("rank").collect()]
    assert rows == [(1, "10.0.0.9", 5), (2, "10.0.0.1", 3), (3, "10.0.0.2", 3)]


def request(ip, time, size="10"):
    # A made-up log line.
    return f'{ip} - "A" [{time} +0000] "GET / HTTP/1.1" 200 {size} "-" "ua"'


def landed(spark, values, log_file="access-20261002.log"):
    return spark.createDataFrame([("s", log_file, i, v) for i, v in enumerate(values)], "server string, log_file string, line_no long, value string")


def test_sessions_equal_a_plain_walk(spark):
    """Over several days, servers and files, with one busy client and gaps of exactly half an hour."""
    import datetime
    import random

    draw = random.Random(7)
    begin = datetime.datetime(2026, 10, 1, tzinfo=datetime.timezone.utc)
    hits = [("10.0.0.1", 60 * draw.randrange(0, 4 * 1440)) for _ in range(900)]
    hits += [(f"10.0.1.{draw.randrange(20)}", 1800 * draw.randrange(0, 190) + draw.choice([0, 0, 1])) for _ in range(900)]
    hits += [("10.0.2.1", s) for s in (86_399, 86_400, 86_400, 88_200, 89_999)]
    lines = [request(ip, (begin + datetime.timedelta(seconds=s)).strftime("%d/%b/%Y:%H:%M:%S"), "-" if s % 7 == 0 else "10") for ip, s in hits]
    table = landed(spark, lines + ["junk", request("10.0.2.1", "99/Oct/2026:00:00:00")])
    expected = []
    for ip, second in sorted(hits):
        size = 0 if second % 7 == 0 else 10
        if expected and expected[-1][0] == ip and second - expected[-1][2] < 1800:
            last = expected[-1]
            expected[-1] = (ip, last[1], second, last[3] + 1, last[4] + size)
        else:
            expected.append((ip, second, second, 1, size))
    got = access_logs.sessions(table.union(table)).selectExpr("ip", "unix_seconds(started_at)", "unix_seconds(ended_at)", "requests", "total_bytes")
    at = int(begin.timestamp())
    assert sorted((r[0], r[1] - at, r[2] - at, r[3], r[4]) for r in got.collect()) == expected


def test_late_lines_begin_fourteen_hours_before_the_day(spark):
    lines = [request("1.1.1.1", t) for t in ("01/Oct/2026:09:59:59", "01/Oct/2026:10:00:00", "05/Oct/2026:10:00:00", "xx")] + ["junk"]
    table = landed(spark, lines).union(landed(spark, lines, "access-20261399.log")).union(landed(spark, ["junk"], "access-20261002.log.1"))
    got = {r["log_file"]: (r["dated_lines"], r["late_lines"]) for r in access_logs.late_lines(table).collect()}
    assert got == {"access-20261002.log": (3, 1), "access-20261399.log": (3, None), "access-20261002.log.1": (0, None)}


def test_lines_are_parsed_above_the_exchange_only(spark):
    """A filter on a parsed column must not reach the scan, which would parse every line twice."""
    table = landed(spark, [request("1.1.1.1", "01/Oct/2026:09:59:59")]).coalesce(1)
    for job in (access_logs.traffic_by_hour, access_logs.distinct_clients_per_day, access_logs.heavy_hitters, access_logs.status_by_day, access_logs.sessions):
        plan = job(table)._jdf.queryExecution().optimizedPlan().toString()
        below = plan[plan.rindex("RepartitionByExpression"):]
        assert "RLIKE" not in below and "regexp_replace" not in below, job.__name__


def test_page_flows_bring_the_requests_of_a_client_together_once(spark):
    def hit(time, page, ip="1.1.1.1"):
        return request(ip, f"02/Oct/2026:{time}").replace("GET / HTTP/1.1", f"GET {page} HTTP/1.1" if page else "-")

    values = [
        # A visit over two hours; requests without a page hold it together, also at the start and end of an hour.
        hit("10:20:00", None), hit("10:40:00", "/a"), hit("10:40:00", "/a?q=1"), hit("10:45:00", None), hit("10:50:00", "/b"),
        hit("10:55:00", None), hit("11:20:00", None), hit("11:30:00", "/c"),
        # Half an hour later another one; then one without any page.
        hit("12:00:00", "/a"), hit("15:00:00", None), hit("11:00:00", "/a", "2.2.2.2"), "", "no request",
    ]
    lines = landed(spark, values)
    flows = access_logs.page_flows(lines.union(lines))
    assert {(r["from_page"], r["to_page"]): (r["steps"], r["clients"], r["share"]) for r in flows.collect()} == {
        (None, "/a"): (3, 2, 1.0), ("/a", "/a"): (1, 1, 0.25), ("/a", "/b"): (1, 1, 0.25), ("/a", None): (2, 2, 0.5),
        ("/b", "/c"): (1, 1, 1.0), ("/c", None): (1, 1, 1.0),
    }
    # Once the requests are in order, only the parts of visits are dealt out by client.
    plan = flows._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")
    assert (plan[2] or plan[0]).count("Exchange hashpartitioning(ip") == 1
