"""Access-log jobs over the landed ``access_lines`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators import access_logs
from tidewater.session import new_work_dir, work_root
from tidewater.sources.landed import read_table
from tidewater.sources.sinks import write_text


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "access_lines")


def access_log_fields(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct access-log line as its nine fields and a flag telling whether it parsed."""
    return access_logs.parse_access_log(_lines(spark, root))


def access_traffic_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests and total bytes per (ip, user, request), anonymous and unparsed lines pooled."""
    return access_logs.traffic_report(_lines(spark, root))


def access_traffic_text(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the traffic report as a text folder, one line per group, and read the lines back."""
    target = out_dir or f"{new_work_dir(spark, 'traffic-text')}/lines"
    report = access_logs.format_traffic_lines(access_logs.traffic_report(_lines(spark, root)))
    write_text(report, target)
    return spark.read.text(target).withColumnRenamed("value", "line")


def access_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Per server and log file: lines, lines that do not parse, and empty lines."""
    return access_logs.parse_failures(_lines(spark, root))


def access_traffic_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Requests, bytes and distinct clients per UTC hour of the request time."""
    return access_logs.traffic_by_hour(_lines(spark, root))


def access_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """The ten busiest client addresses, from a frequent-items sketch."""
    return access_logs.heavy_hitters(_lines(spark, root), 10)


def access_clients_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct client addresses per UTC day of the request time."""
    return access_logs.distinct_clients_per_day(_lines(spark, root))


def access_status_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Requests and bytes per UTC day and HTTP status."""
    return access_logs.status_by_day(_lines(spark, root))


def access_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each client's visits: requests that follow one another by less than 30 minutes."""
    return access_logs.sessions(_lines(spark, root))


def access_page_flows(spark: SparkSession, root: str) -> DataFrame:
    """How visitors move through the site: how often each page leads to each other within a visit."""
    work_root(spark)
    return access_logs.page_flows(_lines(spark, root))


def access_late_lines(spark: SparkSession, root: str) -> DataFrame:
    """Per server and log file: lines with a request time, and those from before the file's day."""
    return access_logs.late_lines(_lines(spark, root))


# Expected-result SQL (DuckDB dialect, landed tables as views of the same names) for these jobs.
PARSED_LINES_SQL = r"""
WITH lines AS (SELECT DISTINCT server, log_file, line_no, value FROM access_lines),
m AS (
    SELECT *, regexp_matches(value, '^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)".*') AS matched
    FROM lines
), f AS (
    SELECT server, log_file, line_no, value, matched,
        CASE WHEN matched THEN regexp_extract(value, '^([\d.]+) (\S+) (\S+) \[([\w\d:/]+\s[+\-]\d{4})\] "(.+?)" (\d{3}) ([\d\-]+) "([^"]+)" "([^"]+)"',
             ['ip', 'ident', 'user', 'time', 'request', 'status', 'bytes', 'referer', 'agent']) END AS g
    FROM m
), parsed AS (
    SELECT server, log_file, line_no, value, matched, g.ip, g.ident, g."user", g.time, g.request,
        CAST(g.status AS INTEGER) AS status,
        CASE WHEN regexp_full_match(g.bytes, '[0-9]+') THEN TRY_CAST(g.bytes AS BIGINT) END AS bytes,
        g.referer, g.agent
    FROM f
), timed AS (
    SELECT *, try_strptime(regexp_replace(time, '\s', ' ', 'g'), '%d/%b/%Y:%H:%M:%S %z') AS ts
    FROM parsed WHERE matched
), report AS (
    SELECT ip, "user", request, count(*) AS requests, CAST(sum(b) AS BIGINT) AS total_bytes FROM (
        SELECT CASE WHEN matched AND "user" <> '"-"' THEN ip END AS ip,
               CASE WHEN matched AND "user" <> '"-"' THEN "user" END AS "user",
               CASE WHEN matched AND "user" <> '"-"' THEN request END AS request,
               CASE WHEN matched THEN coalesce(bytes, 0) ELSE 0 END AS b
        FROM parsed
    ) GROUP BY ALL
)
"""

ACCESS_LOG_FIELDS_SQL = PARSED_LINES_SQL + (
    'SELECT server, log_file, line_no, matched, ip, ident, "user", time, request, status, bytes, referer, agent FROM parsed'
)
TRAFFIC_REPORT_SQL = PARSED_LINES_SQL + "SELECT * FROM report"
TRAFFIC_TEXT_SQL = PARSED_LINES_SQL + """
SELECT '(' || coalesce(ip, 'null') || ',' || coalesce("user", 'null') || ',' || coalesce(request, 'null') || ')'
       || chr(9) || 'bytes=' || coalesce(CAST(total_bytes AS VARCHAR), 'null') || chr(9) || 'n=' || CAST(requests AS VARCHAR) AS line
FROM report
"""
PARSE_FAILURES_SQL = PARSED_LINES_SQL + """
SELECT server, log_file, count(*) AS lines, count(*) FILTER (WHERE NOT matched) AS unmatched,
       count(*) FILTER (WHERE length(value) = 0) AS empty
FROM parsed GROUP BY server, log_file
"""
TRAFFIC_BY_HOUR_SQL = PARSED_LINES_SQL + """
SELECT date_trunc('hour', ts) AS hour_utc, count(*) AS requests, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS total_bytes,
       count(DISTINCT ip) AS clients
FROM timed WHERE ts IS NOT NULL GROUP BY 1
"""
HEAVY_HITTERS_SQL = PARSED_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, ip) AS INTEGER) AS rank, ip, n AS approx_requests
FROM (SELECT ip, count(*) AS n FROM parsed WHERE matched GROUP BY ip) ORDER BY n DESC, ip LIMIT 10
"""
SESSIONS_SQL = PARSED_LINES_SQL + """
, walked AS (
    SELECT ip, ts, coalesce(bytes, 0) AS b,
        CASE WHEN ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM timed WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM walked
)
SELECT ip, min(ts) AS started_at, max(ts) AS ended_at, count(*) AS requests, CAST(sum(b) AS BIGINT) AS total_bytes
FROM numbered GROUP BY ip, visit
"""
PAGE_FLOWS_SQL = PARSED_LINES_SQL + r"""
, walked AS (
    SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts) < INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens
    FROM timed WHERE ts IS NOT NULL
), numbered AS (
    SELECT *, sum(opens) OVER (PARTITION BY ip ORDER BY ts RANGE UNBOUNDED PRECEDING) AS visit FROM walked
), paged AS (
    SELECT ip, visit, ts, server, log_file, line_no,
        regexp_replace(regexp_extract(request, '^[^ ]* (.*) [^ ]*$', 1, 's'), '\?.*', '', 's') AS page
    FROM numbered WHERE regexp_matches(request, '^[^ ]* (.*) [^ ]*$', 's')
), steps AS (
    SELECT ip, page AS from_page, lead(page) OVER w AS to_page FROM paged WINDOW w AS (PARTITION BY ip, visit ORDER BY ts, server, log_file, line_no)
    UNION ALL
    SELECT ip, NULL, page FROM paged QUALIFY row_number() OVER (PARTITION BY ip, visit ORDER BY ts, server, log_file, line_no) = 1
), counted AS (
    SELECT from_page, to_page, count(*) AS steps, count(DISTINCT ip) AS clients FROM steps GROUP BY ALL
)
SELECT *, steps / sum(steps) OVER (PARTITION BY from_page) AS share FROM counted
"""
LATE_LINES_SQL = PARSED_LINES_SQL + """
SELECT p.server, p.log_file, count(t.ts) AS dated_lines,
    CASE WHEN any_value(day) IS NOT NULL THEN count(*) FILTER (WHERE t.ts < CAST(day AS TIMESTAMPTZ) - INTERVAL 14 HOUR) END AS late_lines
FROM (SELECT *, try_strptime(nullif(regexp_extract(log_file, '^access-([0-9]{8})\\.log$', 1), ''), '%Y%m%d') AS day FROM parsed) p
LEFT JOIN timed t USING (server, log_file, line_no)
GROUP BY p.server, p.log_file
"""
STATUS_BY_DAY_SQL = PARSED_LINES_SQL + """
SELECT CAST(ts AS DATE) AS day, status, count(*) AS requests, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS total_bytes
FROM timed WHERE ts IS NOT NULL GROUP BY 1, 2
"""
