"""Access-log jobs: parsing, the traffic report and its text form, parse failures, hourly traffic and
approximate client statistics.

Input is a landed line table ``server, log_file, line_no, value``. A line landed twice counts once.
Each job parses and keeps only the fields it needs, then de-duplicates on the line key. With
well-split input the parsing runs in the scan tasks and the de-duplicating shuffle carries a few
short columns; when the scan is narrower than the cluster, the lines are first hash-partitioned on
the line key so the parsing spreads over every core, and the de-duplication reuses that exchange.
Filters on parsed columns come after the de-duplication, so they run where the parsing runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.functions import access_log as AL
from tidewater.sources.landed import spread_for_parsing

LINE_KEY = ("server", "log_file", "line_no")


def _parsed(lines: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    value = F.col("value")
    spread = spread_for_parsing(lines.select(*LINE_KEY, "value"), LINE_KEY)
    # The match flag and the group array are their own columns, so each is computed once per line and
    # then read by every field.
    staged = spread.select(
        *LINE_KEY, "value", AL.matches(value).alias("matched"), AL.all_fields(value).alias("_groups")
    )
    cols = [*LINE_KEY, "matched"]
    for name in fields:
        cols.append(AL.field(value, name, F.col("matched"), F.col("_groups")).alias(name))
    return staged.select(*cols)


def parse_access_log(lines: DataFrame) -> DataFrame:
    """One row per distinct line: ``matched`` and the nine fields (null when it does not match);
    ``status`` is int and ``bytes`` bigint (null unless all digits)."""
    parsed = _parsed(lines, tuple(AL.FIELD_GROUPS))
    out = parsed.select(
        *LINE_KEY,
        "matched",
        "ip",
        "ident",
        "user",
        "time",
        "request",
        F.col("status").cast("int").alias("status"),
        AL.byte_count(F.col("bytes")).alias("bytes"),
        "referer",
        "agent",
    )
    return out.distinct()


def traffic_report(lines: DataFrame) -> DataFrame:
    """Requests and total bytes per (ip, user, request).

    Anonymous lines (user ``"-"`` with its quotes) and lines that do not match share the all-null
    group. Matching lines add their bytes (0 unless all digits); others add 0. Sums are 64-bit. A hot
    client or the pooled null group is absorbed by the map-side partial aggregation.
    """
    return (
        traffic_rows(lines).distinct()
        .groupBy("ip", "user", "request")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("total_bytes"))
    )


def traffic_rows(lines: DataFrame) -> DataFrame:
    """Each line with its traffic group and byte contribution: ``server, log_file, line_no, ip, user,
    request, bytes``; not yet de-duplicated."""
    parsed = _parsed(lines, ("ip", "user", "request", "bytes"))
    return parsed.select(
        *LINE_KEY,
        *[
            F.when(F.col("matched") & (F.col("user") != AL.ANONYMOUS_USER), F.col(c)).alias(c)
            for c in ("ip", "user", "request")
        ],
        F.when(F.col("matched"), F.coalesce(AL.byte_count(F.col("bytes")), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("bytes"),
    )


def format_traffic_lines(report: DataFrame) -> DataFrame:
    """Render report rows as ``(ip,user,request)<TAB>bytes=N<TAB>n=M``; null prints as ``null``."""

    def text(c: str):
        return F.coalesce(F.col(c).cast("string"), F.lit("null"))

    line = F.concat(
        F.lit("("), text("ip"), F.lit(","), text("user"), F.lit(","), text("request"), F.lit(")\tbytes="),
        text("total_bytes"), F.lit("\tn="), text("requests"),
    )
    return report.select(line.alias("line"))


def parse_failures(lines: DataFrame) -> DataFrame:
    """Per (server, log_file): distinct lines, lines that do not match (empty ones included), empty lines."""
    flagged = spread_for_parsing(lines.select(*LINE_KEY, "value"), LINE_KEY).select(
        *LINE_KEY, AL.matches(F.col("value")).alias("matched"), (F.length("value") == 0).alias("is_empty")
    )
    return (
        flagged.distinct()
        .groupBy("server", "log_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(~F.col("matched")).alias("unmatched"),
            F.count_if(F.col("is_empty")).alias("empty"),
        )
    )


def _one_per_line(parsed: DataFrame) -> DataFrame:
    """One row per line key. Unlike after ``distinct()``, a filter that follows on a parsed column stays
    above the exchange: below it, the narrow scan stage would parse every line a second time."""
    return parsed.dropDuplicates(list(LINE_KEY))


def _timed(lines: DataFrame) -> DataFrame:
    """Distinct matching lines whose time parses: ``ts`` (instant), ``ip``, ``bytes`` (0 unless digits)."""
    parsed = _parsed(lines, ("ip", "time", "bytes"))
    timed = parsed.select(
        *LINE_KEY,
        F.when(F.col("matched"), AL.request_time(F.col("time"))).alias("ts"),
        "ip",
        F.coalesce(AL.byte_count(F.col("bytes")), F.lit(0)).cast("bigint").alias("bytes"),
    )
    return _one_per_line(timed).where(F.col("ts").isNotNull())


def traffic_by_hour(lines: DataFrame) -> DataFrame:
    """Per UTC hour of the request's own time: requests, total bytes and distinct client addresses."""
    return (
        _timed(lines)
        .groupBy(AL.utc_hour(F.col("ts")).alias("hour_utc"))
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.sum("bytes").cast("bigint").alias("total_bytes"),
            F.count_distinct("ip").alias("clients"),
        )
    )


def distinct_clients_per_day(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day, a HyperLogLog++ estimate of distinct client addresses (relative error ``rsd``).

    Each task keeps one fixed-size sketch per day, so the shuffle is a handful of sketches however
    many clients there are.
    """
    return (
        _timed(lines)
        .groupBy(AL.utc_day(F.col("ts")).alias("day"))
        .agg(F.approx_count_distinct("ip", rsd).alias("approx_clients"))
    )


# Items the frequent-items sketch tracks per task. Its count error is at most about 3.5 / this many
# of all lines (under 0.0002 of them here); while fewer addresses than this occur, counts are exact.
HEAVY_HITTER_TRACKED_ITEMS = 20_000
# Extra candidates fetched beyond k, so ties at the boundary are broken by address, not sketch order.
HEAVY_HITTER_MARGIN = 20


def heavy_hitters(lines: DataFrame, k: int = 10, tracked: int = HEAVY_HITTER_TRACKED_ITEMS) -> DataFrame:
    """The ``k`` client addresses with the most matching lines: ``rank, ip, approx_requests``.

    A frequent-items sketch (``approx_top_k``) is built per task and merged, so the shuffle carries one
    fixed-size sketch per task rather than a count per address. Each count is within about
    ``3.5 / tracked`` of all lines of the true count, and any address whose count clears the true
    k-th by more than twice that is listed. Ties go to the smaller address text.
    """
    parsed = _parsed(lines, ("ip",)).select(*LINE_KEY, "ip")
    matching = _one_per_line(parsed).where(F.col("ip").isNotNull())
    sketch = matching.agg(F.expr(f"approx_top_k(ip, {int(k) + HEAVY_HITTER_MARGIN}, {int(tracked)})").alias("top"))
    candidates = sketch.select(F.inline("top")).select(F.col("item").alias("ip"), F.col("count").cast("bigint").alias("approx_requests"))
    top = candidates.orderBy(F.col("approx_requests").desc(), F.col("ip").asc()).limit(k)
    w = Window.orderBy(F.col("approx_requests").desc(), F.col("ip").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ip", "approx_requests")


def status_by_day(lines: DataFrame) -> DataFrame:
    """Requests and bytes per UTC day of the request time and HTTP status, over matching lines whose
    time parses."""
    parsed = _parsed(lines, ("time", "status", "bytes"))
    rows = parsed.select(
        *LINE_KEY,
        F.when(F.col("matched"), AL.request_time(F.col("time"))).alias("ts"),
        F.col("status").cast("int").alias("status"),
        F.coalesce(AL.byte_count(F.col("bytes")), F.lit(0)).cast("bigint").alias("bytes"),
    )
    return (
        _one_per_line(rows)
        .where(F.col("ts").isNotNull())
        .groupBy(AL.utc_day(F.col("ts")).alias("day"), "status")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("bigint").alias("total_bytes"))
    )


def _joined_visits(spans: DataFrame, keys: list[str], gap_seconds: int) -> DataFrame:
    """Join the time spans of each key that follow the one before by less than the gap. The spans of a key
    don't overlap."""
    in_order = Window.partitionBy(*keys).orderBy("started_at")
    pause = F.unix_seconds("started_at") - F.unix_seconds(F.lag("ended_at").over(in_order))
    opens = F.when(pause < gap_seconds, 0).otherwise(1)
    numbered = spans.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(in_order))
    return numbered.groupBy(*keys, "visit").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("requests").cast("bigint").alias("requests"),
        F.sum("total_bytes").cast("bigint").alias("total_bytes"),
    ).drop("visit")


def sessions(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each client's visits over all servers and files: ``ip, started_at, ended_at, requests, total_bytes``.

    A request ``gap_minutes`` or more after the one before opens a new visit. Requests are first added up per
    client and second, then joined within each UTC day, and then across days. So a day of even the busiest
    client is a task of its own with one row per second at most, and what is joined across days is a few
    dozen visits a day.
    """
    seconds = _timed(lines).groupBy("ip", F.col("ts").alias("started_at")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").alias("total_bytes")
    )
    spans = seconds.select("*", F.col("started_at").alias("ended_at"), AL.utc_day(F.col("started_at")).alias("day"))
    within_days = _joined_visits(spans, ["ip", "day"], gap_minutes * 60)
    return _joined_visits(within_days, ["ip"], gap_minutes * 60).select("ip", "started_at", "ended_at", "requests", "total_bytes")


def page_of(request: Column) -> Column:
    """What stands between the first and the last space of a request line, up to the first ``?``; null with
    fewer than two spaces."""
    between = r"(?s)^[^ ]* (.*) [^ ]*\z"
    return F.when(request.rlike(between), F.regexp_replace(F.regexp_extract(request, between, 1), r"(?s)\?.*", ""))


def page_flows(lines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """How often each page leads to each next page of the same visit: ``from_page, to_page, steps, clients,
    share``. Null leads to the first page of a visit, and the last page leads to null.

    Visits are those of ``sessions``; requests of one second are ordered by server, file and line. Steps are
    found within each client's hours first, so that no task holds all requests of a busy client. What remains
    of an hour are the first and last page of its parts, and these are joined across hours.
    """
    parsed = _parsed(lines, ("ip", "time", "request")).select(
        *LINE_KEY, "ip", page_of(F.col("request")).alias("page"), F.when(F.col("matched"), AL.request_time(F.col("time"))).alias("ts")
    )
    hits = _one_per_line(parsed).where(F.col("ts").isNotNull()).withColumn("hour", F.floor(F.unix_seconds("ts") / 3600))
    gap = gap_minutes * 60
    order = ["ts", *LINE_KEY]
    in_hour = Window.partitionBy("ip", "hour").orderBy(*order)
    pause = F.unix_seconds("ts") - F.unix_seconds(F.lag("ts").over(in_hour))
    parts = hits.withColumn("opens", F.when(pause < gap, 0).otherwise(1)).withColumn("part", F.sum("opens").over(in_hour))
    in_part = Window.partitionBy("ip", "hour", "part").orderBy(*order)
    so_far, before = in_part.rowsBetween(Window.unboundedPreceding, 0), in_part.rowsBetween(Window.unboundedPreceding, -1)
    # The last request of a part carries what is known of the whole part, so neither the steps nor the parts
    # need a client's requests to be brought together again.
    whole_part = F.struct(
        F.first("ts").over(so_far).alias("started_at"), F.col("ts").alias("ended_at"),
        F.first("page", ignorenulls=True).over(so_far).alias("first_page"), F.last("page", ignorenulls=True).over(so_far).alias("last_page"),
    )
    walked = parts.select(
        "ip", F.last("page", ignorenulls=True).over(before).alias("from_page"), F.col("page").alias("to_page"),
        F.when(F.lead("ts").over(in_part).isNull(), whole_part).alias("part"),
    ).checkpoint()
    inside = walked.where(F.col("from_page").isNotNull() & F.col("to_page").isNotNull()).select("ip", "from_page", "to_page")

    spans = walked.where(F.col("part").isNotNull()).select("ip", "part.*")
    of_client = Window.partitionBy("ip").orderBy("started_at")
    pause = F.unix_seconds("started_at") - F.unix_seconds(F.lag("ended_at").over(of_client))
    visits = spans.withColumn("opens", F.when(pause < gap, 0).otherwise(1)).withColumn("visit", F.sum("opens").over(of_client))
    visits = visits.where(F.col("first_page").isNotNull())
    of_visit = Window.partitionBy("ip", "visit").orderBy("started_at")
    ends = visits.select(
        "ip", "first_page", F.lag("last_page").over(of_visit).alias("before"), "last_page", F.lead("last_page").over(of_visit).alias("after")
    )
    entered = F.struct(F.col("before").alias("from_page"), F.col("first_page").alias("to_page"))
    left = F.struct(F.col("last_page").alias("from_page"), F.lit(None).cast("string").alias("to_page"))
    between = ends.select("ip", F.explode(F.array(entered, F.when(F.col("after").isNull(), left))).alias("step")).where(F.col("step").isNotNull())

    steps = inside.unionByName(between.select("ip", "step.*")).groupBy("from_page", "to_page", "ip").agg(F.count(F.lit(1)).alias("n"))
    flows = steps.groupBy("from_page", "to_page").agg(F.sum("n").alias("steps"), F.count(F.lit(1)).alias("clients"))
    return flows.withColumn("share", F.col("steps") / F.sum("steps").over(Window.partitionBy("from_page")))


def late_lines(lines: DataFrame, offset_hours: int = 14) -> DataFrame:
    """Per (server, log_file): lines with a request time, and those among them from before the file's day.

    The day is the date in the name ``access-YYYYMMDD.log``; without one ``late_lines`` is null. A day begins up
    to ``offset_hours`` before midnight UTC somewhere, so only earlier lines are late.
    """
    parsed = _parsed(lines, ("time",)).select(*LINE_KEY, F.when(F.col("matched"), AL.request_time(F.col("time"))).alias("ts"))
    digits = F.regexp_extract("log_file", r"^access-([0-9]{8})\.log\z", 1)
    day = F.unix_date(F.try_to_timestamp(digits, F.lit("yyyyMMdd")).cast("date")).cast("bigint")
    begins = day * 86400 - offset_hours * 3600
    counted = parsed.distinct().groupBy("server", "log_file").agg(
        F.count("ts").alias("dated_lines"), F.count_if(F.unix_seconds("ts") < begins).alias("late")
    )
    return counted.select("server", "log_file", "dated_lines", F.when(day.isNotNull(), F.col("late")).alias("late_lines"))
