"""Streaming jobs on small folders of files written by the test."""

import os
import time


def drop(folder, name, text, mtime):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))


def test_customer_stream_survives_a_crash_after_writing_a_batch(spark, scratch):
    import datetime
    import json

    import pyarrow as pa
    import pyarrow.parquet as pq
    from pyspark.errors import StreamingQueryException

    from tidewater.streaming import customer_ingest

    src = scratch + "/src"
    os.makedirs(src)

    def land(name, day, lines, mtime):
        # Made-up customer export lines for the test.
        landed = datetime.datetime(2026, 10, day + 1, 2, tzinfo=datetime.timezone.utc)
        table = pa.table(
            {
                "export_file": [name] * len(lines),
                "line_no": list(range(1, len(lines) + 1)),
                "landed_at": pa.array([landed] * len(lines), pa.timestamp("us", tz="UTC")),
                "value": lines,
            }
        )
        pq.write_table(table, os.path.join(src, name))
        os.utime(os.path.join(src, name), (mtime, mtime))

    def rec(user, name):
        return json.dumps({"birthdate": "b", "accounts": "1", "address": "a", "name": name, "username": user, "email": "e"})

    now = time.time() - 1000
    land("customers-20261001-s0.json", 1, [rec("a", "a1"), rec("b", "b1"), "{broken"], now)
    land("customers-20261003-s0.json", 3, [rec("a", "a3")], now + 10)
    land("customers-20261002-s0.json", 2, [rec("a", "a2"), rec("c", "c2")], now + 20)
    land("customer_backup-20261009-s0.json", 9, [rec("a", "ignored")], now + 30)

    table, quarantine, ck = scratch + "/table", scratch + "/quarantine", scratch + "/ck"

    class CrashAfterBatch1(customer_ingest.UpsertWriter):
        def __call__(self, batch, batch_id):
            super().__call__(batch, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped after writing batch 1")

    query = (
        spark.readStream.schema(customer_ingest.EXPORT_LINE_SCHEMA)
        .option("pathGlobFilter", "customers-*.json")
        .option("maxFilesPerTrigger", 1)
        .parquet(src)
        .writeStream.foreachBatch(CrashAfterBatch1(table, quarantine))
        .option("checkpointLocation", ck)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        pass
    customer_ingest.start_customer_stream(spark, src, table, quarantine, ck, files_per_batch=1).awaitTermination()
    got = {r["username"]: (r["name"], str(r["export_date"])) for r in customer_ingest.read_keyed_customers(spark, table).collect()}
    assert got == {"a": ("a3", "2026-10-03"), "b": ("b1", "2026-10-01"), "c": ("c2", "2026-10-02")}
    assert spark.read.parquet(quarantine).count() == 1


def test_traffic_stream_counts_redelivered_lines_once(spark, scratch):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tidewater.streaming import log_traffic

    src = scratch + "/src"
    os.makedirs(src)
    # Made-up log lines for the test.
    line = '10.0.0.1 - "A" [01/Oct/2026:10:00:00 +0000] "GET / HTTP/1.1" 200 10 "-" "ua"'
    rows = {"server": ["s"] * 3, "log_file": ["access-20261001.log"] * 3, "line_no": [1, 2, 3], "value": [line, line, "junk"]}
    pq.write_table(pa.table(rows), os.path.join(src, "a.parquet"))
    pq.write_table(pa.table(rows), os.path.join(src, "b.parquet"))
    for horizon, rocks in ((None, False), ("7 days", True)):
        out, ck = scratch + f"/out{horizon}", scratch + f"/ck{horizon}"
        log_traffic.start_traffic_stream(spark, src, out, ck, files_per_batch=1, redelivery_horizon=horizon, rocksdb_state=rocks).awaitTermination()
        got = {(r["ip"], r["requests"], r["total_bytes"]) for r in log_traffic.read_traffic(spark, out).collect()}
        assert got == {("10.0.0.1", 2, 20), (None, 1, 0)}
    spark.conf.unset("spark.sql.streaming.stateStore.providerClass")
