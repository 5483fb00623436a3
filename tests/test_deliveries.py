"""Runs of days on which a source delivered nothing."""

import datetime

from tidewater.operators.deliveries import delivery_gaps


def test_gaps_lie_between_a_sources_first_day_and_the_feeds_last(spark):
    october = [(f, s, datetime.date(2026, 10, d) if d else None) for f, s, d in (
        ("a", "x", 1), ("a", "x", 1), ("a", "x", 2), ("a", "x", 5), ("a", "y", 3), ("a", "y", 7), ("a", "z", 7), ("a", "n", None), ("b", "x", 9)
    )]
    got = delivery_gaps(spark.createDataFrame(october, "feed string, source string, day date")).collect()
    assert sorted((r["source"], r["first_day"].day, r["last_day"].day, r["days"]) for r in got) == [("x", 3, 4, 2), ("x", 6, 7, 2), ("y", 4, 6, 3)]
    assert {r["feed"] for r in got} == {"a"}
