"""The general time normaliser: layouts, anchors and zones."""

import datetime as dt

from pyspark.sql import functions as F

from lograft.operators.formats import normalize_time


def test_layouts_and_anchor_rules(spark):
    anchor = dt.datetime(2025, 1, 3, 12, 0)
    rows = [
        ("syslog", "Dec 31 23:59:59", anchor, dt.datetime(2024, 12, 31, 23, 59, 59)),
        ("syslog", "Feb 29 10:00:00", anchor, None),
        ("day_time_offset", "31 23:00:00+01:00", anchor, dt.datetime(2024, 12, 31, 22, 0)),
        ("access", "03/Feb/2025:06:06:12 +0600", anchor, dt.datetime(2025, 2, 3, 0, 6, 12)),
        ("iso8601_app", "2025-2-3T9:05Z", anchor, dt.datetime(2025, 2, 3, 9, 5)),
        ("iso8601_app", "2025-02-03T10:15:60Z", anchor, dt.datetime(2025, 2, 3, 10, 16)),
        ("iso8601_app", "2025-02-03T10:15:60.5Z", anchor, None),
        ("iso8601_app", "2025-02-03T10:15:51,123456789+23:00", anchor, None),
        ("iso8601", "2025-02-03T10:15:51.000Z", anchor, dt.datetime(2025, 2, 3, 10, 15, 51)),
    ]
    for layout, text, a, exp in rows:
        df = spark.createDataFrame([(text, a)], "t string, a timestamp")
        got = normalize_time(df, "t", layout, anchor="a").select(F.unix_micros("event_time").alias("m")).first().m
        want = None if exp is None else int(exp.replace(tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
        assert got == want, (layout, text)


def test_zone_for_zoneless_layouts(spark):
    df = spark.createDataFrame([("Feb  3 10:00:00", dt.datetime(2025, 2, 3))], "t string, a timestamp")
    got = normalize_time(df, "t", "syslog", anchor="a", zone="Europe/Paris").select(F.unix_micros("event_time")).first()[0]
    assert got == int(dt.datetime(2025, 2, 3, 9, 0, tzinfo=dt.timezone.utc).timestamp() * 1_000_000)
