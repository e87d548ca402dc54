"""Years of syslog lines from their order, on files made up for the test."""

import datetime as dt
import os

import pytest

from pyspark.sql import functions as F

from lograft.functions import layouts as L
from lograft.operators.undated import date_syslog_lines
from lograft.plans import common, syslog
from lograft.sources.files import ordered_lines


@pytest.mark.parametrize("part_bytes", ["300", "128m"])
def test_lines_of_files_that_span_new_year(spark, tmp_path, part_bytes):
    expected = {}

    def write(name, start, step_hours, n, closed):
        lines = []
        for i in range(n):
            at = start + dt.timedelta(hours=step_hours * i)
            if i % 10 == 7:  # a late line, and one without a time
                at -= dt.timedelta(days=3)
            timed = i % 10 != 4
            lines.append(f"{at:%b} {at.day:2d} {at:%H:%M:%S} host prog[1]: line {i}" if timed else "  continued")
            expected[name, i + 1] = at if timed else None
        (tmp_path / name).write_text("\n".join(lines) + "\n")
        os.utime(tmp_path / name, (closed.timestamp(),) * 2)

    utc = dt.timezone.utc
    write("two_turns.log", dt.datetime(2022, 11, 20, 5), 24 * 5, 100, dt.datetime(2024, 4, 2, tzinfo=utc))
    write("closed_later.log", dt.datetime(2023, 12, 30), 1, 40, dt.datetime(2024, 1, 2, tzinfo=utc))
    write("old_year.log", dt.datetime(2023, 12, 30), 1, 20, dt.datetime(2024, 1, 2, tzinfo=utc))
    (tmp_path / "empty.log").write_text("")
    (tmp_path / "no_times.log").write_text("x\n\ny\n")
    expected |= {("no_times.log", i): None for i in (1, 2, 3)}

    old = {c: spark.conf.get(c) for c in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "100")
    try:
        lines = ordered_lines(spark, str(tmp_path))
        assert (lines.select("file_path", "part").distinct().count() > 10) == (part_bytes == "300")
        got = date_syslog_lines(lines).collect()
    finally:
        for c, v in old.items():
            spark.conf.set(c, v)
    assert {(os.path.basename(r.file_path), r.line_number): r.event_time for r in got} == expected and len(got) == len(expected)


def test_order_gives_the_same_years_as_arrival_times(spark, folder):
    lines = common.topic_lines(spark, folder, "syslog")
    text = F.regexp_extract("line", f"^({L.SYSLOG_TIME})", 1)
    at = L.syslog_time_instant(text, "record_ts").alias("event_time")
    expected = lines.select("src_partition", "line", at)
    got = syslog.date_syslog_by_order(spark, folder, part=50)
    assert not got.isEmpty() and got.groupBy("src_partition", "line_number").count().where("count > 1").isEmpty()
    got = got.select(*expected.columns)
    assert got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()
