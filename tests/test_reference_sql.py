"""Jobs that DuckDB can state exactly, compared with their reference SQL."""

import datetime as dt
import math
import os

import duckdb
import pytest

from lograft.plans import access, devices, records
from lograft.plans.oracles import reference_sql

JOBS = {
    **{n: getattr(records, n) for n in (
        "offset_progress", "duplicate_deliveries", "dedup_records", "partition_balance",
        "topic_throughput_minute", "record_size_stats", "offset_gaps", "replay_from_timestamp",
        "payload_quality_report", "producer_retries", "hot_keys", "host_activity_hourly")},
    "device_table_history": devices.device_table_history,
    "device_change_rejects": devices.device_change_rejects,
    "parse_access_log": access.parse_access_log,
    "silent_devices": devices.silent_devices,
    "top_paths_daily": access.top_paths_daily,
    "access_sessions": access.access_sessions,
    "compact_device_changelog": devices.compact_device_changelog,
    "device_table_build": devices.device_table_build,
    "ingest_access_files": access.ingest_access_files,
    "access_client_error_rate": access.access_client_error_rate,
    "access_status_hourly": access.access_status_hourly,
}
TABLES = ("log_records", "device_changes", "access_files")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_key(t):
    return tuple((v is None, str(v)) for v in t)


def run_duckdb(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def test_every_reference_has_a_job():
    assert set(reference_sql()) == set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_job_matches_reference(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    df = JOBS[name](spark, folder)
    got = [tuple(norm(v) for v in r) for r in df.collect()]
    exp = run_duckdb(folder, reference_sql()[name])
    assert len(got) == len(exp)
    assert sorted(got, key=rows_key) == sorted(exp, key=rows_key)
