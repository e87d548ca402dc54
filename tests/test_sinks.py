"""Batch jobs that write records to topics write exactly what they compute."""

import os
import tempfile

from lograft.plans import devices, records


def same(got, exp):
    return got.count() > 0 and got.exceptAll(exp).isEmpty() and exp.exceptAll(got).isEmpty()


def test_replay_returns_records_to_their_partitions(spark, data_root):
    folder, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="lograft-sink-")
    records.write_replay(spark, folder, out)
    got = spark.read.parquet(out).select("topic", "partition", "src_offset", "key", "value")
    assert same(got, records.replay_from_timestamp(spark, folder).select("topic", "partition", "offset", "key", "value"))


def test_compacted_changelog_is_written_whole(spark, data_root):
    folder, out = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="lograft-sink-")
    devices.write_compacted_changelog(spark, folder, out, "devices")
    got = spark.read.parquet(out).where("topic = 'devices'").select("partition", "src_offset", "key", "value")
    assert same(got, devices.compact_device_changelog(spark, folder).select("partition", "offset", "key", "value"))
