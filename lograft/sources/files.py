"""Log files as records: one record per line, keeping the file it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.sources.topics import read_lines


def ingest_lines(spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each line of the log files under ``path`` as a record without position.

    Streams pick up files added later, each read once (the checkpoint
    remembers which), so point them at closed, rotated files.
    """
    return read_lines(spark, path, streaming, max_files_per_trigger)


def ordered_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of closed log files with their place: ``file_path, file_time, part, place, line``.

    ``part`` is where the piece of the file that one task reads begins, and
    ``place`` grows along it.  ``file_time`` is when the file was last written.
    """
    about = F.col("_metadata")
    return spark.read.text(path).select(
        about["file_path"].alias("file_path"),
        about["file_modification_time"].alias("file_time"),
        about["file_block_start"].alias("part"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
    )


def access_lines_as_records(access: DataFrame) -> DataFrame:
    """An ``access_files`` table (path, close time, line) as records."""
    return access.select(
        "file_path",
        F.col("line").cast("binary").alias("value"),
        F.lit(None).cast("int").alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
    )
