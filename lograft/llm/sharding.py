"""Contiguous shards of nearly equal byte size, from global prefix sums."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lograft.session import stored


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every row into one of ``shards`` contiguous shards of equal bytes.

    Rows are ordered by the checksum of their text, then by id, so equal texts
    lie side by side.  That order is range-partitioned; the byte totals of the
    partitions (one row each) give every partition its global start, and a
    running sum within the partition gives every row its own.  A row goes to
    the shard in whose equal share of all bytes its middle lies, so a boundary
    is off by at most half a row.

    Returns ``doc_id, size, text_crc32, shard, slot``: ``size`` is the UTF-8
    length plus one, ``slot`` counts a shard's rows from 0 without gaps.  A
    NULL text counts as empty; repeated rows and NULL ids are placed like any
    other row; an empty table gives no rows.  A single order of 100 TB stays
    cheap: only ids, sizes and checksums are shuffled, never the texts.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = stored(rows.repartitionByRange(parts, "text_crc32", "doc_id").withColumn("part", F.spark_partition_id()))

    whole = Window.partitionBy()
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    totals = (
        ordered.groupBy("part")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.min(F.struct("text_crc32", "doc_id")).alias("first"))
        .select(
            "part",
            F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
            F.sum("bytes").over(whole).alias("all_bytes"),
        )
    )
    running = Window.partitionBy("part").orderBy("text_crc32", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = (
        ordered.withColumn("upto", F.sum("size").over(running))
        .withColumn("nth", F.row_number().over(running))
        .join(F.broadcast(totals), "part")  # one row per partition
        .withColumn("middle2", 2 * (F.col("bytes_before") + F.col("upto")) - F.col("size"))
        .withColumn("shard", F.expr(f"cast(middle2 * {shards} div (2 * all_bytes) as int)"))
        .withColumn("position", F.col("rows_before") + F.col("nth") - 1)
    )
    starts = placed.groupBy("shard").agg(F.min("position").alias("start"))
    return placed.join(F.broadcast(starts), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("start")).alias("slot")
    )
