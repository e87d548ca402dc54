"""A keyed table on files that is updated by its changes and never rewritten per batch.

Each micro-batch writes only the keys it changed.  Every :data:`HALF` batches
the changes so far are merged into a new base.  Readers take the newest base and
the changes after it.  Folders are used in turn, so their number stays bounded
however long the table lives, and a batch that runs again after a stop
overwrites what it wrote before.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HALF = 32
KEEP = 2 * HALF


def _slot(path: str, kind: str, slot: int) -> str:
    return f"{path.rstrip('/')}/{kind}/slot={slot}"


def _read(spark: SparkSession, path: str, kind: str) -> DataFrame | None:
    """Every row of a kind with its batch ``v``; None before the first write."""
    try:
        return spark.read.parquet(f"{path.rstrip('/')}/{kind}").drop("slot")
    except AnalysisException as e:
        if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def _last(rows: DataFrame, key: str, order: str) -> DataFrame:
    rest = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.max_by(F.struct(*rest), F.struct(order, "v")).alias("l")).select(key, "l.*")


def read_last_changes(spark: SparkSession, path: str, key: str, order: str, before: int | None = None) -> DataFrame | None:
    """The last change of every key by ``order``, deletions included; None before the first write.

    ``before`` leaves out that batch and later ones.
    """
    changes, base = _read(spark, path, "changes"), _read(spark, path, "base")
    if changes is None:
        return None
    earlier = F.lit(True) if before is None else F.col("v") < before
    rows = changes.where(earlier)
    if base is not None:
        newest = base.where(earlier).agg(F.max("v")).first()[0]
        if newest is not None:
            # The base has a row without a key, which tells its batch even if the table is empty.
            rows = rows.where(F.col("v") > newest).unionByName(base.where((F.col("v") == newest) & F.col(key).isNotNull()))
    return _last(rows, key, order).drop("v")


def write_changes(changes: DataFrame, path: str, batch: int, key: str, order: str) -> None:
    """Write the keys that a batch changed, and now and then a new base."""
    spark = changes.sparkSession
    _last(changes.withColumn("v", F.lit(batch).cast("long")), key, order).write.mode("overwrite").parquet(_slot(path, "changes", batch % KEEP))
    if batch % HALF == HALF - 1:
        table = read_last_changes(spark, path, key, order, batch + 1)
        mark = spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in table.schema])
        whole = table.unionByName(mark).withColumn("v", F.lit(batch).cast("long"))
        whole.write.mode("overwrite").parquet(_slot(path, "base", batch // HALF % 2))
