"""Log records that can leave the house: addresses become consistent stand-ins."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lograft.functions.addresses import with_stand_ins
from lograft.sources import tables


def pseudonymise(records: DataFrame, secret: str) -> DataFrame:
    """Replace every IPv4 address in ``key`` and ``value``, so that counts and joins on addresses still work.

    ``secret`` alone decides the stand-ins; whoever has it can undo them.  It
    travels as a row of data, because the text of a query ends up in
    ``explain()`` and in event logs.
    """
    own = records.sparkSession.createDataFrame([(secret,)], "_secret string")
    hidden = {c: with_stand_ins(F.col(c), F.col("_secret")).alias(c) for c in ("key", "value")}
    return records.join(F.broadcast(own)).select(*[hidden.get(c, F.col(c)) for c in records.columns])


def pseudonymise_addresses(spark: SparkSession, folder: str, secret: str | None = None) -> DataFrame:
    """Shareable log records and device changes; without a ``secret``, one is drawn that nobody keeps."""
    records = tables.log_records(spark, folder).unionByName(tables.device_changes(spark, folder)).distinct()
    return pseudonymise(records, secret or secrets.token_hex(32))


def write_pseudonymised(spark: SparkSession, folder: str, path: str, secret: str) -> None:
    """Write the shareable records to a new folder of records, one subfolder a topic."""
    pseudonymise_addresses(spark, folder, secret).write.partitionBy("topic").parquet(path)
