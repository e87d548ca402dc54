"""The device table: a keyed table rebuilt from its changelog, and joins to it.

The changelog is a topic of records keyed by device address whose value is
a JSON object ``{"ipsource": ..., "familly": ...}``; a NULL value deletes the
key.  The latest change per key wins.

Aggregations here use ``max_by``, which Spark computes partially before the
shuffle, so a key with many changes costs one row per map task.  Joins to
the current table carry no hint: adaptive execution broadcasts it by its
measured size or splits a hot device in a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lograft.functions.layouts import add_once
from lograft.functions.text import decode_utf8, json_object
from lograft.functions.timeparts import MICROS_PER_HOUR
from lograft.operators.ordered import running
from lograft.session import stored

NULL_KEY, BAD_JSON, BAD_FAMILLY = "null_key", "bad_json", "bad_familly"


def classify_changes(changes: DataFrame) -> DataFrame:
    """Distinct changelog records with ``ipsource``, ``familly``, ``is_delete`` and ``reason``.

    ``reason`` is NULL for a change the table applies (a delete, or a JSON
    object whose ``familly`` is a JSON string) and otherwise says why the
    change is skipped: ``null_key``, ``bad_json`` or ``bad_familly``.
    """
    text = decode_utf8("value")
    d = add_once(changes.distinct(), _json=json_object(text))
    v = F.col("_json")
    fam = F.variant_get(v, "$.familly", "string")
    fam_is_string = F.coalesce(F.schema_of_variant(F.variant_get(v, "$.familly", "variant")) == "STRING", F.lit(False))
    reason = (
        F.when(F.col("key").isNull(), F.lit(NULL_KEY))
        .when(F.col("value").isNull(), F.lit(None).cast("string"))
        .when(v.isNull(), F.lit(BAD_JSON))
        .when(~fam_is_string, F.lit(BAD_FAMILLY))
    )
    return d.select(
        "key", "value", "topic", "partition", "offset", "timestamp",
        decode_utf8("key").alias("ipsource"),
        fam.alias("familly"),
        F.col("value").isNull().alias("is_delete"),
        reason.alias("reason"),
        text.alias("raw"),
    )


def accepted_changes(changes: DataFrame) -> DataFrame:
    return classify_changes(changes).where(F.col("reason").isNull())


def latest_table(changes: DataFrame) -> DataFrame:
    """Current device table: ``ipsource, familly, updated_at, src_offset``.

    Per key the accepted change with the highest offset wins; a key whose
    winner is a delete has no row.  Deletes are removed after aggregating,
    so a delete hides every earlier value.  The result does not depend on
    row order.
    """
    acc = accepted_changes(changes)
    last = acc.groupBy("ipsource").agg(
        F.max_by(
            F.struct("familly", "is_delete", F.col("timestamp").alias("updated_at"), F.col("offset").alias("src_offset")),
            F.struct("offset", "partition"),
        ).alias("w")
    )
    return last.where(~F.col("w.is_delete")).select(
        "ipsource", "w.familly", "w.updated_at", "w.src_offset"
    )


def table_history(changes: DataFrame) -> DataFrame:
    """Every accepted non-delete change as a validity interval.

    ``valid_to`` is the arrival of the key's next accepted change (update or
    delete), NULL for the current version.  The window is per device, and a
    device has only its own few changes.
    """
    return history_from_accepted(accepted_changes(changes))


def history_from_accepted(acc: DataFrame) -> DataFrame:
    """Validity intervals from accepted changes (``ipsource, familly, is_delete, timestamp, offset, partition``)."""
    w = Window.partitionBy("ipsource").orderBy("offset", "partition")
    return (
        acc.withColumn("valid_to", F.lead("timestamp").over(w))
        .where(~F.col("is_delete"))
        .select(
            "ipsource",
            F.col("offset").alias("src_offset"),
            "familly",
            F.col("timestamp").alias("valid_from"),
            "valid_to",
        )
    )


def compact(changes: DataFrame) -> DataFrame:
    """What a log-compacted topic keeps: the latest record of each key, as is.

    Keys compare as bytes; NULL keys are dropped; tombstones and unreadable
    values are kept unchanged.
    """
    d = changes.where(F.col("key").isNotNull())
    cols = [c for c in changes.columns]
    last = d.groupBy("key").agg(F.max_by(F.struct(*cols), F.struct("offset", "partition")).alias("r"))
    return last.select(*[F.col("r")[c].alias(c) for c in cols])


def rejected_changes(changes: DataFrame) -> DataFrame:
    """Changes the table skips, with the reason and the raw text."""
    c = classify_changes(changes)
    return c.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "raw")


def enrich(
    df: DataFrame,
    table: DataFrame,
    left_on: str = "device_ip",
    right_on: str = "ipsource",
    value: str = "familly",
    out: str = "device_type",
    missing: str | None = "?",
) -> DataFrame:
    """Left-join the device type onto ``df`` by exact address equality.

    Unknown devices keep their row, with ``missing`` as the type.  The join
    carries no hint: Spark broadcasts the table by its measured size.
    """
    t = table.select(F.col(right_on).alias("_dev_key"), F.col(value).alias("_dev_val"))
    joined = df.join(t, F.col(left_on) == F.col("_dev_key"), "left")
    filled = F.col("_dev_val") if missing is None else F.coalesce(F.col("_dev_val"), F.lit(missing))
    return joined.withColumn(out, filled).drop("_dev_key", "_dev_val")


AS_OF_HOURS = 1


def enrich_as_of(
    df: DataFrame,
    changes: DataFrame,
    time_col: str = "event_time",
    left_on: str = "device_ip",
    out: str = "device_type",
    missing: str = "?",
) -> DataFrame:
    """Label each row with the type its device had at ``time_col``, as :func:`accepted_changes` tell it.

    That is the change with the highest offset among those made until then, in
    whatever order their times are.  Rows without a time, and devices that
    were unknown or deleted then, get ``missing``.

    Rows and changes are merged into one stream in order of time, which carries
    the last change forward.  Each hour of a device is a stream of its own that
    opens with what was known before, so a busy device is many tasks.  ``df`` is
    written to the scratch folder first, because it is read twice: pass only
    the columns that are needed.
    """
    rows = stored(df.select(F.struct("*").alias("_row"), F.col(left_on).alias("_key"), F.unix_micros(time_col).alias("_at")))
    timed = F.col("_key").isNotNull() & F.col("_at").isNotNull()
    known = F.struct("offset", "partition", F.when(~F.col("is_delete"), F.col("familly")).alias("type"))
    made = changes.select(F.col("ipsource").alias("_key"), F.unix_micros("timestamp").alias("_at"), known.alias("_known"))
    stream = rows.where(timed).unionByName(made, allowMissingColumns=True).withColumn("_asks", F.col("_row").isNotNull())
    told = running(stream, ["_key"], "_at", "_asks", AS_OF_HOURS * MICROS_PER_HOUR, _known=F.max).where("_asks")
    both = told.select("_row", F.col("_known.type").alias("_type")).unionByName(rows.where(~timed).select("_row"), allowMissingColumns=True)
    return both.select("_row.*", F.coalesce("_type", F.lit(missing)).alias(out))
