"""Session helpers: the shared scratch folder and a session for local runs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def scratch_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs cut long lineages and write intermediate tables there.  The folder
    is ``spark.checkpoint.dir`` (or the one already given to the
    SparkContext).  A session on the local master that names none gets a
    fresh local folder.  On a cluster a local folder would be a different
    disk on every machine, so a missing setting is an error there.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not path:
        if not is_single_process(sc.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="lograft-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def is_single_process(master: str) -> bool:
    """True for masters that run driver and tasks in one process."""
    return master == "local" or master.startswith("local[")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet to the shared scratch folder and read back.

    Later steps then read columns of the written table instead of computing
    it again, and a lost executor costs at most the steps since the write.
    """
    path = f"{scratch_dir(df.sparkSession).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def local_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "lograft") -> SparkSession:
    """A local session for tests and single-machine runs, with the UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
