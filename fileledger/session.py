"""A Spark session configured for the ledger jobs.

The jobs rely on Spark's own planning: broadcast joins behind the size check
``spark.sql.autoBroadcastJoinThreshold`` (sort-merge beyond it), adaptive
execution to coalesce small shuffle partitions, switch joins to broadcast
when a side turns out small at run time and split skewed partitions (a hot
organisation or login name), and ``timestamp_ntz`` columns read as UTC. This
helper sets those options; on a cluster pass the master, a shuffle partition
count sized to the data (about 128 MB per partition) and a shared checkpoint
folder.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def ledger_session(app_name: str = "fileledger", master: str | None = None,
                   shuffle_partitions: int | None = None, checkpoint_dir: str | None = None,
                   **conf: str) -> SparkSession:
    """Gets or creates a session with the ledger defaults plus ``conf``.

    ``checkpoint_dir`` is only applied when the session has none, so a
    cluster-wide ``spark.checkpoint.dir`` always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def case_sensitive(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that tells names apart by letter case.

    Spark stores a result with columns such as ``email`` and ``Email`` only from such a
    session. ``spark`` itself stays as it is.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    return session


def shared_folder(spark: SparkSession) -> str:
    """A folder that the driver and all executors can reach.

    This is the session's checkpoint folder; where none is set, a folder in the
    warehouse, which every executor shares as well, becomes it.
    """
    context = spark.sparkContext
    base = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        context.setCheckpointDir(base)
    return base.rstrip("/")
