"""Spark session construction and the shared work folder.

Jobs that store tables, cut lineage or keep streaming progress need a folder
that every executor can reach. On a cluster that folder is the one named by
``spark.checkpoint.dir``; the library only reads it. A local session without
that setting (tests, a laptop) gets a fresh private folder instead.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tableside",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the library's jobs.

    ``master`` is left to the launcher when None (spark-submit sets it).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for stored tables, stream progress and checkpoints.

    It is ``<spark.checkpoint.dir>/tableside``, read from the session, so a
    restarted application finds the tables and stream checkpoints of the
    previous one. Only a local session without that setting gets a private
    temporary folder, which is then also set as the checkpoint folder; a
    cluster session without it is a configuration error, since a
    machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return f"{configured.rstrip('/')}/tableside"
    current = sc.getCheckpointDir()
    if current:
        return f"{current.rstrip('/')}/tableside"
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tableside-"))
    return f"{sc.getCheckpointDir().rstrip('/')}/tableside"
