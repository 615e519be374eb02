"""Exactly-once micro-batch output for streaming jobs.

Structured Streaming keeps source offsets and operator state in the query's
checkpoint folder. Each micro-batch's output is written through
``foreachBatch`` as a new part of a stored table and recorded, with its epoch
id, in the table's commit log. A micro-batch
replayed after a restart finds its epoch already committed and writes
nothing, so rows are neither lost nor repeated.

Readers combine the committed epochs: append-style outputs take every row;
update-style outputs keep, per key, the row of the latest epoch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableside.session import work_dir
from tableside.sources.store import TableStore
from tableside.sources.tables import ddl

FILES_PER_TRIGGER = 500
# Layout version of stream folders; a changed query gets fresh checkpoints
# instead of resuming from state it cannot read.
STREAM_LAYOUT = "v4"
ROWS = "rows"
# Micro-batches after which their small files are merged.
PARTS_BEFORE_COMPACTION = 100


class Changelog:
    """Stored micro-batches of one streaming job under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark = spark
        self.schema = schema
        self.store = TableStore(spark, root)

    def write_epoch(self, df: DataFrame, epoch: int) -> None:
        """``foreachBatch`` handler: store one micro-batch unless already committed."""
        if str(epoch) not in self.store.merged_batches(ROWS):
            self.store.append(ROWS, df.withColumn("_epoch", F.lit(epoch).cast("bigint")), [str(epoch)])

    def read_all(self) -> DataFrame:
        """Every row of every committed epoch; none before the first one."""
        rows = self.store.read(ROWS)
        if rows is None:
            return self.spark.createDataFrame([], self.schema).withColumn("_epoch", F.lit(0).cast("bigint"))
        return rows

    def read_latest(self, keys: list[str]) -> DataFrame:
        """Per key, the row written by the latest epoch (for update-mode outputs)."""
        rows = self.read_all()
        latest = F.max("_epoch").over(Window.partitionBy(*keys))
        return rows.withColumn("_last", latest).filter(F.col("_epoch") == F.col("_last")).drop(
            "_last")

    def compact(self, least_parts: int = PARTS_BEFORE_COMPACTION) -> None:
        """Merge the files of many micro-batches, and those of their log, into few."""
        if len(self.store.parts(ROWS)) >= least_parts:
            self.store.compact(ROWS)
            self.store.compact_log()


def stream_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """Checkpoint and changelog folder of ``job`` over ``data_dir``.

    Stable for the same job and input folder, so a rerun resumes where the
    previous run stopped.
    """
    digest = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/streams/{STREAM_LAYOUT}/{job}/{digest}"


def _arriving(data_dir: str, name: str) -> str:
    """Where a raw table arrives: ``<name>.parquet``, and parts named ``<name>-<part>.parquet``."""
    return f"{data_dir}/{{{name},{name}-*}}.parquet"


def read_stream(spark: SparkSession, data_dir: str, name: str,
                files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """Stream the raw table ``name`` from ``data_dir`` in file arrival order.

    The table may be one file, several, or a folder of part files. A backlog
    is taken in micro-batches of at most ``files_per_trigger`` files.
    """
    return (spark.readStream.schema(ddl(name)).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(_arriving(data_dir, name)))


def read_arrived(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of every file of ``name`` that the stream reads."""
    return spark.read.schema(ddl(name)).parquet(_arriving(data_dir, name))


def run_batches(stream: DataFrame, folder: str, output_mode: str,
                handle: Callable[[DataFrame, int], None]) -> None:
    """Pass all available input of ``stream`` to ``handle`` in micro-batches."""
    query = (stream.writeStream.outputMode(output_mode)
             .foreachBatch(handle)
             .option("checkpointLocation", f"{folder}/checkpoint")
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def run_to_changelog(stream: DataFrame, folder: str, output_mode: str) -> Changelog:
    """Run ``stream`` over all available input and store its micro-batches."""
    log = Changelog(stream.sparkSession, f"{folder}/out", stream.schema)
    run_batches(stream, folder, output_mode, log.write_epoch)
    log.compact()
    return log
