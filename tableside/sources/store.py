"""Parquet tables in shared storage with an append-only commit log.

A table's current state is one or more data folders ("parts"). Replacing a table
starts over with one new part; appending adds a part and leaves all others as they
are. Each write goes to a new folder, and once its files are complete, rows in the
log make it current. A job that stops half-way so leaves the previous state. Nothing is
ever deleted: readers keep the files they started with, and pruning old ones
is a retention decision left to the operator.

Appends leave many small parts and log files. ``compact`` merges the parts of a table
and ``compact_log`` the log; both only add files, so they can stop at any moment.
A store has one writer at a time and any number of readers.

Current tables are also registered in a catalog namespace, so that SQL users
can query them by name.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession

from tableside.session import work_dir

LOG = "_commits"
GENERATION = "log-"
REBUILT = "_rebuilt"
LOG_SCHEMA = "table_name string, path string, stamp string, batch string, adds boolean"
FILE_BYTES = 128 << 20


def new_stamp() -> str:
    """A version stamp that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def list_files(spark: SparkSession, *paths: str) -> list[Row]:
    """``path``, ``modificationTime`` and ``length`` of the files below ``paths``; their contents are not read."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(list(paths))
            .select("path", "modificationTime", "length").collect())


class TableStore:
    """Tables of one namespace under ``root``; without a ``namespace`` they stay out of the catalog."""

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace

    @classmethod
    def in_work_dir(cls, spark: SparkSession, namespace: str) -> "TableStore":
        """A store in the session's shared work folder (``spark.checkpoint.dir``)."""
        return cls(spark, f"{work_dir(spark)}/tables/{namespace}", namespace)

    def _log_folder(self) -> str | None:
        """Folder of the newest generation of the log; None before the first commit."""
        log = f"{self.root}/{LOG}"
        try:
            files = self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True).parquet(log).inputFiles()
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return None
            raise
        folders = {file.rsplit("/", 2)[1] for file in files}
        newest = max((name for name in folders if name.startswith(GENERATION)), default=None)
        return f"{log}/{newest}" if newest else log

    def _entries(self, name: str | None = None) -> list[Row]:
        """Log rows in the order of their commits: one per write and merged batch."""
        folder = self._log_folder()
        if folder is None:
            return []
        rows = self.spark.read.schema(LOG_SCHEMA).parquet(folder).collect()
        return sorted((row for row in rows if name in (None, row.table_name)), key=lambda row: row.stamp)

    def _commit(self, entries: list[tuple]) -> None:
        (self.spark.createDataFrame(entries, LOG_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self._log_folder() or f"{self.root}/{LOG}"))

    def parts(self, name: str) -> list[str]:
        """Folders that make up the current state of ``name``."""
        return [entry.path for entry in self._current(self._entries(name))]

    @staticmethod
    def _current(entries: Iterable[Row]) -> list[Row]:
        current: dict[str, Row] = {}
        for entry in entries:
            if entry.path and entry.path not in current:
                current = {**(current if entry.adds else {}), entry.path: entry}
        return list(current.values())

    def merged_batches(self, name: str) -> set[str]:
        """Ids of the batches in ``name`` since it was last built from nothing."""
        return self._merged(self._entries(name))

    @staticmethod
    def _merged(entries: list[Row]) -> set[str]:
        start = max((entry.stamp for entry in entries if entry.batch == REBUILT), default="")
        return {entry.batch for entry in entries if entry.stamp >= start and entry.batch} - {REBUILT}

    def read(self, name: str) -> DataFrame | None:
        """All rows of ``name``, None before its first write."""
        parts = self.parts(name)
        return self.spark.read.parquet(*parts) if parts else None

    def _write_part(self, name: str, df: DataFrame) -> tuple[str, str]:
        stamp = new_stamp()
        path = f"{self.root}/{name}/v={stamp}"
        df.write.mode("errorifexists").parquet(path)
        return path, stamp

    def write(self, name: str, df: DataFrame, batches: list[str] | None = None) -> DataFrame:
        """Replace ``name`` by ``df`` and return the stored rows.

        ``batches`` records which input batches the new state includes.
        """
        path, stamp = self._write_part(name, df)
        self._commit([(name, path, stamp, batch, False) for batch in batches or [None]])
        self._register(name, [path])
        return self.spark.read.parquet(path)

    def write_together(self, tables: dict[str, DataFrame],
                       check: Callable[[dict[str, DataFrame]], None] = lambda stored: None,
                       batch: str | None = None) -> dict[str, DataFrame]:
        """Replace several tables in one commit, so that readers never see new and old ones side by side.

        ``check`` gets the written tables before that; if it raises, the earlier ones stay current.
        ``batch`` records the latest input batch that the new state includes.
        """
        written = {name: self._write_part(name, df) for name, df in tables.items()}
        stored = {name: self.spark.read.parquet(path) for name, (path, _) in written.items()}
        check(stored)
        self._commit([(name, path, stamp, batch, False) for name, (path, stamp) in written.items()])
        for name, (path, _) in written.items():
            self._register(name, [path])
        return stored

    def append(self, name: str, df: DataFrame, batches: list[str], register: bool = True) -> None:
        """Add ``df`` to ``name`` as a part of its own; all stored files stay as they are."""
        path, stamp = self._write_part(name, df)
        self._commit([(name, path, stamp, batch, True) for batch in batches])
        if register:
            self._register(name, self.parts(name))

    def compact(self, name: str, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                register: bool = True) -> None:
        """Merge the parts of ``name`` into one with fewer files; ``combine`` reduces rows with the same key."""
        parts = self.parts(name)
        files = list_files(self.spark, *parts) if parts else []
        wanted = max(1, -(-sum(file.length for file in files) // FILE_BYTES))
        if len(parts) < 2 and len(files) <= wanted:
            return
        path, stamp = self._write_part(name, combine(self.spark.read.parquet(*parts)).coalesce(min(wanted, len(files))))
        self._commit([(name, path, stamp, None, False)])
        if register:
            self._register(name, [path])

    def compact_log(self) -> None:
        """Start a new generation of the log with one file that holds what still counts."""
        by_table: dict[str, list[Row]] = {}
        for entry in self._entries():
            by_table.setdefault(entry.table_name, []).append(entry)
        live = []
        for name, entries in by_table.items():
            current = self._current(entries)
            live += [(name, entry.path, entry.stamp, None, i > 0) for i, entry in enumerate(current)]
            live += [(name, None, current[-1].stamp, batch, True) for batch in sorted(self._merged(entries))]
        if live:
            (self.spark.createDataFrame(live, LOG_SCHEMA).coalesce(1)
             .write.parquet(f"{self.root}/{LOG}/{GENERATION}{new_stamp()}"))

    def _register(self, name: str, parts: list[str]) -> None:
        """Let the catalog name show the current parts: a table for one, a view over several."""
        if not self.namespace:
            return
        spark, table = self.spark, f"{self.namespace}.{name}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {self.namespace}")
        exists = spark.catalog.tableExists(table)
        is_view = exists and spark.catalog.getTable(table).tableType == "VIEW"
        if len(parts) == 1 and exists and not is_view and spark.table(table).schema == spark.read.parquet(parts[0]).schema:
            # Readers see the earlier version until this single change.
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{parts[0]}'")
            spark.catalog.refreshTable(table)
            return
        if exists and not (is_view and len(parts) > 1):
            # Dropping an external table leaves its files in place.
            spark.sql(f"DROP {'VIEW' if is_view else 'TABLE'} {table}")
        if len(parts) == 1:
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{parts[0]}'")
        else:
            folders = ",".join(part.rpartition("/")[2] for part in parts)
            spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM parquet.`{self.root}/{name}/{{{folders}}}`")
