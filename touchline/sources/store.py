"""Versioned Parquet tables under one shared root, published only when complete.

A table version is written to a fresh folder and becomes visible only when
a commit record naming that folder is appended to the root's log (kept in
one folder per table, so a lookup reads only that table's records). Readers
resolve a table through the log, so a write that was stopped part way is
never read, a re-run never mixes rows with an earlier attempt, and nothing
is overwritten in place: replacing a table means committing a newer version.
Older versions stay until ``delete_older`` is called. Folders of stopped attempts stay unreferenced.

The root must be a folder every executor can reach. ``shared_root`` takes
it from the session: ``touchline.warehouse.dir`` if set, else a subfolder of
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

LOG_SCHEMA = ("table_name string, layer string, version string, path string, "
              "row_count bigint, committed_at bigint, table_schema string")


def shared_root(spark: SparkSession, name: str = "touchline-warehouse") -> str:
    """The warehouse root named by the session's configuration."""
    root = spark.conf.get("touchline.warehouse.dir", None)
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set touchline.warehouse.dir or spark.checkpoint.dir to a folder all executors share")
    return f"{base.rstrip('/')}/{name}"


def new_version() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


@dataclass(frozen=True)
class Published:
    table_name: str
    layer: str
    version: str
    path: str
    row_count: int
    table_schema: str


def read_table(spark: SparkSession, record: Published) -> DataFrame:
    """A published table with the columns it was written with, even if it has no rows and so no files."""
    schema = StructType.fromJson(json.loads(record.table_schema))
    return spark.read.schema(schema).parquet(record.path).select(*schema.names)


class TableStore:
    """Publish and read versioned tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_log"
        self._written: set[str] = set()  # version folders that this object made

    def _log(self, table_name: str | None) -> DataFrame | None:
        path = f"{self.log_path}/{table_name}" if table_name else self.log_path
        try:
            return self.spark.read.schema(LOG_SCHEMA).option("recursiveFileLookup", True).parquet(path)
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def committed(self, table_name: str | None = None, version: str | None = None, where: Column | None = None,
                  limit: int | None = None) -> list[Published]:
        """Commit records, newest first (a few rows of metadata, never table data).

        ``where`` and ``limit`` keep a lookup in a long history small.
        """
        log = self._log(table_name)
        if log is None:
            return []
        if version is not None:
            log = log.where(F.col("version") == version)
        if where is not None:
            log = log.where(where)
        log = log.orderBy(F.col("committed_at").desc())
        rows = (log.limit(limit) if limit else log).collect()
        return [Published(r.table_name, r.layer, r.version, r.path, r.row_count, r.table_schema) for r in rows]

    def latest(self, table_name: str, version: str | None = None) -> Published | None:
        records = self.committed(table_name, version, limit=1)
        return records[0] if records else None

    def publish(self, df: DataFrame, table_name: str, layer: str, version: str | None = None,
                reuse: bool = False, partition_by: list[str] | None = None) -> Published:
        """Write ``df`` as a new version of ``table_name`` and commit it.

        With ``reuse`` and a version already committed under the same
        ``version`` name, nothing is written and that commit is returned: a
        restarted run resumes without writing a table twice. ``partition_by``
        lays the files out in folders by those columns so that readers
        filtering on them skip the other folders. Each commit record has a
        folder of its own, so jobs that commit at once don't disturb each other.
        """
        version = version or new_version()
        if reuse:
            done = self.latest(table_name, version)
            if done is not None:
                return done
        path = f"{self.root}/{layer}/{table_name}/{version}-{uuid.uuid4().hex[:8]}"
        seen = Observation(f"rows_{table_name}_{uuid.uuid4().hex[:6]}")
        writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._written.add(path)
        rows = int(seen.get["rows"])
        record = Published(table_name, layer, version, path, rows, df.schema.json())
        self.spark.createDataFrame(
            [(table_name, layer, version, path, rows, time.time_ns(), record.table_schema)], LOG_SCHEMA
        ).coalesce(1).write.parquet(f"{self.log_path}/{table_name}/{uuid.uuid4().hex}")
        return record

    def read(self, table_name: str, version: str | None = None) -> DataFrame:
        """The newest committed version of a table (optionally of a named version)."""
        record = self.latest(table_name, version)
        if record is None:
            raise KeyError(f"no committed version of {table_name}")
        return read_table(self.spark, record)

    def delete_older(self, table_name: str) -> list[str]:
        """Delete the files of all versions of a table but the newest, if this object wrote them.

        Returns the folders of older versions that it didn't write and so leaves alone. A version whose files are gone
        can't be read by its name any more.
        """
        newest, *older = self.committed(table_name)
        left_over = []
        for path in {record.path for record in older} - {newest.path}:
            folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
            if path in self._written:
                files.delete(folder, True)
                self._written.discard(path)
            elif files.exists(folder):
                left_over.append(path)
        return sorted(left_over)

    def read_parts(self, table_name: str, prefix: str = "") -> DataFrame | None:
        """All committed parts of an append-only table: the newest commit of every version.

        Used where each version is one batch (an arrival or a micro-batch),
        so the table is the union of its batches, each counted once.
        """
        latest: dict[str, Published] = {}
        for rec in self.committed(table_name, where=F.col("version").startswith(prefix)):
            if rec.version not in latest:
                latest[rec.version] = rec
        if not latest:
            return None
        return self.spark.read.parquet(*[rec.path for rec in latest.values()])

    def register_tables(self) -> list[str]:
        """Make the newest version of every table readable in SQL as ``layer.table``; returns those names.

        Call it again after a build to point the same names at the new versions.
        """
        newest: dict[str, Published] = {}
        for record in self.committed():
            newest.setdefault(f"{record.layer}.{record.table_name}", record)
        for record in newest.values():
            self.register(record, record.layer)
        return sorted(newest)

    def register(self, record: Published, schema_name: str) -> None:
        """Make a published table readable in SQL as ``schema_name.table_name``.

        A name that is there already is pointed at the new version in one step, so queries always find it;
        only if the columns changed is the catalog's entry made anew. Files stay the store's own.
        """
        name = f"`{schema_name}`.`{record.table_name}`"
        schema = StructType.fromJson(json.loads(record.table_schema))
        self.create_schema(schema_name)
        if self.spark.catalog.tableExists(name):
            known = self.spark.table(name).schema
            if sorted((field.name, field.dataType.json()) for field in known) == sorted((field.name, field.dataType.json()) for field in schema):
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{record.path}'")
                self.spark.catalog.refreshTable(name)
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.catalog.createTable(name, path=record.path, source="parquet", schema=schema)

    def create_schema(self, schema_name: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema_name}` LOCATION '{self.root}/_schemas/{schema_name}'")
