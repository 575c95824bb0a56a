"""Reading the raw source tables from a folder of Parquet files."""

from __future__ import annotations

import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.sources.store import TableStore

log = logging.getLogger(__name__)


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw table, read lazily; filters and projections reach the Parquet scan."""
    return spark.read.parquet(source_path(source_dir, name))


def try_read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame | None:
    """The raw table, or None with a warning when it cannot be found."""
    try:
        return read_source(spark, source_dir, name)
    except AnalysisException as exc:
        log.warning("source %s not found under %s: %s", name, source_dir, exc.getMessage())
        return None


class Sources:
    """Lazy access to the raw tables under one folder, read at most once per name."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._cache: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_source(self.spark, self.source_dir, name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame | None:
        if name not in self._cache:
            df = try_read_source(self.spark, self.source_dir, name)
            if df is None:
                return None
            self._cache[name] = df
        return self._cache[name]

    @property
    def clickstream(self) -> DataFrame:
        return self[schemas.CLICKSTREAM]


class LandedSources(Sources):
    """The raw tables as they were last loaded into a store."""

    def __init__(self, store: TableStore):
        super().__init__(store.spark, store.root)
        self.store = store

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.store.read(name)
        return self._cache[name]

    def get(self, name: str) -> DataFrame | None:
        return self[name] if self.store.latest(name) else None
