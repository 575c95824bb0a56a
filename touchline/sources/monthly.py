"""A stored table kept in months, so that a change rewrites only the months it touches.

The rows of a month lie in a folder of their own. A small published table lists the folder of each month, and a new list
takes the place of the old one in a single commit: readers see all of a change or nothing of it.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.sources.store import TableStore

#: Months are folders named by this column; rows without a date have a month of their own.
MONTH = "stored_month"
NO_MONTH = "none"


class MonthlyTable:
    """The table ``name`` of a store, kept in months of its date column ``date``."""

    def __init__(self, store: TableStore, name: str, date: str):
        self.store, self.name, self.date = store, name, date
        self.list_name = f"{name}_months"

    def months(self) -> dict[str, str]:
        """The folder of each stored month."""
        return {row.month: row.path for row in self.store.read(self.list_name).collect()}

    def read(self, months: list[str] | None = None) -> DataFrame:
        """The table, or some of its months."""
        listed = self.store.read(self.list_name).collect()
        schema = StructType.fromJson(json.loads(listed[0].table_schema))
        paths = [row.path for row in listed if row.path and (months is None or row.month in months)]
        spark = self.store.spark
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def replace(self, rows: DataFrame) -> None:
        """Store ``rows`` as the whole table."""
        self._commit({}, self._write(rows), rows.schema)

    def merge(self, changes: DataFrame, key: str) -> list[str]:
        """Let ``changes`` take the place of all stored rows with their keys, and add those with new keys.

        Returns the months that were written anew: those of the changes, and those that held rows of a changed key. The
        files of all other months stay as they are. Merging the same changes again gives the same rows.
        """
        changes = changes.checkpoint()
        keys = changes.select(key).distinct()
        folders = self.months()
        touched = self.read().select(key, self._month()).join(keys, key, "left_semi").select(MONTH).union(changes.select(self._month()))
        months = sorted(row[0] for row in touched.distinct().collect())
        if not months:
            return []
        kept = self.read(months).join(keys, key, "left_anti")
        written = self._write(kept.select(*changes.columns).union(changes))
        self._commit({month: path for month, path in folders.items() if month not in months and path}, written, changes.schema)
        return months

    def _month(self):
        return F.coalesce(F.date_format(self.date, "yyyy-MM"), F.lit(NO_MONTH)).alias(MONTH)

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows to new folders, one per month; a large month is spread over several tasks."""
        root = f"{self.store.root}/monthly/{self.name}/{uuid.uuid4().hex}"
        rows.withColumn(MONTH, self._month()).hint("rebalance", F.col(MONTH)).write.partitionBy(MONTH).parquet(root)
        written = self.store.spark.read.schema(f"{MONTH} string").parquet(root).distinct().collect()
        return {row[0]: f"{root}/{MONTH}={row[0]}" for row in written}

    def _commit(self, kept: dict[str, str], written: dict[str, str], schema: StructType) -> None:
        listed = [(month, path, schema.json()) for month, path in sorted({**kept, **written}.items())] or [(None, None, schema.json())]
        self.store.publish(self.store.spark.createDataFrame(listed, "month string, path string, table_schema string").coalesce(1),
                           self.list_name, "monthly")
