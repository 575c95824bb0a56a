"""What a change of sources or code does to every table of a build, to judge it before the new tables replace the old ones."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from touchline.plans.build import TABLES
from touchline.sources.store import TableStore

REPORT = "table_name string, rows_old bigint, rows_new bigint, rows_unchanged bigint, rows_removed bigint, rows_added bigint"


def compare_builds(old: TableStore, new: TableStore, old_build: str | None = None, new_build: str | None = None) -> DataFrame:
    """One row per table: its rows in both builds, those found in both, and how many were removed and added.

    The builds may lie in one store or two; without a name, the newest counts. Rows are equal if all columns are, NULL to NULL, and
    repeated rows are matched one by one. The rows that differ are written to ``new`` as ``<table>_changes``, with the number of
    copies removed and added. Nothing in either build is changed.
    """
    report = []
    for name, _ in TABLES:
        changes, counts = _changes(old.read(name, old_build), new.read(name, new_build))
        new.publish(changes, f"{name}_changes", "comparison")
        before, after, same = (counts.get[key] or 0 for key in ("old", "new", "same"))
        report.append((name, before, after, same, before - same, after - same))
    return new.spark.createDataFrame(report, REPORT)


def _changes(old: DataFrame, new: DataFrame) -> tuple[DataFrame, Observation]:
    """Rows that differ; writing them also counts all rows, so both tables are read once."""
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = old.withColumns({"_old": one, "_new": none}).unionByName(new.withColumns({"_old": none, "_new": one}))
    counted = both.groupBy(*old.columns).agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
    seen = Observation(f"rows_{uuid.uuid4().hex}")
    same = F.least("_old", "_new")
    counted = counted.observe(seen, F.sum("_old").alias("old"), F.sum("_new").alias("new"), F.sum(same).alias("same"))
    return counted.where("_old != _new").select(
        *old.columns, (F.col("_old") - same).alias("copies_removed"), (F.col("_new") - same).alias("copies_added")), seen
