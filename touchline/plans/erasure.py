"""Erasing users who asked for it from the stored clickstream tables and everything built on them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import staging
from touchline.plans.build import build_warehouse
from touchline.sources.store import TableStore, new_version
from touchline.sources.tables import LandedSources

#: Stored tables that hold rows of single users, and the reports counted from them.
USER_TABLES = ["fact_touchpoints", "fact_conversions"]
REPORTS = ["attribution_last_click", "attribution_first_click", "attribution_linear", "attribution_time_decay",
           "attribution_position_based", "attribution_comparison", "campaign_cpa"]


@dataclass
class Erasure:
    """``report`` has a row per table: ``table_name``, ``rows_before`` and ``rows_after``.

    ``left_over`` lists folders of older versions that other runs wrote. The library deletes only what it wrote itself in the
    same run, so whoever owns the storage must delete these to complete the erasure.
    """

    report: DataFrame
    left_over: list[str]


def erase_users(store: TableStore, users: DataFrame) -> Erasure:
    """Remove the users in ``users`` (column ``user_id``, as text) from the stored clickstream and refresh its reports.

    The landed clickstream is written again without their rows; rows without a user stay. Touchpoints, conversions and
    reports are then built anew from it, and older versions of all ten tables are deleted. Repeating a request changes nothing.
    """
    spark = store.spark
    erased = users.where("user_id is not null").select("user_id").distinct()
    tables = [schemas.CLICKSTREAM, *USER_TABLES, *REPORTS]
    before = {name: store.latest(name).row_count for name in tables}
    raw = store.read(schemas.CLICKSTREAM)
    kept = raw.withColumn("_user", F.expr(staging.text_id(raw.schema, "uid"))).join(
        erased.withColumnRenamed("user_id", "_user"), "_user", "left_anti").select(*raw.columns)
    version = f"erased-{new_version()}"
    store.publish(kept, schemas.CLICKSTREAM, "raw", version=version)
    build_warehouse(spark, LandedSources(store), store, build_id=version, tables=tables[1:])
    left_over = [path for name in tables for path in store.delete_older(name)]
    rows = [(name, before[name], store.latest(name).row_count) for name in tables]
    return Erasure(spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint"), left_over)
