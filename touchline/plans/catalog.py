"""Fixed SQL names for everything that is loaded and built.

Analysts and dashboards read ``schema.table`` and need not know where the newest version of a table lies. Raw tables,
dimensions, facts and marts are named as stored. The staging tables are views over the raw ones, with the same cleaning
as the build's, so they take no space and always show the latest load. Columns by which a table's files are laid out in folders come last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.staging import CLEANINGS
from touchline.plans.build import DIMENSION, FACT, MART, TABLES
from touchline.sources.store import TableStore

RAW, STAGING = "raw", "staging"
SCHEMAS = {DIMENSION: "dimensions", FACT: "facts", MART: "marts"}

#: Schema and table of every stored table that gets a name.
STORED = [*((RAW, name) for name in schemas.ALL_SOURCES), *((SCHEMAS[layer], name) for name, layer in TABLES)]


def refresh_names(store: TableStore) -> list[str]:
    """Point every name at the newest version of its table and return the names.

    Call it after each load or build. Tables that were never written get no name, nor do views over them.
    """
    named = []
    for schema, table in STORED:
        record = store.latest(table)
        if record is not None:
            store.register(record, schema)
            named.append(f"{schema}.{table}")
    store.create_schema(STAGING)
    for view, cleaning in CLEANINGS.items():
        raw = f"{RAW}.{cleaning.source}"
        if raw in named:
            query = cleaning.sql(raw, store.spark.table(raw).schema)
            store.spark.sql(f"CREATE OR REPLACE VIEW {STAGING}.{view} AS {query}")
            named.append(f"{STAGING}.{view}")
    return named


def list_names(spark: SparkSession) -> DataFrame:
    """What SQL finds under each name: ``schema_name``, ``table_name``, ``kind`` (view or table), ``row_count``, ``column_count``."""
    found = None
    for schema, table in [*STORED, *((STAGING, view) for view in CLEANINGS)]:
        name = f"{schema}.{table}"
        if not spark.catalog.tableExists(name):
            continue
        kind = "view" if spark.catalog.getTable(name).tableType == "VIEW" else "table"
        counted = spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(schema).alias("schema_name"), F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), "row_count",
            F.lit(len(spark.table(name).columns)).alias("column_count"))
        found = counted if found is None else found.union(counted)
    if found is None:
        return spark.createDataFrame([], "schema_name string, table_name string, kind string, row_count bigint, column_count int")
    return found
