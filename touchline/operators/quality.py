"""Data quality: key assertions on the built tables, source checks, rejects and orphans.

Checks return DataFrames of findings rather than raising, so they can be
stored next to the tables they describe. Every count is a distributed
aggregate; only schemas (column names) are inspected on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.numeric import pct
from touchline.operators.staging import KEPT_ROWS

# (table, column) pairs declared unique and not NULL by the build.
UNIQUE_KEYS: list[tuple[str, str]] = [
    ("dim_date", "date_id"),
    ("dim_channel", "channel_id"),
    ("dim_channel", "channel_key"),
    ("fact_touchpoints", "touchpoint_id"),
    ("fact_conversions", "conversion_id"),
    ("fact_orders", "order_id"),
    ("fact_leads", "mql_id"),
    ("attribution_last_click", "campaign_id"),
    ("attribution_first_click", "campaign_id"),
    ("attribution_linear", "campaign_id"),
    ("attribution_time_decay", "campaign_id"),
    ("attribution_position_based", "campaign_id"),
    ("campaign_cpa", "campaign_id"),
    ("channel_funnel", "acquisition_channel"),
    ("channel_value", "acquisition_channel"),
]
# (table, column) pairs declared not NULL only.
NOT_NULL_ONLY: list[tuple[str, str]] = [
    ("fact_touchpoints", "user_id"),
    ("fact_touchpoints", "click_cost"),
    ("attribution_last_click", "attribution_model"),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Non-NULL values of ``col`` that occur more than once, with their counts."""
    return (
        df.where(F.col(col).isNotNull())
        .groupBy(col).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL."""
    return df.where(F.col(col).isNull())


def _key_checks(df: DataFrame, table: str, col: str) -> DataFrame:
    """'unique' and 'not_null' failures of one key column from a single grouped count.

    NULL forms its own group, so its count is the not-NULL failures, and the
    non-NULL groups counted more than once are the uniqueness failures.
    """
    per_value = df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    key = F.col(col)
    totals = per_value.agg(
        F.count_if(key.isNotNull() & (F.col("n") > 1)).alias("dups"),
        F.coalesce(F.sum(F.when(key.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("nulls"),
    )
    rows = [F.struct(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
                     F.lit(check).alias("check"), F.col(value).alias("failures"))
            for check, value in (("unique", "dups"), ("not_null", "nulls"))]
    return totals.select(F.inline(F.array(*rows)))


def quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """The build's 33 key assertions: failures and a pass flag per (table, column, check).

    'unique' counts distinct non-NULL values occurring more than once;
    'not_null' counts NULL rows. Both checks of a key column come from one
    grouped count; the not-NULL-only columns of a table share one scan.
    """
    frames = [_key_checks(tables[table], table, col) for table, col in UNIQUE_KEYS]
    only: dict[str, list[str]] = {}
    for table, col in NOT_NULL_ONLY:
        only.setdefault(table, []).append(col)
    for table, cols in only.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(cols)])
        rows = [F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                         F.lit("not_null").alias("check"), F.col(f"c{i}").alias("failures"))
                for i, c in enumerate(cols)]
        frames.append(counts.select(F.inline(F.array(*rows))))
    return _union(frames).withColumn("passed", F.col("failures") == 0)


def duplicate_key_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Every value repeated in a column the build declares unique, as text, with its count."""
    return _union([
        check_unique(tables[table], col).select(
            F.lit(table).alias("table_name"), F.lit(col).alias("column_name"),
            F.col(col).cast("string").alias("value"), "occurrences",
        )
        for table, col in UNIQUE_KEYS
    ])


def _has(df: DataFrame | None, name: str) -> bool:
    return df is not None and name.lower() in {c.lower() for c in df.columns}


def check_columns(spark: SparkSession, df: DataFrame, expected: list[tuple[str, str | None]]) -> DataFrame:
    """Each expected column marked OK or MISSING (names compared ignoring case), then extras as EXTRA.

    ``expected`` pairs each raw column name with the name it gets once
    cleaned (or None). Only the schema is read.
    """
    present = {c.lower() for c in df.columns}
    names = {raw.lower() for raw, _ in expected}
    rows = [(raw, staged, "OK" if raw.lower() in present else "MISSING") for raw, staged in expected]
    rows += [(c.lower(), None, "EXTRA") for c in df.columns if c.lower() not in names]
    return spark.createDataFrame(rows, "raw_column string, staged_column string, status string")


def column_check(spark: SparkSession, clickstream: DataFrame) -> DataFrame:
    """The clickstream's columns against the 22 raw columns staging expects."""
    return check_columns(spark, clickstream, schemas.CLICKSTREAM_COLUMNS)


def readiness_report(spark: SparkSession, sources: dict[str, DataFrame | None]) -> DataFrame:
    """Pre-build checks on source presence and the columns the build needs, with one verdict.

    Only names are inspected, never values; a check on a missing table fails.
    """
    click = sources.get(schemas.CLICKSTREAM)
    leads, deals = sources.get(schemas.LEADS), sources.get(schemas.DEALS)
    checks = [
        ("clickstream_found", click is not None),
        ("clickstream_columns", click is not None and all(_has(click, raw) for raw, _ in schemas.CLICKSTREAM_COLUMNS)),
    ]
    for name in (schemas.LEADS, schemas.DEALS, schemas.ORDERS, schemas.ITEMS, schemas.PAYMENTS):
        checks.append((f"table_{name}", sources.get(name) is not None))
    checks.append(("origin_column", _has(leads, "origin")))
    checks.append(("mql_id_columns", _has(leads, "mql_id") and _has(deals, "mql_id")))
    checks.append(("all_checks", all(ok for _, ok in checks)))
    return spark.createDataFrame(checks, "check_name string, passed boolean")


def source_inventory(spark: SparkSession, sources: dict[str, DataFrame | None]) -> DataFrame:
    """Per source: OK or MISSING, row count of the whole table and column count."""
    frames = []
    for name, df in sources.items():
        if df is None:
            frames.append(spark.createDataFrame(
                [(name, "MISSING", None, None)], "table_name string, status string, row_count bigint, column_count int"))
        else:
            frames.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), F.lit("OK").alias("status"), "row_count",
                F.lit(len(df.columns)).cast("int").alias("column_count"),
            ))
    return _union(frames)


def staging_rejects(raws: dict[str, DataFrame]) -> DataFrame:
    """Per source: raw rows staging drops for a NULL required key or time, and rows it keeps."""
    frames = []
    for name, rule in KEPT_ROWS.items():
        kept = F.coalesce(rule(), F.lit(False))
        frames.append(raws[name].agg(
            F.count_if(~kept).alias("rejected_rows"), F.count_if(kept).alias("kept_rows"),
        ).select(F.lit(name).alias("table_name"), "rejected_rows", "kept_rows"))
    return _union(frames)


# (label, child table, child key, parent table, parent key) of each foreign key.
RELATIONS = [
    ("closed_deals.mql_id -> mql_leads.mql_id", "closed_deals", "mql_id", "mql_leads", "mql_id"),
    ("order_payments.order_id -> shop_orders.order_id", "order_payments", "order_id", "shop_orders", "order_id"),
    ("order_items.order_id -> shop_orders.order_id", "order_items", "order_id", "shop_orders", "order_id"),
    ("closed_deals.seller_id -> sellers.seller_id", "closed_deals", "seller_id", "sellers", "seller_id"),
    ("order_items.seller_id -> sellers.seller_id", "order_items", "seller_id", "sellers", "seller_id"),
]


def orphans(child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows with a non-NULL key, those whose key has no parent row, and their distinct keys.

    Child rows are counted per key before the join, so a hot key (a seller
    with many items) is one row on the join's child side.
    """
    per_key = child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("k")).agg(
        F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_key).alias("k")).where(F.col("k").isNotNull()).distinct() \
        .withColumn("found", F.lit(True))
    joined = per_key.join(parents, "k", "left")
    missing = F.col("found").isNull()
    return joined.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("child_rows"),
        F.coalesce(F.sum(F.when(missing, F.col("rows"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
        F.count_if(missing).alias("orphan_keys"),
    )


def orphan_rows(raws: dict[str, DataFrame]) -> DataFrame:
    """Foreign keys of the raw sources compared exactly: child rows, orphan rows, orphan keys."""
    return _union([
        orphans(raws[child], ck, raws[parent], pk).select(F.lit(label).alias("relation"), "*")
        for label, child, ck, parent, pk in RELATIONS
    ])


def key_overlap(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                denominator: str = "rows", places: int = 1) -> DataFrame:
    """Distinct keys shared by two tables, a denominator and their match rate in percent.

    ``denominator="rows"`` divides by all left rows (NULL keys included);
    ``"distinct"`` by distinct non-NULL left keys. Keys meet in one grouped
    union rather than a join, so a hot key is pre-aggregated on each side.
    """
    if denominator not in ("rows", "distinct"):
        raise ValueError("denominator must be 'rows' or 'distinct'")
    tagged = left.select(F.col(left_key).alias("k"), F.lit(1).alias("l"), F.lit(0).alias("r")).unionByName(
        right.select(F.col(right_key).alias("k"), F.lit(0).alias("l"), F.lit(1).alias("r")))
    per_key = tagged.groupBy("k").agg(F.sum("l").alias("l"), F.sum("r").alias("r"))
    in_left = F.col("l") > 0
    shared = F.count_if(F.col("k").isNotNull() & in_left & (F.col("r") > 0))
    den = F.sum("l") if denominator == "rows" else F.count_if(F.col("k").isNotNull() & in_left)
    totals = per_key.agg(shared.alias("shared_keys"), F.coalesce(den, F.lit(0)).cast("bigint").alias("denominator"))
    return totals.select("shared_keys", "denominator",
                         pct(F.col("shared_keys"), F.col("denominator"), places).alias("match_rate_pct"))
