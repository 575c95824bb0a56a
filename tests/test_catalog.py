"""Tables under fixed SQL names, and how they follow a new load and build."""

from __future__ import annotations

import pytest

from tests.conftest import events
from touchline import jobs, schemas
from touchline.operators import staging
from touchline.plans import catalog
from touchline.plans.build import build_warehouse
from touchline.sources.loader import load_raw
from touchline.sources.store import TableStore
from touchline.sources.tables import LandedSources

#: Columns of each named table.
COLUMNS = {
    "raw": {"ad_events": 22, "mql_leads": 4, "closed_deals": 9, "shop_orders": 8, "order_payments": 5, "order_items": 7, "buyers": 5, "sellers": 4},
    "staging": {"stage_events": 22, "stage_leads": 4, "stage_deals": 9, "stage_orders": 9, "stage_payments": 5, "stage_items": 8},
    "dimensions": {"dim_date": 15, "dim_channel": 5},
    "facts": {"fact_touchpoints": 22, "fact_conversions": 10, "fact_orders": 14, "fact_leads": 15},
    "marts": {"attribution_last_click": 5, "attribution_first_click": 5, "attribution_linear": 5, "attribution_time_decay": 5,
              "attribution_position_based": 5, "attribution_comparison": 5, "campaign_cpa": 11, "channel_funnel": 11, "channel_value": 11},
}


@pytest.fixture()
def sample(data_dir):
    return f"{data_dir}/sf0.001"


def test_every_table_is_found_by_name(spark, scratch, sample):
    found = {(row.schema_name, row.table_name): row for row in jobs.query_tables_by_name(spark, sample).collect()}
    assert len(found) == 29
    assert {schema: {table: row.column_count for (own, table), row in found.items() if own == schema} for schema in COLUMNS} == COLUMNS
    assert {row.table_name for row in found.values() if row.kind == "view"} == set(COLUMNS["staging"])
    for name in schemas.ALL_SOURCES:
        assert found["raw", name].row_count == spark.read.parquet(f"{sample}/{name}.parquet").count()
    for view, cleaning in staging.CLEANINGS.items():
        expected = cleaning.apply(spark.read.parquet(f"{sample}/{cleaning.source}.parquet"))
        named = spark.table(f"staging.{view}")
        assert named.columns == expected.columns and named.exceptAll(expected).isEmpty() and expected.exceptAll(named).isEmpty()
    touchpoints = jobs.fact_touchpoints(spark, sample).columns  # the column that names folders comes last in SQL
    assert spark.table("facts.fact_touchpoints").columns == sorted(touchpoints, key="is_conversion_journey".__eq__)


def test_names_show_the_rows_of_a_rebuild(spark, scratch, sample):
    store = TableStore(spark, scratch)
    load_raw(spark, sample, schemas.ALL_SOURCES, store)
    clicks = [dict(uid=7, timestamp=1, campaign=5, click=1), dict(uid=8, timestamp=2, campaign=5, click=1), dict(uid=8, timestamp=3, click=0)]
    for rows in (clicks[:1], clicks):
        store.publish(events(spark, rows), schemas.CLICKSTREAM, "raw")
        build_warehouse(spark, LandedSources(store), store, check_quality=False)
        catalog.refresh_names(store)
        assert spark.table("staging.stage_events").count() == len(rows)
        counted = spark.sql("SELECT unique_users_reached FROM marts.campaign_cpa WHERE campaign_id = '5'").first()[0]
        assert counted == min(len(rows), 2)


def test_changed_columns_and_missing_tables(spark, scratch):
    store = TableStore(spark, scratch)
    for sellers in (spark.range(3).toDF("seller_id"), spark.range(2).selectExpr("id AS seller_id", "'x' AS seller_city")):
        store.publish(sellers, schemas.SELLERS, "raw")
        assert catalog.refresh_names(store) == ["raw.sellers"]
        assert spark.table("raw.sellers").columns == sellers.columns and spark.table("raw.sellers").count() == sellers.count()
