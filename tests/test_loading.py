"""Landing raw sources: every source whole, missing ones skipped, rows kept exactly."""

from __future__ import annotations

import os

from touchline import jobs, schemas
from touchline.__main__ import main
from touchline.operators import attribution
from touchline.plans.build import MODELS, STEPS, TABLES, build_warehouse
from touchline.sources import delimited, loader
from touchline.sources.store import TableStore


def test_load_raw_skips_missing_and_round_trips(spark, scratch, data_dir):
    sample = f"{data_dir}/sf0.001"
    store = TableStore(spark, scratch)
    report = {r.table_name: r for r in
              loader.load_raw(spark, sample, ["mql_leads", "no_such_table", "closed_deals"], store).collect()}
    assert report["no_such_table"].status == "missing" and report["no_such_table"].row_count is None
    for name in ("mql_leads", "closed_deals"):
        source = spark.read.parquet(f"{sample}/{name}.parquet")
        landed = store.read(name)
        assert report[name].status == "loaded" and report[name].row_count == source.count()
        assert landed.exceptAll(source).isEmpty() and source.exceptAll(landed).isEmpty()


def test_load_raw_from_exports(spark, scratch):
    exports = f"{scratch}/exports"
    os.makedirs(f"{exports}/ad_events")
    # Made-up export files for the test.
    with open(f"{exports}/ad_events/events.tsv", "w") as fh:
        fh.write("UID\tTimestamp\n1\t10\n2\t\n")
    with open(f"{exports}/mql_leads.csv", "w") as fh:
        fh.write("mql_id,Origin \nm1,email\nm2,NULL\n")
    store = TableStore(spark, f"{scratch}/wh")
    report = {r.table_name: (r.status, r.row_count) for r in loader.load_raw(
        spark, exports, ["ad_events", "mql_leads", "sellers"], store,
        reader=delimited.export_reader(spark, exports)).collect()}
    assert report == {"ad_events": ("loaded", 2), "mql_leads": ("loaded", 2), "sellers": ("missing", None)}
    assert store.read("mql_leads").columns == ["mql_id", "origin"]
    assert store.read("mql_leads").where("origin IS NULL").count() == 1


def test_inventory_and_readiness_report_missing_sources(spark, scratch, data_dir):
    from touchline import jobs
    partial = f"{scratch}/partial"
    for name in ("ad_events", "mql_leads", "closed_deals"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{partial}/{name}.parquet")
    inventory = {r.table_name: r for r in jobs.source_inventory(spark, partial).collect()}
    assert inventory["ad_events"].status == "OK" and inventory["ad_events"].column_count == 22
    assert inventory["shop_orders"].status == "MISSING" and inventory["shop_orders"].row_count is None
    checks = {r.check_name: r.passed for r in jobs.readiness_report(spark, partial).collect()}
    assert checks["clickstream_columns"] and checks["mql_id_columns"] and checks["origin_column"]
    assert not checks["table_shop_orders"] and not checks["all_checks"]


def test_from_exports_to_checked_marts(spark, scratch, data_dir):
    exports, source = f"{scratch}/exports", f"{data_dir}/sf0.001"
    for name in schemas.ALL_SOURCES:
        clicks = name == schemas.CLICKSTREAM
        writer = spark.read.parquet(f"{source}/{name}.parquet").write.option("header", True).option("escape", '"')
        if clicks:
            writer = writer.option("sep", "\t").option("extension", "tsv").option("compression", "gzip")
        writer.csv(f"{exports}/{name}")
    warehouse = f"{scratch}/built"
    assert main(["load", "--exports", exports, "--warehouse", warehouse]) == 0
    status = main(["build", "--warehouse", warehouse, "--build-id", "first"])
    store = TableStore(spark, warehouse)
    assert {rec.table_name for rec in store.committed(version="first")} >= {name for name, _ in TABLES}
    assert status == int(not store.read("quality_report").where("NOT passed").isEmpty())
    for name in ("campaign_cpa", "attribution_linear", "channel_funnel"):
        assert sorted(map(str, store.read(name).collect())) == sorted(map(str, getattr(jobs, name)(spark, source).collect())), name


def test_comparison_stacks_the_written_marts(spark, scratch, data_dir, monkeypatch):
    source, store = f"{data_dir}/sf0.001", TableStore(spark, scratch)
    build_warehouse(spark, source, store, build_id="b", tables=["fact_touchpoints", *MODELS])
    expected = sorted(map(str, attribution.attribution_comparison(store.read("fact_touchpoints")).collect()))
    monkeypatch.setattr(attribution, "click_summary", None)  # the clicks are not summed up again
    build_warehouse(spark, source, store, build_id="b", tables=["attribution_comparison"])
    assert sorted(map(str, store.read("attribution_comparison").collect())) == expected


def test_steps_hold_every_table_once():
    assert sorted(name for step in STEPS for name in step) == sorted(name for name, _ in TABLES)
