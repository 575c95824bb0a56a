"""Quality checks catch injected faults; attribution credits obey their conservation laws."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from touchline import jobs
from touchline.operators import attribution as at
from touchline.operators import quality, staging, star


@pytest.fixture(scope="module")
def sample(data_dir):
    return f"{data_dir}/sf0.01"


def test_unique_and_not_null_checks_catch_injected_faults(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (2, None), (None, "c"), (None, "d")], "k bigint, v string")
    dups = quality.check_unique(df, "k").collect()
    assert [(r.k, r.occurrences) for r in dups] == [(1, 2)]
    assert quality.check_not_null(df, "v").count() == 1


def test_quality_report_has_33_assertions_and_matches_duplicate_listing(spark, sample):
    report = jobs.quality_report(spark, sample)
    rows = report.collect()
    assert len(rows) == 33
    assert sum(r.check == "unique" for r in rows) == 15 and sum(r.check == "not_null" for r in rows) == 18
    dups = jobs.duplicate_key_values(spark, sample).groupBy("table_name", "column_name").count().collect()
    listed = {(r.table_name, r.column_name): r["count"] for r in dups}
    for r in rows:
        if r.check == "unique":
            assert listed.get((r.table_name, r.column_name), 0) == r.failures
    # The NULL channel is its own funnel row, which the not-null assertion reports.
    funnel = {(r.table_name, r.column_name, r.check): r for r in rows}
    assert not funnel[("channel_funnel", "acquisition_channel", "not_null")].passed


def test_readiness_fails_on_missing_table_and_column(spark, sample):
    sources = {name: spark.read.parquet(f"{sample}/{name}.parquet") for name in
               ("ad_events", "mql_leads", "closed_deals", "shop_orders", "order_items")}
    sources["mql_leads"] = sources["mql_leads"].drop("origin")
    sources["order_payments"] = None
    checks = {r.check_name: r.passed for r in quality.readiness_report(spark, sources).collect()}
    assert checks["clickstream_columns"] and not checks["origin_column"]
    assert not checks["table_order_payments"] and not checks["all_checks"]


def test_column_check_marks_missing_and_extra(spark, sample):
    raw = spark.read.parquet(f"{sample}/ad_events.parquet").drop("cpo").withColumn("Extra_Col", F.lit(1))
    status = {r.raw_column: r.status for r in quality.column_check(spark, raw).collect()}
    assert status["cpo"] == "MISSING" and status["extra_col"] == "EXTRA" and status["uid"] == "OK"


def test_rejects_plus_kept_equal_source_rows(spark, sample):
    raws = {n: spark.read.parquet(f"{sample}/{n}.parquet") for n in staging.KEPT_ROWS}
    for r in quality.staging_rejects(raws).collect():
        assert r.rejected_rows + r.kept_rows == raws[r.table_name].count()


def _complete_journeys(tp):
    """Touchpoints of journeys whose rows match their declared length and positions."""
    bad = star.converting_journey_clicks(tp).groupBy("user_id", "conversion_id").agg(
        F.count(F.lit(1)).alias("c"), F.max("total_clicks_in_journey").alias("n"),
        F.count_distinct("click_position").alias("p"), F.count_if(F.col("click_position").isNull()).alias("np"))
    good = bad.where("c = n AND p = n AND np = 0").select("user_id", "conversion_id")
    return tp.join(good, ["user_id", "conversion_id"], "left_semi")


def test_linear_and_position_credits_sum_to_journeys(spark, sample):
    tp = _complete_journeys(star.fact_touchpoints(staging.stage_events(spark.read.parquet(f"{sample}/ad_events.parquet"))))
    journeys = tp.select("user_id", "conversion_id").distinct().count()
    summary = at.click_rows(tp)
    for model in (at.linear, at.position_based):
        # Rounded per campaign, so the total is within half a cent per campaign.
        rows = model(summary).collect()
        total = sum(r.attributed_conversions for r in rows)
        assert abs(total - journeys) <= D("0.005") * len(rows)


def test_time_decay_credits_sum_to_one_per_user(spark, sample):
    tp = star.fact_touchpoints(staging.stage_events(spark.read.parquet(f"{sample}/ad_events.parquet")))
    users = at.converting_clicks(tp).where("total_clicks_in_journey > 0 AND click_position IS NOT NULL") \
        .select("user_id").distinct().count()
    rows = at.attribution_time_decay(tp).collect()
    total = sum(r.attributed_conversions for r in rows if r.attributed_conversions is not None)
    assert abs(total - users) <= D("0.005") * len(rows)


def test_results_do_not_depend_on_partitioning(spark, sample):
    raw = spark.read.parquet(f"{sample}/ad_events.parquet")
    a = at.attribution_comparison(star.fact_touchpoints(staging.stage_events(raw))).collect()
    b = at.attribution_comparison(star.fact_touchpoints(staging.stage_events(raw.repartition(37)))).collect()
    assert a == b


def test_weekly_attribution_adds_up_to_campaign_totals(spark, sample):
    weekly = jobs.campaign_attribution_drift(spark, sample).collect()
    total = {(r.campaign_id, r.attribution_model): r for r in jobs.attribution_comparison(spark, sample).collect()}
    sums: dict = {}
    for r in weekly:
        key = (r.campaign_id, r.attribution_model)
        spend, credit, weeks = sums.get(key, (D(0), D(0), 0))
        sums[key] = (spend + r.total_spend, credit + (r.attributed_conversions or 0), weeks + 1)
    assert set(sums) == set(total)
    for key, (spend, credit, weeks) in sums.items():
        assert spend == total[key].total_spend
        if key[1] in ("linear", "position_based", "time_decay"):
            assert abs(credit - total[key].attributed_conversions) <= D("0.005") * (weeks + 1)
        else:
            assert credit >= total[key].attributed_conversions
