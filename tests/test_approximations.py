"""Approximate jobs against exact brute-force results on the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from touchline import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sample(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_approx_distinct_counts_within_five_percent(spark, sample):
    exact = {(r.table_name, r.column_name): r for r in jobs.profile_columns(spark, sample).collect()}
    for r in jobs.approx_profile_columns(spark, sample).collect():
        e = exact[(r.table_name, r.column_name)]
        assert (r.null_count, r.null_pct, r.data_type) == (e.null_count, e.null_pct, e.data_type)
        if e.distinct_count == 0:
            assert r.approx_distinct == 0
        else:
            assert abs(r.approx_distinct - e.distinct_count) <= 0.05 * e.distinct_count, (r, e)


def test_approx_reach_within_five_percent(spark, sample):
    exact = {r.campaign_id: r for r in jobs.campaign_cpa(spark, sample).collect()}
    approx = {r.campaign_id: r for r in jobs.approx_campaign_reach(spark, sample).collect()}
    assert set(approx) == set(exact)
    for key, a in approx.items():
        e = exact[key]
        assert a.clicks == e.total_impressions
        assert abs(a.approx_users - e.unique_users_reached) <= 0.05 * e.unique_users_reached
        assert abs(a.approx_converting_users - e.converting_users) <= 0.05 * e.converting_users


def test_approx_quartiles_hold_a_nearby_rank(spark, sample):
    values = sorted(r.click_nb for r in spark.read.parquet(f"{sample}/ad_events.parquet")
                    .where("click = 1 AND click_nb IS NOT NULL").select("click_nb").collect())
    n = len(values)
    row = jobs.approx_journey_length_quartiles(spark, sample).first()
    assert (row.n, row.min, row.max) == (n, values[0], values[-1])
    for q, v in ((0.25, row.q25), (0.5, row.q50), (0.75, row.q75)):
        target = -(-q * n // 1)
        positions = [i + 1 for i, x in enumerate(values) if x == v]
        assert positions and min(abs(p - target) for p in positions) <= 0.01 * n


def test_conversion_lag_against_brute_force(spark, sample):
    rows = spark.read.parquet(f"{sample}/ad_events.parquet").where(
        "uid IS NOT NULL AND timestamp IS NOT NULL AND click = 1 AND conversion = 1 AND conversion_id <> -1 "
        "AND click_pos <> -1 AND click_pos = click_nb AND conversion_timestamp <> -1").select(
        "campaign", (F.col("conversion_timestamp") - F.col("timestamp")).alias("lag")).collect()
    lags: dict[str, list[int]] = {}
    for r in rows:
        lags.setdefault(str(r.campaign) if r.campaign is not None else None, []).append(r.lag)
    got = {r.campaign_id: r for r in jobs.conversion_lag_by_campaign(spark, sample).collect()}
    assert set(got) == set(lags)
    for key, values in lags.items():
        values.sort()
        g, n = got[key], len(values)
        assert (g.journeys, g.max_lag_seconds) == (n, values[-1])
        assert g.mean_lag_seconds == pytest.approx(sum(values) / n)
        for q, v in ((0.5, g.median_lag_seconds), (0.9, g.p90_lag_seconds)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions and min(abs(p - -(-q * n // 1)) for p in positions) <= max(1, 0.01 * n)
