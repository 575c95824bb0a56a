"""The five attribution models, journey facts and campaign CPA on a hand-checked clickstream."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from touchline.operators import attribution as at
from touchline.operators import roi, staging, star

from .conftest import events


def _click(uid, ts, campaign, conv, conv_id, conv_ts, pos, nb, cost, click=1):
    return dict(uid=uid, timestamp=ts, campaign=campaign, click=click, conversion=conv, conversion_id=conv_id,
                conversion_timestamp=conv_ts, click_pos=pos, click_nb=nb, cost=cost)


@pytest.fixture(scope="module")
def touchpoints(spark):
    # Made-up clicks for the test: three users, four journeys, an impression and a row without a user.
    raw = events(spark, [
        _click(1, 100, 10, 1, 501, 500, 1, 3, 1.00),   # three-touch journey
        _click(1, 200, 20, 1, 501, 500, 2, 3, 2.00),
        _click(1, 300, 30, 1, 501, 500, 3, 3, 3.00),
        _click(1, 900, 30, 1, 502, 950, 1, 1, 4.00),   # the same user converts again
        _click(2, 110, 10, 1, 503, 600, 1, 2, 0.50),   # two-touch journey
        _click(2, 210, 20, 1, 503, 600, 2, 2, 1.50),
        _click(3, 120, 10, 0, -1, -1, -1, -1, 0.25),   # no conversion
        _click(3, 130, 20, 0, -1, -1, -1, -1, 0.10, click=0),   # impression
        _click(4, 140, 40, None, -1, -1, -1, -1, None),        # NULL flags and cost
        _click(None, 150, 10, 0, -1, -1, -1, -1, 9.00),        # no user: dropped
    ])
    staged = staging.stage_events(raw)
    assert staged.count() == 9
    tp = star.fact_touchpoints(staged)
    assert tp.count() == 8
    return tp.cache()


def _rows(df):
    return {(r.campaign_id, r.attribution_model): (r.attributed_conversions, r.total_spend, r.cpa)
            for r in df.collect()}


def test_comparison_matches_hand_computed(touchpoints):
    got = _rows(at.attribution_comparison(touchpoints))
    expected = {
        ("10", "first_click"): ("2", "1.50", "0.75"),
        ("10", "linear"): ("0.83", "1.50", "1.80"),
        ("10", "position_based"): ("0.90", "1.50", "1.67"),
        ("10", "time_decay"): ("0.70", "1.50", "2.16"),
        ("20", "last_click"): ("1", "1.50", "1.50"),
        ("20", "linear"): ("0.83", "3.50", "4.20"),
        ("20", "position_based"): ("0.70", "3.50", "5.00"),
        ("20", "time_decay"): ("0.77", "3.50", "4.56"),
        ("30", "first_click"): ("1", "4.00", "4.00"),
        ("30", "last_click"): ("1", "7.00", "7.00"),
        ("30", "linear"): ("1.33", "7.00", "5.25"),
        ("30", "position_based"): ("1.40", "7.00", "5.00"),
        ("30", "time_decay"): ("0.54", "7.00", "13.04"),
    }
    assert set(got) == set(expected)
    for key, (conv, spend, cpa) in expected.items():
        assert got[key] == (D(conv), D(spend), D(cpa)), key


def test_comparison_sorted_by_campaign_then_model(touchpoints):
    keys = [(r.campaign_id, r.attribution_model) for r in at.attribution_comparison(touchpoints).collect()]
    assert keys == sorted(keys)


def test_single_model_reports_equal_their_comparison_rows(touchpoints):
    comparison = _rows(at.attribution_comparison(touchpoints))
    singles = [at.attribution_last_click(touchpoints), at.attribution_first_click(touchpoints),
               at.attribution_linear(touchpoints), at.attribution_time_decay(touchpoints),
               at.attribution_position_based(touchpoints)]
    for df in singles:
        for key, value in _rows(df).items():
            assert comparison[key] == value


def test_per_conversion_and_per_journey_options(touchpoints):
    last = _rows(at.attribution_last_click(touchpoints, count="conversions"))
    # User 1 converts twice through campaign 30: two conversions, one user.
    assert last[("30", "last_click_conversions")][0] == 2
    journey = {k[0]: v[0] for k, v in _rows(at.attribution_time_decay(touchpoints, normalize_by="journey")).items()}
    # Every journey hands out exactly one conversion: three journeys in all.
    assert sum(journey.values()) == pytest.approx(3, abs=0.02)
    user = {k[0]: v[0] for k, v in _rows(at.attribution_time_decay(touchpoints)).items()}
    assert sum(user.values()) == pytest.approx(2, abs=0.02)


def test_fact_conversions(touchpoints):
    rows = {(r.user_id, r.conversion_id): r for r in star.fact_conversions(touchpoints).collect()}
    assert set(rows) == {("1", "501"), ("1", "502"), ("2", "503")}
    r = rows[("1", "501")]
    assert (r.total_touches, r.first_touch_rel, r.last_touch_rel, r.journey_span_seconds) == (3, 100, 300, 200)
    assert r.total_journey_cost == D("6")
    assert rows[("2", "503")].total_journey_cost == D("2")


def test_campaign_cpa(touchpoints):
    rows = roi.campaign_cpa(touchpoints).collect()
    assert [r.campaign_id for r in rows] == ["30", "20", "10", "40"]
    by = {r.campaign_id: r for r in rows}
    assert (by["10"].total_impressions, by["10"].unique_users_reached, by["10"].converting_users) == (3, 3, 2)
    assert by["10"].total_spend == D("1.75") and by["10"].cpa_first_click == D("0.88")
    assert by["10"].cpa_last_click is None and by["10"].conversion_rate_pct == D("66.6667")
    assert by["10"].avg_cpc_converting == D("0.7500")
    assert by["40"].total_spend == D("0.00") and by["40"].avg_cpc_converting == D("0.0000")
    assert by["20"].cpa_last_click == D("3.50") and by["30"].avg_cpc_converting == D("3.5000")


def test_zero_based_positions_shift_after_sentinel(spark):
    raw = events(spark, [_click(1, 1, 1, 1, 9, 5, 0, 2, 1.0), _click(1, 2, 2, 1, 9, 5, 1, 2, 1.0),
                         _click(2, 3, 3, 0, -1, -1, -1, -1, 1.0)])
    positions = sorted((r.campaign_id, r.click_position)
                       for r in staging.stage_events(raw, position_base=0).collect())
    assert positions == [("1", 1), ("2", 2), ("3", None)]


def test_text_ids_are_kept_as_text(spark):
    # Made-up rows for the test: ids exported as text, one not numeric.
    raw = events(spark, [_click(1, 1, 7, 0, -1, -1, -1, -1, 1.0), _click(2, 2, 8, 0, -1, -1, -1, -1, 1.0)])
    raw = raw.withColumn("uid", raw["uid"].cast("string")).replace("2", "u-2", subset=["uid"])
    ids = sorted(r.user_id for r in staging.stage_events(raw).collect())
    assert ids == ["1", "u-2"]
