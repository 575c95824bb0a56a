"""Reports on timing, reach, spend and uncertainty, with results worked out by hand or by plain simulation."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import events
from touchline import jobs
from touchline.operators import open_journeys, reach, sales_cube, spend_levels, staging, star, time_to_close, uncertainty
from touchline.streaming import visits


def date(text):
    return dt.date.fromisoformat(text)


def test_open_leads_count_for_as_long_as_they_were_observed(spark):
    leads = spark.createDataFrame(
        [("a", date("2024-01-01"), "email"), ("b", date("2024-01-01"), "email"), ("c", date("2024-01-08"), "email"), ("d", date("2024-01-09"), "email"),
         ("e", date("2024-01-05"), None), ("f", None, "email")], "mql_id string, first_contact_date date, acquisition_channel string")
    deals = spark.createDataFrame([("a", date("2024-01-03")), ("a", date("2024-01-09")), ("b", date("2024-01-11")), ("e", date("2024-01-04")), ("x", date("2024-01-11"))],
                                  "mql_id string, won_date date")
    found = {(row.acquisition_channel, row.days): tuple(row)[2:] for row in time_to_close.lead_time_to_close(leads, deals).collect()}
    # a closes after 2 days and b after 10; c and d are still open after 3 and 2 days; e was won before its first contact
    assert found == {("email", 2): (4, 1, 0.25), ("email", 10): (1, 1, 1.0), (None, 0): (1, 1, 1.0)}


def test_journeys_open_at_the_same_time(spark):
    journeys = spark.createDataFrame([(0, 10, 20), (20, 20, None), (3599, 3599, 7200), (21, 22, 22), (14400, 14401, None)],
                                     "first_touch_rel long, last_touch_rel long, conversion_timestamp_rel long")
    rows = open_journeys.open_journeys_by_hour(journeys).orderBy("hour_start").collect()
    assert [tuple(row) for row in rows] == [(0, 4, 3, 4, 2), (3600, 0, 0, 1, 1), (7200, 0, 1, 1, 1), (10800, 0, 0, 0, 0), (14400, 1, 1, 1, 1)]
    assert open_journeys.open_journeys_by_hour(journeys.limit(0)).count() == 0


def test_lasting_levels_of_spend_are_found():
    noise = random.Random(2)
    flat, steps = [Decimal(5)] * 30, [Decimal(noise.randint(90, 110) + (200 if day >= 12 else 0)) for day in range(30)]
    assert spend_levels.levels(flat) == [0]
    assert spend_levels.levels(steps) == [0, 12]
    assert spend_levels.levels([value / 7 for value in steps]) == [0, 12]
    assert spend_levels.levels(steps[6:19]) == [0]  # 13 days can't hold two levels
    assert spend_levels.levels([]) == [0]


def test_levels_equal_a_search_of_all_cuts():
    pick = random.Random(4)
    for _ in range(30):
        series = [Decimal(pick.choice([1, 2, 9])) for _ in range(22)]
        if pick.random() < 0.5:
            series = [value + (30 if day >= 8 else 0) for day, value in enumerate(series)]
        values = np.array(series, float)
        cut_cost = 3 * np.log(22) * (np.diff(values) ** 2).mean() / 2
        ways = [(), *((a,) for a in range(7, 16)), *((a, b) for a in range(7, 9) for b in range(a + 7, 16))]

        def total(cuts, values=values, cut_cost=cut_cost):
            parts = np.split(values, cuts)
            return sum(((part - part.mean()) ** 2).sum() for part in parts) + cut_cost * len(cuts)
        best = min(ways, key=lambda cuts: (round(total(cuts), 6), len(cuts), cuts))
        assert spend_levels.levels(series) == [0, *best]


def test_series_reach_over_all_campaigns_days(spark):
    rows = [("a", day, Decimal(3)) for day in range(20)] + [(None, 19, Decimal(1))]
    found = spend_levels.spend_level_changes(spark.createDataFrame(rows, "campaign_id string, day_index long, spend decimal(38,12)")).collect()
    assert {tuple(row) for row in found} == {("a", 0, 19, 3.0), (None, 0, 19, 0.05)}


def test_cost_ranges_hold_the_promised_share_of_redraws(spark):
    """Redraws whole user lists, as the range promises, and counts the results outside it."""
    pick = random.Random(6)
    rows = []
    for user in range(300):
        for _ in range(pick.randint(1, 3)):
            wins = pick.random() < 0.3
            rows.append(dict(uid=user, timestamp=1, campaign=pick.choice([1, 1, 1, 2]), click=1, cost=pick.random(), conversion=int(wins), click_pos=1, click_nb=1))
    rows.append(dict(uid=300, timestamp=1, campaign=3, click=1, cost=1.0, conversion=1, click_pos=1, click_nb=1))
    touchpoints = star.fact_touchpoints(staging.stage_events(events(spark, rows)))
    found = {row.campaign_id: row for row in uncertainty.campaign_cpa_confidence(touchpoints).collect()}
    again = uncertainty.campaign_cpa_confidence(touchpoints.repartition(3, "click_cost")).collect()
    assert {row.campaign_id: row for row in again} == found
    rng = np.random.default_rng(0)
    for campaign in (1, 2, 3):
        spend, won = np.zeros(301), np.zeros(301)
        for row in rows:
            if row["campaign"] == campaign:
                spend[row["uid"]] += row["cost"]
                won[row["uid"]] = max(won[row["uid"]], row["conversion"])
        times = rng.multinomial(301, np.full(301, 1 / 301), size=20_000)
        with np.errstate(divide="ignore", invalid="ignore"):
            cpa = np.where(times @ won > 0, times @ spend / (times @ won), np.inf)
        low, high = found[str(campaign)].cpa_low or np.inf, found[str(campaign)].cpa_high or np.inf
        assert (cpa < low).mean() <= 0.045 and (cpa <= low * (1 + 1e-9)).mean() >= 0.005
        assert (cpa > high * (1 + 1e-9)).mean() <= 0.045 and (cpa >= high * (1 - 1e-9)).mean() >= 0.005


def test_grouped_users_give_about_the_same_range(monkeypatch):
    rng = np.random.default_rng(1)
    spend, won = rng.exponential(size=40_000), rng.random(40_000) < 0.02
    groups = rng.integers(uncertainty.GROUPS, size=40_000)
    exact = uncertainty.draw_range(spend, won, 0.5, 1)
    grouped = uncertainty.draw_range(np.bincount(groups, spend), np.bincount(groups, won), 0.5, 1)
    assert exact == pytest.approx(grouped, rel=0.02)


def test_reach_between_any_two_days(spark):
    pick = random.Random(8)
    rows = [(pick.choice(["a", "b", None]), pick.choice([0, 1, 4]) * 86400 + pick.randint(0, 86399), str(pick.randint(0, 3000))) for _ in range(9000)]
    table = spark.createDataFrame(rows + rows[:500], "campaign_id string, click_timestamp_rel long, user_id string")
    found = {tuple(row)[:3]: (row.clicks, row.approx_users) for row in reach.reach_by_period(reach.daily_reach(table)).collect()}
    assert len(found) == 3 * 6
    for (campaign, first, last), (clicks, users) in found.items():
        own = [user for name, at, user in rows + rows[:500] if name == campaign and first <= at // 86400 <= last]
        assert clicks == len(own) and users == pytest.approx(len(set(own)), rel=0.05)


def test_late_clicks_join_visits(spark):
    clicks = [("u", 1000, "a", 1, 1.0), ("u", 4599, "b", 0, 0.5), ("u", 4599, "b", 0, 0.5), ("u", 9000, None, 0, 0.0), ("v", -100, "a", 0, 1.0), ("v", 1699, "a", 0, 1.0), ("v", 3499, "a", 0, 1.0)]
    late = [("u", 2800 - 1, "a", 0, 2.0), ("u", 10_799, "c", 0, 0.0)]
    schema = "user_id string, click_timestamp_rel long, campaign_id string, is_conversion_journey int, click_cost double"

    def rollup(rows):
        return visits.visit_rollup(spark.createDataFrame(rows, schema).withColumn("click_cost", F.col("click_cost").cast("decimal(28,12)")))

    def found(rollup):
        return sorted(tuple(row) for row in visits.finish_visits(rollup).collect())

    assert [row[:4] for row in found(rollup(clicks))] == [("u", 1000, 1000, 1), ("u", 4599, 4599, 2), ("u", 9000, 9000, 1), ("v", -100, 1699, 2), ("v", 3499, 3499, 1)]
    merged = found(visits.merge_visits(rollup(clicks).union(rollup(late))))
    assert merged == [("u", 1000, 2799, 2, 1, 1, Decimal(3)), ("u", 4599, 4599, 2, 1, 0, Decimal(1)), ("u", 9000, 10_799, 2, 1, 0, Decimal(0)),
                      ("v", -100, 1699, 2, 1, 0, Decimal(2)), ("v", 3499, 3499, 1, 1, 0, Decimal(1))]
    bridged = found(visits.merge_visits(rollup(clicks).union(rollup([("u", 2700, "a", 0, 2.0), ("u", 4400, "c", 0, 0.0)]))))
    assert bridged[0] == ("u", 1000, 4599, 5, 3, 1, Decimal(4))


def test_cube_counts_items_of_two_channels_once_in_total(spark):
    leads = spark.createDataFrame([("email", "s", True), ("referral", "s", True), ("email", "t", True), ("email", "u", False)],
                                  "acquisition_channel string, seller_id string, is_closed boolean")
    orders = spark.createDataFrame([("1", date("2024-01-05"), True), ("1", date("2024-01-05"), True), ("2", date("2024-02-05"), True), ("3", date("2024-02-05"), False)],
                                   "order_id string, date_id date, is_delivered boolean")
    items = spark.createDataFrame([("1", "s", 10), ("1", "s", 10), ("1", "t", 5), ("2", "s", 1), ("3", "s", 99), ("2", "u", 99)], "order_id string, seller_id string, price int")
    cube = sales_cube.won_seller_sales_cube(leads, orders, items.withColumn("item_total_brl", F.col("price").cast("decimal(18,2)")))
    found = {tuple(row)[:3]: (row.orders, row.items, int(row.gmv_brl)) for row in cube.collect()}
    assert len(found) == cube.count() == 22  # 14 with a channel, 8 without
    assert found[None, None, None] == (2, 4, 26)
    assert found["email", None, None] == (2, 4, 26) and found["referral", None, None] == (2, 3, 21)
    assert found[None, "2024-01", None] == (1, 3, 25) and found[None, None, "s"] == (2, 3, 21)
    assert found["email", "2024-01", "t"] == (1, 1, 5)


def test_daily_summaries_are_stored(spark, scratch, data_dir):
    periods = jobs.campaign_reach_by_period(spark, f"{data_dir}/sf0.001")
    days = jobs.daily_campaign_spend(spark, f"{data_dir}/sf0.001")
    single = periods.where("from_day = to_day").select("campaign_id", F.col("from_day").alias("day_index"), "clicks")
    assert single.exceptAll(days.select("campaign_id", "day_index", "clicks")).isEmpty() and single.count() == days.count()


def test_visits_are_refreshed_with_one_shuffle(spark):
    schema = "user_id string, half_hour bigint, campaign_id string, first bigint, last bigint, clicks bigint, converting_clicks bigint, spend decimal(38,12)"
    finished = visits.finish_visits(visits.merge_visits(spark.createDataFrame([("u", 0, "a", 5, 9, 2, 0, None)], schema)))
    assert finished._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
