"""Attribution by removal, on paths small enough to count by hand and on random ones."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from touchline.operators.paths import markov_attribution, stitch_journeys

SCHEMA = ("user_id string, conversion_id string, is_conversion_journey int, click_timestamp_rel bigint, click_position int, "
          "campaign_id string")


def touchpoints(spark, paths):
    """Each path is (user, conversion or None, [campaigns]); clicks are half a day apart."""
    rows = [(user, won, int(won is not None), 43200 * i, i + 1, campaign)
            for user, won, path in paths for i, campaign in enumerate(path)]
    return spark.createDataFrame(rows, SCHEMA)


def credits(df):
    return {r.campaign_id: (r.removal_effect, r.attributed_conversions) for r in df.collect()}


def test_removal_effects_by_hand(spark):
    # a converts, a-b converts, b is lost: P = 2/3 * (1/2 + 1/2 * 1/2) + 1/3 * 1/2 = 2/3
    got = credits(markov_attribution(touchpoints(spark, [("u1", "1", ["a", "a", "a"]), ("u2", "2", ["a", "b"]), ("u3", None, ["b"])])))
    # Without a only start-b-conversion is left (1/6); without b only start-a-conversion (1/3).
    assert got["a"] == pytest.approx((3 / 4, 2 * 0.75 / 1.25))
    assert got["b"] == pytest.approx((1 / 2, 2 * 0.5 / 1.25))


def test_no_conversion_and_no_click(spark):
    assert credits(markov_attribution(touchpoints(spark, [("u1", None, ["a", None])]))) == {"a": (None, None), None: (None, None)}
    assert credits(markov_attribution(touchpoints(spark, []))) == {}


def test_random_paths_match_walking_the_chain(spark):
    rng = random.Random(3)
    paths = [(f"u{i}", str(i) if rng.random() < 0.4 else None, [rng.choice(["a", "b", "c", None]) for _ in range(rng.randint(1, 7))])
             for i in range(60)]
    steps = Counter()
    for _, won, path in paths:
        states = ["start", *path, "conversion" if won else "none"]
        steps.update(zip(states, states[1:]))

    def converting(removed):
        at, total = {"start": 1.0}, 0.0
        for _ in range(2000):
            following = Counter()
            for state, share in at.items():
                leaving = sum(n for (source, _), n in steps.items() if source == state)
                for (source, target), n in steps.items():
                    if source == state and target != removed:
                        following[target] += share * n / leaving
            total += following.pop("conversion", 0)
            following.pop("none", 0)
            at = following
        return total

    whole = converting("nothing")
    got = credits(markov_attribution(touchpoints(spark, paths)))
    for campaign in ["a", "b", "c", None]:
        assert got[campaign][0] == pytest.approx(1 - converting(campaign) / whole)
    assert sum(c for _, c in got.values()) == pytest.approx(sum(won is not None for _, won, _ in paths))


def test_stitched_journeys_span_days_and_break_ties(spark):
    clicks = spark.createDataFrame(
        [("u", 10, "b", 1), ("u", 10, "b", 1), ("u", 10, None, 1), ("u", 200_000, "a", 2), ("u", 500_000, "a", 3), ("v", 1, "a", 1)],
        "user_id string, click_timestamp_rel bigint, campaign_id string, click_cost int")
    conversions = spark.createDataFrame(
        [("u", "9", 200_000), ("u", "10", 200_000), ("u", "1", None), ("w", "2", 5)],
        "user_id string, conversion_id string, conversion_timestamp_rel bigint")
    rows = sorted(tuple(r) for r in stitch_journeys(clicks, conversions).collect())
    assert rows == [("u", "10", 1, 3, "b", 10, 1, 200_000), ("u", "10", 2, 3, None, 10, 1, 200_000),
                    ("u", "10", 3, 3, "a", 200_000, 2, 200_000)]
