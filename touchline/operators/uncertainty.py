"""Ranges within which a campaign's cost per acquisition could lie by chance, by drawing its users again.

What matters for a campaign is how often each of its users is drawn, so each campaign is drawn on its own, from a table with one
row per user. Where a campaign has very many users, they are first summed up in equally likely groups; drawing
groups spreads the result as much as drawing users does. So no campaign needs more than GROUPS rows in a task.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.roi import campaign_cpa_from_rollup, campaign_user_rollup

#: Users or groups of users that a campaign is drawn from, at most; groups this many change the range's width by under 2%.
GROUPS = 4096

#: Times that each campaign is drawn. With 2,000, the share of draws outside a bound is off by 0.35 percentage points (deviation).
DRAWS = 2000

#: Shares of draws below the lower and the upper bound.
BOUNDS = (0.025, 0.975)


def draw_range(spend: np.ndarray, converters: np.ndarray, chance: float, seed: int, draws: int = DRAWS) -> tuple[float, float]:
    """Lower and upper bound of the cost per converter when as many units are drawn as there are in all campaigns.

    ``spend`` and ``converters`` belong to the campaign's units. ``chance`` is their share of all units.
    """
    random = np.random.default_rng(seed)
    hits = random.binomial(round(len(spend) / chance), chance, size=draws)
    drawn = random.integers(len(spend), size=hits.sum())
    draw = np.repeat(np.arange(draws), hits)
    cost = np.bincount(draw, spend[drawn], minlength=draws)
    won = np.bincount(draw, converters[drawn], minlength=draws)
    ratios = np.sort(np.divide(cost, won, out=np.full(draws, np.inf), where=won > 0))
    low, high = (ratios[int(np.ceil(share * draws)) - 1] for share in BOUNDS)
    return float(low), float(high)


def campaign_cpa_confidence(touchpoints: DataFrame) -> DataFrame:
    """Each campaign's last-click cost per acquisition with a 95% range.

    The range tells how the figure would vary if as many users had been drawn at random from the same users, each with all
    their clicks. A bound is NULL where such a draw has no last-click converter. Draws depend only on the campaign and its
    users, so every run over the same rows gives the same result.
    """
    users = campaign_user_rollup(touchpoints).select("campaign_id", "user_id", "clicks", "spend", "converting", "last_click", "first_click",
                                                     "converting_spend", "converting_clicks").checkpoint()
    report = campaign_cpa_from_rollup(users).select("campaign_id", "cpa_last_click", F.col("unique_users_reached").alias("reached"))
    everyone = users.select("user_id").distinct().count()
    large = report.where(F.col("reached") > GROUPS).select(F.col("campaign_id").alias("_large"))
    group = F.when(F.col("is_large"), F.pmod(F.xxhash64("user_id"), F.lit(GROUPS)).cast("string")).otherwise(F.col("user_id"))
    units = (
        users.join(large.withColumn("is_large", F.lit(True)), F.col("campaign_id").eqNullSafe(F.col("_large")), "left")
        .withColumn("is_large", F.coalesce("is_large", F.lit(False))).groupBy("campaign_id", group.alias("unit"))
        .agg(F.sum("spend").cast("double").alias("spend"), F.count_if("last_click").alias("converters"), F.count(F.lit(1)).alias("users"))
    )

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("unit")
        campaign = rows["campaign_id"].iloc[0]
        low, high = draw_range(rows["spend"].to_numpy(), rows["converters"].to_numpy(), rows["users"].sum() / everyone,
                               zlib.crc32(str(campaign).encode()))
        return pd.DataFrame({"campaign_id": [campaign], "cpa_low": [low], "cpa_high": [high]})

    ranges = units.groupBy("campaign_id").applyInPandas(draw, "campaign_id string, cpa_low double, cpa_high double")
    infinite = F.lit(float("inf"))
    return report.alias("r").join(ranges.alias("d"), F.col("r.campaign_id").eqNullSafe(F.col("d.campaign_id"))).select(
        "r.campaign_id", "cpa_last_click", F.nullif("cpa_low", infinite).alias("cpa_low"), F.nullif("cpa_high", infinite).alias("cpa_high"))
