"""Visits: a user's clicks without a silence of half an hour.

Clicks in the same half hour of the clock always belong to one visit, so they are summed up first, per campaign. What is left has
at most 48 rows a user, day and campaign, however many clicks there are, and merges by sums, so late clicks can join visits at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.numeric import dec

#: Seconds without a click that end a visit.
SILENCE = 1800


def _sums(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("clicks").alias("clicks"),
        F.sum("converting_clicks").alias("converting_clicks"), F.sum("spend").cast(dec(12)).alias("spend"))


def visit_rollup(touchpoints: DataFrame) -> DataFrame:
    """Per user, half hour and campaign: time range, clicks, converting clicks and spend."""
    at = F.col("click_timestamp_rel")
    return touchpoints.groupBy("user_id", F.floor(at / SILENCE).alias("half_hour"), "campaign_id").agg(
        F.min(at).alias("first"), F.max(at).alias("last"), F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col("is_conversion_journey") == 1).alias("converting_clicks"), F.sum("click_cost").cast(dec(12)).alias("spend"))


def merge_visits(parts: DataFrame) -> DataFrame:
    """Rollups of separate batches as one, with a user's rows side by side, as ``finish_visits`` needs them."""
    return _sums(parts.repartition("user_id"), "user_id", "half_hour", "campaign_id")


def finish_visits(rollup: DataFrame) -> DataFrame:
    """One row per visit: its user, first and last click, clicks, distinct campaigns, converting clicks and spend."""
    in_time = Window.partitionBy("user_id").orderBy("first")
    silence = F.col("first") - F.max("last").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begun = rollup.withColumn("begins", F.when(silence < SILENCE, 0).otherwise(1)).withColumn("visit", F.sum("begins").over(in_time))
    by_campaign = _sums(begun, "user_id", "visit", "campaign_id")
    return by_campaign.groupBy("user_id", "visit").agg(
        F.min("first").alias("visit_start_rel"), F.max("last").alias("visit_end_rel"), F.sum("clicks").alias("clicks"),
        F.count("campaign_id").alias("campaigns"), F.sum("converting_clicks").alias("converting_clicks"),
        F.sum("spend").cast(dec(12)).alias("spend")).drop("visit")
