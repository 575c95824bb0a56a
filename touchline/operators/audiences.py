"""Who the campaigns reach: the people they share, and how often each person sees them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.numeric import dec, pct


def campaign_audience_overlap(touchpoints: DataFrame) -> DataFrame:
    """Per pair of campaigns with users in common: both audiences, the shared users, their share of the smaller one.

    Users are counted by the set of campaigns they clicked before any pair is made, so however many
    people clicked the same campaigns, their pairs are listed once. Each pair is given once, in text order.
    """
    clicked = touchpoints.where(F.col("campaign_id").isNotNull()).groupBy("user_id").agg(
        F.array_sort(F.collect_set("campaign_id")).alias("campaigns"))
    sets = clicked.groupBy("campaigns").agg(F.count(F.lit(1)).alias("users"))
    audiences = sets.select(F.explode("campaigns").alias("campaign"), "users").groupBy("campaign").agg(
        F.sum("users").alias("audience"))
    pairs = (
        sets.select("campaigns", "users", F.posexplode("campaigns").alias("place", "campaign_a"))
        .select("users", "campaign_a", F.explode(F.expr("slice(campaigns, place + 2, size(campaigns))")).alias("campaign_b"))
        .groupBy("campaign_a", "campaign_b").agg(F.sum("users").alias("shared_users"))
    )
    return (
        pairs.join(audiences.select(F.col("campaign").alias("campaign_a"), F.col("audience").alias("users_a")), "campaign_a")
        .join(audiences.select(F.col("campaign").alias("campaign_b"), F.col("audience").alias("users_b")), "campaign_b")
        .select("campaign_a", "campaign_b", "users_a", "users_b", "shared_users",
                pct(F.col("shared_users"), F.least("users_a", "users_b"), 2).alias("overlap_pct"))
    )


def frequency_cap_effect(staged_events: DataFrame) -> DataFrame:
    """Per campaign and cap on displays per user: displays kept and cut, users affected, spend saved, last clicks lost.

    A display's number is 1 plus the user's displays of the campaign in earlier seconds, and a cap cuts
    the displays with a larger number. Displays are first counted per user and second, so numbering a
    user's displays takes at most one row per second however many there are.
    """
    last_click = (F.col("is_click") == 1) & (F.col("is_conversion_journey") == 1) \
        & (F.col("click_position") == F.col("total_clicks_in_journey"))
    per_second = staged_events.groupBy("campaign_id", "user_id", "click_timestamp_rel").agg(
        F.count(F.lit(1)).alias("displays"), F.sum("click_cost").alias("spend"), F.count_if(last_click).alias("last_clicks"))
    earlier = Window.partitionBy("campaign_id", "user_id").orderBy("click_timestamp_rel").rowsBetween(
        Window.unboundedPreceding, -1)
    later = Window.partitionBy("campaign_id", "user_id").orderBy("click_timestamp_rel").rowsBetween(1, 1)
    numbered = per_second.select(
        "campaign_id", "displays", "spend", "last_clicks",
        (F.coalesce(F.sum("displays").over(earlier), F.lit(0)) + 1).alias("number"),
        F.isnull(F.first("displays").over(later)).cast("bigint").alias("final"))
    per_number = numbered.groupBy("campaign_id", "number").agg(
        F.sum("displays").alias("displays"), F.sum("spend").alias("spend"), F.sum("last_clicks").alias("last_clicks"),
        F.sum("final").alias("users"))  # users whose largest number this is
    above = Window.partitionBy("campaign_id").orderBy(F.col("number").desc()).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("campaign_id")

    def cut(name: str):
        return F.coalesce(F.sum(name).over(above), F.lit(0))

    return per_number.select(
        "campaign_id", F.col("number").alias("frequency_cap"),
        (F.sum("displays").over(whole) - cut("displays")).alias("displays_kept"),
        cut("displays").alias("displays_cut"), cut("users").alias("users_cut"),
        cut("spend").cast(dec(12)).alias("spend_cut"), cut("last_clicks").alias("last_clicks_cut"))
