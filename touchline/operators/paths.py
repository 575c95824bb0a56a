"""Click paths: journeys stitched from separate logs, and attribution by what a campaign's removal would lose.

One user can hold a large part of all clicks, so no step gathers a user's clicks in one task. Paths are
cut into days: order within a day comes from that day's rows, and order between days from one row per day.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY = 86400
#: Campaigns up to which the path model is solved; its matrix has the square of that many numbers.
MAX_CAMPAIGNS = 10_000


def stitch_journeys(clicks: DataFrame, conversions: DataFrame) -> DataFrame:
    """Give each click to its user's next conversion and number the clicks of every journey.

    ``clicks`` has ``user_id``, ``click_timestamp_rel``, ``campaign_id`` and ``click_cost``; equal rows are one
    click. ``conversions`` has ``user_id``, ``conversion_id`` and ``conversion_timestamp_rel``. A click belongs to
    the earliest conversion at or after it, of several at that time to the smallest id; clicks without one are
    dropped. Positions follow time, then campaign (NULL last), then cost.
    """
    day = F.floor(F.col("at") / F.lit(DAY)).alias("day")
    won = (
        conversions.where("conversion_timestamp_rel IS NOT NULL")
        .groupBy("user_id", F.col("conversion_timestamp_rel").alias("at")).agg(F.min("conversion_id").alias("conversion_id"))
        .select("user_id", day, "at", F.struct("at", "conversion_id").alias("won"))
    )
    clicked = (
        clicks.select("user_id", F.col("click_timestamp_rel").alias("at"), "campaign_id", "click_cost").distinct()
        .select("user_id", day, "at", "campaign_id", "click_cost", F.lit(True).alias("is_click"))
    )
    log = clicked.unionByName(won, allowMissingColumns=True)
    days = log.groupBy("user_id", "day").agg(F.min("won").alias("first_won"))
    # backwards in time, so that a window only grows from row to row
    after = Window.partitionBy("user_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("user_id", "day", F.last("first_won", ignorenulls=True).over(after).alias("won_later"))
    same_day = Window.partitionBy("user_id", "day").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    assigned = (
        log.withColumn("won", F.last("won", ignorenulls=True).over(same_day)).where("is_click")
        .join(days, ["user_id", "day"]).withColumn("won", F.coalesce("won", "won_later")).where("won IS NOT NULL")
        .select("user_id", "day", "at", "campaign_id", "click_cost", "won")
    )

    journey = ["user_id", "won"]
    per_day = assigned.groupBy(*journey, "day").agg(F.count(F.lit(1)).alias("clicks"))
    before = Window.partitionBy(*journey).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    per_day = per_day.select(
        *journey, "day", F.coalesce(F.sum("clicks").over(before), F.lit(0)).alias("earlier"),
        F.sum("clicks").over(Window.partitionBy(*journey)).alias("total"))
    order = Window.partitionBy("user_id", "day", "won").orderBy("at", F.col("campaign_id").asc_nulls_last(), "click_cost")
    return assigned.withColumn("place", F.row_number().over(order)).join(per_day, [*journey, "day"]).select(
        "user_id", "won.conversion_id", (F.col("earlier") + F.col("place")).cast("int").alias("click_position"),
        F.col("total").cast("int").alias("total_clicks_in_journey"), "campaign_id",
        F.col("at").alias("click_timestamp_rel"), "click_cost", F.col("won.at").alias("conversion_timestamp_rel"))


def path_steps(touchpoints: DataFrame) -> DataFrame:
    """How often paths step from one state to another: ``source``, ``target``, ``steps``.

    A state is ``start``, ``conversion``, ``none`` or a campaign (``"="`` and its id, ``"?"`` for NULL). The clicks of
    a user's conversion form one path, the user's other clicks another that ends in ``none``.
    """
    converting = (F.col("is_conversion_journey") == 1) & F.col("conversion_id").isNotNull()
    clicks = touchpoints.select(
        "user_id", F.when(converting, F.col("conversion_id")).alias("won"),
        F.floor(F.col("click_timestamp_rel") / F.lit(DAY)).alias("day"), "click_timestamp_rel", "click_position", "campaign_id",
        F.coalesce(F.concat(F.lit("="), "campaign_id"), F.lit("?")).alias("state"))
    within = Window.partitionBy("user_id", "won", "day").orderBy(
        "click_timestamp_rel", F.col("click_position").asc_nulls_last(), F.col("campaign_id").asc_nulls_last())
    ordered = clicks.select(
        "user_id", "won", "day", "state", F.lag("state").over(within).alias("previous"), F.lead("state").over(within).alias("next"))
    between = Window.partitionBy("user_id", "won").orderBy("day")
    days = ordered.groupBy("user_id", "won", "day").agg(
        F.max(F.when(F.isnull("previous"), F.col("state"))).alias("first"),
        F.max(F.when(F.isnull("next"), F.col("state"))).alias("last"),
    ).select("won", "first", "last", F.lag("last").over(between).alias("previous"), F.lead("first").over(between).alias("next"))
    outcome = F.when(F.isnull("won"), F.lit("none")).otherwise(F.lit("conversion"))
    steps = (
        ordered.where("previous IS NOT NULL").select(F.col("previous").alias("source"), F.col("state").alias("target"))
        .unionByName(days.select(F.coalesce("previous", F.lit("start")).alias("source"), F.col("first").alias("target")))
        .unionByName(days.where("next IS NULL").select(F.col("last").alias("source"), outcome.alias("target")))
    )
    return steps.groupBy("source", "target").agg(F.count(F.lit(1)).alias("steps"))


def markov_attribution(touchpoints: DataFrame) -> DataFrame:
    """Credit each campaign by the share of conversions that would be lost if it led nowhere.

    The path model is a Markov chain whose steps are counted over all paths. Only those counts, at
    most one per pair of campaigns, reach the driver, which solves the chain. Both results are NULL if no path converts.
    """
    schema = "campaign_id string, removal_effect double, attributed_conversions double"
    steps = path_steps(touchpoints).where("source != target").checkpoint()  # staying with a campaign changes nothing
    spark = touchpoints.sparkSession
    campaigns = [row.source for row in steps.where("source != 'start'").select("source").distinct().orderBy("source")
                 .limit(MAX_CAMPAIGNS + 1).collect()]
    if len(campaigns) > MAX_CAMPAIGNS:
        raise ValueError(f"the path model takes at most {MAX_CAMPAIGNS} campaigns")
    place = {state: i for i, state in enumerate(["start", *campaigns])}
    counts, converting = np.zeros((len(place), len(place))), np.zeros(len(place))
    leaving = np.zeros(len(place))
    for source, target, number in steps.toLocalIterator():
        leaving[place[source]] += number
        if target in place:
            counts[place[source], place[target]] = number
        elif target == "conversion":
            converting[place[source]] = number
    if not converting.any():
        return spark.createDataFrame([(_campaign(state), None, None) for state in campaigns], schema)
    visits = np.linalg.inv(np.eye(len(place)) - counts / leaving[:, None])  # expected visits to a state from another
    reach = visits @ (converting / leaving)  # probability of converting from a state
    # A lost conversion passed the campaign: the probability of ever getting there, times that of converting from there.
    effect = (visits[0] / visits.diagonal() * reach / reach[0])[1:]
    credit = converting.sum() * effect / effect.sum()
    return spark.createDataFrame(
        [(_campaign(state), float(e), float(c)) for state, e, c in zip(campaigns, effect, credit, strict=True)], schema)


def _campaign(state: str) -> str | None:
    return state[1:] if state[0] == "=" else None
