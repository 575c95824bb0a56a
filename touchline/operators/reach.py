"""Users that a campaign reached between any two days, from small daily summaries.

Daily numbers of users can't be added up, as many come back. A sketch of each day's users can be merged with other days'
and then tells about how many different users they hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY = 86400

#: Size of a sketch as a power of two; estimates deviate by about 0.6%.
SKETCH = 15


def daily_reach(touchpoints: DataFrame) -> DataFrame:
    """Per campaign and day with a click: ``clicks``, and a sketch of its ``users``."""
    day = F.floor(F.col("click_timestamp_rel") / DAY).cast("bigint").alias("day_index")
    return touchpoints.groupBy("campaign_id", day).agg(F.count(F.lit(1)).alias("clicks"), F.hll_sketch_agg("user_id", SKETCH).alias("users"))


def reach_by_period(days: DataFrame) -> DataFrame:
    """Clicks and about how many users each campaign had between any two of its days, both included.

    ``days`` comes from ``daily_reach``. A campaign's days are put in order, and a period's sketch is that of the period which
    ends a day earlier merged with one more day.
    """
    day = F.struct("day_index", "clicks", "users")
    ordered = days.groupBy("campaign_id").agg(F.sort_array(F.collect_list(day)).alias("days"))
    begun = ordered.select("campaign_id", "days", F.explode(F.sequence(F.lit(1), F.size("days"))).alias("first"))
    start = F.struct(
        F.lit(0).cast("bigint").alias("clicks"), F.element_at("days", F.col("first")).users.alias("users"),
        F.array().cast("array<struct<to_day:bigint,clicks:bigint,approx_users:double>>").alias("periods"))

    def extend(done: Column, day: Column) -> Column:
        clicks, users = done.clicks + day.clicks, F.hll_union(done.users, day.users)
        period = F.struct(day.day_index.alias("to_day"), clicks.alias("clicks"), F.hll_sketch_estimate(users).cast("double").alias("approx_users"))
        return F.struct(clicks.alias("clicks"), users.alias("users"), F.array_append(done.periods, period).alias("periods"))

    periods = F.aggregate(F.slice("days", F.col("first"), F.size("days")), start, extend, lambda done: done.periods)
    return begun.select("campaign_id", F.element_at("days", F.col("first")).day_index.alias("from_day"), F.explode(periods).alias("period")).select(
        "campaign_id", "from_day", "period.to_day", "period.clicks", "period.approx_users")
