"""How long leads take to close, with leads that are still open counted for as long as they were observed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def lead_time_to_close(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """The share of each channel's leads that has closed within so many days (Kaplan-Meier estimate).

    A lead closes with its earliest deal. One without a deal is observed until the latest deal of all, and says only that it
    took longer. Each channel (NULL is one of its own) has a row for every number of days after which one of its leads closed:
    ``leads_at_risk`` were observed that long or longer, ``leads_closed`` closed on that day, and ``share_closed`` had by then.
    Leads without a contact date are left out.
    """
    won = deals.groupBy("mql_id").agg(F.min("won_date").alias("closed_on"))
    observed = deals.agg(F.max("won_date").alias("until"))
    days = F.greatest(F.datediff(F.coalesce("closed_on", observed.scalar()), "first_contact_date"), F.lit(0))
    times = (
        leads.join(won, "mql_id", "left").withColumn("days", F.when(F.isnotnull("first_contact_date"), days)).where("days is not null")
        .groupBy("acquisition_channel", "days").agg(F.count(F.lit(1)).alias("leads"), F.count("closed_on").alias("leads_closed"))
    )
    # from here on a channel has one row per number of days
    longer = Window.partitionBy("acquisition_channel").orderBy(F.desc("days"))
    so_far = Window.partitionBy("acquisition_channel").orderBy("days")
    at_risk = times.withColumn("leads_at_risk", F.sum("leads").over(longer)).where("leads_closed > 0")
    still_open = F.product(1 - F.col("leads_closed") / F.col("leads_at_risk")).over(so_far)
    return at_risk.select("acquisition_channel", "days", "leads_at_risk", "leads_closed", (1 - still_open).alias("share_closed"))
