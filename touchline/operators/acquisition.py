"""What customers cost: marketing spend per customer won, and when won sellers' sales outgrow it.

The acquisition cost report has one row for the display campaigns of the
clickstream, whose customers are its distinct converting users, and one row
per lead channel, whose customers are its distinct won leads. A lead
channel's spend comes from the booked marketing costs; a channel without
bookings keeps a NULL spend and cost rather than an invented one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.numeric import BRL, dec, ratio, round_half_up
from touchline.functions.text import trim_lower

# Channel name and type given to the clickstream's display campaigns.
DISPLAY_CHANNEL = "display_campaigns"
DISPLAY_TYPE = "Paid"


def stage_spend(raw: DataFrame) -> DataFrame:
    """Booked marketing costs: each booking once, its channel normalised as lead origins are, NULL spend as 0."""
    return raw.groupBy("booking_id").agg(F.min(F.struct("spend_date", "channel", "spend")).alias("booking")).select(
        "booking_id", F.expr("try_cast(booking.spend_date as date)").alias("spend_date"),
        trim_lower(F.col("booking.channel")).alias("acquisition_channel"),
        F.coalesce(F.col("booking.spend").cast(BRL), F.lit(0).cast(BRL)).alias("spend"),
    )


def customer_acquisition_cost(touchpoints: DataFrame, leads: DataFrame, channels: DataFrame,
                              spend: DataFrame | None = None) -> DataFrame:
    """Per channel: spend, customers won, and spend per customer.

    ``spend`` comes from ``stage_spend``. Bookings of no single channel are nobody's cost here, and a channel that
    spent without winning a customer has a spend but no cost per customer.
    """
    per_user = touchpoints.groupBy("user_id").agg(
        F.sum("click_cost").alias("spend"),
        F.bool_or(F.col("is_conversion_journey") == 1).alias("converted"),
    )
    display = per_user.agg(F.sum("spend").alias("spend"), F.count_if("converted").alias("customers")).select(
        F.lit(DISPLAY_CHANNEL).alias("acquisition_channel"), F.lit(DISPLAY_TYPE).alias("channel_type"),
        F.lit("clickstream").alias("spend_source"), "spend", "customers",
    )
    won = leads.where(F.col("is_closed")).groupBy("acquisition_channel", "mql_id").agg(F.lit(1).alias("_one"))
    per_channel = won.groupBy("acquisition_channel").agg(F.count(F.lit(1)).alias("customers"))
    if spend is None:
        per_channel = per_channel.withColumn("spend", F.lit(None).cast(dec(12)))
    else:
        booked = spend.where("acquisition_channel IS NOT NULL").groupBy("acquisition_channel").agg(
            F.sum("spend").cast(dec(12)).alias("spend"))
        per_channel = per_channel.join(booked, "acquisition_channel", "full")
    per_channel = per_channel.join(
        channels.select(F.col("channel_key").alias("acquisition_channel"), "channel_type"), "acquisition_channel", "left"
    ).withColumns({"customers": F.coalesce("customers", F.lit(0).cast("bigint")),
                   "spend_source": F.when(F.col("spend").isNotNull(), F.lit("channel_spend"))})
    rows = display.unionByName(per_channel.select(
        "acquisition_channel", "channel_type", "spend_source", "spend", "customers"))
    return rows.select(
        "acquisition_channel", "channel_type", "spend_source",
        round_half_up(F.col("spend"), 2).alias("marketing_spend"),
        F.col("customers").alias("customers_acquired"),
        ratio(F.col("spend"), F.col("customers"), 2).alias("cac"),
    )


def channel_payback(spend: DataFrame, leads: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per channel and month: marketing spend, sales of the sellers it won, both to date, and sales per spend.

    ``spend`` comes from ``stage_spend``. A sale counts from the day the channel first won its seller. Months run
    without gaps from a channel's first booking or sale to the last one of any channel. Items are summed
    per seller and day before they meet the won sellers, so a hot seller sends one row a day.
    """
    won = (
        leads.where(F.col("is_closed") & F.col("acquisition_channel").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("acquisition_channel", "seller_id").agg(F.min("won_date").alias("won_date"))
    )
    delivered = orders.where(F.col("is_delivered")).groupBy("order_id").agg(F.min("date_id").alias("sale_date"))
    sold = items.join(delivered, "order_id").groupBy("seller_id", "sale_date").agg(F.sum("item_total_brl").alias("gmv"))
    zero = F.lit(0).cast(dec(2))
    sales = won.join(sold, "seller_id").where("sale_date >= won_date").select(
        "acquisition_channel", F.trunc("sale_date", "month").alias("month"), zero.alias("spend"), "gmv")
    booked = spend.where("acquisition_channel IS NOT NULL AND spend_date IS NOT NULL").select(
        "acquisition_channel", F.trunc("spend_date", "month").alias("month"), "spend", zero.alias("gmv"))
    # A few rows per channel from here on.
    active = booked.unionByName(sales).groupBy("acquisition_channel", "month").agg(
        F.sum("spend").cast(dec(2)).alias("spend"), F.sum("gmv").cast(dec(2)).alias("gmv"))
    spans = active.groupBy("acquisition_channel").agg(F.min("month").alias("first"), F.max("month").alias("last"))
    spans = spans.withColumn("last", F.max("last").over(Window.partitionBy(F.lit(1))))
    months = spans.select("acquisition_channel", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    to_date = Window.partitionBy("acquisition_channel").orderBy("month")
    filled = months.join(active, ["acquisition_channel", "month"], "left").select(
        "acquisition_channel", "month", F.coalesce("spend", zero).alias("spend"), F.coalesce("gmv", zero).alias("gmv"),
    ).withColumns({
        "spend_to_date": F.sum("spend").over(to_date).cast(dec(2)), "gmv_to_date": F.sum("gmv").over(to_date).cast(dec(2))})
    return filled.select(
        "acquisition_channel", F.date_format("month", "yyyy-MM").alias("year_month"),
        F.col("spend").alias("spend_brl"), F.col("gmv").alias("gmv_brl"),
        F.col("spend_to_date").alias("spend_to_date_brl"), F.col("gmv_to_date").alias("gmv_to_date_brl"),
        F.when(F.col("spend_to_date") > 0, ratio(F.col("gmv_to_date"), F.col("spend_to_date"), 4)).alias("gmv_per_brl_spent"),
    )
