"""Dimensions and facts of the star schema.

Facts aggregate before they join (payments and items per order, clicks per
journey), so no join multiplies detail rows and every shuffle is keyed by
the grain of its output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.keys import surrogate_key
from touchline.functions.text import title_alnum

# channel_key -> (channel_label, channel_type) for the known acquisition channels.
CHANNEL_TAXONOMY: dict[str, tuple[str, str]] = {
    "organic_search": ("Organic Search", "Owned / Earned"),
    "referral": ("Referral", "Owned / Earned"),
    "direct_traffic": ("Direct", "Owned / Earned"),
    "paid_search": ("Paid Search", "Paid"),
    "social_media": ("Social Media", "Social"),
    "email": ("Email", "CRM"),
    "unknown": ("Unknown", "Other"),
}
# Label and type of a channel outside the taxonomy: its key, title-cased, and 'Other'.
OTHER_CHANNEL_TYPE = "Other"
# The taxonomy with the documented 'social' origin read as the social-media channel.
CHANNEL_TAXONOMY_SOCIAL_ALIAS: dict[str, tuple[str, str]] = {
    **CHANNEL_TAXONOMY,
    "social": ("Social Media", "Social"),
}

TOUCHPOINT_COLUMNS = [
    "touchpoint_id", "user_id", "campaign_id", "click_timestamp_rel", "click_position",
    "total_clicks_in_journey", "click_cost", "seconds_since_last_click", "is_conversion_journey",
    "conversion_id", "conversion_timestamp_rel", "cost_per_order", "network_attribution",
    *[f"category_{i}" for i in range(1, 10)],
]


def dim_date(spark: SparkSession, start: str = "2016-01-01", end: str = "2019-12-31",
             pad_names: bool = True) -> DataFrame:
    """Inclusive calendar from ``start`` to ``end``: ISO week and weekday, labels, weekend flag.

    Month and day names are blank-padded to nine characters by default, the
    width of the longest English name, as a fixed-width report expects.
    """
    days = spark.range(1).select(
        F.explode(F.sequence(F.to_date(F.lit(start)), F.to_date(F.lit(end)))).alias("d")
    )
    d = F.col("d")

    def name(fmt: str):
        label = F.date_format(d, fmt)
        return F.rpad(label, 9, " ") if pad_names else label

    return days.select(
        d.alias("date_id"),
        d.alias("date_day"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month_num"),
        name("MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_abbr"),
        F.weekofyear(d).alias("week_of_year"),
        (F.weekday(d) + 1).alias("day_of_week"),
        name("EEEE").alias("day_name"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        (F.weekday(d) >= 5).alias("is_weekend"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.date_format(d, "yyyy-'Q'Q").alias("year_quarter"),
    )


def _lookup(taxonomy: dict[str, tuple[str, str]], index: int):
    pairs = []
    for key, values in taxonomy.items():
        pairs += [F.lit(key), F.lit(values[index])]
    return F.create_map(*pairs)


def dim_channel(staged_leads: DataFrame, taxonomy: dict[str, tuple[str, str]] | None = None) -> DataFrame:
    """One row per distinct non-NULL acquisition channel, with a hashed id, label and type."""
    taxonomy = CHANNEL_TAXONOMY if taxonomy is None else taxonomy
    key = F.col("channel_key")
    fallback_label = title_alnum(F.regexp_replace(key, "_", " "))
    return (
        staged_leads.select(F.col("acquisition_channel").alias("channel_key"))
        .where(key.isNotNull())
        .distinct()
        .select(
            surrogate_key(key).alias("channel_id"),
            key,
            key.alias("channel_name"),
            F.coalesce(_lookup(taxonomy, 0)[key], fallback_label).alias("channel_label"),
            F.coalesce(_lookup(taxonomy, 1)[key], F.lit(OTHER_CHANNEL_TYPE)).alias("channel_type"),
        )
    )


def fact_touchpoints(staged_events: DataFrame) -> DataFrame:
    """The clicks of the cleaned clickstream, keyed by user, time and campaign; not deduplicated."""
    return staged_events.where(F.col("is_click") == 1).select(
        surrogate_key("user_id", "click_timestamp_rel", "campaign_id").alias("touchpoint_id"),
        *TOUCHPOINT_COLUMNS[1:],
    )


def converting_journey_clicks(touchpoints: DataFrame) -> DataFrame:
    """Clicks of converting journeys that name their conversion."""
    return touchpoints.where((F.col("is_conversion_journey") == 1) & F.col("conversion_id").isNotNull())


def journey_rollup(df: DataFrame) -> DataFrame:
    """Per ``(user_id, conversion_id)``: declared length, click time range, conversion time, cost.

    Accepts converting clicks, or earlier output of this function: every
    aggregate is a max, min or sum of the same-named column, so partial
    rollups of separate batches merge by applying it again.
    """
    if "total_touches" not in df.columns:
        df = df.select(
            "user_id", "conversion_id",
            F.col("total_clicks_in_journey").alias("total_touches"),
            F.col("click_timestamp_rel").alias("first_touch_rel"),
            F.col("click_timestamp_rel").alias("last_touch_rel"),
            "conversion_timestamp_rel",
            F.col("click_cost").cast("decimal(38,12)").alias("total_journey_cost"),
            "cost_per_order",
        )
    return df.groupBy("user_id", "conversion_id").agg(
        F.max("total_touches").alias("total_touches"),
        F.min("first_touch_rel").alias("first_touch_rel"),
        F.max("last_touch_rel").alias("last_touch_rel"),
        F.max("conversion_timestamp_rel").alias("conversion_timestamp_rel"),
        F.sum("total_journey_cost").cast("decimal(38,12)").alias("total_journey_cost"),
        F.max("cost_per_order").alias("cost_per_order"),
    )


def finish_conversions(rollup: DataFrame) -> DataFrame:
    """Add the journey key and span to a journey rollup, in output column order."""
    return rollup.select(
        surrogate_key("user_id", "conversion_id").alias("conversion_key"),
        "user_id", "conversion_id", "total_touches", "first_touch_rel", "last_touch_rel",
        "conversion_timestamp_rel",
        (F.col("last_touch_rel") - F.col("first_touch_rel")).alias("journey_span_seconds"),
        "total_journey_cost", "cost_per_order",
    )


def fact_conversions(touchpoints: DataFrame) -> DataFrame:
    """One row per conversion journey: touches, click time range, span, cost and cost per order."""
    return finish_conversions(journey_rollup(converting_journey_clicks(touchpoints)))


def fact_orders(orders: DataFrame, payments: DataFrame, items: DataFrame) -> DataFrame:
    """One row per cleaned order with its summed payments, item count, item value and freight.

    Payments and items are aggregated per order first, so the two left joins
    meet one row per order each and cannot fan out; all three inputs are
    shuffled on ``order_id`` once and joined without further exchanges.
    """
    paid = payments.groupBy("order_id").agg(F.sum("payment_value_brl").alias("total_revenue_brl"))
    sold = items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.sum("item_price_brl").alias("items_value_brl"),
        F.sum("freight_brl").alias("freight_total_brl"),
    )
    zero = F.lit(0).cast("decimal(28,2)")
    return (
        orders.join(paid, "order_id", "left")
        .join(sold, "order_id", "left")
        .select(
            "order_id", "customer_id",
            F.col("purchase_date").alias("date_id"),
            "order_status", "purchased_at", "approved_at", "shipped_at", "delivered_at",
            "estimated_delivery_date",
            F.coalesce("total_revenue_brl", zero).cast("decimal(28,2)").alias("total_revenue_brl"),
            F.coalesce("item_count", F.lit(0).cast("bigint")).alias("item_count"),
            F.coalesce("items_value_brl", zero).cast("decimal(28,2)").alias("items_value_brl"),
            F.coalesce("freight_total_brl", zero).cast("decimal(28,2)").alias("freight_total_brl"),
            F.coalesce(F.col("order_status") == "delivered", F.lit(False)).alias("is_delivered"),
        )
    )


def fact_leads(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Each lead joined to its closed deals (one row per deal row), with its channel's key.

    ``is_closed`` is whether a deal matched; ``days_to_close`` is won date
    minus first contact, possibly negative, NULL if either date is NULL.

    Repeated deal rows are collapsed to one row with a copy count before the
    join and expanded again after it, so a lead with very many copies of a
    deal sends one row, not all of them, through the join's shuffle.
    """
    won = deals.groupBy(*deals.columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn("_deal", F.lit(True))
    channel = F.col("acquisition_channel")
    joined = leads.join(won, "mql_id", "left").withColumn(
        "channel_id", F.when(channel.isNotNull(), surrogate_key(channel)))
    repeated = joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1)))))
    return repeated.select(
        "mql_id",
        F.col("first_contact_date").alias("date_id"),
        "first_contact_date", "acquisition_channel", "channel_id", "seller_id", "won_date",
        "business_segment", "lead_type", "lead_behaviour_profile", "business_type",
        "declared_catalog_size", "declared_monthly_revenue_brl",
        F.coalesce("_deal", F.lit(False)).alias("is_closed"),
        F.datediff("won_date", "first_contact_date").alias("days_to_close"),
    )
