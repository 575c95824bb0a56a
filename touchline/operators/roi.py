"""Campaign cost and channel value reports.

Distinct counts are taken in two steps — first to the ``(group, entity)``
grain, then to the group — so each shuffle carries partial aggregates and a
hot campaign or channel never funnels raw rows through one task. Joins meet
pre-aggregated sides (orders per buyer, items per seller and order), so
their size is bounded by distinct keys rather than detail rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.numeric import dec, pct, ratio, round_half_up


def _nulls_last(name: str) -> Column:
    return F.col(name).asc_nulls_last()


# --- campaign cost per acquisition -------------------------------------------------------------

def campaign_user_rollup(df: DataFrame) -> DataFrame:
    """Per ``(campaign_id, user_id)``: clicks, spend and conversion flags.

    Accepts touchpoints, or earlier output of this function: the aggregates
    are sums and ORs of same-named columns, so rollups of separate batches
    merge by applying it again.
    """
    if "clicks" not in df.columns:
        conv = F.col("is_conversion_journey") == 1
        p, n = F.col("click_position"), F.col("total_clicks_in_journey")
        df = df.select(
            "campaign_id", "user_id",
            F.lit(1).cast("bigint").alias("clicks"),
            F.col("click_cost").cast(dec(12)).alias("spend"),
            F.coalesce(conv, F.lit(False)).alias("converting"),
            F.coalesce(conv & (p == n), F.lit(False)).alias("last_click"),
            F.coalesce(conv & (p == 1), F.lit(False)).alias("first_click"),
            F.when(conv, F.col("click_cost")).cast(dec(12)).alias("converting_spend"),
            conv.cast("bigint").alias("converting_clicks"),
        )
    return df.groupBy("campaign_id", "user_id").agg(
        F.sum("clicks").alias("clicks"),
        F.sum("spend").cast(dec(12)).alias("spend"),
        F.bool_or("converting").alias("converting"),
        F.bool_or("last_click").alias("last_click"),
        F.bool_or("first_click").alias("first_click"),
        F.sum("converting_spend").cast(dec(12)).alias("converting_spend"),
        F.sum("converting_clicks").alias("converting_clicks"),
    )


def campaign_cpa_from_rollup(rollup: DataFrame) -> DataFrame:
    """The campaign CPA report from a ``campaign_user_rollup``."""
    per_campaign = rollup.groupBy("campaign_id").agg(
        F.sum("clicks").alias("total_impressions"),
        F.count(F.lit(1)).alias("unique_users_reached"),
        F.count_if("converting").alias("converting_users"),
        F.count_if("last_click").alias("last_click_conversions"),
        F.count_if("first_click").alias("first_click_conversions"),
        F.sum("spend").alias("spend"),
        F.sum("converting_spend").alias("converting_spend"),
        F.sum("converting_clicks").alias("converting_clicks"),
    )
    spend = F.col("spend")
    return per_campaign.select(
        "campaign_id",
        "total_impressions", "unique_users_reached", "converting_users",
        "last_click_conversions", "first_click_conversions",
        round_half_up(spend, 2).alias("total_spend"),
        ratio(spend, F.col("last_click_conversions"), 2).alias("cpa_last_click"),
        ratio(spend, F.col("first_click_conversions"), 2).alias("cpa_first_click"),
        pct(F.col("converting_users"), F.col("unique_users_reached"), 4).alias("conversion_rate_pct"),
        F.coalesce(
            ratio(F.col("converting_spend"), F.col("converting_clicks"), 4),
            F.lit(0).cast(dec(4)),
        ).alias("avg_cpc_converting"),
    ).orderBy(F.col("total_spend").desc(), _nulls_last("campaign_id"))


def campaign_cpa(touchpoints: DataFrame) -> DataFrame:
    """Per campaign over all clicks: reach, converters, spend, two CPAs, conversion rate, mean CPC.

    ``total_impressions`` counts clicks: impressions never reach the
    touchpoints. The two CPAs divide the campaign's whole spend by its
    last-click and first-click converters.
    """
    return campaign_cpa_from_rollup(campaign_user_rollup(touchpoints))


def daily_campaign_spend(touchpoints: DataFrame) -> DataFrame:
    """Clicks, users, converting clicks and spend per campaign and relative day (86,400 s)."""
    day = F.floor(F.col("click_timestamp_rel") / F.lit(86400)).cast("bigint")
    per_user = touchpoints.groupBy("campaign_id", day.alias("day_index"), "user_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.count_if(F.col("is_conversion_journey") == 1).alias("converting_clicks"),
        F.sum("click_cost").alias("spend"),
    )
    return per_user.groupBy("campaign_id", "day_index").agg(
        F.sum("clicks").alias("clicks"),
        F.count(F.lit(1)).alias("users"),
        F.sum("converting_clicks").alias("converting_clicks"),
        F.sum("spend").cast(dec(12)).alias("spend"),
    )


# --- lead channels -----------------------------------------------------------------------------

def _with_channel_labels(df: DataFrame, channels: DataFrame, with_id: bool) -> DataFrame:
    labels = channels.select(
        F.col("channel_key").alias("acquisition_channel"),
        *(["channel_id"] if with_id else []), "channel_label", "channel_type",
    )
    return df.join(labels, "acquisition_channel", "left")


def channel_funnel(leads: DataFrame, channels: DataFrame) -> DataFrame:
    """Lead funnel per channel (NULL channel its own row): leads, closed, open, rate, days, revenue."""
    closed = F.col("is_closed")
    rev = F.col("declared_monthly_revenue_brl")
    per_channel = leads.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("total_leads"),
        F.count_if(closed).alias("closed_deals"),
        F.sum("days_to_close").alias("days_sum"),
        F.count("days_to_close").alias("days_n"),
        F.sum(F.when(closed, rev)).alias("rev_sum"),
        F.count(F.when(closed, rev)).alias("rev_n"),
    )
    zero1, zero2 = F.lit(0).cast(dec(1)), F.lit(0).cast(dec(2))
    report = per_channel.select(
        "acquisition_channel", "total_leads", "closed_deals",
        (F.col("total_leads") - F.col("closed_deals")).alias("open_leads"),
        pct(F.col("closed_deals"), F.col("total_leads"), 2).alias("conversion_rate_pct"),
        F.coalesce(ratio(F.col("days_sum"), F.col("days_n"), 1), zero1).alias("avg_days_to_close"),
        F.coalesce(ratio(F.col("rev_sum"), F.col("rev_n"), 2), zero2).alias("avg_deal_revenue_brl"),
        F.coalesce(round_half_up(F.col("rev_sum"), 2), zero2).alias("total_pipeline_brl"),
    )
    return _with_channel_labels(report, channels, with_id=True).select(
        "acquisition_channel", "channel_id", "channel_label", "channel_type", "total_leads", "closed_deals",
        "open_leads", "conversion_rate_pct", "avg_days_to_close", "avg_deal_revenue_brl", "total_pipeline_brl",
    ).orderBy(F.col("total_leads").desc(), _nulls_last("acquisition_channel"))


def _buyer_seller_matches(leads: DataFrame, orders: DataFrame) -> DataFrame:
    """Per channel: delivered orders placed under a won seller's id, and their revenue.

    A match pairs a delivered order with a lead row of the channel whose
    seller id equals the order's buyer id. Both sides are aggregated to one
    row per id before the join: orders per buyer (distinct orders, revenue of
    every order row) and lead rows per (channel, seller). Revenue then counts
    once per matching lead row, as the pairwise definition requires.
    """
    per_buyer = orders.where(F.col("is_delivered")).groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_revenue_brl").alias("revenue"),
    )
    sellers = (
        leads.where(F.col("acquisition_channel").isNotNull() & F.col("seller_id").isNotNull())
        .groupBy("acquisition_channel", "seller_id")
        .agg(F.count(F.lit(1)).alias("lead_rows"))
    )
    matched = sellers.join(per_buyer, sellers["seller_id"] == per_buyer["customer_id"])
    return matched.groupBy("acquisition_channel").agg(
        F.sum("orders").alias("orders_generated"),
        F.sum(F.col("revenue") * F.col("lead_rows")).alias("gmv"),
    )


def channel_value(leads: DataFrame, orders: DataFrame, channels: DataFrame, count_leads: str = "closed",
                  items: DataFrame | None = None) -> DataFrame:
    """Per channel: declared revenue of won sellers, annual potential, and orders they placed as buyers.

    ``count_leads="closed"`` counts only closed leads, so ``total_leads``
    equals ``closed_deals`` and channels without a deal are absent;
    ``"all"`` counts every lead so the conversion rate is meaningful.
    By default an order matches when its buyer id equals a won seller's id.
    Given ``items``, orders and GMV instead come from the items the won
    sellers sold in delivered orders (see ``channel_seller_gmv``).
    """
    if count_leads not in ("closed", "all"):
        raise ValueError("count_leads must be 'closed' or 'all'")
    closed = F.col("is_closed")
    base = leads.where(closed) if count_leads == "closed" else leads
    rev = F.when(closed, F.col("declared_monthly_revenue_brl"))
    per_channel = base.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("total_leads"),
        F.count_if(closed).alias("closed_deals"),
        F.sum(rev).alias("rev_sum"),
        F.count(rev).alias("rev_n"),
    )
    matches = _buyer_seller_matches(base, orders) if items is None else _seller_item_matches(base, orders, items)
    zero2 = F.lit(0).cast(dec(2))
    report = per_channel.join(matches, "acquisition_channel", "left").select(
        "acquisition_channel", "total_leads", "closed_deals",
        pct(F.col("closed_deals"), F.col("total_leads"), 2).alias("conversion_rate_pct"),
        F.coalesce(ratio(F.col("rev_sum"), F.col("rev_n"), 2), zero2)
        .alias("avg_declared_monthly_rev_brl"),
        F.coalesce(round_half_up(F.col("rev_sum"), 2), zero2).alias("total_declared_monthly_rev_brl"),
        F.coalesce(round_half_up(F.col("rev_sum") * F.lit(12), 2), zero2).alias("annual_revenue_potential_brl"),
        F.coalesce("orders_generated", F.lit(0).cast("bigint")).alias("orders_generated"),
        F.coalesce(round_half_up(F.col("gmv"), 2), zero2).alias("gmv_brl"),
    )
    return _with_channel_labels(report, channels, with_id=False).select(
        "acquisition_channel", "channel_label", "channel_type", "total_leads", "closed_deals",
        "conversion_rate_pct", "avg_declared_monthly_rev_brl", "total_declared_monthly_rev_brl",
        "annual_revenue_potential_brl", "orders_generated", "gmv_brl",
    ).orderBy(F.col("annual_revenue_potential_brl").desc(), _nulls_last("acquisition_channel"))


def _seller_item_matches(leads: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per channel: delivered orders holding items sold by the channel's won sellers, and those items' value.

    Items are first reduced to one row per ``(seller, order)`` of a
    delivered order, which bounds the join with the won sellers by distinct
    pairs; an order with items from several sellers contributes only the
    matching sellers' items.
    """
    pairs = (
        leads.where(F.col("is_closed") & F.col("acquisition_channel").isNotNull() & F.col("seller_id").isNotNull())
        .select("acquisition_channel", "seller_id").distinct()
    )
    delivered = orders.where(F.col("is_delivered")).select("order_id").distinct()
    sold = (
        items.join(delivered, "order_id", "left_semi")
        .groupBy("seller_id", "order_id")
        .agg(F.sum("item_total_brl").alias("gmv"))
    )
    return pairs.join(sold, "seller_id").groupBy("acquisition_channel").agg(
        F.count_distinct("order_id").alias("orders_generated"),
        F.sum("gmv").alias("gmv"),
    )


def channel_seller_gmv(leads: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Marketplace sales of sellers won through each channel: delivered orders and item revenue."""
    won = leads.where(F.col("is_closed") & F.col("acquisition_channel").isNotNull())
    won_sellers = won.groupBy("acquisition_channel").agg(F.count_distinct("seller_id").alias("won_sellers"))
    per_channel = _seller_item_matches(leads, orders, items)
    return won_sellers.join(per_channel, "acquisition_channel", "left").select(
        "acquisition_channel", "won_sellers",
        F.coalesce("orders_generated", F.lit(0).cast("bigint")).alias("orders_generated"),
        F.coalesce(round_half_up(F.col("gmv"), 2), F.lit(0).cast(dec(2))).alias("gmv_brl"),
    )


def won_seller_activity(leads: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per channel: how soon won sellers make their first delivered sale after the win.

    A won seller is a closed lead's (channel, seller, won date). Its first
    sale is the earliest purchase date, on or after the won date, of a
    delivered order holding one of the seller's items. Items are reduced to
    distinct (seller, purchase date) pairs before they meet the won sellers,
    so a hot seller sends one row per selling day, not per item.
    Per non-NULL channel: distinct won sellers, those with a sale since the
    win, and the mean days to that first sale (1 place, NULL if none).
    """
    won = (
        leads.where(F.col("is_closed") & F.col("acquisition_channel").isNotNull() & F.col("seller_id").isNotNull())
        .select("acquisition_channel", "seller_id", "won_date").distinct()
    )
    delivered = orders.where(F.col("is_delivered")).select("order_id", F.col("date_id").alias("sale_date"))
    selling_days = items.select("order_id", "seller_id").join(delivered, "order_id") \
        .select("seller_id", "sale_date").distinct()
    first_sale = (
        won.join(selling_days, "seller_id", "left")
        .where(F.col("sale_date").isNull() | (F.col("sale_date") >= F.col("won_date")))
        .groupBy("acquisition_channel", "seller_id", "won_date")
        .agg(F.min("sale_date").alias("first_sale"))
    )
    per_seller = won.join(first_sale, ["acquisition_channel", "seller_id", "won_date"], "left").groupBy(
        "acquisition_channel", "seller_id").agg(
        F.min(F.datediff("first_sale", "won_date")).alias("days"))
    per_channel = per_seller.groupBy("acquisition_channel").agg(
        F.count(F.lit(1)).alias("won_sellers"),
        F.count("days").alias("selling_sellers"),
        F.sum("days").alias("days_sum"),
    )
    return per_channel.select(
        "acquisition_channel", "won_sellers", "selling_sellers",
        ratio(F.col("days_sum"), F.col("selling_sellers"), 1).alias("avg_days_to_first_sale"),
    )


def lead_cohort_funnel(leads: DataFrame) -> DataFrame:
    """Monthly first-contact cohorts per channel: distinct leads, distinct closed leads, rate, days."""
    month = F.date_format("first_contact_date", "yyyy-MM")
    per_lead = leads.groupBy(month.alias("cohort_month"), "acquisition_channel", "mql_id").agg(
        F.bool_or("is_closed").alias("closed"),
        F.sum("days_to_close").alias("days_sum"),
        F.count("days_to_close").alias("days_n"),
    )
    per_cohort = per_lead.groupBy("cohort_month", "acquisition_channel").agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if("closed").alias("closed_leads"),
        F.sum("days_sum").alias("days_sum"),
        F.sum("days_n").alias("days_n"),
    )
    return per_cohort.select(
        "cohort_month", "acquisition_channel", "leads", "closed_leads",
        pct(F.col("closed_leads"), F.col("leads"), 2).alias("conversion_rate_pct"),
        ratio(F.col("days_sum"), F.col("days_n"), 1).alias("avg_days_to_close"),
    )


def monthly_order_revenue(orders: DataFrame) -> DataFrame:
    """Orders, delivered orders, payments, item value and freight per purchase month.

    Repeated order rows are copies, so each order is reduced to one row
    (keyed by month and id) before the monthly totals.
    """
    month = F.date_format("date_id", "yyyy-MM")
    per_order = orders.groupBy(month.alias("year_month"), "order_id").agg(
        F.bool_or("is_delivered").alias("delivered"),
        F.max("total_revenue_brl").alias("revenue"),
        F.max("items_value_brl").alias("items_value"),
        F.max("freight_total_brl").alias("freight"),
    )
    per_month = per_order.groupBy("year_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if("delivered").alias("delivered_orders"),
        F.sum("revenue").alias("revenue"),
        F.sum("items_value").alias("items_value"),
        F.sum("freight").alias("freight"),
    )
    return per_month.select(
        "year_month", "orders", "delivered_orders",
        round_half_up(F.col("revenue"), 2).alias("revenue_brl"),
        round_half_up(F.col("items_value"), 2).alias("items_value_brl"),
        round_half_up(F.col("freight"), 2).alias("freight_brl"),
        ratio(F.col("revenue"), F.col("orders"), 2).alias("avg_order_value_brl"),
    )
