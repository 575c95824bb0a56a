"""Runnable jobs: each takes a session and the folder of raw source tables.

A job reads the raw Parquet tables it needs, composes operators into one
lazy plan and returns the result DataFrame. Jobs that maintain tables write
them through a ``TableStore`` under the session's shared warehouse root
(``touchline.sources.store.shared_root``) and return what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators import attribution as at
from touchline.operators import (
    acquisition, audiences, journeys, open_journeys, paths, profiling, quality, reach, roi, sales_cube, spend_levels, staging, star,
    time_to_close, uncertainty)
from touchline.plans import build as _build
from touchline.plans import catalog
from touchline.sources import loader
from touchline.sources.store import TableStore, read_table, shared_root
from touchline.sources.tables import LandedSources, Sources


# --- staged inputs -----------------------------------------------------------------------------

def _touchpoints(src: Sources, position_base: int = 1) -> DataFrame:
    return star.fact_touchpoints(staging.stage_events(src.clickstream, position_base))


def _channels(src: Sources) -> DataFrame:
    return star.dim_channel(staging.stage_leads(src[schemas.LEADS]))


def _fact_leads(src: Sources) -> DataFrame:
    leads = staging.stage_leads(src[schemas.LEADS])
    return star.fact_leads(leads, staging.stage_deals(src[schemas.DEALS]))


def _fact_orders(src: Sources) -> DataFrame:
    return star.fact_orders(
        staging.stage_orders(src[schemas.ORDERS]),
        staging.stage_payments(src[schemas.PAYMENTS]),
        staging.stage_items(src[schemas.ITEMS]),
    )


def _present(spark: SparkSession, source_dir: str, names: list[str]) -> dict[str, DataFrame | None]:
    src = Sources(spark, source_dir)
    return {name: src.get(name) for name in names}


# --- staging -----------------------------------------------------------------------------------

def stage_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned clickstream: rows without user or time dropped, columns renamed and typed, -1 sentinels as NULL."""
    return staging.stage_events(Sources(spark, source_dir).clickstream)


def stage_events_zero_based(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned clickstream for sources whose click positions start at 0, shifted to 1-based."""
    return staging.stage_events(Sources(spark, source_dir).clickstream, position_base=0)


def stage_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned qualified leads with the origin normalised into an acquisition channel."""
    return staging.stage_leads(Sources(spark, source_dir)[schemas.LEADS])


def stage_deals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned closed deals: won date, normalised categories, catalog size and revenue as money."""
    return staging.stage_deals(Sources(spark, source_dir)[schemas.DEALS])


def stage_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned orders: normalised status, parsed timestamps, purchase and estimated delivery dates."""
    return staging.stage_orders(Sources(spark, source_dir)[schemas.ORDERS])


def stage_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned payments: normalised type and the value as money (NULL as zero)."""
    return staging.stage_payments(Sources(spark, source_dir)[schemas.PAYMENTS])


def stage_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned order items: price and freight as money (NULL as zero) and their sum."""
    return staging.stage_items(Sources(spark, source_dir)[schemas.ITEMS])


# --- dimensions and facts ----------------------------------------------------------------------

def dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The calendar dimension; it reads no source."""
    return star.dim_date(spark)


def dim_channel(spark: SparkSession, source_dir: str) -> DataFrame:
    """The acquisition channel dimension: one row per channel with a hashed id, label and type."""
    return _channels(Sources(spark, source_dir))


def dim_channel_social_alias(spark: SparkSession, source_dir: str) -> DataFrame:
    """The channel dimension with the 'social' origin labelled and typed as social media."""
    leads = staging.stage_leads(Sources(spark, source_dir)[schemas.LEADS])
    return star.dim_channel(leads, star.CHANNEL_TAXONOMY_SOCIAL_ALIAS)


def fact_touchpoints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the touchpoints table once and return it as later readers see it."""
    store = TableStore(spark, shared_root(spark))
    rec = store.publish(_touchpoints(Sources(spark, source_dir)), "fact_touchpoints", "fact",
                        partition_by=_build.PARTITIONS["fact_touchpoints"])
    return read_table(spark, rec)


def fact_conversions(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per conversion journey: declared touches, click time range, span, cost, cost per order."""
    return star.fact_conversions(_touchpoints(Sources(spark, source_dir)))


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per order with summed payments, item count, item value and freight, and a delivered flag."""
    return _fact_orders(Sources(spark, source_dir))


def fact_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each lead with its closed deals and channel, a closed flag and the days from first contact to win."""
    return _fact_leads(Sources(spark, source_dir))


# --- attribution -------------------------------------------------------------------------------

def attribution_last_click(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users credited to the campaign of their converting journey's last click."""
    return at.attribution_last_click(_touchpoints(Sources(spark, source_dir)))


def attribution_first_click(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct users credited to the campaign of their converting journey's first click."""
    return at.attribution_first_click(_touchpoints(Sources(spark, source_dir)))


def attribution_last_click_by_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last-click attribution counting each user's conversions separately."""
    return at.attribution_last_click(_touchpoints(Sources(spark, source_dir)), count="conversions")


def attribution_first_click_by_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-click attribution counting each user's conversions separately."""
    return at.attribution_first_click(_touchpoints(Sources(spark, source_dir)), count="conversions")


def attribution_linear(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each conversion split equally over its journey's clicks, summed per campaign."""
    return at.attribution_linear(_touchpoints(Sources(spark, source_dir)))


def attribution_time_decay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clicks weighted by closeness to the journey end (half-life 7 positions), normalised per user."""
    return at.attribution_time_decay(_touchpoints(Sources(spark, source_dir)))


def attribution_time_decay_by_journey(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time-decay attribution normalised per journey, so every journey hands out one conversion."""
    return at.attribution_time_decay(_touchpoints(Sources(spark, source_dir)), normalize_by="journey")


def attribution_position_based(spark: SparkSession, source_dir: str) -> DataFrame:
    """40% to the first and last click, 20% shared by the middle clicks, summed per campaign."""
    return at.attribution_position_based(_touchpoints(Sources(spark, source_dir)))


def attribution_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the comparison table, sorted by campaign and model, and return it in that order."""
    store = TableStore(spark, shared_root(spark))
    rec = store.publish(at.attribution_comparison(_touchpoints(Sources(spark, source_dir))),
                        "attribution_comparison", "mart")
    return spark.read.parquet(rec.path).orderBy(F.col("campaign_id").asc_nulls_last(), "attribution_model")


def campaign_attribution_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each model's credited conversions, spend and CPA per campaign and relative week of the click."""
    return at.attribution_by_week(_touchpoints(Sources(spark, source_dir)))


def attribution_model_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign: how many models credit it and how far their credited conversions spread."""
    return at.attribution_model_spread(at.attribution_comparison(_touchpoints(Sources(spark, source_dir))))


# --- campaign and channel reports --------------------------------------------------------------

def campaign_cpa(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per campaign over all clicks: reach, converters, spend, two costs per acquisition, conversion rate."""
    return roi.campaign_cpa(_touchpoints(Sources(spark, source_dir)))


def daily_campaign_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clicks, users, converting clicks and spend per campaign and relative day."""
    return roi.daily_campaign_spend(_touchpoints(Sources(spark, source_dir)))


def top_conversion_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion journeys counted by their ordered sequence of clicked campaigns, with spend."""
    return journeys.top_conversion_paths(_touchpoints(Sources(spark, source_dir)))


def conversion_lag_by_campaign(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per last-click campaign: how long after the last click journeys convert (mean, median, p90, max)."""
    return journeys.conversion_lag_by_campaign(_touchpoints(Sources(spark, source_dir)))


def journey_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion journeys whose clicks disagree with their declared length or positions."""
    return journeys.journey_consistency(_touchpoints(Sources(spark, source_dir)))


def channel_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead funnel per channel: leads, closed and open, rate, days to close, declared revenue."""
    src = Sources(spark, source_dir)
    return roi.channel_funnel(_fact_leads(src), _channels(src))


def channel_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel, closed leads' declared revenue and annual potential, and orders their sellers placed."""
    src = Sources(spark, source_dir)
    return roi.channel_value(_fact_leads(src), _fact_orders(src), _channels(src))


def channel_value_all_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Channel value counting every lead, so the rate is meaningful and deal-less channels appear."""
    src = Sources(spark, source_dir)
    return roi.channel_value(_fact_leads(src), _fact_orders(src), _channels(src), count_leads="all")


def channel_value_seller_gmv(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered orders and item revenue sold by the sellers each channel won."""
    src = Sources(spark, source_dir)
    return roi.channel_seller_gmv(_fact_leads(src), _fact_orders(src), staging.stage_items(src[schemas.ITEMS]))


def channel_won_seller_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel: won sellers, those selling since the win, and the mean days to their first sale."""
    src = Sources(spark, source_dir)
    return roi.won_seller_activity(_fact_leads(src), _fact_orders(src), staging.stage_items(src[schemas.ITEMS]))


def lead_cohort_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly first-contact cohorts per channel: distinct leads, closed leads, rate, days to close."""
    return roi.lead_cohort_funnel(_fact_leads(Sources(spark, source_dir)))


def monthly_order_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders, delivered orders, payments, item value and freight per purchase month."""
    return roi.monthly_order_revenue(_fact_orders(Sources(spark, source_dir)))


def customer_acquisition_cost(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marketing spend per customer won, per channel, where the spend is known."""
    src = Sources(spark, source_dir)
    booked = src.get(schemas.SPEND)
    spend = None if booked is None else acquisition.stage_spend(booked)
    return acquisition.customer_acquisition_cost(_touchpoints(src), _fact_leads(src), _channels(src), spend)


def channel_payback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Marketing spend and sales of won sellers per channel and month, with running totals."""
    src = Sources(spark, source_dir)
    return acquisition.channel_payback(acquisition.stage_spend(src[schemas.SPEND]), _fact_leads(src), _fact_orders(src),
                                       staging.stage_items(src[schemas.ITEMS]))


def campaign_audience_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of campaigns that reach the same people, with the shared users' part of the smaller audience."""
    return audiences.campaign_audience_overlap(_touchpoints(Sources(spark, source_dir)))


def frequency_cap_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each cap on displays per user would save in spend and lose in last clicks, per campaign."""
    return audiences.frequency_cap_effect(staging.stage_events(Sources(spark, source_dir).clickstream))


def markov_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Campaigns credited by the conversions that would be lost without them."""
    return paths.markov_attribution(_touchpoints(Sources(spark, source_dir)))


def stitch_journeys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write journeys built from the bare clicks and conversions as touchpoints for the attribution models; return them."""
    events = staging.stage_events(Sources(spark, source_dir).clickstream)
    clicks = events.where(F.col("is_click") == 1)
    conversions = events.where("conversion_id IS NOT NULL").groupBy("user_id", "conversion_id").agg(
        F.max("conversion_timestamp_rel").alias("conversion_timestamp_rel"))
    stitched = paths.stitch_journeys(clicks, conversions)
    store = TableStore(spark, shared_root(spark))
    record = store.publish(stitched.withColumn("is_conversion_journey", F.lit(1)), "stitched_touchpoints", "fact")
    return read_table(spark, record).drop("is_conversion_journey")


def lead_time_to_close(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel, the share of leads that has closed within any number of days, open leads included."""
    src = Sources(spark, source_dir)
    return time_to_close.lead_time_to_close(staging.stage_leads(src[schemas.LEADS]), staging.stage_deals(src[schemas.DEALS]))


def campaign_cpa_confidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each campaign's last-click cost per acquisition with a 95% range."""
    return uncertainty.campaign_cpa_confidence(_touchpoints(Sources(spark, source_dir)))


def campaign_reach_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a summary of each campaign's users per day; tell from those how many it reached between any two days."""
    store = TableStore(spark, shared_root(spark))
    record = store.publish(reach.daily_reach(_touchpoints(Sources(spark, source_dir))), "daily_campaign_reach", "summary")
    return reach.reach_by_period(read_table(spark, record))


def open_journeys_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversion journeys that open, end and are under way in every hour."""
    return open_journeys.open_journeys_by_hour(fact_conversions(spark, source_dir))


def spend_level_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs of days on which a campaign's daily spend kept one level."""
    return spend_levels.spend_level_changes(daily_campaign_spend(spark, source_dir))


def won_seller_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales of won sellers by channel, month and seller at every level of detail."""
    src = Sources(spark, source_dir)
    return sales_cube.won_seller_sales_cube(_fact_leads(src), _fact_orders(src), staging.stage_items(src[schemas.ITEMS]))


# --- quality -----------------------------------------------------------------------------------

def _built_tables(spark: SparkSession, src: Sources) -> dict[str, DataFrame]:
    return _build.build_tables(spark, src)


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The build's 33 key assertions (unique and not-NULL) evaluated on freshly built tables."""
    return quality.quality_report(_built_tables(spark, Sources(spark, source_dir)))


def duplicate_key_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every value repeated in a column the build declares unique, with its count."""
    return quality.duplicate_key_values(_built_tables(spark, Sources(spark, source_dir)))


def readiness_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pre-build check that the sources and the columns the build needs are present."""
    return quality.readiness_report(spark, _present(spark, source_dir, schemas.BUILD_SOURCES))


def column_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clickstream's columns against the 22 expected raw columns: OK, MISSING or EXTRA."""
    return quality.column_check(spark, Sources(spark, source_dir).clickstream)


def source_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each source's presence, row count and column count."""
    names = [schemas.CLICKSTREAM, schemas.LEADS, schemas.DEALS, schemas.ORDERS, schemas.ITEMS,
             schemas.PAYMENTS, schemas.BUYERS, schemas.SELLERS]
    return quality.source_inventory(spark, _present(spark, source_dir, names))


def staging_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the rows staging drops and write them, unchanged, to one quarantine table per source."""
    src = Sources(spark, source_dir)
    raws = {name: src[name] for name in staging.KEPT_ROWS}
    store = TableStore(spark, shared_root(spark))
    for name, raw in raws.items():
        store.publish(staging.rejected_rows(raw, name), f"{name}_rejects", "quarantine")
    return quality.staging_rejects(raws)


def orphan_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child rows whose parent key is absent, per foreign-key relation of the sources."""
    src = Sources(spark, source_dir)
    return quality.orphan_rows({name: src[name] for name in
                                (schemas.LEADS, schemas.DEALS, schemas.ORDERS, schemas.PAYMENTS,
                                 schemas.ITEMS, schemas.SELLERS)})


def lead_deal_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of qualified leads that appear among closed deals."""
    src = Sources(spark, source_dir)
    return quality.key_overlap(src[schemas.LEADS], src[schemas.DEALS], "mql_id", "mql_id", "rows", 1)


def deal_seller_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of closed-deal sellers that have a seller record."""
    src = Sources(spark, source_dir)
    return quality.key_overlap(src[schemas.DEALS], src[schemas.SELLERS], "seller_id", "seller_id", "distinct", 0)


# --- profiling ---------------------------------------------------------------------------------

def _all_raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    src = Sources(spark, source_dir)
    return {name: src[name] for name in schemas.ALL_SOURCES}


def profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of every source: type, NULL count and share, exact distinct count."""
    return profiling.profile_columns(_all_raw(spark, source_dir))


def approx_profile_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per column of every source: type, NULL count and share, approximate distinct count."""
    return profiling.approx_profile_columns(_all_raw(spark, source_dir))


def flag_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequencies of the raw click and conversion flag values."""
    return profiling.flag_value_counts(Sources(spark, source_dir).clickstream)


def flag_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Click rate and conversion rate of the raw clickstream."""
    return profiling.flag_rates(Sources(spark, source_dir).clickstream)


def origin_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequencies of the normalised lead origins."""
    return profiling.value_counts(Sources(spark, source_dir)[schemas.LEADS], "origin", normalize_text=True)


def order_status_value_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequencies of the raw order statuses exactly as stored."""
    return profiling.value_counts(Sources(spark, source_dir)[schemas.ORDERS], F.col("order_status"))


def journey_length_top10(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most frequent raw journey lengths among clicks."""
    return profiling.journey_length_top10(Sources(spark, source_dir).clickstream)


def journey_length_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, deviation, min, interpolated quartiles and max of raw journey lengths."""
    return profiling.journey_length_stats(Sources(spark, source_dir).clickstream)


def approx_journey_length_quartiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles of raw journey lengths, with exact count, min and max."""
    return profiling.approx_journey_length_quartiles(Sources(spark, source_dir).clickstream)


def approx_campaign_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact clicks and approximate users and converting users per campaign."""
    return profiling.approx_campaign_reach(_touchpoints(Sources(spark, source_dir)))


def timestamp_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Range of the clickstream's relative time in seconds and hours, and missing times."""
    return profiling.timestamp_range(Sources(spark, source_dir).clickstream)


def declared_revenue_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Range of closed deals' declared monthly revenue and its missing values."""
    return profiling.numeric_range(Sources(spark, source_dir)[schemas.DEALS], "declared_monthly_revenue")


def order_date_ranges(spark: SparkSession, source_dir: str) -> DataFrame:
    """Earliest and latest day, and missing or unparsable values, of each order date column."""
    return profiling.date_ranges(Sources(spark, source_dir)[schemas.ORDERS])


def preview_clicks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first three raw click rows in a fixed order."""
    return profiling.preview_clicks(Sources(spark, source_dir).clickstream)


# --- loading and building ----------------------------------------------------------------------

def load_raw_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land every source as a raw table under the shared warehouse and report rows per source."""
    store = TableStore(spark, shared_root(spark))
    return loader.load_raw(spark, source_dir, schemas.ALL_SOURCES, store)


def build_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build every dimension, fact and mart as a full-refresh table; report what was written."""
    store = TableStore(spark, shared_root(spark))
    return _build.build_warehouse(spark, source_dir, store).report


def query_tables_by_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load and build everything, name it in SQL as ``schema.table``, and report what SQL finds under each name."""
    store = TableStore(spark, shared_root(spark))
    loader.load_raw(spark, source_dir, schemas.ALL_SOURCES, store)
    _build.build_warehouse(spark, LandedSources(store), store)
    catalog.refresh_names(store)
    return catalog.list_names(spark)
