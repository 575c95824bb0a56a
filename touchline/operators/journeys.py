"""Conversion journey analyses: click paths and declared-length consistency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.numeric import dec
from touchline.operators.star import converting_journey_clicks

JOURNEY = ["user_id", "conversion_id"]
# Step label of a click with no campaign.
NO_CAMPAIGN = "(none)"


def top_conversion_paths(touchpoints: DataFrame) -> DataFrame:
    """Journeys counted by their ordered sequence of clicked campaigns, with their spend.

    Steps are ordered by position (NULL last), then click time, then
    campaign. Each journey's steps are gathered into one array: a journey is
    bounded by its own clicks, so no group grows with the data. The path
    counts then shuffle on the path with map-side partial aggregation, which
    keeps a very common path from concentrating raw rows.
    """
    step = F.struct(
        F.col("click_position").isNull().alias("no_pos"),
        F.col("click_position").alias("pos"),
        F.col("click_timestamp_rel").alias("ts"),
        F.col("campaign_id").isNull().alias("no_campaign"),
        F.coalesce(F.col("campaign_id"), F.lit(NO_CAMPAIGN)).alias("label"),
    )
    journeys = converting_journey_clicks(touchpoints).groupBy(*JOURNEY).agg(
        F.array_sort(F.collect_list(step)).alias("steps"),
        F.sum("click_cost").alias("spend"),
    )
    paths = journeys.select(
        F.array_join(F.transform("steps", lambda s: s.getField("label")), " > ").alias("path"),
        F.size("steps").cast("int").alias("path_length"),
        "spend",
    )
    return paths.groupBy("path", "path_length").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.sum("spend").cast(dec(12)).alias("total_spend"),
    )


def journey_consistency(touchpoints: DataFrame) -> DataFrame:
    """Journeys whose clicks disagree with their declared length or positions.

    A journey is flagged when its row count differs from the declared length,
    the length is missing, a position is missing, positions repeat, or its
    rows declare different lengths (a NULL length among non-NULL ones counts
    as a disagreement). Consistent journeys are absent.
    """
    n, p = F.col("total_clicks_in_journey"), F.col("click_position")
    per_journey = converting_journey_clicks(touchpoints).groupBy(*JOURNEY).agg(
        F.count(F.lit(1)).alias("observed_clicks"),
        F.max(n).alias("declared_clicks"),
        F.min(n).alias("_min_declared"),
        F.count_if(n.isNull()).alias("_null_declared"),
        F.count_distinct(p).alias("distinct_positions"),
        F.count_if(p.isNull()).alias("null_positions"),
    )
    observed, declared = F.col("observed_clicks"), F.col("declared_clicks")
    inconsistent = (
        declared.isNull()
        | (observed != declared.cast("bigint"))
        | (F.col("null_positions") > 0)
        | (F.col("distinct_positions") != observed)
        | (F.col("_min_declared") != declared)
        | (F.col("_null_declared") > 0)
    )
    return per_journey.where(inconsistent).select(
        *JOURNEY, "observed_clicks", "declared_clicks", "distinct_positions", "null_positions"
    )


def conversion_lag_by_campaign(touchpoints: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Seconds from each converting journey's last click to its conversion, per last-click campaign.

    The last click is the one at the journey's declared last position
    (``p = n``), as in last-click attribution. Per campaign: journeys, mean,
    approximate median and 90th percentile (rank error about
    ``journeys / accuracy``), and the longest lag. Quantiles use a bounded
    sketch per campaign, so a hot campaign never holds every distinct lag in
    one task. Lags can be negative when a conversion time precedes the click.
    """
    p, n = F.col("click_position"), F.col("total_clicks_in_journey")
    lag = (F.col("conversion_timestamp_rel") - F.col("click_timestamp_rel")).alias("lag")
    last = converting_journey_clicks(touchpoints).where((p == n) & F.col("conversion_timestamp_rel").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    stats = last.select("campaign_id", lag).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.avg("lag").alias("mean_lag_seconds"),
        q.alias("q"),
        F.max("lag").alias("max_lag_seconds"),
    )
    return stats.select(
        "campaign_id", "journeys", "mean_lag_seconds",
        F.col("q")[0].alias("median_lag_seconds"), F.col("q")[1].alias("p90_lag_seconds"), "max_lag_seconds",
    )
