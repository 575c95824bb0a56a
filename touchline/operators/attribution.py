"""Multi-touch attribution of conversions to campaigns.

Every model reads the touchpoints of converting journeys
(``is_conversion_journey = 1``) and reports, per campaign, the conversions it
credits, the spend of the clicks that passed the model's filter and the cost
per acquisition (CPA). With ``n`` the declared journey length and ``p`` the
click position:

* last click: ``p = n``; credit is the number of distinct users.
* first click: ``p = 1``; likewise.
* linear: ``n > 0``; each click earns ``1/n``.
* position based: ``n > 0``; 1 for a single click, 0.5 each for two, else
  0.4 to the first and last click and 0.2 shared by the middle ones.
* time decay: ``n > 0``; weight ``0.5^((n-p)/7)`` (half-life of seven
  positions), normalised over all of the user's converting clicks.

Plan shape. The models are written over a *click summary* with columns
``campaign_id, user_id, n, p, clicks, spend``. A single-model report feeds
the touchpoints themselves (one click per row), so it aggregates straight to
its own small grain with map-side partial aggregation. The comparison feeds
one shared summary aggregated once to ``(campaign, user, n, p)`` and
checkpointed, so the touchpoints are scanned and shuffled once for all five
models. Hot campaigns and users never gather raw rows in one task:
every shuffle carries partial aggregates, and the per-user time-decay window
sees at most one row per campaign of the user.

Linear and position-based credit is exact: clicks are counted per
``(campaign, credit fraction)`` and each fraction summed as a 20-place
decimal, then snapped to 15 places (see ``touchline.functions.numeric.snap``)
so half-up rounding agrees with the exact rational total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.numeric import dec, exact_fraction, ratio, round_half_up, snap

N = "total_clicks_in_journey"
P = "click_position"

# Model names, as they appear in the attribution_model column.
LAST_CLICK = "last_click"
FIRST_CLICK = "first_click"
LINEAR = "linear"
TIME_DECAY = "time_decay"
POSITION_BASED = "position_based"
# Columns of every model's report.
OUTPUT_COLUMNS = ["campaign_id", "attribution_model", "attributed_conversions", "total_spend", "cpa"]


def converting_clicks(touchpoints: DataFrame) -> DataFrame:
    return touchpoints.where(F.col("is_conversion_journey") == 1)


def click_rows(touchpoints: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Converting clicks as a one-click-per-row summary; no shuffle.

    ``by`` names extra columns of the touchpoints to report by besides the
    campaign (for example a time bucket); every model then groups by them too.
    """
    return converting_clicks(touchpoints).select(
        "campaign_id", *by, "user_id", "conversion_id", F.col(N).alias("n"), F.col(P).alias("p"),
        F.lit(1).cast("bigint").alias("clicks"), F.col("click_cost").alias("spend"),
    )


def click_summary(touchpoints: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Converting clicks counted per ``(campaign, user, n, p)``: the shared input of all five models."""
    return (
        converting_clicks(touchpoints)
        .groupBy("campaign_id", *by, "user_id", F.col(N).alias("n"), F.col(P).alias("p"))
        .agg(F.count(F.lit(1)).alias("clicks"), F.sum("click_cost").alias("spend"))
    )


def _report(df: DataFrame, model: str, conversions: Column, spend: Column, cpa: Column,
            by: tuple[str, ...] = ()) -> DataFrame:
    values = [F.col("campaign_id"), F.lit(model), conversions, spend.cast(dec(12)), cpa]
    named = [v.alias(name) for v, name in zip(values, OUTPUT_COLUMNS)]
    return df.select(named[0], *by, *named[1:])


def _click_model(summary: DataFrame, keep: Column, model: str, per_conversion: bool,
                 by: tuple[str, ...] = ()) -> DataFrame:
    """Credit distinct users (or user conversions) whose qualifying click a campaign received."""
    grain = ["campaign_id", *by, "user_id"] + (["conversion_id"] if per_conversion else [])
    # Distinct users first, then the campaign: both steps pre-aggregate.
    per_user = summary.where(keep).groupBy(*grain).agg(F.sum("spend").alias("spend"))
    per_campaign = per_user.groupBy("campaign_id", *by).agg(
        F.count(F.lit(1)).alias("conversions"), F.sum("spend").alias("spend")
    )
    return _report(
        per_campaign, model, F.col("conversions"), F.col("spend"),
        ratio(F.col("spend"), F.col("conversions"), 2), by,
    )


def last_click(summary: DataFrame, per_conversion: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """The campaign of each converting journey's last click (``p = n``)."""
    model = LAST_CLICK + ("_conversions" if per_conversion else "")
    return _click_model(summary, F.col("p") == F.col("n"), model, per_conversion, by)


def first_click(summary: DataFrame, per_conversion: bool = False, by: tuple[str, ...] = ()) -> DataFrame:
    """The campaign of each converting journey's first click (``p = 1``)."""
    model = FIRST_CLICK + ("_conversions" if per_conversion else "")
    return _click_model(summary, F.col("p") == 1, model, per_conversion, by)


def _fraction_model(summary: DataFrame, numerator: Column, denominator: Column, model: str,
                    by: tuple[str, ...] = ()) -> DataFrame:
    """Sum exact credit fractions ``numerator/denominator`` per click and campaign."""
    per_fraction = (
        summary.where(F.col("n") > 0)
        .groupBy("campaign_id", *by, numerator.alias("num"), denominator.alias("den"))
        .agg(F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend"))
    )
    per_campaign = per_fraction.groupBy("campaign_id", *by).agg(
        snap(F.sum(exact_fraction(F.col("clicks") * F.col("num"), F.col("den")))).alias("credit"),
        F.sum("spend").alias("spend"),
    )
    return _report(
        per_campaign, model, round_half_up(F.col("credit"), 2), F.col("spend"),
        ratio(F.col("spend"), F.col("credit"), 2), by,
    )


def linear(summary: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Every click of a journey earns ``1/n`` of its conversion."""
    return _fraction_model(summary, F.lit(1), F.col("n"), LINEAR, by)


def position_based(summary: DataFrame, first: float = 0.4, last: float = 0.4, by: tuple[str, ...] = ()) -> DataFrame:
    """40% to the first and last click, 20% shared by the middle; 1 and 0.5 each for short journeys.

    Rules apply in order: ``n = 1`` gives 1, ``n = 2`` gives 0.5, ``p = 1``
    gives ``first``, ``p = n`` gives ``last``, anything else (including a
    NULL position) ``(1 - first - last) / (n - 2)``. Shares are taken as
    fractions with denominator 1000 so the credit stays exact.
    """
    f_num, l_num = round(first * 1000), round(last * 1000)
    mid_num = 1000 - f_num - l_num
    n, p = F.col("n"), F.col("p")
    num = (
        F.when(n == 1, F.lit(1)).when(n == 2, F.lit(1))
        .when(p == 1, F.lit(f_num)).when(p == n, F.lit(l_num))
        .otherwise(F.lit(mid_num))
    )
    den = (
        F.when(n == 1, F.lit(1)).when(n == 2, F.lit(2))
        .when((p == 1) | (p == n), F.lit(1000))
        .otherwise(F.lit(1000) * (n - 2))
    )
    return _fraction_model(summary, num, den, POSITION_BASED, by)


def time_decay(summary: DataFrame, half_life: float = 7.0, normalize_by: str = "user",
               by: tuple[str, ...] = ()) -> DataFrame:
    """Weight ``0.5^((n-p)/half_life)`` per click, normalised per user (or per journey).

    A click with no position has no weight and no credit but its cost still
    counts. With ``normalize_by="journey"`` the weights are normalised per
    ``(user, conversion)``, NULL conversions of a user forming one journey,
    so each journey hands out exactly one conversion; the input must then
    carry ``conversion_id`` (``click_rows``).

    Only the ratio of weights matters, so distances from the journey's end are
    measured from the group's smallest: the nearest click weighs 1 and no
    weight can vanish or overflow as a whole. Weights and credits are summed as
    decimals, which are exact to add, so the report does not depend on how rows
    are partitioned.
    """
    if normalize_by not in ("user", "journey"):
        raise ValueError("normalize_by must be 'user' or 'journey'")
    group = ["user_id"] + (["conversion_id"] if normalize_by == "journey" else [])
    # One row per campaign and distance of a group: the window below sees a
    # few rows per campaign of a user, however many clicks the user made.
    per_distance = (
        summary.where(F.col("n") > 0)
        .groupBy(*group, "campaign_id", *by, (F.col("n") - F.col("p")).alias("distance"))
        .agg(F.sum("clicks").alias("clicks"), F.sum("spend").alias("spend"))
    )
    whole = Window.partitionBy(*group)
    beyond = F.col("distance") - F.min("distance").over(whole)
    weighted = per_distance.withColumn(
        "w", (F.col("clicks") * F.pow(F.lit(0.5), beyond / F.lit(float(half_life)))).cast(dec(26)))
    credit = F.try_divide(F.col("w").cast("double"), F.sum("w").over(whole).cast("double")).cast(dec(24))
    per_campaign = weighted.withColumn("credit", credit).groupBy("campaign_id", *by).agg(
        F.sum("credit").alias("credit"), F.sum("spend").alias("spend")
    )
    model = TIME_DECAY + ("_journey" if normalize_by == "journey" else "")
    cpa = F.try_divide(F.col("spend").cast("double"), F.col("credit").cast("double"))
    return _report(
        per_campaign, model, round_half_up(F.col("credit"), 2), F.col("spend"),
        round_half_up(cpa, 2), by,
    )


# Single-model reports straight from the touchpoints.
def attribution_last_click(touchpoints: DataFrame, count: str = "users") -> DataFrame:
    return last_click(click_rows(touchpoints), per_conversion=_per_conversion(count))


def attribution_first_click(touchpoints: DataFrame, count: str = "users") -> DataFrame:
    return first_click(click_rows(touchpoints), per_conversion=_per_conversion(count))


def attribution_linear(touchpoints: DataFrame) -> DataFrame:
    return linear(click_rows(touchpoints))


def attribution_position_based(touchpoints: DataFrame, first: float = 0.4, last: float = 0.4) -> DataFrame:
    return position_based(click_rows(touchpoints), first, last)


def attribution_time_decay(touchpoints: DataFrame, half_life: float = 7.0, normalize_by: str = "user") -> DataFrame:
    return time_decay(click_rows(touchpoints), half_life, normalize_by)


def _per_conversion(count: str) -> bool:
    if count not in ("users", "conversions"):
        raise ValueError("count must be 'users' or 'conversions'")
    return count == "conversions"


def compare_models(summary: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The five models over one click summary, stacked in long form, sorted by campaign (NULL last) and model."""
    return stack_reports([last_click(summary, by=by), first_click(summary, by=by), linear(summary, by),
                          time_decay(summary, by=by), position_based(summary, by=by)], by)


def stack_reports(reports: list[DataFrame], by: tuple[str, ...] = ()) -> DataFrame:
    """Reports of single models in long form, sorted by campaign (NULL last) and model."""
    widened = [p.withColumn("attributed_conversions", F.col("attributed_conversions").cast(dec(2))) for p in reports]
    stacked = widened[0]
    for part in widened[1:]:
        stacked = stacked.unionByName(part)
    return stacked.orderBy(F.col("campaign_id").asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in by],
                           F.col("attribution_model").asc())


def attribution_comparison(touchpoints: DataFrame) -> DataFrame:
    """The five attribution models side by side, one row per campaign and crediting model.

    The click summary is materialised once with ``checkpoint()`` (in the
    session's shared checkpoint folder) and all five models read it, so the
    touchpoints are scanned and shuffled once. Left lazy, each model's filter
    and column needs would be pushed into a separate scan of its own.
    """
    return compare_models(click_summary(touchpoints).checkpoint())


def attribution_by_week(touchpoints: DataFrame) -> DataFrame:
    """The five models per campaign and relative week of the click (604,800 s from the window start).

    Time-decay credit is still normalised over all of a user's clicks, then
    split by the week each click fell in; first and last click count the
    distinct users credited in that week. Shows how the models' verdicts on a
    campaign move over time. One checkpointed summary serves all five.
    """
    week = F.floor(F.col("click_timestamp_rel") / F.lit(7 * 86400)).cast("bigint")
    summary = click_summary(touchpoints.withColumn("week_index", week), by=("week_index",)).checkpoint()
    return compare_models(summary, by=("week_index",))


def attribution_model_spread(comparison: DataFrame) -> DataFrame:
    """Per campaign: how many models credit it and how far their credited conversions spread.

    ``top_model`` is the model with the largest credit, the alphabetically
    first on ties; a model without a row for the campaign is not a zero.
    """
    ac = F.col("attributed_conversions")
    ranking = F.when(ac.isNotNull(), F.struct((-ac).alias("neg"), F.col("attribution_model").alias("m")))
    return comparison.groupBy("campaign_id").agg(
        F.count(F.lit(1)).cast("int").alias("models_crediting"),
        F.min(ac).cast(dec(2)).alias("min_conversions"),
        F.max(ac).cast(dec(2)).alias("max_conversions"),
        (F.max(ac) - F.min(ac)).cast(dec(2)).alias("spread"),
        F.min(ranking).getField("m").alias("top_model"),
    )
