"""How many conversion journeys are under way at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def open_journeys_by_hour(conversions: DataFrame) -> DataFrame:
    """Journeys that open, end and are open in every hour, and the most that are open in one second of it.

    A journey is open from its first click to its last click or conversion, whichever is later, both seconds included. Hours
    without an open journey between the first and the last one have zeros.

    Journeys are summed up by second, then by hour. Running numbers are taken over the hours, and within each hour over its
    seconds, so no task sees more rows than there are hours or seconds in one.
    """
    first, last = F.col("first_touch_rel"), F.greatest("last_touch_rel", "conversion_timestamp_rel")
    changes = conversions.select(F.explode(F.array(
        F.struct(first.alias("at"), F.lit(1).alias("opened"), F.lit(0).alias("ended")),
        F.struct((last + 1).alias("at"), F.lit(0).alias("opened"), F.lit(1).alias("ended")))).alias("change")).select("change.*")
    seconds = changes.groupBy("at").agg(F.sum("opened").alias("opened"), F.sum("ended").alias("ended"))

    def hour(second):
        return (F.floor(second / HOUR) * HOUR).alias("hour_start")

    # a journey is gone in the second after its last one, but has ended in the hour of its last
    opened = seconds.groupBy(hour(F.col("at"))).agg(F.sum("opened").alias("opened"), F.sum("ended").alias("gone"))
    ended = seconds.where("ended > 0").groupBy(hour(F.col("at") - 1)).agg(F.sum("ended").alias("ended"))
    span = opened.where("opened > 0").select("hour_start").union(ended.select("hour_start")).agg(
        F.min("hour_start").alias("from"), F.max("hour_start").alias("to")).where("`from` is not null")
    hours = span.select(F.explode(F.sequence("from", "to", F.lit(HOUR).cast("bigint"))).alias("hour_start"))
    none, before = F.lit(0), Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.join(opened, "hour_start", "left").join(ended, "hour_start", "left").select(
        "hour_start", F.coalesce("opened", none).alias("opened"), F.coalesce("ended", none).alias("ended"), F.coalesce("gone", none).alias("gone"))
    hours = hours.select(
        "hour_start", "opened", "ended",
        F.coalesce(F.sum(F.col("opened") - F.col("ended")).over(before), none).alias("going_on"),
        F.coalesce(F.sum(F.col("opened") - F.col("gone")).over(before), none).alias("carried"))
    within = seconds.select(hour(F.col("at")), "at", F.sum(F.col("opened") - F.col("ended")).over(
        Window.partitionBy(F.floor(F.col("at") / HOUR)).orderBy("at")).alias("more"))
    peaks = within.groupBy("hour_start").agg(F.max("more").alias("peak"), F.min("at").alias("first_change"))
    # what was open before counts as it is, unless something changed in the hour's first second
    at_start = F.when(F.col("first_change") == F.col("hour_start"), None).otherwise(F.col("carried"))
    return hours.join(peaks, "hour_start", "left").select(
        "hour_start", F.col("opened").cast("bigint").alias("opened"), F.col("ended").cast("bigint").alias("ended"),
        (F.col("going_on") + F.col("opened")).cast("bigint").alias("open_journeys"),
        F.greatest(at_start, F.col("carried") + F.col("peak")).cast("bigint").alias("most_at_once"))
