"""Profiling of the raw sources: column profiles, value counts, ranges and previews.

Everything runs over whole raw tables (sentinels and repeated rows
included) as distributed aggregates. Shares divide by a total taken from a
scalar subquery over the same aggregate, so no step gathers the grouped
values into one partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.numeric import pct, ratio
from touchline.functions.text import strip_lower


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _cells(df: DataFrame) -> DataFrame:
    """Every cell of ``df`` as ``(column_name, v)``, the value as text.

    Text is an exact stand-in for equality: equal values have equal text and
    different values different text (a floating -0.0 is first made 0.0, as
    Spark's own grouping does).
    """
    def as_text(c: str) -> Column:
        col = F.col(c)
        if df.schema[c].dataType.typeName() in ("double", "float"):
            col = F.when(col == 0, F.lit(0.0)).otherwise(col)
        return col.cast("string")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), as_text(c).alias("v")) for c in df.columns])
    return df.select(F.inline(cells))


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column): type, NULL count, NULL share and exact distinct non-NULL count.

    Each table is unpivoted to one ``(column, value)`` row per cell and
    reduced to distinct non-NULL pairs, which are then counted per column; the
    shuffle carries distinct pairs rather than rows. NULLs are counted directly,
    so the columns of an empty table are listed too.
    """
    frames = []
    for table, df in tables.items():
        distinct = _cells(df).where("v is not null").distinct().groupBy("column_name").agg(
            F.count("v").alias("distinct_count"))
        frames.append(_profile_nulls(df, table).join(distinct, "column_name", "left").select(
            "table_name", "column_name", "data_type", "null_count", "null_pct",
            F.coalesce("distinct_count", F.lit(0)).alias("distinct_count")))
    return _union(frames)


def approx_profile_columns(tables: dict[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """As ``profile_columns`` with a HyperLogLog++ distinct estimate (relative error ``rsd``).

    Each row is unpivoted to ``(column, value as text)`` and one sketch is
    kept per column group, so the aggregation state stays one fixed-size
    sketch per column whatever the table size. Text is an exact stand-in for
    the value: two values are equal exactly when their text is.
    """
    frames = []
    for table, df in tables.items():
        nulls = _profile_nulls(df, table)
        sketches = _cells(df).groupBy("column_name").agg(
            F.approx_count_distinct("v", rsd).cast("double").alias("approx_distinct"))
        frames.append(nulls.join(sketches, "column_name", "left").select(
            "table_name", "column_name", "data_type", "null_count", "null_pct",
            F.coalesce("approx_distinct", F.lit(0.0)).alias("approx_distinct")))
    return _union(frames)


def _profile_nulls(df: DataFrame, table: str) -> DataFrame:
    """Per column of one table: type, NULL count and NULL share, from one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(f"n{i}")
                                                  for i, c in enumerate(df.columns)]
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                     F.col(f"n{i}").alias("null_count")) for i, c in enumerate(df.columns)]
    return df.agg(*aggs).select("_rows", F.inline(F.array(*rows))).select(
        F.lit(table).alias("table_name"), "column_name", "data_type", "null_count",
        pct(F.col("null_count"), F.col("_rows"), 2).alias("null_pct"))


def value_counts(df: DataFrame, value: Column | str, places: int = 1, top: int | None = None,
                 value_name: str = "value", normalize_text: bool = False) -> DataFrame:
    """Non-NULL frequencies of ``value``, descending, with a share of non-NULL rows.

    Ties order by value ascending; ``top`` keeps the most frequent values.
    ``normalize_text`` lower-cases text and strips surrounding white space
    first, so variants of one label count together.
    """
    v = F.col(value) if isinstance(value, str) else value
    if normalize_text:
        v = strip_lower(v)
    counts = df.select(v.alias(value_name)).where(F.col(value_name).isNotNull()) \
        .groupBy(value_name).agg(F.count(F.lit(1)).alias("row_count"))
    total = counts.agg(F.sum("row_count")).scalar()
    out = counts.select(value_name, "row_count", pct(F.col("row_count"), total, places).alias("pct")) \
        .orderBy(F.col("row_count").desc(), F.col(value_name).asc())
    return out.limit(top) if top is not None else out


def flag_value_counts(clickstream: DataFrame, flags: tuple[str, ...] = ("click", "conversion")) -> DataFrame:
    """Frequencies of each flag column's raw values with shares of that column's non-NULL rows."""
    pairs = F.array(*[F.struct(F.lit(f).alias("column_name"), F.col(f).cast("int").alias("value")) for f in flags])
    counts = (
        clickstream.select(F.inline(pairs)).where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    )
    totals = counts.groupBy("column_name").agg(F.sum("row_count").alias("_total"))
    # One row per flag on the right: a tiny, bounded join.
    return counts.join(totals, "column_name").select(
        "column_name", "value", "row_count", pct(F.col("row_count"), F.col("_total"), 1).alias("pct"))


def flag_rates(clickstream: DataFrame) -> DataFrame:
    """Click rate (2 places) and conversion rate (3 places) over all rows."""
    totals = clickstream.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("click") == 1).alias("clicks"),
        F.count_if(F.col("conversion") == 1).alias("conversions"),
    )
    return totals.select(
        "total_rows", "clicks", pct(F.col("clicks"), F.col("total_rows"), 2).alias("click_rate_pct"),
        "conversions", pct(F.col("conversions"), F.col("total_rows"), 3).alias("conversion_rate_pct"),
    )


def _click_lengths(clickstream: DataFrame) -> DataFrame:
    return clickstream.where((F.col("click") == 1) & F.col("click_nb").isNotNull()).select("click_nb")


def journey_length_top10(clickstream: DataFrame, top: int = 10) -> DataFrame:
    """The most frequent raw journey lengths among clicks, the -1 sentinel included."""
    clicks = clickstream.where(F.col("click") == 1)
    return value_counts(clicks, F.col("click_nb").cast("int"), 1, top, value_name="click_nb")


def journey_length_stats(clickstream: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of raw click journey lengths.

    ``percentile`` is exact and keeps one counter per distinct length, not
    per row, so its memory is bounded by the number of distinct lengths.
    """
    x = F.col("click_nb")
    q = F.percentile(x, [0.25, 0.5, 0.75])
    stats = _click_lengths(clickstream).agg(
        F.count(x).alias("n"), F.avg(x).alias("mean"), F.stddev_samp(x).alias("stddev"),
        F.min(x).cast("double").alias("min"), q.alias("q"), F.max(x).cast("double").alias("max"),
    )
    return stats.select(
        "n", "mean", "stddev", "min",
        F.col("q")[0].cast("double").alias("q25"), F.col("q")[1].cast("double").alias("q50"),
        F.col("q")[2].cast("double").alias("q75"), "max",
    )


def approx_journey_length_quartiles(clickstream: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count, min and max with approximate quartiles (rank error about n / accuracy)."""
    x = F.col("click_nb")
    stats = _click_lengths(clickstream).agg(
        F.count(x).alias("n"), F.min(x).cast("int").alias("min"),
        F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("q"), F.max(x).cast("int").alias("max"),
    )
    return stats.select("n", "min", *[F.col("q")[i].cast("int").alias(f"q{k}") for i, k in enumerate((25, 50, 75))],
                        "max")


def timestamp_range(clickstream: DataFrame, col: str = "timestamp") -> DataFrame:
    """Smallest and largest relative time, span in seconds and hours, and NULL count."""
    t = F.col(col).cast("bigint")
    r = clickstream.agg(F.min(t).alias("min_value"), F.max(t).alias("max_value"),
                        F.count_if(t.isNull()).alias("null_count"))
    span = F.col("max_value") - F.col("min_value")
    return r.select("min_value", "max_value", span.alias("span_seconds"),
                    ratio(span, F.lit(3600), 1).alias("span_hours"), "null_count")


def numeric_range(df: DataFrame, col: str) -> DataFrame:
    """Smallest and largest value of a column read as numbers, and its count of NULL or non-numeric values."""
    v = F.col(col).try_cast("double")
    return df.agg(F.min(v).alias("min_value"), F.max(v).alias("max_value"), F.count_if(v.isNull()).alias("null_count"))


def date_ranges(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per date-like column: earliest and latest day and the count of missing or unparsable values.

    By default the columns are those whose name contains ``date`` or ``timestamp``.
    """
    cols = cols if cols is not None else [c for c in df.columns if "date" in c.lower() or "timestamp" in c.lower()]
    parsed = {c: F.expr(f"try_cast(`{c}` as timestamp_ntz)") for c in cols}
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.min(parsed[c]).alias(f"lo{i}"), F.max(parsed[c]).alias(f"hi{i}"),
                 F.count_if(parsed[c].isNull()).alias(f"m{i}")]
    totals = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.to_date(F.col(f"lo{i}")).alias("earliest_day"),
                     F.to_date(F.col(f"hi{i}")).alias("latest_day"), F.col(f"m{i}").alias("missing_count"))
            for i, c in enumerate(cols)]
    return totals.select(F.inline(F.array(*rows)))


def preview(df: DataFrame, n: int = 3, where: Column | None = None, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a fixed order (NULL after any value); a distributed top-n."""
    rows = df.where(where) if where is not None else df
    keys = order_by or []
    order = [F.col(c).asc_nulls_last() for c in keys + [c for c in df.columns if c not in keys]]
    return rows.orderBy(*order).limit(n)


def preview_clicks(clickstream: DataFrame, n: int = 3) -> DataFrame:
    """The first raw click rows by time, user and campaign, then the remaining columns."""
    return preview(clickstream, n, F.col("click") == 1, ["timestamp", "uid", "campaign"])


def approx_campaign_reach(touchpoints: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact clicks with HyperLogLog++ estimates of users reached and converting users per campaign."""
    converting_user = F.when(F.col("is_conversion_journey") == 1, F.col("user_id"))
    return touchpoints.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users"),
        F.approx_count_distinct(converting_user, rsd).cast("double").alias("approx_converting_users"),
    )

