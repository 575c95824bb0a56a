"""Ratios and time decay at sizes that samples never reach; all rows are made up for the tests."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from touchline.functions.numeric import pct, ratio
from touchline.operators import attribution, profiling

SUMMARY = "campaign_id long, user_id long, n int, p int, clicks long, spend decimal(28,12)"


def decayed(spark, rows):
    summary = spark.createDataFrame([(*row[:5], Decimal(row[5])) for row in rows], SUMMARY)
    return {row.campaign_id: (row.attributed_conversions, row.cpa) for row in attribution.time_decay(summary).collect()}


def test_ratios_of_very_large_numbers(spark):
    row = spark.range(1).select(
        pct(F.lit(1_200_000_000_000_001), F.lit(2_000_000_000_000_000), 2),
        ratio(F.lit("1000000000000000.05").cast("decimal(38,12)"), F.lit(1), 1),
        ratio(F.lit(-1), F.lit(8), 2), ratio(F.lit(5), F.lit(0), 2), ratio(F.lit(None).cast("long"), F.lit(2), 2)).first()
    assert row[:] == (Decimal("60.00"), Decimal("1000000000000000.1"), Decimal("-0.13"), None, None)


def test_a_lone_far_click_earns_its_whole_conversion(spark):
    assert decayed(spark, [(1, 1, 500, 1, 1, "2")]) == {1: (Decimal("1.00"), Decimal("2.00"))}


def test_a_position_far_past_the_length(spark):
    assert decayed(spark, [(1, 1, 2, 600, 1, "1"), (2, 1, 2, 1, 1, "1")])[1] == (Decimal("1.00"), Decimal("1.00"))


def test_cost_of_a_tiny_share_is_exact(spark):
    assert decayed(spark, [(1, 1, 1, 1, 1, "1"), (2, 1, 1, 1, 300_000_000, "1")])[1] == (Decimal("0.00"), Decimal("300000001.00"))


def test_columns_of_an_empty_table_are_profiled(spark):
    empty = spark.range(0).withColumn("name", F.lit("x"))
    rows = profiling.profile_columns({"empty": empty}).collect()
    assert {(row.column_name, row.null_count, row.null_pct, row.distinct_count) for row in rows} == {("id", 0, None, 0), ("name", 0, None, 0)}
