"""Column helpers: half-up decimal ratios, exact fraction sums, text normalisation, hashed keys, calendar."""

from __future__ import annotations

import datetime as dt
import hashlib
from decimal import Decimal as D

from pyspark.sql import functions as F

from touchline.functions import keys, numeric, text
from touchline.operators import star


def _one(spark, col):
    return spark.range(1).select(col.alias("v")).first().v


def test_ratio_rounds_half_up_and_nulls_on_zero(spark):
    assert _one(spark, numeric.ratio(F.lit(D("1.125")), F.lit(1), 2)) == D("1.13")
    assert _one(spark, numeric.ratio(F.lit(D("-1.125")), F.lit(1), 2)) == D("-1.13")
    assert _one(spark, numeric.ratio(F.lit(D("1")), F.lit(3), 4)) == D("0.3333")
    assert _one(spark, numeric.ratio(F.lit(D("1")), F.lit(0), 2)) is None
    assert _one(spark, numeric.pct(F.lit(2), F.lit(3), 2)) == D("66.67")


def test_snapped_fraction_sum_keeps_exact_ties(spark):
    # 2/3 + 1/120 = 0.675 exactly; unsnapped 12-place terms would sum to 0.674999...
    terms = spark.createDataFrame([(2, 3), (1, 120)], "c long, n long")
    total = terms.agg(numeric.snap(F.sum(numeric.exact_fraction(F.col("c"), F.col("n")))).alias("s")).first().s
    assert total == D("0.675")
    assert _one(spark, numeric.round_half_up(F.lit(total), 2)) == D("0.68")


def test_text_normalisation(spark):
    assert _one(spark, text.trim_lower(F.lit("  Paid_Search "))) == "paid_search"
    assert _one(spark, text.trim_lower(F.lit("email\t"))) == "email\t"
    assert _one(spark, text.strip_lower(F.lit(" Paid_Search\t\n"))) == "paid_search"
    assert _one(spark, text.title_alnum(F.lit("other publicities"))) == "Other Publicities"
    assert _one(spark, text.title_alnum(F.lit("b2b-leads x"))) == "B2b-Leads X"
    assert _one(spark, text.title_alnum(F.lit(None).cast("string"))) is None


def test_surrogate_key_marks_null_parts(spark):
    got = _one(spark, keys.surrogate_key(F.lit("u1"), F.lit(100), F.lit(None).cast("string")))
    expected = hashlib.md5(f"u1-100-{keys.NULL_PART}".encode()).hexdigest()
    assert got == expected


def test_dim_date_calendar(spark):
    rows = {r.date_id: r for r in star.dim_date(spark).collect()}
    assert len(rows) == 1461
    d = rows[dt.date(2016, 1, 3)]       # a Sunday in ISO week 53 of 2015
    assert (d.week_of_year, d.day_of_week, d.is_weekend, d.year) == (53, 7, True, 2016)
    assert d.month_name == "January  " and d.day_name == "Sunday   " and d.month_abbr == "Jan"
    assert rows[dt.date(2018, 5, 14)].year_quarter == "2018-Q2" and rows[dt.date(2018, 5, 14)].year_month == "2018-05"
