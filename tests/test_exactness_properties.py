"""Property tests: Spark's decimal ratios and fraction sums agree with exact Python arithmetic.

Each property draws many cases at once and checks them in a single Spark job.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from touchline.functions import numeric

SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _half_up(x: Fraction, places: int) -> Decimal:
    """``x`` rounded half up (away from zero) to ``places`` decimals, exactly."""
    scaled = abs(x) * 10 ** places
    whole = scaled.numerator // scaled.denominator
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    sign = -1 if x < 0 else 1
    return Decimal(sign * whole).scaleb(-places).quantize(Decimal(1).scaleb(-places))


money = st.integers(min_value=0, max_value=10**14).map(lambda cents: Decimal(cents).scaleb(-8))


@SETTINGS
@given(st.lists(st.tuples(money, st.integers(min_value=1, max_value=10**6)), min_size=50, max_size=200),
       st.sampled_from([1, 2, 4]))
def test_ratio_by_count_matches_exact_half_up(spark, cases, places):
    df = spark.createDataFrame([(str(a), b) for a, b in cases], "a string, b long")
    got = df.select(numeric.ratio(F.col("a").cast("decimal(26,12)"), F.col("b"), places)
                    .alias("r")).collect()
    for (a, b), row in zip(cases, got):
        assert row.r == _half_up(Fraction(a) / b, places), (a, b, places)


@SETTINGS
@given(st.lists(st.tuples(st.integers(min_value=1, max_value=10**7), st.integers(min_value=1, max_value=60)),
                min_size=1, max_size=60))
def test_snapped_fraction_sums_round_like_exact_rationals(spark, terms):
    df = spark.createDataFrame(terms, "c long, n long")
    total = df.agg(numeric.snap(F.sum(numeric.exact_fraction(F.col("c"), F.col("n")))).alias("s")).first().s
    exact = sum((Fraction(c, n) for c, n in terms), Fraction(0))
    rounded = spark.range(1).select(numeric.round_half_up(F.lit(total), 2).alias("r")).first().r
    assert rounded == _half_up(exact, 2)
    assert abs(Fraction(total) - exact) < Fraction(1, 10**14)
