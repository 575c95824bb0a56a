"""Days on which a campaign's daily spend moved to a new lasting level."""

from __future__ import annotations

import math
from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Days that a level lasts at least, and how much a new level must explain, in units of day-to-day variance times log days.
SHORTEST, PENALTY = 7, 3.0

#: Totals closer than this, relative to the series' variance, count as equal.
EQUAL = 1e-9


def levels(spend: list[Decimal], shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Places at which a new level begins, the first one (0) included.

    The runs between them have the smallest sum of squared distances from their means, plus a penalty for each cut; of equal
    sums, the one with fewest, then earliest cuts. The penalty grows with the variance between neighbouring days, so the unit of
    money doesn't matter. Series shorter than two runs stay whole.
    """
    n = len(spend)
    if n < 2 * shortest:
        return [0]
    exact = [Fraction(value) for value in spend]
    per_cut = penalty * math.log(n) * float(sum((b - a) ** 2 for a, b in zip(exact, exact[1:], strict=False)) / (2 * (n - 1)))
    sums, squares = [Fraction(0)], [Fraction(0)]
    for value in exact:
        sums.append(sums[-1] + value)
        squares.append(squares[-1] + value * value)

    def spread(start: int, end: int) -> float:
        return float(squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start))

    equal = EQUAL * spread(0, n)
    best: dict[int, tuple[float, list[int]]] = {}  # by end of the last run: total and cuts
    for end in range(shortest, n + 1):
        chosen = (spread(0, end), [])
        for start in range(shortest, end - shortest + 1):
            total, cuts = best[start]
            total, cuts = total + spread(start, end) + per_cut, [*cuts, start]
            if total < chosen[0] - equal or total <= chosen[0] + equal and (len(cuts), cuts) < (len(chosen[1]), chosen[1]):
                chosen = (total, cuts)
        best[end] = chosen
    return [0, *best[n][1]]


def spend_level_changes(daily: DataFrame) -> DataFrame:
    """Each campaign's runs of days with the same level of spend: first and last day, and the mean daily spend.

    ``daily`` has ``campaign_id``, ``day_index`` and ``spend``, one row per campaign and day. All campaigns' series reach from the
    first to the last day of any campaign, with no spend on days without a row. A series has one row per day, so it fits a task.
    """
    first, last = daily.agg(F.min("day_index"), F.max("day_index")).first()

    def runs(rows: pd.DataFrame) -> pd.DataFrame:
        spent = dict(zip(rows["day_index"], rows["spend"], strict=True))
        series = [spent.get(day) or Decimal(0) for day in range(first, last + 1)]
        starts = levels(series)
        ends = [*starts[1:], len(series)]
        return pd.DataFrame({
            "campaign_id": rows["campaign_id"].iloc[0], "first_day": [first + start for start in starts], "last_day": [first + end - 1 for end in ends],
            "mean_daily_spend": [float(Fraction(sum(series[a:b])) / (b - a)) for a, b in zip(starts, ends, strict=True)]})

    return daily.select("campaign_id", "day_index", "spend").groupBy("campaign_id").applyInPandas(
        runs, "campaign_id string, first_day bigint, last_day bigint, mean_daily_spend double")
