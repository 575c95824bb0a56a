"""Tables kept in months, and erasure across runs, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

from tests.conftest import events
from touchline import schemas
from touchline.plans import erasure
from touchline.plans.build import build_warehouse
from touchline.sources.monthly import MonthlyTable
from touchline.sources.store import TableStore
from touchline.sources.tables import LandedSources

ROWS = "id string, day date, size int"


def day(text):
    return dt.date.fromisoformat(text) if text else None


def test_a_merge_writes_only_the_months_it_touches(spark, scratch):
    def rows(*values):
        return spark.createDataFrame([(key, day(date), size) for key, date, size in values], ROWS)

    table = MonthlyTable(TableStore(spark, scratch), "things", "day")
    table.replace(rows(("a", "2024-01-05", 1), ("a", "2024-01-05", 1), ("b", "2024-02-01", 2), ("c", "2024-03-09", 3), ("d", None, 4)))
    before = table.months()
    assert sorted(before) == ["2024-01", "2024-02", "2024-03", "none"]
    # b moves to another month, e is new, and a second row of c appears
    changed = rows(("b", "2024-03-01", 20), ("e", "2024-04-01", 5), ("c", "2024-03-09", 3), ("c", "2024-03-09", 3))
    for _ in range(2):
        table.merge(changed, "id")
        assert sorted((row.id, str(row.day), row.size) for row in table.read().collect()) == [
            ("a", "2024-01-05", 1), ("a", "2024-01-05", 1), ("b", "2024-03-01", 20), ("c", "2024-03-09", 3), ("c", "2024-03-09", 3),
            ("d", "None", 4), ("e", "2024-04-01", 5)]
    after = table.months()
    assert sorted(after) == ["2024-01", "2024-03", "2024-04", "none"]
    assert (after["2024-01"], after["none"]) == (before["2024-01"], before["none"])
    assert table.merge(changed.limit(0), "id") == []


def test_an_empty_table_takes_changes(spark, scratch):
    table = MonthlyTable(TableStore(spark, scratch), "things", "day")
    table.replace(spark.createDataFrame([], ROWS))
    assert table.read().count() == 0
    table.merge(spark.createDataFrame([("a", day("2024-01-05"), 1)], ROWS), "id")
    assert table.read().count() == 1


def test_versions_of_other_runs_are_left_to_their_owner(spark, scratch):
    earlier = TableStore(spark, scratch)
    rows = [dict(uid=7, timestamp=1, campaign=5, click=1, cost=1.0), dict(uid=8, timestamp=2, campaign=5, click=1, cost=2.0), dict(timestamp=2)]
    earlier.publish(events(spark, rows), schemas.CLICKSTREAM, "raw")
    tables = [*erasure.USER_TABLES, *erasure.REPORTS]
    build_warehouse(spark, LandedSources(earlier), earlier, tables=tables)
    old = earlier.latest(schemas.CLICKSTREAM).path
    store = TableStore(spark, scratch)  # as in a later run
    result = erasure.erase_users(store, spark.createDataFrame([("7",), ("7",), (None,)], "user_id string"))
    assert len(result.left_over) == 10 and old in result.left_over and os.path.isdir(old)
    assert [(row.uid, row.timestamp) for row in store.read(schemas.CLICKSTREAM).orderBy("uid").collect()] == [(None, 2), (8, 2)]
    assert store.read("campaign_cpa").first().unique_users_reached == 1
