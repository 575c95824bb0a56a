"""Keeping the stored orders up to date while orders change until they are delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.operators import staging, star
from touchline.sources.monthly import MonthlyTable
from touchline.sources.store import TableStore


def stored_orders(store: TableStore) -> MonthlyTable:
    """The order facts, kept in months of purchase."""
    return MonthlyTable(store, "fact_orders", "date_id")


def merge_changed_orders(store: TableStore, orders: DataFrame, payments: DataFrame, items: DataFrame) -> list[str]:
    """Bring the stored orders up to date with new and changed ones.

    ``orders`` holds the raw rows of those orders, ``payments`` and ``items`` all of theirs. Other rows of an order's id are
    replaced, all other orders stay. Returns the purchase months that were written anew.
    """
    changed = star.fact_orders(staging.stage_orders(orders), staging.stage_payments(payments), staging.stage_items(items))
    return stored_orders(store).merge(changed, "order_id")
