"""Staging: one filter and one projection per raw source.

Each source's cleaning is stated once, as SQL text. The ``stage_*`` functions apply it to a raw table as read (Parquet,
or delimited text with inferred types), and the catalog uses the same text for its staging views. Nothing is
deduplicated; rows missing the source's required key are dropped (see ``rejected_rows`` for the complement).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.functions.numeric import BRL, COST


@dataclass(frozen=True)
class Cleaning:
    """How a raw source is cleaned: the condition that keeps a row, and the projection for the source's column types."""

    source: str
    kept: str
    columns: Callable[[StructType], list[str]]

    def apply(self, raw: DataFrame) -> DataFrame:
        return raw.where(self.kept).selectExpr(*self.columns(raw.schema))

    def sql(self, table: str, schema: StructType) -> str:
        """The cleaning as a query over ``table``, which has the given columns."""
        return f"SELECT {', '.join(self.columns(schema))} FROM {table} WHERE {self.kept}"


def _without_sentinel(value: str, kind: str) -> str:
    """The value with the -1 "not applicable" sentinel turned into NULL."""
    return f"nullif({value}, CAST(-1 AS {kind}))"


def _number(name: str, kind: str) -> str:
    return _without_sentinel(f"CAST(`{name}` AS {kind})", kind)


def text_id(schema: StructType, name: str) -> str:
    """An id as text: numbers as decimal integers (never ``'1.0'``), text ids unchanged."""
    fractional = schema[name].dataType.typeName() in ("double", "float", "decimal")
    return f"CAST(CAST(`{name}` AS BIGINT) AS STRING)" if fractional else f"CAST(`{name}` AS STRING)"


def _category(name: str) -> str:
    """Text without leading and trailing spaces (no other white space), in lower case."""
    return f"lower(trim(CAST(`{name}` AS STRING)))"


def _money(name: str, kind: str = BRL.simpleString()) -> str:
    """An amount as exact decimal, NULL as 0."""
    return f"coalesce(CAST(CAST(`{name}` AS DOUBLE) AS {kind}), CAST(0 AS {kind}))"


def _events(schema: StructType, position_base: int = 1) -> list[str]:
    cost = COST.simpleString()
    return [
        f"{text_id(schema, 'uid')} AS user_id",
        "CAST(`timestamp` AS BIGINT) AS click_timestamp_rel",
        f"{text_id(schema, 'campaign')} AS campaign_id",
        "CAST(click AS INT) AS is_click",
        "coalesce(CAST(conversion AS INT), 0) AS is_conversion_journey",
        "coalesce(CAST(attribution AS INT), 0) AS network_attribution",
        f"{_without_sentinel(text_id(schema, 'conversion_id'), 'STRING')} AS conversion_id",
        f"{_number('conversion_timestamp', 'BIGINT')} AS conversion_timestamp_rel",
        f"{_number('click_pos', 'INT')} {'' if position_base else '+ 1 '}AS click_position",
        f"{_number('click_nb', 'INT')} AS total_clicks_in_journey",
        f"{_money('cost', cost)} AS click_cost",
        f"CAST(CAST(cpo AS DOUBLE) AS {cost}) AS cost_per_order",
        f"{_number('time_since_last_click', 'BIGINT')} AS seconds_since_last_click",
        *[f"{text_id(schema, f'cat{i}')} AS category_{i}" for i in range(1, 10)],
    ]


def _leads(schema: StructType) -> list[str]:
    return [
        "CAST(mql_id AS STRING) AS mql_id",
        "try_cast(first_contact_date AS DATE) AS first_contact_date",
        "CAST(landing_page_id AS STRING) AS landing_page_id",
        f"{_category('origin')} AS acquisition_channel",
    ]


def _deals(schema: StructType) -> list[str]:
    return [
        "CAST(mql_id AS STRING) AS mql_id",
        "CAST(seller_id AS STRING) AS seller_id",
        "try_cast(won_date AS DATE) AS won_date",
        *[f"{_category(name)} AS {name}" for name in ("business_segment", "lead_type", "lead_behaviour_profile", "business_type")],
        "CAST(round(CAST(declared_product_catalog_size AS DOUBLE), 0) AS INT) AS declared_catalog_size",
        f"{_money('declared_monthly_revenue')} AS declared_monthly_revenue_brl",
    ]


def _orders(schema: StructType) -> list[str]:
    return [
        "CAST(order_id AS STRING) AS order_id",
        "CAST(customer_id AS STRING) AS customer_id",
        f"{_category('order_status')} AS order_status",
        "try_cast(order_purchase_timestamp AS TIMESTAMP_NTZ) AS purchased_at",
        "to_date(try_cast(order_purchase_timestamp AS TIMESTAMP_NTZ)) AS purchase_date",
        "try_cast(order_approved_at AS TIMESTAMP_NTZ) AS approved_at",
        "try_cast(order_delivered_carrier_date AS TIMESTAMP_NTZ) AS shipped_at",
        "try_cast(order_delivered_customer_date AS TIMESTAMP_NTZ) AS delivered_at",
        "to_date(try_cast(order_estimated_delivery_date AS TIMESTAMP_NTZ)) AS estimated_delivery_date",
    ]


def _payments(schema: StructType) -> list[str]:
    return [
        "CAST(order_id AS STRING) AS order_id",
        "CAST(payment_sequential AS INT) AS payment_seq",
        f"{_category('payment_type')} AS payment_type",
        "CAST(payment_installments AS INT) AS installments",
        f"{_money('payment_value')} AS payment_value_brl",
    ]


def _items(schema: StructType) -> list[str]:
    return [
        "CAST(order_id AS STRING) AS order_id",
        "CAST(order_item_id AS INT) AS item_seq",
        "CAST(product_id AS STRING) AS product_id",
        "CAST(seller_id AS STRING) AS seller_id",
        "try_cast(shipping_limit_date AS TIMESTAMP_NTZ) AS shipping_limit_at",
        f"{_money('price')} AS item_price_brl",
        f"{_money('freight_value')} AS freight_brl",
        f"{_money('price')} + {_money('freight_value')} AS item_total_brl",
    ]


#: The cleaning behind each staged table.
CLEANINGS = {
    "stage_events": Cleaning("ad_events", "uid IS NOT NULL AND `timestamp` IS NOT NULL", _events),
    "stage_leads": Cleaning("mql_leads", "mql_id IS NOT NULL", _leads),
    "stage_deals": Cleaning("closed_deals", "mql_id IS NOT NULL", _deals),
    "stage_orders": Cleaning("shop_orders", "order_id IS NOT NULL", _orders),
    "stage_payments": Cleaning("order_payments", "order_id IS NOT NULL", _payments),
    "stage_items": Cleaning("order_items", "order_id IS NOT NULL", _items),
}


def stage_events(raw: DataFrame, position_base: int = 1) -> DataFrame:
    """Clean the raw clickstream.

    Rows without ``uid`` or ``timestamp`` are dropped. The -1 sentinels of
    conversion id and time, click position, journey length and time since the
    last click become NULL. Missing conversion and attribution flags and cost
    become 0; ``cpo`` is only cast. With ``position_base=0`` click positions
    are shifted by one after the sentinel is removed, so the first click of a
    journey is always position 1.
    """
    if position_base not in (0, 1):
        raise ValueError("position_base must be 0 or 1")
    cleaning = CLEANINGS["stage_events"]
    return Cleaning(cleaning.source, cleaning.kept, partial(_events, position_base=position_base)).apply(raw)


def stage_leads(raw: DataFrame) -> DataFrame:
    """Clean qualified leads: origin trimmed of spaces and lower-cased into ``acquisition_channel``."""
    return CLEANINGS["stage_leads"].apply(raw)


def stage_deals(raw: DataFrame) -> DataFrame:
    """Clean closed deals: won time cut to a date, categories normalised, revenue NULL as 0."""
    return CLEANINGS["stage_deals"].apply(raw)


def stage_orders(raw: DataFrame) -> DataFrame:
    """Clean orders: status normalised, four timestamps and two dates parsed."""
    return CLEANINGS["stage_orders"].apply(raw)


def stage_payments(raw: DataFrame) -> DataFrame:
    """Clean payments: type normalised, value as money with NULL as 0."""
    return CLEANINGS["stage_payments"].apply(raw)


def stage_items(raw: DataFrame) -> DataFrame:
    """Clean order items: price and freight as money with NULL as 0, plus their sum."""
    return CLEANINGS["stage_items"].apply(raw)


def _kept(source: str) -> Column:
    return next(F.expr(cleaning.kept) for cleaning in CLEANINGS.values() if cleaning.source == source)


# The rule each source's staging applies, for reporting what it drops.
KEPT_ROWS = {cleaning.source: partial(_kept, cleaning.source) for cleaning in CLEANINGS.values()}


def rejected_rows(raw: DataFrame, source: str) -> DataFrame:
    """The raw rows, unchanged, that staging of ``source`` drops."""
    kept = KEPT_ROWS[source]()
    return raw.where(~F.coalesce(kept, F.lit(False)))
