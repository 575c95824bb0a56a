"""Names of the raw sources and the columns the build depends on."""

from __future__ import annotations

# The clickstream's 22 raw columns, in file order, with the cleaned name each
# one gets in staging.
CLICKSTREAM_COLUMNS: list[tuple[str, str]] = [
    ("uid", "user_id"),
    ("timestamp", "click_timestamp_rel"),
    ("campaign", "campaign_id"),
    ("click", "is_click"),
    ("conversion", "is_conversion_journey"),
    ("attribution", "network_attribution"),
    ("conversion_id", "conversion_id"),
    ("conversion_timestamp", "conversion_timestamp_rel"),
    ("click_pos", "click_position"),
    ("click_nb", "total_clicks_in_journey"),
    ("cost", "click_cost"),
    ("cpo", "cost_per_order"),
    ("time_since_last_click", "seconds_since_last_click"),
] + [(f"cat{i}", f"category_{i}") for i in range(1, 10)]

# Raw source tables: the clickstream and the lead and shop exports.
CLICKSTREAM = "ad_events"
LEADS = "mql_leads"
DEALS = "closed_deals"
ORDERS = "shop_orders"
PAYMENTS = "order_payments"
ITEMS = "order_items"
BUYERS = "buyers"
SELLERS = "sellers"
# Booked marketing costs of the lead channels; read by the cost reports only.
SPEND = "channel_spend"

# Every source the loader lands.
ALL_SOURCES = [CLICKSTREAM, LEADS, DEALS, ORDERS, PAYMENTS, ITEMS, BUYERS, SELLERS]
# The sources the warehouse build reads.
BUILD_SOURCES = [CLICKSTREAM, LEADS, DEALS, ORDERS, PAYMENTS, ITEMS]
