"""Lead funnel, channel value and order facts on a hand-checked set of leads, deals and orders."""

from __future__ import annotations

from decimal import Decimal as D

import pytest

from touchline.operators import roi, staging, star


@pytest.fixture(scope="module")
def built(spark):
    # Made-up leads, deals and orders for the test; buyer "s1" deliberately reuses a seller id.
    leads = spark.createDataFrame([
        ("m1", "2018-01-01", "p", " Paid_Search "), ("m2", "2018-01-05", "p", "paid_search"),
        ("m3", "2018-01-10", "p", "paid_search"), ("m4", "2018-02-01", "p", "social"),
        ("m5", "2018-02-02", "p", None), ("m6", "2018-02-03", "p", "email"),
    ], "mql_id string, first_contact_date string, landing_page_id string, origin string")
    deals = spark.createDataFrame([
        ("m1", "s1", "2018-01-11 15:00:00", 1000.0), ("m2", "s2", "2018-01-10 09:00:00", None),
        ("m4", "s3", "2018-01-30 12:00:00", 300.0),
    ], "mql_id string, seller_id string, won_date string, declared_monthly_revenue double")
    for c in ("business_segment", "lead_type", "lead_behaviour_profile", "business_type"):
        deals = deals.withColumn(c, deals["mql_id"].substr(1, 0))
    deals = deals.withColumn("declared_product_catalog_size", deals["declared_monthly_revenue"] * 0)
    orders = spark.createDataFrame([
        ("o1", "c1", "delivered", "2018-03-01 10:00:00"), ("o2", "s1", " Delivered", "2018-03-02 10:00:00"),
        ("o3", "s1", "canceled", "2018-03-03 10:00:00"),
    ], "order_id string, customer_id string, order_status string, order_purchase_timestamp string")
    for c in ("order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date"):
        orders = orders.withColumn(c, orders["order_purchase_timestamp"])
    orders = orders.withColumn("order_estimated_delivery_date", orders["order_purchase_timestamp"])
    payments = spark.createDataFrame([("o1", 1, "card", 1, 60.0), ("o1", 2, "card", 1, 50.0), ("o2", 1, "card", 1, 40.0)],
                                     "order_id string, payment_sequential int, payment_type string, "
                                     "payment_installments int, payment_value double")
    items = spark.createDataFrame([("o1", 1, "p1", "s1", "2018-03-05 00:00:00", 70.0, 5.0),
                                   ("o1", 2, "p2", "s3", "2018-03-05 00:00:00", 30.0, 5.0),
                                   ("o2", 1, "p3", "s2", "2018-03-05 00:00:00", 36.0, 4.0)],
                                  "order_id string, order_item_id int, product_id string, seller_id string, "
                                  "shipping_limit_date string, price double, freight_value double")
    sl = staging.stage_leads(leads)
    channels = star.dim_channel(sl)
    fl = star.fact_leads(sl, staging.stage_deals(deals))
    si = staging.stage_items(items)
    fo = star.fact_orders(staging.stage_orders(orders), staging.stage_payments(payments), si)
    return dict(leads=fl.cache(), orders=fo.cache(), channels=channels.cache(), items=si)


def test_fact_orders(built):
    rows = {r.order_id: r for r in built["orders"].collect()}
    assert (rows["o1"].total_revenue_brl, rows["o1"].item_count, rows["o1"].items_value_brl,
            rows["o1"].freight_total_brl, rows["o1"].is_delivered) == (D("110"), 2, D("100"), D("10"), True)
    assert rows["o2"].is_delivered and rows["o2"].total_revenue_brl == D("40")
    assert (rows["o3"].total_revenue_brl, rows["o3"].item_count, rows["o3"].is_delivered) == (D("0"), 0, False)


def test_dim_channel_labels(built):
    labels = {r.channel_key: (r.channel_label, r.channel_type) for r in built["channels"].collect()}
    assert labels == {"paid_search": ("Paid Search", "Paid"), "social": ("Social", "Other"), "email": ("Email", "CRM")}


def test_channel_funnel(built):
    rows = roi.channel_funnel(built["leads"], built["channels"]).collect()
    got = [(r.acquisition_channel, r.channel_label, r.total_leads, r.closed_deals, r.open_leads,
            r.conversion_rate_pct, r.avg_days_to_close, r.avg_deal_revenue_brl, r.total_pipeline_brl) for r in rows]
    assert got == [
        ("paid_search", "Paid Search", 3, 2, 1, D("66.67"), D("7.5"), D("500.00"), D("1000.00")),
        ("email", "Email", 1, 0, 1, D("0.00"), D("0.0"), D("0.00"), D("0.00")),
        ("social", "Social", 1, 1, 0, D("100.00"), D("-2.0"), D("300.00"), D("300.00")),
        (None, None, 1, 0, 1, D("0.00"), D("0.0"), D("0.00"), D("0.00")),
    ]


def test_channel_value(built):
    rows = roi.channel_value(built["leads"], built["orders"], built["channels"]).collect()
    got = [(r.acquisition_channel, r.total_leads, r.closed_deals, r.conversion_rate_pct,
            r.avg_declared_monthly_rev_brl, r.total_declared_monthly_rev_brl, r.annual_revenue_potential_brl,
            r.orders_generated, r.gmv_brl) for r in rows]
    assert got == [
        ("paid_search", 2, 2, D("100.00"), D("500.00"), D("1000.00"), D("12000.00"), 1, D("40.00")),
        ("social", 1, 1, D("100.00"), D("300.00"), D("300.00"), D("3600.00"), 0, D("0.00")),
    ]


def test_channel_value_all_leads_keeps_channels_without_deals(built):
    rows = {r.acquisition_channel: r for r in
            roi.channel_value(built["leads"], built["orders"], built["channels"], count_leads="all").collect()}
    assert set(rows) == {"paid_search", "social", "email", None}
    assert rows["paid_search"].conversion_rate_pct == D("66.67") and rows["email"].gmv_brl == D("0.00")


def test_seller_gmv_matches_items_of_won_sellers(built):
    rows = {r.acquisition_channel: (r.won_sellers, r.orders_generated, r.gmv_brl)
            for r in roi.channel_seller_gmv(built["leads"], built["orders"], built["items"]).collect()}
    assert rows == {"paid_search": (2, 2, D("115.00")), "social": (1, 1, D("35.00"))}


def test_channel_value_with_items_counts_seller_sales(built):
    rows = {r.acquisition_channel: (r.orders_generated, r.gmv_brl) for r in
            roi.channel_value(built["leads"], built["orders"], built["channels"], items=built["items"]).collect()}
    assert rows == {"paid_search": (2, D("115.00")), "social": (1, D("35.00"))}
