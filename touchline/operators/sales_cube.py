"""Sales of won sellers at every level of detail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.numeric import dec


def won_seller_sales_cube(leads: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders, items and their value by channel, month and seller: by all three, each two, each one, and in total.

    It covers the items that sellers won through a channel sold in delivered orders. A column that a level leaves out is NULL.
    Every level counts orders on its own, as an order can hold items of several sellers, and a level without channels counts
    each item once, through however many channels its seller was won.

    Items are summed up per seller and order first, so a hot seller sends one row per order through the shuffles after it.
    """
    won = leads.where(F.col("is_closed") & F.isnotnull("acquisition_channel") & F.isnotnull("seller_id")).select("acquisition_channel", "seller_id").distinct()
    delivered = orders.where("is_delivered").groupBy("order_id").agg(F.date_format(F.min("date_id"), "yyyy-MM").alias("year_month"))
    sold = (
        items.join(won.select("seller_id").distinct(), "seller_id", "left_semi").groupBy("seller_id", "order_id")
        .agg(F.count(F.lit(1)).alias("items"), F.sum("item_total_brl").alias("gmv_brl")).join(delivered, "order_id")
    )
    by_channel = sold.join(won, "seller_id").cube("year_month", "seller_id", "acquisition_channel").agg(
        *_totals(), F.grouping("acquisition_channel").alias("all_channels")).where("all_channels = 0")
    overall = sold.cube("year_month", "seller_id").agg(*_totals()).withColumn("acquisition_channel", F.lit(None).cast("string"))
    columns = ["acquisition_channel", "year_month", "seller_id", "orders", "items", "gmv_brl"]
    return by_channel.select(*columns).union(overall.where("items > 0").select(*columns))


def _totals():
    return [F.count_distinct("order_id").alias("orders"), F.sum("items").alias("items"), F.sum("gmv_brl").cast(dec(2)).alias("gmv_brl")]
