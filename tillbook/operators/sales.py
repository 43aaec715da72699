"""Deduplicated sales, the input to all reports and models.

The published history includes every paid duplicate of an order, as delivered. For analysis, each
order counts once: a sale is the first paid row for an order id in the entire feed, provided that
its customer is active and it has an item with a non-negative price.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.baskets import (
    basket_value,
    has_accepted_item,
    is_accepted,
    item_count,
)
from tillbook.functions.money import zero_if_null
from tillbook.functions.times import parse_iso_timestamp
from tillbook.operators.cleaning import (
    FEED_POSITION,
    get_active_accounts,
    first_rows,
    drop_null_order_ids,
    paid_orders,
)
from tillbook.operators.joins import hash_lookup_join
from tillbook.operators.revenue import with_refund_totals


def get_first_paid_orders(feed: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return the first paid row per order id, if it is billable, left-joined to `accounts`.

    Adds the `line_count` and `gross` of the accepted items and parses `created_at`. This happens
    before the shuffle, so `items` is only shuffled if the caller selects it.
    """
    orders = drop_null_order_ids(paid_orders(feed)).withColumns(
        {
            "created_at": parse_iso_timestamp("created_at"),
            "billable": has_accepted_item(),
            "line_count": item_count(is_accepted),
            "gross": basket_value(is_accepted),
        }
    )
    orders = hash_lookup_join(
        orders, accounts, ["customer_id"], how="left", spread_by=FEED_POSITION
    )
    return (
        first_rows(orders, ["order_id"], FEED_POSITION)
        .filter("billable")
        .drop("billable")
    )


def build_sales(feed: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per sale, with the minimum `city` among its customer's active rows."""
    orders = get_first_paid_orders(feed, get_active_accounts(customers))
    return orders.filter(F.col("active_rows") > 0).drop("active_rows", "payment_status")


def with_refunds(sales: DataFrame, refunds: DataFrame) -> DataFrame:
    """Add each sale's `refund_rows`, `refunds_amount` and `net`."""
    return (
        with_refund_totals(sales, refunds)
        .withColumns(
            {name: zero_if_null(name) for name in ("refund_rows", "refunds_amount")}
        )
        .withColumn("net", F.col("gross") + F.col("refunds_amount"))
    )


def filter_valid_timestamps(sales: DataFrame) -> DataFrame:
    """Return the sales whose `created_at` was parsed successfully."""
    return sales.filter(F.col("created_at").isNotNull())


def filter_known_cities(sales: DataFrame) -> DataFrame:
    """Return the sales with a non-null customer city."""
    return sales.filter(F.col("city").isNotNull())


def explode_sale_lines(sales: DataFrame) -> DataFrame:
    """Return one row per accepted line, with `sku`, `qty`, `unit_price` and the line `value`."""
    return (
        sales.select("*", F.inline("items"))
        .filter(is_accepted(F.col("unit_price")))
        .withColumn("value", zero_if_null(F.col("qty") * F.col("unit_price")))
        .drop("items")
    )
