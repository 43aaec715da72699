"""Filtering and deduplication rules for customers, orders and order lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName
from tillbook.functions.baskets import (
    has_accepted_item,
    has_rejected_item,
    is_accepted,
    is_paid,
    is_rejected,
)
from tillbook.functions.times import parse_iso_timestamp
from tillbook.schemas import LONG, REJECTED_ITEMS

# Unique key of a feed row; sorting by it gives delivery order.
FEED_POSITION = ("batch_date", "order_pos")
# Sort key for the lines within one daily file.
LINE_POSITION = ("order_pos", "item_pos")
# Daily files are consolidated independently, so the same id in two files counts as two orders.
ORDER_KEY = ("batch_date", "order_id")


def active_customers(customers: DataFrame) -> DataFrame:
    """Return the active customer rows. A null flag counts as inactive."""
    return customers.filter("is_active")


def get_customer_cities(customers: DataFrame) -> DataFrame:
    """Select the id and city of each active row, so names and emails are not passed downstream."""
    return active_customers(customers).select("customer_id", "city")


def accounts(
    customers: DataFrame, key_cols: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Return one row per account, with its `active_rows` count and their minimum `city`."""
    return (
        customers.filter(F.col("customer_id").isNotNull())
        .groupBy(*key_cols)
        .agg(
            F.count_if("is_active").alias("active_rows"),
            F.min(F.when(F.col("is_active"), F.col("city"))).alias("city"),
        )
    )


def get_active_accounts(
    customers: DataFrame, key_cols: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Return the accounts with at least one active row."""
    return accounts(active_customers(customers), key_cols)


def paid_orders(orders: DataFrame) -> DataFrame:
    """Return the orders whose status is exactly `paid`."""
    return orders.filter(is_paid())


def drop_null_order_ids(df: DataFrame) -> DataFrame:
    """Drop rows with a null order id, since they cannot be matched to an order."""
    return df.filter(F.col("order_id").isNotNull())


def first_rows(
    df: DataFrame, key_cols: Sequence[ColumnOrName], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `key_cols`, keeping the first row by `order_by`.

    Spark also applies this limit before the shuffle, so each task shuffles only one row for a
    hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def deduplicate_paid_orders(orders: DataFrame) -> DataFrame:
    """Keep the first paid row per order and daily file. All rows with a null id are kept."""
    null_id_key = F.when(F.col("order_id").isNull(), F.col("order_pos"))
    return first_rows(paid_orders(orders), [*ORDER_KEY, null_id_key], ["order_pos"])


def explode_order_lines(orders: DataFrame) -> DataFrame:
    """Explode `items` into one row per line, with the order columns and a 0-based `item_pos`."""
    order_cols = [name for name in orders.columns if name != "items"]
    return orders.select(
        *order_cols, F.posexplode("items").alias("item_pos", "item")
    ).select(*order_cols, F.col("item_pos").cast(LONG), "item.*")


def get_accepted_lines(orders: DataFrame) -> DataFrame:
    """Return paid order lines with a non-negative price, keeping their original `item_pos`."""
    return explode_order_lines(paid_orders(orders)).filter(
        is_accepted(F.col("unit_price"))
    )


def filter_billable_orders(orders: DataFrame) -> DataFrame:
    """Return the paid orders that have an id and at least one accepted item."""
    return drop_null_order_ids(paid_orders(orders)).filter(has_accepted_item())


def rejected_lines(
    orders: DataFrame, keep_first: bool = False, with_positions: bool = False
) -> DataFrame:
    """Return paid order lines with a negative price, regardless of customer.

    With `keep_first`, later duplicates of an order in the same file are ignored. `with_positions`
    adds each line's `order_pos` and `item_pos`.
    """
    if keep_first:
        # Deduplication needs every row, but only the few baskets with a reject need shuffling.
        items = F.when(has_rejected_item(), F.col("items"))
        orders = deduplicate_paid_orders(orders.withColumn("items", items))
    return (
        explode_order_lines(paid_orders(orders).filter(has_rejected_item()))
        .filter(is_rejected(F.col("unit_price")))
        .withColumn("created_at", parse_iso_timestamp("created_at"))
        .select(*REJECTED_ITEMS.names, *(LINE_POSITION if with_positions else ()))
    )
