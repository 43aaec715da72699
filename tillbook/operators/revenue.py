"""Gross, refunded and net revenue per order, and their summary by day, city and channel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.baskets import basket_units, basket_value, is_accepted
from tillbook.functions.money import zero_if_null, total
from tillbook.functions.times import truncate_to_day, parse_iso_timestamp
from tillbook.operators.cleaning import (
    FEED_POSITION,
    ORDER_KEY,
    get_accepted_lines,
    get_active_accounts,
    filter_billable_orders,
    get_customer_cities,
    first_rows,
    drop_null_order_ids,
    paid_orders,
)
from tillbook.operators.joins import hash_lookup_join, semi_join
from tillbook.schemas import MONEY, ORDERS_CLEAN

ORDER_ATTRIBUTES = ("customer_id", "channel", "city", "created_at")
SUMMARY_KEY = ("date", "city", "channel")
# Maps each additive order measure to the published column name of its sum.
PUBLISHED_COLUMN_NAMES = {
    "items_sold": "items_sold",
    "gross_revenue": "gross_revenue_eur",
    "refunds_amount": "refunds_eur",
    "net_revenue": "net_revenue_eur",
}


def enrich_order_lines(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each accepted line once per active customer row, with `city` and `line_total`."""
    orders = orders.withColumn("created_at", parse_iso_timestamp("created_at"))
    enriched = hash_lookup_join(orders, get_customer_cities(customers), ["customer_id"])
    return get_accepted_lines(enriched).withColumn(
        "line_total", F.col("qty") * F.col("unit_price")
    )


def compute_order_totals(
    orders: DataFrame,
    customers: DataFrame,
    customer_key: Sequence[str] = ("customer_id",),
    keep_first: bool = False,
) -> DataFrame:
    """Return one row per order and daily file, with its attributes, gross revenue and units.

    Paid duplicates of an order are summed unless `keep_first` drops the later ones. Each attribute
    takes its first non-null value in file order. An order row counts once per active customer row:
    multiplying by `active_rows` gives the same totals as joining to each, without the fan-out.
    """
    if keep_first:
        orders = first_rows(
            drop_null_order_ids(paid_orders(orders)), ORDER_KEY, ["order_pos"]
        )
    billable_orders = hash_lookup_join(
        filter_billable_orders(orders).withColumns(
            {
                "created_at": parse_iso_timestamp("created_at"),
                "value": basket_value(is_accepted),
                "units": basket_units(is_accepted),
            }
        ),
        get_active_accounts(customers, customer_key),
        on=customer_key,
        spread_by=FEED_POSITION,
    )
    return (
        billable_orders.groupBy(*ORDER_KEY)
        .agg(
            F.sum(F.col("value") * F.col("active_rows")).alias("gross_revenue"),
            F.sum(F.col("units") * F.col("active_rows")).alias("items_sold"),
            *[_first_non_null(name) for name in ORDER_ATTRIBUTES],
        )
        .withColumn("date", truncate_to_day("created_at"))
    )


def _first_non_null(name: str) -> Column:
    return F.min(F.when(F.col(name).isNotNull(), F.struct("order_pos", name)))[
        name
    ].alias(name)


def refund_totals(refunds: DataFrame) -> DataFrame:
    """Compute `refund_rows` and the signed `refunds_amount` per order id, including duplicates."""
    return (
        drop_null_order_ids(refunds)
        .groupBy("order_id")
        .agg(F.count("*").alias("refund_rows"), total("amount").alias("refunds_amount"))
    )


def with_refund_totals(orders: DataFrame, refunds: DataFrame) -> DataFrame:
    """Join each order to its refund totals, null if it has none. Neither side has a hot key."""
    return orders.join(refund_totals(refunds), "order_id", "left")


def filter_refunds_by_orders(refunds: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the refunds whose order id is in `orders`, which should be materialized."""
    return semi_join(refunds, orders, ["order_id"]).select(refunds.columns)


def with_net_revenue(orders: DataFrame, refunds_amount: Column) -> DataFrame:
    """Add net revenue and select the order history columns. Refunds are negative, so are added."""
    return (
        orders.withColumn("refunds_amount", zero_if_null(refunds_amount).cast(MONEY))
        .withColumn("net_revenue", F.col("gross_revenue") + F.col("refunds_amount"))
        .select(ORDERS_CLEAN.names)
    )


def apply_refunds(order_totals: DataFrame, refunds: DataFrame) -> DataFrame:
    """Build order history rows by applying all refunds for each order id, regardless of date."""
    return with_net_revenue(
        with_refund_totals(order_totals, refunds), F.col("refunds_amount")
    )


def compute_order_revenue(
    orders: DataFrame,
    customers: DataFrame,
    refunds: DataFrame,
    customer_key: Sequence[str] = ("customer_id",),
) -> DataFrame:
    """Compute the order history rows for an entire feed."""
    return apply_refunds(compute_order_totals(orders, customers, customer_key), refunds)


def filter_reportable_orders(orders: DataFrame) -> DataFrame:
    """Drop orders with a null date, city or channel, which are excluded from summaries."""
    return orders.dropna(subset=list(SUMMARY_KEY))


def daily_summary(orders: DataFrame) -> DataFrame:
    """Aggregate the order history by batch date, order date, city and channel."""
    return (
        filter_reportable_orders(orders)
        .groupBy("batch_date", *SUMMARY_KEY)
        .agg(
            F.count("*").alias("orders_count"),
            F.count_distinct("customer_id").alias("unique_customers"),
            *[
                total(measure).alias(name)
                for measure, name in PUBLISHED_COLUMN_NAMES.items()
            ],
        )
    )
