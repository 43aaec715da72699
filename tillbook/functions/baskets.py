"""Business rules for orders and line items, applied directly to the nested `items` array.

Aggregating a basket within its row shuffles orders rather than line items. The totals reference
only `items.qty` and `items.unit_price`, so a Parquet scan can prune `items.sku`.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillbook.functions.money import zero_if_null
from tillbook.schemas import LONG, MONEY

PriceRule = Callable[[Column], Column]


def is_paid() -> Column:
    """Check whether the status is exactly `paid`, without case folding or trimming."""
    return F.col("payment_status") == "paid"


def is_accepted(price: Column) -> Column:
    """Check whether the price is non-negative, so the item counts as revenue."""
    return price >= 0


def is_rejected(price: Column) -> Column:
    """Flag a negative price for quarantine. A null price is neither rejected nor accepted."""
    return price < 0


def has_accepted_item() -> Column:
    """Check whether the basket has at least one billable item."""
    return is_accepted(F.array_max("items.unit_price"))


def has_rejected_item() -> Column:
    """Check whether the basket has at least one item to quarantine."""
    return is_rejected(F.array_min("items.unit_price"))


def accepted_skus() -> Column:
    """Return the sorted, distinct SKUs of the accepted items."""
    skus = F.zip_with(
        "items.sku",
        "items.unit_price",
        lambda sku, price: F.when(is_accepted(price), sku),
    )
    return F.sort_array(F.array_distinct(F.array_compact(skus)))


def item_count(rule: PriceRule | None = None) -> Column:
    """Count all items, or those whose price passes `rule`. Return 0 for a null basket."""
    prices = F.filter("items.unit_price", rule) if rule else "items.unit_price"
    return zero_if_null(F.array_size(prices)).cast(LONG)


def basket_units(rule: PriceRule | None = None) -> Column:
    """Sum the quantities of all items, or of those whose price passes `rule`."""
    return _sum_basket_items(lambda qty, price: qty, rule, LONG)


def basket_value(rule: PriceRule | None = None) -> Column:
    """Sum quantity times price exactly over all items, or those whose price passes `rule`."""
    return _sum_basket_items(lambda qty, price: qty * price, rule, MONEY)


def _sum_basket_items(
    value_fn: Callable[[Column, Column], Column],
    rule: PriceRule | None,
    data_type: DataType,
) -> Column:
    """Sum `value_fn` over the matching items, ignoring nulls and defaulting to 0."""

    def item_value(qty: Column, price: Column) -> Column:
        return (
            F.when(rule(price), value_fn(qty, price)) if rule else value_fn(qty, price)
        )

    values = F.zip_with("items.qty", "items.unit_price", item_value)
    zero = F.lit(0).cast(data_type)
    return zero_if_null(
        F.aggregate(values, zero, lambda acc, value: acc + zero_if_null(value))
    )
