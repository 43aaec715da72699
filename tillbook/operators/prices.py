"""SKU prices derived from order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import explode_order_lines, paid_orders
from tillbook.operators.quantiles import lower_median, compute_cumulative_counts
from tillbook.storage.workspace import materialize


def priced_lines(feed: DataFrame) -> DataFrame:
    """Return paid order lines with a SKU and a positive price, including duplicates."""
    lines = explode_order_lines(paid_orders(feed))
    return lines.filter(F.col("sku").isNotNull() & (F.col("unit_price") > 0))


def compute_median_prices(lines: DataFrame, weight: str | None = None) -> DataFrame:
    """Compute the lower median price (`usual_price`) and line count (`priced_lines`) per `sku`.

    The result is materialized so that joins can check whether it is small enough to broadcast.
    """
    cumulative_counts = compute_cumulative_counts(lines, ["sku"], "unit_price", weight)
    return materialize(
        cumulative_counts.groupBy("sku").agg(
            lower_median().alias("usual_price"), F.max("size").alias("priced_lines")
        )
    )
