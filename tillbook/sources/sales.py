"""Read sales from a data directory. Most reports use them as their input."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.days import DateBounds, get_batch_date_bounds
from tillbook.operators.sales import build_sales, with_refunds
from tillbook.sources.tables import TableReader


def read_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sale, as defined in `tillbook.operators.sales`."""
    tables = TableReader(spark, data_dir)
    return build_sales(tables["order_feed"], tables["customers"])


def read_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales with their refunds and net revenue."""
    return with_refunds(
        read_sales(spark, data_dir), TableReader(spark, data_dir)["refunds"]
    )


def read_date_range(spark: SparkSession, data_dir: str) -> DateBounds:
    """Return the range from the first to the last batch date in the order feed."""
    return get_batch_date_bounds(TableReader(spark, data_dir)["order_feed"])
