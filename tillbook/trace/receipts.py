"""Row counts for the load, clean and publish stages of a run."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.money import cast_decimals_to_double
from tillbook.operators import cleaning
from tillbook.plans.consolidation import consolidate
from tillbook.plans.exports import rejected_items_export, summary_csv_export
from tillbook.plans.history import append_summaries, order_history_load
from tillbook.plans.outputs import Outputs
from tillbook.plans.reruns import summarize_outputs
from tillbook.sources.inputs import read_inputs
from tillbook.sources.tables import TableReader


def stage_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customer, order, item and refund rows that a run reads."""
    inputs = read_inputs(spark, data_dir)
    return _count_rows_per_relation(
        customers=inputs.customers,
        orders=inputs.orders,
        items=cleaning.explode_order_lines(inputs.orders),
        refunds=inputs.refunds,
    )


def stage_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the output rows of each business rule."""
    inputs = read_inputs(spark, data_dir)
    return _count_rows_per_relation(
        active_customers=cleaning.active_customers(inputs.customers),
        first_paid_copies=cleaning.deduplicate_paid_orders(inputs.orders),
        accepted_lines=cleaning.get_accepted_lines(inputs.orders),
        rejected_lines=cleaning.rejected_lines(inputs.orders),
    )


def stage_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all batch dates and summarize each of the four outputs per day."""
    return cast_decimals_to_double(
        summarize_outputs(consolidate(spark, data_dir, output_dir))
    )


def sink_rejects_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export only the rejected items and count the stored rows per day."""
    return _count_rows_per_day(rejected_items_export(spark, data_dir, output_dir))


def sink_summary_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export only the summary CSV files and count each file's records, including the header."""
    return _count_rows_per_day(summary_csv_export(spark, data_dir, output_dir))


def sink_order_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append only to the order history and count the stored rows per day."""
    return _count_rows_per_day(order_history_load(spark, data_dir, output_dir))


def sink_summary_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append only to the summary history and count the stored rows per day."""
    outputs = Outputs(spark, output_dir)
    append_summaries(TableReader(spark, data_dir), outputs)
    return _count_rows_per_day(outputs.daily_city_sales.read())


def _count_rows_per_day(df: DataFrame) -> DataFrame:
    return df.groupBy("batch_date").agg(F.count("*").alias("row_count"))


def _count_rows_per_relation(**relations: DataFrame) -> DataFrame:
    counts = [
        df.agg(F.lit(name).alias("relation"), F.count("*").alias("row_count"))
        for name, df in relations.items()
    ]
    return reduce(DataFrame.union, counts)
