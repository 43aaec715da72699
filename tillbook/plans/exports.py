"""Standalone export jobs for the two CSV outputs."""

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.money import cast_decimals_to_double
from tillbook.operators.cleaning import rejected_lines
from tillbook.operators.revenue import daily_summary
from tillbook.plans.consolidation import clean_orders
from tillbook.plans.outputs import Outputs
from tillbook.sources.inputs import read_inputs
from tillbook.sources.tables import TableReader


def rejected_items_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine paid line items with negative prices as daily CSVs and return the written rows."""
    export = Outputs(spark, output_dir).rejected_items
    export.overwrite(rejected_lines(TableReader(spark, data_dir)["order_feed"]))
    return cast_decimals_to_double(export.read())


def summary_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each day's summary to a single sorted CSV file and return the files' raw lines."""
    inputs = read_inputs(spark, data_dir)
    report = Outputs(spark, output_dir).daily_summary
    report.replace(daily_summary(clean_orders(inputs)), inputs.days)
    return report.lines()
