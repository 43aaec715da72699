"""The four consolidation outputs and the run log that tracks which days are fully written."""

from datetime import date

from pyspark.sql import SparkSession

from tillbook import schemas
from tillbook.operators.revenue import SUMMARY_KEY
from tillbook.storage.run_log import RunLog
from tillbook.storage.tables import CsvExport, CsvReport, DatePartitionedTable
from tillbook.storage.updates import TableUpdater
from tillbook.storage.workspace import resolve_output_dir


class Outputs:
    """The datasets in `output_dir`, by default a new directory under `spark.checkpoint.dir`."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = resolved_dir = resolve_output_dir(spark, output_dir)
        self.rejected_items = CsvExport(
            spark, f"{resolved_dir}/rejected_items", schemas.REJECTED_ITEMS
        )
        self.daily_summary = CsvReport(
            spark,
            f"{resolved_dir}/daily_summary",
            schemas.DAILY_CITY_SALES,
            sort_by=SUMMARY_KEY,
        )
        self.orders_clean = DatePartitionedTable(
            spark, f"{resolved_dir}/orders_clean", schemas.ORDERS_CLEAN
        )
        self.daily_city_sales = DatePartitionedTable(
            spark, f"{resolved_dir}/daily_city_sales", schemas.DAILY_CITY_SALES
        )
        self.order_updates = TableUpdater(self.orders_clean)
        self.runs = RunLog(spark, f"{resolved_dir}/runs")

    def complete_days(self) -> set[date]:
        """Return the days whose latest run finished all of its writes."""
        finished_by_day = {
            day: run.finished for run in self.runs.runs() for day in run.days
        }
        return {day for day, is_finished in finished_by_day.items() if is_finished}

    def register_views(self) -> None:
        """Register the current state of both history tables as temp views for `spark.sql`."""
        self.orders_clean.read().createOrReplaceTempView("orders_clean")
        self.daily_city_sales.read().createOrReplaceTempView("daily_city_sales")
