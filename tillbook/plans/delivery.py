"""Deliver summaries and rejects as CSV files with the names that downstream consumers expect."""

import uuid
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillbook import schemas
from tillbook.days import day_range, collect_distinct_days
from tillbook.functions.money import cast_decimals_to_double, total
from tillbook.functions.times import ISO_DATE_PATTERN
from tillbook.operators.cleaning import LINE_POSITION, rejected_lines
from tillbook.operators.revenue import SUMMARY_KEY, daily_summary
from tillbook.plans.consolidation import clean_orders
from tillbook.sources.inputs import read_inputs
from tillbook.storage import files
from tillbook.storage.tables import CSV_DIALECT, CsvReport
from tillbook.storage.workspace import materialize, resolve_output_dir, run_concurrently


class _FileSpec(NamedTuple):
    """Output file specification. Its control total sums the product of the `factors` columns."""

    name: str
    prefix: str
    schema: StructType
    sort_by: tuple[str, ...]
    factors: tuple[str, ...]

    def file_name(self, day: date | str) -> str:
        return f"{self.prefix}_{day}.csv"


_SUMMARY_SPEC = _FileSpec(
    "summary",
    "daily_summary",
    schemas.DAILY_CITY_SALES,
    SUMMARY_KEY,
    ("net_revenue_eur",),
)
_REJECTS_SPEC = _FileSpec(
    "rejects",
    "rejected_items",
    schemas.REJECTED_ITEMS,
    LINE_POSITION,
    ("qty", "unit_price"),
)


def deliver_files(
    spark: SparkSession,
    input_dir: str,
    delivery_dir: str,
    first_day: date | str | None = None,
    last_day: date | str | None = None,
) -> list[date]:
    """Write `daily_summary_<day>.csv` per day, plus `rejected_items_<day>.csv` if it has rejects.

    Accepts a single day (whose order file must exist), a date range (skipping days without a
    file), or by default all days, and returns the days delivered. A rerun overwrites their files
    and truncates obsolete rejects files to the header. Files for other days are left untouched.
    """
    if first_day is None and last_day is not None:
        raise ValueError("A range of days needs a first day")
    requested_days = None if first_day is None else day_range(first_day, last_day)
    inputs = read_inputs(
        spark,
        input_dir,
        requested_days,
        skip_missing_days=len(requested_days or ()) > 1,
    )
    existing_files = set(files.list_visible_names(spark, delivery_dir))
    staging_dir = f"{delivery_dir}/_staging-{uuid.uuid4().hex}"
    file_system, staging_path = files.resolve_hadoop_path(spark, staging_dir)
    file_system.mkdirs(staging_path)

    def deliver(spec: _FileSpec, df: DataFrame, days: list[date]) -> None:
        report = CsvReport(
            spark, f"{staging_dir}/{spec.name}", spec.schema, sort_by=spec.sort_by
        )
        report.replace(df, days)
        for day in days:
            files.move_and_overwrite(
                spark, report.file_of(day), f"{delivery_dir}/{spec.file_name(day)}"
            )

    def deliver_rejects() -> None:
        rejects = materialize(rejected_lines(inputs.orders, with_positions=True))
        stale_days = (
            day for day in inputs.days if _REJECTS_SPEC.file_name(day) in existing_files
        )
        deliver(
            _REJECTS_SPEC,
            rejects,
            sorted({*collect_distinct_days(rejects), *stale_days}),
        )

    try:
        summary = daily_summary(clean_orders(inputs))
        run_concurrently(
            spark,
            partial(deliver, _SUMMARY_SPEC, summary, inputs.days),
            deliver_rejects,
        )
    finally:
        file_system.delete(staging_path, True)
    return inputs.days


def list_delivered_files(spark: SparkSession, delivery_dir: str) -> DataFrame:
    """Return the header, record count and control total of each delivered file."""
    return _read_control_totals(spark, delivery_dir, _SUMMARY_SPEC).union(
        _read_control_totals(spark, delivery_dir, _REJECTS_SPEC)
    )


def dated_file_delivery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deliver all summaries and rejects to one directory and list the files with control totals."""
    delivery_dir = resolve_output_dir(spark, output_dir)
    deliver_files(spark, data_dir, delivery_dir)
    return cast_decimals_to_double(list_delivered_files(spark, delivery_dir))


def _read_control_totals(
    spark: SparkSession, delivery_dir: str, spec: _FileSpec
) -> DataFrame:
    """Return the header, record count and control total of each file matching `spec`.

    The header is read as the file's first record. It is non-numeric, so the total is unaffected.
    """
    column_names = [name for name in spec.schema.names if name != "batch_date"]
    records = (
        spark.read.schema(
            schemas.columns(**dict.fromkeys(column_names, schemas.STRING))
        )
        .options(
            **CSV_DIALECT, multiLine=True, pathGlobFilter=spec.file_name("????-??-??")
        )
        .csv(delivery_dir)
        .select(
            "*", "_metadata.file_name", F.monotonically_increasing_id().alias("place")
        )
    )
    amount = F.lit(1)
    for name in spec.factors:
        amount *= F.col(name).try_cast(spec.schema[name].dataType)
    batch_date = F.regexp_extract("file_name", ISO_DATE_PATTERN, 0).try_cast(
        schemas.DATE
    )
    key_cols = [
        "file_name",
        F.lit(spec.name).alias("kind"),
        batch_date.alias("batch_date"),
    ]
    return records.groupBy(key_cols).agg(
        F.min_by(F.concat_ws(CSV_DIALECT["sep"], *column_names), "place").alias(
            "header"
        ),
        (F.count("*") - 1).alias("data_rows"),
        total(amount).alias("control_total"),
    )
