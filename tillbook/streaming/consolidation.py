"""Daily consolidation triggered by file arrival rather than by calendar date."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.days import collect_distinct_days
from tillbook.functions.baskets import is_paid
from tillbook.plans.consolidation import DuplicatePolicy, WriteMode, publish
from tillbook.plans.outputs import Outputs
from tillbook.sources.inputs import Inputs, as_text_files, read_customers, read_refunds
from tillbook.sources.order_json import (
    order_rows,
    parse_order_files,
    filter_readable_files,
    get_unreadable_files,
)
from tillbook.sources.tables import STREAM_OPTIONS, TableReader
from tillbook.storage.run_log import RunLog
from tillbook.streaming.journal import JournalRows, ingest_stream

# The journal rows, the affected dates, and orders covering at least those dates.
_IngestedBatch = tuple[JournalRows, list[date], DataFrame]


def consolidate_arrivals(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    orders_dir: str | None = None,
    duplicates: DuplicatePolicy | str = DuplicatePolicy.ACCUMULATE,
) -> list[date]:
    """Publish and return the dates that have new order files since the last call.

    Orders are read from `orders_dir` (default: `input_dir`), using the `order_feed.parquet` table
    if it exists and `orders_YYYY-MM-DD.json` files otherwise. Customers and refunds are reloaded
    on every call. Date partitions are replaced, so reprocessing after an interruption is
    idempotent. Each file is ingested only once, so move it in only when it is fully written, and
    publish corrections with `consolidate` in replace mode.
    """
    customers = read_customers(spark, input_dir)
    refunds = read_refunds(spark, input_dir)
    outputs = Outputs(spark, output_dir)
    inbox = TableReader(spark, orders_dir or input_dir)
    run_log = RunLog(spark, f"{outputs.folder}/arrivals/log")
    ingest = _ingest_parquet_files if "order_feed" in inbox else _ingest_json_files
    journal, days, orders = ingest(inbox, outputs.folder, run_log.last().number + 1)
    if days or not journal.new.isEmpty():
        inputs = Inputs(days, orders, customers, refunds).only(days)
        publish(inputs, outputs, DuplicatePolicy(duplicates), WriteMode.REPLACE)
        run_log.finish(run_log.begin(days))
    return days


def _ingest_parquet_files(
    inbox: TableReader, folder: str, number: int
) -> _IngestedBatch:
    """Ingest new Parquet files and return all orders so far, as a date's files can span calls.

    The journal is partitioned by date. Unpaid rows keep only their date, to record that data arrived.
    """
    feed = inbox.stream("order_feed")
    data_columns = [name for name in feed.columns if name != "batch_date"]
    masked_feed = feed.withColumns(
        {name: F.when(is_paid(), F.col(name)) for name in data_columns}
    )
    journal = ingest_stream(
        masked_feed, f"{folder}/arrivals/parquet", number, ["batch_date"]
    )
    return journal, collect_distinct_days(journal.new), journal.all


def _ingest_json_files(inbox: TableReader, folder: str, number: int) -> _IngestedBatch:
    """Ingest new JSON files, quarantining unreadable ones so they do not block later files."""
    reader = inbox.spark.readStream.options(**STREAM_OPTIONS)
    raw_files = reader.text(
        inbox.folder, wholetext=True, pathGlobFilter="orders_*.json"
    )
    journal = ingest_stream(
        parse_order_files(as_text_files(raw_files)), f"{folder}/arrivals/json", number
    )
    if not get_unreadable_files(journal.new).isEmpty():
        get_unreadable_files(journal.all).write.parquet(
            f"{folder}/quarantine/orders", "overwrite"
        )
    return (
        journal,
        collect_distinct_days(filter_readable_files(journal.new)),
        order_rows(journal.new),
    )
