"""Data quality checks on the branches' raw files, to be reviewed before a pipeline run."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillbook.days import get_batch_date_bounds
from tillbook.functions.paths import file_name, folder_name, order_file_date
from tillbook.schemas import LONG, CUSTOMERS, ITEM, ORDER_HEADER, REFUNDS, STRING
from tillbook.sources.csv_exports import get_malformed_records, parse_csv_files
from tillbook.sources.order_json import (
    is_single_json_value,
    parse_document,
    parse_order_files,
    get_unreadable_files,
)
from tillbook.sources.sql_dump import find_malformed_tuples
from tillbook.sources.tables import TableReader

_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_ORDERS_PER_CHUNK = 1000


def check_delivery_status(
    order_files: DataFrame, customer_files: DataFrame, refund_files: DataFrame
) -> DataFrame:
    """Return each folder's file delivery status for every day in the overall batch date range."""

    def flag_files(files: DataFrame, **expected_names: str) -> DataFrame:
        name_matches = {
            flag: file_name("path") == name for flag, name in expected_names.items()
        }
        flags = {
            "has_customers": F.lit(False),
            "has_refunds": F.lit(False),
            **name_matches,
        }
        return files.withColumns(flags).select(
            folder_name("path").alias("folder"), *flags
        )

    folders = (
        flag_files(order_files)
        .union(flag_files(customer_files, has_customers="customers.csv"))
        .union(flag_files(refund_files, has_refunds="refunds.csv"))
        .groupBy("folder")
        .agg(
            *[F.bool_or(flag).alias(flag) for flag in ("has_customers", "has_refunds")]
        )
    )
    date_bounds = get_batch_date_bounds(
        order_files.select(order_file_date("path").alias("batch_date"))
    )
    delivered_files = parse_order_files(order_files).select(
        folder_name("path").alias("folder"),
        "batch_date",
        "path",
        F.array_size("orders").cast(LONG).alias("order_rows"),
    )
    status = (
        F.when(F.col("path").isNull(), "missing")
        .when(F.col("order_rows").isNull(), "malformed")
        .when(F.col("order_rows") == 0, "empty")
        .otherwise("ok")
    )
    return (
        folders.withColumn("batch_date", date_bounds.each_day())
        .join(delivered_files, ["folder", "batch_date"], "left")
        .withColumn("status", status)
        .select(
            "folder",
            "batch_date",
            "status",
            "order_rows",
            "has_customers",
            "has_refunds",
        )
    )


def profile_field_types(order_files: DataFrame) -> DataFrame:
    """Count occurrences of each order and item field by batch date and JSON type.

    Values are parsed as strings, one nesting level at a time. Every JSON string is first prefixed
    with a marker, so that the first character of a parsed value always identifies its JSON type.
    """
    marked_content = F.regexp_replace(
        "content", _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1"'
    )
    elements = F.when(
        is_single_json_value(F.col("document"), F.col("content")),
        F.col("document.value"),
    )
    orders = (
        order_files.withColumns(
            {"batch_date": order_file_date("path"), "content": marked_content}
        )
        .filter(F.col("batch_date").isNotNull())
        .withColumn("document", parse_document(F.col("content"), ArrayType(STRING)))
        .select("path", "batch_date", F.posexplode(elements))
        # Spread a large file's orders across partitions before the expensive parsing below.
        .repartition("path", F.floor(F.col("pos") / _ORDERS_PER_CHUNK))
        .withColumn("order", _parse_object_entries(F.col("col")))
    )
    items = _parse_json_if_starts_with(
        F.map_from_entries("order")[f"{_STRING_MARKER}items"], "[", "array<string>"
    )
    objects = F.array_prepend(
        F.coalesce(F.transform(items, _parse_object_entries), F.array()), F.col("order")
    )
    is_in_schema = F.when(
        F.col("level") == "order", F.col("field").isin(*ORDER_HEADER.names, "items")
    ).otherwise(F.col("field").isin(ITEM.names))
    return (
        orders.select(
            "path", "batch_date", F.posexplode(objects).alias("place", "members")
        )
        .select("path", "batch_date", "place", F.inline("members"))
        .groupBy(
            "batch_date",
            F.when(F.col("place") == 0, "order").otherwise("item").alias("level"),
            F.substr("key", F.lit(len(_STRING_MARKER) + 1)).alias("field"),
            _infer_json_type(F.col("value")).alias("json_type"),
        )
        .agg(F.count("*").alias("occurrences"), F.count_distinct("path").alias("files"))
        .withColumn("declared", is_in_schema)
    )


def count_quarantined_inputs(
    order_files: DataFrame,
    customer_files: DataFrame,
    refund_files: DataFrame,
    dump_lines: DataFrame,
) -> DataFrame:
    """Count malformed order files, CSV records and SQL dump lines by folder, source and reason."""
    quarantined_by_source = {
        "orders": get_unreadable_files(parse_order_files(order_files)),
        "customers": get_malformed_records(
            parse_csv_files(customer_files, CUSTOMERS.names)
        ),
        "refunds": get_malformed_records(parse_csv_files(refund_files, REFUNDS.names)),
        "dumps": find_malformed_tuples(dump_lines),
    }
    tagged_dfs = [
        df.select("path", F.lit(source).alias("source"), "reason")
        for source, df in quarantined_by_source.items()
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy(folder_name("path").alias("folder"), "source", "reason")
        .agg(F.count("*").alias("cases"), F.min("path").alias("example_path"))
    )


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each branch folder's unreadable input by reason, for follow-up with the branch."""
    tables = TableReader(spark, data_dir)
    table_names = ("order_files", "customer_files", "refund_files", "dump_lines")
    return count_quarantined_inputs(*[tables[name] for name in table_names])


def order_file_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List for every input folder and day whether the required files arrived and are readable."""
    tables = TableReader(spark, data_dir)
    return check_delivery_status(
        tables["order_files"], tables["customer_files"], tables["refund_files"]
    )


def order_file_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed each day, to detect new fields and type changes."""
    return profile_field_types(TableReader(spark, data_dir)["order_files"])


def _parse_object_entries(text: Column) -> Column:
    """Parse a JSON object into `key`/`value` entries, keeping the last entry for duplicate keys."""

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        deduplicated = F.filter(
            entries,
            lambda entry, i: F.array_position(F.reverse(keys), entry["key"])
            == F.size(keys) - i,
        )
        return F.when(
            F.size(F.array_distinct(keys)) < F.size(keys), deduplicated
        ).otherwise(entries)

    entries = F.map_entries(_parse_json_if_starts_with(text, "{", "map<string,string>"))
    return F.transform(F.array(entries), deduplicate_keys)[0]


def _parse_json_if_starts_with(text: Column, prefix: str, schema: str) -> Column:
    return F.when(text.startswith(prefix), F.from_json(text, schema))


def _infer_json_type(text: Column) -> Column:
    return (
        F.when(text.isNull(), "null")
        .when(text.startswith(_STRING_MARKER), "string")
        .when(text.startswith("{"), "object")
        .when(text.startswith("["), "array")
        .when(text.isin("true", "false"), "boolean")
        .when(text.rlike(r"\A-?\d++\z"), "integer")
        .otherwise("number")
    )
