"""Parse daily order files (`orders_YYYY-MM-DD.json`), each a JSON array of orders with nested items.

The input has one row per file, with `path` and `content` columns. A JSON array is not splittable,
so parsing is parallelized across files.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, VariantType

from tillbook.functions.paths import order_file_date
from tillbook.schemas import (
    LONG,
    BOOLEAN,
    MONEY,
    ORDER_HEADER,
    STRING,
    columns,
    extend_schema,
)

# Read numbers as variants, which accept any magnitude and still distinguish numbers from strings.
_ITEM_SCHEMA = columns(sku=STRING, qty=VariantType(), unit_price=VariantType())
_ORDER_SCHEMA = extend_schema(ORDER_HEADER, items=ArrayType(_ITEM_SCHEMA))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}
# Spark converts a float in a string field via a double, so quote it first to preserve its text.
_FLOAT_IN_STRING_FIELD_PATTERN = (
    rf'("(?:{"|".join(ORDER_HEADER.names)}|sku)"\s*+:\s*+)'
    r"(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?)"
)
# Money columns have 36 integer digits, enough to sum a million such amounts without overflow.
_MAX_AMOUNT = 1e30


def parse_document(content: Column, data_type: DataType) -> Column:
    """Parse strict JSON into `value`; `unparsed` is null if the content fully matches `data_type`.

    On its own, `from_json` accepts a single object as an array and ignores trailing text, so the
    content is wrapped in an outer object and followed by the sentinel field `end`.
    """
    wrapped = F.concat(F.lit('{"value":'), content, F.lit(',"end":true}'))
    return F.from_json(
        wrapped,
        columns(value=data_type, end=BOOLEAN, unparsed=STRING),
        _STRICT_JSON_OPTIONS,
    )


def is_single_json_value(document: Column, content: Column) -> Column:
    """Check whether the `content` of a parsed `document` is exactly one JSON value.

    Only a single value is valid both as an object member and as the sole element of an array.
    """
    element_count = F.json_array_length(F.concat(F.lit("["), content, F.lit("]")))
    return document["end"].isNotNull() & element_count.eqNullSafe(1)


def parse_order_files(order_files: DataFrame) -> DataFrame:
    """Parse each file into `path`, `batch_date`, and either `orders` or a failure `reason`.

    Numeric overflow never makes a file unreadable. However, a quantity that exceeds 64 bits, or a
    price or line total of 10^30 or more, is out of range: the item gets a null `qty`, and both
    values are preserved as strings in `oversized`.
    """
    content = F.regexp_replace("content", _FLOAT_IN_STRING_FIELD_PATTERN, '$1"$2"')
    document = F.col("document")
    orders = F.col("document.value")
    reason = (
        F.when(F.col("batch_date").isNull(), "misnamed")
        .when(F.col("content").rlike(r"\A\s*+\z"), "blank")
        .when(~is_single_json_value(document, F.col("content")), "incomplete_json")
        .when(orders.isNull() | F.exists(orders, F.isnull), "not_an_array_of_orders")
        .when(
            document["unparsed"].isNotNull() | F.exists(orders, _has_invalid_item),
            "wrong_item_type",
        )
    )
    return (
        order_files.withColumn("batch_date", order_file_date("path"))
        .withColumn("document", parse_document(content, ArrayType(_ORDER_SCHEMA)))
        .withColumn("reason", reason)
        .withColumn(
            "orders",
            F.when(F.col("reason").isNull(), F.transform(orders, _cast_item_numbers)),
        )
        .select("path", "batch_date", "reason", "orders")
    )


def order_rows(parsed_files: DataFrame) -> DataFrame:
    """Explode readable files into order feed rows, with a zero-based `order_pos`."""
    # With a non-outer explode, Spark infers a filter that re-evaluates the parsing many times.
    return (
        parsed_files.select(
            "*", F.posexplode_outer("orders").alias("order_pos", "order")
        )
        .filter(F.col("order_pos").isNotNull())
        .select("path", "order.*", "batch_date", F.col("order_pos").cast(LONG))
    )


def filter_readable_files(parsed_files: DataFrame) -> DataFrame:
    """Return the successfully parsed files, including those with no orders."""
    return parsed_files.filter(F.col("reason").isNull())


def get_unreadable_files(parsed_files: DataFrame) -> DataFrame:
    """Return the `path` and failure `reason` of each unreadable file."""
    # Predicate pushdown of a filter on `reason` would repeat the parsing for every condition.
    reasons = F.when(F.col("reason").isNotNull(), F.array("reason"))
    return parsed_files.select("path", F.explode(reasons).alias("reason"))


def find_oversized_items(orders: DataFrame) -> DataFrame:
    """Locate out-of-range items in `order_rows` output, with quantity and price as strings."""
    return (
        orders.select(
            "path",
            "order_pos",
            F.posexplode("items.oversized").alias("item_pos", "item"),
        )
        .filter(F.col("item").isNotNull())
        .select(
            "path",
            "order_pos",
            "item_pos",
            "item.*",
            F.lit("too_large_to_book").alias("reason"),
        )
    )


def _has_invalid_item(order: Column) -> Column:
    def get_type(value: Column) -> Column:
        return F.coalesce(F.schema_of_variant(value), F.lit("VOID"))

    def is_integer(value: Column) -> Column:
        """Accept null or an integer, stored as a decimal past 64 bits or a double past 38 digits."""
        magnitude = F.abs(value.try_cast("double"))
        is_large_integer = (
            get_type(value).endswith(",0)") & (magnitude >= 2.0**63)
        ) | (magnitude >= 1e38)
        return get_type(value).isin("VOID", "BIGINT") | (
            is_number(value) & is_large_integer
        )

    def is_number(value: Column) -> Column:
        return F.substring_index(get_type(value), "(", 1).isin(
            "VOID", "BIGINT", "DOUBLE", "DECIMAL"
        )

    def is_invalid(item: Column) -> Column:
        return item.isNull() | ~(
            is_integer(item["qty"]) & is_number(item["unit_price"])
        )

    return F.exists(order["items"], is_invalid)


def _cast_item_numbers(order: Column) -> Column:
    def cast_item(item: Column) -> Column:
        qty, price = item["qty"], item["unit_price"]
        abs_qty = F.abs(qty.try_cast("double"))
        abs_price = F.abs(price.try_cast("double"))
        qty_overflows = abs_qty.isNotNull() & qty.try_cast(LONG).isNull()
        is_oversized = qty_overflows | (
            abs_price * F.greatest(abs_qty, F.lit(1)) >= _MAX_AMOUNT
        )
        string_values = F.struct(
            qty.try_cast(STRING).alias("qty"),
            price.try_cast(STRING).alias("unit_price"),
        )
        return F.struct(
            item["sku"].alias("sku"),
            F.when(is_oversized, None).otherwise(qty.try_cast(LONG)).alias("qty"),
            price.try_cast(MONEY).alias("unit_price"),
            F.when(is_oversized, string_values).alias("oversized"),
        )

    return order.withField("items", F.transform(order["items"], cast_item))
