"""Readers for customer and refund CSV exports. Columns are matched by header name."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.errors import MalformedInputError
from tillbook.functions import delimited, unique_column_name
from tillbook.functions.money import parse_amount
from tillbook.functions.times import parse_iso_timestamp
from tillbook.schemas import LONG, STRING, columns
from tillbook.storage.workspace import materialize

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# Only record splitting needs one task per file. Parsing runs in parallel in chunks of this size.
_RECORDS_PER_CHUNK = 1000


def parse_csv_files(csv_files: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Parse CSV files given as `path` and `content` rows, using each file's own header.

    Returns one row per record with `path`, a 1-based `record_no`, a `too_long` flag (more fields
    than the header), and `column_names` as strings. Empty fields and missing columns are null.
    """
    content = F.ltrim(F.col("content"), F.lit(_BYTE_ORDER_MARK))
    header = F.transform(delimited.fields(F.get("records", 0)), delimited.unquoted)
    column_indices = F.array(
        *[F.array_position("header", name).cast("int") - 1 for name in column_names]
    )
    offsets = F.sequence(F.lit(0), F.array_size("records"), F.lit(_RECORDS_PER_CHUNK))
    chunks = F.transform(
        offsets, lambda offset: F.slice("records", offset + 2, _RECORDS_PER_CHUNK)
    )
    records = (
        csv_files.select("path", delimited.records(content).alias("records"))
        .withColumn("header", header)
        .withColumns({"places": column_indices, "width": F.array_size("header")})
        .select(
            "path", "places", "width", F.posexplode(chunks).alias("piece_no", "piece")
        )
        .repartition("path", "piece_no")
        .select("*", F.posexplode("piece"))
        .withColumn("fields", delimited.fields(F.col("col")))
    )
    values = [
        F.nullif(
            delimited.unquoted(F.get("fields", F.col("places")[index])), F.lit("")
        ).alias(name)
        for index, name in enumerate(column_names)
    ]
    return records.select(
        "path",
        (F.col("piece_no").cast(LONG) * _RECORDS_PER_CHUNK + F.col("pos") + 1).alias(
            "record_no"
        ),
        (F.array_size("fields") > F.col("width")).alias("too_long"),
        *values,
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Drop records with more fields than their header. Shorter records are kept, null-padded."""
    return records.filter(~F.col("too_long")).drop("too_long")


def get_malformed_records(records: DataFrame) -> DataFrame:
    """Return `path`, `record_no` and `reason` for records with more fields than their header."""
    reason = F.lit("more_fields_than_header").alias("reason")
    return records.filter("too_long").select("path", "record_no", reason)


def read_csv(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    required_cols: Sequence[str],
) -> DataFrame:
    """Read one CSV export, returning `column_names` as string columns.

    `path` is a file of any size, or a directory of part files with the same header. Files are split
    across tasks unless a quoted field spans lines. Raises `MalformedInputError` if any of
    `required_cols` is missing, or if a record has more fields than the header (for example, because
    of an unquoted decimal comma).
    """
    is_multiline = (
        not spark.read.text(path)
        .filter(delimited.has_unclosed_quote(F.col("value")))
        .isEmpty()
    )
    options = {
        "header": True,
        "multiLine": is_multiline,
        "escape": '"',
        "enforceSchema": False,
    }
    raw_df = spark.read.options(**options).csv(path)
    missing_cols = [name for name in column_names if name not in raw_df.columns]
    if missing_required := [name for name in required_cols if name in missing_cols]:
        raise MalformedInputError(f"{path} has no column {', '.join(missing_required)}")
    # Spark captures the raw text of a corrupt record only if it parses all columns.
    corrupt_record_col = unique_column_name("misfit", raw_df)
    reader = spark.read.options(
        **options, columnNameOfCorruptRecord=corrupt_record_col, columnPruning=False
    )
    has_extra_fields = F.array_size(delimited.fields(F.col(corrupt_record_col))) > len(
        raw_df.columns
    )
    records = materialize(
        reader.schema(
            columns(**dict.fromkeys([*raw_df.columns, corrupt_record_col], STRING))
        )
        .csv(path)
        .withColumns({name: F.lit(None).cast(STRING) for name in missing_cols})
        .select(*column_names, has_extra_fields.alias("too_long"))
    )
    if malformed_count := records.filter("too_long").count():
        raise MalformedInputError(
            f"{path} has {malformed_count} record(s) with more fields than its header"
        )
    return records.drop("too_long")


def typed_customers(records: DataFrame) -> DataFrame:
    """Parse the `is_active` column as a boolean."""
    return records.withColumn("is_active", parse_boolean(F.col("is_active")))


def typed_refunds(records: DataFrame) -> DataFrame:
    """Parse `amount` as a decimal and `created_at` as a timestamp. Invalid values become null."""
    return records.withColumns(
        {
            "amount": parse_amount(F.col("amount")),
            "created_at": parse_iso_timestamp("created_at"),
        }
    )


def parse_boolean(text: Column) -> Column:
    """Parse `true`/`1` and `false`/`0` case-insensitively. Any other value becomes null."""
    is_true = text.rlike(r"\A(?i:true|1)\z")
    is_false = text.rlike(r"\A(?i:false|0)\z")
    return F.when(is_true, True).when(is_false, False)
