"""Parse SQL dumps that have one `(value, ...)` tuple per line.

The dump is treated as data and never executed. Each line is classified independently by its tuple
structure, so a dump of any size is parsed in parallel without a shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.sources.csv_exports import typed_customers, typed_refunds

# SQL literal patterns. Inside a string, a single quote is escaped by doubling it.
_STRING_PATTERN = r"'(?:[^']++|'')*+'"
_NUMBER_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_BOOLEAN_PATTERN = "true|false"
_LITERAL_PATTERN = f"{_STRING_PATTERN}|{_NUMBER_PATTERN}|{_BOOLEAN_PATTERN}"
_WHITESPACE_PATTERN = r"[ \t]*+"

_CUSTOMER_FIELD_PATTERNS = {
    "customer_id": _STRING_PATTERN,
    "first_name": _STRING_PATTERN,
    "last_name": _STRING_PATTERN,
    "email": _STRING_PATTERN,
    "city": _STRING_PATTERN,
    "is_active": _BOOLEAN_PATTERN,
}
_REFUND_FIELD_PATTERNS = {
    "refund_id": _STRING_PATTERN,
    "order_id": _STRING_PATTERN,
    "amount": _NUMBER_PATTERN,
    "reason": _STRING_PATTERN,
    "created_at": _STRING_PATTERN,
}


def dump_customers(dump_lines: DataFrame) -> DataFrame:
    """Parse tuples of five strings and a boolean as customers, keeping `path` and `line_no`."""
    return typed_customers(_parse_tuples(dump_lines, _CUSTOMER_FIELD_PATTERNS))


def dump_refunds(dump_lines: DataFrame) -> DataFrame:
    """Parse five-field tuples with a numeric third field as refunds."""
    return typed_refunds(_parse_tuples(dump_lines, _REFUND_FIELD_PATTERNS))


def find_malformed_tuples(dump_lines: DataFrame) -> DataFrame:
    """Return lines that start a tuple but are malformed, for example due to truncation."""
    line = F.col("line_text")
    tuple_pattern = _build_line_pattern(
        f"{_build_field_pattern(_LITERAL_PATTERN)}(?:,{_build_field_pattern(_LITERAL_PATTERN)})*+"
    )
    malformed_lines = dump_lines.filter(
        line.rlike(rf"\A{_WHITESPACE_PATTERN}\(") & ~line.rlike(tuple_pattern)
    )
    return malformed_lines.withColumn("reason", F.lit("broken_tuple"))


def _parse_tuples(
    dump_lines: DataFrame, field_patterns: Mapping[str, str]
) -> DataFrame:
    line_pattern = _build_line_pattern(
        ",".join(_build_field_pattern(pattern) for pattern in field_patterns.values())
    )
    literals = F.regexp_extract_all("line_text", F.lit(f"{_LITERAL_PATTERN}|NULL"), 0)
    values = [
        _parse_literal(F.col("literals")[index]).alias(name)
        for index, name in enumerate(field_patterns)
    ]
    return (
        dump_lines.filter(F.col("line_text").rlike(line_pattern))
        .withColumn("literals", literals)
        .select("path", "line_no", *values)
    )


def _build_field_pattern(literal_pattern: str) -> str:
    return f"{_WHITESPACE_PATTERN}(?:{literal_pattern}|NULL){_WHITESPACE_PATTERN}"


def _build_line_pattern(fields_pattern: str) -> str:
    return rf"\A{_WHITESPACE_PATTERN}\({fields_pattern}\){_WHITESPACE_PATTERN}[,;]{_WHITESPACE_PATTERN}\z"


def _parse_literal(literal: Column) -> Column:
    unquoted = F.replace(
        literal.substr(F.lit(2), F.length(literal) - 2), F.lit("''"), F.lit("'")
    )
    return F.when(literal.startswith("'"), unquoted).when(literal != "NULL", literal)
