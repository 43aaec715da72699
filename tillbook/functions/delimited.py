"""Parse delimited text stored in a column.

Spark's CSV reader applies one column order to all files and does not number records. These
expressions handle files that each have their own header, and whose records are referenced by number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid a JVM stack overflow on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'


def _field_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+(?:[^{separator}\r\n]++|\r(?!\n))*+'


def records(text: Column, separator: str = ",") -> Column:
    """Split text into non-empty records without their LF or CRLF. Quoted fields may span lines."""
    field = _field_pattern(separator)
    record_pattern = rf"({field}(?:{separator}{field})*+)(?:\r?\n|\z)"
    return F.array_remove(F.regexp_extract_all(text, F.lit(record_pattern), 1), "")


def has_unclosed_quote(line: Column, separator: str = ",") -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(
        rf'\A(?:{_field_pattern(separator)}{separator})*+"{_QUOTED_TEXT_PATTERN}\z'
    )


def fields(record: Column, separator: str = ",") -> Column:
    """Split a record into raw fields, preserving quotes."""
    field = rf"{separator}({_field_pattern(separator)})"
    return F.regexp_extract_all(F.concat(F.lit(separator), record), F.lit(field), 1)


def unquoted(field: Column) -> Column:
    """Unquote and unescape a field. Any text after the closing quote is preserved."""
    inner, suffix = (
        F.regexp_extract(field, rf'(?s)\A"({_QUOTED_TEXT_PATTERN})"?(.*)', n)
        for n in (1, 2)
    )
    text = F.concat(F.replace(inner, F.lit('""'), F.lit('"')), suffix)
    return F.when(field.startswith('"'), text).otherwise(field)
