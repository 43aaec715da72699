"""Column expressions that extract metadata from input file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName
from tillbook.functions.times import ISO_DATE_PATTERN
from tillbook.schemas import DATE

ORDER_FILE_PATTERN = rf"orders_({ISO_DATE_PATTERN})\.json"


def file_name(path: ColumnOrName) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_name(path: ColumnOrName) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is none."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def order_file_date(path: ColumnOrName) -> Column:
    """Extract the date from `orders_YYYY-MM-DD.json`; null for other names and invalid dates."""
    return F.regexp_extract(file_name(path), rf"\A{ORDER_FILE_PATTERN}\z", 1).try_cast(
        DATE
    )
