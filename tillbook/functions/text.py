"""Text normalization for jobs that do not use exact matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions import ColumnOrName


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and trim surrounding spaces. Return null if the result is empty."""
    return F.nullif(F.lower(F.trim(text)), F.lit(""))
