"""Money expressions. Amounts are computed and stored as decimals; only job results use doubles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillbook.functions import ColumnOrName, as_column
from tillbook.schemas import PARSED_PRICE

_AMOUNT_PATTERN = r"\A[+-]?(?:\d{1,10}(?:\.\d*)?|\.\d+)\z"


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum non-null values, optionally filtered by `where`. Return 0 if there are none."""
    return zero_if_null(
        F.sum(value if where is None else F.when(where, as_column(value)))
    )


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, since decimal division keeps only six places. Dividing by 0 gives null."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def parse_amount(text: Column) -> Column:
    """Parse a signed decimal of up to ten integer digits, rounded half up to cents; else null."""
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(PARSED_PRICE))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double for presentation, as the last step of a job."""
    return df.withColumns(
        {
            field.name: F.col(field.name).cast("double")
            for field in df.schema
            if isinstance(field.dataType, DecimalType)
        }
    )
