"""Parsing and cleaning of numeric values in regional files and filings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 16 digits with optional "." thousands separators, then up to two decimals after ",".
_DECIMAL_COMMA_PATTERN = (
    r"\A-?(\d{1,16}|\d{1,3}(\.\d{3}){1,4}|\d(\.\d{3}){5})(,\d{1,2})?\z"
)


def parse_decimal_comma(text: Column | str) -> Column:
    """Parse ``1.234,5`` as the decimal 1234.50. Other formats, such as ``12.5``, return null."""
    parsed = F.translate(text, ",.", ".").try_cast("decimal(18,2)")
    return F.when(F.rlike(text, F.lit(_DECIMAL_COMMA_PATTERN)), parsed)


def negative_to_null(amount: Column) -> Column:
    """Replace a negative count or amount with null."""
    return F.when(amount >= 0, amount)
