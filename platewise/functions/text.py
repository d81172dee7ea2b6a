"""Formatting expressions for labels and display text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from platewise.functions import ColumnOrName, as_column


def format_label(name: ColumnOrName, detail: ColumnOrName, gap: str = " ") -> Column:
    """Format a label as ``name (detail)``, or return null if either is null."""
    return F.concat(name, F.lit(f"{gap}("), detail, F.lit(")"))


def format_padded_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Zero-pad ``number`` to ``width`` and prepend ``prefix``. Longer numbers are not truncated."""
    digits = as_column(number).cast("string")
    return F.concat(
        F.lit(prefix), F.lpad(digits, F.greatest(F.length(digits), F.lit(width)), "0")
    )


def format_thousands(number: ColumnOrName) -> Column:
    """Round half to even to an integer and format it with comma thousands separators."""
    # Round first so that small negative amounts are not displayed as "-0".
    return F.format_number(F.bround(number, 0), 0)
