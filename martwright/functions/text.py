"""Name formatting and string normalisation for matching."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_empty(text_col: Column | str) -> Column:
    """Convert empty strings to null."""
    return F.nullif(text_col, F.lit(""))


def full_name(first_name_col: str, last_name_col: str) -> Column:
    """Join the non-empty name parts with a space. Return null if both are null or empty."""
    return null_if_empty(
        F.concat_ws(" ", null_if_empty(first_name_col), null_if_empty(last_name_col))
    )


def trim_and_lower(text_col: Column | str) -> Column:
    """Trim and lowercase manually entered text for comparison."""
    return F.lower(F.trim(text_col))


def remove_spaces_and_lower(text_col: Column | str) -> Column:
    """Lowercase text and remove all spaces. Return null if the result is empty."""
    return null_if_empty(F.replace(F.lower(text_col), F.lit(" ")))
