"""Strict parsing of individual CSV records.

Spark's CSV reader silently repairs malformed quoting and pads short lines. Loads that must reject
such lines and report them to the data provider use these expressions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a quoted field (inner quotes escaped by doubling), an unquoted field, or an empty field.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",][^,]*+|'

# Matches an optional sign and up to 18 digits, with an optional all-zero fractional part.
_INTEGER_PATTERN = r"^ *+[+-]?[0-9]{1,18}+(?:\.0++)? *+\z"


def decode_line(bytes_col: str, encoding: str) -> Column:
    """Decode a binary column to a string. For UTF-8, invalid bytes are replaced with U+FFFD."""
    if encoding == "UTF-8":
        return F.make_valid_utf8(F.col(bytes_col).cast("string"))
    return F.decode(bytes_col, encoding)


def split_fields(line_col: str) -> Column:
    """Split a record into fields, preserving quotes. Return an empty array if the quoting is malformed."""
    terminated_line = F.concat(line_col, F.lit(","))
    return (
        F.when(~F.col(line_col).contains('"'), F.split(line_col, ","))
        .when(
            terminated_line.rlike(rf"^(?:(?:{_FIELD_PATTERN}),)++\z"),
            F.regexp_extract_all(terminated_line, F.lit(f"({_FIELD_PATTERN}),")),
        )
        .otherwise(F.array())
    )


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a ``split_fields`` field and unescape its inner quotes."""
    inner_text = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner_text, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_integer(text_col: str) -> Column:
    """Parse values like '7', ' -3' or '7.0' as bigint. Return null for blanks, fractions and other text."""
    integer_part = F.substring_index(text_col, ".", 1)
    return F.when(
        F.col(text_col).rlike(_INTEGER_PATTERN), integer_part.try_cast("bigint")
    )
