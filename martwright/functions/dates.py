"""Date string parsing and calendar period validation."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_YEAR = 1900
MAX_YEAR = 2099

# The two source date formats, YYYY-MM-DD and DD-MM-YYYY, limited to the year range above.
_ISO_DATE_PATTERN = r"^(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}\z"
_DAY_FIRST_DATE_PATTERN = r"^([0-9]{2})-([0-9]{2})-((?:19|20)[0-9]{2})\z"


def parse_date(text_col: Column | str) -> Column:
    """Parse an ISO or day-first date, ignoring surrounding spaces. Return null for invalid dates."""
    trimmed = F.trim(text_col)
    iso_text = F.when(trimmed.rlike(_ISO_DATE_PATTERN), trimmed).when(
        trimmed.rlike(_DAY_FIRST_DATE_PATTERN),
        F.regexp_replace(trimmed, _DAY_FIRST_DATE_PATTERN, "$3-$2-$1"),
    )
    return iso_text.try_cast("date")


def detect_date_format(text_col: Column | str) -> Column:
    """Classify a value as 'missing', 'invalid', 'iso' or 'day_first', using the ``parse_date`` rules."""
    trimmed = F.trim(text_col)
    return (
        F.when(trimmed.isNull() | (trimmed == ""), "missing")
        .when(parse_date(text_col).isNull(), "invalid")
        .when(trimmed.rlike(_ISO_DATE_PATTERN), "iso")
        .otherwise("day_first")
    )


def date_parts(date_col: Column | str, prefix: str = "") -> dict[str, Column]:
    """Return day-of-month, month and year columns, keyed as ``<prefix>day`` and so on."""
    return {
        f"{prefix}day": F.dayofmonth(date_col),
        f"{prefix}month": F.month(date_col),
        f"{prefix}year": F.year(date_col),
    }


def is_valid_year(year_col: str) -> Column:
    """Check that the year is within the supported calendar range. Return null for null input."""
    return F.col(year_col).between(MIN_YEAR, MAX_YEAR)


def is_valid_month(month_col: str) -> Column:
    """Check that the month is between 1 and 12. Return null for null input."""
    return F.col(month_col).between(1, 12)


def period_start(year_col: str, month_col: str | None = None) -> Column:
    """Return the first day of the month, or of the year if ``month_col`` is omitted; null if either is invalid."""
    if month_col is None:
        return F.when(
            is_valid_year(year_col), F.make_date(year_col, F.lit(1), F.lit(1))
        )
    return F.when(
        is_valid_year(year_col) & is_valid_month(month_col),
        F.make_date(year_col, month_col, F.lit(1)),
    )


def quarter_of(month_col: str) -> Column:
    """Return the calendar quarter (1 to 4) for a month number."""
    return F.ceil(F.col(month_col) / 3).cast("int")


def month_index(year_col: str, month_col: str) -> Column:
    """Return a month index from year zero, so consecutive months differ by one across year boundaries."""
    return F.col(year_col) * 12 + F.col(month_col)
