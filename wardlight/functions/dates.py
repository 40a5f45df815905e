"""Date and timestamp expressions, including validation and parsing of dates stored as raw strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    lit,
    nullif,
    pmod,
    substring,
    unix_micros,
    when,
)

# Spark's cast also accepts '2020', '2021-6-1' and trailing text, so validate the format first.
_FULL_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_PARTIAL_DATE_PATTERN = r"\A[0-9]{4}(-(0[1-9]|1[0-2]))?\z"
_MICROS_PER_DAY = 86_400_000_000


def day_prefix(text: Column | str) -> Column:
    """Return the first ten characters of a datetime string, or null if it is empty.

    No validation or time zone conversion is applied.
    """
    return nullif(substring(text, 1, 10), lit(""))


def year_prefix(text: Column | str) -> Column:
    """Return the first four characters of a date string, without validation."""
    return substring(text, 1, 4)


def try_parse_date(col_name: str) -> Column:
    """Parse a string column as a date, returning null unless it is a valid YYYY-MM-DD date."""
    text = col(col_name)
    return when(text.rlike(_FULL_DATE_PATTERN), text.try_cast("date"))


def is_partial_date(col_name: str) -> Column:
    """Check whether a string column holds a partial date (YYYY or YYYY-MM)."""
    return col(col_name).rlike(_PARTIAL_DATE_PATTERN)


def to_utc_date(col_name: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    micros = unix_micros(col_name)
    midnight_micros = micros - pmod(micros, lit(_MICROS_PER_DAY))
    return date_from_unix_date(F.round(midnight_micros / _MICROS_PER_DAY).cast("int"))


def micros_between(start_col: str, end_col: str) -> Column:
    """Return the microseconds elapsed from timestamp column `start_col` to `end_col`."""
    return unix_micros(end_col) - unix_micros(start_col)
