"""Row-wise column expressions. Undefined results are null, with or without ANSI mode."""

import math
from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, expr, lit, log, try_divide, when

ISO_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values in the column with null."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return when(F.abs(col(col_name).cast("double")) < math.inf, col(col_name))


def all_finite(*col_names: str) -> Column:
    """True where none of the columns is null, NaN or infinite; never null."""
    return expr(
        " AND ".join(
            f"(abs(double(`{name}`)) < double('inf')) IS TRUE" for name in col_names
        )
    )


def log_ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the natural logarithm of a ratio, or null where the ratio is undefined or not positive."""
    return log(try_divide(numerator, denominator))


def clamp(value: Column, low: Column, high: Column) -> Column:
    """Clamp ``value`` to ``[low, high]``. The upper bound is checked first, which matters if ``low > high``."""
    return when(value > high, high).when(value < low, low).otherwise(value)


def parse_iso_date(date_str: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string, returning null for any other format or an invalid date."""
    return when(date_str.rlike(rf"\A{ISO_DATE}\z"), date_str.try_cast("date"))


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a ``timestamp_ntz`` literal, independent of the session time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def literal_map(entries: Mapping[str, float]) -> Column:
    """Convert a dictionary to a ``map<string, double>`` literal."""
    return create_map(*(lit(item) for entry in entries.items() for item in entry)).cast(
        "map<string, double>"
    )
