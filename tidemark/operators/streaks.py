"""Detect runs of consecutive rows with the same value (gaps and islands)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tidemark.functions.series import Series


def add_streak(df: DataFrame, series: Series, value_col: str) -> DataFrame:
    """Add ``streak``, the current run length of ``value_col`` in rows, and ``streak_start``, the run's start time.

    The comparison is null-safe, so consecutive nulls form their own run.
    """
    df = df.withColumns(
        {"_row": series.row_number(), "_previous": series.lag(value_col)}
    )
    row_number = col("_row")
    is_streak_start = (row_number == 1) | ~col(value_col).eqNullSafe(col("_previous"))
    return df.withColumns(
        {
            "streak": row_number
            - series.fill_forward(when(is_streak_start, row_number))
            + 1,
            "streak_start": series.fill_forward(
                when(is_streak_start, col(series.order))
            ),
        }
    ).drop("_row", "_previous")
