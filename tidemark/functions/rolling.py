"""Rolling means and standard deviations over the last N rows. Results are null unless all N values are non-null.

Spark re-aggregates a sliding frame for every row. A span that is a multiple of a shorter one is therefore computed
from a few lagged results of that subwindow: extending 50 rows to 200 costs three lags, not 200 more additions.
"""

import operator
from collections.abc import Collection, Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, sqrt, var_pop, when

from tidemark.functions.series import Series, Steps
from tidemark.kernels import trailing

_MAX_SUBWINDOWS = 16


def rolling_means(series: Series, value_col: str, spans: Mapping[str, int]) -> Steps:
    """Build a rolling mean column for each name and window length in ``spans``. Windows include the current row."""
    partial_aggs, means = {}, {}
    for name, span in spans.items():
        sub_len = _subwindow_length(span, spans.values(), shortest=1)
        partial_aggs[f"_{value_col}_mean_{sub_len}"] = _full_window_mean(
            series, value_col, sub_len
        )
        means[name] = _mean(
            _lagged_subwindows(series, f"_{value_col}_mean_{sub_len}", sub_len, span)
        )
    return [partial_aggs, means]


def rolling_stddevs(series: Series, value_col: str, spans: Mapping[str, int]) -> Steps:
    """Build a rolling sample standard deviation column for each entry in ``spans``. Constant windows give exactly 0."""
    partial_aggs, stddevs = {}, {}
    for name, span in spans.items():
        sub_len = _subwindow_length(span, spans.values(), shortest=2)
        mean_col = f"_{value_col}_mean_{sub_len}"
        var_col = f"_{value_col}_variance_{sub_len}"
        if mean_col not in partial_aggs:
            partial_aggs[mean_col], partial_aggs[var_col] = _full_window_mean(
                series, value_col, sub_len
            ), var_pop(value_col).over(series.last(sub_len))

        # Total variance is the within-subwindow variance plus the variance of the subwindow means. Subtracting one
        # of the means from all of them keeps the second term numerically stable, and exactly 0 when they are equal.
        means = _lagged_subwindows(series, mean_col, sub_len, span)
        offsets = [sub_mean - means[0] for sub_mean in means]
        mean_offset = _mean(offsets)
        between_var = (
            _mean([offset * offset for offset in offsets]) - mean_offset * mean_offset
        )
        stddevs[name] = sqrt(
            (_mean(_lagged_subwindows(series, var_col, sub_len, span)) + between_var)
            * (span / (span - 1))
        )
    return [partial_aggs, stddevs]


def array_rolling_means(values: np.ndarray, spans: Collection[int]) -> list[np.ndarray]:
    """Compute ``rolling_means`` for a single series in NumPy, returning one array per span."""
    sub_lens = [_subwindow_length(span, spans, shortest=1) for span in spans]
    partial_aggs = {
        sub_len: trailing.trailing_means(values, sub_len) for sub_len in set(sub_lens)
    }
    return [
        trailing.column_means(
            trailing.lagged_subwindows(partial_aggs[sub_len], sub_len, span)
        )
        for span, sub_len in zip(spans, sub_lens)
    ]


def array_rolling_stddevs(
    values: np.ndarray, spans: Collection[int]
) -> list[np.ndarray]:
    """Compute ``rolling_stddevs`` for a single series in NumPy, returning one array per span."""
    sub_lens = [_subwindow_length(span, spans, shortest=2) for span in spans]
    stddevs = []
    partial_aggs = {
        sub_len: (
            trailing.trailing_means(values, sub_len),
            trailing.trailing_variances(values, sub_len),
        )
        for sub_len in set(sub_lens)
    }
    for span, sub_len in zip(spans, sub_lens):
        means, variances = (
            trailing.lagged_subwindows(agg, sub_len, span)
            for agg in partial_aggs[sub_len]
        )
        offsets = means - means[0]
        between_var = (
            trailing.column_means(offsets * offsets)
            - trailing.column_means(offsets) ** 2
        )
        stddevs.append(
            np.sqrt(
                (trailing.column_means(variances) + between_var) * (span / (span - 1))
            )
        )
    return stddevs


def _subwindow_length(span: int, spans: Collection[int], shortest: int) -> int:
    """Return the smallest of ``spans`` that divides ``span`` evenly into at most ``_MAX_SUBWINDOWS`` subwindows."""
    if min(spans) < shortest:
        raise ValueError(
            f"A span must cover at least {shortest} rows, not {min(spans)}."
        )
    return min(
        sub_len
        for sub_len in spans
        if span % sub_len == 0 and span <= sub_len * _MAX_SUBWINDOWS
    )


def _full_window_mean(series: Series, value_col: str, n_rows: int) -> Column:
    frame = series.last(n_rows)
    return when(
        count(value_col).over(frame) == n_rows, F.sum(value_col).over(frame) / n_rows
    )


def _lagged_subwindows(
    series: Series, agg_col: str, sub_len: int, span: int
) -> list[Column]:
    column = col(agg_col)
    return [
        column,
        *(series.lag(column, offset) for offset in range(sub_len, span, sub_len)),
    ]


def _mean(values: Sequence[Column]) -> Column:
    return reduce(operator.add, values) / len(values)
