"""Exponential smoothing with native Spark window functions.

The recurrence ``s[t] = decay * s[t-1] + x[t]`` equals ``decay**t * cumsum(x[i] / decay**i)``, a running sum. The
weights would overflow on a long series, so they reset in chunks of a few thousand rows, and each chunk carries
over the decayed totals of earlier chunks. All work stays in the JVM and the table's partitioning is preserved.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, last, zeroifnull

from tidemark.functions.series import Series, Steps
from tidemark.kernels.trailing import discounted_sum

# Natural logarithms of the largest weight used within a chunk, and of the smallest positive double.
_LOG_MAX_WEIGHT = math.log(1e250)
_LOG_MIN_DOUBLE = math.log(math.ulp(0.0))


def span_to_alpha(span: float) -> float:
    """Convert an exponential moving average span to its smoothing factor, the weight of the latest value."""
    return 2 / (span + 1)


def memory(decay: float) -> int:
    """Return the number of rows after which a weight multiplied by ``decay`` per row underflows to 0 as a double."""
    return math.ceil(_LOG_MIN_DOUBLE / math.log(decay)) + 1 if decay > 0 else 1


def discounted_sums(
    series: Series, row_number_col: str, terms: Mapping[str, tuple[Column, float]]
) -> Steps:
    """Build a running sum column for each ``(term, decay)``, discounting earlier terms by ``decay`` per row.

    ``row_number_col`` names the column holding the 1-based row number within each series.
    """
    _validate_decays([decay for _, decay in terms.values()])
    rates = {name: -math.log(decay) for name, (_, decay) in terms.items() if decay > 0}
    chunk_cols = {}
    sums = {name: term for name, (term, decay) in terms.items() if decay == 0}
    for name, rate in rates.items():
        chunk_len = _safe_chunk_length(rate, max(rates.values()))
        index_sql = f"double(({row_number_col} - 1) % {chunk_len})"
        index_col = f"_step_{chunk_len}"
        sum_col = f"_own_{name}"
        chunk_window = Window.partitionBy(
            *series.keys, expr(f"({row_number_col} - 1) div {chunk_len}")
        ).orderBy(series.order)
        weighted_term = terms[name][0] * expr(f"exp({rate}D * {index_sql})")
        chunk_cols[index_col] = expr(index_sql)
        chunk_cols[sum_col] = F.sum(weighted_term).over(
            chunk_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

        # Each iteration moves the frame end back by one chunk to pick up the preceding chunk's total.
        chunk_total = expr(
            f"if({index_col} = {chunk_len - 1}, {sum_col} * {math.exp(-rate * chunk_len)}D, NULL)"
        )
        carry = last(chunk_total, ignorenulls=True)
        total = col(sum_col)
        for offset in range(0, math.ceil(-_LOG_MIN_DOUBLE / rate), chunk_len):
            preceding_window = series.ordered.rowsBetween(
                Window.unboundedPreceding, -1 - offset
            )
            total += zeroifnull(carry.over(preceding_window)) * math.exp(-rate * offset)
        sums[name] = total * expr(f"exp(-{rate}D * {index_col})")
    return [chunk_cols, sums]


def array_discounted_sums(
    terms: Sequence[np.ndarray], decays: Sequence[float]
) -> list[np.ndarray]:
    """Compute ``discounted_sums`` for a single series in NumPy, pairing each term with its decay."""
    _validate_decays(decays)
    rates = [-math.log(decay) if decay else 0 for decay in decays]
    return [
        (
            discounted_sum(term, rate, _safe_chunk_length(rate, max(rates)))
            if rate
            else term
        )
        for term, rate in zip(terms, rates)
    ]


def _validate_decays(decays: Sequence[float]) -> None:
    if not all(0 <= decay < 1 for decay in decays):
        raise ValueError("A smoothing weight must be above 0 and at most 1.")


def _safe_chunk_length(rate: float, max_rate: float) -> int:
    """Return a chunk length that avoids weight overflow. Similar rates get the same length so they share a sort."""
    return int(_LOG_MAX_WEIGHT / max_rate) * 8 ** int(math.log(max_rate / rate, 8))
