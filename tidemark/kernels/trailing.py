"""Trailing-window statistics for a single ordered series within one task. NaN represents a missing value.

Terms are summed in the same order as in ``functions.rolling`` and ``functions.smoothing`` so that floating-point
rounding matches: a difference in the last digit can move a day to the other side of a tree split.
"""

import math

import numpy as np

_LOG_2_HIGH = 6.93147180369123816490e-01
_LOG_2_LOW = 1.90821492927058770002e-10
_EXP_POLYNOMIAL = (
    4.13813679705723846039e-08,
    -1.65339022054652515390e-06,
    6.61375632143793436117e-05,
    -2.77777777770155933842e-03,
    1.66666666666666019037e-01,
)
# Unlike a ``functools.cache`` wrapper, a dict can be serialised to executors that do not have the package installed.
_weights_cache: dict[tuple[float, int], tuple[np.ndarray, np.ndarray]] = {}


def sliding_windows(
    values: np.ndarray, window_size: int, fill_value: float = np.nan
) -> np.ndarray:
    """Return a view with one column per value, holding the ``window_size`` values ending there, oldest first."""
    padded = np.concatenate(
        [np.full(window_size - 1, fill_value, values.dtype), values]
    )
    return np.ndarray(
        (window_size, len(values)), padded.dtype, padded, strides=padded.strides * 2
    )


def lagged_subwindows(
    aggregates: np.ndarray, subwindow_size: int, window_size: int
) -> np.ndarray:
    """Return the subwindow aggregates that together cover the last ``window_size`` rows, newest first."""
    return sliding_windows(aggregates, window_size - subwindow_size + 1)[
        ::-subwindow_size
    ]


def trailing_means(values: np.ndarray, window_size: int) -> np.ndarray:
    return column_means(sliding_windows(values, window_size))


def column_means(matrix: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(matrix).sum(axis=0) / len(matrix)


def trailing_variances(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the rolling population variance using Welford's algorithm; exactly 0 for a constant window."""
    mean, sum_sq_dev = np.zeros((2, len(values)))
    for count, value in enumerate(sliding_windows(values, window_size), 1):
        delta = value - mean
        mean_update = delta / count
        mean += mean_update
        sum_sq_dev += delta * (delta - mean_update)
    return sum_sq_dev / window_size


def discounted_sum(terms: np.ndarray, rate: float, chunk_size: int) -> np.ndarray:
    """Return the cumulative sum with a decay of ``exp(-rate)`` per row, computed in chunks of ``chunk_size`` rows."""
    sums, carries = np.empty(len(terms)), []
    growth, decay = _get_decay_weights(
        rate, min(chunk_size, 1 << len(terms).bit_length())
    )
    for start in range(0, len(terms), chunk_size):
        chunk = terms[start : start + chunk_size]
        total = chunk_cumsum = np.cumsum(chunk * growth[: len(chunk)])
        for lag, carry in zip(range(0, start, chunk_size), reversed(carries)):
            if weight := math.exp(-rate * lag):
                total = total + carry * weight
        sums[start : start + chunk_size] = total * decay[: len(chunk)]
        carries.append(chunk_cumsum[-1] * math.exp(-rate * chunk_size))
    return sums


def _get_decay_weights(rate: float, length: int) -> tuple[np.ndarray, np.ndarray]:
    if (rate, length) not in _weights_cache:
        exponents = rate * np.arange(length)
        _weights_cache[rate, length] = _exp(exponents), _exp(-exponents)
    return _weights_cache[rate, length]


def _exp(values: np.ndarray) -> np.ndarray:
    """Compute the exponential with fdlibm's polynomial to match Spark. The last digit of ``np.exp`` varies by CPU."""
    exponents = np.rint(values / math.log(2))
    high = values - exponents * _LOG_2_HIGH
    low = exponents * _LOG_2_LOW
    remainder = high - low
    correction = remainder - remainder**2 * np.polyval(_EXP_POLYNOMIAL, remainder**2)
    return np.ldexp(
        1 - ((low - remainder * correction / (2 - correction)) - high),
        exponents.astype(int),
    )
