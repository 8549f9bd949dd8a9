"""Circular block bootstrap of the Sharpe ratio for a single series (Politis and Romano, 1992)."""

import math

import numpy as np

from tidemark.settings import PERIODS_PER_YEAR, RISK_FREE_RATE


def bootstrap_sharpe_ratios(
    returns: np.ndarray, block_starts: np.ndarray, block_size: int
) -> np.ndarray:
    """Return the Sharpe ratio of each resample, given as one row of ``block_starts``.

    Blocks wrap around, and each resample is truncated to the series length. Every possible block is pre-aggregated,
    so a resample costs one step per block rather than per row.
    """
    n_rows, mean = len(returns), returns.mean()
    blocks = returns.take(
        np.arange(n_rows)[:, None] + np.arange(block_size), mode="wrap"
    )
    last_block_size = n_rows - block_size * (block_starts.shape[1] - 1)

    def reduce_resamples(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
        full = ufunc.reduce(values, axis=1)
        truncated = ufunc.reduce(values[:, :last_block_size], axis=1)
        return ufunc.reduce(
            np.column_stack(
                [full[block_starts[:, :-1]], truncated[block_starts[:, -1]]]
            ),
            axis=1,
        )

    mean_shift = reduce_resamples(np.add, blocks - mean) / n_rows
    variance = (
        reduce_resamples(np.add, np.square(blocks - mean))
        - n_rows * np.square(mean_shift)
    ) / (n_rows - 1)
    has_variance = (
        reduce_resamples(np.maximum, blocks) > reduce_resamples(np.minimum, blocks)
    ) & (variance > 0)
    excess_return = (mean + mean_shift - RISK_FREE_RATE / PERIODS_PER_YEAR) * math.sqrt(
        PERIODS_PER_YEAR
    )
    return np.divide(
        excess_return,
        np.sqrt(np.abs(variance)),
        out=np.zeros(len(block_starts)),
        where=has_variance,
    )
