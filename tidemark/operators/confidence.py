"""Bootstrap confidence intervals for a strategy's Sharpe ratio gain over buy-and-hold."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from tidemark.functions.series import BY_SYMBOL, Series
from tidemark.kernels.resampling import bootstrap_sharpe_ratios
from tidemark.session import repartition_by_keys
from tidemark.settings import SEED

# Gains below this tolerance are treated as floating-point noise.
_EPSILON = 1e-9


def bootstrap_sharpe_gain_intervals(
    results_df: DataFrame,
    series: Series = BY_SYMBOL,
    block_rows: int = 21,
    n_resamples: int = 2000,
) -> DataFrame:
    """Compute ``sharpe_gain`` over buy-and-hold and its confidence interval for each daily backtest series.

    ``gain_low`` and ``gain_high`` bound the 95% interval, and ``share_better`` is the fraction of resampled gains that
    are positive. A block bootstrap preserves serial dependence, so a series needs more than ``block_rows`` non-null
    returns to be included. Each series is seeded deterministically from its key.
    """
    keys, order_col = list(series.keys), series.order

    def bootstrap_series(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, original_starts = pdf.sort_values(order_col), np.arange(
            0, len(pdf), block_rows
        )
        if len(original_starts) < 2:
            return pd.DataFrame()
        rng = np.random.default_rng([SEED, int(pdf["_seed"].iloc[0]) % 2**64])
        starts = np.vstack(
            [
                original_starts,
                rng.integers(len(pdf), size=(n_resamples, len(original_starts))),
            ]
        )
        strategy, benchmark = (
            pdf[name].to_numpy(float) for name in ("strategy_returns", "return_1d")
        )
        gains = bootstrap_sharpe_ratios(
            strategy, starts, block_rows
        ) - bootstrap_sharpe_ratios(benchmark, starts, block_rows)
        interval = np.percentile(gains[1:], [2.5, 97.5], method="inverted_cdf")
        return pd.DataFrame(
            [(*key, len(pdf), gains[0], *interval, (gains[1:] > _EPSILON).mean())]
        )

    metrics_ddl = "n_days bigint, sharpe_gain double, gain_low double, gain_high double, share_better double"
    returns_df = results_df.dropna(subset="return_1d").select(
        *keys, order_col, "strategy_returns", "return_1d"
    )
    grouped = repartition_by_keys(
        returns_df.withColumn("_seed", xxhash64(*keys)), *keys
    ).groupBy(*keys)
    return grouped.applyInPandas(
        bootstrap_series, f"{returns_df.select(*keys).schema.toDDL()}, {metrics_ddl}"
    )
