"""Forward-looking targets for supervised learning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tidemark.columns import CLASS_NAMES, present_columns
from tidemark.functions.series import BY_SYMBOL, Series
from tidemark.settings import DEAD_BAND, LABEL_HORIZON


def forward_return(series: Series, horizon: int) -> Column:
    """Compute the simple return from the current close to the close ``horizon`` bars later."""
    return try_divide(series.lead("close", horizon), "close") - 1


def direction(change: Column, dead_band: float | Column) -> Column:
    """Classify ``change`` as 1 above ``dead_band``, -1 below ``-dead_band`` and 0 in between. Nulls stay null."""
    return (
        when(change > dead_band, 1)
        .when(change < -dead_band, -1)
        .when(change.isNotNull(), 0)
    )


def add_direction(
    rows: DataFrame,
    series: Series = BY_SYMBOL,
    horizon: int = LABEL_HORIZON,
    dead_band: float = DEAD_BAND,
) -> DataFrame:
    """Add ``fwd_return``, its direction ``target``, and ``label_end``, the time at which both become known.

    The forward return is computed from ``close`` or, for series without prices, by summing the next ``returns``.
    """
    if horizon < 1:
        raise ValueError(f"The label horizon must be at least 1, not {horizon}.")
    if present_columns(rows, ("close", "returns"))[0] == "close":
        fwd_return = forward_return(series, horizon)
    else:
        window = series.ordered.rowsBetween(1, horizon)
        # Round to ten decimals so that floating-point summation order cannot flip a label at the dead band boundary.
        fwd_return = when(
            F.count("returns").over(window) == horizon,
            F.round(F.sum("returns").over(window), 10),
        )
    rows = rows.withColumns(
        {"fwd_return": fwd_return, "label_end": series.lead(series.order, horizon)}
    )
    return rows.withColumn("target", direction(col("fwd_return"), dead_band))


def label_directions(
    rows: DataFrame,
    series: Series = BY_SYMBOL,
    horizon: int = LABEL_HORIZON,
    dead_band: float = DEAD_BAND,
) -> DataFrame:
    """Apply ``add_direction`` and drop rows with a null forward return."""
    return add_direction(rows, series, horizon, dead_band).filter(
        col("fwd_return").isNotNull()
    )


def compute_class_balance(
    bars: DataFrame,
    horizons: Sequence[int],
    thresholds_bp: Sequence[int],
    series: Series = BY_SYMBOL,
) -> DataFrame:
    """Count rows per class across all series for each combination of horizon and dead band (in basis points)."""
    returns_df = bars.withColumns(
        {f"change_{horizon}": forward_return(series, horizon) for horizon in horizons}
    )
    counts, summaries = {}, []
    for horizon in horizons:
        fwd_return = col(f"change_{horizon}")
        counts[f"known_{horizon}"] = F.count(fwd_return)
        n_series = count_if(col(f"known_{horizon}") > 0).alias("n_symbols")
        for threshold in thresholds_bp:
            target = direction(fwd_return, threshold / 10_000)
            class_totals = []
            for value, name in CLASS_NAMES.items():
                counts[f"{name}_{horizon}_{threshold}"] = count_if(target == value)
                class_totals.append(
                    zeroifnull(F.sum(f"{name}_{horizon}_{threshold}")).alias(
                        f"n_{name}"
                    )
                )
            param_columns = lit(horizon).alias("horizon"), lit(threshold).alias(
                "threshold_bp"
            )
            summaries.append(struct(*param_columns, n_series, *class_totals))

    # Use conditional aggregation over the same rows to avoid duplicating bars for each parameter combination.
    series_counts = returns_df.groupBy(*series.keys).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return series_counts.agg(array(*summaries).alias("settings")).select(
        inline("settings")
    )
