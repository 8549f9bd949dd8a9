"""Feature table construction and derived views."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from tidemark.columns import INDICATORS, require_columns
from tidemark.functions.scalars import all_finite
from tidemark.functions.series import BY_SYMBOL, Series
from tidemark.operators import indicators
from tidemark.session import repartition_by_keys
from tidemark.settings import LABEL_HORIZON

# Each event is an indicator crossing above (+1) or below (-1) a threshold.
EVENTS = {
    "golden_cross": ("sma_ratio_50_200", +1, 1),
    "death_cross": ("sma_ratio_50_200", -1, 1),
    "overbought": ("rsi_14", +1, 70),
    "oversold": ("rsi_14", -1, 30),
}
_TWO_CLOSE_INDICATORS = (
    indicators.LogReturns,
    indicators.RateOfChange,
    indicators.ForwardTarget,
)


def add_features(
    bars_df: DataFrame, series: Series = BY_SYMBOL, horizon: int = LABEL_HORIZON
) -> DataFrame:
    """Add the twelve indicators and the forward target to cleaned bars, with nulls where they cannot be computed."""
    require_columns(bars_df, (*series.row_key, "close", "volume"), "The bar table")
    df = indicators.add(
        repartition_by_keys(bars_df, *series.keys),
        series,
        *indicators.daily_indicators(),
    )
    # Compute the target in a separate window pass. This stops Spark from inlining every expression into a downstream
    # filter, which would make the generated code too large for the JVM to compile.
    df = indicators.add(df, series, indicators.ForwardTarget(horizon))
    return df.select(*bars_df.columns, *INDICATORS, "target_return", "target_label")


def is_complete_feature_row() -> Column:
    """Check that a row from ``add_features`` has finite values for every indicator and the target."""
    return all_finite(*INDICATORS, "target_return")


def build_feature_table(
    bars_df: DataFrame,
    series: Series = BY_SYMBOL,
    horizon: int = LABEL_HORIZON,
    in_arrays: bool = False,
) -> DataFrame:
    """Return the complete rows of ``add_features``, normally dropping each series' first 199 and last ``horizon`` bars.

    ``in_arrays`` selects a vectorised implementation that returns the same rows and is faster for jobs that use all
    indicators. It requires Python workers and prevents column pruning, so drop unused columns from ``bars_df`` first.
    """
    if not in_arrays:
        return add_features(bars_df, series, horizon).filter(is_complete_feature_row())

    require_columns(bars_df, (*series.row_key, "close", "volume"), "The bar table")
    specs = (*indicators.daily_indicators(), indicators.ForwardTarget(horizon))
    # Indicators that only compare two closes share a single window pass.
    two_close_specs = [
        spec for spec in specs if isinstance(spec, _TWO_CLOSE_INDICATORS)
    ]
    df = indicators.add(
        repartition_by_keys(bars_df, *series.keys), series, *two_close_specs
    )
    missing_cols = [name for name in INDICATORS if name not in df.columns]
    df = indicators.add_indicators_vectorised(
        df,
        series,
        missing_cols,
        *(spec for spec in specs if spec not in two_close_specs),
    )
    return df.select(
        *bars_df.columns, *INDICATORS, "target_return", "target_label"
    ).filter(is_complete_feature_row())


def get_latest_indicators(bars_df: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Return each series' latest bar with its indicators, ``n_bars`` and ``complete`` (all indicators are finite)."""
    df = add_features(bars_df, series).withColumns(
        {
            "n_bars": series.row_number().cast("bigint"),
            "_next": series.lead(series.order),
        }
    )
    return (
        df.filter(col("_next").isNull())
        .drop("_next")
        .withColumn("complete", all_finite(*INDICATORS))
    )


def find_events(df: DataFrame, series: Series = BY_SYMBOL) -> DataFrame:
    """Return one row per threshold crossing defined in ``EVENTS``, with ``event_name`` and ``indicator_value``."""
    # Compare at nine decimal places so that floating-point noise on a flat series does not trigger events.
    threshold_flags = {
        f"_{name}": (col(indicator) - threshold) * sign >= 0.5e-9
        for name, (indicator, sign, threshold) in EVENTS.items()
    }
    events = [
        when(
            col(f"_{name}") & ~series.lag(f"_{name}"),
            struct(
                lit(name).alias("event_name"), col(indicator).alias("indicator_value")
            ),
        )
        for name, (indicator, _, _) in EVENTS.items()
    ]
    flagged_df = df.withColumns(threshold_flags).withColumn("_events", array(*events))
    return flagged_df.select(*df.columns, inline(array_compact("_events")))
