"""Indicator jobs for the intraday feed, where a single series can be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidemark.columns import BAR_KEY, BAR_VALUES, INDICATORS
from tidemark.functions.scalars import all_finite, finite_or_null
from tidemark.functions.smoothing import span_to_alpha
from tidemark.operators import indicators
from tidemark.operators.long_series import LongSeries
from tidemark.settings import LABEL_HORIZON
from tidemark.sources.tables import read_table, write_table
from tidemark.sources.workspace import resolve_output_folder


def order_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and number each symbol's bars chronologically, then write ``ordered_bars`` sorted by symbol and time."""
    bars = read_table(spark, data_dir, "intraday_bars").select(*BAR_KEY, *BAR_VALUES)
    numbered = LongSeries.of(bars).number(bars.dropDuplicates(list(BAR_KEY)), "bar_no")
    ordered = numbered.select(*BAR_KEY, "bar_no", *BAR_VALUES).orderBy(*BAR_KEY)
    return write_table(
        ordered, f"{resolve_output_folder(spark, out_dir, 'intraday')}/ordered_bars"
    )


def log_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log returns over 1, 5 and 21 bars."""
    returns = indicators.LogReturns({"return_1": 1, "return_5": 5, "return_21": 21})
    return _compute_intraday_indicators(spark, data_dir, returns).drop("close")


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annualised volatility over 21 and 63 bars, and the ratio of the two."""
    return _compute_intraday_indicators(
        spark, data_dir, indicators.Volatility({"vol_21": 21, "vol_63": 63})
    ).drop("close")


def rate_of_change(spark: SparkSession, data_dir: str, span: int = 10) -> DataFrame:
    """Compute price momentum as the percentage change over ``span`` bars."""
    return _compute_intraday_indicators(
        spark, data_dir, indicators.RateOfChange(span)
    ).drop("close")


def trend_ratios(
    spark: SparkSession, data_dir: str, short: int = 50, long: int = 200
) -> DataFrame:
    """Compute short and long moving averages, their ratio, and the close relative to the short average."""
    return _compute_intraday_indicators(
        spark, data_dir, indicators.TrendRatios(short, long)
    ).drop("close")


def volume_zscore(spark: SparkSession, data_dir: str, span: int = 21) -> DataFrame:
    """Compute the rolling z-score of volume over ``span`` bars."""
    return _compute_intraday_indicators(
        spark, data_dir, indicators.VolumeZScore(span), values=("volume",)
    )


def ewma(
    spark: SparkSession, data_dir: str, span: int = 12, period: int = 14
) -> DataFrame:
    """Compute span-based and Wilder EWMAs of the close, forward-filling the averages where the close is missing."""
    averages = indicators.ExponentialAverages(
        weights={
            f"ewma_span_{span}": span_to_alpha(span),
            f"ewma_period_{period}": 1 / period,
        },
        min_values={f"ewma_period_{period}": period},
    )
    bars = read_table(spark, data_dir, "intraday_bars").select(
        *BAR_KEY, finite_or_null("close").alias("close")
    )
    return (
        LongSeries.of(bars)
        .add(bars.dropDuplicates(list(BAR_KEY)), averages)
        .drop("close")
    )


def rsi(spark: SparkSession, data_dir: str, period: int = 14) -> DataFrame:
    """Compute the relative strength index over each symbol's entire history."""
    return _compute_intraday_indicators(
        spark, data_dir, indicators.Oscillators(rsi_period=period)
    ).select(*BAR_KEY, f"rsi_{period}")


def macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD line, signal line and histogram over each symbol's entire history."""
    return _compute_intraday_indicators(
        spark, data_dir, indicators.Oscillators()
    ).select(*BAR_KEY, "macd_line", "macd_signal", "macd_hist")


def forward_target(
    spark: SparkSession, data_dir: str, horizon: int = LABEL_HORIZON
) -> DataFrame:
    """Compute the log return over the next ``horizon`` bars and a label indicating whether it is positive."""
    return _compute_intraday_indicators(
        spark, data_dir, indicators.ForwardTarget(horizon)
    ).drop("close")


def intraday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all twelve indicators and the forward target in one pass, using daily column names but periods in bars."""
    indicator_specs = (*indicators.daily_indicators(), indicators.ForwardTarget())
    features = _compute_intraday_indicators(
        spark, data_dir, *indicator_specs, values=("close", "volume")
    )
    return features.select(
        *BAR_KEY, "close", "volume", *INDICATORS, "target_return", "target_label"
    )


def _compute_intraday_indicators(
    spark: SparkSession,
    data_dir: str,
    *indicator_specs: indicators.Indicator,
    values: Sequence[str] = ("close",),
) -> DataFrame:
    """Compute the given indicators over deduplicated bars whose ``values`` columns are all finite."""
    bars = read_table(spark, data_dir, "intraday_bars").select(*BAR_KEY, *values)
    return LongSeries.of(bars).add(
        bars.filter(all_finite(*values)).dropDuplicates(list(BAR_KEY)), *indicator_specs
    )
