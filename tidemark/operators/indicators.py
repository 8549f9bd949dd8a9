"""Technical indicators over series of bars.

An indicator is null until its series has enough history, and wherever it would divide by zero. Unless stated
otherwise, indicators expect non-null close prices.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    expr,
    first,
    greatest,
    inline,
    lit,
    sqrt,
    try_divide,
    when,
    zeroifnull,
)

from tidemark.functions.rolling import (
    array_rolling_stddevs,
    array_rolling_means,
    rolling_stddevs,
    rolling_means,
)
from tidemark.functions.scalars import log_ratio
from tidemark.functions.series import Series, Steps
from tidemark.functions.smoothing import (
    array_discounted_sums,
    discounted_sums,
    memory,
    span_to_alpha,
)
from tidemark.kernels.trailing import sliding_windows
from tidemark.settings import LABEL_HORIZON, PERIODS_PER_YEAR


class Indicator(ABC):
    """Base class for columns computed from a row and at most ``before`` preceding and ``after`` following rows."""

    before = 0
    after = 0
    # If set, only rows where this column is not null count towards ``before`` and ``after``.
    counted: str | None = None
    # Columns that the steps populate only where they change. They are then forward-filled with no row limit.
    held: tuple[str, ...] = ()

    @abstractmethod
    def steps(self, series: Series) -> Steps: ...

    def arrays(self, table: pa.Table) -> dict[str, np.ndarray]:
        """Compute the ``steps`` columns as arrays for one full, sorted series, with non-finite values for nulls."""
        raise NotImplementedError(
            f"{type(self).__name__} can only be computed in windows."
        )


def add(
    df: DataFrame, series: Series, *indicators: Indicator, only: Column | None = None
) -> DataFrame:
    """Add the columns of all ``indicators``, aligning their steps so that they share Spark's window passes.

    Rows that fail the ``only`` filter are used as lookback history and dropped before ``held`` columns are
    forward-filled, so their values are not carried forward.
    """
    temp_columns = []
    for steps in zip_longest(
        *(indicator.steps(series) for indicator in indicators), fillvalue={}
    ):
        columns = {name: value for step in steps for name, value in step.items()}
        df = df.withColumns(columns)
        temp_columns += [name for name in columns if name.startswith("_")]
    df = df if only is None else df.filter(only)
    forward_filled = {
        name: series.fill_forward(name)
        for indicator in indicators
        for name in indicator.held
    }
    return df.drop(*temp_columns).withColumns(forward_filled)


def add_indicators_vectorised(
    df: DataFrame, series: Series, names: Sequence[str], *indicators: Indicator
) -> DataFrame:
    """Add the named columns of ``indicators``, and keep the rows in which they are all finite.

    Spark recomputes a sliding frame for every row and copies the row in every window pass. This function instead
    loads one series at a time as arrays, so use it only for series whose length is bounded by the calendar. All
    columns of ``df`` pass through the UDF, even unused ones. Unlike a grouped map, an aggregate preserves the
    partitioning by series.
    """
    input_schema = df.drop(*series.keys).schema
    types = {
        col.name: col.dataType.simpleString() for col in input_schema
    } | dict.fromkeys(names, "double")

    @arrow_udf(
        f"struct<{', '.join(f'`{name}`: array<{dtype}>' for name, dtype in types.items())}>"
    )
    def compute_indicators(*columns: pa.Array) -> dict:
        table, results = (
            pa.table(list(columns), input_schema.names).sort_by(series.order),
            {},
        )
        with np.errstate(all="ignore"):
            for indicator in indicators:
                results |= indicator.arrays(table)
        is_finite = np.isfinite([results[name] for name in names]).all(axis=0)
        passthrough = dict(
            zip(
                input_schema.names,
                map(_to_arrow_values, table.filter(is_finite).columns),
            )
        )
        return passthrough | {name: results[name][is_finite] for name in names}

    arrays_df = (
        df.groupBy(*series.keys)
        .agg(compute_indicators(*input_schema.names).alias("_lists"))
        .select(*series.keys, "_lists.*")
    )
    return arrays_df.select(*series.keys, inline(arrays_zip(*types)).alias(*types))


def _to_arrow_values(column: pa.ChunkedArray) -> np.ndarray | list:
    """Return the values in the format Arrow converts fastest. Spark casts them back to the column's type."""
    if pa.types.is_date32(column.type) and not column.null_count:
        return column.cast(pa.int32()).to_numpy()
    if not (pa.types.is_floating(column.type) or pa.types.is_integer(column.type)):
        return column.to_pylist()
    if column.null_count:
        return np.where(
            column.is_valid().to_numpy(), column.fill_null(0).to_numpy(), None
        ).tolist()
    return column.to_numpy()


def _get_close_prices(table: pa.Table) -> np.ndarray:
    return table["close"].to_numpy().astype(float)


@dataclass(frozen=True)
class LogReturns(Indicator):
    """Log returns. ``spans`` maps each output column to its lookback in bars."""

    spans: Mapping[str, int]

    @property
    def before(self) -> int:
        return max(self.spans.values())

    def steps(self, series: Series) -> Steps:
        return [
            {
                name: log_ratio("close", series.lag("close", span))
                for name, span in self.spans.items()
            }
        ]


@dataclass(frozen=True)
class Volatility(Indicator):
    """Annualised standard deviation of log returns per span, and ``vol_ratio`` (shortest span over longest)."""

    spans: Mapping[str, int]
    periods_per_year: int = PERIODS_PER_YEAR

    @property
    def before(self) -> int:
        return max(self.spans.values())

    def steps(self, series: Series) -> Steps:
        annualised = {
            name: F.col(name) * math.sqrt(self.periods_per_year) for name in self.spans
        }
        ratio = try_divide(
            min(self.spans, key=self.spans.get), max(self.spans, key=self.spans.get)
        )
        return_steps = LogReturns({"_return": 1}).steps(series)
        return [
            *return_steps,
            *rolling_stddevs(series, "_return", self.spans),
            {**annualised, "vol_ratio": ratio},
        ]

    def arrays(self, table: pa.Table) -> dict[str, np.ndarray]:
        """Compute the volatility arrays. ``table`` must already contain the ``DAILY_RETURN`` column."""
        stddevs = dict(
            zip(
                self.spans,
                array_rolling_stddevs(
                    table["return_1d"].to_numpy(), self.spans.values()
                ),
            )
        )
        annualised = {
            name: stddev * math.sqrt(self.periods_per_year)
            for name, stddev in stddevs.items()
        }
        short_stddev, long_stddev = (
            stddevs[func(self.spans, key=self.spans.get)] for func in (min, max)
        )
        return {**annualised, "vol_ratio": short_stddev / long_stddev}


@dataclass(frozen=True)
class RateOfChange(Indicator):
    """``roc_<span>``: the percentage change in the close over ``span`` bars."""

    span: int = 10

    @property
    def before(self) -> int:
        return self.span

    def steps(self, series: Series) -> Steps:
        return [
            {
                f"roc_{self.span}": (
                    try_divide("close", series.lag("close", self.span)) - 1
                )
                * 100
            }
        ]


@dataclass(frozen=True)
class TrendRatios(Indicator):
    """Short and long simple moving averages (SMA) of the close, their ratio, and the close over the short SMA."""

    short: int = 50
    long: int = 200

    @property
    def before(self) -> int:
        return max(self.short, self.long) - 1

    def steps(self, series: Series) -> Steps:
        fast_col = f"sma_{self.short}"
        slow_col = f"sma_{self.long}"
        ratios = {
            f"sma_ratio_{self.short}_{self.long}": try_divide(fast_col, slow_col),
            f"price_to_sma{self.short}": try_divide("close", fast_col),
        }
        return [
            *rolling_means(
                series, "close", {fast_col: self.short, slow_col: self.long}
            ),
            ratios,
        ]

    def arrays(self, table: pa.Table) -> dict[str, np.ndarray]:
        close = _get_close_prices(table)
        fast, slow = array_rolling_means(close, (self.short, self.long))
        ratios = {
            f"sma_ratio_{self.short}_{self.long}": fast / slow,
            f"price_to_sma{self.short}": close / fast,
        }
        return {f"sma_{self.short}": fast, f"sma_{self.long}": slow, **ratios}


@dataclass(frozen=True)
class VolumeZScore(Indicator):
    """``volume_zscore``: the rolling z-score of volume over the last ``span`` bars, including the current one."""

    span: int = 21

    @property
    def before(self) -> int:
        return self.span - 1

    def steps(self, series: Series) -> Steps:
        # Subtract the current volume before casting to double to avoid losing precision on large volumes.
        lagged = {
            f"_volume_{lag}": series.lag("volume", lag) for lag in range(1, self.span)
        }
        diffs = [f"double({name} - volume)" for name in lagged]
        total = expr(" + ".join(diffs))
        sum_squares = expr(" + ".join(f"{diff} * {diff}" for diff in diffs))
        stddev = sqrt((sum_squares - F.pow(total, 2) / self.span) / (self.span - 1))
        return [lagged, {"volume_zscore": try_divide(-total / self.span, stddev)}]

    def arrays(self, table: pa.Table) -> dict[str, np.ndarray]:
        volume = table["volume"].fill_null(0).to_numpy()
        is_valid = table["volume"].is_valid().to_numpy()
        diffs = (sliding_windows(volume, self.span, 0)[-2::-1] - volume).astype(
            float, order="C"
        )
        total = diffs.sum(axis=0)
        sum_squares = np.square(diffs).sum(axis=0)
        zscore = (
            -total
            / self.span
            / np.sqrt((sum_squares - total**2 / self.span) / (self.span - 1))
        )
        return {
            "volume_zscore": np.where(
                sliding_windows(is_valid, self.span, False).all(axis=0), zscore, np.nan
            )
        }


@dataclass(frozen=True)
class ForwardTarget(Indicator):
    """``target_return`` (log return over the next ``horizon`` bars) and ``target_label`` (1 if positive, else 0)."""

    horizon: int = LABEL_HORIZON

    @property
    def after(self) -> int:
        return self.horizon

    def steps(self, series: Series) -> Steps:
        fwd_return = log_ratio(series.lead("close", self.horizon), "close")
        return [
            {"target_return": fwd_return},
            {"target_label": when(F.col("target_return") > 0, 1).otherwise(0)},
        ]


@dataclass(frozen=True)
class ExponentialAverages(Indicator):
    """Exponential moving averages (EMA) of ``value``. ``weights`` maps each output column to its smoothing factor.

    Each EMA is seeded with the first non-null value. A null input repeats the previous result without decaying it.
    An EMA listed in ``min_values`` is null until it has that many non-null observations.
    """

    weights: Mapping[str, float]
    min_values: Mapping[str, int] = field(default_factory=dict)
    value: str = "close"

    @property
    def before(self) -> int:
        return max([memory(1 - min(self.weights.values())), *self.min_values.values()])

    @property
    def counted(self) -> str:
        return self.value

    def steps(self, series: Series) -> Steps:
        value = F.col(self.value)
        n_values = F.col("_seen")
        split_series = series.split_by("_missing")
        terms, results = {}, {}
        for name, alpha in self.weights.items():
            terms[name] = when(n_values == 1, value).otherwise(value * alpha), 1 - alpha
            is_valid = value.isNotNull() & (n_values >= self.min_values.get(name, 1))
            results[name] = series.fill_forward(when(is_valid, F.col(name)))
        count_steps = [
            {"_missing": value.isNull()},
            {"_seen": split_series.row_number()},
        ]
        return [*count_steps, *discounted_sums(split_series, "_seen", terms), results]


@dataclass(frozen=True)
class Oscillators(Indicator):
    """``rsi_<period>``, ``macd_line``, ``macd_signal`` and ``macd_hist``, plus their underlying ``STATE`` columns.

    The MACD averages are seeded with the first close, and the RSI averages with the first price change. With
    ``resume``, the input must contain the ``STATE`` columns, and each series resumes from the state in its first row
    unless it is null. This lets a streaming job extend a series without its full history.
    """

    # The running count of price changes, five discounted sums of those changes, and the RSI under its default name.
    STATE = (
        "n_changes",
        "gain_sum",
        "loss_sum",
        "fast_sum",
        "slow_sum",
        "signal_sum",
        "rsi_14",
    )

    rsi_period: int = 14
    fast_span: int = 12
    slow_span: int = 26
    signal_span: int = 9
    resume: bool = False

    @property
    def before(self) -> int:
        return memory(max(1 - 1 / self.rsi_period, *self._macd_decays)) + 2

    @property
    def held(self) -> tuple[str]:
        return (f"rsi_{self.rsi_period}",)

    @property
    def _macd_decays(self) -> list[float]:
        return [
            1 - span_to_alpha(span)
            for span in (self.fast_span, self.slow_span, self.signal_span)
        ]

    @property
    def _signal_mix(self) -> np.ndarray:
        # Smoothing sum_d with another decay g gives (1 - g) * (d * sum_d - g * sum_g) / (d - g), so the signal
        # line needs no second pass over the series.
        fast, slow, signal = self._macd_decays
        fast_coef, slow_coef = (
            decay * (1 - signal) / (decay - signal) for decay in (fast, slow)
        )
        return np.array(
            [-fast * fast_coef, slow * slow_coef, signal * (fast_coef - slow_coef)]
        )

    def steps(self, series: Series) -> Steps:
        initial_count = (
            zeroifnull(first("n_changes").over(series.so_far))
            if self.resume
            else lit(0)
        )
        change_step = {
            "_row": series.row_number(),
            "_change": F.col("close") - series.lag("close"),
            "n_changes": initial_count.cast("bigint") + series.row_number() - 1,
        }

        change = F.col("_change")
        zero = lit(0.0)
        wilder_decay = 1 - 1 / self.rsi_period
        # The first change seeds the average, so it is weighted by the full RSI period.
        weighted_change = when(
            F.col("n_changes") == 1, change * self.rsi_period
        ).otherwise(change)
        fast, slow, signal = self._macd_decays
        terms = {
            "gain_sum": (greatest(weighted_change, zero), wilder_decay),
            "loss_sum": (greatest(-weighted_change, zero), wilder_decay),
            "fast_sum": (change, fast),
            "slow_sum": (change, slow),
        }

        # An EMA with decay d equals close - d * sum_d, where sum_d is the discounted sum of changes.
        macd_coefs = np.array([-fast, slow, 0.0])
        if signal in (fast, slow):
            sums = self._sums(series, terms) + self._sums(
                series, {"signal_sum": (_weighted_sum(macd_coefs[:2]), signal)}
            )
            signal_coefs = np.array([0.0, 0.0, 1 - signal])
        else:
            sums = self._sums(series, terms | {"signal_sum": (change, signal)})
            signal_coefs = self._signal_mix

        # While the price is flat, both sums decay at the same rate until they underflow, so forward-fill the RSI.
        (rsi_col,), n_changes = self.held, F.col("n_changes")
        should_update = (n_changes == self.rsi_period) | (
            (n_changes > self.rsi_period) & (change != 0)
        )
        rsi = when(
            should_update,
            try_divide("gain_sum", F.col("gain_sum") + F.col("loss_sum")) * 100,
        )
        results = {
            rsi_col: coalesce(rsi, rsi_col) if self.resume else rsi,
            "macd_line": _weighted_sum(macd_coefs[:2]),
            "macd_signal": _weighted_sum(signal_coefs),
            "macd_hist": _weighted_sum(macd_coefs - signal_coefs),
        }
        return [change_step, *sums, results]

    def arrays(self, table: pa.Table) -> dict[str, np.ndarray]:
        fast, slow, signal = self._macd_decays
        if self.resume or signal in (fast, slow):
            return super().arrays(table)
        is_valid = table["close"].is_valid().to_numpy()
        wilder_decay = 1 - 1 / self.rsi_period
        change = np.where(
            sliding_windows(is_valid, 2, False).all(axis=0),
            np.diff(_get_close_prices(table), prepend=0),
            0,
        )
        n_changes = np.arange(len(change))
        weighted_change = np.where(n_changes == 1, change * self.rsi_period, change)
        terms = (
            np.maximum(weighted_change, 0),
            np.maximum(-weighted_change, 0),
            change,
            change,
            change,
        )
        gains, losses, *sums = array_discounted_sums(
            terms, (wilder_decay, wilder_decay, fast, slow, signal)
        )

        should_update = (
            (n_changes == self.rsi_period)
            | ((n_changes > self.rsi_period) & (change != 0))
        ) & (gains + losses != 0)
        rsi = np.where(should_update, gains / (gains + losses) * 100, np.nan)
        macd_coefs = np.array([-fast, slow, 0.0])
        signal_coefs = self._signal_mix
        coefs_by_column = {
            "macd_line": macd_coefs,
            "macd_signal": signal_coefs,
            "macd_hist": macd_coefs - signal_coefs,
        }
        results = {
            name: (coefs[:, None] * sums).sum(axis=0)
            for name, coefs in coefs_by_column.items()
        }
        return {
            self.held[0]: rsi[np.maximum.accumulate(n_changes * should_update)],
            **results,
        }

    def _sums(self, series: Series, terms: Mapping[str, tuple[Column, float]]) -> Steps:
        """Build the steps for discounted sums, seeded with the stored state when resuming and with 0 otherwise."""
        is_first_row = F.col("_row") == 1
        seeded_terms = {
            name: (
                when(is_first_row, zeroifnull(name) if self.resume else 0.0).otherwise(
                    term
                ),
                decay,
            )
            for name, (term, decay) in terms.items()
        }
        return discounted_sums(series, "_row", seeded_terms)


def _weighted_sum(weights: np.ndarray) -> Column:
    terms = zip(weights, ("fast_sum", "slow_sum", "signal_sum"))
    return expr(" + ".join(f"{weight}D * {name}" for weight, name in terms))


DAILY_RETURN = LogReturns({"return_1d": 1})


def daily_indicators(resume: bool = False) -> tuple[Indicator, ...]:
    """Return the indicators that produce the twelve ``INDICATORS`` columns. Spark prunes any unused downstream."""
    return (
        LogReturns({"return_1d": 1, "return_5d": 5, "return_21d": 21}),
        Volatility({"vol_21d": 21, "vol_63d": 63}),
        RateOfChange(),
        TrendRatios(),
        VolumeZScore(),
        Oscillators(resume=resume),
    )
