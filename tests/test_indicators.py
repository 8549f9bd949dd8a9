import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests import brute_force
from tests.market import generate_random_walk
from tests.support import assert_same_rows, column, make_series_df
from tidemark import BY_SYMBOL
from tidemark.columns import INDICATORS, get_feature_columns
from tidemark.operators import indicators
from tidemark.operators.features import add_features, build_feature_table
from tidemark.operators.labels import label_directions
from tidemark.plans import intraday


def make_bars(symbol: str, closes) -> pd.DataFrame:
    volumes = np.random.default_rng(len(closes)).integers(1, 10**6, len(closes))
    return pd.DataFrame(
        {"symbol": symbol, "ts": range(len(closes)), "close": closes, "volume": volumes}
    )


def test_exponential_average_skips_missing_values(spark):
    averages = indicators.ExponentialAverages(
        {"half": 0.5, "late": 0.5, "same": 1.0}, min_values={"late": 3}
    )
    df = indicators.add(
        make_series_df(spark, close=[None, 10.0, 12.0, None, 11.0, 15.0]),
        BY_SYMBOL,
        averages,
    )
    assert column(df, "half") == pytest.approx([None, 10, 11, 11, 11, 13])
    assert column(df, "late") == pytest.approx([None, None, None, None, 11, 13])
    assert column(df, "same") == pytest.approx([None, 10, 12, 12, 11, 15])


def test_exponential_average_matches_pandas_for_extreme_smoothing_factors(spark):
    bars = make_bars("A", generate_random_walk(random.Random(1), 3000))
    alphas = {"quick": 0.9, "slow": 0.0005}
    df = indicators.add(
        spark.createDataFrame(bars), BY_SYMBOL, indicators.ExponentialAverages(alphas)
    )
    expected = {
        name: bars["close"].ewm(alpha=alpha, adjust=False).mean()
        for name, alpha in alphas.items()
    }
    assert_same_rows(df, bars.assign(**expected))


@pytest.mark.parametrize(
    ("closes", "expected"),
    [
        ([10.0, 11.0, 13.0, 12.0, 12.0], [None, None, 100, 60, 60]),
        ([5.0, 4.0, 3.0, 2.0], [None, None, 0, 0]),
        ([5.0] * 4, [None] * 4),
    ],
)
def test_rsi_matches_known_values(spark, closes, expected):
    df = indicators.add(
        make_series_df(spark, close=closes),
        BY_SYMBOL,
        indicators.Oscillators(rsi_period=2),
    )
    assert column(df, "rsi_2") == pytest.approx(expected)


@pytest.mark.parametrize("spans", [(3, 10, 16), (5, 35, 5), (8, 17, 17)])
def test_macd_with_custom_spans(spark, spans):
    bars = make_bars("A", generate_random_walk(random.Random(2), 2000))
    df = indicators.add(
        spark.createDataFrame(bars), BY_SYMBOL, indicators.Oscillators(7, *spans)
    )
    expected = bars.join(brute_force.compute_oscillators(bars["close"], 7, spans))
    assert_same_rows(df.select(*expected.columns), expected)


def test_volume_zscore_is_invariant_to_constant_offset(spark):
    volumes = np.random.default_rng(8).integers(0, 100, 200)
    scores = [
        column(
            indicators.add(
                make_series_df(spark, volume=shifted),
                BY_SYMBOL,
                indicators.VolumeZScore(),
            ),
            "volume_zscore",
        )
        for shifted in (volumes, volumes + 10**12, volumes + 2**62)
    ]
    assert scores[0] == scores[1] == scores[2] and None not in scores[0][20:]


def test_intraday_features(spark, odd_tables):
    bars = (
        pd.read_parquet(f"{odd_tables}/intraday_bars.parquet")
        .drop_duplicates(["symbol", "ts"])
        .sort_values("ts")
    )
    valid_bars = bars[np.isfinite(bars["close"]) & bars["volume"].notna()]
    expected = pd.concat(
        brute_force.indicators(series) for _, series in valid_bars.groupby("symbol")
    )
    columns = ["symbol", "ts", *INDICATORS]
    assert_same_rows(
        intraday.intraday_features(spark, odd_tables).select(*columns),
        expected[columns],
    )


def test_drops_warm_up_and_trailing_rows_from_short_series(spark):
    rng = random.Random(5)
    bars = spark.createDataFrame(
        pd.concat(
            make_bars(str(length), generate_random_walk(rng, length))
            for length in (204, 205, 210)
        )
    )
    features = build_feature_table(bars)
    assert dict(features.groupBy("symbol").count().collect()) == {"205": 1, "210": 6}
    labelled_df = label_directions(features)
    assert [(row.symbol, row.ts) for row in labelled_df.collect()] == [("210", 199)]
    assert get_feature_columns(labelled_df) == list(INDICATORS)


def test_features_have_no_lookahead_or_cross_symbol_leakage(spark):
    rng = random.Random(6)
    bars = make_bars("A", generate_random_walk(rng, 300))
    modified_bars = pd.concat(
        [
            bars.assign(close=bars["close"].where(bars["ts"] < 250, 1.0)),
            make_bars("B", generate_random_walk(rng, 300)),
        ]
    )

    def compute_features_before_cutoff(pdf: pd.DataFrame):
        df = add_features(spark.createDataFrame(pdf))
        return df.where((col("symbol") == "A") & (col("ts") < 250)).select(
            "ts", *INDICATORS
        )

    assert_same_rows(
        compute_features_before_cutoff(modified_bars.sample(frac=1, random_state=0)),
        compute_features_before_cutoff(bars),
        tolerance=0,
    )


def test_rejects_invalid_settings_and_missing_columns(spark):
    bars = make_series_df(spark, close=[1.0])
    with pytest.raises(ValueError, match="weight"):
        indicators.add(
            bars, BY_SYMBOL, indicators.ExponentialAverages({"average": 0.0})
        )
    with pytest.raises(ValueError, match="at least 2"):
        indicators.add(bars, BY_SYMBOL, indicators.Volatility({"vol": 1}))
    with pytest.raises(ValueError, match="volume"):
        build_feature_table(bars)
