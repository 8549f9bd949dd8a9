"""Tests for the array-based feature table used by the model training jobs."""

import random
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import dayofmonth, when

from tests.market import generate_random_walk
from tests.support import assert_same_rows, make_series_df
from tidemark.operators.features import build_feature_table
from tidemark.operators.indicators import (
    Oscillators,
    TrendRatios,
    Volatility,
    VolumeZScore,
)
from tidemark.plans import inputs


@pytest.mark.parametrize("tables", ["odd_tables", "empty_tables"])
def test_array_features_match_window_features(spark, request, tables):
    nullable_day = when(dayofmonth("ts") > 9, dayofmonth("ts"))
    bars = inputs.daily_bars(spark, request.getfixturevalue(tables))
    bars = bars.withColumns(
        {"number": nullable_day, "note": nullable_day.cast("string")}
    )
    features = build_feature_table(bars, in_arrays=True)
    expected = build_feature_table(bars)
    assert features.dtypes == expected.dtypes
    assert_same_rows(features, expected, tolerance=0)


def test_array_features_match_on_long_series_with_nulls_flat_prices_and_large_volumes(
    spark,
):
    rng = random.Random(7)
    closes = list(generate_random_walk(rng, 6000))
    volumes = [2**62 + rng.randrange(100) for _ in range(6000)]
    closes[3000:3040] = [closes[2999]] * 40
    closes[500], closes[1000], closes[1500], volumes[2000] = None, 0.0, -1.0, None
    bars = make_series_df(spark, close=closes, volume=volumes)
    assert_same_rows(
        build_feature_table(bars, in_arrays=True),
        build_feature_table(bars),
        tolerance=0,
    )


def test_array_indicators_run_on_workers_without_package_installed(tmp_path):
    bars = pa.table({"close": [1.0, 2.0], "volume": [1, 2], "return_1d": [None, 0.7]})
    indicators = Volatility({"vol": 2}), TrendRatios(), VolumeZScore(), Oscillators()
    pickled_task = cloudpickle.dumps(
        lambda: [indicator.arrays(bars) for indicator in indicators]
    )
    worker_script = "import pickle, sys; sys.modules['tidemark'] = None; pickle.load(sys.stdin.buffer)()"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickled_task,
        cwd=tmp_path,
        check=True,
    )
