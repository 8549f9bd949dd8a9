"""Tests for labels, folds, positions and returns, using examples small enough to verify by hand."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.support import column, make_series_df
from tidemark import BY_SYMBOL, Strategy
from tidemark.operators import backtest, confidence, folds, regime_labels
from tidemark.operators.labels import label_directions
from tidemark.operators.positions import add_positions

SIGNALS = [None, 1, 1, None, -1, -1, 0, 1, 1]
LABELS = ["Bull"] * 3 + ["Sideways"] + ["Bull"] * 4 + ["Bear"]
LEVERAGED_ALLOCATION = {"Bull": 1.5, "Bear": 0.25}


@pytest.mark.parametrize(
    ("strategy", "expected"),
    [
        (Strategy(), [0, 0, 1, 0.5, 0, 0, 0, 0, 0]),
        (Strategy(allow_short=True), [0, 0, 1, 0.5, 0, -1, 0, 0, 0]),
        (Strategy(confirmation_bars=3), [0, 0, 0, 0.5, 0, 0, 0, 0, 0]),
        (Strategy(confirmation_bars=0), [0, 1, 1, 0.5, 0, 0, 0, 1, 0]),
        (Strategy(allocation=LEVERAGED_ALLOCATION), [0, 0, 1.5, 0, 0, 0, 0, 0, 0]),
        (
            Strategy(allocation=LEVERAGED_ALLOCATION, bear_exit=False),
            [0, 0, 1.5, 0, 0, 0, 0, 0, 0.25],
        ),
        (Strategy(allocation={}), [0] * 9),
    ],
)
def test_positions(spark, strategy, expected):
    signals_df = make_series_df(spark, signal=SIGNALS, regime_label=LABELS)
    assert column(add_positions(signals_df, strategy=strategy), "position") == expected


def test_initial_position_has_no_cost_and_reversal_costs_double(spark):
    signals_df = make_series_df(spark, signal=[1, -1, 0], regime_label=["Bull"] * 3)
    df = add_positions(
        signals_df,
        strategy=Strategy(allow_short=True, confirmation_bars=1, cost_per_trade=0.01),
    )
    assert column(df, "trade_cost") == [0, 0.02, 0.01]


def test_log_returns_compound_exactly(spark):
    df = make_series_df(spark, position=[1.0, 1.0], return_1d=[math.log(2)] * 2)
    assert column(
        backtest.evaluate(df, returns_are_log=True), "buy_hold_curve"
    ) == pytest.approx([20000, 40000])


def test_labels_from_closes_or_returns(spark):
    closes_df = make_series_df(spark, close=[100, 101, 101.1, 100, 100])
    assert column(label_directions(closes_df, horizon=1), "target") == [1, 0, -1, 0]
    assert column(
        label_directions(closes_df, horizon=2, dead_band=0.0105), "target"
    ) == [1, 0, -1]
    returns_df = make_series_df(spark, returns=[None, 0.001, 0.001, 0.002, None])
    assert column(label_directions(returns_df, horizon=2), "target") == [0, 1]


def test_first_training_set_includes_remainder_rows(spark):
    fold_stats = (
        folds.describe_folds(folds.add_period(make_series_df(spark, target=[0] * 3313)))
        .orderBy("fold")
        .collect()
    )
    assert [row.train_rows for row in fold_stats] == [553, 1105, 1657, 2209, 2761]
    assert all(
        row.test_rows == 552 and row.test_start == row.train_end + 1
        for row in fold_stats
    )


def test_unlabelled_rows_split_segments(spark):
    df = regime_labels.segments(
        make_series_df(
            spark, regime_label=["Bull", "Bull", "Bear", None, "Bear", "Bear"]
        )
    )
    assert sorted(row[1:] for row in df.collect()) == [
        (0, 2, "Bull", 2),
        (2, 3, "Bear", 1),
        (4, 5, "Bear", 2),
    ]


def test_class_weights_balance_each_training_set(spark):
    df = folds.add_period(make_series_df(spark, target=[1, 1, 1, -1, 0, 0]), n_folds=2)
    weights = folds.compute_class_weights(df, n_folds=2).collect()
    assert {(row.fold, row.target): row.weight for row in weights} == {
        (1, 1): 1,
        (2, 1): 4 / 6,
        (2, -1): 2,
    }


def test_stable_labels_and_transitions(spark):
    labels_df = make_series_df(
        spark,
        regime_label=["Bull", "Bull", "Bear", "Bull", "Bear", "Bear", None, "Bull"],
    )
    stable_df = regime_labels.add_stable_label(labels_df, min_days=2)
    assert column(stable_df, "stable_label") == [None, *["Bull"] * 4, *["Bear"] * 3]
    assert column(stable_df, "switched") == [day == 5 for day in range(8)]
    assert {
        row[1:3]: row[3:]
        for row in regime_labels.compute_transitions(labels_df).collect()
    } == {
        ("Bull", "Bull"): (1, 1 / 3),
        ("Bull", "Bear"): (2, 2 / 3),
        ("Bear", "Bull"): (1, 0.5),
        ("Bear", "Bear"): (1, 0.5),
    }


def test_extracts_trades_from_entry_to_exit(spark):
    df = make_series_df(
        spark,
        position=[0.0, 1.0, 0.5, -1.0, 0.0, 1.0],
        return_1d=[0.3, 0.3, 0.1, 0.2, -0.05, 0.3],
    )
    trades = sorted(row[1:] for row in backtest.extract_trades(df).collect())
    assert list(map(pytest.approx, trades)) == [
        (1, 3, 1, 2, 1, 0.21),
        (3, 4, -1, 1, 1, 0.05),
        (5, None, 1, 1, 1, 0),
    ]


def test_attributes_returns_to_previous_day_regime(spark):
    data = {
        "position": [1.0, 0.0, 0.5, 0.5],
        "trade_cost": [0.0, 0.01, 0.005, 0.0],
        "return_1d": [0.3, 0.1, 0.2, -0.1],
    }
    results_df = backtest.evaluate(
        make_series_df(spark, regime_label=["Bull", None, "Bull", "Bear"], **data)
    )
    assert {
        row.regime_group: pytest.approx(row[2:])
        for row in backtest.attribute_to_regimes(results_df).collect()
    } == {
        "Bull": (2, 2, 0, 0.05, 0.005, 0.045),
        "Other": (1, 0, 0.2, 0, 0.01, -0.01),
    }


def test_sharpe_gain_interval_matches_exhaustive_bootstrap(spark):
    returns = np.random.default_rng(0).normal(0, 0.01, 11)
    pdf = pd.DataFrame(
        {
            "strategy_returns": np.where(np.arange(11) < 3, returns, 0.0),
            "return_1d": returns,
        }
    )

    def compute_gain(block_starts) -> float:
        sample = pdf.iloc[
            [(start + offset) % 11 for start in block_starts for offset in range(4)][
                :11
            ]
        ]
        return np.subtract(
            *(brute_force.performance_metrics(sample[name])[1] for name in pdf)
        )

    gains = np.array([compute_gain(starts) for starts in product(range(11), repeat=3)])
    df = make_series_df(spark, **pdf)
    row = confidence.bootstrap_sharpe_gain_intervals(df, block_rows=4).first()
    assert (row.n_days, row.sharpe_gain) == (11, pytest.approx(compute_gain([0, 4, 8])))
    percentile_ranks = [
        (gains < bound).mean() for bound in (row.gain_low, row.gain_high)
    ]
    assert percentile_ranks == pytest.approx([0.025, 0.975], abs=0.015)
    assert row.share_better == pytest.approx((gains > 1e-9).mean(), abs=0.04)
    assert confidence.bootstrap_sharpe_gain_intervals(df, block_rows=11).isEmpty()


@pytest.mark.parametrize(
    "operator",
    [
        label_directions,
        add_positions,
        backtest.evaluate,
        regime_labels.segments,
        regime_labels.return_stats,
    ],
)
def test_operators_raise_on_missing_columns(spark, operator):
    with pytest.raises(ValueError, match="columns"):
        operator(make_series_df(spark, volume=[1]), BY_SYMBOL)
