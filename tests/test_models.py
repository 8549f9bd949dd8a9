from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from tests.brute_force import mean_recall
from tidemark.models.scaling import Scaling
from tidemark.plans.inputs import daily_bars


def with_folds(pdf: pd.DataFrame) -> pd.DataFrame:
    """Add each row's test fold, splitting on distinct dates. Rows that are in no test fold get 0."""
    days = sorted(set(pdf["ts"]), reverse=True)
    fold_by_day = {
        day: max(5 - index // (len(days) // 6), 0) for index, day in enumerate(days)
    }
    return pdf.assign(fold=pdf["ts"].map(fold_by_day))


def expected_scores(pdf: pd.DataFrame, predictions: pd.DataFrame) -> pd.DataFrame:
    test_pdf = pdf.merge(predictions[["symbol", "ts", "fold", "target", "signal"]])
    scores = pd.DataFrame(
        {
            "fold": fold,
            "test_start": fold_pdf["ts"].min(),
            "test_end": fold_pdf["ts"].max(),
            "train_rows": (pdf["fold"] < fold).sum(),
            "test_rows": (pdf["fold"] == fold).sum(),
            "accuracy": (fold_pdf["signal"] == fold_pdf["target"]).mean(),
            "mean_recall": mean_recall(fold_pdf),
        }
        for fold, fold_pdf in test_pdf.dropna(subset="signal").groupby("fold")
    )
    return scores.assign(
        mean_accuracy=scores["accuracy"].mean(),
        std_accuracy=scores["accuracy"].std(ddof=0),
    )


@pytest.fixture(scope="module")
def noisy_rule(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.normal(size=(12_000, 4)), columns=list("abcd"))
    target = (
        np.digitize(
            pdf["a"] + pdf["b"] * pdf["c"] + rng.normal(size=len(pdf)), [-0.7, 0.7]
        )
        - 1
    )
    return spark.createDataFrame(
        pdf.assign(symbol="A", ts=range(len(pdf)), target=target)
    )


def test_only_symbols_without_history_fall_back_to_market_scaling(spark):
    rows = [(1, "SHORT", float(n)) for n in range(10)] + [(1, "LONG", 100.0)] * 90
    train_df = spark.createDataFrame(rows, "fold int, symbol string, x double")
    test_keys = [(1, "SHORT"), (1, "NEW")]
    scaling = Scaling.fit(train_df, ["x"], keys=("fold", "symbol"))
    stats_df = scaling.with_peer_fallback(
        spark.createDataFrame(test_keys, "fold int, symbol string"), peers=["fold"]
    ).table
    means = {row.symbol: row.mean.x for row in stats_df.collect()}
    assert means == pytest.approx({"SHORT": 4.5, "LONG": 100, "NEW": 90.45})
