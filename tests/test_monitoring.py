import numpy as np
import pandas as pd
import pytest

from tests.support import parametrize_jobs, run_reference_sql
from tidemark.columns import INDICATORS, REGIME_NAMES
from tidemark.plans import monitoring


def assert_rank_is_close(row, values: pd.Series, relative_error: float) -> None:
    min_rank = (values < row.estimate - 1e-9).sum() + 1
    max_rank = (values <= row.estimate + 1e-9).sum()
    tolerance = relative_error * len(values) + 1
    assert row.n_rows == len(values) and min_rank <= max_rank
    assert min_rank - tolerance <= len(values) * row.pct / 100 <= max_rank + tolerance


@parametrize_jobs([monitoring.approx_monthly_coverage], "odd_tables", "medium_tables")
def test_monthly_coverage(run):
    raw_bars = pd.read_parquet(f"{run.data_dir}/daily_bars.parquet")
    bars_by_month = dict(
        list(raw_bars.groupby([day.replace(day=1) for day in raw_bars["ts"]]))
    )
    result = list(run.result.to_pandas().itertuples())
    assert len(result) == len(bars_by_month)
    for row in result:
        month_bars = bars_by_month[row.month_start]
        assert row.n_delivered == len(month_bars)
        assert row.approx_symbols == pytest.approx(
            month_bars["symbol"].nunique(), rel=0.03
        )
        assert row.approx_bars == pytest.approx(
            len(month_bars.drop_duplicates(["symbol", "ts"])), rel=0.03
        )


@parametrize_jobs([monitoring.approx_feature_quantiles], "odd_tables", "medium_tables")
def test_feature_quantiles(run):
    features = run_reference_sql("build_features", run.data_dir).to_pandas()
    features_by_year = dict(
        list(features.groupby([day.year for day in features["ts"]]))
    )
    result = list(run.result.to_pandas().itertuples())
    assert len(result) == len(features_by_year) * len(INDICATORS) * 7
    for row in result:
        assert_rank_is_close(
            row, features_by_year[row.calendar_year][row.feature], 0.002
        )


@parametrize_jobs(
    [monitoring.approx_regime_return_tails], "odd_tables", "medium_tables"
)
def test_return_tails(run):
    bars = (
        run_reference_sql("daily_returns", run.data_dir).to_pandas().sort_values("ts")
    )
    bars["next"] = bars.groupby("symbol")["return_1d"].shift(-1)
    labelled_bars = bars[np.isfinite(bars["next"])].merge(
        run_reference_sql("current_signals", run.data_dir).to_pandas()
    )
    result = list(run.result.to_pandas().itertuples())
    assert len(result) == len(REGIME_NAMES) * 5
    for row in result:
        assert_rank_is_close(
            row,
            labelled_bars.loc[
                labelled_bars["regime_label"] == row.regime_label, "next"
            ],
            0.0005,
        )
