"""Tests for jobs that fit models or write tables when the input is empty or unusable."""

import pytest

from tests.market import generate_market_data, write_tables
from tests.support import parametrize_jobs
from tidemark.plans import bars, regimes


@parametrize_jobs(
    [
        regimes.assign_regimes,
        regimes.choose_regime_count,
        regimes.refit_regime_models,
    ],
    "empty_tables",
)
def test_empty_input_returns_no_rows(run):
    assert run.result.num_rows == 0


def test_clean_bars_raises_on_empty_input_but_drops_invalid_rows(
    spark, empty_tables, tmp_path
):
    with pytest.raises(ValueError, match="no daily bars"):
        bars.clean_bars(spark, empty_tables)
    invalid_rows = [
        row for row in generate_market_data()["daily_bars"] if row[0] == "NONE"
    ]
    assert bars.clean_bars(
        spark, write_tables(tmp_path, daily_bars=invalid_rows)
    ).isEmpty()
