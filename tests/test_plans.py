"""Tests for the physical plan properties that scalability depends on."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from tests.market import DAYS
from tidemark.models.scaling import Scaling
from tidemark.operators.cleaning import filter_bars
from tidemark.plans import books, features, inputs, labels, strategy
from tidemark.session import repartition_by_keys
from tidemark.sources.workspace import dropping_intermediates, keep


def physical_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def count_shuffles(column_name: str, df, capsys) -> int:
    """Count the distinct shuffles that carry ``column_name``, including those that populated a cache."""
    shuffles = re.findall(
        r"^\(\d+\) Exchange\nInput.*: (.*)\nArguments: (.*?\))",
        physical_plan(df, capsys),
        re.M,
    )
    return len(
        {keys for columns, keys in shuffles if re.search(rf"\b{column_name}#", columns)}
    )


@pytest.fixture
def large_tables(spark):
    """Disable automatic broadcast joins so that queries are planned as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (features.training_rows, 2),
        (features.latest_features, 2),
        (labels.class_weights, 2),
        (books.yearly_risk_metrics, 2),
        (books.drawdown_episodes, 2),
        (strategy.bear_exit_summary, 2),
        (strategy.performance_report, 3),
        (strategy.strategy_setting_sweep, 3),
        (labels.classification_report, 3),
    ],
)
def test_shuffles_once_per_table_to_deduplicate_and_once_to_partition_by_series(
    spark, odd_tables, large_tables, capsys, job, n_shuffles
):
    plan = physical_plan(job(spark, odd_tables), capsys)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == n_shuffles
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop|SinglePartition", plan
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_tables, capsys):
    plan = physical_plan(
        filter_bars(inputs.daily_bars(spark, odd_tables), DAYS[0], None, ["AAA"]),
        capsys,
    )
    assert "EqualTo(symbol,AAA)" in plan and f"GreaterThanOrEqual(ts,{DAYS[0]})" in plan
    plan = physical_plan(books.trade_costs(spark, odd_tables), capsys)
    assert (
        "ReadSchema: struct<book_id:bigint,ts:date,position:double,booked_at:timestamp_ntz>"
        in plan
    )


@dropping_intermediates()
def test_per_fold_scaling_join_does_not_reshuffle_cached_rows(
    spark, large_tables, capsys
):
    df = spark.range(60).selectExpr(
        "string(id % 5) AS symbol", "int(id % 3) AS fold", "double(id) AS x"
    )
    df = keep(repartition_by_keys(df, "symbol"))
    scaled_df = (
        Scaling.fit(df.where("fold > 0"), ["x"], keys=("fold", "symbol"))
        .save()
        .apply(df)
    )
    assert count_shuffles("x", scaled_df, capsys) == 1
    expected = {
        x: pytest.approx((x // 15 - 1.5) / 1.25**0.5) if x % 3 else None
        for x in range(60)
    }
    assert dict(scaled_df.select("x", "z_x").collect()) == expected


@pytest.fixture
def written_plans(monkeypatch, capsys) -> list[str]:
    """Capture the physical plan of every update written to a store."""
    original_write = DataFrameWriter.parquet
    plans = []

    def write_spy(writer, path: str) -> None:
        if "/update-" in path:
            plans.append(physical_plan(writer._df, capsys))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    return plans
