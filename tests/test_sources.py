import logging
from datetime import date, datetime
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.market import HEADER, as_table, generate_market_data, write_tables
from tests.support import assert_same_rows, run_reference_sql
from tidemark.operators.cleaning import clean_raw_bars
from tidemark.plans import bars, cache, features, inputs, intraday, strategy
from tidemark.sources import bar_files, text_files
from tidemark.sources.tables import read_table, write_table
from tidemark.sources.workspace import dropping_intermediates, materialize


def test_missing_column_raises(spark, tmp_path):
    pq.write_table(
        as_table("daily_bars", []).drop_columns("high"), tmp_path / "daily_bars.parquet"
    )
    with pytest.raises(ValueError, match="high"):
        bars.clean_bars(spark, str(tmp_path))


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_drops_only_intermediates_created_in_context(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    materialize(spark.range(3), "outside")
    existing_paths = set(checkpoint_dir.iterdir())
    with dropping_intermediates():
        write_table(
            materialize(spark.range(3), "inside"), str(checkpoint_dir / "result")
        )
    assert set(checkpoint_dir.iterdir()) == existing_paths | {checkpoint_dir / "result"}


def test_only_tables_are_overwritten(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        write_table(spark.range(1), str(tmp_path))
    write_table(spark.range(1), str(tmp_path / "table"))
    assert write_table(spark.range(3), str(tmp_path / "table")).count() == 3
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_overwrite_preserves_table_on_failure_and_backs_it_up_on_success(
    spark, tmp_path
):
    path = str(tmp_path / "table")
    write_table(spark.range(3), path)
    with pytest.raises(Exception, match="lost"):
        write_table(
            spark.range(9).select(
                when(col("id") < 8, 0).otherwise(raise_error("lost"))
            ),
            path,
        )
    assert spark.read.parquet(path).count() == 3 and [
        entry.name for entry in tmp_path.iterdir()
    ] == ["table"]

    assert write_table(spark.read.parquet(path).where("id > 0"), path).count() == 2
    assert [
        len(pd.read_parquet(backup)) for backup in tmp_path.glob("_replaced/*/table")
    ] == [3]


def test_position_report_covers_all_rows(spark, odd_tables, tmp_path):
    strategy.generate_positions(spark, odd_tables, str(tmp_path))
    pdf = run_reference_sql("generate_positions", odd_tables).to_pandas()
    by_size = pdf.assign(
        size=pdf["position"], bear=pdf["regime_label"] == "Bear"
    ).groupby(["symbol", "size"])
    expected = by_size.agg(
        n_rows=("ts", "size"),
        n_bear_rows=("bear", "sum"),
        total_cost=("trade_cost", "sum"),
    )
    assert_same_rows(
        pd.read_parquet(tmp_path / "position_report"), expected.reset_index()
    )


def test_order_bars_writes_sorted_files(spark, odd_tables, tmp_path):
    n_bars = intraday.order_bars(spark, odd_tables, str(tmp_path)).count()
    file_pdfs = [
        pd.read_parquet(file).set_index(["symbol", "ts"])
        for file in tmp_path.glob("*/*.parquet")
    ]
    assert sum(map(len, file_pdfs)) == n_bars and all(
        pdf.index.is_monotonic_increasing for pdf in file_pdfs
    )


def test_csv_round_trip_preserves_special_strings_and_precision(spark, tmp_path):
    texts = enumerate(["", None, " padded ", 'a "quote", a comma', "two\nlines"])
    df = spark.createDataFrame(
        [(n, text, 0.1 / 3**n) for n, text in texts], "n int, text string, x double"
    )
    assert_same_rows(write_table(df, str(tmp_path / "table"), "csv"), df, tolerance=0)


def test_dropped_rows_are_reported(spark, odd_tables, tmp_path, caplog):
    n_invalid = sum(run_reference_sql("audit_bars", odd_tables)["dropped"].to_pylist())
    with caplog.at_level(logging.INFO, "tidemark"):
        n_clean = bars.clean_bars(spark, odd_tables, str(tmp_path)).count()
        n_feature_rows = features.build_features(spark, odd_tables).count()
    assert f"Dropped {n_invalid} unusable bars." in caplog.messages
    assert (
        f"Kept {n_feature_rows} feature rows and dropped {n_clean - n_feature_rows}."
        in caplog.messages
    )
    assert (
        pd.read_parquet(tmp_path / "clean_bars")
        .groupby("symbol")["ts"]
        .is_monotonic_increasing.all()
    )

    bars.audit_bars(spark, odd_tables, str(tmp_path))
    quarantine = pd.read_parquet(tmp_path / "quarantine")
    assert len(quarantine) == n_invalid and {"adj_close", "issue"} <= set(quarantine)


def test_exported_files_round_trip_exactly(spark, odd_tables, tmp_path):
    cache_dir = tmp_path / "new folder" / "cache"
    cache.export_bar_files(spark, odd_tables, str(cache_dir))
    first_export = {path.name: path.read_text() for path in cache_dir.iterdir()}
    assert all(
        name.endswith("_raw.csv") and text.startswith(f"{HEADER}\n")
        for name, text in first_export.items()
    )

    (cache_dir / "ONE_raw.csv").write_text("an older and much longer file\n" * 100)
    cache.export_bar_files(spark, odd_tables, str(cache_dir))
    assert {path.name: path.read_text() for path in cache_dir.iterdir()} == first_export
    assert_same_rows(
        bar_files.read_bar_files(spark, str(cache_dir)),
        inputs.daily_bars(spark, odd_tables),
        tolerance=0,
    )


def test_bar_files_round_trip_extreme_values(spark, tmp_path):
    schema = "symbol string, ts date, open double, high double, low double, close double, volume bigint"
    df = spark.createDataFrame(
        [("A", date(1999, 1, 4), 1e-9, 1.5e300, -0.1, 2e300, -(2**63))], schema
    )
    bar_files.write_bar_files(df, str(tmp_path))
    restored_df = bar_files.read_bar_files(spark, str(tmp_path))
    assert_same_rows(restored_df, df, tolerance=0)
    assert clean_raw_bars(restored_df).first().close == 1.5e300


def test_write_text_files_prevents_path_traversal(spark, tmp_path):
    cache_dir = str(tmp_path / "cache")
    schema = "file_name string, content string"
    with pytest.raises(Exception, match="cannot be the name"):
        text_files.write_text_files(
            spark.createDataFrame([("..", "")], schema), cache_dir
        )

    files_df = spark.createDataFrame([("../escape", "a"), ("/ABC/B", "b")], schema)
    text_files.write_text_files(files_df, cache_dir)
    assert [path.name for path in tmp_path.iterdir()] == ["cache"]
    assert_same_rows(text_files.read_text_files(spark, cache_dir), files_df)


def test_cache_dir_read_matches_table_and_quarantines_malformed_lines(
    spark, odd_tables, tmp_path
):
    text_files.write_text_files(
        read_table(spark, odd_tables, "cache_files"), str(tmp_path / "cache")
    )
    df = cache.read_cache_files(
        spark, odd_tables, str(tmp_path), cache_dir=str(tmp_path / "cache")
    )
    assert_same_rows(df, run_reference_sql("read_cache_files", odd_tables))
    quarantine = pd.read_parquet(tmp_path / "quarantine")
    assert set(quarantine["file_name"]) == {"AAA_raw.csv"} and sorted(
        quarantine["line_no"]
    ) == list(range(7, 15))


def test_load_bars_caches_fetched_bars_and_leaves_other_files_unchanged(
    spark, odd_tables, tmp_path
):
    cache_dir = str(tmp_path / "cache")
    text_files.write_text_files(read_table(spark, odd_tables, "cache_files"), cache_dir)
    loaded_df = cache.load_bars(spark, odd_tables, cache_dir=cache_dir)
    assert_same_rows(loaded_df, run_reference_sql("load_bars", odd_tables))
    assert (
        loaded_df.drop("source")
        .subtract(bar_files.read_bar_files(spark, cache_dir))
        .isEmpty()
    )
    for file in pd.read_parquet(f"{odd_tables}/cache_files.parquet").itertuples():
        unchanged = (
            tmp_path / "cache" / file.file_name
        ).read_bytes() == file.content.encode()
        assert unchanged == (file.file_name != "^B=X_raw.csv")


def test_load_bars_ignores_unrelated_files_and_writes_only_fetched_symbols(
    spark, odd_tables, tmp_path
):
    tables = generate_market_data()
    tables["cache_files"].append(("x" * 300 + ".bak", datetime(2024, 1, 1), ""))
    loaded_df = cache.load_bars(
        spark, write_tables(tmp_path / "tables", **tables), str(tmp_path)
    )
    assert_same_rows(loaded_df, run_reference_sql("load_bars", odd_tables))
    fetched_files = {
        f"{row.symbol}_raw.csv"
        for row in loaded_df.where("source = 'provider'").collect()
    }
    assert {file.name for file in (tmp_path / "cache").iterdir()} == fetched_files
