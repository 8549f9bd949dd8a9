import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.market import generate_market_data, write_tables
from tests.support import (
    assert_same_rows,
    column,
    parametrize_jobs,
    make_series_df,
    run_reference_sql,
)
from tidemark.columns import REGIME_FEATURES, REGIME_NAMES
from tidemark.models.regimes import RegimeModel
from tidemark.models.scaling import Scaling, scaled_names
from tidemark.plans import desk_regimes, regimes
from tidemark.sources.tables import read_table

FEATURES = list(REGIME_FEATURES)


def fit_pooled(rows):
    return RegimeModel.fit_pooled(rows, Scaling.fit(rows, ["return_1d"]))


@pytest.mark.parametrize("fit", [RegimeModel.fit_each, fit_pooled])
def test_reloaded_model_labels_clusters_by_return_rank(spark, tmp_path, fit):
    fit(make_series_df(spark, return_1d=[0.05, -0.04, 0.0, 0.051, -0.041, 0.001])).save(
        str(tmp_path / "model")
    )
    model = RegimeModel.load(spark, str(tmp_path / "model"))
    assigned_df = model.assign(
        make_series_df(spark, return_1d=[0.2, None, 0.002, float("nan"), -1.0])
    )
    assert column(assigned_df, "regime_label") == [
        "Bull",
        None,
        "Sideways",
        None,
        "Bear",
    ]


@pytest.mark.parametrize("fit", [RegimeModel.fit_each, fit_pooled])
def test_clustering_requires_three_distinct_points(spark, fit):
    two_distinct_df = make_series_df(spark, return_1d=[0.1, 0.2, 0.1])
    model = fit(two_distinct_df)
    assert column(model.assign(two_distinct_df), "regime") == [None] * 3
    assert (
        column(
            model.assign(two_distinct_df, neutral_if_unclustered=True), "regime_label"
        )
        == ["Sideways"] * 3
    )
    near_duplicates_df = make_series_df(spark, return_1d=[0.1, 0.2, 0.1 + 1e-9])
    assert column(fit(near_duplicates_df).assign(near_duplicates_df), "regime") == [
        0,
        2,
        1,
    ]


def test_clustering_requires_a_feature_column(spark):
    with pytest.raises(ValueError, match="none of the columns"):
        RegimeModel.fit_each(make_series_df(spark, close=[1.0]))


@pytest.mark.parametrize("features", [[], ["rsi_14", "absent"]])
def test_rejects_invalid_feature_list(spark, odd_tables, features):
    with pytest.raises(ValueError, match="columns"):
        regimes.detect_regimes(spark, odd_tables, regime_features=features)


@parametrize_jobs([regimes.detect_regimes], "odd_tables")
def test_regimes_per_symbol(spark, run):
    result = run.result.to_pandas()
    input_cols = ["symbol", "ts", *FEATURES]
    assert_same_rows(
        result[input_cols],
        run_reference_sql("build_features", run.data_dir).select(input_cols),
    )
    assert (result["regime_label"] == np.array(REGIME_NAMES)[result["regime"]]).all()

    saved_scores = pd.read_parquet(run.out_dir / "silhouettes").set_index("symbol")[
        "silhouette"
    ]
    for symbol, days in result.groupby("symbol"):
        points = brute_force.standardize(days[FEATURES].to_numpy())
        labels = days["regime"].to_numpy()
        assert (
            set(labels) == {0, 1, 2}
            and days.groupby("regime")["return_1d"].mean().is_monotonic_increasing
        )
        assert (
            brute_force.assign_clusters(
                points, brute_force.cluster_means(points, labels)
            )
            == labels
        ).all()
        assert saved_scores[symbol] == pytest.approx(
            brute_force.silhouettes(points, labels).mean()
        )

    single_symbol = result[result["symbol"] == "AAA"]
    shuffled_df = spark.createDataFrame(
        single_symbol[input_cols].sample(frac=1, random_state=0)
    )
    assert_same_rows(
        RegimeModel.fit_each(shuffled_df).assign(shuffled_df), single_symbol
    )


def test_regime_summary_and_agreement_reports(spark, odd_tables):
    days = regimes.detect_regimes(spark, odd_tables).toPandas().sort_values("ts")
    days["opens"] = days["regime"] != days.groupby("symbol")["regime"].shift()
    summary = days.groupby(["symbol", "regime_label"], as_index=False).agg(
        n_days=("ts", "size"),
        mean_return=("return_1d", "mean"),
        n_spells=("opens", "sum"),
    )
    summary["mean_spell_days"] = summary["n_days"] / summary["n_spells"]
    assert_same_rows(
        regimes.detected_regime_summary(spark, odd_tables).select(*summary), summary
    )

    desk = (
        run_reference_sql("current_signals", odd_tables)
        .to_pandas()
        .rename(columns={"regime_label": "desk_label"})
    )
    joined = desk[desk["desk_label"].isin(REGIME_NAMES)].merge(
        days.rename(columns={"regime_label": "detected_label"})
    )
    pairs = joined.groupby(["desk_label", "detected_label"], as_index=False).agg(
        n_days=("ts", "size")
    )
    pairs["share"] = pairs["n_days"] / pairs.groupby("desk_label")["n_days"].transform(
        "sum"
    )
    assert_same_rows(desk_regimes.regime_agreement(spark, odd_tables), pairs)


@parametrize_jobs([regimes.detect_regimes_pooled], "odd_tables", "medium_tables")
def test_pooled_regimes(run):
    result = run.result.to_pandas()
    scaled = result[["symbol", "ts", *scaled_names(FEATURES)]]
    expected = run_reference_sql("standardize_features", run.data_dir).select(
        ["symbol", "ts", *FEATURES]
    )
    assert_same_rows(scaled, expected.rename_columns(list(scaled)), tolerance=1e-6)

    points = result[scaled_names(FEATURES)].to_numpy()
    labels = result["regime"].to_numpy()
    means = brute_force.cluster_means(points, labels)
    assert (
        len(means) == 3
        and result.groupby("regime")["return_1d"].mean().is_monotonic_increasing
    )
    assert (brute_force.assign_clusters(points, means) == labels).mean() >= 0.99
    assert (
        np.square(points - means[labels]).sum()
        <= 0.7 * np.square(points - points.mean(axis=0)).sum()
    )


@parametrize_jobs([regimes.choose_regime_count], "odd_tables", "small_tables")
def test_choose_regime_count(run):
    result = run.result.to_pandas()
    assert (
        list(result["k"]) == [2, 3, 4, 5, 6]
        and result["inertia"].is_monotonic_decreasing
    )
    assert list(result.index[result["is_best"]]) == [result["silhouette"].idxmax()]

    points = (
        run_reference_sql("standardize_features", run.data_dir)
        .to_pandas()[FEATURES]
        .to_numpy()
    )
    saved_centroids = pd.read_parquet(run.out_dir / "centres")
    for row in result.itertuples():
        centroids = saved_centroids.loc[
            saved_centroids["k"] == row.k, FEATURES
        ].to_numpy()
        labels = brute_force.assign_clusters(points, centroids)
        assert (row.n_rows, row.smallest_cluster) == (
            len(points),
            np.bincount(labels).min(),
        )
        assert row.inertia == pytest.approx(np.square(points - centroids[labels]).sum())
        assert (
            brute_force.assign_clusters(
                points, brute_force.cluster_means(points, labels)
            )
            == labels
        ).mean() >= 0.99
        assert row.silhouette == pytest.approx(
            brute_force.silhouettes(points, labels).mean(), abs=0.005
        )


@parametrize_jobs([regimes.refit_regime_models], "odd_tables", "small_tables")
def test_refit_stored_models(spark, run):
    bars = run_reference_sql("build_features", run.data_dir).to_pandas()
    expected = []
    for model in brute_force.read_stored_models(run.data_dir).values():
        for iteration in range(1, 301):
            labels, prev_centroids = (
                brute_force.assign_stored_clusters(model, bars),
                model["centre"],
            )
            means = [
                bars.loc[labels == row.cluster_no, row.feature].mean()
                for row in model.itertuples()
            ]
            centroids = (
                (means - model["feature_mean"]) / model["feature_scale"]
            ).fillna(prev_centroids)
            sizes = [(labels == cluster_no).sum() for cluster_no in model["cluster_no"]]
            model = model.assign(centre=centroids, n_rows=sizes, rounds=iteration)
            if np.square(centroids - prev_centroids).sum() <= 1e-4:
                break
        expected.append(model)

    assert_same_rows(run.result, pd.concat(expected)[run.result.column_names])
    centroids = ["model_id", "cluster_no", "feature", "centre"]
    assert_same_rows(
        read_table(spark, str(run.out_dir), "regime_models")[centroids],
        run.result.select(centroids),
    )


@pytest.fixture(scope="module")
def outlier_tables(tmp_path_factory) -> str:
    """Write market data with one bar's prices inflated 1000x, plus one-feature and two-feature regime models."""
    bars = generate_market_data()["daily_bars"]
    outlier = sorted(row for row in bars if row[0] == "UP")[-3]
    outlier[2:7] = [price * 1000 for price in outlier[2:7]]
    models = [
        (model_id, cluster, "macd_hist", 0.0, 0.3, cluster - 1.0)
        for model_id in (1, 2)
        for cluster in range(3)
    ]
    models += [
        (2, cluster, "return_1d", 0.0, 0.01, cluster - 1.0) for cluster in range(3)
    ]
    return write_tables(
        tmp_path_factory.mktemp("outlier_tables"), daily_bars=bars, regime_models=models
    )


@parametrize_jobs(
    [regimes.approx_silhouette], "odd_tables", "small_tables", "outlier_tables"
)
def test_approx_silhouette_is_close_to_exact(run):
    assigned = (
        run_reference_sql("assign_regimes", run.data_dir)
        .to_pandas()
        .dropna(subset="regime")
    )
    assigned = assigned.merge(
        run_reference_sql("daily_indicators", run.data_dir).to_pandas()
    )
    expected = []
    for model_id, model in brute_force.read_stored_models(run.data_dir).items():
        rows = assigned[assigned["model_id"] == model_id]
        points = brute_force.standardize(rows[model["feature"].unique()].to_numpy())
        labels = rows["regime"].to_numpy()
        rows = rows.assign(
            score=(
                brute_force.silhouettes(points, labels)
                if len(set(labels)) > 1
                else np.nan
            )
        )
        per_regime = rows.groupby(["model_id", "regime"])["score"].agg(
            n_rows="size", silhouette="mean"
        )
        expected.append(
            per_regime.reset_index().assign(model_silhouette=rows["score"].mean())
        )
    assert_same_rows(run.result, pd.concat(expected), tolerance=0.005)
