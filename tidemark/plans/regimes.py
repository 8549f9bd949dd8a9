"""Jobs that detect market regimes by clustering and evaluate cluster quality."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import avg, broadcast, col, count, when

from tidemark.columns import BAR_KEY, REGIME_FEATURES
from tidemark.functions.scalars import all_finite
from tidemark.models import stored_regimes
from tidemark.models.clustering import (
    add_nearest_cluster,
    fit_clusters,
    replicate_per_model,
)
from tidemark.models.regimes import RegimeModel
from tidemark.models.scaling import Scaling, scaled_names
from tidemark.operators.features import add_features, build_feature_table
from tidemark.operators.regime_labels import count_days, return_stats, segments
from tidemark.operators.silhouette import estimate_silhouette, weighted_score
from tidemark.plans import inputs
from tidemark.session import create_small_dataframe
from tidemark.settings import N_REGIMES
from tidemark.sources.tables import read_table, write_table, write_tables
from tidemark.sources.workspace import (
    dropping_intermediates,
    materialize,
    resolve_output_folder,
    persisted,
)

_AXES = scaled_names(REGIME_FEATURES)


def detect_regimes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_regimes: int = N_REGIMES,
    regime_features: Sequence[str] | None = None,
) -> DataFrame:
    """Fit one clustering model per symbol on ``regime_features``, or on the four default features.

    Writes the labelled feature rows to ``regimes``, the models to ``regime_model``, and per-symbol
    silhouette scores and day counts to ``silhouettes`` and ``regime_counts``.
    """
    output_dir = resolve_output_folder(spark, out_dir, "regimes")
    with persisted(build_feature_table(inputs.daily_bars(spark, data_dir))) as features:
        model = RegimeModel.fit_each(
            features,
            features=regime_features,
            n_regimes=n_regimes,
            with_silhouette=True,
        )
        model = model.save(f"{output_dir}/regime_model")
        regimes = write_table(model.assign(features), f"{output_dir}/regimes")
    write_tables(
        output_dir, silhouettes=model.silhouettes(), regime_counts=count_days(regimes)
    )
    return regimes.select(*BAR_KEY, *model.scaling.features, "regime", "regime_label")


@dropping_intermediates()
def detected_regime_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a ``summary`` of day counts, returns and segment durations per symbol and detected regime."""
    features = _load_regime_features(spark, data_dir)
    regimes = materialize(RegimeModel.fit_each(features).assign(features), "regimes")
    segment_stats = segments(regimes).groupBy("symbol", "regime_label")
    segment_stats = segment_stats.agg(
        count("*").alias("n_spells"), avg("n_days").alias("mean_spell_days")
    )
    summary = return_stats(regimes).join(segment_stats, ["symbol", "regime_label"])
    return write_table(
        summary, f"{resolve_output_folder(spark, out_dir, 'regimes')}/summary"
    )


@dropping_intermediates()
def detect_regimes_pooled(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_regimes: int = N_REGIMES,
) -> DataFrame:
    """Fit one clustering model on all symbols so that regime labels are comparable across the market.

    Writes the labelled rows to ``regimes`` and the model to ``regime_model``.
    """
    output_dir = resolve_output_folder(spark, out_dir, "regimes")
    features = _load_regime_features(spark, data_dir)
    scaling = Scaling.fit(features, REGIME_FEATURES).save()
    model = RegimeModel.fit_pooled(features, scaling, n_regimes).save(
        f"{output_dir}/regime_model"
    )
    regimes = scaling.apply(model.assign(features)).select(
        *BAR_KEY, "return_1d", *_AXES, "regime", "regime_label"
    )
    return write_table(regimes, f"{output_dir}/regimes")


@dropping_intermediates()
def choose_regime_count(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    counts: Sequence[int] = (2, 3, 4, 5, 6),
) -> DataFrame:
    """Compare market-wide models for each k in ``counts`` by inertia and silhouette, and write their ``centres``."""
    features = _load_regime_features(spark, data_dir)
    points = materialize(
        Scaling.fit(features, REGIME_FEATURES).apply(features).select(*_AXES), "points"
    )
    fit_results = fit_clusters(points, _AXES, {k: k for k in counts})
    # Drop degenerate fits: inertia is trivially zero when there are no more distinct points than clusters.
    fit_results = {
        k: fit for k, fit in fit_results.items() if fit.inertia > 1e-24 * sum(fit.sizes)
    }

    models = {k: fit.before for k, fit in fit_results.items()}
    centres = [
        (k, cluster_no, *centre)
        for k in models
        for cluster_no, centre in enumerate(models[k].centre.tolist())
    ]
    schema = f"k int, cluster_no int, {', '.join(f'{name} double' for name in REGIME_FEATURES)}"
    write_table(
        create_small_dataframe(spark, centres, schema),
        f"{resolve_output_folder(spark, out_dir, 'regime_count')}/centres",
    )

    assigned = add_nearest_cluster(replicate_per_model(points, models), _AXES, models)
    cluster_scores = estimate_silhouette(assigned, ["model_id"], _AXES, "cluster_no")
    scores = dict(
        cluster_scores.groupBy("model_id").agg(weighted_score("silhouette")).collect()
    )
    best_k = max(sorted(scores), key=scores.get, default=None)
    rows = [
        (k, sum(fit.sizes), min(fit.sizes), fit.inertia, scores[k], k == best_k)
        for k, fit in fit_results.items()
    ]
    schema = "k int, n_rows bigint, smallest_cluster bigint, inertia double, silhouette double, is_best boolean"
    return create_small_dataframe(spark, sorted(rows), schema)


@dropping_intermediates()
def assign_regimes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Label cleaned bars with each stored model and write ``regimes``. Bars missing a feature are kept unlabelled."""
    models = stored_regimes.read_models(read_table(spark, data_dir, "regime_models"))
    assigned = stored_regimes.assign(
        _load_bars_with_regime_features(spark, data_dir), models
    )
    assigned = assigned.select(
        "model_id", *BAR_KEY, "cluster_no", "distance", "regime", "regime_label"
    )
    return write_table(
        assigned, f"{resolve_output_folder(spark, out_dir, 'regimes')}/regimes"
    )


@dropping_intermediates()
def refit_regime_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Refit the stored models' cluster centres on the current features and write a new ``regime_models`` table."""
    stored_models = read_table(spark, data_dir, "regime_models")
    refitted = stored_regimes.refit(
        _load_regime_features(spark, data_dir),
        stored_regimes.read_models(stored_models),
    )
    write_table(
        refitted.select(*stored_models.columns),
        f"{resolve_output_folder(spark, out_dir, 'refit')}/regime_models.parquet",
    )
    return refitted.select(
        "model_id",
        "cluster_no",
        "feature",
        "centre",
        "n_rows",
        col("iterations").alias("rounds"),
    )


@dropping_intermediates()
def approx_silhouette(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate market-wide silhouette scores for each stored model, using only that model's features."""
    models = stored_regimes.read_models(read_table(spark, data_dir, "regime_models"))
    bars = _load_bars_with_regime_features(spark, data_dir).filter(
        all_finite(*REGIME_FEATURES)
    )
    scaling = Scaling.fit(
        replicate_per_model(bars, models), REGIME_FEATURES, keys=["model_id"]
    )
    # Safe to broadcast: there is one row per model, and ``read_models`` enforces a size limit.
    points = Scaling(broadcast(scaling.table)).apply(
        stored_regimes.assign(bars, models)
    )
    masked_features = {
        scaled_name: when(
            col("model_id").isin(stored_regimes.models_using(models, feature)),
            col(scaled_name),
        ).otherwise(0.0)
        for feature, scaled_name in zip(REGIME_FEATURES, _AXES)
    }
    points = materialize(
        points.withColumns(masked_features).select("model_id", "regime", *_AXES),
        "points",
    )
    regime_scores = estimate_silhouette(points, ["model_id"], _AXES, "regime")
    scores = regime_scores.withColumn(
        "model_silhouette", weighted_score("silhouette", Window.partitionBy("model_id"))
    )
    return write_table(
        scores, f"{resolve_output_folder(spark, out_dir, 'regimes')}/silhouettes"
    )


def _load_regime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    features = build_feature_table(inputs.daily_bars(spark, data_dir))
    return materialize(features.select(*BAR_KEY, *REGIME_FEATURES), "features")


def _load_bars_with_regime_features(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = add_features(inputs.daily_bars(spark, data_dir))
    return materialize(bars.select(*BAR_KEY, *REGIME_FEATURES), "indicators")
