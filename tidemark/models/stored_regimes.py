"""Market-wide clustering models stored in a table with one row per model, cluster and feature."""

from collections import defaultdict
from collections.abc import Mapping

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, get, lit, sqrt

from tidemark.columns import REGIME_FEATURES, REGIME_NAMES
from tidemark.functions.scalars import all_finite
from tidemark.models.clustering import (
    Clusters,
    Iteration,
    add_nearest_cluster,
    replicate_per_model,
    run_lloyd,
)
from tidemark.models.regimes import rank_clusters
from tidemark.session import collect_bounded, create_small_dataframe
from tidemark.sources.tables import SCHEMAS


def read_models(models_df: DataFrame) -> dict[int, Clusters]:
    """Collect the stored models into a dict keyed by model ID.

    Rows with unknown features or non-finite values are ignored. A scale of 0 is treated as 1.
    """
    is_valid = col("feature").isin(*REGIME_FEATURES) & all_finite(
        "feature_mean", "feature_scale", "centre"
    )
    rows_by_model = defaultdict(list)
    for row in collect_bounded(
        models_df.filter(is_valid), "The table of regime models"
    ):
        rows_by_model[row.model_id].append(row)

    models = {}
    for model_id, rows in sorted(rows_by_model.items()):
        cluster_ids = tuple(sorted({row.cluster_no for row in rows}))
        shape = len(cluster_ids), len(REGIME_FEATURES)
        mean = np.zeros(shape)
        scale = np.full(shape, np.inf)
        centre = np.zeros(shape)
        for row in rows:
            index = cluster_ids.index(row.cluster_no), REGIME_FEATURES.index(
                row.feature
            )
            mean[index], scale[index], centre[index] = (
                row.feature_mean,
                row.feature_scale or 1.0,
                row.centre,
            )
        models[model_id] = Clusters(cluster_ids, mean, scale, centre)
    return models


def models_using(models: Mapping[int, Clusters], feature: str) -> list[int]:
    """Return the IDs of the models in which at least one cluster uses ``feature``."""
    index = REGIME_FEATURES.index(feature)
    return [
        model_id
        for model_id, model in models.items()
        if np.isfinite(model.scale[:, index]).any()
    ]


def assign(df: DataFrame, models: Mapping[int, Clusters]) -> DataFrame:
    """Replicate each row per model and add the nearest ``cluster_no``, its ``distance`` and its regime.

    Stored models do not include a ranking, so clusters are ranked on ``df``, which is scanned twice.
    """
    assigned_df = add_nearest_cluster(
        replicate_per_model(df, models), REGIME_FEATURES, models
    )
    # Safe to broadcast: there is one row per stored cluster, and ``read_models`` bounds the cluster count.
    ranking_df = broadcast(rank_clusters(assigned_df))
    return (
        assigned_df.join(ranking_df, ["model_id", "cluster_no"], "left")
        .withColumn("distance", sqrt("squared_distance"))
        .withColumn("regime_label", get(lit(list(REGIME_NAMES)), "regime"))
        .drop("squared_distance")
    )


def refit(df: DataFrame, models: Mapping[int, Clusters]) -> DataFrame:
    """Refit each model's centroids on ``df`` with Lloyd's algorithm, keeping its stored scaling.

    The result has the stored table's schema, followed by each cluster's ``n_rows`` and the model's ``iterations``.
    """
    return _models_to_dataframe(
        df.sparkSession,
        run_lloyd(replicate_per_model(df, models), REGIME_FEATURES, models),
    )


def _models_to_dataframe(
    spark: SparkSession, fit_results: Mapping[int, Iteration]
) -> DataFrame:
    rows = []
    for model_id, last_iteration in fit_results.items():
        model = last_iteration.after
        for cluster_index, feature_index in np.argwhere(np.isfinite(model.scale)):
            values = (
                float(matrix[cluster_index, feature_index])
                for matrix in (model.mean, model.scale, model.centre)
            )
            key = model_id, model.numbers[cluster_index], REGIME_FEATURES[feature_index]
            rows.append(
                (
                    *key,
                    *values,
                    last_iteration.sizes[cluster_index],
                    last_iteration.number,
                )
            )
    return create_small_dataframe(
        spark, rows, f"{SCHEMAS['regime_models']}, n_rows bigint, iterations int"
    )
