"""Distributed k-means, implemented as a series of Spark aggregations.

Multiple models are trained in the same pass; the ``model_id`` column assigns each point to a model. Unlike
MLlib's estimator, this supports warm starts from stored centroids and per-model feature scaling.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, explode, expr, lit, when

from tidemark.kernels.geometry import MAX_ITERATIONS, k_means
from tidemark.operators.grid import summarise_on_fixed_grid
from tidemark.session import repartition_by_keys
from tidemark.settings import SEED


@dataclass(frozen=True)
class Clusters:
    """A k-means model. Each matrix has one row per cluster, sorted by ``numbers``, and one column per feature.

    The squared distance to a cluster is the sum of ``((value - mean) / scale - centre) ** 2``. A feature that a
    cluster ignores has an infinite scale and a centre of 0.
    """

    numbers: tuple[int, ...]
    mean: np.ndarray
    scale: np.ndarray
    centre: np.ndarray

    @classmethod
    def at(cls, centroids: np.ndarray) -> "Clusters":
        """Create a model from ``centroids`` with identity scaling."""
        return cls(
            tuple(range(len(centroids))),
            np.zeros_like(centroids),
            np.ones_like(centroids),
            centroids,
        )


@dataclass(frozen=True)
class Iteration:
    """Result of one Lloyd iteration. Points were assigned to ``before``, and ``after`` holds the updated centroids."""

    number: int
    before: Clusters
    after: Clusters
    sizes: list[int]
    inertia: float


def replicate_per_model(points: DataFrame, model_ids: Iterable[int]) -> DataFrame:
    """Replicate each point once per model, adding a ``model_id`` column."""
    return points.withColumn(
        "model_id", explode(lit(list(model_ids)).cast("array<bigint>"))
    )


def add_nearest_cluster(
    points: DataFrame, features: Sequence[str], models: Mapping[int, Clusters]
) -> DataFrame:
    """Add the nearest ``cluster_no`` (lowest on ties) and ``squared_distance``. Both are null if any feature is."""
    # Pass each model's parameters as a single literal so that Spark reuses the compiled code across iterations.
    # Smaller models are padded to the size of the largest by repeating their clusters.
    n_clusters = max((len(model.numbers) for model in models.values()), default=1)
    n_features = len(features)
    map_entries = []
    for model_id, model in models.items():
        cluster_params = np.column_stack(
            [model.numbers, 1 / model.scale, model.mean / model.scale + model.centre]
        )
        flat_params = np.resize(
            cluster_params, n_clusters * cluster_params.shape[1]
        ).tolist()
        map_entries.append(
            f"{model_id}L, array({', '.join(f'{value}D' for value in flat_params)})"
        )
    lookup_sql = f"try_element_at(cast(map({', '.join(map_entries)}) AS map<bigint, array<double>>), model_id)"

    distances = {}
    for offset in range(0, n_clusters * (1 + 2 * n_features), 1 + 2 * n_features):
        squared_diffs = [
            f"pow(`{feature}` * get(_model, {index}) - get(_model, {index + n_features}), 2)"
            for index, feature in enumerate(features, offset + 1)
        ]
        distances[offset] = expr(" + ".join(squared_diffs)).alias(f"_to_{offset}")
    # Compare scalars, since building a struct per cluster would cost more than computing its distance.
    min_distance_sql = (
        f"least({', '.join(f'_to_{offset}' for offset in distances)}, NULL)"
    )
    when_clauses = " ".join(
        f"WHEN _to_{offset} = _least THEN get(_model, {offset})" for offset in distances
    )
    df = points.drop("squared_distance").withColumn("_model", expr(lookup_sql))
    with_distances = df.select("*", *distances.values()).withColumn(
        "_least", expr(min_distance_sql)
    )
    # Use ``inline`` instead of a projection so that predicate pushdown cannot duplicate these expressions.
    nearest = expr(f"inline(array(struct(_least, CASE {when_clauses} END)))").alias(
        "squared_distance", "_number"
    )
    df = with_distances.select("*", nearest).drop(
        "_least", *(f"_to_{offset}" for offset in distances)
    )
    cluster_no = when(col("squared_distance").isNotNull(), col("_number").cast("int"))
    return df.withColumn("cluster_no", cluster_no).drop("_model", "_number")


def run_lloyd(
    points: DataFrame,
    features: Sequence[str],
    models: Mapping[int, Clusters],
    tolerance: float = 1e-4,
    max_iterations: int = MAX_ITERATIONS,
) -> dict[int, Iteration]:
    """Run Lloyd's algorithm on each model until the sum of squared centroid shifts is at most ``tolerance``.

    Returns each model's last iteration. Empty clusters keep their centroids. ``points`` is scanned once per iteration,
    so it should be materialised first; only one row per cluster is collected to the driver.
    """
    active_models, last_iterations = dict(models), {}
    for iteration_no in range(1, max_iterations + 1):
        if not active_models:
            break
        by_cluster = add_nearest_cluster(points, features, active_models).groupBy(
            "model_id", "cluster_no"
        )
        aggregates = by_cluster.agg(
            count("*"), F.sum("squared_distance"), array(*map(avg, features))
        )
        stats_by_model = defaultdict(dict)
        for model_id, cluster_no, *stats in aggregates.collect():
            stats_by_model[model_id][cluster_no] = stats

        for model_id, model in list(active_models.items()):
            last_iterations[model_id] = iteration = _update_centres(
                iteration_no, model, stats_by_model[model_id]
            )
            if np.square(iteration.after.centre - model.centre).sum() <= tolerance:
                del active_models[model_id]
            else:
                active_models[model_id] = iteration.after
    return last_iterations


def fit_clusters(
    points: DataFrame, features: Sequence[str], k_by_model: Mapping[int, int]
) -> dict[int, Iteration]:
    """Fit k-means to each model's standardised points, with the number of clusters given by ``k_by_model``.

    Centroids are initialised from a bounded grid summary, so only the last few iterations scan the points. Models with
    fewer distinct points than clusters are omitted. If ``points`` has no ``model_id`` column, every model uses all
    points and shares one summary.
    """
    features = list(features)

    def init_centroids(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values("cell")
        centroids = k_means(
            cells[features].to_numpy(),
            cells["n_rows"].to_numpy(float),
            k_by_model[key[0]],
            SEED,
            n_starts=3,
        )
        return pd.DataFrame(
            {
                "model_id": key,
                "centres": [None if centroids is None else centroids.tolist()],
            }
        )

    if "model_id" in points.columns:
        cells = summarise_on_fixed_grid(points, ["model_id"], features)
    else:
        cells, points = (
            replicate_per_model(df, k_by_model)
            for df in (summarise_on_fixed_grid(points, [], features), points)
        )
    cells_by_model = repartition_by_keys(cells, "model_id").groupBy("model_id")
    initial_models = {}
    for model_id, centroids in cells_by_model.applyInPandas(
        init_centroids, "model_id bigint, centres array<array<double>>"
    ).collect():
        if centroids is None:
            # The grid is too coarse to separate these points, so initialise from the distinct points instead.
            model_points = points.where(col("model_id") == model_id).select(*features)
            centroids = (
                model_points.distinct()
                .orderBy(*features)
                .limit(k_by_model[model_id])
                .collect()
            )
        if len(centroids) == k_by_model[model_id]:
            initial_models[model_id] = Clusters.at(np.array(centroids))
    return run_lloyd(points, features, initial_models, tolerance=5e-5)


def _update_centres(
    iteration_no: int, model: Clusters, cluster_stats: Mapping[int, Sequence]
) -> Iteration:
    centroids = model.centre.copy()
    sizes = [0] * len(model.numbers)
    inertia = 0.0
    for index, cluster_no in enumerate(model.numbers):
        if cluster_no in cluster_stats:
            sizes[index], cluster_inertia, means = cluster_stats[cluster_no]
            centroids[index] = (means - model.mean[index]) / model.scale[index]
            inertia += cluster_inertia
    return Iteration(
        iteration_no, model, replace(model, centre=centroids), sizes, inertia
    )
