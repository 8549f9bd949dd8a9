"""Market regime clustering, with clusters ranked from the lowest mean return (Bear) to the highest (Bull)."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_min,
    array_position,
    array_size,
    avg,
    col,
    expr,
    lit,
    row_number,
    when,
)

from tidemark.columns import BEAR, BULL, REGIME_FEATURES, SIDEWAYS, resolve_columns
from tidemark.functions.scalars import all_finite
from tidemark.functions.series import BY_SYMBOL, Series
from tidemark.kernels.geometry import (
    k_means,
    mean_and_scale,
    mean_silhouette,
    squared_distances,
)
from tidemark.models.clustering import add_nearest_cluster, fit_clusters
from tidemark.models.scaling import Scaling, scaled_names
from tidemark.session import repartition_by_keys
from tidemark.settings import N_REGIMES, SEED
from tidemark.sources.tables import write_table
from tidemark.sources.workspace import (
    dropping_intermediates,
    new_intermediate_path,
    materialize,
)

# Fallback regime passed to direction models for series that could not be clustered.
NEUTRAL_REGIME = {"regime": 1, "regime_label": SIDEWAYS}


@dataclass(frozen=True)
class RegimeModel:
    """A ``Scaling`` table with an extra ``centres`` column holding each series' centroids, ordered by regime.

    The ranking is stored in the model, so scoring a small batch of new data cannot relabel the regimes. ``centres``
    is empty for series with too few distinct points to cluster.
    """

    table: DataFrame

    @classmethod
    def fit_each(
        cls,
        df: DataFrame,
        series: Series = BY_SYMBOL,
        features: Sequence[str] | None = None,
        n_regimes: int = N_REGIMES,
        with_silhouette: bool = False,
    ) -> "RegimeModel":
        """Fit a separate k-means model for each daily series in a single shuffle.

        ``features`` defaults to the ``REGIME_FEATURES`` present in ``df``. ``with_silhouette`` also computes each
        model's silhouette score in the same pass; see ``silhouettes``.
        """
        features = resolve_columns(df, features, REGIME_FEATURES)
        ranking_index = features.index(_ranking_feature(features))
        order_col = series.order
        feature_struct = pa.struct([(name, pa.float64()) for name in features])
        arrow_types = {
            "n_rows": pa.int64(),
            "mean": feature_struct,
            "scale": feature_struct,
        }
        arrow_types |= {
            "centres": pa.list_(pa.list_(pa.float64())),
            "silhouette": pa.float64(),
        }

        def fit_series(group: pa.Table) -> pa.Table:
            group = group.sort_by(order_col)
            values = np.array([group[name].to_numpy() for name in features], float).T
            mean, scale = mean_and_scale(values)
            points = (values - mean) / scale
            ranked_centres = []
            silhouette = None
            if (
                centres := k_means(points, np.ones(len(points)), n_regimes, SEED)
            ) is not None:
                # Centroids are cluster means and scaling preserves order, so this ranks by the unscaled mean.
                ranked_centres = centres[
                    centres[:, ranking_index].argsort(kind="stable")
                ].tolist()
                if with_silhouette:
                    silhouette = mean_silhouette(
                        points, squared_distances(centres, points).argmin(axis=0)
                    )
            scaling = dict(zip(features, mean)), dict(zip(features, scale))
            fields = zip(
                arrow_types.items(), (len(values), *scaling, ranked_centres, silhouette)
            )
            columns = {
                name: pa.array([value], dtype, from_pandas=True)
                for (name, dtype), value in fields
            }
            return pa.table(
                {key: group[key].take([0]) for key in series.keys} | columns
            )

        feature_ddl = f"struct<{', '.join(f'`{name}`: double' for name in features)}>"
        schema = (
            f"{df.select(*series.keys).schema.toDDL()}, n_rows bigint, mean {feature_ddl}, scale {feature_ddl}, "
            "centres array<array<double>>, silhouette double"
        )
        points_df = df.where(all_finite(*features)).select(*series.row_key, *features)
        return cls(
            repartition_by_keys(points_df, *series.keys)
            .groupBy(*series.keys)
            .applyInArrow(fit_series, schema)
        )

    @classmethod
    @dropping_intermediates()
    def fit_pooled(
        cls,
        df: DataFrame,
        scaling: Scaling,
        n_regimes: int = N_REGIMES,
        pool_col: str | None = None,
    ) -> "RegimeModel":
        """Fit one model on all series, each standardised by ``scaling``, so regimes are comparable across series.

        If ``pool_col`` is set, fit a separate model for each of its values. It must be a low-cardinality integer
        key of ``scaling``, such as the fold.
        """
        scaled_cols = scaled_names(scaling.features)
        ranking_col = _ranking_feature(scaling.features)
        model_id = (col(pool_col) if pool_col else lit(0)).cast("bigint")
        points_df = (
            scaling.apply(df)
            .where(all_finite(*scaled_cols))
            .select(model_id.alias("model_id"), ranking_col, *scaled_cols)
        )
        points_df = materialize(points_df, "points")
        pool_ids = (
            [
                pool_id
                for (pool_id,) in points_df.select("model_id").distinct().collect()
            ]
            if pool_col
            else [0]
        )
        fit_results = fit_clusters(
            points_df, scaled_cols, dict.fromkeys(pool_ids, n_regimes)
        )

        models = {
            pool_id: iteration.before for pool_id, iteration in fit_results.items()
        }
        ranking = (
            rank_clusters(
                add_nearest_cluster(points_df, scaled_cols, models), ranking_col
            )
            .orderBy("regime")
            .collect()
        )
        centres = lit([]).cast("array<array<double>>")
        for pool_id, model in models.items():
            cluster_order = [
                row.cluster_no for row in ranking if row.model_id == pool_id
            ]
            centres = when(
                model_id == pool_id, lit(model.centre[cluster_order].tolist())
            ).otherwise(centres)
        return cls(scaling.table.withColumn("centres", centres))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RegimeModel":
        return cls(spark.read.parquet(path))

    def save(self, path: str | None = None) -> "RegimeModel":
        """Write the model to ``path`` (an intermediate path by default) and return a model backed by that table."""
        return RegimeModel(
            write_table(
                self.table,
                path or new_intermediate_path(self.table.sparkSession, "regimes"),
            )
        )

    @property
    def scaling(self) -> Scaling:
        return Scaling(self.table.drop("centres", "silhouette"))

    def silhouettes(self) -> DataFrame:
        """Return ``n_rows``, ``n_regimes`` and the exact ``silhouette`` score for each clustered series.

        The model must have been fitted with ``with_silhouette=True``.
        """
        n_regimes = array_size("centres").alias("n_regimes")
        return self.table.select(
            *self.scaling.keys, "n_rows", n_regimes, "silhouette"
        ).where("n_regimes > 0")

    def assign(self, df: DataFrame, neutral_if_unclustered: bool = False) -> DataFrame:
        """Add the nearest centroid's ``regime`` and ``regime_label``, or null for incomplete rows and unseen series.

        All regimes between the lowest and the highest are labelled Sideways. With ``neutral_if_unclustered``,
        series that could not be clustered are also labelled Sideways.
        """
        scaling = Scaling(self.table.drop("silhouette"))
        scaled_cols = [f"_{name}" for name in scaling.features]
        diffs = [
            f"(`{name}` - centre[{index}])" for index, name in enumerate(scaled_cols)
        ]
        distances = expr(
            f"transform(centres, centre -> {' + '.join(f'{diff} * {diff}' for diff in diffs)})"
        )

        n_regimes = array_size("centres")
        regime = (array_position("_distances", array_min("_distances")) - 1).cast("int")
        if neutral_if_unclustered:
            regime = when(n_regimes == 0, NEUTRAL_REGIME["regime"]).otherwise(regime)
        rank = col("regime")
        label = (
            when(rank == 0, BEAR)
            .when(rank == n_regimes - 1, BULL)
            .when(rank.isNotNull(), SIDEWAYS)
        )
        return (
            scaling.apply(df, prefix="_")
            .withColumn("_distances", distances)
            .withColumn("regime", when(all_finite(*scaled_cols), regime))
            .withColumn("regime_label", label)
            .drop("centres", "_distances", *scaled_cols)
        )


def rank_clusters(assigned_df: DataFrame, returns_col: str = "return_1d") -> DataFrame:
    """Rank each model's non-empty clusters by ascending mean return, with the zero-based rank as ``regime``."""
    means_df = (
        assigned_df.groupBy("model_id", "cluster_no")
        .agg(avg(returns_col).alias("_mean"))
        .dropna(subset="cluster_no")
    )
    rank = row_number().over(
        Window.partitionBy("model_id").orderBy("_mean", "cluster_no")
    )
    return means_df.select("model_id", "cluster_no", (rank - 1).alias("regime"))


def _ranking_feature(features: Sequence[str]) -> str:
    return "returns" if "returns" in features else features[0]
