"""Mean silhouette scores for measuring cluster separation, using Euclidean (not squared Euclidean) distance."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tidemark.kernels.geometry import mean_and_scale, mean_silhouette, silhouettes
from tidemark.operators.grid import summarise_on_adaptive_grid
from tidemark.session import repartition_by_keys


def compute_exact_silhouette(
    points: DataFrame, keys: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Compute ``n_rows``, ``n_regimes`` and ``silhouette`` per daily series. The score is null for a single label.

    Features are standardised over each series' labelled points. The cost is quadratic in the series length, which is
    bounded by the calendar; pairwise distances are summed within the series' task and never materialised as rows.
    """
    keys, features = list(keys), list(features)

    def score_series(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        codes, unique_labels = pd.factorize(pdf[label])
        values = pdf[features].to_numpy(float)
        mean, scale = mean_and_scale(values)
        return pd.DataFrame(
            [
                (
                    *key,
                    len(values),
                    len(unique_labels),
                    mean_silhouette((values - mean) / scale, codes),
                )
            ]
        )

    schema = f"{points.select(*keys).schema.toDDL()}, n_rows bigint, n_regimes int, silhouette double"
    labelled_df = points.select(*keys, label, *features).dropna(
        subset=[label, *features]
    )
    return (
        repartition_by_keys(labelled_df, *keys)
        .groupBy(*keys)
        .applyInPandas(score_series, schema)
    )


def estimate_silhouette(
    points: DataFrame, keys: Sequence[str], features: Sequence[str], label: str
) -> DataFrame:
    """Compute the exact ``n_rows`` and approximate mean ``silhouette`` per group and label of standardised points.

    Assumes few distinct labels. Each label's points are binned into a grid, and cells are compared instead of points,
    with the work split across all cores. There is no sampling, so rare outliers are weighted correctly; the error
    stays within a few thousandths.
    """
    keys, features, n_partitions = (
        list(keys),
        list(features),
        points.sparkSession.sparkContext.defaultParallelism,
    )

    def score_cells(key: tuple, cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values([label, "cell"])
        assigned_indices = np.arange(key[-1], len(cells), n_partitions)
        centres = cells[features].to_numpy(np.float32)
        weights = cells["n_rows"].to_numpy(np.float64)
        n_varying_dims = max(np.count_nonzero(np.ptp(centres, axis=0)), 1)
        # Variance along the line between two cells averages out; only the orthogonal component adds to the distance.
        orthogonal_variance = cells["variance"].to_numpy(np.float32) * np.float32(
            1 - 1 / n_varying_dims
        )
        scores = silhouettes(
            centres,
            cells[label].to_numpy(),
            weights,
            orthogonal_variance,
            assigned_indices,
        )
        return cells.iloc[assigned_indices][[*keys, label, "n_rows"]].assign(
            score=scores
        )

    grid_df = summarise_on_adaptive_grid(points, [*keys, label], features)
    schema = f"{grid_df.select(*keys, label, 'n_rows').schema.toDDL()}, score double"
    replicated_df = grid_df.withColumn(
        "part", explode(sequence(lit(0), lit(n_partitions - 1)))
    )
    scored_df = (
        repartition_by_keys(replicated_df, *keys, "part")
        .groupBy(*keys, "part")
        .applyInPandas(score_cells, schema)
    )
    by_label = scored_df.groupBy(*keys, label)
    return by_label.agg(
        F.sum("n_rows").alias("n_rows"), weighted_score("score").alias("silhouette")
    )


def weighted_score(score_col: str, window: WindowSpec | None = None) -> Column:
    """Average ``score_col`` weighted by ``n_rows`` over the group or window, rounding the estimate to five decimals."""
    total = F.sum(col(score_col) * col("n_rows"))
    n_rows = F.sum("n_rows")
    return F.round(
        total.over(window) / n_rows.over(window) if window else total / n_rows, 5
    )
