"""Grid binning that summarises any number of points by non-empty cell, with wider bins towards the tails."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    avg,
    broadcast,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    percentile,
    pmod,
    var_pop,
    when,
    xxhash64,
    zeroifnull,
)

from tidemark.sources.workspace import materialize

MAX_CELLS = 28**4
# Half-width of a ``MAX_CELLS`` grid in asinh units (about 27 standard deviations). Bins are uniform in those units.
_EXTENT = 4.0
_MAX_BINS_PER_AXIS = 1024
# Approximate sample size per group for choosing the bin edges. All points are then aggregated into those bins.
_QUARTILE_POINTS = 4000


def summarise_on_fixed_grid(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Bin standardised points into at most ``MAX_CELLS`` rows per group.

    Each row has ``cell``, ``n_rows``, the feature means and ``variance``.
    """
    n_bins = min(int(MAX_CELLS ** (1 / len(features)) + 1e-9), _MAX_BINS_PER_AXIS)
    bin_exprs = [
        f"floor((asinh(`{name}`) + {_EXTENT}D) * {n_bins / (2 * _EXTENT)}D)"
        for name in features
    ]
    cell_id = " + ".join(
        f"greatest(0, least({n_bins - 1}, {bin_expr})) * {n_bins**index}"
        for index, bin_expr in enumerate(bin_exprs)
    )
    return _aggregate_by_cell(df, keys, features, expr(cell_id))


def summarise_on_adaptive_grid(
    df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Bin points like ``summarise_on_fixed_grid``, deriving each group's grid from its medians and quartiles.

    This stops an outlier from compressing the other points into a few cells. The grid is unbounded, so an outlier is
    not clipped into their cells either; the bin count per axis grows logarithmically with the range. Intended for a
    small number of groups. Scans ``df`` three times.
    """
    keys = list(keys)
    # Hash in single precision so that floating-point noise does not change which points are sampled.
    hash_bucket = pmod(
        xxhash64(*(col(name).cast("float") for name in features)), col("count")
    )
    n_varying = sum((F.max(name) > F.min(name)).cast("int") for name in features)
    groups_df = materialize(
        df.groupBy(*keys).agg(count("*").alias("count"), n_varying.alias("_n_axes")),
        "groups",
    )
    # Percentile aggregates do not support whole-stage codegen, so compute them on a sample only.
    sample_df = df.join(broadcast(groups_df), keys).filter(
        hash_bucket < _QUARTILE_POINTS
    )
    quartiles = array(
        *(percentile(name, [0.25, 0.5, 0.75]) for name in features)
    ).alias("_quartiles")
    grids_df = groups_df.drop("count").join(
        sample_df.groupBy(*keys).agg(quartiles), keys, "left"
    )

    n_bins = least(
        F.pow(lit(MAX_CELLS), 1 / greatest("_n_axes", lit(1))), lit(_MAX_BINS_PER_AXIS)
    )
    bin_exprs = []
    for index, name in enumerate(features):
        q1, median, q3 = (
            zeroifnull(col("_quartiles")[index][quartile]) for quartile in range(3)
        )
        iqr = when(q3 > q1, q3 - q1).otherwise(0.01)
        bin_exprs.append(
            floor(asinh((col(name) - median) / iqr) * n_bins / (2 * _EXTENT) + 0.5)
        )
    return _aggregate_by_cell(
        df.join(broadcast(grids_df), keys), keys, features, xxhash64(*bin_exprs)
    )


def _aggregate_by_cell(
    df: DataFrame, keys: Sequence[str], features: Sequence[str], cell_id: Column
) -> DataFrame:
    return df.groupBy(*keys, cell_id.alias("cell")).agg(
        count("*").alias("n_rows"),
        *(avg(name).alias(name) for name in features),
        sum(var_pop(name) for name in features).alias("variance"),
    )
