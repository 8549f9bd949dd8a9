"""Per-series feature standardisation, with parameters that can be saved and applied to new data."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    expr,
    map_from_entries,
    struct,
    try_element_at,
    zeroifnull,
)

from tidemark.sources.tables import write_table
from tidemark.sources.workspace import new_intermediate_path


@dataclass(frozen=True)
class Scaling:
    """Scaling parameters with one row per series: key columns, ``n_rows``, then the ``mean`` and ``scale`` structs.

    The table grows with the number of series, so it is kept as a DataFrame and applied with a regular join.
    """

    table: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        keys: Sequence[str] = ("symbol",),
        passthrough: Collection[str] = (),
    ) -> "Scaling":
        """Compute each feature's mean and population standard deviation per series.

        Constant features get a scale of 1. Features in ``passthrough`` are left unscaled.
        """
        mean_exprs, scale_exprs = [], []
        for name in features:
            is_constant = f"min(`{name}`) = max(`{name}`)"
            mean = (
                "0D"
                if name in passthrough
                else f"if({is_constant}, min(`{name}`), avg(`{name}`))"
            )
            scale = (
                "1D"
                if name in passthrough
                else f"if({is_constant}, 1D, stddev_pop(`{name}`))"
            )
            mean_exprs.append(f"{mean} AS `{name}`")
            scale_exprs.append(f"{scale} AS `{name}`")
        stats_df = df.groupBy(*keys).agg(
            count("*").alias("n_rows"),
            expr(f"struct({', '.join(mean_exprs)})").alias("mean"),
            expr(f"struct({', '.join(scale_exprs)})").alias("scale"),
        )
        return cls(stats_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        return cls(spark.read.parquet(path))

    def save(self, path: str | None = None) -> "Scaling":
        """Write the table to ``path`` (an intermediate path by default) and return a scaling backed by it."""
        return Scaling(
            write_table(
                self.table,
                path or new_intermediate_path(self.table.sparkSession, "scaling"),
            )
        )

    @property
    def keys(self) -> list[str]:
        columns = self.table.columns
        return columns[: columns.index("n_rows")]

    @property
    def features(self) -> list[str]:
        return self.table.schema["mean"].dataType.names

    def apply(self, df: DataFrame, prefix: str = "z_") -> DataFrame:
        """Add a standardised ``<prefix><feature>`` column per feature, null for series that were not fitted."""
        scaled_exprs = {
            f"{prefix}{name}": expr(
                f"try_divide(`{name}` - mean.`{name}`, scale.`{name}`)"
            )
            for name in self.features
        }
        return self._joined(df).withColumns(scaled_exprs).drop("mean", "scale")

    def _joined(self, df: DataFrame) -> DataFrame:
        stats_df = self.table.drop("n_rows")
        join_keys = [key for key in self.keys if key != "fold"]
        if not join_keys or join_keys == self.keys:
            return df.join(stats_df, self.keys, "left")
        # Collect each series' few folds into a map: joining on fold too would reshuffle data partitioned by series.
        stats_struct = struct(*stats_df.drop(*self.keys).columns)
        stats_by_fold = map_from_entries(
            collect_list(struct("fold", stats_struct))
        ).alias("_fitted")
        joined_df = df.join(
            stats_df.dropna(subset="fold").groupBy(*join_keys).agg(stats_by_fold),
            join_keys,
            "left",
        )
        joined_df = joined_df.withColumn("_fitted", try_element_at("_fitted", "fold"))
        return joined_df.select(*self.keys, *df.drop(*self.keys).columns, "_fitted.*")

    def only(self, features: Sequence[str]) -> "Scaling":
        """Return a scaling restricted to ``features``."""
        structs = {
            stat: struct(*(f"{stat}.`{name}`" for name in features))
            for stat in ("mean", "scale")
        }
        return Scaling(self.table.withColumns(structs))

    def with_peer_fallback(
        self, required_df: DataFrame, peers: Sequence[str]
    ) -> "Scaling":
        """Extend the scaling to the series in ``required_df``, imputing unfitted ones with their peers' average.

        Peers are series with the same values in the ``peers`` key columns. The average is weighted by row count.
        """
        peer_aggs, coalesced_stats = [], []
        for stat in ("mean", "scale"):
            averages = ", ".join(
                f"sum({stat}.`{name}` * n_rows) / sum(n_rows) AS `{name}`"
                for name in self.features
            )
            peer_aggs.append(expr(f"struct({averages})").alias(f"peer_{stat}"))
            coalesced_stats.append(coalesce(stat, f"peer_{stat}").alias(stat))
        all_series_df = self.table.join(
            required_df.select(*self.keys).distinct(), self.keys, "full"
        )
        joined_df = all_series_df.join(
            self.table.groupBy(*peers).agg(*peer_aggs), list(peers)
        )
        return Scaling(
            joined_df.select(
                *self.keys, zeroifnull("n_rows").alias("n_rows"), *coalesced_stats
            )
        )


def scaled_names(features: Sequence[str]) -> list[str]:
    """Return the column names that ``Scaling.apply`` adds with the default prefix."""
    return [f"z_{name}" for name in features]
