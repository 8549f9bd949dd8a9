"""Summary statistics and quality metrics for the research desk's regime labels."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidemark.columns import BAR_KEY, REGIME_FEATURES
from tidemark.functions.series import BY_SYMBOL
from tidemark.models.regimes import RegimeModel
from tidemark.operators import indicators, regime_labels
from tidemark.operators.silhouette import compute_exact_silhouette
from tidemark.plans import inputs
from tidemark.sources.workspace import materialize


def regime_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days per symbol and regime label."""
    return regime_labels.count_days(inputs.load_desk_signals(spark, data_dir))


def regime_return_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and volatility of same-day returns per symbol and regime label."""
    daily_returns = indicators.add(
        inputs.load_bars_with_signals(spark, data_dir),
        BY_SYMBOL,
        indicators.DAILY_RETURN,
    )
    return regime_labels.return_stats(daily_returns)


def regime_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse consecutive days with the same label into date ranges, e.g. for shading a price chart."""
    return regime_labels.segments(inputs.load_desk_signals(spark, data_dir))


def regime_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-to-day regime transition frequencies per symbol, including self-transitions."""
    return regime_labels.compute_transitions(inputs.load_desk_signals(spark, data_dir))


def smooth_regimes(spark: SparkSession, data_dir: str, min_days: int = 5) -> DataFrame:
    """Smooth regime labels by accepting a label only after it has persisted for ``min_days``."""
    return regime_labels.add_stable_label(
        inputs.load_desk_signals(spark, data_dir), min_days=min_days
    ).drop("signal")


def regime_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate desk labels against detected regimes, with day counts and shares within each desk label."""
    features = inputs.load_features_with_regimes(spark, data_dir).withColumnRenamed(
        "regime_label", "desk_label"
    )
    features = materialize(
        features.select(*BAR_KEY, *REGIME_FEATURES, "desk_label"), "features"
    )
    labelled = (
        RegimeModel.fit_each(features)
        .assign(features)
        .dropna(subset=["desk_label", "regime_label"])
    )
    counts = labelled.groupBy(
        "desk_label", col("regime_label").alias("detected_label")
    ).agg(count("*").alias("n_days"))
    return counts.withColumn(
        "share", col("n_days") / F.sum("n_days").over(Window.partitionBy("desk_label"))
    )


def regime_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact silhouette scores for the desk's labels per symbol, using the regime features."""
    return compute_exact_silhouette(
        inputs.load_features_with_regimes(spark, data_dir),
        ["symbol"],
        REGIME_FEATURES,
        "regime_label",
    )
