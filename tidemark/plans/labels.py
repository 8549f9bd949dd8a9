"""Jobs that build buy/hold/sell labels and walk-forward folds, and evaluate the research desk's signals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tidemark.columns import BAR_KEY
from tidemark.functions.series import BY_BOOK, BY_SYMBOL
from tidemark.operators.evaluation import class_report, fold_scores
from tidemark.operators.folds import add_period, compute_class_weights, describe_folds
from tidemark.operators.labels import compute_class_balance, label_directions
from tidemark.plans import inputs
from tidemark.settings import DEAD_BAND, LABEL_HORIZON


def ternary_labels(
    spark: SparkSession,
    data_dir: str,
    horizon: int = LABEL_HORIZON,
    dead_band: float = DEAD_BAND,
) -> DataFrame:
    """Label each daily bar buy (1), hold (0) or sell (-1) by its forward return."""
    labelled = label_directions(
        inputs.daily_bars(spark, data_dir), BY_SYMBOL, horizon, dead_band
    )
    return labelled.select(*BAR_KEY, "fwd_return", "target")


def labels_from_returns(
    spark: SparkSession,
    data_dir: str,
    horizon: int = LABEL_HORIZON,
    dead_band: float = DEAD_BAND,
) -> DataFrame:
    """Build buy/hold/sell labels for the funds in the trading books, which report returns but no prices."""
    labelled = label_directions(
        inputs.load_book_entries(spark, data_dir), BY_BOOK, horizon, dead_band
    )
    return labelled.select(*BY_BOOK.row_key, "fwd_return", "target")


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and share of each class per symbol."""
    counts = (
        ternary_labels(spark, data_dir)
        .groupBy("symbol", "target")
        .agg(count("*").alias("n_rows"))
    )
    return counts.withColumn(
        "share", col("n_rows") / F.sum("n_rows").over(BY_SYMBOL.whole)
    )


def label_setting_sweep(
    spark: SparkSession,
    data_dir: str,
    horizons: Sequence[int] = (1, 5, 10, 21),
    thresholds_bp: Sequence[int] = (0, 20, 50, 100),
) -> DataFrame:
    """Compute market-wide class balance for each horizon and dead band pair, to tune labels before training."""
    return compute_class_balance(
        inputs.daily_bars(spark, data_dir), horizons, thresholds_bp
    )


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the five expanding-window train/test splits for each symbol."""
    return describe_folds(add_period(ternary_labels(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute balanced class weights for each walk-forward training set."""
    return compute_class_weights(add_period(ternary_labels(spark, data_dir)))


def signal_accuracy_by_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute desk signal accuracy per test fold, with the mean and standard deviation for each symbol."""
    scores = fold_scores(
        add_period(label_directions(inputs.load_bars_with_signals(spark, data_dir))),
        ["symbol"],
    )
    return scores.select(
        "symbol",
        "fold",
        "n_scored",
        "n_correct",
        "accuracy",
        "mean_accuracy",
        "std_accuracy",
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 of the desk's signals per symbol and class."""
    return class_report(
        label_directions(inputs.load_bars_with_signals(spark, data_dir)), ["symbol"]
    )
