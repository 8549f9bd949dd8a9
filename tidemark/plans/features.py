"""Jobs that build the daily feature table and the datasets derived directly from it."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from tidemark.columns import BAR_KEY, INDICATORS, get_feature_columns
from tidemark.models.scaling import Scaling
from tidemark.operators.features import (
    add_features,
    build_feature_table,
    find_events,
    is_complete_feature_row,
    get_latest_indicators,
)
from tidemark.operators.labels import label_directions
from tidemark.plans import inputs
from tidemark.settings import LABEL_HORIZON
from tidemark.sources.tables import write_table
from tidemark.sources.workspace import resolve_output_folder, persisted

log = logging.getLogger(__name__)


def build_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    horizon: int = LABEL_HORIZON,
) -> DataFrame:
    """Write the ``features`` table, keeping cleaned bars that have all twelve indicators and a forward target."""
    observation = Observation()
    is_complete = is_complete_feature_row()
    features = add_features(inputs.daily_bars(spark, data_dir), horizon=horizon)
    features = features.observe(
        observation,
        count_if(is_complete).alias("kept"),
        count_if(~is_complete).alias("dropped"),
    )
    table = write_table(
        features.filter(is_complete),
        f"{resolve_output_folder(spark, out_dir, 'features')}/features",
    )
    log.info(
        "Kept %s feature rows and dropped %s.",
        observation.get.get("kept"),
        observation.get.get("dropped"),
    )
    return table


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicators for each symbol's latest bar, which live inference needs but ``features`` excludes."""
    latest = get_latest_indicators(inputs.daily_bars(spark, data_dir))
    return latest.select(*BAR_KEY, "close", "n_bars", *INDICATORS, "complete")


def indicator_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find golden crosses, death crosses and overbought or oversold entries, with their forward returns."""
    events = find_events(add_features(inputs.daily_bars(spark, data_dir)))
    return events.select(*BAR_KEY, "event_name", "indicator_value", "target_return")


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the model features and ``target``, excluding prices and future values to prevent data leakage."""
    labelled = label_directions(build_feature_table(inputs.daily_bars(spark, data_dir)))
    feature_columns = get_feature_columns(labelled)
    log.info("Model inputs: %s.", ", ".join(feature_columns))
    return labelled.select(*BAR_KEY, *feature_columns, "target")


def standardize_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``features`` with zero mean and unit variance per symbol, and save the ``scaling`` parameters for reuse."""
    output_dir = resolve_output_folder(spark, out_dir, "standardized")
    with persisted(
        build_feature_table(inputs.daily_bars(spark, data_dir)).select(
            *BAR_KEY, *INDICATORS
        )
    ) as features:
        scaling = Scaling.fit(features, INDICATORS).save(f"{output_dir}/scaling")
        return write_table(scaling.apply(features, prefix=""), f"{output_dir}/features")
