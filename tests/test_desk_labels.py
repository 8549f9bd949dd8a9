from pyspark.sql.functions import col

from tests.support import assert_same_rows
from tidemark.columns import BAR_KEY, REGIME_NAMES
from tidemark.plans import inputs


def test_joins_latest_labels_to_bars_without_sorting(spark, odd_tables, capsys):
    df = inputs.load_features_with_regimes(spark, odd_tables, for_models=True)
    df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("SortAggregate", "SortMergeJoin", "var_pop")
    )

    labels = inputs.load_desk_signals(spark, odd_tables).filter(
        col("regime_label").isin(*REGIME_NAMES)
    )
    expected = (
        inputs.load_model_features(spark, odd_tables)
        .join(labels, list(BAR_KEY))
        .select(*df.columns)
        .toArrow()
    )
    assert len(expected)
    assert_same_rows(df.dropna(subset="regime_label"), expected, tolerance=0)
