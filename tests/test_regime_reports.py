from tidemark.plans import regimes


def test_detect_regimes_counts_days_without_recomputing_labels(
    spark, short_tables, monkeypatch, capsys
):
    original_count_days = regimes.count_days
    monkeypatch.setattr(
        regimes, "count_days", lambda df: df.explain() or original_count_days(df)
    )
    regimes.detect_regimes(spark, short_tables)
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and "centres" not in plan
