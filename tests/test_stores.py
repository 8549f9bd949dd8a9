from contextlib import contextmanager

import pandas as pd
import pytest
from tidemark.sources.folders import Journal
from tidemark.sources.tables import read_table


@contextmanager
def stopped_before_commit(number: int):
    """Interrupt the wrapped job's ``number``-th update after its files are written but before it is committed."""
    original_append, calls = Journal.append, []

    def failing_append(journal: Journal, entry: dict) -> None:
        calls.append(entry)
        if len(calls) == number:
            raise InterruptedError
        original_append(journal, entry)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Journal, "append", failing_append)
        yield


def test_reopened_journal_returns_latest_entry(spark, tmp_path):
    for number in range(20):
        Journal(spark, str(tmp_path)).append({"number": number})
        assert Journal(spark, str(tmp_path)).latest == {"number": number}
