"""Market regime research on Spark: from raw price bars to cost-adjusted strategy performance."""

import sys

from pyspark import cloudpickle

from tidemark.functions.series import BY_BOOK, BY_SYMBOL, Series
from tidemark.settings import Boosting, Forest, Strategy, Study

__all__ = ["BY_BOOK", "BY_SYMBOL", "Boosting", "Forest", "Series", "Strategy", "Study"]

# Pickle the functions that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
