"""Default values and configuration classes for a study."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column

# Default date range for a study; the end date is exclusive.
DEFAULT_START = date(2015, 1, 1)
DEFAULT_END = date(2024, 1, 1)

# The label horizon is in bars. Forward returns within the dead band are labelled "hold".
LABEL_HORIZON = 5
DEAD_BAND = 0.002

N_REGIMES = 3
N_FOLDS = 5
SEED = 42

# Assumptions used to compute performance metrics.
PERIODS_PER_YEAR = 252
RISK_FREE_RATE = 0.04
STARTING_CAPITAL = 10_000.0

# Fraction of capital allocated in each regime.
DEFAULT_ALLOCATION = {"Bull": 1.0, "Sideways": 0.5, "Bear": 0.0}


@dataclass(frozen=True)
class Strategy:
    """Settings for converting signals into positions. Pass a Column to vary a setting by series."""

    allocation: Mapping[str, float] | Column = field(
        default_factory=DEFAULT_ALLOCATION.copy
    )
    allow_short: bool | Column = False
    confirmation_bars: int | Column = 2
    bear_exit: bool | Column = True
    cost_per_trade: float | Column = 0.001


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for a random forest with inverse-frequency class weights.

    Candidate splits come from ``n_bins`` quantile bins per feature. ``max_pooled_rows`` caps the labelled rows used to
    train a market-wide model (about 300 per leaf by default); None disables the cap. All rows are scored
    regardless of the cap, and per-series models always train on all of their rows.
    """

    n_trees: int = 200
    max_depth: int = 6
    min_leaf_rows: int = 10
    seed: int = SEED
    n_bins: int = 32
    max_pooled_rows: int | None = 20_000


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient boosting with log loss. Each stage adds one tree per class. See also ``Forest``."""

    n_stages: int = 200
    max_depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.8
    input_share: float = 0.8
    seed: int = SEED
    n_bins: int = 32
    max_pooled_rows: int | None = 5_000


Learner = Forest | Boosting

# Model types selectable by name.
LEARNERS: dict[str, Learner] = {"rf": Forest(), "xgb": Boosting()}


@dataclass(frozen=True)
class Study:
    """Data scope, model and strategy settings for an end-to-end study.

    None disables a symbol or date filter, and selects the defaults for ``regime_features`` and ``model_inputs``.
    """

    symbols: tuple[str, ...] | None = None
    start: date | None = DEFAULT_START
    end: date | None = DEFAULT_END
    n_regimes: int = N_REGIMES
    horizon: int = LABEL_HORIZON
    dead_band: float = DEAD_BAND
    learner: Learner = field(default_factory=Forest)
    strategy: Strategy = field(default_factory=Strategy)
    regime_features: tuple[str, ...] | None = None
    model_inputs: tuple[str, ...] | None = None


FULL_HISTORY = Study(start=None, end=None)
