"""Column names shared across pipeline stages, and schema validation helpers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

BAR_KEY = ("symbol", "ts")
BAR_VALUES = ("open", "high", "low", "close", "volume")
RAW_BAR_VALUES = ("open", "high", "low", "close", "adj_close", "volume")
# Price columns other than the close. No indicator uses them.
NON_CLOSE_PRICES = ("open", "high", "low")

# The twelve technical indicators, in model feature index order.
INDICATORS = (
    "return_1d",
    "return_5d",
    "return_21d",
    "vol_21d",
    "vol_63d",
    "vol_ratio",
    "rsi_14",
    "roc_10",
    "macd_hist",
    "sma_ratio_50_200",
    "price_to_sma50",
    "volume_zscore",
)
# Default features for regime clustering and the direction model.
REGIME_FEATURES = ("return_1d", "vol_21d", "rsi_14", "macd_hist")
MODEL_INPUTS = (*INDICATORS, "regime")

# Columns computed from future bars. Never use them as features, as that would introduce lookahead bias.
LOOKAHEAD_COLUMNS = (
    "target_return",
    "target_label",
    "fwd_return",
    "target",
    "label_end",
)

# Regime names, in ascending order of mean return.
BEAR, SIDEWAYS, BULL = REGIME_NAMES = ("Bear", "Sideways", "Bull")
# Direction classes and their names.
CLASS_NAMES = {-1: "sell", 0: "hold", 1: "buy"}


def require_columns(
    df: DataFrame, required: Iterable[str], description: str = "The input"
) -> None:
    """Raise ``ValueError`` if ``df`` is missing any of the ``required`` columns."""
    available = df.columns
    missing = [name for name in required if name not in available]
    if missing:
        raise ValueError(
            f"{description} lacks the columns {missing}; it has {available}."
        )


def present_columns(df: DataFrame, candidates: Sequence[str]) -> list[str]:
    """Return the ``candidates`` present in ``df``, in the given order. Raise ``ValueError`` if there are none."""
    available = df.columns
    present = [name for name in candidates if name in available]
    if not present:
        raise ValueError(
            f"The input has none of the columns {list(candidates)}; it has {available}."
        )
    return present


def resolve_columns(
    df: DataFrame, requested: Sequence[str] | None, defaults: Sequence[str]
) -> list[str]:
    """Return the ``requested`` columns, which must all exist. If ``None``, use the ``defaults`` present in ``df``."""
    require_columns(df, requested or ())
    return present_columns(df, defaults if requested is None else requested)


def get_feature_columns(df: DataFrame, keys: Sequence[str] = BAR_KEY) -> list[str]:
    """Return the columns usable as model features: all except keys, raw bar values and lookahead columns."""
    excluded = {*keys, *RAW_BAR_VALUES, *LOOKAHEAD_COLUMNS}
    return [name for name in df.columns if name not in excluded]
