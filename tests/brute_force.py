"""Brute-force reference implementations used to verify the Spark jobs."""

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view

from tidemark.columns import RAW_BAR_VALUES, REGIME_FEATURES


def rolling_apply(values: pd.Series, span: int, agg_func) -> pd.Series:
    padded = np.concatenate([np.full(span - 1, np.nan), values.to_numpy(float)])
    return pd.Series(agg_func(sliding_window_view(padded, span)), values.index)


def deviation(windows: np.ndarray) -> np.ndarray:
    return (windows - windows[:, :1]).std(axis=1, ddof=1)


def mean(windows: np.ndarray) -> np.ndarray:
    return windows.mean(axis=1)


def compute_oscillators(
    close: pd.Series, period: int = 14, spans: tuple[int, int, int] = (12, 26, 9)
) -> pd.DataFrame:
    gain, loss = (
        deltas.clip(lower=0)
        .ewm(alpha=1 / period, min_periods=period, adjust=False)
        .mean()
        for deltas in (close.diff(), -close.diff())
    )
    macd_line = (
        close.ewm(span=spans[0], adjust=False).mean()
        - close.ewm(span=spans[1], adjust=False).mean()
    )
    histogram = macd_line - macd_line.ewm(span=spans[2], adjust=False).mean()
    return pd.DataFrame(
        {
            f"rsi_{period}": 100 * gain / (gain + loss),
            "macd_line": macd_line,
            "macd_hist": histogram,
        }
    )


def indicators(bars: pd.DataFrame) -> pd.DataFrame:
    """Add the twelve indicators to one symbol's bars, which must be sorted by time."""
    close, volume = bars["close"], bars["volume"]
    ratios = {
        span: close / close.shift(span).replace(0, np.nan) for span in (1, 5, 10, 21)
    }
    df = bars.assign(
        **{
            f"return_{span}d": np.log(ratios[span].where(ratios[span] > 0))
            for span in (1, 5, 21)
        }
    )
    df = df.assign(
        **{
            f"vol_{span}d": rolling_apply(df["return_1d"], span, deviation) * 252**0.5
            for span in (21, 63)
        }
    )
    df = df.join(compute_oscillators(close)).assign(
        vol_ratio=df["vol_21d"] / df["vol_63d"],
        roc_10=100 * (ratios[10] - 1),
        sma_ratio_50_200=rolling_apply(close, 50, mean)
        / rolling_apply(close, 200, mean),
        price_to_sma50=close / rolling_apply(close, 50, mean),
        volume_zscore=(volume - rolling_apply(volume, 21, mean))
        / rolling_apply(volume, 21, deviation),
    )
    return df.replace([np.inf, -np.inf], np.nan)


def expected_streaming_indicators(data_dir: str) -> pd.DataFrame:
    """Compute indicators for completed daily bars in arrival order, skipping late and duplicate bars per symbol."""
    df = pd.read_parquet(f"{data_dir}/daily_bars.parquet").sort_values(
        ["fetched_at", "ts"]
    )
    is_complete = df["fetched_at"] >= pd.to_datetime(df["ts"]) + pd.Timedelta(hours=16)
    bars_by_symbol = {}
    for bar in df[
        is_complete & np.isfinite(df[list(RAW_BAR_VALUES)]).all(axis=1)
    ].itertuples():
        series = bars_by_symbol.setdefault(bar.symbol, [])
        if bar.close != 0 and (not series or bar.ts > series[-1].ts):
            clipped_close = (
                bar.high
                if bar.close > bar.high
                else bar.low if bar.close < bar.low else None
            )
            series.append(
                bar._replace(
                    close=(
                        bar.adj_close
                        if clipped_close is None
                        else clipped_close * (bar.adj_close / bar.close)
                    )
                )
            )
    return pd.concat(
        [
            indicators(pd.DataFrame(series))
            for series in bars_by_symbol.values()
            if series
        ],
        ignore_index=True,
    )


def standardize(points: np.ndarray) -> np.ndarray:
    std = (points - points[0]).std(axis=0)
    return np.divide(
        points - points.mean(axis=0), std, out=np.zeros_like(points), where=std > 0
    )


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    clusters = {label: points[labels == label] for label in set(labels)}
    scores = []
    for point, point_label in zip(points, labels):
        distance_sums = {
            label: np.linalg.norm(cluster - point, axis=1).sum()
            for label, cluster in clusters.items()
        }
        intra_dist = distance_sums.pop(point_label) / max(
            len(clusters[point_label]) - 1, 1
        )
        inter_dist = min(
            total / len(clusters[label]) for label, total in distance_sums.items()
        )
        scores.append(
            (inter_dist - intra_dist) / max(intra_dist, inter_dist)
            if len(clusters[point_label]) > 1 and intra_dist + inter_dist
            else 0.0
        )
    return np.array(scores)


def assign_clusters(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def read_stored_models(data_dir: str) -> dict[int, pd.DataFrame]:
    df = pd.read_parquet(f"{data_dir}/regime_models.parquet")
    is_finite = np.isfinite(df[["feature_mean", "feature_scale", "centre"]]).all(axis=1)
    df = df[is_finite & df["feature"].isin(REGIME_FEATURES)].replace(
        {"feature_scale": {0.0: 1.0}}
    )
    return dict(list(df.groupby("model_id")))


def assign_stored_clusters(model: pd.DataFrame, bars: pd.DataFrame) -> pd.Series:
    def squared_distance(row):
        return (
            (bars[row.feature] - row.feature_mean) / row.feature_scale - row.centre
        ) ** 2

    distances = {
        cluster_no: sum(map(squared_distance, rows.itertuples()))
        for cluster_no, rows in model.groupby("cluster_no")
    }
    return pd.DataFrame(distances).idxmin(axis=1)


def run_backtest(
    daily_df: pd.DataFrame,
    allocation: dict,
    allow_short: bool,
    confirmation_bars: int,
    bear_exit: bool,
    cost_rate: float,
) -> pd.DataFrame:
    """Compute positions and strategy returns day by day for one series of signals, regime labels and returns."""
    signals = []
    rows = []
    prev_position = None
    pending_cost = 0.0
    for day in daily_df.sort_values("ts").itertuples():
        signals.append(
            day.signal if pd.notna(day.signal) else signals[-1] if signals else None
        )
        recent = signals[-max(confirmation_bars, 1) :]
        confirmed = (
            (recent[0] or 0)
            if len(recent) >= confirmation_bars and len(set(recent)) == 1
            else 0
        )
        position = confirmed * allocation.get(day.regime_label, 0.0)
        if (position < 0 and not allow_short) or (
            bear_exit and day.regime_label == "Bear"
        ):
            position = 0.0
        rows.append(
            (
                day.ts,
                position,
                (
                    0.0
                    if prev_position is None
                    else prev_position * day.return_1d - pending_cost
                ),
            )
        )
        prev_position, pending_cost = position, (
            0.0 if prev_position is None else cost_rate * abs(position - prev_position)
        )
    return pd.DataFrame(rows, columns=["ts", "position", "strategy_returns"])


def performance_metrics(returns: pd.Series) -> list[float]:
    """Compute the total return (%), Sharpe ratio and maximum drawdown (%)."""
    equity = (1 + returns).cumprod()
    sharpe = (
        252**0.5 * (returns.mean() - 0.04 / 252) / returns.std()
        if returns.std() != 0
        else 0.0
    )
    return [
        100 * (equity.iloc[-1] - 1),
        sharpe,
        100 * (equity / equity.cummax() - 1).min(),
    ]


def mean_recall(df: pd.DataFrame) -> float:
    return (df["signal"] == df["target"]).groupby(df["target"]).mean().mean()


def newton_leaves(
    node_mask: np.ndarray,
    split_masks: list,
    residual: np.ndarray,
    hessian: np.ndarray,
    depth: int,
) -> list:
    """Return the row mask of each leaf of a boosted tree, searching ``split_masks`` exhaustively at every node."""

    def score_split(masks: list) -> float:
        return sum(
            residual[mask].sum() ** 2 / (hessian[mask].sum() + 1) for mask in masks
        )

    candidates = (
        [
            [node_mask & split_mask, node_mask & ~split_mask]
            for split_mask in split_masks
        ]
        if depth
        else []
    )
    best = max(
        [
            [node_mask],
            *(
                children
                for children in candidates
                if min(hessian[mask].sum() for mask in children) >= 1
            ),
        ],
        key=score_split,
    )
    if len(best) == 1:
        return best
    return [
        leaf
        for mask in best
        for leaf in newton_leaves(mask, split_masks, residual, hessian, depth - 1)
    ]
