"""K-means clustering and silhouette scores, computed locally within one task."""

import numpy as np

MAX_ITERATIONS = 300
# Sized so that a tile and its column points fit in the CPU cache, regardless of the number of points.
_TILE_CELLS = 1 << 16
_TILE_COLUMNS = 1 << 12
_MAX_TILE_ROWS = 128


def mean_and_scale(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's mean and population standard deviation, or its value and 1 if it is constant."""
    is_constant = points.min(axis=0) == points.max(axis=0)
    return np.where(is_constant, points[0], points.mean(axis=0)), np.where(
        is_constant, 1.0, points.std(axis=0)
    )


def squared_distances(points: np.ndarray, other_points: np.ndarray) -> np.ndarray:
    """Return the pairwise squared Euclidean distances between ``points`` (rows) and ``other_points`` (columns)."""
    total = np.zeros((len(points), len(other_points)), points.dtype)
    for coords, other_coords in zip(points.T, other_points.T):
        diff = coords[:, None] - other_coords
        diff *= diff
        total += diff
    return total


def k_means(
    points: np.ndarray, weights: np.ndarray, k: int, seed: int, n_starts: int = 1
) -> np.ndarray | None:
    """Return the lowest-inertia centroids of ``n_starts`` k-means++ runs; None if fewer than ``k`` distinct points."""
    points = np.asfortranarray(points)
    rng = np.random.default_rng(seed)
    best_centroids, best_inertia = None, np.inf
    for _ in range(n_starts):
        centroids = _init_kmeans_plus_plus(points, weights, k, rng)
        if centroids is None:
            return None
        centroids = _run_lloyd(points, weights, centroids)
        inertia = squared_distances(centroids, points).min(axis=0) @ weights
        if inertia < best_inertia:
            best_centroids, best_inertia = centroids, inertia
    return best_centroids


def silhouettes(
    points: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    variances: np.ndarray,
    indices: np.ndarray | None = None,
) -> np.ndarray:
    """Return Euclidean silhouette scores for the standardised points at ``indices``; NaN if there is only one cluster.

    A point may summarise ``weights`` nearby rows, in which case its variance is added to the squared distances.
    Distances are summed tile by tile, so memory stays linear in the number of points. If ``indices`` is omitted, all
    points are scored and symmetry is used to share each distance between both points of a pair.
    """
    symmetric = indices is None
    indices = np.arange(len(points)) if indices is None else indices
    _, cluster_ids = np.unique(labels, return_inverse=True)
    sizes = np.bincount(cluster_ids, weights)
    if len(sizes) < 2:
        return np.full(len(indices), np.nan)

    membership = np.eye(len(sizes))[cluster_ids] * weights[:, None]
    # |p - q|^2 = |p|^2 + |q|^2 - 2 p.q is a single matrix product, but loses precision for nearby points.
    sq_norms = np.square(points).sum(axis=1) + variances
    ones = np.ones(len(points))
    left = np.column_stack([points, sq_norms, ones])
    right = np.vstack([-2 * points.T, ones, sq_norms])
    totals = np.zeros((len(indices), len(sizes)))
    tile_rows = _TILE_CELLS // min(len(points), _TILE_COLUMNS)
    tile_rows = min(tile_rows, _MAX_TILE_ROWS)
    buffer = np.empty(_TILE_CELLS)
    for panel_start in range(0, len(points), _TILE_COLUMNS):
        col_end = min(panel_start + _TILE_COLUMNS, len(points))
        panel = right[:, panel_start:col_end].copy()
        for start in range(0, col_end if symmetric else len(indices), tile_rows):
            tile = indices[start : start + tile_rows]
            col_start = max(start, panel_start) if symmetric else panel_start
            sq_dists = buffer[: len(tile) * (col_end - col_start)].reshape(
                len(tile), -1
            )
            np.matmul(left[tile], panel[:, col_start - panel_start :], out=sq_dists)
            if len(close_pairs := np.flatnonzero(sq_dists < 1e-4)):
                row, column = np.divmod(close_pairs, col_end - col_start)
                i, j = tile[row], col_start + column
                sq_dists[row, column] = (
                    np.square(points[i] - points[j]).sum(axis=1)
                    + variances[i]
                    + variances[j]
                )
            distances = np.sqrt(sq_dists, out=sq_dists)
            totals[start : start + tile_rows] += (
                distances @ membership[col_start:col_end]
            )
            if symmetric:
                mirror_start = max(start + tile_rows, panel_start)
                totals[mirror_start:col_end] += (
                    membership[tile].T @ distances[:, mirror_start - col_start :]
                ).T

    own_cluster = np.arange(len(indices)), cluster_ids[indices]
    n_peers = sizes[cluster_ids[indices]] - 1
    intra_dist = totals[own_cluster] / np.maximum(n_peers, 1)
    totals[own_cluster] = np.inf
    inter_dist = (totals / sizes).min(axis=1)
    max_dist = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        max_dist,
        out=np.zeros(len(indices)),
        where=(n_peers > 0) & (max_dist > 0),
    )


def mean_silhouette(points: np.ndarray, labels: np.ndarray) -> float:
    """Return the exact mean silhouette score over all points."""
    return silhouettes(
        points, labels, np.ones(len(points)), np.zeros(len(points))
    ).mean()


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
):
    """Initialise centroids with greedy k-means++: each is the best of a few candidates sampled by squared distance."""
    centroids = points[[rng.choice(len(points), p=weights / weights.sum())]]
    min_sq_dists = squared_distances(centroids, points)[0]
    while len(centroids) < k:
        sampling_weights = min_sq_dists * weights
        if not sampling_weights.any():
            return None
        candidates = points[
            rng.choice(len(points), size=3, p=sampling_weights / sampling_weights.sum())
        ]
        candidate_sq_dists = np.minimum(
            min_sq_dists, squared_distances(candidates, points)
        )
        best_index = (candidate_sq_dists @ weights).argmin()
        centroids = np.vstack([centroids, candidates[best_index]])
        min_sq_dists = candidate_sq_dists[best_index]
    return centroids


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Run Lloyd's algorithm until the cluster assignments converge or ``MAX_ITERATIONS`` is reached."""
    k = len(centroids)
    previous_labels = None
    weighted_coords = points.T * weights
    for _ in range(MAX_ITERATIONS):
        distances = squared_distances(centroids, points)
        labels = distances.argmin(axis=0)
        sizes = np.bincount(labels, weights, k)
        if not sizes.all():
            centroids[sizes.argmin()] = points[distances.min(axis=0).argmax()]
        elif np.array_equal(labels, previous_labels):
            break
        else:
            centroids = (
                np.array([np.bincount(labels, coords, k) for coords in weighted_coords])
                / sizes
            ).T
        previous_labels = labels
    return centroids
