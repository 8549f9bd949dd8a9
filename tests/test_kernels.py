import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tidemark import Boosting, Forest
from tidemark.kernels.geometry import k_means, mean_silhouette, silhouettes

LEARNERS = [Forest(n_trees=60), Boosting(n_stages=60)]
small_points = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3), st.integers(0, 2)),
    min_size=1,
    max_size=30,
)


def make_synthetic_dataset(n_rows: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Generate random features and a target that depends only on the second feature."""
    features = np.random.default_rng(seed).normal(size=(n_rows, 5))
    return features, np.digitize(features[:, 1], [-0.8, 0.3]) - 1


@settings(deadline=None, database=None)
@given(small_points)
def test_k_means_converges_without_empty_clusters(rows):
    points = np.array(rows, float)
    centroids = k_means(points, np.ones(len(points)), 3, seed=0)
    if len(set(rows)) < 3:
        assert centroids is None
    else:
        labels = brute_force.assign_clusters(points, centroids)
        np.testing.assert_allclose(
            brute_force.cluster_means(points, labels), centroids, atol=1e-12
        )


@settings(deadline=None, database=None)
@given(small_points)
def test_silhouettes_with_duplicate_points_and_singleton_clusters(rows):
    points = np.array(rows, float)[:, :2]
    labels = np.array(rows)[:, 2]
    n_rows = len(rows)
    scores = silhouettes(
        points, labels, np.ones(n_rows), np.zeros(n_rows), np.arange(n_rows)
    )
    expected = (
        brute_force.silhouettes(points, labels)
        if len(set(labels)) > 1
        else np.full(n_rows, np.nan)
    )
    np.testing.assert_allclose(scores, expected, atol=1e-12)


def test_silhouettes_use_bounded_tile_size_on_large_input(monkeypatch):
    points = make_synthetic_dataset(35_000)[0].repeat(2, axis=0)
    labels = (points[:, 0] > 0).astype(int)
    sample_indices = np.arange(0, 70_000, 2000)
    tile_shapes = set()
    original_sqrt = np.sqrt
    monkeypatch.setattr(
        np,
        "sqrt",
        lambda squares, out: tile_shapes.add(squares.shape)
        or original_sqrt(squares, out=out),
    )
    scores = silhouettes(
        points, labels, np.ones(70_000), np.zeros(70_000), sample_indices
    )
    assert max(tile_shapes) == (16, 4096)

    for score, index in zip(scores, sample_indices):
        distances = original_sqrt(np.square(points - points[index]).sum(axis=1))
        same_cluster = labels == labels[index]
        intra_distance = distances[same_cluster].sum() / (same_cluster.sum() - 1)
        inter_distance = distances[~same_cluster].mean()
        assert score == pytest.approx(
            (inter_distance - intra_distance) / max(intra_distance, inter_distance),
            abs=1e-12,
        )


@pytest.mark.parametrize("n_rows", [1300, 4500])
def test_mean_silhouette_computes_each_pairwise_distance_about_once(
    monkeypatch, n_rows
):
    points = make_synthetic_dataset(n_rows // 2)[0].repeat(2, axis=0)
    labels = np.digitize(points[:, 0], [-0.5, 0.5])
    tile_sizes = []
    original_sqrt = np.sqrt
    expected = silhouettes(
        points, labels, np.ones(n_rows), np.zeros(n_rows), np.arange(n_rows)
    ).mean()
    monkeypatch.setattr(
        np,
        "sqrt",
        lambda squares, out: tile_sizes.append(squares.size)
        or original_sqrt(squares, out=out),
    )
    assert mean_silhouette(points, labels) == pytest.approx(expected, abs=1e-12)
    assert sum(tile_sizes) < 0.55 * n_rows**2
