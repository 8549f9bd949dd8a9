"""In-memory representations of fitted decision tree ensembles, used to score rows within a task."""

import io
import zipfile
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import iand
from typing import NamedTuple

import numpy as np

# Number of (row, tree) pairs traversed per batch, sized to fit in the CPU cache.
_PATH_BATCH_SIZE = 16_000


def take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Index the flattened ``values`` without NumPy's slower default bounds check. ``indices`` must be in range."""
    return values.take(indices, mode="wrap")


@dataclass
class Ensemble:
    """A tree ensemble stored as flat node arrays, plus the index of each tree's root.

    A row descends to node ``left``, or to ``left + 1`` if its ``feature`` exceeds the ``threshold``. A leaf has an
    infinite threshold and points to itself. ``scores`` has shape (n_classes, n_nodes).
    """

    roots: np.ndarray
    left: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, ensembles: list["Ensemble"]) -> "Ensemble":
        offsets = np.cumsum([0, *(len(ensemble.left) for ensemble in ensembles)])
        fields = [
            (
                ensemble.roots + offset,
                ensemble.left + offset,
                ensemble.feature,
                ensemble.threshold,
                ensemble.scores,
            )
            for ensemble, offset in zip(ensembles, offsets)
        ]
        return cls(*(np.concatenate(arrays, axis=-1) for arrays in zip(*fields)))

    @classmethod
    def from_bytes(cls, data: bytes) -> "Ensemble":
        return cls(**np.load(io.BytesIO(data)))

    def split(self, group_ids: np.ndarray) -> list["Ensemble"]:
        """Split into one ensemble per group, given the zero-based group id of every node."""
        parts = []
        for group_id in range(group_ids.max() + 1):
            mask = group_ids == group_id
            new_indices = mask.cumsum() - 1
            roots = new_indices[self.roots[mask[self.roots]]]
            left = new_indices[self.left[mask]]
            parts.append(
                Ensemble(
                    roots,
                    left,
                    self.feature[mask],
                    self.threshold[mask],
                    self.scores.compress(mask, 1),
                )
            )
        return parts

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        # Same format as ``np.savez_compressed``, whose higher compression level adds significantly to training time.
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, compresslevel=1
        ) as archive:
            for name, values in vars(self).items():
                with archive.open(f"{name}.npy", "w") as entry:
                    np.save(entry, values)
        return buffer.getvalue()

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the index of the leaf each row reaches in each tree, with shape (n_trees, n_rows)."""
        nodes = np.repeat(self.roots[:, None], len(features), axis=1)
        values = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        while np.isfinite(thresholds := take_unchecked(self.threshold, nodes)).any():
            nodes = take_unchecked(self.left, nodes) + (
                take_unchecked(
                    values, row_offsets + take_unchecked(self.feature, nodes)
                )
                > thresholds
            )
        return nodes

    def class_scores(self, features: np.ndarray) -> np.ndarray:
        """Return the scores summed over all trees, with shape (n_classes, n_rows)."""
        batches = np.array_split(
            features, 1 + len(features) * len(self.roots) // _PATH_BATCH_SIZE
        )
        return np.hstack(
            [
                self.scores.take(self.leaves(batch), axis=1, mode="wrap").sum(axis=1)
                for batch in batches
            ]
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the highest-scoring class (-1, 0 or 1) for each row."""
        return (self.class_scores(features).argmax(axis=0) - 1).astype(np.int32)

    def leaf_tables(self, n_features: int) -> "LeafTables":
        """Convert the ensemble to lookup tables with zero-based class labels."""

        def collect_leaves(
            node: int, lower: np.ndarray, upper: np.ndarray
        ) -> list[Leaf]:
            left = self.left[node]
            feature = self.feature[node]
            threshold = self.threshold[node]
            if left == node:
                return [Leaf(lower, upper, self.scores[:, node])]
            right_lower = lower.copy()
            left_upper = upper.copy()
            right_lower[feature], left_upper[feature] = max(
                lower[feature], threshold
            ), min(upper[feature], threshold)
            return collect_leaves(left, lower, left_upper) + collect_leaves(
                left + 1, right_lower, upper
            )

        unbounded = np.full(n_features, np.inf)
        return LeafTables(
            [collect_leaves(root, -unbounded, unbounded) for root in self.roots],
            range(len(self.scores)),
        )

    def depth(self) -> int:
        """Return the maximum number of splits on any root-to-leaf path."""
        nodes, depth = self.roots, 0
        while len(
            left_children := self.left[nodes[np.isfinite(self.threshold[nodes])]]
        ):
            nodes = np.concatenate([left_children, left_children + 1])
            depth = depth + 1
        return depth


class Leaf(NamedTuple):
    """A leaf's class ``scores`` and bounds. A row reaches it if ``above < value <= up_to`` for every feature."""

    above: np.ndarray
    up_to: np.ndarray
    scores: np.ndarray


class LeafTables:
    """Lookup tables for scoring trees of at most ``MAX_LEAVES`` leaves without traversal (Lucchese et al., 2015).

    The thresholds split each feature into a few bins. For each bin and tree, a bitmask marks the leaves reachable
    from that bin. ANDing the bitmasks of all of a row's features leaves one bit set, which identifies its leaf.
    """

    MAX_LEAVES = 64
    _ROWS_AT_ONCE = 64

    def __init__(self, trees: Sequence[Sequence[Leaf]], classes: Sequence[int]):
        """Build the tables. ``classes`` labels the leaf scores in order; ties resolve to the earlier class."""
        n_leaves = max(map(len, trees))
        unreachable_leaf = Leaf(
            *np.full((2, len(trees[0][0].above)), np.inf), np.zeros(len(classes))
        )
        leaves = [
            leaf
            for tree in trees
            for leaf in [*tree, *[unreachable_leaf] * (n_leaves - len(tree))]
        ]
        lower_bounds, upper_bounds, scores = map(np.array, zip(*leaves))
        self._scores = scores
        self._classes = np.array(classes, np.int32)
        self._first_leaves = np.arange(len(trees)) * n_leaves

        # Quantise the class scores and pack them into one word, with enough headroom to sum over all trees.
        self._field_bits = 63 // len(classes)
        relative = scores - scores.min(axis=1, keepdims=True)
        self._shifts = np.arange(len(classes)) * self._field_bits
        n_steps = (2 ** min(self._field_bits, 32) - 1) // len(trees)
        self._packed = (
            np.rint(relative / (relative.max() or 1) * n_steps).astype(np.int64)
            << self._shifts
        ).sum(axis=1)

        mask_dtype = np.min_scalar_type(2**n_leaves - 1)
        leaf_bits = np.array([1 << leaf for leaf in range(n_leaves)], mask_dtype)
        self._edges = []
        self._words = []
        for low, high in zip(lower_bounds.T, upper_bounds.T):
            edges = np.unique(high)
            reachable = ((low < edges[:, None]) & (edges[:, None] <= high)).reshape(
                len(edges), len(trees), n_leaves
            )
            self._edges.append(edges[:-1])
            self._words.append((reachable * leaf_bits).sum(axis=2, dtype=mask_dtype))

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the class with the highest total score for each row."""
        bins = np.stack(
            [
                edges.searchsorted(values)
                for edges, values in zip(self._edges, features.T)
            ]
        )
        packed_sums = np.empty(len(features), np.int64)
        for batch, leaves in self._leaves(bins):
            packed_sums[batch] = self._packed.take(leaves).sum(axis=1)
        quantised = (packed_sums >> self._shifts[:, None]) & (2**self._field_bits - 1)
        best_class = quantised.argmax(axis=0)

        # Quantisation changes a margin by at most one step per tree, so only near ties need the exact scores.
        near_ties = np.flatnonzero(
            (quantised.max(axis=0) - quantised <= len(self._first_leaves) + 1).sum(
                axis=0
            )
            > 1
        )
        for batch, leaves in self._leaves(bins[:, near_ties]):
            best_class[near_ties[batch]] = (
                self._scores.take(leaves.T, axis=0).sum(axis=0).argmax(axis=1)
            )
        return self._classes[best_class]

    def _leaves(self, bins: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's row slice and the index of the leaf each row reaches in each tree."""
        for start in range(0, bins.shape[1], self._ROWS_AT_ONCE):
            batch = slice(start, start + self._ROWS_AT_ONCE)
            leaf_mask = reduce(
                iand,
                (
                    masks.take(ids, axis=0)
                    for masks, ids in zip(self._words, bins[:, batch])
                ),
            )
            leaf_mask -= 1
            yield batch, np.bitwise_count(leaf_mask) + self._first_leaves
