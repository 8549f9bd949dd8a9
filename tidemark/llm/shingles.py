"""Task-level kernels for near-duplicate detection: shingle sets, bottom-k sketches and exact Jaccard similarity."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidemark.llm.texts import (
    sizes_to_offsets,
    expand_ranges,
    hash_strings,
    sorted_distinct,
    split_words,
)

_VALUE_CLASSES = 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PANEL_COLUMNS = 2048


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct word shingles as sorted 63-bit hashes, after ASCII lowercasing.

    A text with fewer than ``shingle_size`` words yields one shingle of all its words. A text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = np.pad(hash_strings(words.distinct)[words.index], (0, shingle_size))
    n_words = len(words.index)
    words_remaining = np.repeat(words.offsets[1:], np.diff(words.offsets)) - np.arange(
        n_words
    )

    shingles = np.zeros(n_words, np.uint64)
    for shift in range(shingle_size):
        shingles += hashes[shift : shift + n_words] * (words_remaining > shift)
        shingles ^= shingles >> np.uint64(32)
        shingles *= _HASH_MULTIPLIER
    shingles = (shingles >> np.uint64(1)).view(np.int64)
    spans = pairwise(words.offsets.tolist())
    return [
        sorted_distinct(shingles[start:end][: max(end - start - shingle_size + 1, 1)])
        for start, end in spans
    ]


def sketch_sets(sets: list[np.ndarray], sketch_size: int) -> pa.StructArray:
    """Return each set's size, 128-bit fingerprint and bottom-k sketch (its ``sketch_size`` smallest values)."""
    columns = {
        "n_shingles": pa.array(map(len, sets), pa.int64()),
        "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
        "sketch": pa.array(
            [values[:sketch_size] for values in sets], pa.list_(pa.int64())
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), columns.keys())


def blocking_keys(sketches: pa.ListArray, min_overlap: np.ndarray) -> pa.ListArray:
    """Generate blocking keys such that two sketches share a key if their overlap meets ``min_overlap`` for both.

    Each key hashes a pair of values from a sketch's prefix, so all sketches must use the same value order. Values are
    split into c buckets. Two of the first c + 1 shared values must fall in the same bucket, so only pairs within a
    bucket are needed. A sketch with a lower ``min_overlap`` gets every pair that could be the first two shared values,
    or every single value if an overlap of one is enough.
    """
    sizes = sketches.value_lengths().to_numpy()
    values = sketches.flatten().to_numpy().view(np.uint64)
    sketch_ids, positions = expand_ranges(np.zeros_like(sizes), sizes)
    max_misses = (sizes - min_overlap)[sketch_ids]
    min_overlap = min_overlap[sketch_ids]

    def build_pairs(mask: np.ndarray, n_buckets: int) -> np.ndarray:
        indices = np.flatnonzero(mask & (positions <= max_misses + n_buckets))
        groups = sketch_ids[indices] * n_buckets + (
            values[indices] % np.uint64(n_buckets)
        ).astype(np.int64)
        order = groups.argsort(kind="stable")
        indices, groups = indices[order], groups[order]
        return indices[
            np.stack(
                expand_ranges(
                    np.arange(len(indices)) + 1, np.bincount(groups).cumsum()[groups]
                )
            )
        ]

    self_pairs = np.tile(np.flatnonzero(min_overlap == 1), (2, 1))
    left, right = np.hstack(
        [
            build_pairs(min_overlap > 0, _VALUE_CLASSES),
            build_pairs(min_overlap <= _VALUE_CLASSES, 1),
            self_pairs,
        ]
    )
    keys = (values[left] * _HASH_MULTIPLIER + values[right]).view(np.int64)
    offsets = sizes_to_offsets(np.bincount(sketch_ids[left], minlength=len(sizes)))
    return pa.ListArray.from_arrays(
        offsets, keys[sketch_ids[left].argsort(kind="stable")]
    )


def has_candidate_match(
    sketches: pa.ListArray,
    set_sizes: np.ndarray,
    min_overlap: np.ndarray,
    threshold_pct: int,
) -> np.ndarray:
    """Return whether each sketch has another with which it passes the ``min_overlap`` and set size filters."""
    sketch_sizes = sketches.value_lengths().to_numpy()
    is_candidate = (
        _intersection_sizes([sketches.flatten().to_numpy()], sketch_sizes)
        >= min_overlap
    )
    is_candidate &= 100 * set_sizes[:, None] >= threshold_pct * set_sizes
    np.fill_diagonal(is_candidate, False)
    return (is_candidate & is_candidate.T).any(axis=1)


def cluster_by_jaccard(sets: list[np.ndarray], threshold_pct: int) -> np.ndarray:
    """Label each set with the lowest index in its connected component, linking sets at Jaccard >= ``threshold_pct``."""
    sizes = np.array([len(values) for values in sets])
    intersections = _intersection_sizes(sets, sizes)
    adjacency = 100 * intersections >= threshold_pct * (
        sizes[:, None] + sizes - intersections
    )

    labels = np.full(len(sets), -1)
    for start in range(len(sets)):
        frontier = [start] if labels[start] < 0 else []
        while len(frontier):
            labels[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes as a blocked incidence matrix product, skipping unshared shingles."""
    _, shingle_ids, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    entry_mask = is_shared[shingle_ids]
    rows = np.repeat(np.arange(len(sizes)), sizes)[entry_mask]
    panels, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[shingle_ids[entry_mask]], _PANEL_COLUMNS
    )

    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for panel in range(panels.max(initial=-1) + 1):
        in_panel = panels == panel
        incidence = np.zeros((len(sizes), _PANEL_COLUMNS), np.float32)
        incidence[rows[in_panel], columns[in_panel]] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
