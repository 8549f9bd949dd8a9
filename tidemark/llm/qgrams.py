"""Approximate matching of benchmark windows against a batch of texts (Rasmussen, Stoye and Myers, 2006).

By the q-gram lemma, a window of w characters that occurs with at most k edits shares at least w + 1 - q(k + 1) q-grams
with the text, on at most k + 1 adjacent diagonals. Bands of 2(k + 1) diagonals that overlap by half cover every such
range. Only windows with enough hits in a single band are aligned, and alignment is restricted to that band.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tidemark.llm.texts import sizes_to_offsets, expand_ranges, batch_slices

_SPACE = ord(" ")
_SEPARATOR = "\ud800"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_HITS_AT_ONCE = 250_000
_ALIGNMENT_BATCH_SIZE = 20_000


@dataclass(frozen=True)
class MatchTolerance:
    """A text is contaminated if it contains ``window`` characters of an item with at most ``max_edits`` edits.

    A window starts at every character of an item; a ``stride`` above 1 skips start positions and can miss matches. An
    item shorter than ``window`` forms a single window, and its edit budget drops by one per ``q`` missing characters,
    rounded up. Items with a negative budget (under 19 characters by default) are skipped, because their matches are
    indistinguishable from chance.
    """

    window: int = 64
    max_edits: int = 5
    q: int = 9
    stride: int = 1

    def __post_init__(self):
        if min(self.q, self.stride, self.min_hits) < 1 or self.max_edits < 0:
            raise ValueError(
                "The window must hold at least q * (max_edits + 1) characters."
            )

    @property
    def min_hits(self) -> int:
        return self.window + 1 - self.q * (self.max_edits + 1)

    def edits_for(self, length):
        return self.max_edits + (length - self.window) // self.q


class NormalizedTexts(NamedTuple):
    """Concatenated, lowercased texts, with each run of non-alphanumeric characters collapsed to a single space.

    Each text is padded with enough zeros that no alignment can span two texts. ``places`` maps each character to its
    position in the original texts, concatenated and padded the same way, and ``origins`` holds each original text's
    start offset.
    """

    chars: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    places: np.ndarray
    origins: np.ndarray


def fold(texts: list[str], padding: int) -> NormalizedTexts:
    separator = _SEPARATOR * padding
    code_points = np.frombuffer(
        separator.join(["", *texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32
    )
    char_map = np.zeros(code_points.max() + 1, np.uint32)
    char_map[code_points] = _SPACE
    for code_point in np.flatnonzero(char_map):
        if chr(code_point).isalnum():
            char_map[code_point] = ord(chr(code_point).casefold()[0])
    char_map[ord(_SEPARATOR)] = 0

    chars = char_map[code_points]
    is_space = chars == _SPACE
    positions = np.flatnonzero(~(is_space & np.roll(is_space, 1)))
    offsets = sizes_to_offsets([len(text) + padding for text in texts]) + padding
    starts = np.searchsorted(positions, offsets[:-1])
    ends = np.searchsorted(positions, offsets[1:] - padding)
    return NormalizedTexts(chars[positions], starts, ends, positions, offsets)


class BenchmarkIndex:
    """Index of benchmark item windows, with a hash table of their q-gram positions."""

    def __init__(self, items: pa.Table, tolerance: MatchTolerance):
        self._tolerance = tolerance
        self._step = tolerance.max_edits + 1
        items = items.sort_by("item_id")
        self._item_ids = items["item_id"].combine_chunks().dictionary_encode("encode")
        normalized = fold(items["text"].to_pylist(), self._step)
        self._chars = normalized.chars

        starts = normalized.starts + (normalized.chars[normalized.starts] == _SPACE)
        ends = normalized.ends - (normalized.chars[normalized.ends - 1] == _SPACE)
        lengths = np.minimum(ends - starts, tolerance.window)
        is_searchable = tolerance.edits_for(lengths) >= 0
        n_windows = (1 - (lengths - ends + starts) // tolerance.stride) * is_searchable
        self._items, window_idx = expand_ranges(np.zeros_like(n_windows), n_windows)
        self._starts = np.minimum(
            starts[self._items] + window_idx * tolerance.stride,
            (ends - lengths)[self._items],
        )
        self._ends = self._starts + lengths[self._items]

        _, positions = expand_ranges(
            starts[is_searchable], ends[is_searchable] - tolerance.q + 1
        )
        hashes = _hash_qgrams(normalized.chars, tolerance.q)[positions]
        self._hashes = np.sort(hashes)
        self._positions = positions[np.argsort(hashes)]
        bucket_bits = min(len(hashes).bit_length() + 4, 22)
        self._shift = np.uint32(32 - bucket_bits)
        bucket_sizes = np.bincount(
            self._hashes >> self._shift, minlength=1 << bucket_bits
        )
        self._occupied = bucket_sizes > 0
        self._slots = sizes_to_offsets(bucket_sizes).astype(np.int32)

    def find(self, texts: list[str]) -> pa.ListArray:
        """Return each text's ``(item_id, start, end, edits)`` matches, merging overlapping windows of the same item."""
        normalized = fold(texts, self._step)
        span_batches = [np.zeros((4, 0), np.int64)]
        for windows, diagonals in self._candidates(normalized.chars):
            for batch in batch_slices(np.ones_like(windows), _ALIGNMENT_BATCH_SIZE):
                span_batches.append(
                    _merge_spans(
                        *self._align(normalized, windows[batch], diagonals[batch])
                    )
                )
        spans = _merge_spans(*np.concatenate(span_batches, axis=1))
        items, starts, ends, edits = spans[:, np.argsort(spans[1])]

        text_idx = np.searchsorted(normalized.starts, starts, side="right") - 1
        text_offsets = normalized.origins[text_idx]
        ids = self._item_ids.dictionary.take(items)
        fields = [
            ids,
            normalized.places[starts] - text_offsets,
            normalized.places[ends - 1] + 1 - text_offsets,
            edits,
        ]
        matches = pa.StructArray.from_arrays(
            fields, ["item_id", "start", "end", "edits"]
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(text_idx, np.arange(len(texts) + 1)), matches
        )

    def _candidates(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield windows that pass the q-gram filter, with their band's lowest diagonal, in bounded batches of hits."""
        hashes = _hash_qgrams(chars, self._tolerance.q)
        positions = np.flatnonzero(self._occupied[hashes >> self._shift])
        buckets = hashes[positions] >> self._shift
        bucket_starts = self._slots[buckets]
        bucket_ends = self._slots[buckets + 1]
        for batch in batch_slices(bucket_ends - bucket_starts, _HITS_AT_ONCE):
            overlap_end = (
                positions[batch.stop - 1] + self._tolerance.window + self._step
            )
            batch = slice(batch.start, np.searchsorted(positions, overlap_end))
            probe_idx, entries = expand_ranges(bucket_starts[batch], bucket_ends[batch])
            text_positions = positions[batch][probe_idx]
            is_match = self._hashes[entries] == hashes[text_positions]
            yield self._dense_windows(
                text_positions[is_match], self._positions[entries[is_match]]
            )

    def _dense_windows(
        self, text_positions: np.ndarray, item_positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        q = self._tolerance.q
        min_hits = self._tolerance.min_hits
        n_chars = len(self._chars)
        hits = (
            text_positions - item_positions
        ) // self._step * n_chars + item_positions
        hits = np.sort(np.concatenate([hits, hits - n_chars]))

        # Hits are sorted by band and item position, so a window's first hit is closely followed by its other hits.
        run_ends = hits[min_hits - 1 :]
        run_starts = hits[: len(run_ends)]
        bands, positions = np.divmod(
            run_starts[run_ends - run_starts <= self._tolerance.window - q], n_chars
        )
        range_starts = bands * n_chars + np.searchsorted(self._ends, positions + q)
        range_ends = bands * n_chars + np.searchsorted(
            self._starts, positions, side="right"
        )
        # Adjacent hits share most of their windows, so deduplicate by trimming the overlap with the previous range.
        range_starts[1:] = np.maximum(range_starts[1:], range_ends[:-1])
        bands, windows = np.divmod(
            expand_ranges(range_starts, range_ends.clip(range_starts))[1], n_chars
        )

        first_hit_idx = np.searchsorted(hits, bands * n_chars + self._starts[windows])
        has_min_hits = (
            np.searchsorted(
                hits, bands * n_chars + self._ends[windows] - q, side="right"
            )
            - first_hit_idx
            >= min_hits
        )
        return windows[has_min_hits], bands[has_min_hits] * self._step

    def _align(
        self, text: NormalizedTexts, windows: np.ndarray, diagonals: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run banded alignment and return the item, start, end and edits of each window within its edit budget.

        Each DP cell stores ``edits * band_width + starting diagonal``, so the best alignment also encodes its start.
        """
        band_width = 2 * self._step
        band_offsets = np.arange(band_width)[:, None]
        starts = self._starts[windows]
        lengths = self._ends[windows] - self._starts[windows]
        band_starts = starts + diagonals
        text_chars = text.chars.take(
            band_starts + np.arange(self._tolerance.window + band_width)[:, None],
            mode="clip",
        )

        costs = np.repeat(band_offsets, len(windows), axis=1)
        for row in range(self._tolerance.window):
            next_costs = costs + band_width * (
                text_chars[row : row + band_width]
                != self._chars.take(starts + row, mode="clip")
            )
            next_costs[:-1] = np.minimum(next_costs[:-1], costs[1:] + band_width)
            next_costs = (
                np.minimum.accumulate(next_costs - band_offsets * band_width)
                + band_offsets * band_width
            )
            costs = np.where(row < lengths, next_costs, costs)

        edits, start_offsets = np.divmod(costs.min(axis=0), band_width)
        is_match = edits <= self._tolerance.edits_for(lengths)
        match_starts = (band_starts + start_offsets)[is_match]
        match_ends = (band_starts + lengths + costs.argmin(axis=0))[is_match]
        text_idx = (
            np.searchsorted(text.starts, (match_starts + match_ends) // 2, side="right")
            - 1
        )
        items = self._item_ids.indices.to_numpy()[
            self._items[windows[is_match]]
        ].astype(np.int64)
        return (
            items,
            match_starts.clip(text.starts[text_idx]),
            match_ends.clip(None, text.ends[text_idx]),
            edits[is_match],
        )


def _hash_qgrams(chars: np.ndarray, q: int) -> np.ndarray:
    hashes = np.zeros(max(len(chars) - q + 1, 0), np.uint32)
    for offset in range(q):
        hashes += chars[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    return hashes


def _merge_spans(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: np.ndarray
) -> np.ndarray:
    """Merge each item's overlapping spans, keeping the minimum edit count."""
    items, starts, ends, edits = np.stack([items, starts, ends, edits])[
        :, np.lexsort([starts, items])
    ]
    item_offsets = items * (ends.max(initial=0) + 1)
    prev_max_end = np.concatenate([[-1], np.maximum.accumulate(ends + item_offsets)])[
        :-1
    ]
    first_idx = np.flatnonzero(starts + item_offsets > prev_max_end)
    return np.stack(
        [
            items[first_idx],
            starts[first_idx],
            np.maximum.reduceat(ends, first_idx),
            np.minimum.reduceat(edits, first_idx),
        ]
    )
