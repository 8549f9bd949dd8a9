"""A minimal acyclic finite-state transducer (FST) that maps words to token id lists (Mihov and Maurel, 2001).

Each id is emitted on the earliest arc where it is common to all words using that arc, and states with identical arcs
are merged. Words therefore share both prefixes and suffixes. A space terminates each word, since no word contains one.
"""

from collections.abc import Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidemark.llm.texts import sizes_to_offsets, concatenate_runs

_WORD_TERMINATOR = ord(" ")
_FINAL = 0


class Transducer(NamedTuple):
    """An FST stored as flat arc arrays, sorted by ``keys = 256 * state + byte``. The last state is the start state.

    Arc i leads to ``targets[i]`` and emits ``outputs[output_edges[i]:output_edges[i + 1]]``.
    """

    keys: np.ndarray
    targets: np.ndarray
    output_edges: np.ndarray
    outputs: np.ndarray

    @classmethod
    def compile(cls, lexicon: Mapping[str, Sequence[int]]) -> "Transducer":
        """Build a transducer from ``lexicon``. The empty word is always accepted and emits no ids."""
        state_ids: dict[tuple, int] = {(): _FINAL}

        def build_state(
            entries: list[tuple[bytes, tuple]], depth: int, n_emitted: int
        ) -> int:
            arcs = []
            for byte, group in groupby(entries, lambda entry: entry[0][depth]):
                subtree = list(group)
                output_prefix = _common_prefix([ids for _, ids in subtree])
                target = (
                    _FINAL
                    if byte == _WORD_TERMINATOR
                    else build_state(subtree, depth + 1, len(output_prefix))
                )
                arcs.append((byte, target, output_prefix[n_emitted:]))
            return state_ids.setdefault(tuple(arcs), len(state_ids))

        build_state(
            sorted(
                (f"{word} ".encode(), tuple(ids))
                for word, ids in {**lexicon, "": ()}.items()
            ),
            0,
            0,
        )
        arcs = [
            (256 * state + byte, target, ids)
            for out_arcs, state in state_ids.items()
            for byte, target, ids in out_arcs
        ]
        keys, targets, outputs = zip(*arcs)
        flat_outputs = np.array(
            [token_id for ids in outputs for token_id in ids], np.int64
        )
        return cls(
            np.array(keys),
            np.array(targets),
            sizes_to_offsets([len(ids) for ids in outputs]),
            flat_outputs,
        )

    @property
    def n_states(self) -> int:
        return int(self.keys[-1]) // 256 + 1

    def look_up(self, words: pa.Array) -> tuple[pa.ListArray, np.ndarray]:
        """Return each word's ids and whether it was accepted. Traversal is vectorised over words, one byte per step."""
        terminated_words = pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
        offsets = sizes_to_offsets(pc.binary_length(terminated_words).to_numpy())
        input_bytes = np.frombuffer(
            terminated_words.buffers()[2], np.uint8, offsets[-1]
        )
        path = np.zeros(offsets[-1], np.int64)
        accepted = np.zeros(len(words), bool)

        word_indices = np.arange(len(words))
        positions = offsets[:-1]
        states = np.full(len(words), self.n_states - 1)
        while len(word_indices):
            lookup_keys = 256 * states + input_bytes[positions]
            arcs = path[positions] = np.searchsorted(self.keys[:-1], lookup_keys)
            has_arc = self.keys[arcs] == lookup_keys
            states = self.targets[arcs]
            accepted[word_indices[has_arc & (states == _FINAL)]] = True
            is_active = has_arc & (states != _FINAL)
            word_indices = word_indices[is_active]
            positions = positions[is_active] + 1
            states = states[is_active]

        arc_outputs = pa.LargeListArray.from_arrays(
            self.output_edges, self.outputs
        ).take(path)
        return (
            concatenate_runs(arc_outputs.cast(pa.list_(pa.int32())), offsets),
            accepted,
        )


def _common_prefix(sequences: list[tuple]) -> tuple:
    lowest, highest = min(sequences), max(sequences)
    return next(
        (lowest[:i] for i, (a, b) in enumerate(zip(lowest, highest)) if a != b), lowest
    )
