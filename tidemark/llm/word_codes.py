"""Per-word tokenisation with caching, to avoid re-encoding repeated words."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tidemark.llm.texts import hash_strings

ID_LIST_TYPE = pa.list_(pa.int32())

_DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
_SLOT_BITS = 23
_CACHE_BYTES = 96 << 20
_WORD_BATCH_SIZE = 10_000


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition. Defaults to the end-of-word BPE tokenizer in ``TOKENIZER_DIR``."""
    return Path(
        path or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer from its JSON definition, with truncation and padding disabled."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def drops_whitespace(tokenizer: Tokenizer) -> bool:
    """Check whether whitespace only separates words, so that per-word and whole-text encoding give the same ids."""
    sample = " one  two,\n\n3\tfour\r\n\x0b\x0cfive six "
    per_word_ids = [
        token
        for word in sample.split()
        for token in tokenizer.encode(word, add_special_tokens=False).ids
    ]
    return tokenizer.encode(sample, add_special_tokens=False).ids == per_word_ids


def encode_missing_words(
    words: pa.Array,
    ids: pa.ListArray,
    is_known: np.ndarray,
    encode: Callable[[pa.Array], pa.ListArray],
) -> pa.ListArray:
    """Return each word's token ids, using ``ids`` where ``is_known`` is true and falling back to ``encode``."""
    fallback_ids = encode(words.filter(~is_known))
    return pa.concat_arrays([ids, fallback_ids]).take(
        np.where(is_known, np.arange(len(words)), len(ids) + np.cumsum(~is_known) - 1)
    )


class WordCache:
    """Cache of token ids per word, backed by flat arrays and cleared when it exceeds its size limit."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]]):
        self._encode = encode
        self._forget()

    def __call__(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _CACHE_BYTES:
            self._forget()
        words = words.cast(pa.string())
        slots = hash_strings(words) >> np.uint64(64 - _SLOT_BITS)
        entries = self._entries[slots]
        is_miss = pc.not_equal(self._words.take(entries), words).to_numpy(
            zero_copy_only=False
        )

        misses = words.filter(is_miss)
        entries[is_miss] = self._entries[slots[is_miss]] = len(self._words) + np.arange(
            len(misses)
        )
        batches = (
            misses[start : start + _WORD_BATCH_SIZE].to_pylist()
            for start in range(0, len(misses), _WORD_BATCH_SIZE)
        )
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(pa.array(self._encode(batch), ID_LIST_TYPE) for batch in batches),
            ]
        )
        self._words = pa.concat_arrays([self._words, misses])
        # Release the old buffers: they are too small to reuse, and Arrow's memory pool would otherwise retain them.
        pa.default_memory_pool().release_unused()
        return self._ids.take(entries)

    def _forget(self) -> None:
        self._entries = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words, self._ids = pa.array([""]), pa.array([[]], ID_LIST_TYPE)
