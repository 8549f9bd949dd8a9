"""Exact byte-pair encoding (BPE) of individual words using the merge table from a tokenizer file."""

import json
import re
from heapq import heapify, heappop, heappush
from itertools import pairwise

from tidemark.llm.word_codes import drops_whitespace, load_tokenizer

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class BpeEncoder:
    """Encodes words by running the tokenizer's normaliser and pre-tokeniser, then applying BPE merges to each piece."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        tokenizer = load_tokenizer(tokenizer_json)
        model = config["model"]
        added_tokens = config["added_tokens"]
        added_tokens_are_literal = not any(
            token["normalized"] or token["single_word"] for token in added_tokens
        )
        if (
            model["type"] != "BPE"
            or any(map(model.get, _UNSUPPORTED_OPTIONS))
            or not added_tokens_are_literal
        ):
            raise ValueError(
                f"Only a BPE model with literal added tokens and none of {_UNSUPPORTED_OPTIONS} is supported."
            )
        if not drops_whitespace(tokenizer):
            raise ValueError(
                "A lexicon of words needs a tokenizer that drops the white space between them."
            )

        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._added = {token["content"]: token["id"] for token in added_tokens}
        longest_first = sorted(map(re.escape, self._added), key=len, reverse=True)
        self._added_pattern = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        vocab = self._ids = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        merge_pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merge_pairs)
        }
        self._merged = [vocab[left + right] for left, right in merge_pairs]

    def encode_words(self, words: list[str]) -> list[list[int]]:
        return [self.encode_word(word) for word in words]

    def encode_word(self, word: str) -> list[int]:
        token_ids = []
        for segment in self._added_pattern.split(word):
            if segment in self._added:
                token_ids.append(self._added[segment])
                continue
            for piece, _ in self._split(self._normalise(segment)):
                symbols = map(self._ids.get, (*piece[:-1], piece[-1] + self._word_end))
                token_ids += self._merge(
                    [symbol for symbol in symbols if symbol is not None]
                )
        return token_ids

    def _merge(self, token_ids: list[int]) -> list[int]:
        """Merge the leftmost lowest-rank pair until no merge applies. Runs in O(n log n) for n symbols."""
        if len(token_ids) < 2:
            return token_ids
        get_rank = self._ranks.get
        symbols = [None, *token_ids, None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(token_ids)), 1)
            if rank is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = heappop(heap)
            second_pos = next_pos[pos]
            if get_rank((symbols[pos], symbols[second_pos])) != rank:
                continue
            left = prev_pos[pos]
            right = next_pos[second_pos]
            merged_id = self._merged[rank]
            symbols[pos], symbols[second_pos], next_pos[pos], prev_pos[right] = (
                merged_id,
                None,
                right,
                pos,
            )
            if (rank := get_rank((symbols[left], merged_id))) is not None:
                heappush(heap, (rank, left))
            if (rank := get_rank((merged_id, symbols[right]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol is not None]
