"""Brute-force reference implementations of the corpus operators, sharing no code with the originals."""

import os
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> frozenset:
    tokens = words((text or "").translate(ASCII_LOWER))
    return frozenset(
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, 1))
        if tokens
    )


def smallest_reachable(nodes, edges) -> dict:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component = {}
    for start in sorted(nodes):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component:
                component[node] = start
                stack += neighbours[node]
    return component


def duplicate_groups(texts: dict, width: int, percent: int = 80) -> dict:
    """Return each document's shingle count and connected component id, using all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: frozenset(map(hash, shingles(text, width)))
        for doc_id, text in texts.items()
    }

    def is_similar(a: frozenset, b: frozenset) -> bool:
        return (
            bool(a)
            and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b))
            and ((100 + percent) * len(a & b) >= percent * (len(a) + len(b)))
        )

    component = smallest_reachable(
        shingle_sets,
        [
            (a, b)
            for a, b in combinations(shingle_sets, 2)
            if is_similar(shingle_sets[a], shingle_sets[b])
        ],
    )
    return {
        doc_id: (len(shingle_sets[doc_id]), component[doc_id])
        for doc_id in shingle_sets
    }


def quality_counts(text: str | None) -> dict:
    tokens = words(text)
    ngrams = [tuple(tokens[start : start + 8]) for start in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(8)
    }
    lines = [line for line in (text or "").split("\n") if words(line)]
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 20
        or 100 * len(repeated_positions) > 30 * len(tokens),
    }


def passes_luhn(digits: str) -> bool:
    values = [int(digit) * (1 + pos % 2) for pos, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> str:
        return "".join(re.findall("[0-9]", value))

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between ``pattern`` and any substring of ``text``."""
    row = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (char != pattern_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name: str = "word_bpe_49k.json") -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def token_ids(texts: dict, name: str = "word_bpe_49k.json") -> dict:
    """Encode each full text with the ``tokenizers`` library and return the token ids by document id."""
    encoded = tokenizer(name).encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encoded)}
