"""Detect PII in known formats in a single text, and extract other identifiers with their surrounding context."""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, compress, count
from typing import NamedTuple

import xxhash

BASE_KINDS = ("email", "ip", "card", "phone")
WORD_FORM = "word"

# Any text with a known or candidate span matches this pattern; other texts can only contain word-form identifiers.
PREFILTER_PATTERN = "[0-9@=:]|AKIA"

# The lookbehinds do not affect the matches. They stop the search from restarting at every character of a long run.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NEXT_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])" + _EMAIL.pattern)
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}")
_ASSIGNED_VALUE = re.compile(r"""[=:] ?["']?(?=([^\s"'=:]{6,}+=*+))""")
_SECRET_NAME = re.compile(
    r"""(?:password|passwd|secret|token|api[_-]?key)["']? ?\Z""", re.IGNORECASE
)

_CANDIDATE = re.compile(
    r"(?<![\w./+-])(?:[+(]?[0-9][0-9 ().-]{4,30}[0-9](?![\w/+-])|[A-Za-z_./+-]*+[0-9][\w./+-]*+)"
)
_MIN_CANDIDATE_LENGTH = 6
_WORD = re.compile(r"@?\w++(?:['’.+/-]\w++)*+")
_SPELLED_DOMAIN = re.compile(
    r" [(\[]?at[)\]]? [\w-]++(?: [(\[]?dot[)\]]? [\w-]++)++", re.IGNORECASE
)
_MAX_NAME_LENGTH = 6
_TOKEN = re.compile(r"\w+|\S")
_CONTEXT_TOKEN = re.compile(r"[^\W\d_]+|[=:#]")
_CONTEXT_SPLITTER = re.compile(f"({_CONTEXT_TOKEN.pattern})")
_ASCII_CONTEXT_SPLITTER = re.compile("([a-z]+|[=:#])")
_CONTEXT_WINDOWS = ((1, 0), (2, 0), (3, 0), (0, 2), (1, 1))
_CONTEXT_CHARS = 48
_NON_DIGITS = re.compile("[^0-9]+")


class Span(NamedTuple):
    kind: str | None
    start: int
    end: int


class Mention(NamedTuple):
    """An identifier's span, its form ("number", "mixed" for alphanumeric, or "word") and its lexical contexts."""

    span: Span
    form: str
    contexts: list[str]


def find_known_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each base kind that pass validation, followed by any secrets."""
    matches_by_kind = {
        "email": _find_emails(text),
        "ip": (
            match
            for match in _IP.finditer(text)
            if all(map(_is_octet, match[0].split(".")))
        ),
        "card": (
            match
            for match in _CARD.finditer(text)
            if _is_card_number(_NON_DIGITS.sub("", match[0]))
        ),
        "phone": (
            match
            for match in _PHONE.finditer(text)
            if 8 <= len(_NON_DIGITS.sub("", match[0])) <= 15
        ),
    }
    spans = [
        Span(kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return spans + [Span("secret", *span) for span in sorted(_find_secrets(text))]


def find_candidate_spans(text: str, known_spans: list[Span]) -> Iterator[Span]:
    """Yield identifier-like tokens and digit groups that do not overlap a known span. Their ``kind`` is None."""
    covered = _coverage_mask(text, known_spans)
    for match in _CANDIDATE.finditer(text):
        start = match.start()
        end = match.start() + len(match[0].rstrip("./+-"))
        if end - start >= _MIN_CANDIDATE_LENGTH and covered.find(1, start, end) < 0:
            yield Span(None, start, end)


def mentions(text: str, spans: Iterable[Span]) -> Iterator[Mention]:
    """Yield each span with its contexts: one to three preceding tokens, two following tokens, and one on each side."""
    for span in spans:
        before = _CONTEXT_TOKEN.findall(
            text[max(span.start - _CONTEXT_CHARS, 0) : span.start].lower()
        )
        after = _CONTEXT_TOKEN.findall(
            text[span.end : span.end + _CONTEXT_CHARS].lower()
        )
        contexts = [
            " ".join([*before[len(before) - n_before :], "_", *after[:n_after]])
            for n_before, n_after in _CONTEXT_WINDOWS
            if n_before <= len(before) and n_after <= len(after)
        ]
        lexical_contexts = [
            context for context in contexts if any(map(str.isalpha, context))
        ]
        yield Mention(
            span,
            "mixed" if any(map(str.isalpha, text[span.start : span.end])) else "number",
            lexical_contexts,
        )


class ContextMatcher:
    """Finds words, handles, capitalised names and spelled-out email addresses in any of the given contexts."""

    def __init__(self, contexts: Iterable[str]):
        self._contexts = set(contexts)
        self._by_anchor = defaultdict(list)
        for context in self._contexts:
            before, _, after = (tuple(side.split()) for side in context.partition("_"))
            self._by_anchor[max(before + after, key=len, default="")].append(
                ({*before, *after}, (before, after))
            )

    def find(self, text: str) -> Iterator[Mention]:
        if self._contexts and (spans := self._likely_spans(text)):
            for mention in _word_mentions(text, spans):
                if contexts := [
                    context for context in mention.contexts if context in self._contexts
                ]:
                    yield mention._replace(contexts=contexts)

    def _likely_spans(self, text: str) -> list[Span]:
        """Prefilter to spans adjacent to context tokens, which is much cheaper than extracting every span's contexts."""
        lowered = text.lower()
        segments = (
            _ASCII_CONTEXT_SPLITTER if lowered.isascii() else _CONTEXT_SPLITTER
        ).split(lowered)
        tokens = tuple(segments[1::2])
        token_set = set(tokens)
        anchors = self._by_anchor.keys() & token_set
        candidate_contexts = {
            context
            for anchor in anchors
            for required, context in self._by_anchor[anchor]
            if required <= token_set
        }
        if not candidate_contexts:
            return []
        # Fall back to a full scan: lowercasing can shift offsets, and a spelled-out address can span any number of words.
        if len(lowered) != len(text) or (
            "dot" in token_set and _SPELLED_DOMAIN.search(text)
        ):
            return list(_word_spans(text, 0, len(text)))

        # Gap n is the text between token n - 1 and token n.
        opening_gaps = {
            gap
            for _, gap in _find_phrases(
                tokens, {before for before, _ in candidate_contexts if before}
            )
        }
        closing_gaps = {
            gap
            for gap, _ in _find_phrases(
                tokens, {after for before, after in candidate_contexts if not before}
            )
        }
        if not (opening_gaps or closing_gaps):
            return []
        offsets = [0, *accumulate(map(len, segments))]
        gap_starts = offsets[::2]
        gap_ends = offsets[1::2]
        spans = set()
        for gaps, words_before in ((opening_gaps, 0), (closing_gaps, _MAX_NAME_LENGTH)):
            gap_ranges = ((gap_starts[gap], gap_ends[gap]) for gap in sorted(gaps))
            for search_range in _word_aligned_ranges(text, gap_ranges, words_before):
                spans.update(_word_spans(text, *search_range))

        def matches_context(span: Span) -> bool:
            left = bisect_right(gap_starts, span.start) - 1
            right = bisect_left(gap_ends, span.end)
            return (left in opening_gaps or right in closing_gaps) and any(
                (
                    tokens[max(left - n_before, 0) : left],
                    tokens[right : right + n_after],
                )
                in candidate_contexts
                for n_before, n_after in _CONTEXT_WINDOWS
            )

        return sorted(filter(matches_context, spans))


class FingerprintMatcher:
    """Finds values of any format by their fingerprints, matching only at token boundaries."""

    def __init__(
        self,
        prefix_hashes: Iterable[int],
        lengths: Iterable[int],
        hashes: Iterable[int],
    ):
        self._hashes = set(hashes)
        self._lengths = defaultdict(set)
        for prefix_hash, length in zip(prefix_hashes, lengths):
            self._lengths[prefix_hash].add(length)

    def find(self, text: str) -> Iterator[Mention]:
        lengths_by_token = {
            token: lengths
            for token in set(_TOKEN.findall(text))
            if (lengths := self._lengths.get(_hash(token)))
        }
        if not lengths_by_token:
            return
        token_ends = {match.end() for match in _TOKEN.finditer(text)}
        spans = (
            Span(None, match.start(), match.start() + length)
            for match in _TOKEN.finditer(text)
            for length in lengths_by_token.get(match[0], ())
        )
        matched_spans = (
            span
            for span in spans
            if span.end in token_ends
            and _hash(text[span.start : span.end]) in self._hashes
        )
        yield from _word_mentions(text, matched_spans)


def fingerprint(value: str) -> tuple[int, int, int]:
    """Return the first-token hash, length and full hash of a value, so it can be matched without being stored."""
    return _hash("".join(_TOKEN.findall(value)[:1])), len(value), _hash(value)


def mask_spans(text: str, spans: Iterable[Span]) -> str:
    """Replace each span with ``[KIND]``. Overlapping spans merge and take the kind of the earliest, longest one."""
    segments, cursor = [], 0
    for kind, start, end in sorted(
        spans, key=lambda span: (span.start, -span.end, span.kind)
    ):
        if start >= cursor:
            segments += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*segments, text[cursor:]])


def _hash(value: str) -> int:
    return xxhash.xxh3_64_intdigest(value.encode()) - (1 << 63)


def _coverage_mask(text: str, spans: Iterable[Span]) -> bytearray:
    covered = bytearray(len(text))
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return covered


def _find_phrases(
    tokens: tuple[str, ...], phrases: set[tuple[str, ...]]
) -> Iterator[tuple[int, int]]:
    """Yield the start and exclusive end token index of every occurrence of the ``phrases``."""
    for length in set(map(len, phrases)):
        ngrams = zip(*(tokens[shift:] for shift in range(length)))
        yield from (
            (start, start + length)
            for start in compress(count(), map(phrases.__contains__, ngrams))
        )


def _word_aligned_ranges(
    text: str, ranges: Iterable[tuple[int, int]], words_before: int
) -> Iterator[tuple[int, int]]:
    """Yield disjoint, word-aligned ranges covering the ascending ``ranges`` and ``words_before`` words before each."""
    cursor = 0
    for start, end in ranges:
        if end >= cursor:
            for _ in range(words_before + 1):
                start = max(text.rfind(" ", cursor, start), cursor)
            cursor = text.find(" ", end) + 1 or len(text) + 1
            yield start, cursor


def _word_spans(text: str, range_start: int, range_end: int) -> Iterator[Span]:
    """Yield a span for each word in the range, extended over any spelled-out address or capitalised name it starts."""
    for match in _WORD.finditer(text, range_start, range_end):
        start, end = match.span()
        if domain := _SPELLED_DOMAIN.match(text, end):
            end = domain.end()
        elif text[start].isupper():
            for _ in range(_MAX_NAME_LENGTH - 1):
                next_word = text.startswith(" ", end) and _WORD.match(text, end + 1)
                if not next_word or not next_word[0][0].isupper():
                    break
                end = next_word.end()
        yield Span(None, start, end)


def _word_mentions(text: str, spans: Iterable[Span]) -> Iterator[Mention]:
    """Return word-form mentions for the spans that do not overlap a known or candidate span."""
    known_spans = find_known_spans(text)
    covered = _coverage_mask(
        text, [*known_spans, *find_candidate_spans(text, known_spans)]
    )
    uncovered_spans = (
        span for span in spans if covered.find(1, span.start, span.end) < 0
    )
    return (
        mention._replace(form=WORD_FORM) for mention in mentions(text, uncovered_spans)
    )


def _find_emails(text: str) -> Iterator[re.Match]:
    cursor = 0
    while text.find("@", cursor) >= 0 and (
        match := _EMAIL.match(text, cursor) or _NEXT_EMAIL.search(text, cursor)
    ):
        yield match
        cursor = match.end()


def _find_secrets(text: str) -> set[tuple[int, int]]:
    """Find cloud access keys and values assigned to names like "password", except plain unquoted words after a colon."""
    assigned_spans = {
        match.span(1)
        for match in _ASSIGNED_VALUE.finditer(text)
        if _SECRET_NAME.search(
            text, max(match.start() - _CONTEXT_CHARS, 0), match.start()
        )
        and (match[0].strip() != ":" or not match[1].rstrip(".,;!?").isalpha())
    }
    return assigned_spans | {match.span() for match in _ACCESS_KEY.finditer(text)}


def _is_octet(digits: str) -> bool:
    return len(digits.lstrip("0")) <= 3 and int(digits[-3:]) <= 255


def _is_card_number(digits: str) -> bool:
    """Return whether the string has 16 to 19 digits and passes the Luhn check."""
    if not 16 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
