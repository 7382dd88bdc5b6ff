"""Regex-based extraction of candidate PII spans. Every pattern runs in linear time."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from rillwork.llm.batches import values

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "id_number", "name", "secret")

CANDIDATES_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, base: boolean,"
    " surface: string, before: string>>"
)

_CONTEXT_CHARACTERS = 32


@dataclass(frozen=True)
class PatternRecognizer:
    """A regex for one PII kind, run only on texts matching the much cheaper ``sign`` prefilter."""

    kind: str
    sign: str
    pattern: str
    accepts: Callable[[str], bool] = bool
    overlapped: bool = False

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """Yield (row index, start, end) for each accepted match."""
        compiled = regex.compile(self.pattern)
        for row in np.flatnonzero(
            values(pc.match_substring_regex(texts, self.sign))
        ).tolist():
            for match in compiled.finditer(
                texts[row].as_py(), overlapped=self.overlapped
            ):
                if self.accepts(match[0]):
                    yield row, *match.span()


def _extract_digits(surface: str) -> list[int]:
    return [int(character) for character in surface if character.isdigit()]


def _is_valid_ipv4(surface: str) -> bool:
    return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in surface.split("."))


def _is_valid_card_number(surface: str) -> bool:
    digits = _extract_digits(surface)[::-1]
    doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    return 12 <= len(digits) <= 19 and (sum(digits[::2]) + doubled_sum) % 10 == 0


def _is_phone(surface: str) -> bool:
    return 9 <= len(_extract_digits(surface)) <= 15


def _has_letters_and_digits(surface: str) -> bool:
    return any(map(str.isdigit, surface)) and any(map(str.isalpha, surface))


# Formats strict enough to count as PII regardless of context. (*SKIP) stops the regex engine from
# retrying inside a run of characters that has already failed to match.
BASE_RECOGNIZERS = (
    PatternRecognizer(
        "email", "@", r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
    ),
    PatternRecognizer(
        "ip",
        r"[0-9]\.[0-9]+\.[0-9]",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_valid_ipv4,
    ),
    PatternRecognizer(
        "card", r"(?:[0-9][ -]?){12}", r"[0-9](?:[ -]?[0-9]++)++", _is_valid_card_number
    ),
    PatternRecognizer("phone", r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone),
)

# Looser patterns, whose matches the labelers vote on.
LOOSE_RECOGNIZERS = (
    PatternRecognizer(
        "email",
        r"(?i)[\[(]at[\])]",
        r"(?i)\b[\w.+-]{1,64} ?[\[(]at[\])] ?[\w-]{1,63}(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]{1,63})+",
    ),
    PatternRecognizer(
        "ip",
        r"(?::[0-9A-Fa-f]{1,4}){7}",
        r"\b[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){7}\b",
    ),
    # The base patterns miss card and phone numbers that are directly followed by another number.
    PatternRecognizer(
        "card",
        r"(?:[0-9][ -]?){13}",
        r"\b(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
        _is_valid_card_number,
    ),
    PatternRecognizer(
        "phone",
        r"\+[0-9]",
        r"\+[0-9]{1,3} ?\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{4}\b",
    ),
    PatternRecognizer(
        "phone",
        r"[0-9]{3}[ .-][0-9]{4}",
        r"(?<![0-9][ .-]?)(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
    ),
    PatternRecognizer(
        "id_number", r"[0-9]-[0-9]{2}-[0-9]{4}", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"
    ),
    PatternRecognizer(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        r"\p{Lu}(?<!\w.)\p{Ll}{1,20}+ \p{Lu}\p{Ll}{1,20}\b",
        overlapped=True,
    ),
    PatternRecognizer(
        "secret",
        r"[0-9][A-Za-z_]|[A-Za-z_][0-9]",
        r"[A-Za-z0-9_]{12,}",
        _has_letters_and_digits,
    ),
)


def find_candidates(texts: pa.Array) -> Sequence:
    """Return each text's candidates, sorted by start and kind.

    Loose matches that are fully covered by base matches are dropped.
    """
    matches_by_row: list[list[tuple]] = [[] for _ in range(len(texts))]
    base_masks: dict[int, np.ndarray] = {}
    for recognizer in BASE_RECOGNIZERS:
        for row, start, end in recognizer.spans(texts):
            if row not in base_masks:
                base_masks[row] = np.zeros(len(texts[row].as_buffer()), bool)
            base_masks[row][start:end] = True
            matches_by_row[row].append((start, KINDS.index(recognizer.kind), end, True))
    for recognizer in LOOSE_RECOGNIZERS:
        for row, start, end in recognizer.spans(texts):
            if row not in base_masks or not base_masks[row][start:end].all():
                matches_by_row[row].append(
                    (start, KINDS.index(recognizer.kind), end, False)
                )
    return [
        [
            _build_candidates(texts[row].as_py(), matches) if matches else []
            for row, matches in enumerate(matches_by_row)
        ]
    ]


def _build_candidates(text: str, matches: list[tuple]) -> list[tuple]:
    def get_left_context(start: int) -> str:
        return text[max(start - _CONTEXT_CHARACTERS, 0) : start]

    return [
        (KINDS[kind], start, end, is_base, text[start:end], get_left_context(start))
        for start, kind, end, is_base in sorted(matches)
    ]
