"""Regexes for standard PII formats, and plausibility checks for tagger predictions."""

import re
from collections.abc import Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A range of code points with an exclusive end."""

    kind: str
    start: int
    end: int


# A match counts only if its capture group matched. An optional group consumes a failed candidate in
# one pass, which gives the same matches as retrying from each character, but in linear time.
PATTERNS = {
    "email": re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?"),
    "ip": re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9]+)+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}

# Permissive patterns that a span of each kind must match, whatever its format.
PLAUSIBILITY_PATTERNS = {
    "email": re.compile(
        r"(?i)\S+ ?(@|[\[({<]at[\])}>]| at ) ?\S+ ?(\.|\Wdot\W| dot ) ?\S.*"
    ),
    "ip": re.compile(
        r"(?i)([0-9a-f]{0,4}:){3,7}[0-9a-f]{1,4}|\d{1,3}(\W\.\W\d{1,3}){3}"
    ),
    "card": re.compile(r"[0-9][0-9 ./_-]+[0-9]"),
    "phone": re.compile(r"[+(]*([0-9][ ()./-]*){8,14}[0-9]"),
    "secret": re.compile(r"(?=.*([0-9]|[A-Z]{16}))\S{8,}"),
}

# Each digit's contribution to the Luhn checksum when it is in a doubled position.
LUHN_DOUBLED_DIGITS = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def pattern_spans(text: str) -> list[Span]:
    """Return the valid leftmost matches of each kind, sorted by start, then `PATTERNS` order."""
    return sorted(_matches(text), key=lambda span: span.start)


def is_plausible(kind: str, value: str) -> bool:
    """Check whether a tagged value is plausible for its kind. Kinds with no pattern always pass."""
    if kind in PLAUSIBILITY_PATTERNS and not PLAUSIBILITY_PATTERNS[kind].fullmatch(
        value
    ):
        return False
    return kind != "card" or _is_valid(kind, value)


def luhn_remainder(digits: str) -> int:
    values = list(map(int, reversed(digits)))
    return (
        sum(values[0::2]) + sum(LUHN_DOUBLED_DIGITS[value] for value in values[1::2])
    ) % 10


def _matches(text: str) -> Iterator[Span]:
    has_digit = any(digit in text for digit in "0123456789")
    for kind, pattern in PATTERNS.items():
        if "@" in text if kind == "email" else has_digit:
            for match in pattern.finditer(text):
                if match.lastindex and _is_valid(kind, match[0]):
                    yield Span(kind, *match.span())


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return all(len(octet) <= 3 and int(octet or "0") <= 255 for octet in octets)
    digits = re.sub("[^0-9]", "", value)
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return kind != "phone" or 10 <= len(digits) <= 15
