"""Regex-based PII detection for email addresses, IP addresses, card numbers and phone numbers."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span with code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def passes_luhn(digits: str) -> bool:
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (
        sum(map(int, digits[::-2])) + sum(n - 9 * (n > 9) for n in doubled)
    ) % 10 == 0


def _digits(match: str) -> str:
    return re.sub("[^0-9]", "", match)


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") for octet in match.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
    )


def _is_card(match: str) -> bool:
    return 16 <= len(_digits(match)) <= 19 and passes_luhn(_digits(match))


# Maps each kind to (required character, regex, validator). The first two regexes also match their
# leading character run alone, which the validator then rejects. This finds the same spans as
# requiring the full pattern, but avoids retrying the match from every character of a long run.
_RULES = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++)?"),
        lambda match: "@" in match,
    ),
    "ip": (".", re.compile(r"[0-9][0-9]*(?:(?:\.[0-9]+){3})?"), _is_ip),
    "card": ("", re.compile(r"[0-9](?:[ -]?[0-9])++"), _is_card),
    "phone": (
        "+",
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda match: 8 <= len(_digits(match)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_RULES)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches, dropping any that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, (required_char, pattern, is_valid) in _RULES.items()
        if required_char in text
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]
