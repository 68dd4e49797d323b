"""Regex patterns and validation rules for each kind of PII."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Iterator
from typing import NamedTuple

# Regex for the standard format of each PII kind.
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
PII_KINDS = tuple(PATTERNS)

# A pattern that fails at the start of one of these character runs fails at every position in it.
# Consuming the whole run keeps the search linear.
SKIP_PATTERNS = {"email": r"|[A-Za-z0-9._%+-]+", "ip": r"|[0-9]+"}

LOOSE_EMAIL_PATTERN = re.compile(
    r"(@|[\[(]at[\])]) ?[\w-]+(\.| ?[\[(]dot[\])] ?)\w", re.IGNORECASE
)
YEAR_SEQUENCE_PATTERN = re.compile(r"(?:19|20)[0-9]{2}(?:[ -](?:19|20)[0-9]{2})+")


class Span(NamedTuple):
    """A PII span over code points ``[start, end)``. ``by_rule`` is true for regex matches."""

    kind: str
    start: int
    end: int
    by_rule: bool = False


def find_rule_spans(text: str, kind: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping regex matches for ``kind``, skipping invalid values."""
    for match in re.finditer(f"({PATTERNS[kind]}){SKIP_PATTERNS.get(kind, '')}", text):
        if match[1] and _is_valid(kind, match[1]):
            yield Span(kind, *match.span(), by_rule=True)


def is_plausible(kind: str, value: str) -> bool:
    """Return whether ``value`` could be PII of this kind, allowing non-standard formats."""
    digits = _extract_digits(value)
    if kind == "email":
        return bool(LOOSE_EMAIL_PATTERN.search(value))
    if YEAR_SEQUENCE_PATTERN.fullmatch(value):
        return False
    if kind == "card":
        # Skip the Luhn check for 16 digits: a number with one mistyped digit still leaks the card.
        return (
            len(digits) == 16 or 13 <= len(digits) <= 19 and luhn_remainder(digits) == 0
        )
    if kind == "phone":
        return 9 <= len(digits) <= 15
    try:
        ipaddress.ip_address(value.replace("[.]", "."))
    except ValueError:
        return False
    return bool(digits)


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is zero if the check digit is valid."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def _is_valid(kind: str, value: str) -> bool:
    digits = _extract_digits(value)
    if kind == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn_remainder(digits) == 0
    return kind == "email" or 10 <= len(digits) <= 15


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)
