"""Regex matching for base spans (always treated as PII) and candidate spans (possible PII).

Every pattern runs in linear time on any input.
"""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "secret", "address", "name")

_EMAIL_LOCAL_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@(?P<domain>[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_DIGIT_GROUPS_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9]++)+")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Deliberately permissive: the labelers and classifier filter out dates, versions and titles.
_CANDIDATE_PATTERNS = {
    "email": r"\b[\w.%+-]{1,64}(?:@| ?[\[(]at[\])] ?)[\w-]{1,63}"
    r"(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,8}"
    r"|\b[\w.]{1,64} at [\w-]{1,63}(?: dot [\w-]{1,63}){1,8}",
    "ip": r"\b\d{1,3}(?:\.\d{1,3}){3}\b|\b[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}\b",
    "card": r"\b\d(?:[ -]?\d){12,18}\b",
    "phone": r"(?:\+\d{1,3}[ .-]?\(?|\(|\b)\d{2,4}\)?(?:[ ./-]\d{2,8}){2,4}\b",
    "iban": r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    "national_id": r"\b\d{3}-\d{2}-\d{4}\b",
    "secret": r"\b[A-Za-z0-9][\w-]{19,}",
    "address": r"\b\d{1,5}(?: [A-Z][a-z]{1,20}){2,4}\b",
    "name": r"\b[A-Z][a-z]{1,20}(?: [A-Z][a-z]{1,20}){1,2}\b",
}

# Cheap prefilters: a line must match a kind's trigger to contain a span of that kind.
_TRIGGER_PATTERNS = {
    "email": r"@|[\[(]at[\])]| dot ",
    "ip": r"[0-9]\.[0-9]|:[0-9A-Fa-f]",
    **dict.fromkeys(["card", "phone", "iban", "national_id", "address"], r"[0-9]"),
    "secret": r"[A-Za-z0-9_-]{20}",
    "name": r"[A-Z][a-z]+ [A-Z][a-z]",
}
ANY_TRIGGER_PATTERN = "|".join(dict.fromkeys(_TRIGGER_PATTERNS.values()))

_COMPILED_PATTERNS = [
    (kind, re.compile(_TRIGGER_PATTERNS[kind]), re.compile(pattern, re.ASCII))
    for kind, pattern in _CANDIDATE_PATTERNS.items()
]


class Span(NamedTuple):
    """A range of code points; the end is exclusive."""

    kind: str
    start: int
    end: int


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start, then by kind in ``KINDS`` order, then by end."""
    return sorted(
        spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end)
    )


def find_base_spans(text: str) -> list[Span]:
    """Find emails, IPv4 addresses, Luhn-valid card numbers and international phone numbers.

    Within a kind, matches are leftmost and non-overlapping. Those that fail validation are dropped.
    """
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_PATTERN, is_ipv4),
        (
            "card",
            _DIGIT_GROUPS_PATTERN,
            lambda value: 12 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        ("phone", _PHONE_PATTERN, lambda value: 9 <= len(extract_digits(value)) <= 15),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return sort_spans(spans)


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield spans that match a candidate PII pattern. Spans of different kinds may overlap."""
    for kind, trigger, pattern in _COMPILED_PATTERNS:
        if trigger.search(text):
            matches = pattern.finditer(text)
            yield from (
                Span(kind, *match.span())
                for match in matches
                if trigger.search(match[0])
            )


def extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def is_ipv4(text: str) -> bool:
    """Return whether ``text`` has four octets, each at most 255, ignoring leading zeros."""
    octets = [octet.lstrip("0").zfill(3) for octet in text.split(".")]
    return len(octets) == 4 and all(
        len(octet) == 3 and octet <= "255" for octet in octets
    )


def passes_luhn(text: str) -> bool:
    digits = [int(digit) for digit in reversed(extract_digits(text))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by scanning back from each @. Trying every start is quadratic in word length."""
    min_start = 0
    for match in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = min_start + len(
            text[min_start : match.start()].rstrip(_EMAIL_LOCAL_CHARACTERS)
        )
        min_start = match.start() + 1
        if match["domain"] and start < match.start():
            min_start = match.end()
            yield Span("email", start, match.end())
