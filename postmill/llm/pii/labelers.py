"""Noisy labeling functions that vote on a candidate span: 1 for PII, -1 against, 0 to abstain."""

import ipaddress
import re
from collections.abc import Callable, Iterable
from typing import NamedTuple

from postmill.llm.pii.patterns import Span, extract_digits, passes_luhn

_CONTEXT_CHARACTERS = 48
_CONTEXT_WORDS = 4

# The standard format for each kind that has one.
_STANDARD_FORMATS = {
    "email": r".+(?:\.|dot\W{1,2})[A-Za-z]{2,}",
    "card": r"\d{15,16}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5}",
    "phone": r"\+.{9,}|\(\d{3}\) \d{3}-\d{4}|\d{3}([.-])\d{3}\1\d{4}",
    "national_id": r"(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}",
}
# Dates, amounts with thousands separators, times of day, UUIDs and hyphenated words.
_NON_PII_PATTERN = re.compile(
    r"\d{4}([./-])\d\d\1\d\d(?: \d\d)?|\d\d([./-])\d\d\2\d{2,4}|\d{1,3}(?:[ .]\d{3}){2}"
    r"|\d\d?(?::\d\d){2}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
    r"|(?:\d{1,4}[-_])?(?:[A-Za-z][a-z]{1,15}\d{0,4}[-_]){2,}(?:[A-Za-z][a-z]{1,15})?\d{0,4}"
)

# Gazetteers of common English, German, French and Spanish words.
_GIVEN_NAMES = frozenset(
    """alice ana anna antonio barbara carlos carmen charles claire daniel david elizabeth emma
    francisco hans james jane jean jennifer john jose joseph juan julia klaus laura linda lucia
    manuel maria marie mary michael michel monika patricia paul peter pierre richard robert sarah
    sophie stefan susan thomas ursula william""".split()
)
_FAMILY_NAMES = frozenset(
    """anderson becker bernard brown davis dubois durand fernandez fischer garcia gonzalez
    hernandez hoffmann jackson johnson jones laurent lopez martin martinez meyer miller moore
    moreau mueller perez petit rodriguez sanchez schmidt schneider smith taylor wagner weber
    williams wilson""".split()
)
_STREET_TYPES = frozenset(
    "allee ave avenida avenue boulevard calle drive lane place platz rd road rue street weg".split()
)
_INSTITUTIONS = frozenset(
    """airport bank city college company corporation foundation hospital hotel inc institute license
    ltd museum park public river school states university""".split()
)
# Known card issuer prefixes, email providers and API key prefixes.
_ISSUER_PATTERNS = {
    "card": r"^(?:4|5[1-5]|3[47]|6011)",
    "email": r"\b(?:gmail|gmx|hotmail|icloud|mail\d*|outlook|proton|yahoo)\b",
    "secret": r"^(?:AKIA|AIza|gh[pos]_|sk[-_]|xox[bp]-)",
}

# Context words that precede each kind of PII, and words that suggest a false positive.
_CUES = {
    "email": "contact email mail write",
    "ip": "client host ip login",
    "card": "amex card credit mastercard visa",
    "phone": "call fax mobile phone tel telephone",
    "iban": "account bank iban transfer",
    "national_id": "social ssn taxpayer",
    "secret": "apikey bearer key passwd password secret token",
    "address": "address deliver lives ship",
    "name": "dear dr frau herr madame monsieur mr mrs ms name patient señor señora signed",
}
_NEGATIVE_CUES = frozenset(
    "build checksum commit invoice isbn order part release serial sha sku tracking version".split()
)


class Mention(NamedTuple):
    """A candidate span's text, with its lower-cased words and surrounding context words."""

    kind: str
    value: str
    words: list[str]
    before: list[str]
    after: list[str]


def extract_mention(text: str, span: Span) -> Mention:
    """Build a ``Mention`` from a span and its context window in ``text``."""

    def tokenize(start: int, end: int) -> list[str]:
        return re.findall(r"[^\W\d_]+", text[max(start, 0) : end].lower())

    before = tokenize(span.start - _CONTEXT_CHARACTERS, span.start)[-_CONTEXT_WORDS:]
    after = tokenize(span.end, span.end + _CONTEXT_CHARACTERS)[:_CONTEXT_WORDS]
    return Mention(
        span.kind, text[span.start : span.end], tokenize(*span[1:]), before, after
    )


def customary_form(mention: Mention) -> int:
    pattern = _STANDARD_FORMATS.get(mention.kind)
    return int(bool(pattern and re.fullmatch(pattern, mention.value)))


def harmless_form(mention: Mention) -> int:
    return -bool(_NON_PII_PATTERN.fullmatch(mention.value))


def inner_check(mention: Mention) -> int:
    """Validate the value for its kind. Abstain on a Luhn failure, as it may be a mistyped card."""
    value = mention.value
    match mention.kind:
        case "card":
            return int(passes_luhn(value))
        case "iban":
            rotated = (value[4:] + value[:4]).replace(" ", "")
            return _to_vote(int("".join(str(int(c, 36)) for c in rotated)) % 97 == 1)
        case "ip":
            return _to_vote(_is_ip_address(value))
        case "phone":
            return -(not 9 <= len(extract_digits(value)) <= 15)
        case "secret":
            return _to_vote(_looks_generated(value))
    return 0


def known_issuer(mention: Mention) -> int:
    pattern = _ISSUER_PATTERNS.get(mention.kind)
    return int(bool(pattern and re.search(pattern, mention.value)))


def given_name(mention: Mention) -> int:
    return (
        _to_vote(_contains_any(mention.words[:-1], _GIVEN_NAMES))
        if mention.kind == "name"
        else 0
    )


def family_name(mention: Mention) -> int:
    return (
        _to_vote(_contains_any(mention.words[1:], _FAMILY_NAMES))
        if mention.kind == "name"
        else 0
    )


def street_type(mention: Mention) -> int:
    return (
        _to_vote(_contains_any(mention.words, _STREET_TYPES))
        if mention.kind == "address"
        else 0
    )


def institution(mention: Mention) -> int:
    return -(
        mention.kind == "name"
        and _contains_any(mention.words, _INSTITUTIONS | _STREET_TYPES)
    )


def cue_before(mention: Mention) -> int:
    return int(_contains_any(mention.before, _CUES[mention.kind].split()))


def counter_cue_before(mention: Mention) -> int:
    return -_contains_any(mention.before[-2:], _NEGATIVE_CUES)


REGEX_LABELERS = (customary_form, harmless_form, inner_check)
GAZETTEER_LABELERS = (known_issuer, given_name, family_name, street_type, institution)
CONTEXT_LABELERS = (cue_before, counter_cue_before)
LABELERS: tuple[Callable[[Mention], int], ...] = (
    *REGEX_LABELERS,
    *GAZETTEER_LABELERS,
    *CONTEXT_LABELERS,
)


def get_labeler_votes(mention: Mention) -> tuple[int, ...]:
    """Return each labeler's vote, in ``LABELERS`` order."""
    return tuple(labeler(mention) for labeler in LABELERS)


def _to_vote(condition: bool) -> int:
    return 1 if condition else -1


def _contains_any(words: list[str], keywords: Iterable[str]) -> bool:
    return any(word in keywords for word in words)


def _looks_generated(value: str) -> bool:
    """Check for a known key prefix with a long alphanumeric run, or many character class changes.

    CamelCase identifiers also change class often, but have far fewer capitals than random strings.
    """
    if re.search(_ISSUER_PATTERNS["secret"], value) and re.search(
        r"[A-Za-z0-9]{16}", value
    ):
        return True
    is_mixed = len(re.findall(r"\d\D|[a-z][A-Z]", value)) >= 3
    return is_mixed and (
        bool(extract_digits(value)) or 3 * sum(map(str.isupper, value)) >= len(value)
    )


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True
