"""Rule-based PII detection using regex patterns and validators."""

import re
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text range with 0-based code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if "0" <= character <= "9"]


def _passes_luhn(digits: list[int]) -> bool:
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


def _is_email(match: str) -> bool:
    return "@" in match


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and octet.isdecimal() and int(octet) <= 255 for octet in octets
    )


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    return 13 <= len(digits) <= 19 and _passes_luhn(digits)


def _is_phone(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Per kind: prefilter characters (every valid match contains at least one), the regex, and the validator.
# The first two regexes also consume incomplete prefixes, which the validator then rejects. Otherwise
# the regex engine would retry from every position of a long run, taking quadratic time.
_PATTERNS = {
    "email": (
        "@",
        re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?"),
        _is_email,
    ),
    "ip": ("0123456789", re.compile(r"[0-9]+(\.[0-9]+\.[0-9]+\.[0-9]+)?"), _is_ip),
    "card": ("0123456789", re.compile(r"[0-9](?:[\x20-]?[0-9])++"), _is_card),
    "phone": ("+", re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"), _is_phone),
}
KINDS = tuple(_PATTERNS)
# Label for an ambiguous span that may or may not be PII.
UNSURE = "unsure"

_SUSPICIOUS_PATTERN = re.compile(
    r"[0-9](?:[ ()./:\[\]-]{0,3}[0-9]){6,}+|@|[(\[]at[)\]]", re.IGNORECASE
)
_OBFUSCATED_AT_PATTERN = re.compile(r"[(\[]at[)\]]", re.IGNORECASE)
_IPV6_PATTERN = re.compile(r"([0-9a-f]{0,4}:){3,7}[0-9a-f]{1,4}", re.IGNORECASE)


def is_plausible_match(kind: str, candidate: str) -> bool:
    """Return whether a candidate from another detector is valid for its kind, allowing IPv6 and obfuscated forms."""
    if kind == "ip" and _IPV6_PATTERN.fullmatch(candidate):
        return True
    normalized = _OBFUSCATED_AT_PATTERN.sub("@", candidate).replace("[.]", ".")
    _, _, validator = _PATTERNS[kind]
    return validator(normalized)


def find_pattern_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation. Rejected matches aren't retried."""
    return [
        Span(kind, *match.span())
        for kind, (prefilter_chars, pattern, validator) in _PATTERNS.items()
        if any(character in text for character in prefilter_chars)
        for match in pattern.finditer(text)
        if validator(match.group())
    ]


def build_partial_labels(text: str) -> list[Span]:
    """Return the `find_pattern_spans` matches, plus `UNSURE` spans for long numbers and at signs they don't cover."""
    matched = find_pattern_spans(text)
    covered = coverage_mask(matched, len(text))
    candidates = (match.span() for match in _SUSPICIOUS_PATTERN.finditer(text))
    return matched + [
        Span(UNSURE, start, end)
        for start, end in candidates
        if not all(covered[start:end])
    ]


def coverage_mask(spans: list[Span], length: int) -> bytearray:
    """Return a per-character mask that is 1 inside any span and 0 elsewhere."""
    covered = bytearray(length)
    for _, start, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return covered
