"""Extract high-confidence and candidate PII spans from text. Offsets are in code points."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import regex

BASE_KINDS = ("email", "ip", "card", "phone")

# Prefilters: every span contains a match for one of these, so texts with no match can be skipped.
DIGIT_PATTERN = "[0-9]"
AT_SIGN_PATTERN = r"@|[\[(]at[\])]"
NAME_PATTERN = r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}|\b(Mr|Mrs|Ms|Dr|Prof|Mme|Sr|Sra)\. "

_CONTEXT_LENGTH = 40
_EMAIL_LOCAL_PART = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Loose patterns for PII candidates. If several match at the same offset, the first takes priority.
_NUMERIC_PATTERNS = {
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    "card": r"\d{13,19}|\d{4}(?:[ .-]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    "ip": r"\d{1,3}(?:\.\d{1,3}){3}|(?:[\da-fA-F]{1,4}::?){2,7}[\da-fA-F]{1,4}",
    "national_id": r"\d{3}-\d\d-\d{4}",
    "birth_date": r"\d\d?[./-]\d\d?[./-]\d{4}|\d{4}-\d\d-\d\d",
    "phone": r"(?:\+\d{1,3} ?)?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{2,4}(?:[ .-]\d{2,4}){1,3}|\d{9,12}",
    "address": r"\d{1,5},?(?: \p{Ll}{2,9}){0,3}(?: \p{Lu}\p{Ll}{1,20}){1,3}",
    "secret": r"(?=[A-Za-z_-]{0,40}\d)[A-Za-z\d_-]{20,200}",
}
_ANY_NUMERIC = "|".join(
    f"(?P<{kind}>{pattern})" for kind, pattern in _NUMERIC_PATTERNS.items()
)
_LOOSE_NUMERIC = regex.compile(rf"(?<![\w.@-])(?:{_ANY_NUMERIC})(?![\w@]|\.\d)")
_LOOSE_EMAIL = regex.compile(
    r"(?<![\w.+-])(?P<email>[\w.+-]{1,64}+(?:@| ?[\[(]at[\])] ?)"
    r"[\w-]{1,63}(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}){1,8})"
)
_LOOSE_NAME = regex.compile(
    r"\b(?P<name>(?:Mr|Mrs|Ms|Dr|Prof|Mme|Sr|Sra)\.(?: \p{Lu}\p{Ll}{1,20}){1,2}"
    r"|(\p{Lu}\p{Ll}{1,20}) (?!\2\b)\p{Lu}\p{Ll}{1,20}(?:-\p{Lu}\p{Ll}{1,20})?)\b"
)

KINDS = tuple(dict.fromkeys([*BASE_KINDS, *_NUMERIC_PATTERNS, "name"]))


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class Candidate(NamedTuple):
    """A potential PII span with its surrounding context.

    ``is_valid`` is null for kinds without a validator. ``is_new`` is false if base spans fully
    cover the candidate.
    """

    kind: str
    start: int
    end: int
    value: str
    before: str
    after: str
    is_valid: bool | None
    is_new: bool


def find_base_spans(text: str) -> list[Span]:
    """Find email addresses, IPv4 addresses, card numbers and international phone numbers.

    Matches are leftmost and non-overlapping within each kind; any that fail validation are dropped.
    """
    detectors = (
        ("ip", _IP, _is_ipv4),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    )
    return [
        *_find_emails(text),
        *(
            Span(kind, *match.span())
            for kind, pattern, validator in detectors
            for match in pattern.finditer(text)
            if validator(match[0])
        ),
    ]


def candidates(
    text: str,
    base_spans: list[Span],
    has_digit: bool,
    has_at_sign: bool,
    has_name: bool,
) -> Iterator[Candidate]:
    """Yield a candidate for each match of the loose PII patterns in ``text``."""
    is_covered = bytearray(len(text))
    for _, start, end in base_spans:
        is_covered[start:end] = b"\1" * (end - start)
    searches = (
        (_LOOSE_NUMERIC, has_digit),
        (_LOOSE_EMAIL, has_at_sign),
        (_LOOSE_NAME, has_name),
    )
    for pattern in (pattern for pattern, may_match in searches if may_match):
        for match in pattern.finditer(text, overlapped=pattern is _LOOSE_NAME):
            kind, (start, end) = match.lastgroup, match.span()
            yield Candidate(
                kind,
                start,
                end,
                value=match[0],
                before=text[max(start - _CONTEXT_LENGTH, 0) : start],
                after=text[end : end + _CONTEXT_LENGTH],
                is_valid=_VALIDATORS[kind](match[0]) if kind in _VALIDATORS else None,
                is_new=0 in is_covered[start:end],
            )


def _find_emails(text: str) -> Iterator[Span]:
    """Find email addresses by matching the local part backwards from each domain.

    A forward search would take quadratic time on a long run of letters.
    """
    prev_end = 0
    for domain in _EMAIL_DOMAIN.finditer(text):
        if local_part := _EMAIL_LOCAL_PART.match(text, prev_end, domain.start()):
            yield Span("email", local_part.start(), domain.end())
            prev_end = domain.end()


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if character.isdecimal()]


def _is_ipv4(value: str) -> bool:
    octets = (octet.lstrip("0").zfill(3) for octet in value.split("."))
    return all(len(octet) == 3 and octet <= "255" for octet in octets)


def _is_card(value: str) -> bool:
    """Return whether the value has 14 to 19 digits and a valid Luhn checksum."""
    digits = _extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


def _is_phone(value: str) -> bool:
    return 10 <= len(_extract_digits(value)) <= 15


def _is_ip(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def _is_iban(value: str) -> bool:
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "card": _is_card,
    "ip": _is_ip,
    "iban": _is_iban,
}
