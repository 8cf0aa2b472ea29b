"""Rule-based detection of PII with unambiguous formats."""

import re
from collections.abc import Iterator
from typing import NamedTuple

STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "ssn", "iban", "secret")

# The lookbehinds are only an optimization: they avoid retrying inside a run that failed to match.
_MAILBOX_RE = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+@")
_DOMAIN_RE = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP_RE = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD_RE = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE_RE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NON_DIGITS_RE = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A text span given as code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def strict_spans(text: str) -> list[Span]:
    """Return each kind's leftmost non-overlapping matches that pass validation, grouped by kind."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP_RE, is_ipv4),
        (
            "card",
            _CARD_RE,
            lambda value: 16 <= len(extract_digits(value)) <= 19 and passes_luhn(value),
        ),
        ("phone", _PHONE_RE, lambda value: 8 <= len(extract_digits(value)) <= 15),
    ):
        matches = pattern.finditer(text)
        spans += [Span(kind, *match.span()) for match in matches if is_valid(match[0])]
    return spans


def extract_digits(value: str) -> str:
    """Return only the ASCII digits in ``value``."""
    return _NON_DIGITS_RE.sub("", value)


def passes_luhn(value: str) -> bool:
    """Return whether the digits in ``value`` pass the Luhn checksum."""
    digits = [int(digit) for digit in reversed(extract_digits(value))]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def is_ipv4(value: str) -> bool:
    """Return whether every dot-separated octet is at most 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _find_emails(text: str) -> Iterator[Span]:
    """Yield email spans, matching mailboxes and domains separately to guarantee linear time."""
    last_end = 0
    for mailbox in _MAILBOX_RE.finditer(text) if "@" in text else ():
        start = max(mailbox.start(), last_end)
        if start < mailbox.end() - 1 and (
            domain := _DOMAIN_RE.match(text, mailbox.end())
        ):
            last_end = domain.end()
            yield Span("email", start, last_end)
