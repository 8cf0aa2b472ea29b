"""Find candidate PII spans and extract numeric features from their format and context."""

import ipaddress
import re
from collections.abc import Iterator

from marquee.llm.pii.strict import KINDS, Span, is_ipv4, passes_luhn

_PII_HINT_RE = re.compile(r"(?i)[0-9@]|[\[(]at[\])]| dot |:[a-f]*:")
_LONG_TOKEN_RE = re.compile(r"[A-Za-z0-9_+/-]{16,}")
_KEY_PREFIX_RE = re.compile(r"(?<![A-Za-z])(?:AKIA|ghp_|sk-|sk_live_)")

# Every candidate contains a match for this pattern, so most texts can be skipped early.
PREFILTER_PATTERN = f"{_PII_HINT_RE.pattern}|{_LONG_TOKEN_RE.pattern}"

_AT_PATTERN = r"(?: ?@ ?| ?[\[(]at[\])] ?| at )"
_DOT_PATTERN = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_PATTERNS = {
    "email": re.compile(
        rf"(?<![\w.%+-])(?=([\w.%+-]+{_AT_PATTERN}[\w-]+(?:{_DOT_PATTERN}[\w-]+){{1,8}}))",
        re.I,
    ),
    "ip": re.compile(
        r"(?<![\w:])([0-9a-f]{0,4}(?::[0-9a-f]{0,4}){2,7})(?![\w:])", re.I
    ),
    "iban": re.compile(
        r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)\b"
    ),
}
_NUMBER_RE = re.compile(r"[+(]{0,2}[0-9]+(?:[ ()./-]{1,2}[0-9]+)*")
_DIGIT_GROUP_RE = re.compile(r"[+(]{0,2}([0-9]+)")
_DOTTED_QUAD_RE = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DIGIT_COUNTS_BY_KIND = {
    "phone": range(7, 16),
    "card": range(13, 20),
    "ssn": range(9, 10),
}
_MAX_DIGIT_GROUPS = 7

# Context keywords that indicate PII, and those that indicate non-PII numbers and codes.
PII_KEYWORDS = {
    "email": ("mail", "email", "contact", "write", "correo", "courriel"),
    "ip": ("ip", "host", "client", "login", "address"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "telefon",
        "téléphone",
        "teléfono",
    ),
    "ssn": ("ssn", "social", "security"),
    "iban": ("iban", "account", "konto", "compte", "cuenta"),
    "secret": ("token", "key", "secret", "password", "bearer"),
}
NON_PII_KEYWORDS = (
    *("order", "invoice", "tracking", "serial", "part", "isbn", "doi", "page", "pages"),
    *("version", "release", "build", "section", "commit", "sha", "checksum"),
    *("total", "price", "population", "date", "timestamp"),
)
_CONTEXT_CHARS = 32
_LETTERS_RE = re.compile(r"[^\W\d_]+")
_ALPHANUMERIC_RE = re.compile(r"[^\W_]+")
_SEPARATORS = " .-/:(@[_"


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield candidate spans of every kind. They may overlap, and most are not PII."""
    for kind, pattern in _PATTERNS.items():
        matches = pattern.finditer(text)
        yield from (
            Span(kind, *match.span(1))
            for match in matches
            if _PII_HINT_RE.search(match[1])
        )
    tokens = _LONG_TOKEN_RE.finditer(text)
    yield from (
        Span("secret", *token.span()) for token in tokens if _may_be_secret(token)
    )
    for number in _NUMBER_RE.finditer(text):
        groups = list(_DIGIT_GROUP_RE.finditer(text, *number.span()))
        for index, first in enumerate(groups):
            digit_count = 0
            for last in groups[index : index + _MAX_DIGIT_GROUPS]:
                digit_count += len(last[1])
                kinds = [
                    kind
                    for kind, valid_counts in _DIGIT_COUNTS_BY_KIND.items()
                    if digit_count in valid_counts
                ]
                if _DOTTED_QUAD_RE.fullmatch(text, first.start(), last.end()):
                    kinds.append("ip")
                yield from (Span(kind, first.start(), last.end()) for kind in kinds)


def extract_span_features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: its kind, then format features, then context features."""
    value = text[span.start : span.end]
    run_lengths = [len(run) for run in _ALPHANUMERIC_RE.findall(value)] or [0]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    words_before = _get_preceding_words(text, span.start)
    return [
        KINDS.index(span.kind),
        len(value),
        sum(map(str.isdigit, value)),
        sum(map(str.islower, value)),
        sum(map(str.isupper, value)),
        len(set(value)),
        *(
            len(run_lengths),
            run_lengths[0],
            run_lengths[-1],
            min(run_lengths),
            max(run_lengths),
        ),
        *map(value.count, _SEPARATORS),
        value.count("(") - value.count(")"),
        "0(+".find(value[0]),
        _passes_validation(span.kind, value),
        _score_adjacency(before[::-1]),
        _score_adjacency(after),
        _score_keyword_proximity(words_before, PII_KEYWORDS[span.kind]),
        _score_keyword_proximity(words_before, NON_PII_KEYWORDS),
    ]


def iban_remainder(value: str) -> int:
    """Return the mod-97 remainder of an IBAN, which is 1 if the checksum is valid."""
    compact = value.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def _may_be_secret(token: re.Match) -> bool:
    """Check whether a long token contains a digit or API key prefix, or follows a secret keyword."""
    if _PII_HINT_RE.search(token[0]) or _KEY_PREFIX_RE.search(token[0]):
        return True
    return (
        _score_keyword_proximity(
            _get_preceding_words(token.string, token.start()), PII_KEYWORDS["secret"]
        )
        > 0
    )


def _get_preceding_words(text: str, start: int) -> list[str]:
    """Return the lowercased words in the context window before a span, nearest first."""
    return _LETTERS_RE.findall(text[max(start - _CONTEXT_CHARS, 0) : start].lower())[
        ::-1
    ]


def _passes_validation(kind: str, value: str) -> bool:
    if kind == "card":
        return passes_luhn(value)
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "secret" and not _PII_HINT_RE.search(value):
        # Only the prefix distinguishes an all-uppercase key from an uppercase word.
        return bool(_KEY_PREFIX_RE.search(value))
    if kind == "ip" and ":" in value:
        try:
            return not ipaddress.IPv6Address(value).is_unspecified
        except ValueError:
            return False
    return kind == "ip" and is_ipv4(value)


def _score_adjacency(context: str) -> int:
    """Score how tightly a span is attached to ``context``, which is read outwards from the span.

    Return 3 if it touches an alphanumeric character or ``+``, 2 if punctuation separates it from a
    digit, 1 if whitespace does, and 0 otherwise.
    """
    if context[:1].isalnum() or context.startswith("+"):
        return 3
    if any(map(str.isdigit, context[1:3])) and not context[1].isalpha():
        return 1 if context[0].isspace() else 2
    return 0


def _score_keyword_proximity(words: list[str], keywords: tuple[str, ...]) -> float:
    return next(
        (1 / distance for distance, word in enumerate(words, 1) if word in keywords), 0
    )
