"""PII span detection within a text: strict format matches, and candidate spans with their features."""

import re
from collections.abc import Iterator
from string import hexdigits
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "birth_date", "secret")

# Prefixes of well-known credential formats.
_KEY_PREFIXES = ("AKIA", "ASIA", "AIza", "ghp_", "gho_", "sk-", "sk_", "xox", "eyJ")

# Every span contains a match for this pattern, and no span crosses a line break.
PREFILTER_PATTERN = "|".join([r"[0-9@]|[\[( ]dot[\]) ]|[\[(]at[\])]", *_KEY_PREFIXES])

CONTEXT_CHARS = 24


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_card_number(value: str) -> bool:
    return 14 <= len(_extract_digits(value)) <= 19 and passes_luhn(
        _extract_digits(value)
    )


def _has_valid_octets(value: str) -> bool:
    octets = (part.lstrip("0") or "0" for part in re.findall("[0-9]+", value))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _passes_mod_97(value: str) -> bool:
    compact = value.replace(" ", "")
    if not re.fullmatch("[A-Z0-9]{15,34}", compact):
        return False
    return (
        int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97 == 1
    )


# Strict patterns and their validators. Where a second alternative consumes a run that starts no match,
# it doesn't affect the results, but keeps the search linear in the run's length.
_BASE_DETECTORS = {
    "email": (
        re.compile(
            r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
        ),
        bool,
    ),
    "ip": (re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"), _has_valid_octets),
    "card": (re.compile(r"([0-9](?:[ -]?[0-9])++)"), _is_card_number),
    "phone": (
        re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
        lambda value: 10 <= len(_extract_digits(value)) <= 15,
    ),
}

# Loose patterns tuned for recall. They overlap, and most of their matches may be false positives.
_AT = r"(?: ?(?:@|[\[(]at[\])]) ?| at )"
_DOT = r"(?:\.| ?[\[( ]dot[\]) ] ?)"
_CANDIDATE_PATTERNS = [
    (
        "email",
        rf"(?<![\w.+-])([\w.+-]{{1,64}}+{_AT}[\w-]++(?:{_DOT}[\w-]++)+)(?<![0-9])",
    ),
    ("ip", r"(?<![\w.])([0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3})(?![0-9])"),
    ("ip", r"(?<![\w:])([0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7})(?!\w)"),
    ("card", r"(?<![0-9])([0-9](?:[ ./-]?[0-9]){12,18})(?![0-9])"),
    ("phone", r"(?<![\w+(])(\+?\(?[0-9](?:[ ()./-]{0,2}[0-9]){6,14})(?![0-9])"),
    (
        "phone",
        r"(?<![\w+(])((?:\+[0-9]{1,3} ?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4})(?![0-9])",
    ),
    ("iban", r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ("national_id", r"(?<![0-9])([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?![0-9])"),
    ("birth_date", r"(?<![0-9])([0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4})(?![0-9])"),
    ("secret", r"(?<![A-Za-z0-9_+/-])(?=[A-Za-z_+/-]*+[0-9])([A-Za-z0-9_+/-]{12,})"),
    ("secret", rf"\b((?:{'|'.join(_KEY_PREFIXES)})[A-Za-z0-9_-]{{16,}})"),
    ("secret", r"""[=:] ?["']?((?=[^\s"'0-9]{0,64}+[0-9])[^\s"']{6,64})"""),
]
_CANDIDATE_REGEXES = [
    (kind, re.compile(pattern)) for kind, pattern in _CANDIDATE_PATTERNS
]

# Keywords before a span that indicate its type: secret, phone, payment, identity, birth date, address, or non-PII.
_CONTEXT_REGEXES = [
    re.compile(rf"(?<![a-z])(?:{keywords})")
    for keywords in (
        "passw|pwd|secret|token|key|bearer|auth",
        "phone|tel|call|mobile|fax",
        "card|visa|iban|account",
        "ssn|social|passport|tax",
        "born|birth|dob",
        "ip|host|client|mail|contact",
        "version|release|order|invoice|isbn|commit|sha|md5|checksum|page|ref|serial|price|total|date|published|id",
    )
]


def find_candidate_lines(text: str) -> Iterator[tuple[int, str]]:
    """Yield ``(offset, line)`` for each line that could contain a span."""
    offset = 0
    for line in text.split("\n"):
        if re.search(PREFILTER_PATTERN, line):
            yield offset, line
        offset += len(line) + 1


def find_base_spans(line: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each strict pattern, excluding those that fail validation."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _BASE_DETECTORS.items()
        if kind != "email" or "@" in line
        for match in pattern.finditer(line)
        if match[1] and is_valid(match[1])
    ]


def _extract_features(line: str, start: int, end: int) -> list[float]:
    value = line[start:end]
    before = line[max(start - CONTEXT_CHARS, 0) : start]
    after = line[end : end + 2]
    digits = _extract_digits(value)
    digit_groups = re.findall("[0-9]+", value) or [""]
    format_features = [
        len(value),
        len(digits),
        len(digits) / len(value),
        sum(map(str.islower, value)) / len(value),
        sum(map(str.isupper, value)) / len(value),
        len(set(value)),
        len(digit_groups),
        len(digit_groups[0]),
        len(digit_groups[-1]),
        *map(value.count, " .-/:(+"),
        value.startswith("0"),
        value.startswith(_KEY_PREFIXES),
        not value.strip(hexdigits),
        passes_luhn(digits),
        _has_valid_octets(value),
        _passes_mod_97(value),
    ]
    context_features = [
        before.rstrip("\"' ").endswith(("=", ":")),
        before[-1:].isalnum() or after[:1].isalnum(),
        any(map(str.isdigit, before[-2:])),
        any(map(str.isdigit, after)),
        *(bool(pattern.search(before.lower())) for pattern in _CONTEXT_REGEXES),
    ]
    return format_features + context_features


def candidates(line: str) -> Iterator[tuple[Span, list[float]]]:
    """Yield each candidate span with its features: the matching pattern (one-hot), its format and its context."""
    for pattern_idx, (kind, pattern) in enumerate(_CANDIDATE_REGEXES):
        for match in pattern.finditer(line):
            pattern_one_hot = [pattern_idx == i for i in range(len(_CANDIDATE_REGEXES))]
            yield Span(kind, *match.span(1)), pattern_one_hot + _extract_features(
                line, *match.span(1)
            )
