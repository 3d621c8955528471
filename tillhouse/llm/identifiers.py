"""Pattern-based PII detection for contact details, account numbers, network addresses and secrets."""

import re
from collections.abc import Iterator
from ipaddress import AddressValueError, IPv6Address
from string import digits
from typing import NamedTuple

import regex

# Identifier kinds that consist only of digits, ignoring separators.
NUMERIC_KINDS = ("card", "ssn", "phone")
# Street name suffixes.
STREET_TYPES = (
    "Street",
    "Road",
    "Avenue",
    "Boulevard",
    "Lane",
    "Drive",
    "Square",
    "St",
    "Rd",
    "Ave",
    "Blvd",
)
MIN_IBAN_LENGTH = 15

OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
NUMBER_PATTERN = re.compile(
    rf"""(?=[\d+(])(?<![\w+])(?<!\d[.-])(?:
        (?P<ip>(?:{OCTET_PATTERN}\.){{3}}{OCTET_PATTERN})
        | (?P<card>[3-6]\d{{3}}(?:(?:[ -]?\d{{4}}){{3}}|[ -]?\d{{6}}[ -]?\d{{5}}))
        | (?P<ssn>\d{{3}}-\d\d-\d{{4}})
        | (?P<phone>
            (?:\+?1[ .-]?)?(?:\(\d{{3}}\)[ ]?|\d{{3}}[ .-])\d{{3}}[ .-]\d{{4}}
            | \+\d(?:[ ().-]{{0,2}}\d){{7,14}}
            | 0[1-9](?:(?P<gap>[ .-])\d\d(?:(?P=gap)\d\d){{3}}|\d[ -]\d{{4}}[ -]\d{{4}}|\d{{1,3}}[ /-]\d{{6,8}})
        )
    )(?!\w|[.-]\d)""",
    re.VERBOSE | re.ASCII,
)
IBAN_PATTERN = re.compile(
    r"(?P<iban>[A-Z](?<!\w.)[A-Z]\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?)\b",
    re.ASCII,
)
IPV6_PATTERN = re.compile(
    r"(?<![\w:])(?P<ipv6>(?:[\da-f]{0,4}:){2,7}(?:[\da-f]{1,4}|:))(?!\w|[.:]\w)",
    re.ASCII | re.I,
)
IPV6_PREFILTER_PATTERN = re.compile(r":[\da-f]{0,4}:", re.ASCII | re.I)
IPV6_GROUP_PATTERN = re.compile(r"[1-9a-f][\da-f]*", re.ASCII | re.I)
STREET_TYPE_PATTERN = re.compile(rf" (?:{'|'.join(STREET_TYPES)})\b")
STREET_PATTERN = regex.compile(
    r"\b(?P<street>[1-9][0-9]{0,4}[A-Z]?(?: \p{Lu}\p{L}++){1,3}?)"
    + STREET_TYPE_PATTERN.pattern
)

# Match URL passwords first, since password@host would otherwise be detected as an email address.
EMAIL_OR_URL_PASSWORD_PATTERN = re.compile(
    r"://[^\s:/@]*+:(?P<secret>[^\s/@]++)@|(?<![\w.%+-])(?P<email>[\w.%+-]++@(?:[\w-]++\.)+[^\W\d_]{2,})"
)
PREFIXED_SECRET_PATTERNS = [
    re.compile(r"AKIA(?P<secret>[0-9A-Z]{16})\b"),
    re.compile(r"gh[opsu]_(?P<secret>[0-9A-Za-z]{36})\b"),
    re.compile(
        r"Bearer (?P<secret>(?=[\w.+/-]{0,256}\d)[\w+/-]{16,}(?:\.[\w+/-]+)*)", re.ASCII
    ),
]
ASSIGNED_SECRET_PATTERNS = [
    re.compile(
        r"""[=:][ ]*["']?(?P<secret>(?=[\w+/-]{0,256}\d)[\w+/-]{8,})""", re.ASCII
    ),
    re.compile(r"""[=:][ ]*(["'])(?P<secret>[^\s"']{6,256})\1"""),
]
SECRET_LABEL_PATTERN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?[ ]*$""", re.I
)


class Mention(NamedTuple):
    """An entity's span in a text. All mentions of an entity share the same ``kind`` and normalized ``value``."""

    start: int
    end: int
    kind: str
    value: str


def find_identifiers(text: str) -> Iterator[Mention]:
    """Yield identifier mentions, unordered and possibly overlapping. Numbers with invalid check digits are skipped."""
    for match in _find_candidates(text):
        kind = match.lastgroup
        if raw_value := _validate_candidate(kind, match[kind]):
            yield Mention(
                match.start(kind),
                match.start(kind) + len(raw_value),
                kind,
                normalize_identifier(kind, raw_value),
            )


def normalize_identifier(kind: str, raw_value: str) -> str:
    """Return the canonical form of an identifier. Phone numbers are stripped of their country or trunk prefix."""
    if kind == "phone" and re.match(r"\+[^1]", raw_value):
        return extract_digits(raw_value)[2:]
    if kind == "phone":
        return (
            extract_digits(raw_value)[1:]
            if raw_value.startswith("0")
            else extract_digits(raw_value)[-10:]
        )
    if kind in NUMERIC_KINDS:
        return extract_digits(raw_value)
    if kind == "iban":
        return raw_value.replace(" ", "")
    if kind == "ipv6":
        return ":".join(
            f"{int(group, 16):x}"
            for group in IPv6Address(raw_value).packed.hex(":", 2).split(":")
        )
    return raw_value.lower() if kind in ("email", "street") else raw_value


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return "".join(filter(digits.__contains__, text))


def append_luhn_digit(payload: str) -> str:
    """Append the Luhn check digit to a string of digits."""
    total = sum(
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(payload), 1)
    )
    return payload + str(-total % 10)


def build_iban(country: str, account: str) -> str:
    """Build an account's IBAN with ISO 7064 check digits."""
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{country}{98 - number % 97:02}{account}"


def _find_candidates(text: str) -> Iterator[re.Match]:
    """Yield matches whose ``lastgroup`` is the identifier kind. Slower patterns run only if a cheap prefilter passes."""
    assignments = (
        match
        for pattern in ASSIGNED_SECRET_PATTERNS
        for match in pattern.finditer(text)
    )
    yield from (
        match
        for match in assignments
        if SECRET_LABEL_PATTERN.search(text, match.start() - 16, match.start())
    )
    patterns = list(PREFIXED_SECRET_PATTERNS)
    if "@" in text:
        patterns.append(EMAIL_OR_URL_PASSWORD_PATTERN)
    if any(digit in text for digit in digits):
        patterns += NUMBER_PATTERN, IBAN_PATTERN
        patterns += (
            pattern
            for prefilter, pattern in (
                (IPV6_PREFILTER_PATTERN, IPV6_PATTERN),
                (STREET_TYPE_PATTERN, STREET_PATTERN),
            )
            if prefilter.search(text)
        )
    for pattern in patterns:
        yield from pattern.finditer(text)


def _validate_candidate(kind: str, raw_value: str) -> str | None:
    """Return the valid prefix of a match, or None. The IBAN pattern can overmatch short trailing words."""
    if kind == "card":
        number = extract_digits(raw_value)
        return raw_value if number == append_luhn_digit(number[:-1]) else None
    if kind == "iban":
        iban = normalize_identifier(kind, raw_value)
        if len(iban) < MIN_IBAN_LENGTH:
            return None
        return (
            raw_value
            if iban == build_iban(iban[:2], iban[4:])
            else _validate_candidate(kind, raw_value.rpartition(" ")[0])
        )
    if kind == "ipv6":
        try:
            # Fewer than three non-zero groups don't identify a user's host, and are usually slice or scope syntax in code.
            return (
                raw_value
                if len(
                    IPV6_GROUP_PATTERN.findall(normalize_identifier(kind, raw_value))
                )
                > 2
                else None
            )
        except AddressValueError:
            return None
    return raw_value
