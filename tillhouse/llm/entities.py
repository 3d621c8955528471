"""Detect PII in text and generate a surrogate of the same kind and format for each entity."""

import hmac
import re
import unicodedata
from collections.abc import Iterator, Mapping, Sequence
from hashlib import shake_256
from itertools import count
from string import ascii_lowercase, digits, hexdigits

import regex

from tillhouse.llm.identifiers import (
    IPV6_GROUP_PATTERN,
    NUMERIC_KINDS,
    Mention,
    append_luhn_digit,
    build_iban,
    extract_digits,
    find_identifiers,
    normalize_identifier,
)

# Common given names by script and gender, used to recognize consecutive capitalized words as a person's name.
GIVEN_NAMES = {
    (
        "LATIN",
        "female",
    ): "Alice Anna Camille Carmen Claire Emma Greta Isabel Julia Laura Lucía Maria Mary Sarah Sophie",
    (
        "LATIN",
        "male",
    ): "Carlos Daniel David Diego James John José Jürgen Klaus Louis Michael Paul Pierre Robert Thomas",
    (
        "CYRILLIC",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "CYRILLIC",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("GREEK", "female"): "Αικατερίνη Βασιλική Ειρήνη Ελένη Μαρία Σοφία",
    ("GREEK", "male"): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
# Per-script consonants, vowels and given-name suffixes used to generate synthetic names.
LETTERS_BY_SCRIPT = {
    "LATIN": ("bdfgklmnprstv", "aeiou"),
    "CYRILLIC": ("бвгдзклмнпрст", "аеиоу"),
    "GREEK": ("βγδκλμνπρτ", "αειο"),
}
NAME_SUFFIXES = {
    ("LATIN", "female"): "a",
    ("LATIN", "male"): "o",
    ("CYRILLIC", "female"): "а",
    ("CYRILLIC", "male"): "",
    ("GREEK", "female"): "α",
    ("GREEK", "male"): "ος",
}

NAME_LIST_ATTEMPTS = 4
ATTEMPTS_PER_LENGTH = 8

NAME_PATTERN = r"\p{Lu}[\p{L}\p{M}]*(?:['’-]\p{Lu}[\p{L}\p{M}]+)*(?<=[\p{L}\p{M}]{2})\b"
CAPITALIZED_WORD_PATTERN = regex.compile(rf"\b{NAME_PATTERN}")
# Honorifics, and the particles that can appear between the parts of a name.
TITLES = set(
    "Mr Mrs Ms Miss Mx Sir Dr Prof Herr Frau Mme Mlle Monsieur Madame Sra Señor Señora".split()
)
NAME_PARTICLES = "al bin da de del della den der di dos du ibn la le van von zu".split()
NEXT_NAME_PATTERN = rf" (?:\p{{Lu}}\. ){{0,3}}(?:(?:{'|'.join(NAME_PARTICLES)}) ){{0,2}}({NAME_PATTERN})"
NAME_CONTINUATION_PATTERN = regex.compile(rf"\.?(?:{NEXT_NAME_PATTERN}){{1,4}}")
# Gender and case suffixes of Russian and Greek surnames. The suffix is preserved and only the stem is replaced.
INFLECTION_PATTERN = re.compile(
    r"(?<=..)(?:(?:ов|ев|ин)(?:а|у|е|ой|ым)?|ск(?:ий|ая|ой|ого)|[οόηήαά]ς|ο[υύ]|[ηήαά])$"
)


class PiiEntities:
    """Detect and pseudonymize names, emails, street and IP addresses, secrets, IBANs, SSNs, and phone and card numbers.

    Names are classified independently of context, so each maps to the same surrogate everywhere: a name in
    ``given_names`` is a given name, and any other is treated as a surname.
    """

    def __init__(self, given_names: Mapping[tuple[str, str], str] = GIVEN_NAMES):
        self._lists = {
            style: names.lower().split() for style, names in given_names.items()
        }
        self._styles = {
            name: style for style, names in self._lists.items() for name in names
        }

    def find(self, text: str) -> Iterator[Mention]:
        """Yield mentions in text order, resolving overlaps by earliest start and then longest span."""
        last_end = 0
        mentions = [*find_identifiers(text), *self._names(text)]
        for mention in sorted(mentions, key=lambda m: (m.start, -m.end)):
            if mention.start >= last_end:
                last_end = mention.end
                yield mention

    def surrogate(self, key: bytes, kind: str, value: str, attempt: int) -> str:
        """Generate a surrogate that is unpredictable without the key. Later attempts get longer to resolve collisions."""
        rng = _KeyedRandom(key, f"{kind} {attempt} {value}")
        extra_length = attempt // ATTEMPTS_PER_LENGTH
        if kind == "given_name":
            style = self._styles[value]
            if attempt < NAME_LIST_ATTEMPTS:
                return rng.pick(self._lists[style])
            return rng.like(value[0] * (5 + 2 * extra_length)) + NAME_SUFFIXES.get(
                style, ""
            )
        if kind == "surname":
            return rng.like(value + value[0] * extra_length)
        if kind == "email":
            prefix, dot, tld = value.rpartition(".")
            return rng.like("x" * extra_length + prefix) + dot + tld
        if kind == "ip":
            widths = [len(octet) for octet in value.split(".")] + [3] * (
                extra_length - 1
            )
            ranges = (
                (
                    range(1, 224)
                    if extra_length
                    else range(10 ** (width - 1), min(10**width, 224))
                )
                for width in widths
            )
            return ".".join(str(rng.pick(octet_range)) for octet_range in ranges)
        if kind == "ipv6":
            return IPV6_GROUP_PATTERN.sub(
                lambda group: rng.hex_number(4 if extra_length else len(group[0])),
                value,
            )
        if kind == "street":
            return rng.pick(digits[1:]) + rng.like(value[1:] + value[-1] * extra_length)
        if kind == "card":
            return append_luhn_digit(
                value[0] + rng.like(value[2:] + "0" * extra_length)
            )
        if kind == "iban":
            return build_iban(
                value[:2], rng.like(value[4:] + "0" * extra_length).upper()
            )
        if kind in NUMERIC_KINDS:
            return rng.pick("2345") + rng.like(value[1:] + "0" * extra_length)
        letters = "abcdef" if set(value) <= set(hexdigits) else ascii_lowercase
        charsets = (digits, letters, letters.upper())
        options = (
            next(
                (charset for charset in charsets if char in charset),
                _replacement_characters(char, 0),
            )
            for char in value + "0" * extra_length
        )
        return "".join(map(rng.pick, options))

    def _names(self, text: str) -> Iterator[Mention]:
        """Find names that start with a title or known given name, then yield every occurrence of their parts."""
        words = list(CAPITALIZED_WORD_PATTERN.finditer(text))
        person_names = set()
        for word in words:
            is_given_name = word[0].lower() in self._styles and not text.startswith(
                ".", word.end()
            )
            if (is_given_name or word[0] in TITLES) and (
                continuation := NAME_CONTINUATION_PATTERN.match(text, word.end())
            ):
                person_names.update(
                    self._name(token)
                    for token in (word[0], *continuation.captures(1))
                    if token not in TITLES
                )
        for word in words if person_names else ():
            kind, value = self._name(word[0])
            if (kind, value) in person_names:
                yield Mention(
                    word.start(),
                    word.end() - len(word[0].lower()) + len(value),
                    kind,
                    value,
                )

    def _name(self, word: str) -> tuple[str, str]:
        word = word.lower()
        return (
            ("given_name", word)
            if word in self._styles
            else ("surname", INFLECTION_PATTERN.sub("", word))
        )


def match_original_format(original: str, kind: str, surrogate: str) -> str:
    """Format a surrogate to match the original mention's separators and country prefix, or its letter case."""
    if kind in NUMERIC_KINDS:
        return _copy_separators(
            original,
            extract_digits(original)[: -len(normalize_identifier(kind, original))]
            + surrogate,
        )
    if kind == "iban":
        return _copy_separators(original, surrogate)
    if kind == "ipv6":
        groups = iter(
            IPV6_GROUP_PATTERN.findall(
                surrogate.upper() if original.isupper() else surrogate
            )
        )
        return re.sub(
            rf"(?i)0*{IPV6_GROUP_PATTERN.pattern}",
            lambda match: next(groups).zfill(len(match[0])),
            original,
        )
    if kind == "secret":
        return surrogate
    if original.isupper():
        return surrogate.upper()
    return "".join(
        new.upper() if old.isupper() else new
        for old, new in zip(original.ljust(len(surrogate)), surrogate)
    )


class _KeyedRandom:
    """Deterministic pseudorandom generator seeded with the HMAC of a message under a key."""

    def __init__(self, key: bytes, message: str):
        seed = hmac.digest(key, message.encode(), "sha256")
        blocks = (
            shake_256(seed + counter.to_bytes(8)).digest(128) for counter in count()
        )
        self._numbers = (
            int.from_bytes(block[offset : offset + 4])
            for block in blocks
            for offset in range(0, len(block), 4)
        )

    def pick(self, options: Sequence):
        return options[next(self._numbers) % len(options)]

    def hex_number(self, width: int) -> str:
        return f"{self.pick(range(16 ** (width - 1), 16**width)):x}"

    def like(self, value: str) -> str:
        """Replace each digit with a random digit and each letter with a random letter of the same script."""
        return "".join(
            self.pick(_replacement_characters(char, position))
            for position, char in enumerate(value)
        )


def _copy_separators(original: str, characters: str) -> str:
    replacements = iter(characters)
    return "".join(
        next(replacements) if char.isalnum() else char for char in original
    ) + "".join(replacements)


def _replacement_characters(character: str, position: int) -> Sequence[str]:
    if not character.isalpha():
        return digits if character.isdigit() else character
    script = _get_script(character)
    if script in LETTERS_BY_SCRIPT:
        return LETTERS_BY_SCRIPT[script][position % 2]
    block = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    return [
        char
        for char in block
        if char.isalpha() and _get_script(char) == script and char == char.lower()
    ] or character


def _get_script(character: str) -> str:
    return unicodedata.name(character, "").partition(" ")[0]
