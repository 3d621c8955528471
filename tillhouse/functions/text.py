"""Text cleaning and matching."""

import re

from tillhouse.functions.general import literal

# A word starts after ASCII whitespace or punctuation other than an apostrophe.
WORD_START_PATTERN = r"(?<=[\s\p{Punct}&&[^']])"

ALPHANUMERIC_PATTERN = r"[\p{L}\p{N}]"


def normalized(text: str) -> str:
    """Trim and lowercase the text."""
    return f"lower(trim({text}))"


def slug(text: str) -> str:
    """Lowercase the text and replace each space with an underscore."""
    return f"replace(lower({text}), ' ', '_')"


def digits(text: str) -> str:
    """Remove all characters except ASCII digits."""
    return f"regexp_replace({text}, '[^0-9]+', '')"


def title_case(text: str) -> str:
    """Trim the text and capitalize each word. Unlike ``initcap``, this converts ``x-ray`` to ``X-Ray``."""
    words = f"split(trim({text}), {literal(WORD_START_PATTERN)})"
    return f"array_join(transform({words}, word -> upper(left(word, 1)) || lower(substr(word, 2))), '')"


def contains_word(text: str, word: str) -> str:
    """Build a predicate for a whole-word match, ignoring ASCII case."""
    whole_word_pattern = f"(?i)(?:^|[^{ALPHANUMERIC_PATTERN}]){re.escape(word)}(?!{ALPHANUMERIC_PATTERN})"
    # Check for the substring first: it is much faster than the regex and eliminates most rows.
    return f"(contains(lower({text}), {literal(word.lower())}) AND regexp_like({text}, {literal(whole_word_pattern)}))"
