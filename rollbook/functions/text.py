"""Case- and accent-insensitive text comparison for account data. Whitespace is significant.

Spark's `UNICODE_CI_AI` collation defines equality. Collated comparisons are cheap, but hashing and
sorting are many times slower than for plain strings, so large joins and aggregations use
`fold_text` instead, through `rollbook.operators.text_keys`.
"""

import string
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, collate, lit, lower, replace, translate, when

COLLATION = "UNICODE_CI_AI"

# Grave, acute, circumflex, tilde, macron, dot, diaeresis, ring, double acute, caron, cedilla and
# ogonek. The breve is excluded because it forms a distinct letter in Cyrillic.
_ACCENTS = "\u0300\u0301\u0302\u0303\u0304\u0307\u0308\u030a\u030b\u030c\u0327\u0328"
_LETTERS = (
    string.ascii_lowercase
    + "αβγδεζηθικλμνξοπρστυφχψω"
    + "абвгдежзийклмнопрстуфхцчшщъыьэюя"
)

# Most texts contain no other non-ASCII letters, and replacing these is faster than `translate`.
_COMMON_ACCENTED_LETTERS = "áéíóúüñ"

# Folded characters that the collation treats as pairwise distinct: printable ASCII, the Greek and
# Cyrillic alphabets, unified Han ideographs, and pictographs.
_DISTINCT_CHARACTERS = (
    r" -~α-ρσ-ωа-я\x{4E00}-\x{9FFF}\x{20000}-\x{2A6DF}\x{1F300}-\x{1F64F}"
)


def _strip_accents(character: str) -> str:
    parts = unicodedata.normalize("NFD", character.casefold())
    return unicodedata.normalize(
        "NFC", "".join(part for part in parts if part not in _ACCENTS)
    )


_FOLD_MAP = {
    character: letter
    for character in map(chr, [*range(0x41, 0x180), *range(0x386, 0x460)])
    if (letter := _strip_accents(character)) != character
    and len(letter) == 1
    and letter in _LETTERS
}


def as_column(value: Column | str) -> Column:
    """Convert a column or column name to a Column, as Spark's built-in functions do."""
    return col(value) if isinstance(value, str) else value


def collated(text: Column | str) -> Column:
    """Apply the collation to the text, for comparisons and low-cardinality grouping."""
    return collate(text, COLLATION)


def fold_text(text: Column | str) -> Column:
    """Lowercase Latin, Greek and Cyrillic letters and strip their accents."""
    translated = translate(
        text, "".join(_FOLD_MAP) + _ACCENTS, "".join(_FOLD_MAP.values())
    )
    fast_path_text = as_column(text)
    for letter in _COMMON_ACCENTED_LETTERS:
        fast_path_text = replace(fast_path_text, lit(letter), lit(_FOLD_MAP[letter]))
    return when(_has_uncommon_characters(text), translated).otherwise(
        lower(fast_path_text)
    )


def needs_collation(text: Column | str) -> Column:
    """Return whether the text has a character that `fold_text` can't normalise, such as `ß` or `ø`.

    Texts without such characters are equal under the collation if and only if their folded forms
    are equal.
    """
    return _has_uncommon_characters(text) & fold_text(text).rlike(
        f"[^{_DISTINCT_CHARACTERS}]"
    )


def fold_or_null(text: Column | str) -> Column:
    """Return the folded text, or null if it requires a collated comparison."""
    return when(~needs_collation(text), fold_text(text))


def _has_uncommon_characters(text: Column | str) -> Column:
    return as_column(text).rlike(f"[^ -~{_COMMON_ACCENTED_LETTERS}]")


def canonicalise(text: Column | str, canonical_values: Sequence[str]) -> Column:
    """Return the canonical value matching the text, or null. Exact matches skip the collation."""
    text = as_column(text)
    collated_text = collated(text)
    result = when(text.isin(*canonical_values), text)
    for value in canonical_values:
        result = result.when(collated_text == value, value)
    return result


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null or empty. Whitespace-only text doesn't count as blank."""
    text = as_column(text)
    return text.isNull() | (text == "")
