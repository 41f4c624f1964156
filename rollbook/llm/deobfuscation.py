"""Transducers that deobfuscate identifiers and track character offsets into the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import cache

# Cyrillic and Greek homoglyphs, followed by their Latin equivalents in the same order.
_LOOKALIKES = (
    "АВЕКМНОРСТУХЅІЈаеорсухѕіјһԁԛԝ" "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧαικνορυ",
    "ABEKMHOPCTYXSIJaeopcyxsijhdqw" "ABEZHIKMNOPTYXaikvopu",
)

# The digits from 0 to 9 in English, Spanish, French and German.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
)
_DIGITS = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT = f"(?:{'|'.join(_DIGITS)})"


def _bracketed_pattern(words: str) -> str:
    return rf" ?[\[({{<] ?(?:{words}) ?[\])}}>] ?"


_DOT = (
    "(?:" + _bracketed_pattern(r"dot|punto|point|punkt|\.") + "| (?:dot|punto|punkt) )"
)
_AT = "(?:" + _bracketed_pattern("at|arroba|arobase|@") + "| (?:arroba|arobase|@) )"
_LABEL = "[a-z0-9-]+"


@dataclass
class Alignment:
    """Ordered replacements that map offsets in a rewritten text back to its source."""

    starts: list[int] = field(default_factory=list)
    # (end in the rewritten text, source start, source end) for each replacement.
    edits: list[tuple[int, int, int]] = field(default_factory=list)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the rewritten text to its span in the source text."""
        return self._source_of(start)[0], self._source_of(end - 1)[1]

    def _source_of(self, offset: int) -> tuple[int, int]:
        num_edits = bisect_right(self.starts, offset)
        end, source_start, source_end = (
            self.edits[num_edits - 1] if num_edits else (0, 0, 0)
        )
        if offset < end:
            return source_start, source_end
        return source_end + offset - end, source_end + offset - end + 1


@dataclass(frozen=True)
class Transducer:
    """Replaces each match of `pattern` with `output(match)`, unless that returns None.

    Applies only to texts that match `trigger`, a prefilter regex without lookaround that Arrow
    evaluates over a whole block of texts in linear time.
    """

    trigger: str
    pattern: str
    output: Callable[[re.Match], str | None]

    def rewrite(self, text: str) -> tuple[str, Alignment]:
        """Return the rewritten text and its alignment with the input."""
        parts = []
        alignment = Alignment()
        source_pos = 0
        output_pos = 0
        for match in re.finditer(self.pattern, text):
            if (replacement := self.output(match)) is not None:
                parts += text[source_pos : match.start()], replacement
                alignment.starts.append(output_pos + match.start() - source_pos)
                output_pos = alignment.starts[-1] + len(replacement)
                source_pos = match.end()
                alignment.edits.append((output_pos, *match.span()))
        return "".join([*parts, text[source_pos:]]), alignment


@cache
def standard_transducers() -> tuple[Transducer, ...]:
    """Return transducers for homoglyphs and spelled-out digits, `+`, `@` and `.`, in run order."""
    ascii_map = _build_ascii_map()
    separator = f"(?:[ ().-]+|{_DOT})"
    return (
        Transducer(
            f"[{''.join(ascii_map)}]",
            r"[^\x00-\x7f]",
            lambda match: ascii_map.get(match[0]),
        ),
        Transducer(
            rf"(?i)\b{_DIGIT}{separator}(?:[0-9]|{_DIGIT}\b)|[0-9]{separator}{_DIGIT}\b",
            rf"(?i)\b({_DIGIT})\b(?:[ -](?={_DIGIT}\b))?",
            lambda match: _DIGITS.get(match[1].lower()),
        ),
        Transducer(r"(?i)plus [0-9]", r"(?i)\bplus (?=[0-9])", lambda match: "+"),
        Transducer(
            rf"(?i){_AT}| at {_LABEL}(?:\.|{_DOT})[a-z0-9]",
            rf"(?i){_AT}| at (?=(?:{_LABEL}\.)*{_LABEL}{_DOT}\w)|( at )(?={_LABEL}\.[a-z])",
            _replace_at_sign,
        ),
        Transducer(f"(?i){_DOT}", rf"(?i)(?<=\w){_DOT}(?=\w)", lambda match: "."),
    )


def _replace_at_sign(match: re.Match) -> str | None:
    """Return `@`, or None if the match is ordinary prose.

    A bare `at` before an unobfuscated domain is prose unless it follows a likely email local part.
    """
    prefix = match.string[max(0, match.start() - 64) : match.start()]
    if match[1] and not re.search(r"[A-Za-z](?:[._]\w+|[0-9]+)\Z", prefix):
        return None
    return "@"


def _build_ascii_map() -> dict[str, str]:
    """Map homoglyphs, NFKC variants, digits and dashes to ASCII, and format characters to ''."""
    ascii_map = dict(zip(*_LOOKALIKES, strict=True))
    for character in map(chr, range(0x80, 0x20000)):
        category = unicodedata.category(character)
        if category == "Nd":
            ascii_map[character] = str(unicodedata.decimal(character))
        elif category in ("Cf", "Pd"):
            ascii_map[character] = "" if category == "Cf" else "-"
        elif (normalized := unicodedata.normalize("NFKC", character)).isascii():
            ascii_map[character] = normalized
    return ascii_map
