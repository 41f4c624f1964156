"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Detectors run on the original text, and again after transducers have reversed obfuscations such as
`jo [at] example dot com`. Spans from the second pass are mapped back to source text offsets.
"""

import re
import string
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rollbook.llm.corpus import select_texts, valid_text
from rollbook.llm.deobfuscation import Alignment, Transducer, standard_transducers
from rollbook.llm.tasks import iter_blocks, map_texts

_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


class Span(NamedTuple):
    """A PII match from `start` to `end` (exclusive), in code points of the source text."""

    kind: str
    start: int
    end: int
    disguised: bool


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning backward from each `@` since a forward scan can be quadratic."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            min_start = domain.end()
        else:
            min_start = domain.start()


def _find_ips(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        octets = (octet.lstrip("0") for octet in match[0].split("."))
        if all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        if 12 <= len(digits := _extract_digits(match[0])) <= 19 and _passes_luhn(
            digits
        ):
            yield match.span()


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    return (
        match.span()
        for match in _PHONE.finditer(text)
        if 9 <= len(_extract_digits(match[0])) <= 15
    )


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


# Maps each PII kind to a prefilter regex, which every match must contain, and a detector.
_DETECTORS: dict[str, tuple[str, Callable[[str], Iterator[tuple[int, int]]]]] = {
    "email": ("@", _find_emails),
    "ip": (r"\.[0-9]+\.[0-9]+\.[0-9]", _find_ips),
    "card": (r"[0-9](?:[ -]?[0-9]){11}", _find_card_numbers),
    "phone": (r"\+[0-9]", _find_phone_numbers),
}
KINDS = tuple(_DETECTORS)


def find_personal_data(
    documents: DataFrame, transducers: Sequence[Transducer] | None = None
) -> DataFrame:
    """Return `doc_id` and PII `spans` (`kind`, `start`, `end`, `disguised`) for every row.

    Offsets are in code points, and spans are sorted by start, then by kind in `KINDS` order. Within
    a kind, unobfuscated matches are leftmost and non-overlapping. A match that fails validation (IP
    octets up to 255, 12 to 19 card digits passing Luhn, 9 to 15 phone digits) is dropped without a
    retry. Matches found only after deobfuscation are added and flagged as `disguised`.

    A null or empty text has no spans, and runtime is linear in text length. Rows are processed
    independently, so null and duplicate ids pass through. Empty input returns no rows.
    """
    transducers = standard_transducers() if transducers is None else transducers
    return map_texts(
        select_texts(documents),
        lambda texts: [find_spans(texts, transducers)],
        "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>",
    )


def mask_personal_data(
    documents: DataFrame, transducers: Sequence[Transducer] | None = None
) -> DataFrame:
    """Replace each PII span in `text` with a tag such as `<EMAIL>`, keeping all rows and columns.

    Overlapping spans are merged under the first span's tag. Null texts and texts without spans are
    unchanged.
    """
    transducers = standard_transducers() if transducers is None else transducers

    @arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        masked = [pa.array([], pa.string())]
        for block in iter_blocks([pa.record_batch({"text": texts})]):
            spans = find_spans(block["text"].fill_null(""), transducers)
            masked.append(
                pa.array(
                    map(_mask_spans, block["text"].to_pylist(), spans), pa.string()
                )
            )
        return pa.concat_arrays(masked)

    return documents.withColumn("text", mask(valid_text()))


def find_spans(texts: pa.Array, transducers: Sequence[Transducer]) -> list[list[Span]]:
    """Return the sorted PII spans for each text in a block."""
    matches: list[dict[tuple[str, int, int], bool]] = [{} for _ in range(len(texts))]
    for row, kind, span in _run_detectors(texts):
        matches[row][kind, *span] = False

    alignments: dict[int, list[Alignment]] = {}
    for transducer in transducers:
        needs_rewrite = pc.match_substring_regex(texts, transducer.trigger)
        rewritten = []
        for row in np.flatnonzero(needs_rewrite).tolist():
            text, alignment = transducer.rewrite(texts[row].as_py())
            rewritten.append(text)
            alignments.setdefault(row, []).append(alignment)
        if rewritten:
            texts = pc.replace_with_mask(
                texts, needs_rewrite, pa.array(rewritten, texts.type)
            )

    rewritten_rows = list(alignments)
    for index, kind, span in _run_detectors(
        texts.take(pa.array(rewritten_rows, pa.int64()))
    ):
        for alignment in reversed(alignments[rewritten_rows[index]]):
            span = alignment.source_span(*span)
        matches[rewritten_rows[index]].setdefault((kind, *span), True)
    return [
        sorted(
            (Span(*key, disguised) for key, disguised in row_matches.items()),
            key=_order,
        )
        for row_matches in matches
    ]


def _run_detectors(texts: pa.Array) -> Iterator[tuple[int, str, tuple[int, int]]]:
    for kind, (prefilter, detector) in _DETECTORS.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, prefilter)).tolist():
            for span in detector(texts[row].as_py()):
                yield row, kind, span


def _order(span: Span) -> tuple[int, int, int]:
    return span.start, KINDS.index(span.kind), span.end


def _mask_spans(text: str | None, spans: list[Span]) -> str | None:
    if not spans:
        return text
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
