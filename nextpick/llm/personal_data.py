"""PII detection and masking for email addresses, IP addresses, card numbers and phone numbers.

The detectors run on the raw text, then again on a normalised copy to catch obfuscated PII. Spans from
the second pass are mapped back, so all offsets refer to the original text.
"""

import re
from bisect import bisect_right
from collections.abc import Iterator
from string import ascii_letters, digits
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from nextpick.llm.disguises import NormalisedText
from nextpick.llm.texts import map_text

_MAILBOX_CHARACTERS = ascii_letters + digits + "._%+-"
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NEXT_WORD = re.compile(r"[ ().-]* [A-Za-z]+")


class Span(NamedTuple):
    """The location of a PII match, as code point offsets with an exclusive end."""

    kind: str
    start: int
    end: int
    disguised: bool


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email spans, scanning outwards from the @ because matching the local part first is quadratic in word length."""
    search_start = 0
    for domain in _AT_DOMAIN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        search_start = domain.start()
        if start < domain.start():
            search_start = domain.end()
            yield start, search_start


def _find_ips(text: str) -> Iterator[tuple[int, int]]:
    for match in _IP.finditer(text):
        if all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in match[0].split(".")):
            yield match.span()


def _find_card_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _CARD.finditer(text):
        number = match[0].replace(" ", "").replace("-", "")
        if 16 <= len(number) <= 19 and _passes_luhn(number):
            yield match.span()


def _passes_luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def _find_phone_numbers(text: str) -> Iterator[tuple[int, int]]:
    for match in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            yield match.span()


_DETECTORS = {
    "email": _find_emails,
    "ip": _find_ips,
    "card": _find_card_numbers,
    "phone": _find_phone_numbers,
}
PII_KINDS = tuple(_DETECTORS)


def find_spans(text: str) -> list[Span]:
    """Return the PII spans in a text, sorted by kind (in ``PII_KINDS`` order) and then by offset.

    Plain spans of each kind are leftmost, non-overlapping matches. An obfuscated span is skipped if a plain
    span of the same kind contains it, or if it only extends one by the next word, like "one" in "... 4444 one day".
    """
    normalised, spans = NormalisedText(text), []
    for kind, detect in _DETECTORS.items():
        plain_spans = [Span(kind, *offsets, False) for offsets in detect(text)]
        obfuscated_spans = []
        for offsets in detect(normalised.text) if normalised.text != text else ():
            start, end = normalised.source_span(*offsets)
            n_before = bisect_right(plain_spans, start, key=lambda span: span.start)
            if not n_before or _extends_plain_span(
                plain_spans[n_before - 1], text, start, end
            ):
                obfuscated_spans.append(Span(kind, start, end, True))
        spans += sorted(plain_spans + obfuscated_spans)
    return spans


def _extends_plain_span(plain_span: Span, text: str, start: int, end: int) -> bool:
    return plain_span.end < end and not (
        plain_span.start == start and _NEXT_WORD.fullmatch(text, plain_span.end, end)
    )


def masked(text: str) -> str:
    """Replace each PII span with a tag such as ``<EMAIL>``. Overlapping spans are merged under the first span's tag."""
    parts, position = [], 0
    for span in sorted(find_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= position:
            parts += text[position : span.start], f"<{span.kind.upper()}>"
        position = max(position, span.end)
    return "".join(parts) + text[position:]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column listing (kind, start, end, disguised) for every PII match in the full ``text``.

    Null or empty text yields no spans. An existing ``spans`` column is overwritten; other columns are unchanged.
    """
    spans_type = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"
    return docs.withColumn(
        "spans", map_text(col("text"), lambda: find_spans, spans_type)
    )


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace PII in the ``text`` column with tags. Nulls are preserved and other columns are unchanged."""
    text = col("text")
    return docs.withColumn(
        "text", when(text.isNotNull(), map_text(text, lambda: masked, "string"))
    )
