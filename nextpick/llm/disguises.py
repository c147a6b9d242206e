"""Transducers that normalise common identifier obfuscations and track character offsets into the source text."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Cyrillic and Greek letters, dashes and full stops, mapped to the ASCII characters they resemble.
_HOMOGLYPHS = {
    "аеіјорсѕухАВЕІЈКМНОРСЅТХ": "aeijopcsyxABEIJKMHOPCSTX",
    "αινορΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "aivopABEZHIKMNOPTYX",
    "‐‑‒–−。": "-----.",
}
# Soft hyphen, zero-width spaces and joiners, direction marks and the byte order mark.
_INVISIBLE_CHARS = "".join(
    map(chr, (0x00AD, 0x200B, 0x200C, 0x200D, 0x200E, 0x200F, 0x2060, 0xFEFF))
)
# Names of the digits 0 to 9 by language, and the German, French and Spanish words for "." and "@".
_DIGIT_NAMES = {
    "en": "zero one two three four five six seven eight nine".split(),
    "de": "null eins zwei drei vier fünf sechs sieben acht neun".split(),
    "fr": "zéro un deux trois quatre cinq six sept huit neuf".split(),
    "es": "cero uno dos tres cuatro cinco seis siete ocho nueve".split(),
}
_NON_ENGLISH_DOT_WORDS = "punkt|point|punto"
_NON_ENGLISH_AT_WORDS = "arobase|arroba"
_DIGITS_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES.values()
    for digit, name in enumerate(names)
}


class Edit(NamedTuple):
    """An output span and the input span it replaces."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """A regex substitution that records its edits. Same-length replacements align character by character."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def run(self, text: str) -> tuple[str, list[Edit]]:
        edits: list[Edit] = []

        def replace(match: re.Match) -> str:
            replacement = self.rewrite(match)
            if len(replacement) != len(match[0]):
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(replacement), *match.span()))
            return replacement

        return self.pattern.sub(replace, text), edits


def _build_ascii_translation_table() -> dict[int, str]:
    """Map homoglyphs, digits in any script, and full-width, circled or styled variants to their ASCII equivalents."""
    table = {
        ord(glyph): ascii_char
        for glyphs, ascii_chars in _HOMOGLYPHS.items()
        for glyph, ascii_char in zip(glyphs, ascii_chars, strict=True)
    }
    decomposition_tags = (
        "<wide>",
        "<font>",
        "<circle>",
        "<small>",
        "<noBreak>",
        "<compat>",
    )
    for character in map(chr, range(0x80, 0x20000)):
        if character.isdecimal():
            table[ord(character)] = str(int(character))
        elif unicodedata.decomposition(character).startswith(decomposition_tags):
            normalised = unicodedata.normalize("NFKC", character)
            if len(normalised) == 1 and normalised.isascii():
                table[ord(character)] = normalised
    return table


def _parse_spelled_number(match: re.Match) -> str:
    """Convert a sequence of spelled-out digits and words for "dot" to a numeric string."""
    return "".join(
        _DIGITS_BY_NAME.get(word, ".")
        for word in re.findall(r"\w+|\.", match[0].casefold())
    )


def _build_transducers() -> tuple[Transducer, ...]:
    ascii_table = _build_ascii_translation_table()
    # Use a single range for code points above U+FFFF, which a character class would otherwise test one by one.
    homoglyph = (
        "["
        + "".join(chr(code) for code in ascii_table if code <= 0xFFFF)
        + "\U00010000-\U0001ffff]"
    )
    english_digit = "|".join(_DIGIT_NAMES["en"])
    # Non-English digit names only match in sequences, because "un" or "dos" alone is a common word.
    any_digit = rf"(?:{'|'.join(_DIGITS_BY_NAME)})\b"
    initials = "".join(sorted({name[0] for name in _DIGITS_BY_NAME}))
    spelled_number = rf"\b(?=[{initials}]){any_digit}(?:(?: (?:dot|{_NON_ENGLISH_DOT_WORDS}) |, |[ .-]){any_digit})++"
    open_bracket = r" {0,2}[\[({<] ?"
    close_bracket = r" ?[\])}>] {0,2}"
    dot = rf"{open_bracket}(?:dot|{_NON_ENGLISH_DOT_WORDS}|\.){close_bracket}|(?<=\w) dot (?=\w)"
    # A bare "at" is a common word, as in "sold at example.com", so it only matches if an obfuscated dot follows.
    at = rf"{open_bracket}(?:at|{_NON_ENGLISH_AT_WORDS}|@){close_bracket}| (?:{_NON_ENGLISH_AT_WORDS}) "
    at += rf"| @ (?=[\w-]++(?:\.[a-z]|{dot}))| at (?=[\w.-]++(?:{dot})[a-z])"
    # A bare "point" is also a common word, so it only matches inside a domain that has no dot yet.
    bare_dot = rf" (?:{_NON_ENGLISH_DOT_WORDS}) "
    flags = re.IGNORECASE | re.ASCII
    return (
        Transducer(
            re.compile(f"[{_INVISIBLE_CHARS}][{_INVISIBLE_CHARS}]*"), lambda _: ""
        ),
        Transducer(
            re.compile(f"{homoglyph}{homoglyph}*"),
            lambda match: match[0].translate(ascii_table),
        ),
        Transducer(re.compile(spelled_number, re.IGNORECASE), _parse_spelled_number),
        Transducer(
            re.compile(
                rf"\b(?:({english_digit})\b(?:[ -](?=(?:{english_digit})\b))?|plus (?=\d|(?:{english_digit})\b))",
                flags,
            ),
            lambda match: _DIGITS_BY_NAME[match[1].lower()] if match[1] else "+",
        ),
        Transducer(
            re.compile(rf"(?=[ \[({{<][ \[({{<adp@.])(?:({at})|{dot})", flags),
            lambda match: "@" if match[1] else ".",
        ),
        Transducer(
            re.compile(rf"@[\w-]++(?:{bare_dot}[\w-]++)++", flags),
            lambda match: re.sub(bare_dot, ".", match[0], flags=flags),
        ),
    )


_TRANSDUCERS = _build_transducers()


class NormalisedText:
    """Text normalised in this order: invisible characters, homoglyphs, spelled-out digits, then "at" and "dot"."""

    def __init__(self, source: str):
        self.text, self._steps = source, []
        for transducer in _TRANSDUCERS:
            self.text, edits = transducer.run(self.text)
            self._steps.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``text[start:end]`` back to its span in the source text."""
        for edits in reversed(self._steps):
            start = _get_source_span(edits, start)[0]
            end = _get_source_span(edits, end - 1)[1]
        return start, end


def _get_source_span(edits: list[Edit], position: int) -> tuple[int, int]:
    """Return the span of a transducer's input that produced the output character at ``position``."""
    if n_preceding_edits := bisect_right(edits, position, key=lambda edit: edit.start):
        edit = edits[n_preceding_edits - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1
