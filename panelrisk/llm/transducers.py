"""Deobfuscate identifiers in text while tracking source character offsets.

A transducer scans a text from left to right and yields edits. :func:`normalise` chains transducers, and its
result can map any span of the normalised text back to the source.
"""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import NamedTuple


class Edit(NamedTuple):
    """A replacement for the characters in ``[start, end)``."""

    start: int
    end: int
    replacement: str


Transducer = Callable[[str], Iterable[Edit]]


class Rewrite:
    """Edited text with an offset mapping. Length-preserving edits map per character; others map as a whole span."""

    def __init__(self, source: str, edits: Iterable[Edit]) -> None:
        self._starts: list[int] = []
        self._edits: list[Edit] = []
        parts, cursor, shift = [], 0, 0
        for edit in edits:
            parts += source[cursor : edit.start], edit.replacement
            cursor = edit.end
            if length_delta := len(edit.replacement) - (edit.end - edit.start):
                self._starts.append(edit.start + shift)
                self._edits.append(edit)
                shift += length_delta
        self.text = "".join([*parts, source[cursor:]])

    def origin(self, position: int) -> tuple[int, int]:
        """Return the source span of the character at ``position``."""
        edit_index = bisect_right(self._starts, position) - 1
        if edit_index < 0:
            return position, position + 1
        edit = self._edits[edit_index]
        offset = position - self._starts[edit_index] - len(edit.replacement)
        return (
            (edit.start, edit.end)
            if offset < 0
            else (edit.end + offset, edit.end + offset + 1)
        )


class NormalisedText(NamedTuple):
    """Deobfuscated text and the rewrites that produced it."""

    text: str
    rewrites: list[Rewrite]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text back to source offsets."""
        for rewrite in reversed(self.rewrites):
            start = rewrite.origin(start)[0]
            end = rewrite.origin(end - 1)[1]
        return start, end


# Map Cyrillic letters, Greek letters and punctuation to their ASCII lookalikes.
_HOMOGLYPH_TABLE = str.maketrans(
    "аеіјорсѕухАВЕІЈКМНОРСЅТХ" "αικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ" "−。｡",
    "aeijopcsyxABEIJKMHOPCSTX" "aikvopuABEZHIKMNOPTYX" "-..",
)
# The soft hyphen, zero-width and direction marks, the word joiner and the byte order mark.
_INVISIBLE_CHAR_RE = re.compile("[\u00ad\u200b-\u200f\u202a-\u202e\u2060\ufeff]")
# Runs of characters other than ASCII and accented Latin letters.
_HOMOGLYPH_CANDIDATE_RE = re.compile("[^\x00-\x9f\xc0-ɏ][^\x00-\x9f\xc0-ɏ]*")

# The digits 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGIT_NAME_PATTERN = f"(?:{'|'.join(sorted(_DIGIT_BY_NAME, key=len, reverse=True))})"
_DOT_WORD_PATTERN = "(?:dot|point|punkt|punto)"
_OPENING, _CLOSING = r"[\[({<] ?", r" ?[\])}>]"
_NUMBER_TOKEN_PATTERN = rf"(?:{_DIGIT_NAME_PATTERN}|[0-9]++)\b"
_NUMBER_SEPARATOR_PATTERN = (
    rf"[ ().-]{{0,3}}+(?:[\[{{<]?{_DOT_WORD_PATTERN}\b[\])}}>]? ?)?"
)
_NUMBER_RE = re.compile(
    rf"\b(?:plus )?{_NUMBER_TOKEN_PATTERN}(?:{_NUMBER_SEPARATOR_PATTERN}{_NUMBER_TOKEN_PATTERN})++"
)
_SPELLED_DIGIT_RE = re.compile(
    rf"plus |\b({_DIGIT_NAME_PATTERN})\b(?:[ -](?={_DIGIT_NAME_PATTERN}\b))?"
)

_OBFUSCATED_DOT_PATTERN = rf" ?{_OPENING}(?:(?i:{_DOT_WORD_PATTERN})|\.){_CLOSING} ?| (?:(?i:dot)|\.) |_(?i:dot)_"
_OBFUSCATED_DOT_RE = re.compile(
    rf"{_OBFUSCATED_DOT_PATTERN}|&#46;|(?<=[0-9]) (?i:{_DOT_WORD_PATTERN}) (?=[0-9])"
)
# Match a bare "at" only if it is uppercase within lowercase text, or the domain after it has an obfuscated dot.
_OBFUSCATED_AT_RE = re.compile(
    rf" ?{_OPENING}(?i:at|arroba|arobase|@){_CLOSING} ?| @ |_(?i:at)_|%40|&#64;"
    rf"| (?i:at) (?=[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+(?! \. )(?:{_OBFUSCATED_DOT_PATTERN})[A-Za-z0-9])"
    r"|(?<=[a-z0-9]) AT (?=[a-z0-9])"
)


class _AsciiFoldingTable(dict):
    """Translation table that lazily computes and caches each character's ASCII equivalent."""

    def __missing__(self, codepoint: int) -> str:
        character = chr(codepoint)
        folded = unicodedata.normalize("NFKC", character)
        if character.isdigit():
            folded = str(unicodedata.digit(character))
        elif unicodedata.category(character) == "Pd":
            folded = "-"
        self[codepoint] = folded if len(folded) == 1 and folded.isascii() else character
        return self[codepoint]


_ASCII_FOLDING_TABLE = _AsciiFoldingTable(_HOMOGLYPH_TABLE)


def invisible_characters(text: str) -> Iterator[Edit]:
    """Yield edits that remove zero-width and other invisible characters."""
    return (Edit(*match.span(), "") for match in _INVISIBLE_CHAR_RE.finditer(text))


def homoglyphs(text: str) -> Iterator[Edit]:
    """Yield edits that fold homoglyphs, full-width and styled characters, and Unicode digits to ASCII."""
    return (
        Edit(*match.span(), match[0].translate(_ASCII_FOLDING_TABLE))
        for match in _HOMOGLYPH_CANDIDATE_RE.finditer(text)
    )


def spelled_digits(text: str) -> Iterator[Edit]:
    """Yield edits that convert spelled-out digits to numerals, in numbers containing at least two of them."""
    # Replace the dotted capital I first to preserve offsets: it is the only character that expands when lowercased.
    lowercased = text.replace("İ", "i").lower()
    for number_match in _NUMBER_RE.finditer(lowercased):
        digit_matches = list(
            _SPELLED_DIGIT_RE.finditer(lowercased, *number_match.span())
        )
        if sum(match[1] is not None for match in digit_matches) >= 2:
            yield from (
                Edit(*match.span(), _DIGIT_BY_NAME.get(match[1], "+"))
                for match in digit_matches
            )


def disguised_at_signs(text: str) -> Iterator[Edit]:
    """Yield edits that replace ``[at]``, ``(at)``, ``%40`` and similar obfuscations with ``@``."""
    return (Edit(*match.span(), "@") for match in _OBFUSCATED_AT_RE.finditer(text))


def disguised_dots(text: str) -> Iterator[Edit]:
    """Yield edits that replace ``[dot]``, ``dot`` and similar obfuscations with ``.``."""
    return (Edit(*match.span(), ".") for match in _OBFUSCATED_DOT_RE.finditer(text))


TRANSDUCERS = (
    invisible_characters,
    homoglyphs,
    spelled_digits,
    disguised_at_signs,
    disguised_dots,
)


def normalise(
    text: str, transducers: Sequence[Transducer] = TRANSDUCERS
) -> NormalisedText:
    """Apply the transducers in order, each to the output of the previous one."""
    rewrites = []
    for transducer in transducers:
        if edits := list(transducer(text)):
            rewrites.append(Rewrite(text, edits))
            text = rewrites[-1].text
    return NormalisedText(text, rewrites)
