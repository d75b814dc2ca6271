"""Normalise obfuscated identifiers while tracking character offsets into the original text."""

import re
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple
from unicodedata import category, decimal, normalize

# Cyrillic and Greek homoglyphs and lookalike punctuation, mapped by position to ASCII.
_CONFUSABLES = {
    "аеорсухіјѕԁӏ": "aeopcyxijsdl",
    "АВЕКМНОРСТУХІЈЅ": "ABEKMHOPCTYXIJS",
    "αικνορυ": "aikvopu",
    "ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ": "ABEZHIKMNOPTYX",
    "。−": ".-",
}

# The digits from zero to nine in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(n) for names in _DIGIT_NAMES for n, name in enumerate(names.split())
}


class Edit(NamedTuple):
    """A span of the output and the input span it replaced."""

    start: int
    end: int
    source_start: int
    source_end: int


class Transducer(NamedTuple):
    """Rewrites every match of ``pattern``, leaving the rest of the text unchanged."""

    pattern: re.Pattern
    rewrite: Callable[[re.Match], str]

    def run(self, text: str) -> tuple[str, list[Edit]]:
        edits = []

        def rewrite_and_record(match: re.Match) -> str:
            output = self.rewrite(match)
            if output != match[0]:
                start = match.start() + (
                    edits[-1].end - edits[-1].source_end if edits else 0
                )
                edits.append(Edit(start, start + len(output), *match.span()))
            return output

        return self.pattern.sub(rewrite_and_record, text), edits


class NormalisedText(NamedTuple):
    """Deobfuscated text and the edits from each transducer that changed it."""

    text: str
    stages: list[list[Edit]]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of the normalised text back to the original text."""
        for edits in reversed(self.stages):
            start = _get_source_span(start, edits)[0]
            end = _get_source_span(end - 1, edits)[1]
        return start, end


def normalise(text: str) -> NormalisedText:
    stages = []
    for transducer in TRANSDUCERS:
        text, edits = transducer.run(text)
        if edits:
            stages.append(edits)
    return NormalisedText(text, stages)


def _get_source_span(index: int, edits: list[Edit]) -> tuple[int, int]:
    count = bisect_right(edits, index, key=lambda edit: edit.start)
    if count:
        edit = edits[count - 1]
        if index < edit.end:
            return edit.source_start, edit.source_end
        index += edit.source_end - edit.end
    return index, index + 1


def _to_ascii(character: str) -> str | None:
    """Return the ASCII replacement for a non-ASCII character, or None if it has none."""
    unicode_category = category(character)
    if unicode_category == "Nd":
        return str(decimal(character))
    nfkc_form = normalize("NFKC", character)
    if len(nfkc_form) == 1 and nfkc_form.isascii():
        return nfkc_form
    return {"Cf": "", "Pd": "-"}.get(unicode_category)


def _build_character_class(characters: list[str]) -> str:
    """Build a regex matching any of the characters. Ranges keep it fast outside the Unicode BMP."""
    code_points = set(map(ord, characters))
    range_starts = sorted(
        point for point in code_points if point - 1 not in code_points
    )
    range_ends = sorted(point for point in code_points if point + 1 not in code_points)
    ranges = "".join(
        f"{chr(first)}-{chr(last)}" for first, last in zip(range_starts, range_ends)
    )
    return f"[^\\x00-\\x7f](?<=[{ranges}])"


def _replace_bare_at(match: re.Match) -> str:
    """Replace "at" before a domain with "@" only if the context suggests an email, not prose."""
    local_part = match.string[max(match.start() - 64, 0) : match.start()].rpartition(
        " "
    )[2]
    is_email = (
        match["spelled"]
        or "AT" in match[0]
        or re.search(r"\w[._]\w|[A-Za-z][0-9]", local_part)
    )
    return "@" if is_email else match[0]


def _build_bracketed_pattern(*words: str) -> str:
    return rf"[\[({{<] ?(?:{'|'.join(words)}) ?[\])}}>]"


_HOMOGLYPHS = {
    character: plain
    for character in map(chr, range(0x80, 0x20000))
    if (plain := _to_ascii(character)) is not None
} | {
    glyph: target
    for glyphs, targets in _CONFUSABLES.items()
    for glyph, target in zip(glyphs, targets)
}

_AT = _build_bracketed_pattern("at", "@")
_DOT = _build_bracketed_pattern("dot", r"\.")
_DOMAIN_LABEL_PATTERN = "[A-Za-z0-9-]{1,63}"

TRANSDUCERS = (
    Transducer(
        re.compile(_build_character_class(list(_HOMOGLYPHS))),
        lambda m: _HOMOGLYPHS[m[0]],
    ),
    Transducer(
        re.compile(
            rf"\b(?:{'|'.join(_DIGIT_BY_NAME)})\b(?:,? (?=(?:{'|'.join(_DIGIT_BY_NAME)})\b))?",
            re.I,
        ),
        lambda m: _DIGIT_BY_NAME.get(m[0].rstrip(", ").lower(), m[0]),
    ),
    Transducer(re.compile(r"plus (?<!\wplus )(?=[0-9])", re.I), lambda _: "+"),
    Transducer(
        re.compile(
            rf" at (?={_DOMAIN_LABEL_PATTERN}(?:(?P<spelled> dot | ?{_DOT} ?)|\.)[A-Za-z]{{2}})",
            re.I,
        ),
        _replace_bare_at,
    ),
    Transducer(re.compile(rf" ?{_AT} ?| @ |_at_", re.I), lambda _: "@"),
    Transducer(
        re.compile(rf" ?{_DOT} ?| dot (?<=\w dot )(?=\w)|_dot_", re.I), lambda _: "."
    ),
)
