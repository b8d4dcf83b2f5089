"""Normalize text to a canonical form in which obfuscated spellings of a word compare equal."""

import re
import unicodedata

# Cyrillic, Greek and other homoglyphs, plus leetspeak digits, for each Latin letter.
# "l" maps to "i" because "1" can represent either.
_HOMOGLYPHS = {
    "a": "аАαΑɑ4",
    "b": "ВΒЬ8",
    "c": "сСϲ",
    "d": "ԁ",
    "e": "еЕεΕ3",
    "g": "ɡ9",
    "h": "һНΗ",
    "i": "іІιΙıӏl1",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝո",
    "o": "оОοΟօ0",
    "p": "рРρΡ",
    "s": "ѕЅ5",
    "t": "тТτΤ7",
    "u": "υս",
    "v": "νѵ",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Symbols used as letter substitutes within a word.
_SYMBOL_TO_LETTER = str.maketrans("@$!", "asi")

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
# Starting with a plain character class lets the regex engine skip ordinary text quickly.
_NUMBER_OR_SYMBOLS = re.compile(
    r"""[0-9@$!] (?: (?<=[0-9]) (?<![\w@$].) [0-9]*+ (?![\w@$]) (?P<number>)
                   | (?<=[@$]) (?<![@$].) [@$]?+ (?=\w)
                   | (?<=\w\$) \$?+ (?!\$)
                   | (?<=\w!) (?=\w) )""",
    re.VERBOSE,
)


class _CharFoldCache(dict):
    """A lazily populated translation table from code points to their folded forms."""

    def __missing__(self, codepoint: int) -> str:
        normalized = unicodedata.normalize("NFKC", chr(codepoint))
        self[codepoint] = "".join(
            map(
                _fold_letter,
                _HOMOGLYPH_TO_LATIN.get(chr(codepoint), normalized).casefold(),
            )
        )
        return self[codepoint]


_CHAR_FOLD_CACHE = _CharFoldCache()


def fold(text: str) -> str:
    """Return the normalized words of a text, with a single space before and after each.

    Folds case, width and font variants, homoglyphs, and digits and symbols within a word, and
    removes invisible characters. Accented letters are preserved, and standalone numbers become a
    neutral placeholder token.
    """
    normalized = _NUMBER_OR_SYMBOLS.sub(
        _normalize_number_or_symbols, unicodedata.normalize("NFC", text)
    )
    return f" {' '.join(normalized.translate(_CHAR_FOLD_CACHE).split())} "


def _normalize_number_or_symbols(match: re.Match) -> str:
    return match[0].translate(_SYMBOL_TO_LETTER) if match["number"] is None else "2"


def _fold_letter(character: str) -> str:
    category = unicodedata.category(character)
    if category == "Cf" or unicodedata.combining(character):
        return ""
    return (
        _HOMOGLYPH_TO_LATIN.get(character, character) if category[0] in "LMN" else " "
    )
