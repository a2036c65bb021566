"""Normalise obfuscated words: fold case, homoglyphs and leetspeak, and strip combining marks and invisible characters.

Accented letters are preserved, because in many languages only an accent distinguishes a harmless word from an insult.
"""

import re
import unicodedata

# Latin letters mapped to their Cyrillic and Greek homoglyphs.
_HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВьΒ",
    "c": "сСϲϹ",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "нНһΗ",
    "i": "іІιΙӏı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Digits and symbols substituted for letters. "1" can mean "i" or "l", so all three normalise to "i".
_LEETSPEAK = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "69",
    "i": "1l",
    "o": "0",
    "s": "5$",
    "t": "7",
}

_CHAR_TO_LETTER = {
    char: letter
    for table in (_HOMOGLYPHS, _LEETSPEAK)
    for letter in table
    for char in table[letter]
}
_NUMBER_PATTERN = re.compile(r"[0-9@$](?<![\w@$].)[0-9@$]*+(?!\w)")
_INNER_BANG_OR_PIPE_PATTERN = re.compile(r"[!|](?<=\w.)(?=[a-z0-9])")


class _LazyTranslationTable(dict):
    """A translation table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        normalised = (
            _CHAR_TO_LETTER.get(chr(code))
            or unicodedata.normalize("NFKC", chr(code)).casefold()
        )
        visible = (
            char
            for char in normalised
            if unicodedata.category(char) not in ("Mn", "Me", "Cf")
        )
        self[code] = "".join(
            _CHAR_TO_LETTER.get(char, char if _is_word_char(char) else " ")
            for char in visible
        )
        return self[code]


_TRANSLATION_TABLE = _LazyTranslationTable()


def extract_normalised_words(text: str) -> list[str]:
    """Return the normalised words of a text, excluding standalone numbers."""
    text = _NUMBER_PATTERN.sub(" ", unicodedata.normalize("NFC", text))
    return (
        _INNER_BANG_OR_PIPE_PATTERN.sub("i", text).translate(_TRANSLATION_TABLE).split()
    )


def _is_word_char(char: str) -> bool:
    return unicodedata.category(char)[0] in "LMN"
