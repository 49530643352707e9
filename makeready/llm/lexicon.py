"""Weighted toxicity lexicon, with text normalisation and phrase matching."""

import re
import unicodedata
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

# Common English abuse. One severe term is enough to flag a few paragraphs; mild terms accumulate.
_SEVERE_TERMS = (
    "idiot*",
    "moron*",
    "imbecile*",
    "cretin",
    "asshole*",
    "bastard",
    "bitch",
    "scumbag*",
    "dumbass*",
    "jackass*",
    "fuck you",
    "fuck off",
    "piece of shit",
    "kill yourself",
    "go to hell",
)
_MILD_TERMS = (
    "stupid",
    "dumb",
    "loser",
    "losers",
    "pathetic",
    "worthless",
    "disgusting",
    "trash",
    "garbage",
    "scum",
    "clown",
    "jerk",
    "shut up",
    "hate you",
    "drop dead",
)
# Allowlist of harmless phrases that contain a word often used as an insult.
ALLOWED_PHRASES = (
    "trash can",
    "trash cans",
    "trash bag",
    "trash bags",
    "trash collection",
    "take out the trash",
    "garbage can",
    "garbage collection",
    "garbage collector",
    "circus clown",
    "clown fish",
    "pond scum",
    "soap scum",
    "idiot proof",
    "keep it simple stupid",
    "dumb luck",
    "dumb waiter",
    "pathetic fallacy",
)

# Maps each Latin letter to its lower-case Cyrillic, Greek and other homoglyphs. "l" is normalised
# to "i" because "1" can stand for either.
_HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβь",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһ",
    "i": "lіιıӏ",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "пη",
    "o": "оο",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Leetspeak digits and symbols, mapped to the letters they replace.
_LEET_TRANSLATION = str.maketrans("01345789@$!", "oieastbgasi")
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_RUN_PATTERN = re.compile(r"[0-9@$!]+")
_COMBINING_DIACRITICS = range(0x300, 0x370)
_WORDS_PER_UNIT = 100


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms and exceptions used to score toxicity.

    Attributes:
        weights: Non-negative weight of each word or phrase. A trailing ``*`` matches any suffix.
        exceptions: Allowlisted phrases, in the same syntax. Matches inside them are ignored.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWED_PHRASES


ENGLISH_ABUSE = Lexicon(
    dict.fromkeys(_SEVERE_TERMS, 2.0) | dict.fromkeys(_MILD_TERMS, 0.3)
)


class _CharNormalisationTable(dict):
    """Lazily populated translation table from each character to its normalised form."""

    def __missing__(self, code_point: int) -> str:
        self[code_point] = "".join(map(self._plain, chr(code_point).casefold()))
        return self[code_point]

    @staticmethod
    def _plain(character: str) -> str:
        if character.isalnum() or character in "@$!":
            return _HOMOGLYPH_TO_LETTER.get(character, character)
        category = unicodedata.category(character)
        if category == "Cf" or ord(character) in _COMBINING_DIACRITICS:
            return ""
        return character if category.startswith("M") else " "


_CHAR_NORMALISATION_TABLE = _CharNormalisationTable()


def normalise_words(text: str | None) -> list[str]:
    """Split text into case-folded words, removing invisible characters, homoglyphs and leetspeak.

    Digits and symbols are decoded only next to a letter, so numbers are preserved; an exclamation
    mark is decoded only between two letters. Accented letters are kept, as they distinguish words.
    """
    normalised = f" {unicodedata.normalize('NFKC', text or '').translate(_CHAR_NORMALISATION_TABLE)} "

    def decode_leet(match: re.Match) -> str:
        letter_before = normalised[match.start() - 1].isalpha()
        letter_after = normalised[match.end()].isalpha()
        symbols = (
            match[0]
            if letter_before and letter_after and "!!" not in match[0]
            else match[0].replace("!", " ")
        )
        return (
            symbols.translate(_LEET_TRANSLATION)
            if letter_before or letter_after
            else symbols
        )

    return _LEET_RUN_PATTERN.sub(decode_leet, normalised).split()


def folded_entry(phrase: str) -> str:
    """Normalise an entry or exception, so that phrases matching the same text compare equal."""
    words = " ".join(normalise_words(phrase))
    return f"{words}*" if words and phrase.endswith("*") else words


class LexiconMatcher:
    """Finds all entries and exceptions in one Aho-Corasick pass over normalised text."""

    def __init__(self, entries: Sequence[str], exceptions: Sequence[str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for entry_index, phrase in [
            *enumerate(entries),
            *((None, phrase) for phrase in exceptions),
        ]:
            if normalised := folded_entry(phrase):
                key = f" {normalised} ".removesuffix("* ")
                self._automaton.add_word(key, (len(key), entry_index))
        self._automaton.make_automaton()

    def rates(self, text: str | None) -> dict[int, float]:
        """Return the length-normalised occurrence count of each matched entry, by entry index.

        Counts are divided by ``1 + word count / 100``.
        """
        if not len(self._automaton):
            return {}
        words = normalise_words(text)
        matches = self._automaton.iter(f" {' '.join(words)} ")
        spans = [
            (end - length, end, entry_index) for end, (length, entry_index) in matches
        ]
        counts, exception_end = Counter(), -1
        for _, end, entry_index in sorted(spans, key=lambda span: (span[0], -span[1])):
            if entry_index is None:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                counts[entry_index] += 1
        length_norm = 1 + len(words) / _WORDS_PER_UNIT
        return {
            entry_index: count / length_norm for entry_index, count in counts.items()
        }
