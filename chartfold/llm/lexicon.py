"""A weighted lexicon and a matcher that finds its terms in possibly obfuscated text."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

import ahocorasick

from chartfold.llm.logistic import sigmoid

# Latin letters mapped to their Cyrillic, Greek and phonetic homoglyphs.
_HOMOGLYPHS_BY_LETTER = {
    "a": "АаΑαɑ",
    "b": "ВвЬьΒβ",
    "c": "Ссς",
    "d": "ԁ",
    "e": "ЕеΕε",
    "g": "ɡ",
    "h": "НнһΗ",
    "i": "ІіΙιı",
    "j": "Јј",
    "k": "КкΚκ",
    "l": "Ӏӏ",
    "m": "МмΜ",
    "n": "пΝη",
    "o": "ОоΟοσ",
    "p": "РрΡρ",
    "q": "ԛ",
    "r": "г",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υμ",
    "v": "ν",
    "w": "Ԝԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}

# Soft hyphen, zero-width space, non-joiner, joiner, word joiner and zero-width no-break space.
_INVISIBLE_CHARS = "\u00ad\u200b\u200c\u200d\u2060\ufeff"

# Maps leetspeak digits and symbols to letters.
_LEET_TRANSLATION = str.maketrans("01345789@$", "oieastbgas")

_HOMOGLYPH_TO_LETTER = {
    glyph: letter
    for letter, glyphs in _HOMOGLYPHS_BY_LETTER.items()
    for glyph in glyphs
}
_HOMOGLYPH = re.compile(f"[{''.join(_HOMOGLYPH_TO_LETTER)}{_INVISIBLE_CHARS}]")

# "@" counts as a letter only inside a word, and "$" only in runs of one or two. Longer runs of "$"
# are treated as decoration.
_DECORATION = re.compile(r"\${3,}")
_WORD = re.compile(r"[\w$]+(?:@[\w$]+)*")
_LETTER = re.compile(r"[^\W\d]")
_LEET_CHAR = re.compile(r"[0-9@$]")

# Beyond about this many words, term counts are scaled down by the square root of the text length.
_DECAY_WORDS = 200


def extract_normalized_words(text: str) -> list[str]:
    """Return case-folded words with homoglyphs and leetspeak replaced by plain letters.

    Numbers and accents are preserved.
    """
    text = unicodedata.normalize("NFKC", text)
    text = _HOMOGLYPH.sub(
        lambda match: _HOMOGLYPH_TO_LETTER.get(match[0], ""), text
    ).casefold()
    if "$$$" in text:
        text = _DECORATION.sub(" ", text)
    words = _WORD.findall(text.replace("_", " "))
    if not _LEET_CHAR.search(text):
        return words
    return [
        (
            word
            if word.isalpha() or not _LETTER.search(word)
            else word.translate(_LEET_TRANSLATION)
        )
        for word in words
    ]


def _to_search_text(words: list[str]) -> str:
    """Join and pad words with spaces, mapping "l" to "i" because "1" can stand for either."""
    return f" {' '.join(words)} ".replace("l", "i")


@dataclass(frozen=True)
class Lexicon:
    """Term weights, allowlisted phrases and a bias (the log-odds when no term matches).

    A term is a word or a phrase. A trailing `*` makes its last word a prefix match. Matches inside
    an allowlisted phrase (`exceptions`) are ignored.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    bias: float = -3.0


class LexiconMatcher:
    """Matches a lexicon's terms and exceptions in a single pass with an Aho-Corasick automaton."""

    def __init__(self, lexicon: Lexicon):
        self._lexicon = lexicon
        self._automaton = ahocorasick.Automaton()
        for term in lexicon.weights:
            self._add(term, term)
        for phrase in lexicon.exceptions:
            self._add(phrase, None)
        self._automaton.make_automaton()

    def _add(self, phrase: str, term: str | None) -> None:
        words = extract_normalized_words(phrase)
        pattern = (
            _to_search_text(words)[:-1]
            if phrase.endswith("*")
            else _to_search_text(words)
        )
        if words and (term is None or pattern not in self._automaton):
            self._automaton.add_word(pattern, (len(pattern), term))

    def evidence(self, text: str) -> dict[str, float]:
        """Return length-normalised term counts, ignoring matches inside exception phrases."""
        words = extract_normalized_words(text)
        matches = (
            list(self._automaton.iter(_to_search_text(words)))
            if len(self._automaton)
            else []
        )
        exception_positions = {
            position
            for end, (length, term) in matches
            if term is None
            for position in range(end - length + 1, end + 1)
        }
        counts = Counter(
            term
            for end, (length, term) in matches
            if not exception_positions.issuperset(range(end - length + 1, end + 1))
        )
        length_norm = math.sqrt(1 + len(words) / _DECAY_WORDS)
        return {term: count / length_norm for term, count in counts.items()}

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic."""
        weights = self._lexicon.weights
        margin = sum(
            weights[term] * frequency for term, frequency in self.evidence(text).items()
        )
        return float(sigmoid(self._lexicon.bias + margin))
