"""A weighted lexicon of abusive terms, matched with Aho-Corasick on text normalized to undo obfuscation."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping

import ahocorasick

# Cyrillic and Greek letters, digits and symbols, keyed by the Latin letter they resemble. The letter l is
# normalized to i, because 1 can represent either.
HOMOGLYPHS = {
    "a": "аα4@",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "9",
    "h": "һн",
    "i": "іιıӏl1!",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "η",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5$",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "у",
}

# Common English insults and obscenities. Words that also have a benign meaning get lower weights.
ENGLISH_TERMS = {
    **dict.fromkeys(
        (
            "asshole",
            "bastard",
            "bitch",
            "cretin",
            "dumbass",
            "fuck",
            "fuck*",
            "idiot",
            "idiot*",
        ),
        1.0,
    ),
    **dict.fromkeys(
        ("imbecile", "kill yourself", "moron", "moron*", "scum", "scumbag", "shithead"),
        1.0,
    ),
    **dict.fromkeys(
        (
            "dumb",
            "go to hell",
            "jerk",
            "loser",
            "pathetic",
            "shit",
            "shut up",
            "stupid",
        ),
        0.7,
    ),
    **dict.fromkeys(
        ("disgusting", "filth", "garbage", "trash", "ugly", "worthless"), 0.4
    ),
}

# Allowlist of benign phrases that contain one of those terms.
ENGLISH_EXCEPTIONS = (
    "dumb luck",
    "garbage collection",
    "garbage collector",
    "garbage truck",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash bin",
    "trash can",
    "ugly duckling",
)

# Smoothing term added to the word count so that very short texts do not get extreme scores.
PADDING_WORDS = 50

# The score is 0.5 when the total weight equals this factor times the square root of the smoothed word count.
HALF_SCORE_FACTOR = 0.125

_HOMOGLYPH_TO_LETTER = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_INVISIBLE = re.compile(
    r"[\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}-\N{RIGHT-TO-LEFT MARK}\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}"
    r"\N{COMBINING GRAVE ACCENT}-\N{COMBINING LATIN SMALL LETTER X}]"
)
# Symbols never count as letters at the end of a word; ! and @ count only in the middle of one.
_WORD = re.compile(r"\$?[^\W_]++(?:(?:[@$]{1,2}|!)[^\W_]++)*+")


def folded(text: str) -> str:
    """Normalize text to lowercase words separated by single spaces, with homoglyphs replaced. Numbers become `#`."""
    if not text.isascii():
        text = _INVISIBLE.sub("", unicodedata.normalize("NFKC", text))
    normalized = " ".join(
        ["#" if word.isdigit() else word for word in _WORD.findall(text.lower())]
    )
    for homoglyph, letter in _HOMOGLYPH_TO_LETTER.items():
        normalized = normalized.replace(homoglyph, letter)
    return normalized


class Lexicon:
    """Weighted terms, plus exception phrases that suppress any matches inside them.

    A term is a word or phrase, matched on word boundaries. A trailing `*` makes it a prefix that matches longer words.
    """

    def __init__(
        self,
        terms: Mapping[str, float] = ENGLISH_TERMS,
        exceptions: Iterable[str] = ENGLISH_EXCEPTIONS,
    ):
        self.terms: dict[str, float] = {}
        for term, weight in sorted(terms.items(), key=lambda entry: entry[1]):
            if normalized := folded(term):
                self.terms[normalized + "*" * term.endswith("*")] = weight
        self.exceptions = set(filter(None, map(folded, exceptions)))
        patterns = {
            f" {term[:-1]}" if term.endswith("*") else f" {term} ": term
            for term in self.terms
        }
        patterns |= {f" {phrase} ": None for phrase in self.exceptions}
        self._automaton = ahocorasick.Automaton()
        for pattern, term in patterns.items():
            self._automaton.add_word(pattern, (len(pattern), term))
        self._automaton.make_automaton()

    def __reduce__(self):
        return Lexicon, (self.terms, self.exceptions)

    def matches(self, normalized: str) -> list[tuple[int, str]]:
        """Return the offset and term of every match in normalized text, excluding those inside exception phrases."""
        padded = f" {normalized} "
        results, exception_start = [], len(padded)
        hits = self._automaton.iter(padded) if self.terms else ()
        # Sort by end offset, then length, both descending, so an exception precedes the matches it contains.
        for end, (length, term) in sorted(hits, key=lambda hit: (-hit[0], -hit[1][0])):
            start = end - length + 1
            if term is None:
                exception_start = min(exception_start, start)
            elif start < exception_start and not (
                term[-1] == "*" and padded[end + 1] == " "
            ):
                results.append((start, term))
        return results[::-1]

    def judge(self, text: str) -> tuple[float, int, list[str]]:
        """Return the text's score from 0 to 1, its hit count, and the matched terms in descending frequency.

        When several terms start at the same word, only the one with the highest weight counts.
        """
        normalized = folded(text)
        hits = dict(
            sorted(self.matches(normalized), key=lambda match: self.terms[match[1]])
        ).values()
        weight = sum(self.terms[term] for term in hits)
        score = weight**2 / (weight**2 + half_score_weight(normalized) ** 2)
        return score, len(hits), [term for term, _ in Counter(hits).most_common()]


def half_score_weight(normalized: str) -> float:
    """Return the total hit weight at which a normalized text scores 0.5.

    It scales with the square root of the length, so one hit cannot flag a long text and padding cannot hide abuse.
    """
    return HALF_SCORE_FACTOR * math.sqrt(normalized.count(" ") + 1 + PADDING_WORDS)
