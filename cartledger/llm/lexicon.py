"""Fuzzy matching of lexicon terms in text, with a context score for each match."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cartledger.llm.batches import DictionaryEncodedWords, balanced_slices
from cartledger.llm.levenshtein import LexiconAutomaton

# English, German, French and Spanish cue words for reported speech and direct address.
REPORTING_CUES = frozenset(
    "called calling insult quote quoted said says slur term word wrote nannte sagte schrieb "
    "wort zitat citation disait insulte terme dijo insulto llamó palabra".split()
)
ADDRESSING_CUES = frozenset(
    "you your yourself du dein dich euch toi tu vous eres tú usted".split()
)

# Context multipliers applied to a term's weight.
_QUOTED, _REPORTED, _ADDRESSED = 0.2, 0.4, 2.5
_WINDOW_WORDS = 6

_LETTERS = re.compile(r"[^\W\d_]+")
_OPENING_QUOTE = re.compile(r"""^\W*["'“‘„«]\W*\w|^«$""")
_CLOSING_QUOTE = re.compile(r"""\w\W*["'”’“»]\W*$|^»\W*$""")
# Map leetspeak back to letters and strip invisible characters used to obfuscate words.
_DEOBFUSCATION_TABLE = str.maketrans("013457@$", "oieastas", "\u00ad\u200b\u200c\u200d")
# Match a letter repeated three or more times, and a word with separators between its letters.
_REPEATED_LETTERS = re.compile(r"([^\W\d_])\1\1+")
_SEPARATED_LETTERS = re.compile(r"\W*+[^\W\d_](?:[-._*][^\W\d_]){3,}+\W*+")


class Hit(NamedTuple):
    """A ``term`` match at word index ``position``, at distance ``edits``. ``context`` 1 is neutral."""

    position: int
    term: str
    edits: int
    context: float


class Lexicon:
    """Fuzzy matcher for single-word terms. Allows one edit for 5+ letters and two for 9+."""

    def __init__(self, terms: Iterable[str]):
        self._automaton = LexiconAutomaton(
            {t: (len(t) >= 5) + (len(t) >= 9) for t in terms}
        )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, list[Hit]]]:
        """Yield the word count and lexicon hits for each text."""
        for chunk in balanced_slices(texts):
            words = DictionaryEncodedWords.of(texts[chunk])
            distinct_words = words.distinct.to_pylist()
            matches = [self._matches(word) for word in distinct_words]
            match_indices = np.flatnonzero(
                np.fromiter(map(bool, matches), bool)[words.codes]
            )
            offsets = words.starts.tolist()
            indices_by_text = np.split(
                match_indices, np.searchsorted(match_indices, offsets[1:-1])
            )
            for start, stop, indices in zip(offsets, offsets[1:], indices_by_text):
                codes, hits = words.codes[start:stop], []
                for pos in (indices - start).tolist():
                    window_start = max(pos - _WINDOW_WORDS, 0)
                    window = [
                        distinct_words[code]
                        for code in codes[window_start : pos + _WINDOW_WORDS + 1]
                    ]
                    context = context_score(window, pos - window_start)
                    hits += (
                        Hit(pos, term, edits, context)
                        for term, edits in matches[codes[pos]]
                    )
                yield stop - start, hits

    def _matches(self, word: str) -> list[tuple[str, int]]:
        matches = [
            match
            for part in extract_normalized_words(word)
            if (match := self._automaton.closest(part))
        ]
        if matches and any(edits == 0 for _, edits in matches):
            return matches
        deobfuscated = _deobfuscate(word)
        return (
            matches if deobfuscated == word else self._matches(deobfuscated) or matches
        )


def extract_normalized_words(text: str) -> list[str]:
    """Return the runs of letters in the text after NFKC normalization and lowercasing."""
    return _LETTERS.findall(unicodedata.normalize("NFKC", text).lower())


def _deobfuscate(word: str) -> str:
    if not word.isalpha():
        word = word.translate(_DEOBFUSCATION_TABLE)
        if _SEPARATED_LETTERS.fullmatch(word):
            word = "".join(_LETTERS.findall(word))
    return (
        _REPEATED_LETTERS.sub(r"\1", word) if _REPEATED_LETTERS.search(word) else word
    )


def context_score(window: Sequence[str], position: int) -> float:
    """Score the word at ``position``: below 1 if quoted or reported, above 1 for direct address."""
    # Quotation marks appear at the ends of a word, so skip the middle of long words.
    truncated = [word if len(word) <= 16 else word[:8] + word[-8:] for word in window]
    quote_start = max(
        (i for i in range(position + 1) if _OPENING_QUOTE.search(truncated[i])),
        default=len(truncated),
    )
    quote_end = next(
        (
            i
            for i in range(quote_start, len(truncated))
            if _CLOSING_QUOTE.search(truncated[i])
        ),
        -1,
    )
    is_quoted = quote_end >= position
    is_reported = not REPORTING_CUES.isdisjoint(
        extract_normalized_words(" ".join(window[:position]))
    )
    if is_quoted or is_reported:
        return (_QUOTED if is_quoted else 1.0) * (_REPORTED if is_reported else 1.0)
    return (
        1.0
        if ADDRESSING_CUES.isdisjoint(extract_normalized_words(" ".join(window)))
        else _ADDRESSED
    )
