"""Toxicity scoring based on fuzzy lexicon matching and the context of each mention.

A mention is any word accepted by the lexicon automaton. Its weight reflects how reliably that spelling indicates
abuse, and its context window determines whether it is directed at someone or only quoted or reported. The
weighted mentions are summed into a text's evidence, which a logistic function maps to a score.
"""

import re
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, log1p

from fareloom.llm.arrays import Words, flatten_bytes, iter_row_slices
from fareloom.llm.lexicon import LexiconAutomaton, Match, Term
from fareloom.llm.runtime import kept_by_worker, map_column

THRESHOLD = 0.7

# Common English insults, used as the seed lexicon before training.
INSULTS = (
    "asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jackass loser moron pathetic scum "
    "scumbag stupid trash worthless"
).split()

# Prior weights for mentions at edit distance 0, 1 and 2.
WEIGHT_BY_EDITS = (1.0, 0.7, 0.5)

CONTEXT_BYTES = 80
QUOTED, REPORTED, ADDRESSED = 0.25, 0.5, 1.5

_OPEN_QUOTE = re.compile(
    r"""(?:(?<!\S)["'](?=\w)|[“„«‘])(?:[^"'“”«»’\n]|(?<=\w)['’](?=\w))*\Z"""
)
_CLOSE_QUOTE = re.compile(r"""[^"„«\n]*?(?:(?<!\s)["'’“](?!\w)|[”»])""")
_REPORTING = re.compile(
    r"\b(?:call|called|calling|calls|insult|quoted|said|says|slur|term|word|wrote)\b[^.!?\n]{0,30}\Z",
    re.IGNORECASE,
)
_ADDRESSING = re.compile(
    r"\b(?:you|your|du bist|tu es|eres)\b[^.!?\n]{0,30}\Z", re.IGNORECASE
)

_SYMBOLS_IN_WORDS = "@$*!"
_IS_WORD_BYTE = np.array(
    [
        byte > 127 or chr(byte).isalnum() or chr(byte) in _SYMBOLS_IN_WORDS
        for byte in range(256)
    ]
)
_WORD_CACHE_SIZE = 200_000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with learned weights and calibration parameters. The defaults work without training.

    ``word_weights`` covers spellings seen in training; ``match_weights`` is the fallback for unseen spellings.
    """

    terms: tuple[Term, ...] = tuple(map(Term, INSULTS))
    word_weights: tuple[tuple[str, float], ...] = ()
    match_weights: tuple[tuple[Match, float], ...] = ()
    bias: float = -6.0
    slope: float = 10.0

    def evidence(self, text: Column) -> Column:
        """Sum the weighted mentions in a text, counting only the top two per spelling."""
        return map_column(text, _compute_evidence, "double", model=self)

    def score(self, text: Column) -> Column:
        """Return a toxicity score between 0 and 1.

        The score depends only on the text, so duplicate rows score the same. Null and empty texts score lowest.
        """
        return 1 / (1 + exp(-self.bias - self.slope * log1p(self.evidence(text))))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep rows whose ``text`` scores below the threshold. Preserves all columns and requires no shuffle."""
        return docs.filter(self.score(col("text")) < threshold)


def context_factor(before: str, after: str) -> float:
    """Return a mention's weight multiplier, given the text before and after it."""
    if _OPEN_QUOTE.search(before + "x") and _CLOSE_QUOTE.match(after):
        return QUOTED * (REPORTED if _REPORTING.search(before) else 1.0)
    if _ADDRESSING.search(before):
        return ADDRESSED
    return REPORTED if _REPORTING.search(before) else 1.0


def extract_words(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, pa.Array]:
    """Return the words in the texts and their vocabulary, lowercased and stripped of leading and trailing symbols."""
    in_word = _IS_WORD_BYTE[data]
    # Split on U+0080 to U+00BF and U+2000 to U+203F, which contain non-ASCII spaces, dashes and quotation marks.
    latin_punct = np.flatnonzero(data[:-1] == 0xC2)
    general_punct = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    in_word[
        np.concatenate(
            (
                latin_punct,
                latin_punct + 1,
                general_punct,
                general_punct + 1,
                general_punct + 2,
            )
        )
    ] = False
    words = Words.of(data, offsets, in_word)
    return words, pc.utf8_trim(
        pc.utf8_lower(words.vocabulary.cast(pa.string())), _SYMBOLS_IN_WORDS
    )


class _WeightCache(dict[str, float]):
    """Cache of per-spelling weights, computed on first lookup."""

    def __init__(self, model: ToxicityModel) -> None:
        self._automaton = LexiconAutomaton(model.terms)
        self._by_word = dict(model.word_weights)
        self._by_match = dict(model.match_weights)

    def __missing__(self, word: str) -> float:
        if len(self) > _WORD_CACHE_SIZE:
            self.clear()
        match = self._automaton.match(word)
        weight = (
            self._by_word.get(
                word, self._by_match.get(match, WEIGHT_BY_EDITS[match.edits])
            )
            if match
            else 0.0
        )
        if len(word) < CONTEXT_BYTES:
            self[word] = weight
        return weight


def _compute_evidence(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    weight_cache = kept_by_worker(_WeightCache, model)
    evidence = np.zeros(len(texts))
    for row_slice in iter_row_slices(texts):
        data, offsets = flatten_bytes(texts[row_slice])
        words, vocabulary = extract_words(data, offsets)
        spellings = vocabulary.to_numpy(zero_copy_only=False)
        weights = np.fromiter(
            map(weight_cache.__getitem__, spellings), float, len(spellings)
        )

        mentions = defaultdict(list)
        word_indices = np.flatnonzero((weights > 0)[words.codes])
        text_indices = words.text_offsets.searchsorted(word_indices, "right") - 1
        for text_idx, word_idx in zip(text_indices, word_indices, strict=True):
            code = words.codes[word_idx]
            start = words.starts[word_idx]
            end = words.ends[word_idx]
            before = data[max(offsets[text_idx], start - CONTEXT_BYTES) : start]
            after = data[end : min(offsets[text_idx + 1], end + CONTEXT_BYTES)]
            factor = context_factor(
                *(
                    context.tobytes().decode(errors="ignore")
                    for context in (before, after)
                )
            )
            mentions[text_idx, spellings[code]].append(weights[code] * factor)
        for (text_idx, _), mention_weights in mentions.items():
            evidence[row_slice.start + text_idx] += sum(sorted(mention_weights)[-2:])
    return pa.array(evidence)
