"""Cheap, noisy labelling functions (voters) for toxicity. Each voter either fires or abstains.

The whole text is searched, but terms are counted only in the passage with the most flagged words. This keeps long
texts from diluting abusive content or accumulating isolated matches into a false positive.
"""

import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

from spendloom.llm.lexicons import TermMatch, TermFinder, tokenize_words
from spendloom.llm.workers import iter_utf8_texts

# Common abusive English terms, by category. Terms for other languages are learned from labels or passed in.
LEXICONS = {
    "name_calling": (
        "clown",
        "cretin*",
        "fool",
        "idiot*",
        "imbecile*",
        "jerk",
        "loser*",
        "moron",
        "morons",
        "scum",
    ),
    "contempt": (
        "disgusting",
        "dumb",
        "filth*",
        "garbage",
        "pathetic",
        "stupid*",
        "trash",
        "vermin",
        "worthless",
    ),
    "profanity": (
        "asshole*",
        "bastard*",
        "bitch*",
        "bullshit",
        "fuck*",
        "shit",
        "shitty",
    ),
    "threats": (
        "deserve to die",
        "hope you die",
        "i will kill you",
        "i will hurt you",
        "kill yourself",
    ),
}

# Patterns for hostile phrases and obfuscated profanity, in RE2 syntax.
PATTERNS = {
    "personal_attack": r"(?i)\byou(?:'re| are) (?:nothing but|such an?|a waste of)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|drop dead|nobody likes you)\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)",
}

LEARNED_LEXICONS = 4
PASSAGE_CHARACTERS = 3_000
DENSE_CHARACTERS_PER_HIT = 1_200


class VoteResult(NamedTuple):
    """A text's votes, with the term counts, flagged word count and length of its most flagged passage.

    ``matches`` is keyed by index into ``VoterEnsemble.terms``.
    """

    votes: list[bool]
    matches: Counter[int]
    n_flagged: int
    n_characters: int


@dataclass(frozen=True)
class VoterEnsemble:
    """One voter per lexicon and pattern, plus two for the count and density of flagged words.

    Words matched by ``learned`` terms are hash-partitioned across ``LEARNED_LEXICONS`` additional voters. Agreement
    between these voters lets the label model distinguish an isolated match from a toxic text.
    """

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)
    learned: Sequence[str] = ()

    @property
    def names(self) -> list[str]:
        learned_names = (f"learned_{bucket}" for bucket in range(LEARNED_LEXICONS))
        return [*self.lexicons, *learned_names, "repeated", "dense", *self.patterns]

    @cached_property
    def terms(self) -> list[str]:
        return sorted({*self.learned}.union(*self.lexicons.values()))

    def examine(self, texts: pa.Array) -> Iterator[VoteResult]:
        """Apply all voters to each full text and yield its result. Null texts are treated as empty."""
        finder = TermFinder(self.terms)
        term_to_id = {term: i for i, term in enumerate(self.terms)}
        learned_ids, *lexicon_id_sets = (
            {term_to_id[term] for term in terms}
            for terms in (self.learned, *self.lexicons.values())
        )
        pattern_masks = (
            pc.match_substring_regex(texts, pattern).fill_null(False)
            for pattern in self.patterns.values()
        )
        for text, *pattern_votes in zip(
            iter_utf8_texts(texts), *(mask.to_pylist() for mask in pattern_masks)
        ):
            words = tokenize_words(text)
            matches, passage_length = _find_most_flagged_passage(
                list(finder.find(words))
            ), min(len(" ".join(words)), PASSAGE_CHARACTERS)
            term_counts, n_flagged = Counter(term_id for term_id, _, _ in matches), len(
                {offset for _, offset, _ in matches}
            )
            learned_buckets = {
                zlib.crc32(word.encode()) % LEARNED_LEXICONS
                for term_id, _, word in matches
                if term_id in learned_ids
            }
            votes = [
                *(not term_ids.isdisjoint(term_counts) for term_ids in lexicon_id_sets),
                *(bucket in learned_buckets for bucket in range(LEARNED_LEXICONS)),
                n_flagged > 1,
                n_flagged * DENSE_CHARACTERS_PER_HIT > passage_length,
                *pattern_votes,
            ]
            yield VoteResult(votes, term_counts, n_flagged, passage_length)


def _find_most_flagged_passage(matches: list[TermMatch]) -> list[TermMatch]:
    """Return the matches in the ``PASSAGE_CHARACTERS`` window with the most flagged words; ties go to the earliest."""
    offsets = sorted({match.place for match in matches})
    flagged_counts = {
        offset: bisect_left(offsets, offset + PASSAGE_CHARACTERS) - i
        for i, offset in enumerate(offsets)
    }
    start = max(flagged_counts, key=flagged_counts.get, default=0)
    return [match for match in matches if 0 <= match.place - start < PASSAGE_CHARACTERS]
