"""Match lexicon terms in text and learn lexicons from labelled examples.

A term is a lowercase word or phrase, or a stem with a trailing ``*`` wildcard. Text is tokenized into lowercase
alphanumeric runs, so matching ignores punctuation and case.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, expr, greatest, lit, size

from spendloom.llm.workers import apply_arrow_udf, iter_utf8_texts

STEM_LENGTHS = range(4, 9)
WILSON_Z_SCORE = 2.0

# Cap on the total weight of a toxic text's distinct words, so that one long text can't qualify a term by itself.
MAX_TEXT_WEIGHT = 400

# Decimal sums are order-independent, which keeps the learned lexicon deterministic across runs.
_WEIGHT_TYPE = "decimal(5, 4)"

_SEPARATOR = re.compile(r"[^\w ]")


class TermMatch(NamedTuple):
    """A match's term index, character offset and first word."""

    term: int
    place: int
    word: str


class TermFinder:
    """Aho-Corasick matcher that finds all terms in a single pass over a text."""

    def __init__(self, terms: Sequence[str]):
        self._automaton = ahocorasick.Automaton()
        for index, term in enumerate(terms):
            pattern = f" {term[:-1]}" if term.endswith("*") else f" {term} "
            self._automaton.add_word(pattern, (index, len(pattern)))
        self._automaton.make_automaton()

    def find(self, words: list[str]) -> Iterator[TermMatch]:
        """Yield all matches, including overlapping ones."""
        if len(self._automaton):
            text = f" {' '.join(words)} "
            for end, (index, length) in self._automaton.iter(text):
                start = end - length + 2
                yield TermMatch(index, start, text[start : text.index(" ", start)])


def tokenize_words(text: bytes) -> list[str]:
    """Split UTF-8 text into lowercase words."""
    return _SEPARATOR.sub(" ", text.decode(errors="replace").lower()).split()


def learn_terms(examples_df: DataFrame, max_terms: int) -> list[str]:
    """Learn up to ``max_terms`` words and stems in ``text`` that predict the ``toxic`` probability column.

    A term qualifies if the Wilson lower bound of its toxicity rate is closer to 1 than to the base rate across all
    texts. Stems aggregate the counts of their words, which helps when labelled data is scarce.
    """
    threshold = (1 + (examples_df.agg(avg("toxic")).first()[0] or 0)) / 2
    tokenized_df = examples_df.select(
        "toxic",
        apply_arrow_udf(_distinct_words, "array<string>", "text").alias("words"),
    )
    weight = lit(MAX_TEXT_WEIGHT) / greatest(size("words"), lit(MAX_TEXT_WEIGHT))
    toxic = (col("toxic") * weight).cast(_WEIGHT_TYPE)
    clean = (1 - col("toxic")).cast(_WEIGHT_TYPE)
    weighted_df = tokenized_df.select(
        "words", toxic.alias("toxic"), clean.alias("clean")
    )
    sums = F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    word_counts_df = (
        weighted_df.withColumn("word", explode("words")).groupBy("word").agg(*sums)
    )

    stems = (
        expr(f"if(length(word) >= {length}, left(word, {length}) || '*', NULL)")
        for length in STEM_LENGTHS
    )
    terms_df = word_counts_df.withColumn("term", explode(array("word", *stems))).filter(
        "term IS NOT NULL"
    )
    term_counts_df = (
        terms_df.groupBy("term")
        .agg(*sums)
        .selectExpr("term", "double(toxic) AS toxic", "double(clean) AS clean")
    )
    score = _wilson_lower_bound(col("toxic"), col("clean"))
    top_terms_df = (
        term_counts_df.filter(score > threshold)
        .orderBy(score.desc(), F.length("term").desc(), "term")
        .limit(max_terms)
    )
    return _prune_redundant_terms(top_terms_df.collect(), threshold)


def _distinct_words(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            pa.array([set(tokenize_words(text))], pa.list_(pa.string()))
            for text in iter_utf8_texts(texts)
        ]
    )


def _wilson_lower_bound(toxic, clean):
    """Return the lower bound of the Wilson score interval. Accepts numbers or Columns."""
    total = toxic + clean + 1e-9
    z_squared = WILSON_Z_SCORE**2
    return (
        toxic
        + z_squared / 2
        - WILSON_Z_SCORE * (toxic * clean / total + z_squared / 4) ** 0.5
    ) / (total + z_squared)


def _prune_redundant_terms(
    ranked_terms: Sequence[tuple[str, float, float]], threshold: float
) -> list[str]:
    """Drop terms covered by a higher-ranked stem, and stems that only qualify through higher-ranked terms they cover."""
    selected: dict[str, tuple[float, float]] = {}
    for term, toxic, clean in ranked_terms:
        if any(f"{term[:length]}*" in selected for length in STEM_LENGTHS):
            continue
        covered = [
            other
            for other in selected
            if term.endswith("*") and other.startswith(term[:-1])
        ]
        residual_toxic = max(toxic - sum(selected[other][0] for other in covered), 0)
        residual_clean = max(clean - sum(selected[other][1] for other in covered), 0)
        if _wilson_lower_bound(residual_toxic, residual_clean) > threshold:
            selected = {
                other: counts
                for other, counts in selected.items()
                if other not in covered
            } | {term: (toxic, clean)}
    return sorted(selected)
