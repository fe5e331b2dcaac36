"""Quality rules with cutoffs calibrated to bound the false rejection rate.

Each rule has a nominal limit, and a stratum's cutoffs are those limits scaled by a single tolerance. For every
tolerance on a fixed grid, an exact binomial test on the stratum's labelled documents checks whether the combined
rules reject more than the allowed fraction of good documents. Stricter tolerances reject supersets, so this is
fixed-sequence testing and needs no multiple-testing correction; a Bonferroni correction is applied across strata.
Any certified tolerance may then be chosen (Angelopoulos et al., "Learn then Test", 2021).

Only built-in Spark functions are used. Persist the result of :func:`measure` if it is used more than once.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    exp,
    expr,
    flatten,
    floor,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    log2,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spendloom.llm.rows import wrap_rows, null_safe_key, unwrap_rows
from spendloom.llm.words import let, null_to_empty, words
from spendloom.operators.joins import lookup
from spendloom.sources.scratch import stage


class QualityRule(NamedTuple):
    """A SQL expression over the quality metrics (higher is worse) and its nominal limit, which must be positive."""

    name: str
    signal: str
    nominal_limit: float


RULES = (
    QualityRule("symbols_per_word", "try_divide(n_symbols, n_words)", 0.1),
    QualityRule("repeated_line_share", "try_divide(n_dup_lines, n_lines)", 0.3),
    QualityRule("repeated_word_share", "try_divide(n_repeat_words, n_words)", 0.3),
    QualityRule("capital_share", "try_divide(n_capitals, word_chars)", 0.2),
    QualityRule("characters_per_word", "try_divide(word_chars, n_words)", 10),
    QualityRule("words_per_character", "try_divide(n_words, word_chars)", 1 / 3),
)

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

# Threshold index r (the ``rung`` column) means tolerance 2 ** (r / 16), from 0.25x to 16x the nominal limits.
_THRESHOLD_STEPS_PER_DOUBLING = 16
_LOWEST_RUNG, _HIGHEST_RUNG = -32, 64


def measure(documents: DataFrame) -> DataFrame:
    """Add full-text quality metrics and a ``base_failed`` flag. All metrics are 0 for null or empty text.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``),
    ``n_capitals``, ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and
    ``n_repeat_words`` (words in repeated trigrams). ``base_failed`` marks documents that are rejected regardless
    of calibration: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEATED_PERCENT`` percent of words repeated.
    """
    text = null_to_empty("text")
    wrapped = wrap_rows(
        documents,
        by_word=let(words(text), _word_counts),
        lines=F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
        symbols=regexp_count(text, lit("[#*$%&|<>]")),
        capitals=regexp_count(text, lit(r"\p{Lu}")),
    )
    counts = {
        "n_words": col("by_word.words"),
        "word_chars": col("by_word.characters"),
        "n_symbols": col("symbols"),
        "n_capitals": col("capitals"),
        "n_lines": size("lines"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": col("by_word.repeated"),
    }
    metrics_df = unwrap_rows(
        wrapped, **{name: count.cast("long") for name, count in counts.items()}
    )
    base_failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    return metrics_df.withColumn("base_failed", expr(base_failed_sql))


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Return one row per labelled stratum with its ``tolerance``, per-rule ``cutoffs`` and supporting counts.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good) and must be a random sample of each stratum. With
    probability ``confidence``, no stratum's cutoffs then reject more than ``max_false_rejection`` of its good
    documents that pass the base rules. The certified tolerance with the fewest misclassifications is selected,
    taking the middle one on ties. It is null if there are too few labels to certify one that reduces errors.

    Null is treated as its own stratum. Null labels and ids are ignored. Duplicate rows count once, and a
    document is considered good if any of its labels is good.
    """
    if not (0 < max_false_rejection < 1 and 0 < confidence < 1):
        raise ValueError(
            "the rejection rate and the confidence must lie between 0 and 1"
        )
    doc_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(col("quality") == 1).alias("good"))
    )
    eligible = metrics_df.filter("NOT base_failed").select(
        "doc_id",
        col(stratum_col).alias("stratum"),
        _threshold_index(_most_severe_rule(rules)["severity"]).alias("rung"),
    )
    holdout = lookup(eligible, doc_labels, "doc_id", "inner").distinct()
    counts = holdout.groupBy("stratum", "rung").agg(
        expr("count_if(good) good"), expr("count_if(NOT good) bad")
    )
    histogram = collect_list(struct("rung", "good", "bad")).alias("cells")
    strata = stage(
        counts.groupBy("stratum").agg(
            histogram, F.sum("good").alias("n_good"), F.sum("bad").alias("n_bad")
        )
    )

    alpha = (1 - confidence) / max(strata.row_count, 1)
    with_limits = strata.rows.withColumn(
        "allowed", max_allowed_rejections(col("n_good"), max_false_rejection, alpha)
    )
    calibrated = with_limits.withColumn(
        "choice", _best_threshold_index(col("cells"), col("allowed"))
    )
    tolerance = F.pow(2, col("choice.rung") / _THRESHOLD_STEPS_PER_DOUBLING)
    cutoffs = struct(
        *((tolerance * rule.nominal_limit).alias(rule.name) for rule in rules)
    )
    output_cols = (
        "stratum",
        tolerance.alias("tolerance"),
        cutoffs.alias("cutoffs"),
        "n_good",
        "n_bad",
        "choice.*",
    )
    return stage(calibrated.select(*output_cols)).rows


def apply_quality_rules(
    metrics_df: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[QualityRule] = RULES,
) -> DataFrame:
    """Add a ``kept`` flag and ``broken_rule``, the rule that exceeds its cutoff by the largest factor, if any.

    ``cutoffs`` must come from :func:`calibrate_cutoffs` with the same rules. Only the base rules apply to a
    stratum without cutoffs. A signal equal to its cutoff passes. Duplicate rows are preserved.
    """
    wrapped = wrap_rows(
        metrics_df,
        stratum=null_safe_key(stratum_col),
        worst=_most_severe_rule(rules),
        base_failed="base_failed",
    )
    joined = lookup(
        wrapped,
        cutoffs.select(null_safe_key("stratum").alias("stratum"), "rung"),
        "stratum",
    )
    broken_rule = when(
        _threshold_index(col("worst.severity")) > col("rung"), col("worst.rule")
    )
    return unwrap_rows(
        joined, kept=~col("base_failed") & broken_rule.isNull(), broken_rule=broken_rule
    )


def max_allowed_rejections(trials: Column, rate: float, alpha: float) -> Column:
    """Return the largest k with P(Binomial(trials, rate) <= k) <= alpha, or -1 if there is none.

    Observing at most k rejections puts the exact (Clopper-Pearson) upper bound at or below ``rate``. Only
    counts up to the mean are considered, which is sufficient for ``alpha`` below 0.5.
    """

    def build_state(log_pmf: Column, cdf: Column, max_rejections: Column) -> Column:
        return struct(
            log_pmf.alias("log_mass"),
            cdf.alias("tail"),
            max_rejections.cast("long").alias("allowed"),
        )

    def add_term(acc: Column, k: Column) -> Column:
        cdf = acc["tail"] + exp(acc["log_mass"])
        log_ratio = log((trials - k) / (k + 1) * (rate / (1 - rate)))
        return build_state(
            acc["log_mass"] + log_ratio,
            cdf,
            when(cdf <= alpha, k).otherwise(acc["allowed"]),
        )

    initial_state = build_state(trials * math.log1p(-rate), lit(0.0), lit(-1))
    return aggregate(sequence(lit(0), floor(trials * rate)), initial_state, add_term)[
        "allowed"
    ]


def _best_threshold_index(histogram: Column, max_rejections: Column) -> Column:
    def count_rejections(index: Column) -> Column:
        rejected = F.filter(histogram, lambda bucket: bucket["rung"] > index)
        good, bad = (
            aggregate(rejected[label], expr("0L"), lambda acc, n: acc + n)
            for label in ("good", "bad")
        )
        return struct(
            index.alias("rung"), good.alias("good_rejected"), bad.alias("bad_rejected")
        )

    def net_gain(candidate: Column) -> Column:
        return candidate["bad_rejected"] - candidate["good_rejected"]

    def select_best(candidates: Column) -> Column:
        best = let(
            array_max(transform(candidates, net_gain)),
            lambda max_gain: F.filter(candidates, lambda c: net_gain(c) == max_gain),
        )
        return let(best, lambda ties: get(ties, shiftright(size(ties), 1)))

    grid = transform(sequence(lit(_LOWEST_RUNG), lit(_HIGHEST_RUNG)), count_rejections)
    certified = let(
        max_rejections,
        lambda limit: F.filter(
            grid, lambda c: (c["good_rejected"] <= limit) & (net_gain(c) > 0)
        ),
    )
    return let(certified, select_best)


def _most_severe_rule(rules: Sequence[QualityRule]) -> Column:
    """Return a struct of the highest ``severity`` (signal divided by nominal limit) and the name of its ``rule``."""

    def score_rule(rule: QualityRule) -> Column:
        severity = coalesce(
            expr(rule.signal).cast("double") / rule.nominal_limit, lit(0.0)
        )
        return struct(severity.alias("severity"), lit(rule.name).alias("rule"))

    return array_max(array(*map(score_rule, rules)))


def _threshold_index(severity: Column) -> Column:
    """Return the lowest threshold index at which ``severity`` passes, or the highest index plus one if none."""
    index = ceil(log2(severity) * _THRESHOLD_STEPS_PER_DOUBLING)
    return least(greatest(index, lit(_LOWEST_RUNG)), lit(_HIGHEST_RUNG + 1))


def _word_counts(tokens: Column) -> Column:
    return struct(
        size(tokens).alias("words"),
        length(concat_ws("", tokens)).alias("characters"),
        when(size(tokens) > REPEAT_WINDOW, _repeated_words(tokens))
        .otherwise(0)
        .alias("repeated"),
    )


def _repeated_words(tokens: Column) -> Column:
    """Count words in repeated n-grams. A cheap sort by hash finds candidates, and only those are compared as text."""

    def hash_ngram(start: Column) -> Column:
        return (
            shiftleft(
                xxhash64(*(tokens[start + offset] for offset in range(REPEAT_WINDOW))),
                32,
            )
            + start
        )

    def extract_ngram(hash_and_start: Column) -> Column:
        start = hash_and_start.bitwiseAND(2**32 - 1).cast("int")
        text = concat_ws(
            " ", *(tokens[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(text.alias("text"), start.alias("start"))

    def get_word_positions(ngram: Column) -> Column:
        return array(*(ngram["start"] + offset for offset in range(REPEAT_WINDOW)))

    starts = sequence(lit(0), size(tokens) - REPEAT_WINDOW)
    candidates = _filter_duplicate_keys(
        transform(starts, hash_ngram), lambda value: shiftright(value, 32)
    )
    duplicates = _filter_duplicate_keys(
        transform(candidates, extract_ngram), lambda ngram: ngram["text"]
    )
    return size(array_distinct(flatten(transform(duplicates, get_word_positions))))


def _filter_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. Items must sort by that key first."""

    def keep_adjacent_duplicates(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: key(item).isin(
                *(key(get(sorted_items, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(items), keep_adjacent_duplicates)
