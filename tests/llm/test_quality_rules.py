import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from spendloom.llm.quality_rules import (
    QualityRule,
    max_allowed_rejections,
    calibrate_cutoffs,
    apply_quality_rules,
    measure,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import (
    Document,
    assert_conflicting_columns_preserved,
    create_partitioned_df,
    generate_random_text,
    split_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int"
COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NOISE_RULES = [QualityRule("noise", "noise", 1.0)]


def count_by_hand(document: Document) -> tuple:
    text = document.text or ""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        document.doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_counts_match_brute_force(spark, odd):
    rng = random.Random(2)
    repetitive_documents = [
        Document(1, " ".join(rng.choices(["a", "b", "ab", "c", "d"], k=size)))
        for size in range(70)
    ]
    documents = [*odd, *repetitive_documents]
    assert_same_rows(
        collect_rows(measure(create_partitioned_df(spark, documents)), *COUNT_COLUMNS),
        list(map(count_by_hand, documents)),
    )


def test_only_base_rules_apply_without_labels(spark, odd):
    metrics_df = measure(with_conflicting_columns(create_partitioned_df(spark, odd)))
    cutoffs_df = calibrate_cutoffs(
        metrics_df, create_partitioned_df(spark, [], LABELS_SCHEMA)
    )
    verdict_rows = apply_quality_rules(metrics_df, cutoffs_df).collect()
    assert_conflicting_columns_preserved(verdict_rows)
    assert len(verdict_rows) == len(odd) and all(
        row.kept is not row.base_failed for row in verdict_rows
    )
    assert apply_quality_rules(metrics_df.limit(0), cutoffs_df).isEmpty()


@pytest.mark.parametrize(
    "rate, level", [(Fraction(1, 20), 0.0125), (Fraction(1, 100), 0.05)]
)
def test_max_allowed_rejections_matches_exact_binomial_bound(spark, rate, level):
    def compute_exact_bound(trials: int) -> int:
        pmf = (
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(int(trials * rate) + 1)
        )
        return sum(tail <= level for tail in accumulate(pmf)) - 1

    sample_sizes = [0, 1, 85, 86, 298, 299, 1_000, 3_000]
    trials_df = create_partitioned_df(spark, [(n,) for n in sample_sizes], "n long")
    max_rejections = max_allowed_rejections(col("n"), float(rate), level)
    assert collect_rows(trials_df.withColumn("k", max_rejections)) == [
        (n, compute_exact_bound(n)) for n in sample_sizes
    ]


def test_unlabelled_low_quality_documents_are_rejected_only_in_calibrated_strata(spark):
    rng = random.Random(3)
    text_transforms = [
        str,
        str,
        str,
        str,
        str,
        str.upper,
        lambda text: text.replace(" ", " | "),
    ]
    languages = ["en"] * 420 + [None] * 420 + ["rare"] * 42
    documents = [
        Document(
            doc_id, text_transforms[doc_id % 7](generate_random_text(rng, 60)), lang
        )
        for doc_id, lang in enumerate(languages)
    ]
    labels = [
        (doc_id, int(doc_id % 7 < 5)) for doc_id in range(0, len(documents), 2)
    ] * 2 + [(None, 0), (1, None)]
    metrics_df = measure(create_partitioned_df(spark, documents))
    cutoffs_df = calibrate_cutoffs(
        metrics_df, create_partitioned_df(spark, labels, LABELS_SCHEMA)
    )
    assert collect_rows(
        cutoffs_df, "stratum", "n_good", "good_rejected", "bad_rejected"
    ) == [
        (None, 150, 0, 60),
        ("en", 150, 0, 60),
        ("rare", 15, None, None),
    ]
    expected = [
        (doc_id, doc_id % 7 < 5 or lang == "rare")
        for doc_id, lang in enumerate(languages)
    ]
    assert (
        collect_rows(apply_quality_rules(metrics_df, cutoffs_df), "doc_id", "kept")
        == expected
    )


def test_false_rejection_bound_holds_in_every_stratum_when_classes_overlap(spark):
    # Noise is uniform on (0, 2) for good documents, so the true false rejection rate of a cutoff c is 1 - c / 2.
    rng = random.Random(4)
    rows = [
        (
            doc_id,
            str(doc_id // 1_000),
            rng.uniform(doc_id % 2, 2),
            False,
            1 - doc_id % 2,
        )
        for doc_id in range(40_000)
    ]
    metrics_df = create_partitioned_df(
        spark,
        rows,
        "doc_id long, lang string, noise double, base_failed boolean, quality int",
    )
    cutoff_rows = calibrate_cutoffs(
        metrics_df, metrics_df, max_false_rejection=0.2, rules=NOISE_RULES
    ).collect()
    false_rejection_rates = [1 - row.cutoffs.noise / 2 for row in cutoff_rows]
    assert (
        len(false_rejection_rates) == 40
        and 0.05 < min(false_rejection_rates)
        and max(false_rejection_rates) <= 0.2
    )
